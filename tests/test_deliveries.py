"""Tests for reading folders of monthly CSV files. All test data, including the malformed files, is synthetic."""

import pyarrow.parquet as pq
import pytest
from offblock.reports.deliveries import monthly_file_inventory
from offblock.sources.csv_files import read_loadable_files, read_lookup_csv
from offblock.sources.deliveries import (
    DeliveryLines,
    expected_files,
    find_deliveries,
    read_monthly_csv,
    tag_source_year,
)
from tests.tables import assert_same_table, to_sorted_rows, write_deliveries


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = write_deliveries(
        tmp_path / "a folder+",
        {
            "Flights_2018_1.csv": [
                '\ufeff"Year","Tail Number ",DepTime',
                '1999,"N1, N2","0705"',
                "",
                "  ",
                ", x ,n/a",
            ],
            "Flights_2019_12.csv": [
                "DEPTIME,year, Tail_Number",
                '705.0,2019,""',
                "5",
                "6,2019,N3" + ",x" * 900,
            ],
            "Flights_2020_2.csv/part-0.csv": [
                "Year,Tail_Number,DepTime",
                "2020,N4,7",
                "Year,Tail_Number,DepTime",
            ],
            "Flights_2020_2.csv/part-1.csv": ["Year,Tail_Number,DepTime", "2020,N5,8"],
            "Flights_2020_3.csv": [],
            "Flights_2020_4.csv": [" ", "2020,N6,9"],
            "Flights_2020_05.csv": ["Other", "1"],
        },
    )
    flights = read_monthly_csv(spark, folder)
    assert flights.dtypes == [
        ("Year", "int"),
        ("Tail_Number", "string"),
        ("DepTime", "int"),
    ]
    assert sorted(to_sorted_rows(flights), key=str) == [
        (2018, " x ", None),
        (2018, "N1, N2", 705),
        (2019, "N3", 6),
        (2019, None, 5),
        (2019, None, 705),
        (2020, "N4", 7),
        (2020, "N5", 8),
        (2020, "Tail_Number", None),
    ]


def test_files_and_landing_tables_produce_same_records(spark, awkward_dir, tmp_path):
    headers, lines = (
        pq.read_table(f"{awkward_dir}/monthly_{name}.parquet").to_pylist()
        for name in ("files", "lines")
    )
    contents = {file["file_name"]: [file["header"] or ""] for file in headers}
    for row in lines:
        contents[row["file_name"]].append(row["line"])
    folder = write_deliveries(tmp_path, contents)
    expected_df = DeliveryLines.from_tables(spark, awkward_dir).records()
    deliveries, _ = find_deliveries(spark, folder, expected_files())
    assert_same_table(
        DeliveryLines.from_files(spark, deliveries).records(), expected_df
    )
    assert_same_table(
        read_monthly_csv(spark, folder), tag_source_year(expected_df).drop("file_name")
    )


def test_file_split_across_partitions_drops_only_the_header(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "2k"})
    folder = write_deliveries(
        tmp_path, {"Flights_2020_1.csv": ["DepTime", *map(str, range(3000))]}
    )
    flights = read_monthly_csv(spark, folder)
    assert flights.rdd.getNumPartitions() > 3
    assert sorted(row["DepTime"] for row in flights.collect()) == list(range(3000))


def test_missing_and_empty_files_are_reported(spark, tmp_path):
    write_deliveries(
        tmp_path, {"a.csv": ["x,y", "1,2"], "b.csv": ["y,x", "4,3"], "empty.csv": []}
    )
    paths = [
        str(tmp_path / name) for name in ("a.csv", "gone.csv", "b.csv", "empty.csv")
    ]
    df, skipped = read_loadable_files(spark, paths)
    assert to_sorted_rows(df) == [("1", "2", "a.csv"), ("3", "4", "b.csv")]
    assert skipped == {"gone.csv": "missing", "empty.csv": "empty"}


def test_unreadable_file_raises_unless_skip_unreadable_is_set(spark, tmp_path):
    write_deliveries(tmp_path, {"a.csv": ["x", "1"]})
    (tmp_path / "b.csv" / "not a part").mkdir(parents=True)
    paths = [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]
    assert read_loadable_files(spark, paths, skip_unreadable=True)[1] == {
        "b.csv": "unreadable"
    }
    with pytest.raises(Exception, match="not a part"):
        read_loadable_files(spark, paths)


@pytest.mark.parametrize(
    ("contents", "error", "message"),
    [
        ({"Flights_2020_1.csv": []}, FileNotFoundError, "No monthly flight file"),
        (
            {"Flights_2020_1.csv": ["a,b"], "Flights_2020_2.csv": ["a,c"]},
            ValueError,
            r"differ in .*'b', 'c'",
        ),
        ({"Flights_2020_1.csv": ["a,b,A"]}, ValueError, "more than once"),
    ],
)
def test_invalid_folders_raise_descriptive_errors(
    spark, tmp_path, contents, error, message
):
    with pytest.raises(error, match=message):
        read_monthly_csv(spark, write_deliveries(tmp_path, contents))


def test_lookup_codes_are_read_as_strings_and_missing_lookup_raises(spark, tmp_path):
    write_deliveries(
        tmp_path,
        {"Airlines.csv": ["Code,Description", '007,"Say ""Air"", Inc. "', "8,"]},
    )
    assert to_sorted_rows(read_lookup_csv(spark, str(tmp_path / "Airlines.csv"))) == [
        ("007", 'Say "Air", Inc. '),
        ("8", None),
    ]
    with pytest.raises(FileNotFoundError):
        read_lookup_csv(spark, str(tmp_path / "gone.csv"))


def test_inventory_reports_status_and_row_count_per_file(spark, tmp_path):
    contents = {
        "Flights_2020_1.csv": ["a,b", "1,2", "1,2", "", "a,b", "cut"],
        "Flights_2020_2.csv": ["a,b"],
        "Flights_2020_3.csv": [],
        "Flights_2020_4.csv/part-0.csv": ["a,b", "1,2"],
        "Flights 2020+1 (copy).csv": ["a", "1", "2"],
    }
    folder = write_deliveries(tmp_path, contents)
    inventory = {
        row[0]: row[1:] for row in to_sorted_rows(monthly_file_inventory(spark, folder))
    }
    assert len(inventory) == 61
    assert [inventory[f"Flights_2020_{month}.csv"] for month in range(1, 6)] == [
        (2020, 1, "loaded", 4),
        (2020, 2, "loaded", 0),
        (2020, 3, "empty", 0),
        (2020, 4, "loaded", 1),
        (2020, 5, "missing", 0),
    ]
    assert inventory["Flights 2020+1 (copy).csv"] == (None, None, "ignored", 2)
