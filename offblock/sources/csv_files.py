"""Read CSV files whose headers may differ.

A single Spark scan over many CSV files aligns columns by position, so it would silently swap
the values of a file with reordered columns. This module groups files by header and scans each
group separately. Large files are split across tasks as usual.
"""

import csv
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from posixpath import basename, join

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.concurrency import map_concurrently
from offblock.functions.values import to_ddl
from offblock.operators.columns import normalize_name, normalize_names, union_by_name
from offblock.sources import files
from offblock.sources.tables import create_small_table

log = logging.getLogger(__name__)

FILE_NAME = "file_name"
ABSENT_COLUMNS = "_absent_columns"


@dataclass(frozen=True)
class CsvFile:
    """A CSV file with a header, or a Spark output folder of part files that share a header."""

    name: str
    path: str
    header: str
    in_parts: bool = False

    @property
    def is_empty(self) -> bool:
        """Whether the first line is blank, in which case the file has no columns and no rows."""
        return not self.header.strip(" ")


def parse_header(header: str, known: Iterable[str] = ()) -> list[str]:
    """Parse a header line into normalized column names."""
    return [normalize_name(name, known) for name in next(csv.reader([header]))]


def inspect_csv(spark: SparkSession, path: str) -> CsvFile:
    """Build a `CsvFile` for a path, reading only the header."""
    if not files.is_folder(spark, path):
        return CsvFile(basename(path), path, files.read_first_line(spark, path))
    headers = (
        files.read_first_line(spark, join(path, part))
        for part in files.list_names(spark, path)
    )
    return CsvFile(basename(path), path, next(filter(None, headers), ""), in_parts=True)


def find_loadable_files(
    spark: SparkSession, paths: Sequence[str], skip_unreadable: bool = False
) -> tuple[list[CsvFile], dict[str, str]]:
    """Return the loadable files and a mapping of skipped file names to skip reasons.

    Missing and empty files are always skipped. An unreadable file raises unless `skip_unreadable`
    is set, because a transient storage failure should not drop a month of data.
    """

    def check_file(path: str) -> CsvFile | str:
        if not files.exists(spark, path):
            return "missing"
        try:
            csv_file = inspect_csv(spark, path)
        except Py4JJavaError:
            if skip_unreadable:
                return "unreadable"
            raise
        return "empty" if csv_file.is_empty else csv_file

    results = dict(zip(paths, map_concurrently(spark, check_file, paths)))
    skipped = {
        basename(path): result
        for path, result in results.items()
        if isinstance(result, str)
    }
    for name, reason in skipped.items():
        log.warning("Skipping %s: the file is %s", name, reason)
    return [
        result for result in results.values() if isinstance(result, CsvFile)
    ], skipped


def read_csv_files(
    spark: SparkSession,
    csv_files: Sequence[CsvFile],
    known: Iterable[str] = (),
    allow_missing: bool = False,
) -> DataFrame:
    """Read the files' non-blank lines as string columns, union them by name and add `file_name`.

    Empty and missing fields are null, and extra fields are ignored. Unnamed columns are named by
    position. All files must have the same columns, in any order, unless `allow_missing` is set. In that
    case the `ABSENT_COLUMNS` column lists the lowercase names of the columns missing from each row's file.
    """
    if not csv_files:
        raise FileNotFoundError("No CSV file could be loaded")
    known = list(known)
    columns_by_header = {
        header: tuple(
            name or f"_c{index}"
            for index, name in enumerate(parse_header(header, known))
        )
        for header in {file.header for file in csv_files}
    }
    _validate_headers(csv_files, columns_by_header, allow_missing)
    path_groups = defaultdict(list)
    for file in csv_files:
        path_groups[columns_by_header[file.header], file.in_parts].append(file.path)
    all_columns = {
        name.lower() for columns in columns_by_header.values() for name in columns
    }
    dfs = [
        spark.read.csv(
            paths, to_ddl(dict.fromkeys(columns, "string")), header=True, escape='"'
        )
        .withColumn(FILE_NAME, _source_file_name(in_parts))
        .withColumn(
            ABSENT_COLUMNS,
            F.lit(sorted(all_columns.difference(map(str.lower, columns)))).cast(
                "array<string>"
            ),
        )
        for (columns, in_parts), paths in path_groups.items()
    ]
    combined_df = union_by_name(dfs, allow_missing)
    return combined_df if allow_missing else combined_df.drop(ABSENT_COLUMNS)


def read_loadable_files(
    spark: SparkSession, paths: Sequence[str], skip_unreadable: bool = False
) -> tuple[DataFrame, dict[str, str]]:
    """Read the loadable files as string columns. Return the DataFrame and the skipped files."""
    csv_files, skipped = find_loadable_files(spark, paths, skip_unreadable)
    return read_csv_files(spark, csv_files), skipped


def read_csv_lines(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Read each non-blank line after the header as an unparsed `line` with its `file_name`."""
    path_groups = defaultdict(list)
    for file in csv_files:
        path_groups[file.in_parts].append(file.path)
    # A line never contains a newline, so using it as the delimiter yields one field per line. Unlike
    # the text reader, this drops each file's header while keeping any repeated header lines.
    dfs = [
        spark.read.csv(paths, "line string", header=True, sep="\n", quote="").select(
            _source_file_name(in_parts).alias(FILE_NAME), "line"
        )
        for in_parts, paths in path_groups.items()
    ]
    return (
        union_by_name(dfs)
        if dfs
        else create_small_table(spark, [], {FILE_NAME: "string", "line": "string"})
    )


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with a header. All columns are strings, to preserve codes like `007`.

    Raises `FileNotFoundError` if the file is missing.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"The lookup {path} is missing")
    return normalize_names(
        spark.read.csv(path, header=True, escape='"', multiLine=True)
    )


def _source_file_name(in_parts: bool) -> Column:
    path_suffix = F.substring_index("_metadata.file_path", "/", -2 if in_parts else -1)
    return F.url_decode(
        F.replace(F.substring_index(path_suffix, "/", 1), F.lit("+"), F.lit("%2B"))
    )


def _validate_headers(
    csv_files: Sequence[CsvFile],
    columns_by_header: dict[str, tuple[str, ...]],
    allow_missing: bool,
) -> None:
    expected_columns = {name.lower() for name in columns_by_header[csv_files[0].header]}
    for file in csv_files:
        columns = [name.lower() for name in columns_by_header[file.header]]
        duplicates = sorted({name for name in columns if columns.count(name) > 1})
        if duplicates:
            raise ValueError(
                f"{file.name} names these columns more than once: {duplicates}"
            )
        if set(columns) != expected_columns and not allow_missing:
            mismatched_columns = sorted(expected_columns.symmetric_difference(columns))
            raise ValueError(
                f"{file.name} and {csv_files[0].name} differ in the columns {mismatched_columns}"
            )
