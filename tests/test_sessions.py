"""Tests that per-job config overrides do not affect the caller's SparkSession."""

from pyspark.sql import SparkSession

from offblock.plans import cleaning
from offblock.sessions import parsing_session, with_settings
from tests.tables import (
    make_delivery_lines,
    executed_plan,
    make_record,
    write_deliveries,
)

WHOLE_STAGE_CODEGEN_KEY = "spark.sql.codegen.wholeStage"


def test_parsing_session_inherits_config_and_disables_codegen(spark, settings):
    settings(
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    session = parsing_session(spark)
    assert session.conf.getAll.items() - spark.conf.getAll.items() == {
        (WHOLE_STAGE_CODEGEN_KEY, "false")
    }
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert "*(1)" in executed_plan(spark.range(3)) and "*(1)" not in executed_plan(
        session.range(3)
    )


def test_parsing_session_inherits_builder_only_config(spark):
    options = {"spark.checkpoint.dir": "other"}
    parent_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    assert parsing_session(parent_session).conf.get("spark.checkpoint.dir") == "other"


def test_with_settings_overrides_config_for_returned_dataframe_only(spark):
    df = spark.range(3)
    no_codegen_df = with_settings(df, {WHOLE_STAGE_CODEGEN_KEY: "false"}).filter(
        "id > 0"
    )
    assert (
        no_codegen_df.collect() == [(1,), (2,)]
        and "*(1)" not in executed_plan(no_codegen_df)
        and "*(1)" in executed_plan(df)
    )


def test_cleaning_leaves_codegen_enabled_in_callers_session(
    spark, tmp_path, root, monkeypatch
):
    original_write_parquet = cleaning.write_parquet
    codegen_settings = []

    def spy_write_parquet(df, path):
        codegen_settings.append(
            (
                df.sparkSession.conf.get(WHOLE_STAGE_CODEGEN_KEY),
                spark.conf.get(WHOLE_STAGE_CODEGEN_KEY),
            )
        )
        return original_write_parquet(df, path)

    monkeypatch.setattr(cleaning, "write_parquet", spy_write_parquet)
    data_dir = write_deliveries(
        tmp_path / "data", {"Flights_2020_1.csv": make_delivery_lines([make_record()])}
    )
    cleaned_df = cleaning.clean_monthly_files(spark, data_dir, root)
    assert (
        codegen_settings == [("false", "true")]
        and cleaned_df.sparkSession is spark
        and cleaned_df.count() == 1
    )
