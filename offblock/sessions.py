"""Isolated Spark sessions for jobs that need their own configuration."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def isolated_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply the config overrides, leaving the original unchanged.

    Both sessions share the SparkContext and cached tables. A query runs in the session that read its first table.
    """
    # `newSession` would start from the application config, and not all of the caller's settings can be reapplied.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind `df` to an `isolated_session` so that all downstream queries run with the config overrides."""
    session = isolated_session(df.sparkSession, overrides)
    dataset_cls = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_cls.ofRows(session._jsparkSession, df._jdf.logicalPlan()), session
    )


def parsing_session(spark: SparkSession) -> SparkSession:
    """Return a session with whole-stage codegen disabled, for jobs that parse dozens of string columns.

    Whole-stage codegen would put all the parsing in one method, too large for the JVM to JIT-compile.
    Without it Spark generates short methods, and parsing takes about half the time.
    """
    return isolated_session(spark, {"spark.sql.codegen.wholeStage": "false"})
