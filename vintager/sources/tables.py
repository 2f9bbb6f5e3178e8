"""Read the stored tables by path, projected onto their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintager import schemas


def table_path(root: str, name: str) -> str:
    """Location of table `name` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table and project it onto its declared schema.

    Parquet carries its own schema, so nothing is inferred; `DataFrame.to` then
    matches columns by name, widens where the file is narrower (an INT row count
    read as BIGINT) and fails on anything it cannot cast safely. Column pruning
    and filter pushdown still reach the scan.
    """
    return spark.read.parquet(table_path(root, name)).to(schemas.TABLES[name])


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pull_history")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def weather_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_codes")


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_outcomes")


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_log")


def service_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_replies")
