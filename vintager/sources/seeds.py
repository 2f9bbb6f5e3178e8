"""Code seeds kept as CSV files with a header row, such as the weather-code lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintager import schemas


def read_seed_csv(spark: SparkSession, path: str, schema=schemas.WEATHER_CODES) -> DataFrame:
    """Read a CSV seed with a header row and a declared schema; quoted fields may hold commas.

    The header names are not used to type anything: columns take the declared
    schema in order, and a malformed row fails the read instead of turning
    into NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )
