"""One spelling per place: find the text that most rows have, and give it to all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions.columns import normalized_name
from vintager.operators.versions import NEWEST_FIRST_SQL, RAW_KEY, TIE_BREAK, newest_per_key


def respellings(history: DataFrame, locations: DataFrame) -> DataFrame:
    """(old_city, kept_city) for every city text that has to change.

    Texts that agree after trimming and lower-casing name one place. It keeps the
    text on most history rows; of equally many, the first by code point.
    """
    texts = history.where("city IS NOT NULL").groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    listed = locations.where("city IS NOT NULL").select("city", F.lit(0).cast("bigint").alias("n")).distinct()
    texts = texts.unionByName(listed).groupBy("city").agg(F.sum("n").alias("n"))
    place = texts.groupBy(normalized_name("city").alias("place")).agg(
        F.min(F.struct(-F.col("n"), "city")).alias("kept"), F.collect_list("city").alias("texts")
    )
    changed = place.select(F.explode("texts").alias("old_city"), F.col("kept.city").alias("kept_city"))
    return changed.where("old_city <> kept_city")


def respelled(rows: DataFrame, names: DataFrame) -> DataFrame:
    """`rows` with the kept spelling in `city`, and the text before in `old_city`."""
    joined = rows.withColumnRenamed("city", "old_city").join(names, "old_city", "left")
    return joined.withColumn("city", F.coalesce("kept_city", "old_city")).select(*rows.columns, "old_city")


def current_respelled(rows: DataFrame) -> DataFrame:
    """The newest row per (city, time), with its `old_city`; of tied rows, one that had the kept spelling before."""
    had_it = rows.withColumn("had_it", F.col("old_city").eqNullSafe(F.col("city")))
    return newest_per_key(had_it, RAW_KEY, tie_break=("had_it", *TIE_BREAK)).select(*schemas.HISTORY_COLUMNS, "old_city")


CITY_KEY_REPAIR_SQL = f"""
WITH t AS (SELECT city, lower(regexp_replace(city, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS place, count(*) AS n
           FROM pull_history WHERE city IS NOT NULL GROUP BY city),
k AS (SELECT city AS old_city, first_value(city) OVER (PARTITION BY place ORDER BY n DESC, city) AS kept FROM t),
r AS (SELECT h.* REPLACE (k.kept AS city), h.city AS old_city FROM pull_history h LEFT JOIN k ON h.city = k.old_city)
SELECT * FROM r QUALIFY row_number() OVER (
  PARTITION BY city, "time" ORDER BY date_updated DESC, old_city IS NOT DISTINCT FROM city DESC, {NEWEST_FIRST_SQL}) = 1
"""
