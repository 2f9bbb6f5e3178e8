"""From landed fetch outcomes to load batches, failed locations and run summaries.

Every fetch outcome lands once as a row (run, location, attempts, status, the
response text). Everything else is derived from that table, never by fetching
again: Spark may re-run a task, and a derivation can be re-run safely.

A document is loadable ("ok") when it is a
JSON object whose `daily` member holds the 11 parallel arrays, all as long as
`time`. Anything else is classified, counted as a failed location of its run
and quarantined; one bad document never fails the run.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintager import schemas
from vintager.functions.columns import iso_date, trimmed

OK = "ok"
FAILED = "failed"
UNPARSEABLE = "unparseable"
NO_DAILY = "no_daily"
RAGGED = "ragged"

AUTO = "Auto"
MANUAL = "Manual"
AUTO_DAYS_AHEAD = 7

SUCCESS = "Success"
WARNING = "Warning"
ERROR = "Error"
PARTIAL_PREFIX = "Partial success. Failed cities: "
ALL_FAILED_MESSAGE = "All locations failed to extract"

# Element types of the daily arrays as they are read from the document.
ARRAY_TYPES = {
    "time": "string",
    "weather_code": "int",
    "uv_index_max": "double",
    "temperature_2m_max": "double",
    "temperature_2m_min": "double",
    "temperature_2m_mean": "double",
    "sunrise": "string",
    "sunset": "string",
    "daylight_duration": "double",
    "wind_gusts_10m_max": "double",
    "rain_sum": "double",
}

# JSON as the standard has it, whatever the session allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _values(read: Column, texts: Column, dtype: str) -> Column:
    """A daily array, typed: as it was `read` at once, else from the texts of its elements."""
    if dtype == "string":
        return F.coalesce(read, texts)
    numbers = F.coalesce(read, F.transform(texts, lambda x: x.try_cast("double")))
    return numbers if dtype == "double" else F.transform(numbers, lambda x: x.try_cast(dtype))  # 3.0 is a whole number too


def _parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are worked out once per row, however often later steps and filters name them.

    Spark writes a plain column's expression out again at each use, so a document would be parsed dozens of times.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _marked(payload: Column) -> tuple[Column, Column]:
    """A document in a wrapper that ends with a mark, and the mark.

    The parser stops after the first value. A document that is followed by anything else would hide the mark behind it.
    """
    mark = F.md5(payload)
    return F.concat(F.lit('{"documents":['), payload, F.lit('],"mark":"'), mark, F.lit('"}')), mark


def _read_at_once(outcomes: DataFrame) -> DataFrame:
    """Add `__whole`: the daily arrays, texts and numbers, of each document in which nothing is amiss, else NULL.

    Such documents, nearly all, are parsed once. Any value that doesn't fit makes the parser fill `__amiss`.
    """
    marked, mark = _marked(F.col("payload"))
    arrays = ", ".join(f"{n} array<{'string' if t == 'string' else 'double'}>" for n, t in ARRAY_TYPES.items())
    schema = f"documents array<struct<daily struct<{arrays}>>>, mark string, __amiss string"
    df = _parsed(outcomes, __read=F.from_json(marked, schema, {**STRICT, "columnNameOfCorruptRecord": "__amiss"}))
    daily = F.col("__read.documents")[0]["daily"]
    good = F.col("__read.__amiss").isNull() & F.col("__read.mark").eqNullSafe(mark) & (F.size("__read.documents") == 1)
    for n in ARRAY_TYPES:
        good = good & daily[n].isNotNull()
    return _parsed(df, __whole=F.when(good, daily)).drop("__read")


def classified(outcomes: DataFrame) -> DataFrame:
    """Add `outcome`, `day_count` (length of `time` for ok rows) and `__days`, the typed daily arrays.

    Documents that can't be read at once are read level by level, members as text, so of a
    repeated member the last one counts. An element of the wrong type becomes NULL without
    changing its array's length.
    """
    df = _read_at_once(outcomes)
    at_once = F.col("__whole").isNotNull()
    marked, mark = _marked(F.when(~at_once, F.col("payload")))
    df = _parsed(df, __doc=F.from_json(marked, "documents array<struct<daily string>>, mark string", STRICT))
    whole = F.col("__doc.mark").eqNullSafe(mark) & (F.size("__doc.documents") == 1) & F.col("__doc.documents")[0].isNotNull()
    df = df.withColumn("__doc", F.when(whole, F.col("__doc.documents")[0]))
    df = _parsed(df, __days=F.from_json(F.col("__doc.daily"), ", ".join(f"{n} string" for n in ARRAY_TYPES), STRICT))
    members = F.array(*[F.col(f"__days.{n}") for n in ARRAY_TYPES])
    df = _parsed(df, __texts=F.transform(members, lambda member: F.from_json(member, "array<string>", STRICT))).drop("__days")
    typed = [_values(F.col(f"__whole.{n}"), F.col("__texts")[i], t).alias(n) for i, (n, t) in enumerate(ARRAY_TYPES.items())]
    df = _parsed(df, __days=F.struct(*typed)).drop("__texts")
    lengths = {n: F.size(F.col(f"__days.{n}")) for n in schemas.DAILY_ARRAYS}
    # size() of a NULL array is -1 in legacy mode and NULL otherwise; treat both as missing.
    ragged = F.lit(False)
    for n in schemas.DAILY_ARRAYS:
        ragged = ragged | lengths[n].isNull() | (lengths[n] < 0)
    for n in schemas.DAILY_ARRAYS[1:]:
        ragged = ragged | (lengths[n] != lengths["time"])
    outcome = (
        F.when(F.col("payload").isNull(), F.lit(FAILED))
        .when(~at_once & F.col("__doc").isNull(), F.lit(UNPARSEABLE))
        .when(~at_once & F.col("__doc.daily").isNull(), F.lit(NO_DAILY))
        .when(ragged, F.lit(RAGGED))
        .otherwise(F.lit(OK))
    )
    return df.withColumn("outcome", outcome).drop("__whole").withColumn(
        "day_count", F.when(F.col("outcome") == OK, lengths["time"]).cast("int")
    )


def dealt_out(outcomes: DataFrame) -> DataFrame:
    """The same rows, spread over the cluster before their documents are parsed.

    Documents compress well, so one file, which one task reads, can hold hundreds of thousands.
    """
    return outcomes.repartition("run_id", "city", "fetched_at")


def payload_validation(outcomes: DataFrame) -> DataFrame:
    """Every outcome row classified as ok or by why its document cannot be loaded."""
    return classified(dealt_out(outcomes)).select("run_id", "city", "fetched_at", "outcome", "day_count")


def quarantine(outcomes: DataFrame) -> DataFrame:
    """The outcome rows that cannot be loaded, whole, with their reason."""
    return classified(dealt_out(outcomes)).where(F.col("outcome") != OK).drop("__doc", "__days", "day_count")


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Each quarantined outcome once, with its reason and how many of its run share that reason."""
    bad = quarantined.distinct().withColumnRenamed("outcome", "reason")
    counts = bad.groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("reason_count"))
    return bad.join(counts, ["run_id", "reason"]).select(
        "run_id", "reason", "reason_count", "city", "fetched_at", "attempts", "http_status", "error", "payload"
    )


def flatten_payloads(outcomes: DataFrame) -> DataFrame:
    """One row per day of each ok document, tagged with its run, location and fetch time."""
    return _days(dealt_out(outcomes))


def _days(outcomes: DataFrame) -> DataFrame:
    ok = classified(outcomes).where(F.col("outcome") == OK)
    arrays = [F.col(f"__days.{n}").alias(n) for n in ARRAY_TYPES]
    return ok.select("run_id", "city", "fetched_at", F.inline(F.arrays_zip(*arrays)))


def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcomes with exact repeated rows (a row landed twice) counted once."""
    return outcomes.distinct()


def _selected(outcomes: DataFrame, run_ids) -> DataFrame:
    if run_ids is None:
        return outcomes
    return outcomes.where(F.col("run_id").isin([int(r) for r in run_ids]))


def run_stamps(outcomes: DataFrame) -> DataFrame:
    """Per run, the instant its batch is stamped with: the latest fetch time over all its outcomes."""
    return outcomes.groupBy("run_id").agg(F.max("fetched_at").alias("date_updated"))


def extract_batch_by_run(outcomes: DataFrame, run_ids=None) -> DataFrame:
    """Each run's load batch in the raw history layout, with its `run_id`.

    Exact repeated outcome rows count once. The stamp of a run is one
    aggregate per run joined back; runs are few next to their rows, so the
    join is planned from measured sizes (broadcast when small).
    """
    selected = _selected(outcomes, run_ids)
    days = _days(distinct_outcomes(selected))  # dealt out when repeats were dropped
    stamped = days.join(run_stamps(selected), "run_id")
    return stamped.select(
        "date_updated",
        "time",
        "city",
        *[F.col(m).cast(schemas.HISTORY[m].dataType) for m in schemas.MEASURES],
        "run_id",
    )


def extract_batch(outcomes: DataFrame, run_ids=None) -> DataFrame:
    """Each run's load batch in the raw history layout, measures narrowed to 32-bit floats."""
    return extract_batch_by_run(outcomes, run_ids).select(*schemas.HISTORY_COLUMNS).to(schemas.HISTORY)


def _failed_cities(city: Column) -> Column:
    names = F.array_sort(F.collect_set(city))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def failed_locations(outcomes: DataFrame) -> DataFrame:
    """Per run with failures: how many outcomes failed and the failed city names, sorted."""
    c = classified(distinct_outcomes(outcomes)).where(F.col("outcome") != OK)
    return c.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("failed_count"),
        _failed_cities(F.col("city")).alias("failed_cities"),
    )


def requested_day(text) -> Column:
    """A requested range end typed as text: midnight of the day, NULL unless a real yyyy-MM-dd date."""
    return iso_date(trimmed(text)).cast("timestamp_ntz")


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Each run's audit fields: stamp, mode, requested range, rows extracted, status and message."""
    c = classified(distinct_outcomes(outcomes))
    ok = F.col("outcome") == OK
    per_run = c.groupBy("run_id").agg(
        F.max("fetched_at").alias("date_updated"),
        F.min("run_mode").alias("run_mode"),
        F.min(requested_day("requested_start")).alias("min_date_ran"),
        F.max(requested_day("requested_end")).alias("max_date_ran"),
        F.sum(F.when(ok, F.col("day_count")).otherwise(0)).cast("bigint").alias("__rows"),
        F.count_if(ok).alias("__ok"),
        F.count_if(~ok).alias("__failed"),
        _failed_cities(F.when(~ok, F.col("city"))).alias("__failed_cities"),
    )
    status = (
        F.when(F.col("__ok") == 0, F.lit(ERROR)).when(F.col("__failed") > 0, F.lit(WARNING)).otherwise(F.lit(SUCCESS))
    )
    message = (
        F.when(F.col("__ok") == 0, F.lit(ALL_FAILED_MESSAGE))
        .when(
            F.col("__failed") > 0,
            F.concat(F.lit(PARTIAL_PREFIX), F.coalesce(F.col("__failed_cities"), F.lit(""))),
        )
    )
    return per_run.select(
        "run_id",
        "date_updated",
        "run_mode",
        "min_date_ran",
        "max_date_ran",
        F.when(F.col("__ok") == 0, F.lit(0).cast("bigint")).otherwise(F.col("__rows")).alias("row_count"),
        status.alias("run_status"),
        message.alias("run_message"),
    )


def fetch_retry_stats(outcomes: DataFrame) -> DataFrame:
    """Per location: outcomes, permanent failures, retried successes, worst attempt count, failure rate."""
    d = distinct_outcomes(outcomes)
    failed = F.col("payload").isNull()
    per_city = d.groupBy("city").agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.count_if(failed).alias("failed"),
        F.count_if(~failed & (F.col("attempts") > 1)).alias("retried"),
        F.max("attempts").alias("max_attempts"),
    )
    return per_city.withColumn("failure_rate", F.col("failed") / F.col("outcomes"))


class RangeError(ValueError):
    """A requested date range is not a pair of real dates with start not after end."""


def requested_range(mode: str, as_of=None, start=None, end=None) -> tuple[dt.date, dt.date]:
    """The date range of a run: as_of to as_of + 7 for Auto, or a validated start and end for Manual."""
    def day(v, what):
        if isinstance(v, dt.datetime):
            return v.date()
        if isinstance(v, dt.date):
            return v
        try:
            return dt.datetime.strptime(re.fullmatch(r"\s*(\d{4}-\d{2}-\d{2})\s*", str(v), re.ASCII)[1], "%Y-%m-%d").date()
        except (TypeError, ValueError) as e:
            raise RangeError(f"{what} {v!r} is not a yyyy-MM-dd date") from e

    if mode == AUTO:
        first = day(as_of if as_of is not None else dt.datetime.now(dt.timezone.utc).date(), "as_of")
        return first, first + dt.timedelta(days=AUTO_DAYS_AHEAD)
    if mode == MANUAL:
        s, e = day(start, "start"), day(end, "end")
        if s > e:
            raise RangeError(f"start {s} is after end {e}")
        return s, e
    raise RangeError(f"unknown run mode {mode!r}")


def request_plan(locations: DataFrame, mode: str, as_of=None, start=None, end=None) -> DataFrame:
    """The fetch requests of a run: each distinct listed location with the requested range.

    The range is validated before any plan is built, so a bad manual range
    fails the job before a single request.
    """
    first, last = requested_range(mode, as_of, start, end)
    return locations.select("city", "lat", "lon").distinct().select(
        "city",
        "lat",
        "lon",
        F.lit(first).alias("start_date"),
        F.lit(last).alias("end_date"),
        F.lit(mode).alias("run_mode"),
    )


# Reference SQL in DuckDB, over the landed outcomes.
CLASSIFIED_SQL = """
SELECT *, CASE
    WHEN payload IS NULL THEN 'failed'
    WHEN NOT ok_json THEN 'unparseable'
    WHEN json_type(payload, '$.daily') IS NULL OR json_type(payload, '$.daily') = 'NULL' THEN 'no_daily'
    WHEN {ragged} THEN 'ragged'
    ELSE 'ok' END AS outcome
FROM (SELECT *, coalesce(try(json_valid(payload)) AND json_type(payload) = 'OBJECT', false) AS ok_json FROM {source})
"""

_RAGGED = " OR ".join(
    [f"coalesce(json_type(payload, '$.daily.{n}'), '') <> 'ARRAY'" for n in schemas.DAILY_ARRAYS]
    + [
        f"json_array_length(payload, '$.daily.{n}') <> json_array_length(payload, '$.daily.time')"
        for n in schemas.DAILY_ARRAYS[1:]
    ]
)


def classified_sql(source: str) -> str:
    return CLASSIFIED_SQL.format(ragged=_RAGGED, source=source)


PAYLOAD_VALIDATION_SQL = f"""
SELECT run_id, city, fetched_at, outcome,
  CASE WHEN outcome = 'ok' THEN CAST(json_array_length(payload, '$.daily.time') AS INT) END AS day_count
FROM ({classified_sql('fetch_outcomes')})
"""

QUARANTINE_REPORT_SQL = f"""
SELECT run_id, outcome AS reason, count(*) OVER (PARTITION BY run_id, outcome) AS reason_count,
  city, fetched_at, attempts, http_status, error, payload
FROM ({classified_sql('(SELECT DISTINCT * FROM fetch_outcomes)')}) WHERE outcome <> 'ok'
"""

FLATTEN_PAYLOADS_SQL = f"""
SELECT run_id, city, fetched_at,
  json_extract_string(payload, '$.daily.time[' || i || ']') AS "time",
  CAST(json_extract(payload, '$.daily.weather_code[' || i || ']') AS INT) AS weather_code,
  CAST(json_extract(payload, '$.daily.uv_index_max[' || i || ']') AS DOUBLE) AS uv_index_max,
  CAST(json_extract(payload, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_2m_max,
  CAST(json_extract(payload, '$.daily.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_2m_min,
  CAST(json_extract(payload, '$.daily.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_2m_mean,
  json_extract_string(payload, '$.daily.sunrise[' || i || ']') AS sunrise,
  json_extract_string(payload, '$.daily.sunset[' || i || ']') AS sunset,
  CAST(json_extract(payload, '$.daily.daylight_duration[' || i || ']') AS DOUBLE) AS daylight_duration,
  CAST(json_extract(payload, '$.daily.wind_gusts_10m_max[' || i || ']') AS DOUBLE) AS wind_gusts_10m_max,
  CAST(json_extract(payload, '$.daily.rain_sum[' || i || ']') AS DOUBLE) AS rain_sum
FROM (SELECT *, unnest(range(CAST(json_array_length(payload, '$.daily.time') AS BIGINT))) AS i
      FROM ({classified_sql('{source}')}) WHERE outcome = 'ok')
"""

EXTRACT_BATCH_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM fetch_outcomes), "
    "s AS (SELECT run_id, max(fetched_at) AS date_updated FROM d GROUP BY run_id) "
    "SELECT s.date_updated, f.\"time\", f.city, f.weather_code, "
    + ", ".join(
        f"CAST(f.{m} AS FLOAT) AS {m}" if ARRAY_TYPES[m] == "double" else f"f.{m}"
        for m in schemas.MEASURES
        if m != "weather_code"
    )
    + " FROM ("
    + FLATTEN_PAYLOADS_SQL.replace("{source}", "d")
    + ") f JOIN s USING (run_id)"
)

FAILED_LOCATIONS_SQL = f"""
SELECT run_id, count(*) AS failed_count,
  CASE WHEN count(city) > 0 THEN array_to_string(list_sort(list(DISTINCT city) FILTER (WHERE city IS NOT NULL)), ', ') END AS failed_cities
FROM ({classified_sql('(SELECT DISTINCT * FROM fetch_outcomes)')}) WHERE outcome <> 'ok' GROUP BY run_id
"""

_TRIM_SQL = "regexp_replace({c}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
_DAY_SQL = (
    "CAST(CASE WHEN regexp_full_match(" + _TRIM_SQL + ", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN TRY_CAST(" + _TRIM_SQL + " AS DATE) END AS TIMESTAMP)"
)

RUN_SUMMARY_SQL = f"""
WITH c AS (SELECT *, CASE WHEN outcome = 'ok' THEN json_array_length(payload, '$.daily.time') END AS day_count
           FROM ({classified_sql('(SELECT DISTINCT * FROM fetch_outcomes)')})),
r AS (SELECT run_id, max(fetched_at) AS date_updated, min(run_mode) AS run_mode,
        min({_DAY_SQL.format(c='requested_start')}) AS min_date_ran,
        max({_DAY_SQL.format(c='requested_end')}) AS max_date_ran,
        CAST(coalesce(sum(day_count) FILTER (WHERE outcome = 'ok'), 0) AS BIGINT) AS rows_,
        count(*) FILTER (WHERE outcome = 'ok') AS ok_, count(*) FILTER (WHERE outcome <> 'ok') AS failed_,
        array_to_string(list_sort(list(DISTINCT city) FILTER (WHERE outcome <> 'ok' AND city IS NOT NULL)), ', ') AS cities_
      FROM c GROUP BY run_id)
SELECT run_id, date_updated, run_mode, min_date_ran, max_date_ran,
  CASE WHEN ok_ = 0 THEN 0 ELSE rows_ END AS row_count,
  CASE WHEN ok_ = 0 THEN 'Error' WHEN failed_ > 0 THEN 'Warning' ELSE 'Success' END AS run_status,
  CASE WHEN ok_ = 0 THEN 'All locations failed to extract'
       WHEN failed_ > 0 THEN 'Partial success. Failed cities: ' || coalesce(cities_, '') END AS run_message
FROM r
"""

FETCH_RETRY_STATS_SQL = """
SELECT city, count(*) AS outcomes, count(*) FILTER (WHERE payload IS NULL) AS failed,
  count(*) FILTER (WHERE payload IS NOT NULL AND attempts > 1) AS retried, max(attempts) AS max_attempts,
  count(*) FILTER (WHERE payload IS NULL) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM fetch_outcomes) GROUP BY city
"""
