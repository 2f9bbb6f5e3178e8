"""Fetch forecast documents per location in parallel and land every outcome once.

A request table (one row per location and date range, see
`operators.ingest.request_plan`) is spread over partitions; the number of
partitions sets how many fetches run at once. Each task calls the forecast
service for its rows with up to three attempts, a timeout per attempt and a
pause between attempts, and emits one outcome row per request: attempts made,
the last HTTP status, the last error, when it finished and the response text
(NULL when every attempt failed). A failed location never fails the task.

Fetching has side effects and Spark may evaluate a plan more than once, so the
outcomes are written to a table as soon as they are fetched (`land_outcomes`)
and everything downstream reads that table. The transport is a parameter: any
picklable callable `(url, timeout) -> (status, text)`; tests pass one that
makes up documents, and production uses `http_transport`.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintager import schemas
from vintager.session import ship_package

# The public forecast service queried by default, and the daily measures asked for.
DEFAULT_URL = "https://api.open-meteo.com/v1/forecast"
ATTEMPTS = 3
TIMEOUT_SECONDS = 10.0
RETRY_DELAY_SECONDS = 5.0

Transport = Callable[[str, float], tuple]


def http_transport(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET `url`; returns (status, body). Raises on network errors and timeouts."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, None


def request_url(base_url: str, lat, lon, start: dt.date, end: dt.date) -> str:
    query = {
        "latitude": lat,
        "longitude": lon,
        "daily": ",".join(schemas.MEASURES),
        "start_date": str(start),
        "end_date": str(end),
    }
    return f"{base_url}?{urllib.parse.urlencode(query)}"


def fetch_one(transport: Transport, url: str, attempts: int, timeout: float, delay: float):
    """Call the service up to `attempts` times; returns (attempts made, status, error, body)."""
    status = error = None
    for attempt in range(1, attempts + 1):
        try:
            status, body = transport(url, timeout)
            if status < 400 and body is not None:
                return attempt, status, None, body
            error = f"{status} Server Error for url: {url}"
        except Exception as e:
            status, error = None, f"{type(e).__name__}: {e}"
        if attempt < attempts and delay > 0:
            time.sleep(delay)
    return attempts, status, error, None


def _fetch_partitions(run_id: int, transport: Transport, base_url: str, attempts: int, timeout: float, delay: float, threads: int):
    def outcome(r) -> dict:
        url = request_url(base_url, r.lat, r.lon, r.start_date, r.end_date)
        made, status, error, body = fetch_one(transport, url, attempts, timeout, delay)
        return {
            "run_id": run_id,
            "run_mode": r.run_mode,
            "requested_start": str(r.start_date),
            "requested_end": str(r.end_date),
            "city": r.city,
            "lat": r.lat,
            "lon": r.lon,
            "attempts": made,
            "http_status": status,
            "error": error,
            "fetched_at": pd.Timestamp.now(tz="UTC"),
            "payload": body,
        }

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            with ThreadPoolExecutor(threads) as pool:  # one that waits for a dead location doesn't hold up the others
                rows = list(pool.map(outcome, pdf.itertuples(index=False)))
            out = pd.DataFrame(rows, columns=schemas.FETCH_OUTCOMES.fieldNames())
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return fetch


def fetch_forecasts(
    requests: DataFrame,
    run_id: int,
    transport: Transport = http_transport,
    base_url: str = DEFAULT_URL,
    attempts: int = ATTEMPTS,
    timeout: float = TIMEOUT_SECONDS,
    retry_delay: float = RETRY_DELAY_SECONDS,
    parallelism: int | None = None,
    threads: int = 8,
) -> DataFrame:
    """The outcome of one fetch per request row, computed on executors, `threads` at a time in each task (lazy: land it once)."""
    spark = requests.sparkSession
    ship_package(spark)
    n = parallelism or spark.sparkContext.defaultParallelism
    spread = requests.select("city", "lat", "lon", "start_date", "end_date", "run_mode").repartition(n)
    fn = _fetch_partitions(int(run_id), transport, base_url, attempts, timeout, retry_delay, threads)
    return spread.mapInPandas(fn, schemas.FETCH_OUTCOMES)


def land_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Write fetched outcomes once (appending to the landing table) and return the landed rows."""
    outcomes.write.mode("append").parquet(path)
    return outcomes.sparkSession.read.schema(schemas.FETCH_OUTCOMES).parquet(path)


def recorded_outcomes(requests: DataFrame, run_id: int, replies: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """The outcomes of `requests` when recorded `replies` stand for the service.

    The replies to a request are those for its coordinates and range, in the
    order they ended, exact repeats counted once. They are taken until one has
    a status below 400, `attempts` at most.
    """
    request = ["lat", "lon", "start_date", "end_date"]
    in_order = Window.partitionBy(*request).orderBy("ended_at", "http_status", "body")
    tried = replies.distinct().withColumn("attempts", F.row_number().over(in_order)).where(F.col("attempts") <= attempts)
    good = F.col("http_status") < 400
    first_good_or_last = F.when(good, F.col("attempts")).otherwise(2 * attempts - F.col("attempts"))
    taken = tried.groupBy(*request).agg(
        F.min_by(F.struct("attempts", "http_status", "ended_at", "body"), first_good_or_last).alias("reply")
    )
    status = F.col("reply.http_status")
    error = F.when(status.isNull(), F.lit("No reply")).when(status >= 400, F.concat(status.cast("string"), F.lit(" Server Error")))
    return requests.join(taken, request, "left").select(
        F.lit(int(run_id)).cast("long").alias("run_id"),
        "run_mode",
        F.col("start_date").cast("string").alias("requested_start"),
        F.col("end_date").cast("string").alias("requested_end"),
        "city",
        "lat",
        "lon",
        F.coalesce("reply.attempts", F.lit(0)).alias("attempts"),
        status.alias("http_status"),
        error.alias("error"),
        F.col("reply.ended_at").alias("fetched_at"),
        F.when(status < 400, F.col("reply.body")).alias("payload"),
    )


def outcomes_of_ranges(locations: DataFrame, ranges: list[tuple[dt.date, dt.date]], outcomes: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Query the forecast service like a table: each distinct listed location's outcome for each date range.

    `outcomes` takes (requests, run id), as `fetch_forecasts` and `recorded_outcomes` do.
    """
    spans = F.array(*(F.struct(F.lit(a).alias("start_date"), F.lit(b).alias("end_date")) for a, b in sorted(set(ranges))))
    requests = locations.select("city", "lat", "lon").distinct().withColumn("span", F.explode(spans))
    requests = requests.select("city", "lat", "lon", "span.*", F.lit("Manual").alias("run_mode"))
    return outcomes(requests, 0).select(
        "city",
        "lat",
        "lon",
        F.col("requested_start").cast("date").alias("start_date"),
        F.col("requested_end").cast("date").alias("end_date"),
        "attempts",
        "http_status",
        "error",
        "fetched_at",
        "payload",
    )
