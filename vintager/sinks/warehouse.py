"""A warehouse of layered Parquet tables under one folder.

Layers are folders named `raw`, `seeds`, `marts`, `test_failures` and `main`
(the run log); the staging model is a view, never stored. Tables are path
based, so no metastore is needed, and every read uses the declared schema.

- The raw history is append-only and partitioned by UTC pull date; appends
  match columns by name and never deduplicate. One small file names the folders
  that make up the live history, the archive and what was withdrawn. Compaction,
  archiving and withdrawal first write whole new folders and then replace that
  file in one step, so readers see all of a change or nothing of it, and a
  job that stops midway loses nothing. A stored history of another owner can be
  read in place, without a copy. Rows that a stream brings lie in a live folder of
  their own, by run, because outcomes that land late change their run's stamp.
- The current-row table (newest raw row per key) is partitioned by forecast
  month and merged in place: a batch rewrites only the months it touches.
- Dimensions (locations, the code seed) are replaced wholesale.
- The mart is fully replaced on each build, partitioned by forecast month.
- Check failures are stored one table per check, replaced each build.

Spark's file commit protocol makes each write all-or-nothing at job level, so a
lost executor costs a retried task, not a half-written append.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintager import schemas
from vintager.functions import clock
from vintager.functions.columns import iso_date
from vintager.operators import mart as mart_ops
from vintager.operators import ingest, spelling, staging, versions
from vintager.session import fresh_folder, path_exists, read_text, write_text
from vintager.streaming.common import overwrite_partitions
from vintager.streaming.volume import fingerprint

LAYERS = ("raw", "staging", "marts", "seeds", "test_failures", "main")

HISTORY = ("raw", "pull_history")
HISTORY_POINTER = ("raw", "_pull_history_location")
CURRENT = ("marts", "current_rows")
CURRENT_STATE = ("marts", "_current_rows_state")
COMPLETE, BEHIND = "complete", "behind"
OUTCOMES = ("raw", "fetch_outcomes")
QUARANTINE = ("raw", "quarantine")
LOCATIONS = ("raw", "locations")
CODES = ("seeds", "weather_codes")
MART = ("marts", "weather_forecast")
RUN_LOG = ("main", "run_history_log")

ROWS_A_TASK = 250_000  # of the history, that one task holds to drop repeats


def _with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of `schema` with one more field (StructType.add would change the original)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])


def _balanced(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    The rebalance hint hash-partitions by the column, and adaptive execution
    then coalesces small partitions and splits oversized ones, so each output
    folder gets a few well-sized files rather than one file per task.
    """
    return df.hint("rebalance", partition_column)


def _by_pull_date(rows: DataFrame) -> DataFrame:
    return _balanced(rows.withColumn("pull_date", clock.utc_date("date_updated")), "pull_date")


def _forecast_month() -> Column:
    """`yyyy-MM` of the forecast day text, the partition of the current-row table."""
    return F.date_format(iso_date("time"), "yyyy-MM")


def _in_months(month: Column, months: list) -> Column:
    picked = month.isin([m for m in months if m is not None])
    return picked | month.isNull() if None in months else picked


def _micros(instant: dt.datetime) -> int:
    """Epoch microseconds of an instant; one without a zone is taken as UTC."""
    instant = instant if instant.tzinfo else instant.replace(tzinfo=dt.timezone.utc)
    return (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _outside(start: int | None, end: int) -> Column:
    """Rows stamped before `start` or from `end` on (epoch microseconds), by folder and by stamp."""
    first, last = F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end))
    later = (F.col("pull_date") >= clock.utc_date(last)) & (F.col("date_updated") >= last)
    return later if start is None else (F.col("pull_date") <= clock.utc_date(first)) & (F.col("date_updated") < first) | later


class HistoryError(RuntimeError):
    """A new version of the history doesn't hold what it should; readers keep the old one."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The history as last read. Reading it lists every pull-date folder, so
        # one DataFrame is kept until the next write changes the folders.
        self._history: DataFrame | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder of the session's workspace."""
        return cls(spark, fresh_folder(spark, purpose))

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}"

    def _exists(self, where: tuple[str, str]) -> bool:
        return path_exists(self.spark, self.path(*where))

    def _version(self) -> dict[str, list[dict]]:
        """The folders of the current version of the history, by what they hold: live, archived or withdrawn rows.

        `without` lists periods of stamps whose rows now lie elsewhere.
        """
        pointed = read_text(self.spark, self.path(*HISTORY_POINTER))
        if pointed is None:
            pointed = self.path(*HISTORY)
        if not pointed.strip():
            raise RuntimeError(f"{self.path(*HISTORY_POINTER)} names no folder; write the history's current folder into it")
        if pointed.startswith("{"):
            return json.loads(pointed)
        return {"live": [{"path": pointed.strip()}], "archived": [], "withdrawn": []}

    def _switch(self, version: dict[str, list[dict]]) -> None:
        """Make readers use another version of the history, in one step."""
        write_text(self.spark, self.path(*HISTORY_POINTER), json.dumps(version))
        self._history = None

    def _fresh_history(self, purpose: str) -> str:
        return f"{self.path(*HISTORY)}-{purpose}-{uuid.uuid4().hex[:12]}"

    def _created(self, path: str) -> str:
        """Create an empty, typed and partitioned history table at `path`."""
        empty = self.spark.createDataFrame([], _with_field(schemas.HISTORY, "pull_date", T.DateType()))
        empty.write.mode("overwrite").partitionBy("pull_date").parquet(path)
        return path

    def history_location(self) -> str:
        """The folder of the current version of the raw history that appends go to."""
        return self._version()["live"][-1]["path"]

    def _read(self, where, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(*where))

    # Raw history

    def ensure_history(self) -> None:
        """Create the raw layer and the typed, partitioned history table if absent."""
        if not path_exists(self.spark, self.history_location()):
            self._created(self.history_location())

    def history(self) -> DataFrame:
        """The raw history; a filter on `pull_date` prunes partitions."""
        if self._history is None:
            self.ensure_history()
            self._history = self._rows_of(self._version()["live"])
        return self._history

    def _rows_of(self, folders: list[dict]) -> DataFrame:
        schema, rows = _with_field(schemas.HISTORY, "pull_date", T.DateType()), None
        for folder in folders:
            if folder.get("foreign"):
                part = self.spark.read.parquet(folder["path"]).to(schemas.HISTORY)
                part = part.withColumn("pull_date", clock.utc_date("date_updated"))
            elif folder.get("by_run"):
                part = self.spark.read.schema(_with_field(schemas.HISTORY, "run_id", T.LongType())).parquet(folder["path"])
                part = part.drop("run_id").withColumn("pull_date", clock.utc_date("date_updated"))
            else:
                part = self.spark.read.schema(schema).parquet(folder["path"])
            for start, end in folder.get("without", ()):
                part = part.where(_outside(start, end))
            rows = part if rows is None else rows.unionByName(part)
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def whole_history(self) -> DataFrame:
        """Live and archived rows together, for time travel to any instant."""
        self.ensure_history()
        version = self._version()
        return self._rows_of(version["live"] + version["archived"])

    def archived_history(self) -> DataFrame:
        return self._rows_of(self._version()["archived"]).select(*schemas.HISTORY_COLUMNS)

    def withdrawn_history(self) -> DataFrame:
        """Rows taken out of the history; appending them loads them again."""
        return self._rows_of(self._version()["withdrawn"]).select(*schemas.HISTORY_COLUMNS)

    def adopt_history(self, path: str) -> None:
        """Take a stored history table as the beginning of this one. It is read where it is and never written."""
        self.mark_current(BEHIND)
        version = self._version()
        self._switch({**version, "live": [{"path": path, "foreign": True}, {"path": self._created(self._fresh_history("appended"))}]})

    def raw_history(self) -> DataFrame:
        return self.history().select(*schemas.HISTORY_COLUMNS)

    def append_history(self, batch: DataFrame) -> bool:
        """Append a batch by column name, never deduplicating; nothing is written for an empty batch."""
        self.ensure_history()
        rows = batch.select(*schemas.HISTORY_COLUMNS).to(schemas.HISTORY)
        if rows.isEmpty():  # stops at the first row
            return False
        self.mark_current(BEHIND)
        self._write_history(_by_pull_date(rows), self.history_location(), "append")
        self._history = None
        return True

    def _write_history(self, rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
        """Write rows by pull date, from the tasks that they are dealt out to."""
        rows.withColumn("pull_date", clock.utc_date("date_updated")).write.mode(mode).partitionBy("pull_date").parquet(path)

    def _streamed(self) -> list[dict]:
        return [folder for folder in self._version()["live"] if folder.get("by_run")]

    def streamed_history(self) -> DataFrame:
        """The live rows of streamed runs."""
        return self._rows_of(self._streamed()).select(*schemas.HISTORY_COLUMNS)

    def replace_streamed_runs(self, rows: DataFrame) -> None:
        """Put the rows of whole runs, with their `run_id`, in place of what was streamed of these runs before.

        All other rows stay as they are. Once the history was compacted or respelled,
        runs streamed before are like any other rows: if more of such a run lands,
        its rows are added with the new stamp, as newer versions.
        """
        self.ensure_history()
        if not self._streamed():
            path, version = self._fresh_history("streamed"), self._version()
            rows.where("false").write.partitionBy("run_id").parquet(path)
            self._switch({**version, "live": [{"path": path, "by_run": True}, *version["live"]]})
        self.mark_current(BEHIND)
        overwrite_partitions(rows, self._streamed()[0]["path"], "run_id")
        self._history = None

    def compact_history(self) -> DataFrame:
        """Rewrite the live history without exact repeated rows, as a new version, and switch to it.

        Rows are dealt out by ranges of stamps, so that copies meet and each task writes few
        dates. A larger history takes more tasks, not larger ones, and one large batch is
        divided by city and day. Before the switch every distinct row of the old version is looked up in
        the new one by 128 bits of fingerprints. Returns that proof, a row per pull date: rows and distinct
        rows before, rows after, and missing rows. If any row is missing or doubled,
        `HistoryError` is raised and readers keep the old version. Its folders are left in place.
        """
        old, target = self.raw_history(), self._fresh_history("compacted")
        tasks = old.count() // ROWS_A_TASK + 1
        self._write_history(old.repartitionByRange(tasks, "date_updated", *versions.RAW_KEY).distinct(), target)
        new = self._rows_of([{"path": target}]).select(*schemas.HISTORY_COLUMNS)
        row = [clock.utc_date("date_updated").alias("pull_date"), *(f.alias(n) for n, f in zip(("fp1", "fp2"), fingerprint(schemas.HISTORY_COLUMNS)))]
        both = old.select(*row, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(new.select(*row, F.lit(0).alias("old"), F.lit(1).alias("new")))
        each = both.groupBy("pull_date", "fp1", "fp2").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
        proof = each.groupBy("pull_date").agg(
            F.sum("old").alias("rows_before"),
            F.count_if(F.col("old") > 0).alias("distinct_rows"),
            F.sum("new").alias("rows_after"),
            F.count_if((F.col("old") > 0) & (F.col("new") == 0)).alias("missing_rows"),
        )
        path = self._fresh_history("proof")
        proof.write.parquet(path)
        proof = self.spark.read.schema(proof.schema).parquet(path)
        if not proof.where("missing_rows > 0 OR rows_after <> distinct_rows").isEmpty():
            raise HistoryError(f"{target} doesn't hold each row once; see {path}")
        self._switch({**self._version(), "live": [{"path": target}]})
        return proof

    def respell_history(self, names: DataFrame) -> DataFrame:
        """Give every row of the history, archived and withdrawn ones too, the spelling that `names` keeps for its city.

        Writes new folders and switches to them in one step, once a fingerprint per pull
        date shows that all else is as before. Returns the live rows with the
        text each had before in `old_city`.
        """
        self.ensure_history()
        old, new = self._version(), {}
        plain = [c for c in schemas.HISTORY_COLUMNS if c != "city"]
        print_of = lambda rows: rows.groupBy(clock.utc_date("date_updated").alias("pull_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*plain).cast("decimal(38,0)")).alias("print")
        )
        for kind, folders in old.items():
            new[kind] = [{"path": self._fresh_history("respelled")}] if folders else []
            if folders:
                before, target = self._rows_of(folders).select(*schemas.HISTORY_COLUMNS), new[kind][0]["path"]
                self._created(target)
                self._write_history(_by_pull_date(spelling.respelled(before, names)), target, "append")
                if not print_of(before).exceptAll(print_of(self._rows_of(new[kind]))).isEmpty():
                    raise HistoryError(f"{target} doesn't hold the rows that it should")
        self.mark_current(BEHIND)
        self._switch(new)
        schema = _with_field(schemas.HISTORY, "old_city", T.StringType())
        return self.spark.read.schema(schema).parquet(new["live"][0]["path"]).select(*schema.fieldNames())

    def _set_aside(self, start: int | None, end: int, moved: list[dict], stay: list[dict], to: str) -> None:
        """Take a period of stamps out of the live folders. Its rows lie in `moved` now, and in `stay` if they remain live."""
        version = self._version()
        live = [{**folder, "without": [*folder.get("without", ()), [start, end]]} for folder in version["live"]]
        live += [*stay, {"path": self._created(self._fresh_history("appended"))}]
        self._switch({**version, "live": live, to: version[to] + moved})

    def archive_history(self, cutoff: dt.datetime) -> None:
        """Move superseded rows stamped before `cutoff` from the live history to the archive.

        A row is superseded when its (city, time) has a later stamp, so the
        current rows stay, with all ties. Only rows before the cutoff are rewritten.
        """
        end = _micros(cutoff)
        rows, key = self.raw_history(), versions.RAW_KEY
        newest = rows.groupBy(*(F.col(k).alias(f"of_{k}") for k in key)).agg(F.max("date_updated").alias("newest"))
        old = rows.where(F.col("date_updated") < F.timestamp_micros(F.lit(end)))
        old = old.join(newest, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in key])
        placed = old.withColumn("place", F.when(F.col("date_updated") < F.col("newest"), "archive").otherwise("live"))
        placed = placed.select(*schemas.HISTORY_COLUMNS, "place").withColumn("pull_date", clock.utc_date("date_updated"))
        target = self._fresh_history("archived")
        _balanced(placed, "pull_date").write.partitionBy("place", "pull_date").parquet(target)
        moved, stay = ([{"path": p}] if path_exists(self.spark, p := f"{target}/place={place}") else [] for place in ("archive", "live"))
        if moved:
            self._set_aside(None, end, moved, stay, "archived")

    def withdraw_history(self, start: dt.datetime, end: dt.datetime) -> None:
        """Take all live rows stamped from `start` up to, not including, `end` out of the history, and keep them aside."""
        first, last = _micros(start), _micros(end)
        stamp, target = F.col("date_updated"), self._fresh_history("withdrawn")
        taken = self.history().where(~_outside(first, last)).select(*schemas.HISTORY_COLUMNS)
        taken = taken.where((stamp >= F.timestamp_micros(F.lit(first))) & (stamp < F.timestamp_micros(F.lit(last))))
        self._write_history(_by_pull_date(taken), target)
        moved = [{"path": target}]
        if not self._rows_of(moved).isEmpty():
            self.mark_current(BEHIND)
            self._set_aside(first, last, moved, [], "withdrawn")

    # Current rows, merged in place

    def _current_schema(self) -> T.StructType:
        return _with_field(schemas.HISTORY, "forecast_month", T.StringType())

    def has_current(self) -> bool:
        return self._exists(CURRENT)

    def current_is_complete(self) -> bool:
        """Whether the current-row table and the mart hold everything appended and the lookup as it is now."""
        return self.has_current() and read_text(self.spark, self.path(*CURRENT_STATE)) == COMPLETE

    def mark_current(self, state: str) -> None:
        """Record `BEHIND` before a change that the current rows or the mart must follow, `COMPLETE` once they have."""
        if self.has_current():
            write_text(self.spark, self.path(*CURRENT_STATE), state)

    def months_of(self, batch: DataFrame) -> list:
        """The forecast months (`yyyy-MM`, or None) a batch of raw rows touches."""
        return [r["m"] for r in batch.select(_forecast_month().alias("m")).distinct().collect()]

    def current_rows_in(self, months: list) -> DataFrame:
        """Current rows of the given forecast months only (partition pruned)."""
        stored = self.spark.read.schema(self._current_schema()).parquet(self.path(*CURRENT))
        return stored.where(_in_months(F.col("forecast_month"), months)).select(*schemas.HISTORY_COLUMNS)

    def current_rows(self) -> DataFrame:
        return self.spark.read.schema(self._current_schema()).parquet(self.path(*CURRENT)).select(
            *schemas.HISTORY_COLUMNS
        )

    def replace_current(self, rows: DataFrame) -> DataFrame:
        """Replace the whole current-row table (one row per (city, time))."""
        monthly = rows.select(*schemas.HISTORY_COLUMNS).withColumn("forecast_month", _forecast_month())
        _balanced(monthly, "forecast_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("forecast_month").parquet(
            self.path(*CURRENT)
        )
        return self.current_rows()

    def upsert_current(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of raw rows into the current-row table, rewriting only the months it touches.

        Merging the same batch again changes nothing.
        """
        months = self.months_of(batch)
        if not months:
            return self.current_rows()
        if self._exists(CURRENT):
            existing = self.current_rows_in(months)
        else:
            existing = self.spark.createDataFrame([], schemas.HISTORY)
        merged = versions.merge_current(existing, batch).withColumn("forecast_month", _forecast_month())
        (
            _balanced(merged, "forecast_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("forecast_month")
            .parquet(self.path(*CURRENT))
        )
        return self.current_rows()

    # Quarantine

    def quarantine(self, outcomes: DataFrame) -> DataFrame:
        """Append the outcome rows whose document cannot be loaded, with their reason and payload."""
        bad = ingest.quarantine(outcomes)
        bad.write.mode("append").parquet(self.path(*QUARANTINE))
        return self.quarantined()

    def quarantined(self) -> DataFrame:
        """Everything quarantined so far, by any session."""
        return self._read(QUARANTINE, _with_field(schemas.FETCH_OUTCOMES, "outcome", T.StringType()))

    # Dimensions

    def replace_locations(self, rows: DataFrame) -> DataFrame:
        """Replace the locations dimension wholesale with `rows` (repeats and NULLs kept)."""
        rows.select(*schemas.LOCATIONS.fieldNames()).to(schemas.LOCATIONS).write.mode("overwrite").parquet(
            self.path(*LOCATIONS)
        )
        return self.locations()

    def locations(self) -> DataFrame:
        return self._read(LOCATIONS, schemas.LOCATIONS)

    def load_codes(self, codes: DataFrame) -> DataFrame:
        """Validate the code seed and replace the lookup table; a bad seed writes nothing."""
        clean = mart_ops.seed_load(codes)
        self.mark_current(BEHIND)
        clean.write.mode("overwrite").parquet(self.path(*CODES))
        return self.codes()

    def codes(self) -> DataFrame:
        return self._read(CODES, schemas.WEATHER_CODES)

    # Mart and check failures

    def replace_mart(self, mart: DataFrame) -> DataFrame:
        """Fully replace the mart, partitioned by forecast month."""
        month = F.date_format(F.col("forecast_date"), "yyyy-MM")
        rows = mart.select(*mart_ops.MART_COLUMNS).to(schemas.MART)
        monthly = rows.withColumn("forecast_month", month)
        _balanced(monthly, "forecast_month").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("forecast_month").parquet(
            self.path(*MART)
        )
        return self.mart()

    def replace_mart_months(self, rows: DataFrame) -> DataFrame:
        """Replace only the forecast months of the mart that `rows` covers."""
        month = F.date_format(F.col("forecast_date"), "yyyy-MM")
        rows = rows.select(*mart_ops.MART_COLUMNS).to(schemas.MART)
        (
            _balanced(rows.withColumn("forecast_month", month), "forecast_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("forecast_month")
            .parquet(self.path(*MART))
        )
        return self.mart()

    def mart(self) -> DataFrame:
        """The stored mart; a filter on `forecast_month` prunes month folders."""
        schema = _with_field(schemas.MART, "forecast_month", T.StringType())
        return self.spark.read.schema(schema).parquet(self.path(*MART)).select(*mart_ops.MART_COLUMNS)

    def store_failures(self, check: str, rows: DataFrame) -> DataFrame:
        """Replace the failure table of one check and return what it holds."""
        rows.write.mode("overwrite").parquet(self.path("test_failures", check))
        return self.spark.read.schema(rows.schema).parquet(self.path("test_failures", check))

    # Tables derived from the history

    def derived(self, name: str, rows: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Replace (or with mode "append" extend) a table derived from the history, and return what it holds."""
        rows.write.mode(mode).parquet(self.path("marts", name))
        return self.spark.read.schema(rows.schema).parquet(self.path("marts", name))

    # Views

    def publish_staging(self, name: str = "forecast_staging") -> DataFrame:
        """Publish the staging model over the current history as a session view."""
        stg = staging.forecast_staging(self.raw_history())
        stg.createOrReplaceTempView(name)
        return stg

    def publish_run_log_view(self, name: str = "run_history_log_view") -> DataFrame:
        """Publish the run log with UTC and Pacific wall clocks as a session view."""
        from vintager.operators.runlog import run_log_view

        view = run_log_view(self.run_log())
        view.createOrReplaceTempView(name)
        return view

    # Run log

    def append_run_log(self, rows: DataFrame) -> DataFrame:
        """Append to the run log; returns the rows that it gained, as stored."""
        before = set(self.run_log().inputFiles()) if self._exists(RUN_LOG) else set()
        rows.select(*schemas.RUN_LOG.fieldNames()).to(schemas.RUN_LOG).write.mode("append").parquet(self.path(*RUN_LOG))
        gained = sorted(set(self.run_log().inputFiles()) - before)
        return self.spark.read.schema(schemas.RUN_LOG).parquet(*gained) if gained else self.run_log().where("false")

    def run_log(self) -> DataFrame:
        return self._read(RUN_LOG, schemas.RUN_LOG)
