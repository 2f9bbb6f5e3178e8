"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables.

Values are normalised before comparing: instants and wall clocks become epoch
microseconds, dates ISO texts, doubles are rounded to 6 decimals and decimals
compare by value. Rows compare as multisets unless the order is asked for.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("pull_history", "locations", "weather_codes", "fetch_outcomes", "run_log")

_EPOCH = dt.datetime(1970, 1, 1)
_EPOCH_TZ = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return (v - _EPOCH_TZ) // dt.timedelta(microseconds=1)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    ntz = [isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields]
    out = []
    for r in df.select(*cols).collect():
        out.append(
            tuple(_norm(dt.datetime.fromisoformat(v) if (is_ntz and v is not None) else v) for v, is_ntz in zip(r, ntz))
        )
    return out


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duck(root)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_matches(df: DataFrame, root: str, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(root, sql)
    if ordered:
        assert got == want, _diff(Counter(got), Counter(want))
    else:
        g, w = Counter(got), Counter(want)
        assert g == w, _diff(g, w)
    return len(got)


def _diff(g: Counter, w: Counter) -> str:
    extra = list((g - w).items())[:5]
    missing = list((w - g).items())[:5]
    return f"{sum(g.values())} rows vs {sum(w.values())}; extra {extra}; missing {missing}"
