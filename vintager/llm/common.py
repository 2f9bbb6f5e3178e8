"""Helpers shared by the text operators: stored intermediate tables, Arrow tasks and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vintager.session import fresh_folder, ship_package


PYTHON_BYTES = 4_000_000  # of rows that are Python values at a time


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write an intermediate table to the shared workspace and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before them.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(hashed: F.Column, share: float) -> F.Column:
    """True for about this share of evenly spread 64-bit hashes, however small it is."""
    return hashed < F.lit(int(share * 2**64) - 2**63) if share < 1 else F.lit(True)


def map_rows(df: DataFrame, schema: str | StructType, rows: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]], untouched: tuple[str, ...] = ()) -> DataFrame:
    """Run Python over each partition of `df`, one Arrow batch of columns at a time.

    `rows` gets an iterator of {column: values} and yields {column: values}
    laid out as `schema`. Only a few megabytes of rows become Python values at
    a time. Columns named in `untouched` stay Arrow arrays, to be passed on whole.
    """
    ship_package(df.sparkSession)

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
        for batch in batches:
            step = max(1, batch.num_rows * PYTHON_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                yield {c: part[c] if c in untouched else part[c].to_pylist() for c in part.schema.names}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in rows(values(batches)):
            yield pa.RecordBatch.from_pydict(out, schema=layout)

    layout = to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))
    return df.mapInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, root), root being the smallest reachable node.

    `edges` has columns `a` and `b`; nodes without an edge to another node are
    not returned. Each round hangs every node's neighbours under the smallest
    of them, first the larger neighbours and then the smaller ones, until only
    stars are left. This takes a number of rounds that grows with the
    logarithm of the longest chain. A round moves edges, never whole
    neighbourhoods. The smallest neighbours are joined as a stored table, so that
    Spark can split the edges of a node that a third of them touch.
    """
    stars = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges"
    )
    before = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or after[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = after
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.distinct(), "larger")
        least = stored(larger.groupBy("a").agg(F.min("b").alias("m")), "least")
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
