"""Sharding through virtual slots: documents hash into thousands of fixed slots, and a small map places slots on shards.

A document's slot depends on its id alone and never changes. The map holds
one row per slot, so it can be balanced by the bytes measured in each slot,
stored as a new version, and edited later by moving a few slots instead of
dealing out all documents anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.llm.common import stored
from vintager.session import path_exists

SLOTS = 8192
ROW_OVERHEAD = 8  # bytes that a row takes besides its text


def text_bytes(text) -> F.Column:
    """UTF-8 bytes of a text plus the row's overhead; a null text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(ROW_OVERHEAD)


def slot_of(key, slots: int = SLOTS) -> F.Column:
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")


def balance(loads: dict[int, int], shards: int) -> dict[int, int]:
    """Place every slot on a shard, largest first, each on the shard with the fewest bytes so far."""
    heap = [(0, 0, shard) for shard in range(shards)]
    placed = {}
    for slot, size in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        total, count, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (total + size, count + 1, shard))
    return placed


def rebalance(placed: dict[int, int], loads: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for new loads or a new number of shards, moving as few slots as it takes.

    New slots and slots of shards that are gone go to the emptiest shards.
    Then slots move from the fullest shard to the emptiest until the two are
    within `tolerance` of the mean, or no single move helps.
    """
    out = {slot: shard for slot, shard in placed.items() if shard < shards and slot in loads}
    totals = [0] * shards
    for slot, shard in out.items():
        totals[shard] += loads[slot]
    for slot in sorted(loads.keys() - out.keys(), key=lambda s: (-loads[s], s)):
        out[slot] = totals.index(min(totals))
        totals[out[slot]] += loads[slot]
    held = [set() for _ in range(shards)]
    for slot, shard in out.items():
        held[shard].add(slot)
    mean = sum(totals) / shards
    while (gap := max(totals) - min(totals)) > tolerance * mean:
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        slot = min(held[full], key=lambda s: (abs(loads[s] - gap / 2), s))
        if not 0 < loads[slot] < gap:
            break
        held[full].remove(slot)
        held[empty].add(slot)
        out[slot] = empty
        totals[full] -= loads[slot]
        totals[empty] += loads[slot]
    return out


def save_map(spark: SparkSession, folder: str, placed: dict[int, int], version: int) -> None:
    """Store a slot map as a new version; a stored version is never overwritten."""
    spark.createDataFrame(sorted(placed.items()), "slot int, shard int").coalesce(1).write.parquet(
        f"{folder}/version={version}"
    )


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """A stored version of the slot map (at most one row per slot)."""
    if not path_exists(spark, path := f"{folder}/version={version}"):
        raise FileNotFoundError(path)
    return {row["slot"]: row["shard"] for row in spark.read.parquet(path).collect()}


def newest_version(spark: SparkSession, folder: str) -> int:
    """The newest stored version of the slot map, 0 if there is none."""
    return spark.read.parquet(folder).agg(F.max("version")).first()[0] if path_exists(spark, folder) else 0


def slot_loads(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> dict[int, int]:
    """Bytes per slot: one number for each of the fixed slots that holds documents."""
    sizes = documents.select(slot_of(F.col(id_col), slots).alias("slot"), text_bytes(F.col(text_col)).alias("size"))
    return {row["slot"]: row["bytes"] for row in sizes.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}


def assign_shards(
    documents: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = SLOTS,
    maps: str | None = None,
) -> DataFrame:
    """One row per document: its size, text checksum, virtual slot, shard, and place within the shard.

    Returns `id_col`, size, text_crc32, virtual_slot, shard, place. Shards are
    balanced by bytes. `maps` is a folder of slot maps: the newest one is edited only for slots
    and shards that it lacks, an edited or first one is stored as the next version, and the rows are placed
    by what is stored. Places count
    from 0 without gaps, by slot and then by id. Each slot is numbered by
    itself and then moved behind the slots before it, so no task sorts a whole
    shard. Null ids share the slot of the empty text; null texts have size 8
    and checksum 0. Repeated rows each get a place.
    """
    spark = documents.sparkSession
    text = F.col(text_col)
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_col).alias("id"),
            text_bytes(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            slot_of(key, slots).alias("virtual_slot"),
        ),
        "sizes",
    )
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    loads = {row["virtual_slot"]: row["bytes"] for row in totals}
    version = newest_version(spark, maps) if maps else 0
    known = load_map(spark, maps, version) if version else {}
    placed = {**known, **rebalance(known, loads, shards, tolerance=float("inf"))} if known else balance(loads, shards)
    if maps and placed != known:
        save_map(spark, maps, placed, version + 1)
        placed = load_map(spark, maps, version + 1)
    behind, starts = [0] * shards, []
    for row in sorted(totals, key=lambda r: r["virtual_slot"]):
        shard = placed[row["virtual_slot"]]
        starts.append((row["virtual_slot"], shard, behind[shard]))
        behind[shard] += row["rows"]
    starts = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")  # a row per slot
    numbered = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY virtual_slot ORDER BY id, text_crc32, size) - 1 AS n"
    )
    return numbered.join(F.broadcast(starts), "virtual_slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("n")).alias("place")
    )
