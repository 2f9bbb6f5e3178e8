"""Exact dedup: find equal texts with a two-pass Bloom filter, so that only possible repeats are shuffled.

Two texts are equal when they are the same after every ASCII space, tab and
line break is deleted. A first pass over the digests marks, in a Bloom filter
with two levels, the bits that one text set and the bits that more than one
text set. A second pass tests each digest: where one of its bits was set only
once, the text occurs nowhere else and the row goes straight to the result.
The other rows, true repeats and a few false alarms, are grouped by digest.

One filter serves a fixed number of documents. More documents are dealt into
slices by their hash, each with a filter of its own, so neither the broadcast
nor the share of false alarms grows with the table.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import map_rows, stored
from vintager.session import fresh_folder

BLANKS = r"[\x20\x09-\x0D]+"
SLICE_ROWS = 4_000_000  # documents that one filter serves
BITS_PER_ROW = 16
PROBES = 4
SEGMENT = 1 << 16  # bits of a filter that travel as one row


def text_digest(text) -> F.Column:
    """SHA-256 (lowercase hex) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), 256)


def _probes(hashes: list[int], bits: int) -> np.ndarray:
    """The filter bits of each hash, one row per probe."""
    h = np.array(hashes, dtype=np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)]).astype(np.int64)


def _mark(bits: int, batches):
    """Pass one within a task: which bits were set at all, and which more than once."""
    once, again = np.zeros(bits, dtype=bool), np.zeros(bits, dtype=bool)
    for batch in batches:
        for probe in _probes(batch["hash"], bits):
            at, times = np.unique(probe, return_counts=True)
            again[at] |= once[at] | (times > 1)
            once[at] = True
    for start in range(0, bits, SEGMENT):
        part = slice(start, start + SEGMENT)
        if once[part].any():
            yield {
                "segment": [start // SEGMENT],
                "once": [np.packbits(once[part]).tobytes()],
                "again": [np.packbits(again[part]).tobytes()],
            }


def _merge(batches):
    """Merge the tasks' marks of each segment; rows come sorted by segment."""
    at, once, again = None, None, None
    for batch in batches:
        for segment, o, a in zip(batch["segment"], batch["once"], batch["again"]):
            o, a = np.frombuffer(o, np.uint8), np.frombuffer(a, np.uint8)
            if segment != at:
                if at is not None:
                    yield {"segment": [at], "once": [once.tobytes()], "again": [again.tobytes()]}
                at, once, again = segment, o, a
            else:
                once, again = once | o, again | a | (once & o)
    if at is not None:
        yield {"segment": [at], "once": [once.tobytes()], "again": [again.tobytes()]}


def filter_size(rows: int) -> int:
    """Bits of a filter for this many hashes: a power of two."""
    return max(SEGMENT, 1 << (BITS_PER_ROW * rows - 1).bit_length())


def bloom_filter(hashes: DataFrame, bits: int, level: str = "once") -> Broadcast:
    """A filter over the column `hash`: of hashes that occur ("once"), or that occur more than once ("again")."""
    marks = map_rows(hashes.select("hash"), "segment int, once binary, again binary", functools.partial(_mark, bits))
    merged = map_rows(
        marks.repartition("segment").sortWithinPartitions("segment"), "segment int, once binary, again binary", _merge
    )
    whole = bytearray(bits // 8)
    for row in merged.select("segment", level).collect():  # one filter, of a fixed size
        start = row["segment"] * SEGMENT // 8
        whole[start : start + SEGMENT // 8] = row[level]
    return hashes.sparkSession.sparkContext.broadcast(bytes(whole))


def may_hold(whole: bytes, hashes: list[int]) -> np.ndarray:
    """Whether all bits of each hash are set: surely false for a hash that the filter was not built for."""
    probes = _probes(hashes, 8 * len(whole))
    cells = np.frombuffer(whole, np.uint8)[probes >> 3]
    return ((cells >> (7 - (probes & 7)).astype(np.uint8)) & 1).all(axis=0)


def _repeats(again, batches):
    for batch in batches:
        yield batch | {"maybe": may_hold(again.value, batch["hash"]).tolist()}


def _flag(digests: DataFrame, again: Broadcast) -> DataFrame:
    """Add `maybe`: false where the filter `again` knows that a digest occurs once."""
    id_type = digests.schema["id"].dataType.simpleString()
    return map_rows(
        digests.select("id", "n_chars", "digest", "hash"),
        f"id {id_type}, n_chars long, digest string, hash long, maybe boolean",
        functools.partial(_repeats, again),
    )


def equal_texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per document: the row that stays for its text, the group's size and the text's digest.

    Returns `id_col`, keep_id, group_size, kept, text_sha256. Of equal texts the
    longest original stays, then the smallest id. Null and blank texts are
    equal to the empty text. An id names a row: rows that repeat an id and its
    text each count in group_size and share one mark. A null id loses every tie
    against an id. Other columns are not read. An empty table gives an empty one.
    """
    digests = documents.select(
        F.col(id_col).alias("id"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
        text_digest(F.col(text_col)).alias("digest"),
    ).withColumn("hash", F.xxhash64("digest"))
    rows = documents.select(id_col).count()
    slices = max(1, -(-rows // slice_rows))
    bits = filter_size(-(-rows // slices))
    digests = stored(digests.withColumn("slice", F.pmod(F.xxhash64("hash"), F.lit(slices)).cast("int")), "digests", "slice")
    path = fresh_folder(documents.sparkSession, "flagged")
    for i in range(slices):  # one filter at a time
        part = digests.where(F.col("slice") == i)
        again = bloom_filter(part, bits, "again")
        flags = _flag(part, again).drop("hash")
        flags.write.mode("append").partitionBy("maybe").parquet(path)
        again.destroy()
    flagged = documents.sparkSession.read.schema(flags.schema).parquet(path)
    possible = flagged.where("maybe")
    first = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id")))
    groups = stored(
        possible.groupBy("digest").agg(first["id"].alias("keep_id"), F.count("*").alias("group_size")), "groups"
    )
    found = possible.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    alone = flagged.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    return alone.union(found).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


EQUAL_TEXTS_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
), k AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM k
"""
