"""Document fingerprints by Order MinHash, which reacts to the order of a text and so to edits and moves.

A text is seen as its k-mers, runs of `K` characters, each numbered by how often
it occurred before. For every one of `SAMPLES` hash functions the `PICK` smallest k-mers
are chosen, put back in the order of the text, and hashed together. Two texts
agree on a sample when they share its k-mers in the same order, so the share of
equal samples falls with their edit distance.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import map_rows

K, PICK, SAMPLES = 8, 2, 64
ROWS_PER_RANGE, MAX_RANGES = 4_000, 20_000

_rng = np.random.default_rng(11)
_FLIP = _rng.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32)
_TIMES = _rng.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_CELLS = np.empty(1 << 17, dtype=np.uint32)  # hash values worked on at a time, in memory used over and over


def numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 32-bit hash of every k-mer with its occurrence number, and the k-mer's place in the text."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    width = 1
    while width < K and len(h) > width:  # join neighbouring runs into runs of twice the length
        h = (h[:-width] ^ (h[:-width] >> np.uint64(29))) * _MIX + h[width:]
        width *= 2
    h = (h ^ (h >> np.uint64(32))) * _MIX
    places = np.uint64(max(1, len(h) - 1).bit_length())
    keyed = np.sort((h >> places << places) | np.arange(len(h), dtype=np.uint64))
    at, same = keyed & ((np.uint64(1) << places) - np.uint64(1)), keyed >> places
    again = np.flatnonzero(same[1:] == same[:-1]) + 1  # k-mers that occurred before
    if len(again):
        run = np.arange(len(again)) - again  # equal within a run of the same k-mer
        first = np.searchsorted(run, run)
        same[again] += (np.arange(1, len(again) + 1) - first).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
    mixed = (same + np.uint64(1)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX >> np.uint64(32)).astype(np.uint32), at.astype(np.int64)


def fingerprint(text: str) -> np.ndarray:
    """`SAMPLES` hashes of 16 bits. Texts shorter than a k-mer count as one; the empty text has all zeros."""
    if not text:
        return np.zeros(SAMPLES, dtype=np.uint16)
    kmers, at = numbered_kmers(text)
    cells = _CELLS if len(kmers) <= len(_CELLS) else np.empty(len(kmers), dtype=np.uint32)
    out, step = np.empty(SAMPLES, dtype=np.uint16), len(cells) // len(kmers)
    for start in range(0, SAMPLES, step):
        flip, times = _FLIP[start : start + step], _TIMES[start : start + step]
        values = cells[: len(flip) * len(kmers)].reshape(len(flip), -1)
        np.multiply(np.bitwise_xor(kmers, flip, out=values), times, out=values)
        rows, picked = np.arange(len(values)), []
        for _ in range(min(PICK, len(kmers))):
            picked.append(values.argmin(axis=1))
            values[rows, picked[-1]] = 2**32 - 1
        picked = np.stack(picked, axis=1)
        picked = np.take_along_axis(picked, np.argsort(at[picked], axis=1), axis=1)
        h = np.zeros(len(rows), dtype=np.uint64)
        for column in kmers[picked].T:
            h = (h ^ column) * _MIX
            h ^= h >> np.uint64(31)
        out[start : start + step] = h >> np.uint64(40)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches):
    """Fingerprint each row and its edited text; within a range, rows come in order and the next range's first row last."""
    held = None
    for batch in batches:
        out = {c: [] for c in ("id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
        for key, ahead, doc, text in zip(batch["range"], batch["ahead"], batch["id"], batch["text"]):
            if held is not None and held[0] != key:
                held = None
            if held is None and ahead:
                continue  # more rows share the next range's first id
            mark = fingerprint(text)
            if held is not None:
                _, before, old, old_mark = held
                edited = half_replaced(old, text)
                edited_mark = fingerprint(edited)
                out["id"].append(before)
                out["n_chars"].append(len(old))
                out["edited_sha256"].append(hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest())
                out["fingerprint"].append(old_mark.astype(">u2").tobytes().hex())
                out["edited_fingerprint"].append(edited_mark.astype(">u2").tobytes().hex())
                out["near_edited"].append(likeness(old_mark, edited_mark))
                out["near_next"].append(likeness(old_mark, mark))
            held = None if ahead else (key, doc, text, mark)
        yield out


def _reached(bounds: list[float], value) -> F.Column:
    """How many of the sorted bounds a value has reached, by bisection."""
    if not bounds:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(repr, bounds))), ",").cast("array<double>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= value, at + step).otherwise(at)
    )


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its fingerprint, that of an edited text, and how alike it is to that and to the next document.

    The next document is the one with the next smaller id; after the smallest
    comes the largest. The edited text takes its last half from the next
    document's beginning. Ids must be numbers. Null texts count as empty. Rows
    without an id come last, rows that repeat an id in an order of their texts.

    Documents are dealt into ranges of ids, so each text moves once. The first row
    of every range also goes to the range before it, which needs it as a next document.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = rows.select("id")
    ranges = min(MAX_RANGES, max(1, ids.count() // ROWS_PER_RANGE))
    bounds = sorted(set(ids.approxQuantile("id", [i / ranges for i in range(1, ranges)], 1 / (4 * ranges)))) if ranges > 1 else []
    rows = rows.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(_reached(bounds, F.col("id"))))
    heads = rows.groupBy("range").agg(F.max("id").alias("id")).orderBy("range").collect()  # a row per range
    heads = [(row["id"], heads[(i + 1) % len(heads)]["range"]) for i, row in enumerate(heads)]
    id_type = documents.schema[id_col].dataType.simpleString()
    heads = documents.sparkSession.createDataFrame(heads, f"head {id_type}, before int")
    own, copy = (F.struct(F.col(c).alias("range"), F.lit(c != "range").alias("ahead")) for c in ("range", "before"))
    dealt = rows.join(F.broadcast(heads), F.col("id").eqNullSafe(F.col("head")), "left").select(
        "id", "text", F.inline(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy)))
    )
    order = ["range", "ahead", F.col("id").desc_nulls_last(), F.xxhash64("text")]
    columns = f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return map_rows(dealt.repartition("range").sortWithinPartitions(*order), columns, _compare).withColumnRenamed("id", id_col)
