"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, and full shingle sets decide.

Texts are sets of five-word shingles. Equal sets are one node from the start,
so exact copies cost nothing further. MinHash bands put similar sets into
shared buckets; each bucket contributes a star around its smallest member,
never all of its pairs. Stars that are at all alike join into families, and
only within a family are pairs compared.

The comparison uses odd sketches: the minima of 1,024 bins are folded into a
bitmap of parities, and the population count of two bitmaps' XOR tells how many
minima differ. That estimate is sharpest for high similarities, so few pairs
remain to be confirmed on their full sets, and pairs that are already connected
are skipped. A family too large for one task is dealt into blocks, and every
pair of blocks is compared, so no link is lost.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import components, map_rows, stored
from vintager.llm.exact_dedup import bloom_filter, filter_size, may_hold

WORDS = 5
PERCENT = 85  # least similarity of linked documents, unless a caller asks for another from 80 on
BANDS, ROWS = 30, 5  # a pair at 80 percent misses all bands less than once in 100,000 times
BINS = BITS = 1024
FAMILY = 0.4  # least estimated similarity to the bucket's smallest member
BLOCK_SHINGLES = 2_000_000  # shingles that one block of a family holds, about
MOST_FILTER_BITS = 1 << 26
ROW_COST = 400  # shingles that a document counts for besides its own, for its sketch

_rng = np.random.default_rng(2024)
_TIMES = _rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_PLUS = _rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of a text's five-word shingles, sorted.

    Words are split at ASCII white space and only A to Z are lower-cased. A text
    with one to four words is a single shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : len(words) - width + 1 + i]) * _MIX
        out ^= out >> np.uint64(32)
    return np.unique(out)


def band_keys(found: np.ndarray) -> list[int]:
    """One bucket key per MinHash band."""
    low, least = (found >> np.uint64(20)).astype(np.uint32), np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(least, (low[at : at + 4096] * _TIMES + _PLUS).min(axis=1), out=least)
    raw = least.tobytes()
    size = 4 * ROWS
    return [xxhash.xxh3_64_intdigest(raw[i * size : (i + 1) * size], seed=i) - 2**63 for i in range(BANDS)]


def odd_sketch(found: np.ndarray) -> bytes:
    """Parities of the smallest hash in each of `BINS` bins."""
    _, first = np.unique(found & np.uint64(BINS - 1), return_index=True)  # sorted hashes: the first is the least
    at = ((found[first] * _MIX) >> np.uint64(40)) % np.uint64(BITS)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=BITS) & 1).tobytes()


def most_differing(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """How many bits the sketches of sets with `a` and `b` shingles differ in at most, at this similarity.

    The bound lies five standard deviations above the mean, for the minima as for the parities.
    """
    filled = lambda n: BINS * -np.expm1(-n / BINS)
    union = (a + b) / (1 + similarity)
    bins = filled(union)
    minima = np.maximum(filled(a) + filled(b) - 2 * similarity * bins, 0)
    minima = minima + 5 * np.sqrt(4 * bins * similarity * (1 - similarity) * (1 - bins / union)) + 1
    gone = np.exp(-4 * minima / BITS)
    spread = np.sqrt(np.maximum(BITS / 4 * (1 - gone) - minima * gone, 0))
    return BITS / 2 * -np.expm1(-2 * minima / BITS) + 5 * spread


def _bits(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)


def _describe(batches):
    for batch in batches:
        out = {"id": batch["id"], "n_shingles": [], "set_key": [], "bands": [], "sketch": []}
        for text in batch["text"]:
            found = shingles(text)
            out["n_shingles"].append(len(found))
            out["set_key"].append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            out["bands"].append(band_keys(found) if len(found) else None)
            out["sketch"].append(odd_sketch(found) if len(found) else None)
        yield out


def _alike(batches):
    """Keep star edges whose sketches look at all alike."""
    for batch in batches:
        if batch["a"]:
            differing = np.bitwise_count(_bits(batch["sketch_a"]) ^ _bits(batch["sketch_b"])).sum(axis=1)
            sizes = (np.array(batch[f"n_{side}"], dtype=float) for side in "ab")
            keep = differing <= most_differing(*sizes, FAMILY)
            yield {side: [x for x, k in zip(batch[side], keep) if k] for side in "ab"}


def _members(found, batches):
    """Drop texts that surely belong to no family."""
    for batch in batches:
        keep = may_hold(found.value, batch["hash"])
        yield {c: [x for x, k in zip(batch[c], keep) if k] for c in ("id", "text")}


def _sets(batches):
    for batch in batches:
        found = [shingles(text) for text in batch.pop("text")]
        yield batch | {"found": [x.tobytes() for x in found], "sketch": [odd_sketch(x) for x in found]}


def links(keys: list, sets: list[np.ndarray], sketches: np.ndarray, side: np.ndarray | None, percent: int) -> list[tuple]:
    """Links that connect whatever pairs at least `percent` alike connect, as (key, key); `side` limits pairs to two blocks."""
    root = np.arange(len(keys))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    sizes, found = np.array([len(x) for x in sets], dtype=float), []
    order = np.argsort(sizes, kind="stable")  # similar sets have similar sizes
    sizes, ranked = sizes[order], sketches[order]
    ends = np.searchsorted(sizes, sizes * 100 / percent + 1e-6, side="right")
    for start in range(0, len(order), 64):
        rows, stop = slice(start, start + 64), int(ends[start : start + 64].max())
        differing = np.bitwise_count(ranked[rows, None] ^ ranked[None, start:stop]).sum(axis=2)
        near = differing <= most_differing(sizes[rows, None], sizes[None, start:stop], percent / 100)
        i, j = np.nonzero(near & (np.arange(stop - start) > np.arange(len(near))[:, None]))
        first = np.argsort(differing[i, j], kind="stable")
        for x, y in zip(order[i[first] + start].tolist(), order[j[first] + start].tolist()):
            if (side is not None and side[x] == side[y]) or find(x) == find(y):
                continue
            a, b = sets[x], sets[y]
            at = np.searchsorted(a, b)
            shared = int((a[np.minimum(at, len(a) - 1)] == b).sum())
            if 100 * shared >= percent * (len(a) + len(b) - shared):
                root[find(x)] = find(y)
                found.append((keys[x], keys[y]))
    return found


def _compare(percent, batches):
    """Compare the members of each family's pair of blocks; rows come sorted by family and blocks."""
    at, held = None, []

    def finish():
        keys, found, sketches, blocks = zip(*held)
        side = None if at[1] == at[2] else np.array(blocks)
        out = links(list(keys), [np.frombuffer(x, np.uint64) for x in found], _bits(sketches), side, percent)
        return {"a": [a for a, _ in out], "b": [b for _, b in out]}

    for batch in batches:
        for *group, key, found, sketch, block in zip(*(batch[c] for c in ("family", "low", "high", "set_key", "found", "sketch", "block"))):
            if group != at:
                if len(held) > 1:
                    yield finish()
                at, held = group, []
            held.append((key, found, sketch, block))
    if len(held) > 1:
        yield finish()


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """One row per document: its number of shingles, the group it belongs to, and whether it stays.

    Returns `id_col`, n_shingles, component_id, kept. Documents are linked when
    their shingle sets are at least `percent` percent alike, 80 or more; component_id
    is the smallest id that links lead to. Null, empty and blank texts have no shingles
    and are linked with nothing. Rows that repeat an id and its text share one
    result; rows without an id join the group of an equal set.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = documents.schema[id_col].dataType.simpleString()
    described = stored(
        map_rows(rows, f"id {id_type}, n_shingles long, set_key binary, bands array<long>, sketch binary", _describe), "sketches"
    )
    sets = stored(described.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("first_id")), "sets")

    # Stars: every set of a bucket with the bucket's smallest set.
    nodes = described.join(sets, (described.id == sets.first_id) & (described.set_key == sets.set_key)).select(
        described.set_key, "first_id", "n_shingles", "bands", "sketch"
    )
    nodes = stored(nodes, "nodes")
    buckets = nodes.select("set_key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("set_key").alias("b"), F.max("set_key").alias("last")).where("b <> last")
    shared = stored(shared.select("bucket", "b"), "buckets")  # joined as a table, so that Spark can split a large bucket
    stars = buckets.join(shared, "bucket").where("set_key <> b")
    stars = stars.select(F.col("set_key").alias("a"), "b").distinct()
    for side in "ab":
        of = nodes.select(F.col("set_key").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        stars = stars.join(of, side)
    families = stored(components(map_rows(stars, "a binary, b binary", _alike)), "families")

    # Blocks: members of a family meet in one task, or in one for each pair of blocks.
    members = stored(families.select(F.col("node").alias("set_key"), F.col("root").alias("family")).join(nodes, "set_key").select("set_key", "family", "first_id", "n_shingles"), "members")
    blocks = members.groupBy("family").agg(F.ceil(F.sum(F.col("n_shingles") + ROW_COST) / block_shingles).cast("int").alias("blocks"))
    members = members.join(stored(blocks, "blocks"), "family").select(
        "set_key", "family", "blocks", "first_id", F.pmod(F.xxhash64("set_key"), "blocks").cast("int").alias("block")
    )
    # A Bloom filter of the members keeps other texts from being shuffled. Beyond its largest size more of them slip through.
    bits = min(MOST_FILTER_BITS, filter_size(members.count()))
    found = bloom_filter(members.select(F.xxhash64("first_id").alias("hash")), bits)
    texts = rows.where("id is not null").withColumn("hash", F.xxhash64("id"))
    texts = map_rows(texts, f"id {id_type}, text string", functools.partial(_members, found))
    texts = members.join(texts, F.col("first_id") == F.col("id")).select("set_key", "family", "block", "blocks", "text")
    texts = map_rows(texts, "set_key binary, family binary, block int, blocks int, found binary, sketch binary", _sets)
    texts = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    texts = texts.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")
    keys = ("family", "low", "high")
    linked = components(map_rows(texts.repartition(*keys).sortWithinPartitions(*keys), "a binary, b binary", functools.partial(_compare, percent)))

    groups = sets.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    groups = stored(groups, "groups")
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(groups.join(stored(firsts, "firsts"), "root").select("set_key", "component_id"), "groups")
    out = described.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
