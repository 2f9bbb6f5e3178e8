"""Importance resampling: draw the documents whose words look most like those of a target text.

A text is a bag of hashed features: all runs of one to three words, counted in a
fixed number of buckets by their CRC-32. The share of each bucket in the target and in
the corpus tells how telling its features are, and a document's weight is the sum over its
features. Gumbel noise added to the weights turns "take the best" into a draw
without replacement in proportion to the weights.

Few words make up most of a corpus. The checksums of these, and of the most frequent pairs,
are computed once and broadcast; a checksum can be continued, so they also serve
as the beginnings of longer runs. All other features are hashed where they occur.
Both ways give the same buckets, and the totals count every feature.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from itertools import islice, pairwise
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import map_rows, stored

BUCKETS = 10_000
HEAD = 30_000  # frequent words whose checksums are broadcast, and as many pairs
TRACKED = 400_000  # words, and as many pairs, that a task counts at a time to find the frequent ones
LEAST_WORDS = 20  # of a document that can be drawn

# Small letters, digits and bytes of other scripts make words; A to Z become small.
LETTERS = bytes(b if b > 127 or chr(b).isdigit() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()


def _frequent(batches):
    """The most frequent words and pairs of a task. Rare ones are forgotten whenever there are too many."""
    counts = {False: Counter(), True: Counter()}
    for batch in batches:
        for text in batch["text"]:
            found = words(text)
            counts[False].update(found)
            counts[True].update(pairwise(found))
            for pair, counter in counts.items():
                if len(counter) > TRACKED:
                    counts[pair] = Counter(dict(counter.most_common(TRACKED // 4)))
    for pair, counter in counts.items():
        top = counter.most_common(HEAD)
        yield {"pair": [pair] * len(top), "run": [b" ".join(x) if pair else x for x, _ in top], "times": [n for _, n in top]}


def frequent_checksums(texts: DataFrame) -> tuple[dict[bytes, int], dict[tuple[bytes, bytes], int]]:
    """Checksums of the most frequent words, and of the most frequent pairs, of the column `text`."""
    counts = map_rows(texts, "pair boolean, run binary, times long", _frequent).groupBy("pair", "run").agg(F.sum("times").alias("times"))
    counts = stored(counts, "frequent")
    top = [[bytes(row["run"]) for row in counts.where(F.col("pair") == pair).orderBy(F.desc("times"), "run").limit(HEAD).collect()] for pair in (False, True)]
    return {run: crc32(run) for run in top[0]}, {tuple(run.split()): crc32(run) for run in top[1]}


def checksums(found: list[bytes], head: tuple[dict, dict]) -> np.ndarray:
    """The CRC-32 of every run of one to three of these words, joined by a space."""
    singles, pairs = head
    after = [b" " + word for word in islice(found, 1, None)]
    one = [singles.get(word) or crc32(word) for word in found]
    two = [pairs.get(pair) or crc32(last, before) for pair, last, before in zip(pairwise(found), after, one)]
    three = map(crc32, islice(after, 1, None), two)
    return np.array([*one, *two, *three], np.int64)


def _hash(head, batches):
    for batch in batches:
        found = [words(text) for text in batch["text"]]
        buckets = [(checksums(x, head.value) % BUCKETS).astype(np.uint16).tobytes() for x in found]
        yield {"id": batch["id"], "n_words": [len(x) for x in found], "buckets": buckets}


def hashed(rows: DataFrame, head) -> DataFrame:
    """The number of words of each text, and the buckets of its features, two bytes each."""
    return map_rows(rows, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, buckets binary", functools.partial(_hash, head))


def _totals(batches):
    """Features per bucket, summed within the task."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch["buckets"]), np.uint16), minlength=BUCKETS)
    yield {"bucket": np.arange(BUCKETS), "times": counts}


def bucket_totals(features: DataFrame) -> np.ndarray:
    """How many features each bucket holds."""
    totals = map_rows(features.select("buckets"), "bucket int, times long", _totals).groupBy("bucket").agg(F.sum("times").alias("times"))
    out = np.zeros(BUCKETS, np.int64)
    for row in totals.collect():  # one row per bucket
        out[row["bucket"]] = row["times"]
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """By how many thousandths a feature of each bucket speaks for the target, with one feature added to every bucket."""
    more_target, more_source = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * more_source / ((s + 1.0) * more_target))) for t, s in zip(target.tolist(), source.tolist())])


def _weigh(gains, batches):
    for batch in batches:
        buckets = [np.frombuffer(x, np.uint16) for x in batch.pop("buckets")]
        yield batch | {"n_features": [len(x) for x in buckets], "weight": [int(gains.value[x].sum()) for x in buckets]}


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Number all rows from 1 in this order, in a column `rank`, without sorting them in one task."""
    place = F.monotonically_increasing_id()  # the partition, and the row's place in it
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place)
    rows = stored(rows.withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND(F.lit((1 << 33) - 1))}), "sorted")
    before, starts = 0, []
    for part, count in sorted(map(tuple, rows.groupBy("part").count().collect())):  # a row per partition
        starts.append((part, before))
        before += count
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return rows.join(F.broadcast(starts), "part").withColumn("rank", F.col("before") + F.col("place") + 1).drop("part", "place", "before")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text"
) -> DataFrame:
    """Draw `percent` percent of the documents with 20 words or more, by their likeness to the `target` texts.

    Returns `id_col`, n_features, weight, score (the weight and noise from the seed and
    id, both in thousandths) and rank, for every document; rank is null where a document is not
    drawn. Ties go to the smaller id. Null texts have no words. Rows that repeat an id get
    the same noise, and a null id counts as an empty one.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    head = spark.sparkContext.broadcast(frequent_checksums(rows.select("text")))
    wanted = hashed(target.select(F.lit(0).alias("id"), F.col(target_col).alias("text")), head)
    features = stored(hashed(rows, head), "features")
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_totals(wanted), bucket_totals(features)))
    layout = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    weighed = map_rows(features, layout, functools.partial(_weigh, gains))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    weighed = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weights")
    long_enough = F.col("n_words") >= LEAST_WORDS
    drawn = weighed.where(long_enough).count() * percent // 100
    placed = ranked(weighed.where(long_enough), F.desc("score"), F.asc("id"))
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = weighed.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return placed.unionByName(others).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
