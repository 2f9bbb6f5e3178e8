"""Phrase collocations: frequent phrases whose words occur together far more often than apart.

Every phrase of up to four words gets a Rabin-Karp fingerprint: prefix sums of a
polynomial over the bytes of a text give any stretch of it in one subtraction.
Tasks count fingerprints, and only these counts are shuffled, each with a
pointer to one of the occurrences that it stands for. Longer phrases are counted
only where all of their parts are frequent, since no phrase is more frequent
than its parts.

Two phrases can share a fingerprint. Within a task every occurrence is compared
with the text that its pointer names, and another phrase than that is counted by itself. Between
tasks, a second fingerprint of that text, by another polynomial, tells such phrases apart.
At last one pointer for each frequent phrase is followed to its text, so
no text of a rare phrase is ever written out.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintager.llm.common import map_rows, stored
from vintager.llm.exact_dedup import bloom_filter, filter_size, may_hold

MOST_WORDS = 4
LEAST_TIMES = 30
PER_LANGUAGE = 2000
COVERED_PERCENT = 80  # of a phrase's occurrences that lie in one longer phrase, from which on the longer one stands for it
CHUNK_BYTES = 1_000_000  # of text that a task counts at a time; counting takes about a hundred times as much memory
MOST_FILTER_BITS = 1 << 27

# Letters A to Z become small, ends of a piece become a byte that UTF-8 doesn't use, tabs become spaces.
END = b"\xff"
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + b".,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)

BASE, OTHER = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # of the polynomials, modulo 2**64


def normalised(text: str | None) -> bytes:
    """Words joined by one space; between pieces, and in front, stands `END` as a word of its own."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS)
    return b" ".join([END, *raw.replace(END, b" " + END + b" ").split()])


def _prepare(batches):
    for batch in batches:
        texts = [normalised(text) for text in batch["text"]]
        yield {"lang": batch["lang"], "words": [t.count(b" ") + 1 - t.count(END) for t in texts], "text": texts}


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


def prefix_sums(raw: np.ndarray, base: int = BASE) -> np.ndarray:
    """The polynomial's value for every beginning of the bytes `raw`."""
    sums = powers(base, len(raw) + 1)
    sums[1:] = np.cumsum(np.multiply(sums[:-1], raw, out=sums[:-1]), out=sums[:-1])
    sums[0] = 0
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE, step: int = 1 << 12) -> np.ndarray:
    """A 64-bit fingerprint of each stretch of a text, the same wherever it stands."""
    inverse = pow(base, -1, 2**64)
    back = powers(inverse, step)[starts % step] * powers(pow(inverse, step, 2**64), len(sums) // step + 1)[starts // step]
    return (sums[ends] - sums[starts]) * back


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def differ(raw: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the stretches of `sizes` bytes from `a` and from `b` on are different, compared eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    out, open_ones, done = np.zeros(len(a), bool), np.arange(len(a)), 0
    while len(open_ones):
        left = np.minimum(sizes[open_ones] - done, 8).astype(np.uint64)
        unlike = (eight[a[open_ones] + done] ^ eight[b[open_ones] + done]) << (np.uint64(64) - np.uint64(8) * left) != 0
        out[open_ones[unlike]] = True
        done += 8
        open_ones = open_ones[~unlike & (sizes[open_ones] > done)]
    return out


def _chunks(batches):
    """Rows dealt anew into batches of about `CHUNK_BYTES`, however large the given ones are."""
    held, size = {"row": [], "lang": [], "text": []}, 0
    for batch in batches:
        for row in zip(*(batch[c] for c in held)):
            for values, value in zip(held.values(), row):
                values.append(value)
            size += len(row[-1])
            if size >= CHUNK_BYTES:
                yield held
                held, size = {"row": [], "lang": [], "text": []}, 0
    if held["row"]:
        yield held


def _count(lengths, frequent, bits, batches):
    """Phrases of these numbers of words, counted by fingerprint, each with its first occurrence.

    `frequent` is a filter of the frequent phrases with one word less than the
    shortest counted here, or none.
    """
    for chunk in _chunks(batches):
        texts = b" ".join(chunk["text"])
        raw = np.frombuffer(texts, np.uint8)
        offsets = np.cumsum([0, *(len(t) + 1 for t in chunk["text"])])
        spaces = np.flatnonzero(raw == 32)
        starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(raw)]])
        languages = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(chunk["lang"])}
        of_text = np.array([languages[lang] for lang in chunk["lang"]], np.uint64)
        salt = of_text[np.searchsorted(offsets, starts, side="right") - 1]
        sums = prefix_sums(raw)
        inside = raw[starts] != END[0]  # whether a phrase of `words` words can begin here

        def prints(words: int, at: np.ndarray) -> np.ndarray:
            found = mixed(fingerprints(sums, starts[at], ends[at + words - 1]) ^ salt[at])
            return found >> np.uint64(64 - bits)

        for words in range(1, max(lengths) + 1):
            if words > 1:
                inside = inside[:-1] & (raw[starts[words - 1 :]] != END[0])
            if frequent and words == min(lengths) - 1:  # all parts of a counted phrase are frequent
                at = np.flatnonzero(inside)
                inside[at] = may_hold(frequent.value, prints(words, at).view(np.int64))
                parts = inside
            if words not in lengths:
                continue
            if frequent:
                inside = np.logical_and.reduce([parts[i : len(parts) - words + min(lengths) - 1 + i] for i in range(words - min(lengths) + 2)])
            at = np.flatnonzero(inside)
            found = prints(words, at)
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            first = np.concatenate([[True], found[1:] != found[:-1]])[: len(found)]
            leader = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))]
            sizes, others = ends[at + words - 1] - starts[at], ~first
            unlike = np.zeros(len(at), bool)
            unlike[others] = (sizes[others] != (ends[leader + words - 1] - starts[leader])[others]) | (salt[at] != salt[leader])[others]
            check = np.flatnonzero(others & ~unlike)
            unlike[check] = differ(raw, starts[at[check]], starts[leader[check]], sizes[check])
            lone = np.flatnonzero(unlike)  # another phrase than the first one with this fingerprint: counts for itself
            heads = np.flatnonzero(first)
            times = np.add.reduceat(~unlike, heads, dtype=np.int64) if len(heads) else heads
            kept = np.concatenate([heads, lone])
            place = starts[at[kept]]
            second = mixed(fingerprints(prefix_sums(raw, OTHER), place, place + sizes[kept], OTHER) ^ salt[at[kept]])
            text = np.searchsorted(offsets, place, side="right") - 1
            yield {
                "print": found[kept].view(np.int64),
                "second": (second >> np.uint64(32)).astype(np.uint32).view(np.int32),
                "times": np.concatenate([times, np.ones(len(lone), np.int64)]),
                "row": np.array(chunk["row"], np.int64)[text],
                "place": (place - offsets[text]) << 32 | sizes[kept],
            }


def _read(batches):
    """The phrases behind pointers."""
    for batch in batches:
        out = {"lang": [], "phrase": [], "times": []}
        for lang, text, places in zip(batch["lang"], batch["text"], batch["places"]):
            for place in places:
                start, size = place["place"] >> 32, place["place"] & 0xFFFFFFFF
                phrase = text[start : start + size]
                out["lang"].append(lang)
                out["phrase"].append(phrase.decode("utf-8", "replace"))
                out["times"].append(place["times"])
        yield out


def frequent_phrases(texts: DataFrame, least: int = LEAST_TIMES, bits: int = 64) -> DataFrame:
    """(lang, phrase, times): every phrase of one to four words that occurs `least` times or more.

    `texts` has the columns row, lang and text, normalised. `bits` is the length of the fingerprints.
    """
    found, frequent = [], None
    for lengths in ((1,), (2,), (3, 4)):
        counted = map_rows(
            texts.select("row", "lang", "text"),
            "print long, second int, times long, row long, place long",
            functools.partial(_count, lengths, frequent, bits),
        )
        pointer = [F.first(c).alias(c) for c in ("row", "place")]  # both of the same occurrence; `place` holds its start and its size
        counted = counted.groupBy("print", "second").agg(F.sum("times").alias("times"), *pointer)
        counted = stored(counted.where(F.col("times") >= least), "frequent")
        found.append(counted.drop("print", "second"))
        if max(lengths) < MOST_WORDS:  # beyond the filter's largest size more phrases are counted than needed
            hashes = counted.select(F.col("print").alias("hash")).distinct()
            frequent = bloom_filter(hashes, min(MOST_FILTER_BITS, filter_size(hashes.count())))
    places = functools.reduce(DataFrame.union, found).groupBy("row").agg(F.collect_list(F.struct("place", "times")).alias("places"))
    return map_rows(texts.join(places, "row").select("lang", "text", "places"), "lang string, phrase string, times long", _read)


def collocations(
    documents: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    least: int = LEAST_TIMES,
    per_language: int = PER_LANGUAGE,
    bits: int = 64,
) -> DataFrame:
    """The best phrases of two to four words of each language, best first.

    Returns lang, rank, phrase, a (occurrences of the phrase), l and r
    (occurrences of its two parts where it is cut), n (words of the language) and
    score, the millionths that the phrase has of the mean occurrences of its parts, for the
    cut that gives the least. A phrase that mostly occurs within one longer phrase is left out.
    Null languages are `und`, null texts are empty. Repeated rows all count.
    """
    rows = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    texts = map_rows(rows, "lang string, words long, text binary", _prepare).withColumn("row", F.monotonically_increasing_id())
    texts = stored(texts, "texts")  # pointers name its rows
    phrases = stored(frequent_phrases(texts, least, bits), "phrases")

    parts = F.split("phrase", " ")
    part = lambda first, count: F.array_join(F.slice(parts, first, count), " ")
    longer = phrases.withColumn("words", F.size(parts)).where("words > 1")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("times").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    score = F.expr("cast(cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0)) as long)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    within = longer.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    within = within.withColumn("from", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    within = within.select("lang", part(F.col("from"), F.col("size")).alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("covered"))
    best = best.join(within, ["lang", "phrase"], "left").where(F.expr(f"covered is null or 100 * covered < {COVERED_PERCENT} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    totals = texts.groupBy("lang").agg(F.sum("words").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
