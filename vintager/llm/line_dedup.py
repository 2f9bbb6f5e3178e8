"""Line dedup: remove passages that occurred before, anywhere in the corpus.

A passage is three or more lines, however short, or whole sentences of 100 bytes
or more, wherever they stand in their lines. Both are found by windows: every
three consecutive lines, and from and up to every sentence the shortest run of
sentences that is long enough. Windows overlap, so a repeated passage of any
length is a chain of repeated windows. The first occurrence of a window stays;
what later occurrences cover is merged and removed. Only hashes of windows are
compared across documents. The first occurrence of every sentence always
survives, and so do short common sentences outside of repeated passages.
"""

from __future__ import annotations

import functools
import re
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintager.llm.common import map_rows, stored

WINDOW = 3
LEAST_BYTES = 100  # of a run of sentences; bytes also measure scripts without spaces
BLANK = " \t\r\x0b\x0c"
SENTENCE_END = re.compile(rf"""[.!?…؟۔।]["'”’»)\]]*[{BLANK}]+|[。！？｡]["'”’»)\]」』）]*[{BLANK}]*""")


def windows(text: str) -> list[tuple[int, int, int, int, bytes]]:
    """First and last line, place of the first character and behind the last one, and hash of every window."""
    lines, sentences, at = [], [], 0
    for number, line in enumerate(text.split("\n")):
        if line.strip(BLANK):
            cuts = [0, *(end for m in SENTENCE_END.finditer(line) if (end := m.end()) < len(line)), len(line)]
            lines.append((number, at, at + len(line), line.strip(BLANK).encode("utf-8", "surrogatepass")))
            sentences += [(number, at + a, at + b, line[a:b].strip(BLANK).encode("utf-8", "surrogatepass")) for a, b in zip(cuts, cuts[1:])]
        at += len(line) + 1
    found = []

    def add(first, last, content):
        found.append((first[0], last[0], first[1], last[2], blake2b(content, digest_size=16).digest()))

    for part in zip(*(lines[n:] for n in range(WINDOW))):
        content = b"\n".join(x[3] for x in part)
        if len(content) < LEAST_BYTES:  # the runs of sentences cover longer ones
            add(part[0], part[-1], content)
    joined = b" ".join(x[3] for x in sentences)
    if len(joined) >= LEAST_BYTES:
        places = np.cumsum([0, *(len(x[3]) + 1 for x in sentences)])  # each sentence's start in `joined`, and an end
        onward = np.searchsorted(places, places[:-1] + LEAST_BYTES + 1).tolist()
        back = (np.searchsorted(places, places[1:] - LEAST_BYTES - 1, side="right") - 1).tolist()
        runs = {(a, b) for a, b in enumerate(onward) if b <= len(sentences)} | {(a, b) for b, a in enumerate(back, 1) if a >= 0}
        places = places.tolist()
        for a, b in sorted(runs):
            add(sentences[a], sentences[b - 1], joined[places[a] : places[b] - 1])
    return found


def _windows(batches):
    for batch in batches:
        found = [(i, *window) for i, text in zip(batch["id"], batch["text"]) for window in windows(text)]
        if found:
            ids, start, end, start_char, end_char, hashes = zip(*found)
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield {"id": ids, "start": start, "end": end, "start_char": start_char, "end_char": end_char, "h1": halves[:, 0], "h2": halves[:, 1]}


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages to remove: (id, passages), each an array of {start, end, start_char, end_char}.

    `start` and `end` are the first and last line that a passage touches,
    numbered from 0. It covers the characters of the text from `start_char` up
    to, not including, `end_char`, which can lie within these lines.

    Lines end at a line feed. White space around lines and sentences doesn't
    matter, and blank lines are passed over when windows are made, but go with
    the passage around them. Windows come first by id and then by place. Rows
    without an id are left alone, and rows that repeat an id don't count as
    later than each other.
    """
    texts = documents.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    layout = f"id {texts.schema['id'].dataType.simpleString()}, start int, end int, start_char int, end_char int, h1 long, h2 long"
    found = stored(map_rows(texts, layout, _windows), "windows")
    repeated = found.groupBy("h1", "h2").agg(F.min(F.struct("id", "start_char")).alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").select("h1", "h2", "first"), "repeated")
    later = found.join(repeated, ["h1", "h2"]).where(F.struct("id", "start_char") > F.col("first")).drop("h1", "h2", "first")

    # Merge windows that overlap or touch into passages; a line break may lie between them.
    order = Window.partitionBy("id").orderBy("start_char", "end_char")
    reached = F.max("end_char").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start_char") <= reached + 1, 0).otherwise(1)
    passages = later.withColumn("fresh", fresh).withColumn("passage", F.sum("fresh").over(order)).groupBy("id", "passage")
    places = [F.min("start").alias("start"), F.max("end").alias("end"), F.min("start_char").alias("start_char"), F.max("end_char").alias("end_char")]
    return passages.agg(*places).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "start_char", "end_char"))).alias("passages"))


def without(text: str, passages: list[dict]) -> str:
    """The text without the passages. Lines of which nothing is left go with their line break; others keep theirs."""
    kept, done = "", 0
    for passage in passages:
        start, end = passage["start_char"], passage["end_char"]
        kept += text[done:start]
        opens, closes = start == 0 or text[start - 1] == "\n", end == len(text) or text[end] == "\n"
        done = end
        if opens and closes:
            done += 1
            if end == len(text):
                kept = kept.removesuffix("\n")
        elif closes:
            kept = kept.rstrip(BLANK)
        elif not opens and "\n" in text[start:end]:
            kept = kept.rstrip(BLANK) + "\n"
    return kept + text[done:]


def _without(text_col, passages_col, batches):
    for batch in batches:
        passages = batch.pop(passages_col)
        batch[text_col] = [without(text, found) if found else text for text, found in zip(batch[text_col], passages)]
        stays = [not found or bool(text.strip(BLANK + "\n")) for text, found in zip(batch[text_col], passages)]
        yield {c: [x for x, stay in zip(values, stays) if stay] for c, values in batch.items()}


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns, without the passages that `repeated_lines` names.

    Other texts, null and empty ones too, stay exactly as they are. A document
    of which only white space would be left is a copy, and is dropped.
    """
    gone = repeated_lines(documents, id_col, text_col)
    extra = "passages of " + " ".join(documents.columns)  # longer than any column's name
    joined = documents.alias("d").join(gone.alias("g"), F.col(f"d.`{id_col}`") == F.col("g.id"), "left")
    joined = joined.select(*(F.col(f"d.`{c}`") for c in documents.columns), F.col("g.passages").alias(extra))
    return map_rows(joined, documents.schema, functools.partial(_without, text_col, extra))
