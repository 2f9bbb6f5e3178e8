"""Near duplicates and repeated lines against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.rows import frame, odd_texts, prose
from vintager.llm import line_dedup, near_dedup, queries
from vintager.llm.common import components


def shingle_set(text: str | None) -> set:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(texts: dict, percent: int = 85) -> dict:
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(set)
    for i, s in sets.items():
        for x in s:
            holders[x].add(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copies(rng: random.Random, text: str, n: int, most: int) -> list[str]:
    out = []
    for _ in range(n):
        words = text.split(" ")
        for _ in range(rng.randint(0, most)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


def test_near_duplicates_match_brute_force(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in queries.near_duplicate_groups(spark, sf001).collect()}
    want = brute_groups(texts)
    assert got == want
    assert len({g for _, g in want.values()}) < len(want)


@pytest.mark.parametrize("percent, block_shingles", [(85, 2_000_000), (85, 20_000), (80, 2_000_000)])
def test_large_group_of_near_copies_loses_no_link(spark, percent, block_shingles):
    rng = random.Random(3)
    texts = dict(enumerate(near_copies(rng, prose(rng, 150, 10**6), 300, 12) + [prose(rng, 80) for _ in range(40)]))
    rows = near_dedup.near_duplicates(frame(spark, list(texts.items())), percent=percent, block_shingles=block_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute_groups(texts, percent)


def test_near_duplicates_of_odd_rows(spark):
    rows = near_dedup.near_duplicates(frame(spark, odd_texts())).collect()
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in rows}
    assert len(rows) == len(odd_texts())
    assert got[9] == (9, True) and got[3] == (3, True) and got[4] == (4, True)  # no words, no links
    assert got[6] == (5, False) and got[5] == (5, True)
    assert got[8] == (8, True) and got[None] == (8, False)  # an equal text
    assert near_dedup.near_duplicates(frame(spark, odd_texts()).where("false")).count() == 0


def test_sketch_bound_holds_for_similar_sets():
    rng = np.random.default_rng(1)
    for size in (5, 40, 300, 3000, 40_000):
        for _ in range(40):
            pool = rng.integers(0, 2**63, size + 2, dtype=np.uint64)
            drop = int(len(pool) * 0.15)
            a, b = np.sort(pool[: len(pool) - drop // 2]), np.sort(pool[drop - drop // 2 :])
            sketches = near_dedup._bits([near_dedup.odd_sketch(a), near_dedup.odd_sketch(b)])
            differing = int(np.bitwise_count(sketches[0] ^ sketches[1]).sum())
            assert differing <= near_dedup.most_differing(np.array([len(a)]), np.array([len(b)]), 0.85)[0]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 50), (3, 7), (3, 7)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in (3, *range(7, 30))}


def brute_lines(texts: dict) -> dict:
    """What is left of each text, window by window and character by character."""
    blank, seen, left = " \t\r\x0b\x0c", {}, {}
    for i in sorted(texts):
        text, gone = texts[i] or "", set()
        lines = [m.span() for m in re.finditer(r"[^\n]+", text) if m[0].strip(blank)]
        sentences = [(a + m.start(), a + m.end()) for a, b in lines for m in re.finditer(r".+?(?:[.!?][ \t\r\x0b\x0c]+|$)", text[a:b], re.S)]
        runs = [("lines", lines[n : n + 3]) for n in range(len(lines) - 2)]
        size = [len(text[a:b].strip(blank).encode()) + 1 for a, b in sentences]
        for n in range(len(sentences)):
            for step in (1, -1):  # the shortest run of 100 bytes from here, and up to here
                m, total = n, size[n] - 1
                while total < 100 and 0 <= m + step < len(sentences):
                    m += step
                    total += size[m]
                if total >= 100:
                    runs.append(("sentences", sentences[min(n, m) : max(n, m) + 1]))
        for kind, run in sorted(runs, key=lambda x: x[1][0]):
            window = (kind, *(text[a:b].strip(blank) for a, b in run))
            if seen.setdefault(window, (i, run[0][0])) != (i, run[0][0]):
                gone.update(range(run[0][0], run[-1][1]))
        rest, at = [], 0
        for line in text.split("\n"):
            stays = "".join(c for n, c in enumerate(line, at) if n not in gone)
            if stays or not line and at not in gone:
                rest.append(stays.rstrip(blank) if at + len(line) - 1 in gone else stays)
            at += len(line) + 1
        if not gone or "".join(rest).strip():
            left[i] = "\n".join(rest) if gone else texts[i]
    return left


def test_repeated_lines_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    want = brute_lines(texts)
    assert got == want
    assert sum(got.get(i) != t for i, t in texts.items()) > 50


def test_repeated_lines_of_small_rows(spark):
    passage = "one\ntwo\n\nthree\nfour"
    texts = {
        1: f"start\n{passage}\nend", 2: f"{passage}\nnew", 3: f"a\n {passage} \r\nb\n{passage}", 4: passage, 5: "same\n" * 6,
        6: "two\nthree", 7: None, 8: "", 9: "a\nb\nc", 10: "a\nb\nd",
    }
    docs = frame(spark, list(texts.items()))
    cleaned = line_dedup.drop_repeated_lines(docs)
    got = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert cleaned.columns == docs.columns
    assert got == brute_lines(texts)
    assert got[1] == texts[1] and got[2] == "new" and got[3] == "a\nb" and 4 not in got and got[5] == "same\n"


def test_long_passages_within_lines_go_and_short_sentences_stay(spark):
    # Made-up texts.
    passage = "The ferry leaves the old harbour at nine. It calls at both islands. Tickets are sold on board until the last stop."
    wrapped = passage.replace("islands. ", "islands.\n")
    texts = {
        1: f"Morning. {passage} Good luck.", 2: f"Hello there. {passage}\nMore news.", 3: f"{passage} Bring a coat.", 4: passage,
        5: f"Before. {wrapped} After.", 6: "Thank you. See you soon. Good luck.", 7: "Thank you. See you soon. Good luck. Bye.",
        8: "渡" * 20 + "。" + "船" * 20 + "。終", 9: "始。" + "渡" * 20 + "。" + "船" * 20 + "。",
    }
    docs = frame(spark, list(texts.items()))
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {
        1: texts[1], 2: "Hello there.\nMore news.", 3: "Bring a coat.", 5: "Before.\nAfter.", 6: texts[6], 7: texts[7], 8: texts[8], 9: "始。",
    }
    found = {r["id"]: [tuple(p) for p in r["passages"]] for r in line_dedup.repeated_lines(docs).collect()}
    assert found[2] == [(0, 0, 13, 13 + len(passage))] and found[5] == [(0, 1, 8, 9 + len(passage))]


def test_first_occurrence_of_every_line_survives(spark):
    rng = random.Random(9)
    texts = {i: "\n".join(rng.choice("abcd") for _ in range(rng.randint(1, 14))) for i in range(60)}
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(frame(spark, list(texts.items()))).collect()}
    assert got == brute_lines(texts)
    assert {x for t in got.values() for x in t.split("\n")} == {x for t in texts.values() for x in t.split("\n")}


def test_lines_of_odd_rows(spark):
    docs = frame(spark, odd_texts())
    left = line_dedup.drop_repeated_lines(docs)
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in left.collect()} == {6}
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0
