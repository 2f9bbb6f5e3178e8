"""Token ids against the tokenizers library; drawn documents and phrases against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pytest
import tokenizers

from tests.llm.rows import frame, odd_texts, prose
from vintager.llm import bpe, collocations, queries, resampling


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_tokens_of_all_documents_match_the_library(spark, sf001, library):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.token_digests(spark, sf001).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_tokens_of_odd_texts_match_the_library(spark, library):
    rng = random.Random(3)
    texts = odd_texts() + [
        (20, "a <|endoftext|> b<|endoftext|>"), (21, " " * 2_000_000 + "x"), (22, "ab" * 30_000), (23, "aaaaaaa aaaa"), (24, "we'll I'LL 's"),
        *((100 + n, "".join(rng.choices("ab '\n\t  s1é漢.<|>🙂\x85", k=100))) for n in range(200)),
    ]
    encoded = bpe.encode(frame(spark, texts), bpe.read_vocabulary())
    assert Counter((r["doc_id"], tuple(r["input_ids"])) for r in encoded.collect()) == Counter(
        (i, tuple(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts
    )
    back = bpe.decode(encoded, bpe.read_vocabulary())
    assert Counter(map(tuple, back.collect())) == Counter((i, t or "") for i, t in texts)
    assert bpe.encode(frame(spark, texts).where("false"), bpe.read_vocabulary()).count() == 0


def test_words_are_merged_alike_alone_and_together():
    words = [" hello", "hello", "aaaa", "aaa", "ababab", "é"]
    together, alone = (bpe.Codec(bpe.read_vocabulary()) for _ in range(2))
    assert [x.tolist() for x in together.merge(words)] == [alone.merge([w])[0].tolist() for w in words]


def drawn_by_hand(texts: list[tuple], target: list, percent: int = 5, seed: int = 42) -> list[tuple]:
    def features(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]

    found = [(i, *features(text)) for i, text in texts]
    source, wanted = Counter(b for *_, bs in found for b in bs), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))))
    out = []
    for i, n, buckets in found:
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        out.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((x for x in out if x[5] >= 20), key=lambda x: (-x[3], x[0] is not None, x[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return [tuple(x[:5]) for x in out]


def test_draw_from_all_documents(spark, sf001):
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = [tuple(r) for r in queries.benchmark_like_documents(spark, sf001).collect()]
    assert sorted(got) == sorted(drawn_by_hand(texts, target), key=lambda x: x[0])
    assert sum(r[4] is not None for r in got) > 20


@pytest.mark.parametrize("head", [30_000, 5, 0])
def test_draw_from_odd_rows(spark, monkeypatch, head):
    monkeypatch.setattr(resampling, "HEAD", head)
    texts = odd_texts() + [(100 + i, prose(random.Random(i), 30 + i)) for i in range(40)]
    target = [None, "", prose(random.Random(7), 200), "x"]
    got = resampling.resample(frame(spark, texts), frame(spark, list(enumerate(target))), percent=40)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(drawn_by_hand(texts, target, percent=40), key=str)
    none = frame(spark, texts).where("false")
    assert resampling.resample(none, none).count() == 0


def phrases_by_hand(rows: list[tuple], least: int, most: int = 2000) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        longer = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in longer.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                covered[part] = max(covered[part], a)
        for p, a in longer.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_of_all_documents(spark, sf001):
    rows = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(map(tuple, queries.phrase_collocations(spark, sf001).collect()))
    assert got == phrases_by_hand(rows, 30) and len(got) > 100


@pytest.mark.parametrize("bits", [64, 11])  # short fingerprints make different phrases collide
def test_phrases_of_odd_rows(spark, monkeypatch, bits):
    rng = random.Random(8)
    texts = [t for _, t in odd_texts() if len(t or "") < 100_000] + [" ".join(rng.choices(("The", "cat", "sat", "a\tb", "on, ", "mat.\n", "é"), k=60)) for _ in range(40)]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("fr", "one two three four five;" * 9), ("fr", None), (None, "one")]
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, times int, phrase string").repartition(4)
    got = collocations.collocations(docs, least=5, per_language=50, bits=bits)
    assert sorted(map(tuple, got.collect())) == phrases_by_hand(rows, 5, 50)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_counting_phrases_takes_little_memory_for_large_batches():
    rng = random.Random(4)
    text = collocations.normalised(" ".join(str(rng.randrange(10**5)) for _ in range(10_000)))
    batch = {"row": list(range(80)), "lang": ["en"] * 80, "text": [text] * 80}
    tracemalloc.start()
    rows = sum(len(out["print"]) for out in collocations._count((2,), None, 64, [batch]))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows >= 9_999 and most < 150e6
