"""Toxicity by held-out accuracy, personal data against plain patterns, and fingerprints by what edits do to them."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, prose
from vintager.llm import order_minhash, pii, queries, toxicity
from vintager.llm.common import drawn


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = queries.toxicity_scores(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    toxic = np.array([r["toxic"] for r in rows]) == 1
    predicted = np.array([r["predicted"] for r in rows]) == 1
    assert toxic.sum() > 50
    # A twentieth of the toxic documents here have no telling word, and some telling word beginnings are also in clean text.
    assert (toxic & predicted).sum() / toxic.sum() > 0.9
    assert (toxic & predicted).sum() / predicted.sum() > 0.7


def test_risk_estimator_recovers_the_class_from_unlabelled_data():
    rng = np.random.default_rng(0)
    toxic = np.arange(3000) < 600
    hidden = toxic | (rng.random(3000) < 0.2)  # a fifth of the unlabelled rows are toxic too
    has = np.stack([hidden & (rng.random(3000) < 0.9), ~hidden & (rng.random(3000) < 0.5)], axis=1)
    docs, cols = np.nonzero(has)
    w, b = toxicity.fit_classifier(docs, cols, toxic, 2, prior=0.2)
    p = 1 / (1 + np.exp(-(has @ w + b)))
    assert p[has[:, 0]].mean() > 0.8 and p[has[:, 1]].mean() < 0.1


def test_toxicity_of_odd_rows(spark):
    docs = frame(spark, odd_texts())
    ids = spark.createDataFrame([(8,), (7,), (7,), (None,)], "doc_id long")
    for known in (ids, ids.where("false")):
        model = toxicity.train(docs, known, prior=0.1)
        rows = toxicity.score(docs, model).collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r["score"] <= 1 for r in rows)
        assert toxicity.keep_clean(docs, model, 1.1).count() == len(odd_texts())
    assert toxicity.train(docs.where("false"), ids, 0.0).score([]) < 0.01


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            ok = {
                "email": True,
                "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            out += [(kind, *m.span())] * ok
    return out


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1.@+- (0927)é", max_size=60))
def test_base_spans_match_plain_patterns(text):
    assert pii.base_spans(text) == plain_spans(text)


def test_base_spans_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = pii.find_spans(docs, None).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert (r["spans"], r["base_sha256"]) == (listed, hashlib.sha256(listed.encode()).hexdigest())
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(x[0] == k for x in spans) for k in PATTERNS]


def test_span_model_adds_what_the_patterns_miss(spark, data_dir):
    model = pii.train(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet"))
    # Numbers made up for the test: a phone number and a card number that touch, and other spellings.
    text = "call +1 (269) 555-3296 4524132264652876 or (988) 555-2485 now, see License, Version 2.0. and page 12"
    base, found = pii.all_spans(text, model)
    assert not base
    assert [(k, text[s:e]) for k, s, e in found] == [
        ("card", "4524132264652876"), ("phone", "+1 (269) 555-3296"), ("phone", "(988) 555-2485"),
    ]
    assert pii.mask(text, model) == "call [PHONE] [CARD] or [PHONE] now, see License, Version 2.0. and page 12"
    clean = [r["text"] for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("text not rlike '[0-9@]'").collect()]
    assert clean and all(pii.mask(t, model) == t for t in clean)


def test_personal_data_of_odd_rows(spark):
    docs = frame(spark, odd_texts())
    assert pii.train(docs.where("false")) is None
    masked = pii.mask_documents(docs, pii.train(docs))
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == dict(odd_texts())


@pytest.mark.parametrize("n", [1, 2, 3, 9000])
def test_every_document_meets_the_next(spark, n):
    rng = random.Random(n)
    texts = {i * i: prose(rng, rng.randint(0, 12)) for i in range(n)}
    rows = order_minhash.fingerprints(frame(spark, list(texts.items()))).collect()
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        edited = order_minhash.half_replaced(text, texts[following[r["doc_id"]]])
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprints_feel_edits_and_order():
    rng = random.Random(2)
    text, other = prose(rng, 400), prose(rng, 400)
    mark = order_minhash.fingerprint(text)
    alike = lambda x: order_minhash.likeness(mark, order_minhash.fingerprint(x))
    half = len(text) // 2
    assert alike(text) == 1
    assert alike(text[:900] + "!" + text[901:]) > 0.9
    moved = alike(text[half:] + text[:half])  # the same k-mers in another order
    assert 0.3 < moved < 0.7
    assert alike(order_minhash.half_replaced(text, other)) > alike(other)


def test_occurrence_numbers_match_a_plain_count():
    text = "abcabcabcabcabcabcxyzabcabcabc"
    kmers, at = order_minhash.numbered_kmers(text)
    seen, names = {}, {}
    for i in range(len(text) - order_minhash.K + 1):
        k = text[i : i + order_minhash.K]
        seen[k] = seen.get(k, -1) + 1
        names[i] = (k, seen[k])
    assert sorted(at.tolist()) == sorted(names) and len(set(kmers.tolist())) == len(set(names.values()))


def test_fingerprints_of_odd_rows(spark):
    rows = order_minhash.fingerprints(frame(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    marks = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert marks[9] == marks[2] == marks[3] and marks[5] == marks[6] and marks[None] == marks[8]
    assert order_minhash.fingerprints(frame(spark, odd_texts()).where("false")).count() == 0


def test_samples_of_very_large_tables_are_not_empty(spark):
    hashes = spark.createDataFrame([(-(2**63) + n,) for n in (0, 10**13, 2 * 10**13, 2**63, 2**64 - 1)], "h long")
    count = lambda share: hashes.where(drawn(F.col("h"), share)).count()
    assert (count(8_000 / 10**10), count(0.5), count(1.0), count(3.0)) == (2, 3, 5, 5)


def test_span_model_does_not_depend_on_the_layout(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    one, other = (pii.train(docs.repartition(n), max_zones=40) for n in (2, 9))
    assert (one.weights == other.weights).all()


def test_long_words_before_an_at_sign_take_little_time():
    started = time.monotonic()
    text = "x" * 1_000_000 + "@ " + "y" * 1_000_000 + "@a.b"
    assert pii.base_spans(text) == [("email", 1_000_002, 2_000_006)]
    assert time.monotonic() - started < 5
