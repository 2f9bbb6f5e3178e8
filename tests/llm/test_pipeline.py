"""The corpus pipeline from documents to training sequences."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.rows import frame, odd_texts, prose
from vintager.session import fresh_folder


def test_whole_pipeline_fills_sequences(spark, sf0001):
    lengths = [len(r["input_ids"]) for r in corpus_pipeline.run(spark, sf0001).select("input_ids").collect()]
    assert lengths and max(lengths) <= 1024
    assert sum(lengths) > 0.9 * 1024 * (len(lengths) - 1)


def test_rows_that_share_an_id_count_by_themselves(spark):
    some, other = prose(random.Random(1), 60), prose(random.Random(2), 60)
    docs = frame(spark, [(1, some), (2, some), (2, other), (3, other + " more"), (4, "b c"), (4, "b c"), (None, "d"), (None, "d"), (None, None)])
    left = sorted(((r["doc_id"] or 0, r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert len(left) == 5
    assert {text.removesuffix(" more") for _, text in left if text} == {some, other, "b c", "d"}


def test_whole_pipeline_of_odd_and_empty_tables(spark):
    for rows in (odd_texts(), []):
        folder = fresh_folder(spark, "tables")
        docs = spark.createDataFrame([(i, t, None, "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(9, 0, 0)] if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        found = {i for r in corpus_pipeline.run(spark, folder).collect() for i in r["doc_ids"]}
        copies = {None, 8}  # equal texts
        assert found - copies == ({1, 2, 3, 4, 5, 7, 9, 10, 11, 12} if rows else set())
        assert len(found & copies) == (1 if rows else 0)


def test_one_of_each_group_from_80_percent_on_stays(spark):
    rng = random.Random(4)
    words = prose(rng, 204, 10**6).split()  # 200 shingles
    alike = words[:-20] + [f"new{i}" for i in range(20)]  # 180 shared of 220 shingles: 82 percent
    less = words[:-30] + [f"other{i}" for i in range(30)]  # 170 of 230: 74 percent
    docs = frame(spark, [(2, " ".join(words)), (5, " ".join(alike)), (7, " ".join(less)), (8, None), (9, "")])
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {2, 7, 8, 9}
