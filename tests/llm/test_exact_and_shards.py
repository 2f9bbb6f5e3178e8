"""Exact dedup against its SQL and a brute-force version; shards by their balance, gapless places and stable slots."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import pytest

from tests.llm.rows import frame, odd_texts
from vintager.llm import exact_dedup, queries, sharding
from vintager.session import fresh_folder


def test_exact_duplicates_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf001, 'documents.parquet')}'")
    want = con.execute(exact_dedup.EQUAL_TEXTS_SQL).fetchall()
    got = [tuple(r) for r in queries.exact_duplicates(spark, sf001).collect()]
    assert sorted(got) == sorted(want)
    assert any(r[2] > 1 for r in got)


@pytest.mark.parametrize("slice_rows", [1000, 4])
def test_exact_duplicates_of_odd_rows(spark, slice_rows):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i))
    want = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        want += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, _, i in members]
    got = [tuple(r) for r in exact_dedup.equal_texts(frame(spark, texts), slice_rows=slice_rows).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_filter_lets_unique_texts_pass(spark):
    rows = frame(spark, [(i, f"text {i % 900}") for i in range(1000)])
    digests = rows.select("doc_id", exact_dedup.text_digest(rows.text).alias("digest")).selectExpr(
        "doc_id id", "1L n_chars", "digest", "xxhash64(digest) hash"
    )
    maybe = {r["id"]: r["maybe"] for r in exact_dedup._flag(digests, exact_dedup.bloom_filter(digests, 1 << 16, "again")).collect()}
    assert all(maybe[i] for i in range(1000) if i < 100 or i >= 900)
    assert sum(maybe.values()) < 220


def test_empty_tables(spark):
    none = frame(spark, [(1, "a")]).where("false")
    assert exact_dedup.equal_texts(none).count() == 0
    assert sharding.assign_shards(none, 3).count() == 0


def test_shards_are_balanced_and_places_have_no_gaps(spark, sf001):
    rows = queries.shards(spark, sf001).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r["doc_id"] for r in rows} == set(texts)
    total, places = defaultdict(int), defaultdict(list)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
        total[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    assert len(total) == 24 and max(total.values()) < 1.02 * min(total.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_shards_of_odd_rows(spark):
    rows = sharding.assign_shards(frame(spark, odd_texts()), 3, slots=8).collect()
    assert len(rows) == len(odd_texts())
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["place"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert {r["size"] for r in rows if r["doc_id"] in (9, 2, 3)} == {8}


def test_rebalancing_moves_few_slots_and_keeps_versions(spark):
    loads = {slot: 100 + slot % 7 for slot in range(600)}
    first = sharding.balance(loads, 10)
    assert sharding.rebalance(first, loads, 10) == first
    grown = sharding.rebalance(first, loads, 11, tolerance=0.05)
    moved = [slot for slot in loads if grown[slot] != first[slot]]
    assert all(grown[slot] == 10 for slot in moved) and 40 < len(moved) < 70
    assert len({*sharding.rebalance(grown, loads, 9).values()}) == 9
    folder = fresh_folder(spark, "slot-map")
    sharding.save_map(spark, folder, first, 1)
    sharding.save_map(spark, folder, grown, 2)
    assert (sharding.load_map(spark, folder, 1), sharding.load_map(spark, folder, 2)) == (first, grown)
    with pytest.raises(FileNotFoundError):
        sharding.load_map(spark, folder, 3)


def test_rows_are_placed_by_the_stored_map(spark):
    docs, folder = frame(spark, [(i, "x" * (i % 50)) for i in range(500)]), fresh_folder(spark, "slot-map")
    place = lambda shards: {r["doc_id"]: (r["virtual_slot"], r["shard"]) for r in sharding.assign_shards(docs, shards, slots=64, maps=folder).collect()}
    first = place(4)
    stored = sharding.load_map(spark, folder, 1)
    assert all(stored[slot] == shard for slot, shard in first.values())
    assert place(4) == first and sharding.newest_version(spark, folder) == 1
    assert {shard for _, shard in place(3).values()} == {0, 1, 2} and sharding.newest_version(spark, folder) == 2
    assert all(shard == first[i][1] for i, (_, shard) in place(3).items() if first[i][1] < 3)
