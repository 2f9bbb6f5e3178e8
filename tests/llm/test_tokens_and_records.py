"""Packing and encoding against the tokenizer libraries, round trips, and web records by their digests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import struct
import time
import zlib
from collections import defaultdict
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.rows import frame, odd_texts, prose
from vintager.llm import bpe, packing, queries, unigram, warc
from vintager.session import fresh_folder


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_vocabulary()


def library_ids(texts: list[str]) -> list[list[int]]:
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def check_packing(rows, texts):
    """Every token once and in order, sequences without gaps, and no piece cut without need."""
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for (doc, text), ids in zip(texts.items(), library_ids([t or "" for t in texts.values()])):
        ids, at = [*ids, 2], 0
        for n, r in enumerate(sorted(pieces[doc], key=lambda r: r["piece"])):
            part = ids[at : at + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
            assert n == 0 or r["length"] == 1024
            at += r["length"]
        assert at == len(ids)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    return sum(r["length"] for r in rows) / 1024 / len(places)


def test_packing_matches_the_library_and_wastes_little(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert check_packing(queries.packed_pieces(spark, sf001).collect(), texts) > 0.98


def test_packing_of_odd_rows(spark, ranks):
    texts = {i: t for i, t in odd_texts() if i not in (None, 8)}
    check_packing(packing.pack(frame(spark, list(texts.items())), ranks).collect(), texts)
    assert packing.pack(frame(spark, [(1, "a")]).where("false"), ranks).count() == 0
    assert packing.pack(frame(spark, odd_texts()), ranks).select("doc_id").where("doc_id = 8").count() == 2


def test_packing_of_special_tokens_and_long_blanks(spark, ranks):
    texts = {1: "a <|endoftext|> b", 2: " " * 2_000_000 + "x"}
    check_packing(packing.pack(frame(spark, list(texts.items())), ranks).collect(), texts)


def test_sequences_hold_their_pieces(spark, ranks):
    texts = [(i, prose(random.Random(i), 60 * i)) for i in range(30)]
    pieces = packing.pack(frame(spark, texts), ranks, with_ids=True)
    tokens = dict(zip(range(30), library_ids([t for _, t in texts])))
    found = defaultdict(dict)
    for r in pieces.collect():
        found[r["doc_id"]][r["piece"]] = r["input_ids"]
    assert all(sum((found[i][p] for p in sorted(found[i])), []) == [*tokens[i], 2] for i in tokens)
    rows = packing.sequences(pieces).collect()
    assert sum(len(r["input_ids"]) for r in rows) == sum(len(t) + 1 for t in tokens.values())
    assert all(len(r["input_ids"]) <= 1024 and r["offsets"][0] == 0 for r in rows)


def test_sequences_are_written_where_they_are_packed(spark, ranks):
    docs = frame(spark, [(i, prose(random.Random(i), 60 * i)) for i in range(30)] + [(7, "a"), (7, "a"), (None, None)])
    rows = packing.packed_sequences(docs, ranks)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    content = lambda df: sorted(map(str, df.select("doc_ids", "offsets", "input_ids").collect()))
    assert content(rows) == content(packing.sequences(packing.pack(docs, ranks, with_ids=True)))


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    open_ones = packing.OpenSequences(10, most=2)
    assert [open_ones.place(n) for n in (6, 7, 3, 9)] == [(0, 0), (1, 0), (1, 7), (2, 0)]
    assert open_ones.place(5) == (3, 0)  # the sequence with one free token closed
    assert open_ones.place(1) == (0, 6)


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def field(number: int, kind: int, content: bytes) -> bytes:
    return bytes([number << 3 | kind]) + content


def sized(number: int, content: bytes) -> bytes:
    size, out = len(content), b""
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return field(number, 2, out + bytes([size]) + content)


def unigram_library(v: unigram.Vocabulary) -> sentencepiece.SentencePieceProcessor:
    """The library's own unigram encoder over the same pieces and scores."""
    source = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    proto = b""
    for i in range(source.get_piece_size()):
        kind = 2 if source.is_unknown(i) else 3 if source.is_control(i) else 6 if source.is_byte(i) else 1
        proto += sized(1, sized(1, source.id_to_piece(i).encode()) + field(2, 5, struct.pack("<f", v.scores[i])) + field(3, 0, bytes([kind])))
    trainer = field(3, 0, b"\x01") + b"\x98\x02\x01"  # a unigram model with byte pieces
    normalizer = sized(1, b"identity") + field(3, 0, b"\x01") + field(4, 0, b"\x00") + field(5, 0, b"\x01")
    return sentencepiece.SentencePieceProcessor(model_proto=proto + sized(2, trainer) + sized(3, normalizer))


def test_best_division_matches_the_library(spark, sf0001, vocabulary):
    library, codec = unigram_library(vocabulary), unigram.Codec(vocabulary)
    # Word by word: the library adds up single-precision scores, which blur over a long text.
    words = sorted({w for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect() for w in r["text"].split(" ")})
    words += ["a" * 300 + "lorem" * 40, "🙂", "漢字", "tab\there"]
    same = 0
    for word, got in zip(words, codec.encode(words)):
        want = library.encode(word)
        same += got.tolist() == want
        assert vocabulary.scores[got].sum() >= vocabulary.scores[want].sum() - 0.01
    assert same > 0.98 * len(words)  # the others are ties, such as one and two percent signs in either order


def test_runs_of_spaces_match_the_library(vocabulary):
    library, codec = unigram_library(vocabulary), unigram.Codec(vocabulary)
    texts = [
        "def area(r):\n        return r * r", "name      size\nanna        12", "   three in front", "two behind  ", " ", "  ", "a b",
        *("x" + " " * n + "y" for n in range(1, 40)),
    ]
    for text, got in zip(texts, codec.encode(texts)):
        want = library.encode(text)
        assert len(got) == len(want) and codec.decode(got) == text
        assert abs(vocabulary.scores[got].sum() - vocabulary.scores[want].sum()) < 0.01
    assert codec.encode(texts)[0].tolist() == library.encode(texts[0])


def test_encoding_goes_round(spark, vocabulary, sf001):
    texts = odd_texts() + [(20, "▁ literal ▁▁"), (21, " leading and trailing "), (22, "  "), (23, "\x00�")]
    docs = frame(spark, texts)
    back = unigram.decode(unigram.encode(docs, vocabulary), vocabulary)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: t or "" for i, t in texts}
    whole = spark.read.parquet(f"{sf001}/documents.parquet")
    back = unigram.decode(queries.unigram_pieces(spark, sf001), vocabulary).withColumnRenamed("text", "back")
    assert back.join(whole, "doc_id").where("back <> text").count() == 0
    assert back.join(whole, "doc_id").where("decoded_sha256 = sha2(coalesce(text, ''), 256)").count() == whole.count()
    assert unigram.encode(docs.where("false"), vocabulary).count() == 0


def test_derived_records_are_linked_and_digested(spark, sf001):
    pages = {r["page_id"]: r for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    records = queries.page_derivatives(spark, sf001)
    rows = records.collect()
    sha1 = lambda b: "sha1:" + base64.b32encode(hashlib.sha1(b).digest()).decode()
    assert len(rows) == 2 * len(pages) == len({r["record_id"] for r in rows})
    for r in rows:
        body = r["content"].encode()
        assert r["payload_digest"] == sha1((pages[r["page_id"]]["html"] or "").encode())
        assert r["block_digest"] == sha1(body) and r["content_length"] == len(body)
        assert f"WARC-Refers-To: {r['refers_to']}\r\n" in r["header"]
        assert f"WARC-Source-Payload-Digest: {r['payload_digest']}\r\n" in r["header"]
    folder = fresh_folder(spark, "warc")
    warc.write_records(records, folder)
    found = []
    for part in Path(folder.removeprefix("file:")).glob("*.gz"):
        raw = gzip.decompress(part.read_bytes())
        while raw:
            header, raw = raw.split(b"\r\n\r\n", 1)
            size = int(header.rsplit(b"Content-Length: ", 1)[1])
            found.append((header.decode() + "\r\n", raw[:size].decode()))
            assert raw[size : size + 4] == b"\r\n\r\n"
            raw = raw[size + 4 :]
    assert sorted(found) == sorted((r["header"], r["content"]) for r in rows)


def test_plain_text_of_small_pages():
    # Made-up pages, some of them broken on purpose.
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One <b>two</b><br>three</p><script>x<y</script><!-- no"
    assert warc.plain_text(page) == "A & B\nOne two\nthree"
    assert warc.plain_text("") == "" and warc.plain_text("1 < 2 > 0") == "1 < 2 > 0"


def test_source_headers_and_digests_come_through(spark):
    page = spark.createDataFrame(  # a made-up response
        [(1, "http://x", "<p>é", "sha1:GIVEN", {"WARC-IP-Address": "192.0.2.1", "Content-Length": "999", "WARC-Type": "response"}), (2, "http://y", "b", None, None)],
        "page_id long, url string, html string, payload string, fields map<string,string>",
    )
    rows = warc.derivatives(page, digest_col="payload", headers_col="fields").collect()
    first = [r["header"] for r in rows if r["page_id"] == 1]
    assert len(first) == 2 and all("WARC-IP-Address: 192.0.2.1\r\n" in h and "Source-Payload-Digest: sha1:GIVEN\r\n" in h for h in first)
    assert not any("999" in h or "response" in h for h in first)
    assert {r["payload_digest"] for r in rows if r["page_id"] == 2} == {warc.digest(b"b")}


def test_long_pages_of_unclosed_tags_take_little_time():
    started = time.monotonic()
    for tag in ("<a", "<title>", "<title", "<p", "<a href=", "<x>", "<script>"):  # broken on purpose
        page = tag * (1_000_000 // len(tag))
        warc.plain_text(page), warc.title_of(page), warc.links_of(page + ">")
    assert time.monotonic() - started < 20
    assert warc.links_of("<A class=b HREF='u&amp;v'>x</a><a href=w>") == ["u&v", "w"]


def test_records_of_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "a"), (2, "http://x\r\ny", "<p>é", None), (2, "http://x\r\ny", "<p>é", None), (None, "u", "", "b")], "page_id long, url string, html string, id string")
    rows = warc.derivatives(pages).collect()
    assert len(rows) == 8 and len({r["record_id"] for r in rows}) == 6
    assert all("\r\ny" not in r["header"] for r in rows)
    assert warc.derivatives(pages.where("false")).count() == 0
