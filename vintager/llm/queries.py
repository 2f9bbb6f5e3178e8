"""The text operators applied to whole tables: each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.llm import (
    bpe,
    collocations,
    exact_dedup,
    line_dedup,
    near_dedup,
    order_minhash,
    packing,
    pii,
    resampling,
    sharding,
    toxicity,
    unigram,
    warc,
)
from vintager.session import fresh_folder

SHARDS = 24
TOXIC_SCORE = 0.3  # documents from this score on count as toxic


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    return exact_dedup.equal_texts(read(spark, sf_dir, "documents"))


def shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard, of 24 with nearly equal bytes, and its place there, by a slot map stored first."""
    placed = sharding.assign_shards(read(spark, sf_dir, "documents"), SHARDS, maps=fresh_folder(spark, "slot-maps"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels outside the held-out quarter."""
    documents = read(spark, sf_dir, "documents")
    scored = toxicity.score(documents, toxicity.train_from_labels(documents, read(spark, sf_dir, "labels")))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def unigram_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, and a digest of the text that they decode to."""
    vocabulary = unigram.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = unigram.decode(unigram.encode(read(spark, sf_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_pieces", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in every document."""
    documents = read(spark, sf_dir, "documents")
    return pii.find_spans(documents, pii.train(documents))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of nearly equal texts that it belongs to."""
    return near_dedup.near_duplicates(read(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack(read(spark, sf_dir, "documents"), bpe.read_vocabulary())


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that occurred before: doc_id, and the lines and characters that each covers."""
    found = line_dedup.repeated_lines(read(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "passages")


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and plain-text records of every captured page."""
    return warc.derivatives(read(spark, sf_dir, "pages"))


def order_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited text's and the next document's."""
    return order_minhash.fingerprints(read(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the text that they decode to."""
    vocabulary = bpe.read_vocabulary()
    encoded = bpe.encode(read(spark, sf_dir, "documents"), vocabulary).withColumns(
        {
            "n_tokens": F.size("input_ids").cast("long"),
            "ids_sha256": F.sha2(F.array_join(F.col("input_ids").cast("array<string>"), ","), 256),
        }
    )
    return bpe.decode(encoded, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank in a draw of five percent."""
    return resampling.resample(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language."""
    return collocations.collocations(read(spark, sf_dir, "documents"))
