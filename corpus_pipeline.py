"""A corpus pipeline: filter, clean, deduplicate and mask documents, then pack them into training sequences.

Each stage takes (spark, documents, folder of tables) and returns what it
keeps. `run` writes every stage's result before the next one reads it, so a
failure costs one stage and each stage can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintager.llm import bpe, line_dedup, near_dedup, packing, pii, queries, toxicity
from vintager.llm.common import stored

ALIKE_PERCENT = 80  # of their five-word shingles that near duplicates share at least


def counted(docs: DataFrame) -> DataFrame:
    """The documents with n_chars brought up to date."""
    return docs.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model trained on the labels takes for toxic."""
    model = toxicity.train_from_labels(docs, queries.read(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model, queries.TOXIC_SCORE)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occurred before, and documents of which nothing is left."""
    return counted(line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Rows count by themselves, whatever their ids are."""
    row = "row of " + " ".join(docs.columns)  # longer than any column's name
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    gone = near_dedup.near_duplicates(numbered, row, percent=ALIKE_PERCENT).where("not kept").select(row)
    return numbered.join(gone, row, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return counted(pii.mask_documents(docs, pii.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_sequences(docs, bpe.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, and return the packed sequences."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
