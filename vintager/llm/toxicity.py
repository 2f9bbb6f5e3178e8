"""Toxicity scores learned from confirmed toxic examples and unlabelled text only.

Most text carries no label, and unlabelled text still holds some toxic
documents. A classifier that took it for clean would learn to miss them.
Non-negative positive-unlabelled learning corrects for that: with the share of
toxic documents (the class prior) known, the risk on clean text is the risk on
unlabelled text less the prior's share of the risk on toxic text, and is kept
from falling below zero, which is where such a model starts to overfit.

The classifiers are linear over word and word-beginning features. They are
fitted in numpy on a bounded sample; every document is then scored in parallel.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintager.llm.common import drawn, map_rows, stored
from vintager.llm.near_dedup import shingles

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5)  # lengths of the word beginnings that are features besides whole words
MAX_TOXIC, MAX_UNLABELLED = 4_000, 8_000  # training documents, about
MAX_FEATURES = 4_000
LEAST_EVIDENCE = 10.0  # log likelihood ratio from which a feature is more than chance
CLASSIFIERS = 5
REMEMBERED_WORDS = 300_000  # words whose features a task keeps at a time


def word_features(word: str) -> list[str]:
    return [word, *("^" + word[:n] for n in STEMS)]


@dataclass(frozen=True)
class ToxicityModel:
    """Feature numbers, and for each classifier a weight per feature and a bias."""

    features: dict[str, int]
    weights: np.ndarray
    biases: np.ndarray

    def score(self, found: list[int]) -> float:
        """Mean probability of being toxic over the classifiers."""
        logits = self.weights[:, found].sum(axis=1) + self.biases
        return float(np.mean(1 / (1 + np.exp(-np.clip(logits, -40, 40)))))


def _found(features: dict[str, int], text_col: str, batches):
    """The known features of each text, every one once."""
    known: dict[str, tuple[int, ...]] = {}
    for batch in batches:
        out = []
        for text in batch[text_col]:
            hits: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                at = known.get(word)
                if at is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    at = known[word] = tuple(features[f] for f in word_features(word) if f in features)
                hits.update(at)
            out.append(sorted(hits))
        yield batch, out


def _passages(batches):
    """Add one passage of each text, by its hash: near copies mostly get the same."""
    for batch in batches:
        found = [shingles(text) for text in batch["text"]]
        yield batch | {"passage": [Decimal(int(x[0])) if len(x) else None for x in found]}


def _count(batches):
    """Documents per feature, toxic and unlabelled, summed within the task."""
    counts = {True: Counter(), False: Counter()}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({f for word in words for f in word_features(word)})
    names = list(counts[True])  # a feature that no toxic document has tells nothing here
    yield {"feature": names, "toxic": [counts[True][f] for f in names], "unlabelled": [counts[False][f] for f in names]}
    names = [f for f in counts[False] if f not in counts[True]]
    yield {"feature": names, "toxic": [0] * len(names), "unlabelled": [counts[False][f] for f in names]}


def _index(features, batches):
    for batch, found in _found(features.value, "text", batches):
        yield {"toxic": batch["toxic"], "found": found}


def _score(model, batches):
    for batch, found in _found(model.value.features, "text", batches):
        yield {"id": batch["id"], "score": [model.value.score(f) for f in found]}


def fit_classifier(docs: np.ndarray, cols: np.ndarray, toxic: np.ndarray, n_features: int, prior: float, steps: int = 400):
    """Fit one linear classifier with the non-negative positive-unlabelled risk and logistic loss.

    `docs` and `cols` list the features that documents have; `toxic` tells the
    confirmed examples from the unlabelled documents. Returns weights and bias.
    """
    w, b = np.zeros(n_features), math.log(prior / (1 - prior))
    share_t, share_u = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    clean = share_u - prior * share_t  # weighs a loss so that it counts clean text only
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(docs, w[cols], len(toxic)) + b, -40, 40)))
        from_clean = clean * p
        above = clean @ -np.log1p(-np.minimum(p, 1 - 1e-12)) >= 0  # else the risk on clean text is below zero: step back
        slope = from_clean - prior * share_t * (1 - p) if above else -from_clean
        grad = np.append(np.bincount(cols, slope[docs], n_features) + 1e-4 * w, slope.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w, b


def train(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
) -> ToxicityModel:
    """Fit the classifiers on confirmed toxic documents and a sample of all `documents`.

    `toxic_ids` (column `id_col`) names the confirmed examples, `prior` is the
    share of toxic documents. The sample is chosen by a hash of the id and
    holds about `max_toxic` and `max_unlabelled` documents, near copies mostly once,
    since a copied text would make all of its words look telling.
    Without a confirmed example every document scores `prior`.
    """
    spark = documents.sparkSession
    toxic_ids = toxic_ids.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    toxic_ids = toxic_ids.orderBy(F.xxhash64("id"), "id").limit(max_toxic)  # small enough to broadcast
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = max_unlabelled / max(1, documents.select(id_col).count())
    taken = drawn(F.xxhash64(F.lit("unlabelled"), "id"), share)
    examples = docs.join(F.broadcast(toxic_ids.withColumn("toxic", F.lit(True))), "id", "left")
    examples = examples.where(F.col("toxic") | taken).select(
        "text", F.explode(F.when(F.col("toxic") & taken, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.coalesce("toxic", F.lit(False))))).alias("toxic")
    )
    examples = map_rows(examples, "text string, toxic boolean, passage decimal(20,0)", _passages)
    examples = stored(examples.dropDuplicates(["passage", "toxic"]), "examples")
    sizes = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    n_toxic, n_unlabelled = sizes.get(True, 0), sizes.get(False, 0)
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    if not n_toxic or not n_unlabelled:
        return ToxicityModel({}, np.zeros((1, 0)), np.array([math.log(prior / (1 - prior))]))

    counts = map_rows(examples, "feature string, toxic long, unlabelled long", _count).groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("t"), F.sum("unlabelled").alias("u"))
    lift = ((F.col("t") + 0.5) / (n_toxic + 1)) / ((F.col("u") + 0.5) / (n_unlabelled + 1))
    evidence = F.col("t") * F.log(F.least(lift, F.lit(1 / prior)))  # no word can be more telling than the prior allows
    telling = counts.where(lift > 2).where(evidence >= LEAST_EVIDENCE).orderBy(evidence.desc(), "feature")
    features = {row["feature"]: i for i, row in enumerate(telling.select("feature").limit(MAX_FEATURES).collect())}
    found = map_rows(examples, "toxic boolean, found array<int>", functools.partial(_index, spark.sparkContext.broadcast(features)))
    found = sorted(found.collect())  # the features of a bounded sample
    toxic = np.array([row["toxic"] for row in found])
    docs_at = np.repeat(np.arange(len(found)), [len(row["found"]) for row in found])
    cols = np.array([c for row in found for c in row["found"]], dtype=np.int64)
    rng, fitted = np.random.default_rng(7), []
    for _ in range(CLASSIFIERS):  # each sees all confirmed examples and another four fifths of the unlabelled text
        take = toxic | (rng.random(len(toxic)) < 0.8)
        number = np.cumsum(take) - 1
        used = take[docs_at]
        fitted.append(fit_classifier(number[docs_at[used]], cols[used], toxic[take], len(features), prior))
    return ToxicityModel(features, np.array([w for w, _ in fitted]), np.array([b for _, b in fitted]))


def score(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and score (0 to 1, higher: more likely toxic) for every row, from its whole text.

    Null and empty texts get the score of a text without any telling word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    id_type = documents.schema[id_col].dataType.simpleString()
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, f"id {id_type}, score double", functools.partial(_score, shared)).withColumnRenamed("id", id_col)


def _keep(model, text_col, most, batches):
    for batch, found in _found(model.value.features, text_col, batches):
        keep = [model.value.score(f) < most for f in found]
        yield {c: [x for x, k in zip(values, keep) if k] for c, values in batch.items()}


def keep_clean(documents: DataFrame, model: ToxicityModel, most: float, text_col: str = "text") -> DataFrame:
    """All columns of the rows whose text scores less than `most`."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_rows(documents, documents.schema, functools.partial(_keep, shared, text_col, most))


def held_out(id_column) -> F.Column:
    """A fixed quarter of all ids, kept from training so that a model can be judged on it."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def train_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the `labels` (doc_id, toxic) and `documents` (doc_id, text) outside the held-out quarter."""
    known = labels.where("toxic is not null").where(~held_out(F.col("doc_id")))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return train(documents.where(~held_out(F.col("doc_id"))), known.where("toxic = 1").select("doc_id"), prior)
