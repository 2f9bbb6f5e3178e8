"""Small document tables for the tests; every text in them is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, id string, lines int, digest string"
SYLLABLES = ("ka", "lo", "mi", "ten", "ru", "sa", "vor", "éa", "ön", "pel")


def prose(rng: random.Random, words: int, line: int = 12) -> str:
    out = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    return "\n".join(" ".join(out[i : i + line]) for i in range(0, words, line))


def frame(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, text, f"row {n}", None if n % 2 else n, None) for n, (i, text) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and very long texts, equal ones, a repeated row, and a row without an id."""
    rng = random.Random(5)
    long = prose(rng, 30_000)
    some = prose(rng, 60)
    return [
        (9, None), (2, None), (3, ""), (4, " \t\r\n"), (7, "x"), (5, long), (6, long), (8, some), (8, some),
        (1, some.upper()), (None, some), (10, "a b  c   d \x85 e\xa0 f  g\x1c h"), (11, "𝒳 emoji 🙂\n\n🙂"), (12, "7" * 50_000),
    ]
