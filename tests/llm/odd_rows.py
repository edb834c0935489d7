"""Documents made up for tests: nulls, empty and long texts, repeated ids and rows, and columns with clashing names."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, row int, text_key int, spans string, kept_id string"


def made_up_text(seed: int, words: int, vocabulary: int = 500) -> str:
    chosen = random.Random(seed)
    return " ".join(f"wört{chosen.randrange(vocabulary)}" for _ in range(words))


def odd_documents(spark: SparkSession, texts: list[str] | None = None) -> DataFrame:
    long = made_up_text(1, 400)
    rows = [
        (None, long),
        (None, None),
        (0, ""),
        (1, None),
        (2, " \n\t "),
        (3, long),
        (3, long),
        (3, "Other text of the same id."),
        (4, long + " end"),
        (5, "start " + long),
        (6, made_up_text(2, 20_000, 50_000)),
        (7, "x" * 5000),
        *((10 + i, text) for i, text in enumerate(texts or [])),
    ]
    return spark.createDataFrame([(*r, 1, 2, "s", "k") for r in rows], SCHEMA).repartition(3)


def ids_and(rows: list, *names: str) -> list[tuple]:
    """Values of rows in an order that nulls don't disturb."""
    return sorted((tuple(row[n] for n in names) for row in rows), key=repr)
