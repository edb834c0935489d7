"""Repetition measures against a search of all pairs of positions."""

from __future__ import annotations

import random

import numpy as np
from odd_rows import SCHEMA, odd_documents
from pyspark.sql import functions as F

from cabindex.llm.repetition import MEASURES, good_documents, measures, repetition


def by_all_pairs(text: str | None, copied_words: int) -> list[int]:
    words = (text or "").encode().split()
    n = len(words)
    lengths = [0] * n
    for i in range(n):
        for j in range(i):
            k = 0
            while i + k < n and words[i + k] == words[j + k]:
                k += 1
            lengths[i], lengths[j] = max(lengths[i], k), max(lengths[j], k)
    three = {i + k for i in range(n) if lengths[i] >= 3 for k in range(3)}
    copied = {i + k for i in range(n) if lengths[i] >= copied_words for k in range(lengths[i])}
    lines = [x for x in (text or "").split("\n") if x.encode().strip()]
    return [
        n,
        sum(len(w.decode()) for w in words),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(three),
        len(copied),
        max(lengths, default=0),
    ]


def test_measures_equal_search_of_all_pairs():
    chosen = random.Random(3)
    texts = [" ".join(chosen.choices("abcé", k=chosen.randrange(50))) for _ in range(80)]
    texts += [None, "", "\n \n", "q " * 40, "a b\na b\n\na b ", "#* |x| <b>", " ".join("abcdefghij" * 4)]
    found = np.stack(measures([None if t is None else t.encode() for t in texts], 8), axis=1).tolist()
    assert found == [by_all_pairs(t, 8) for t in texts]


def test_rules_drop_short_and_repetitive_texts(spark):
    block = " ".join(f"w{i}" for i in range(120))
    texts = {10: block, 11: f"{block}\n{block}", 12: "one two three " * 40, 13: "too short"}
    documents = odd_documents(spark, list(texts.values()))
    kept = good_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.where("doc_id >= 10").collect()} == {10}
    assert {r.doc_id for r in kept.where("doc_id < 10").collect()} == {3, 4, 5, 6}


def test_long_copies_count_by_the_length_of_the_text(spark):
    def other(i: int, n: int) -> str:
        return " ".join(f"o{i}x{j}" for j in range(n))

    paragraph, title = other(-1, 90), other(-2, 12)
    texts = {
        10: "\n".join(f"{paragraph}\n{other(i, 135)}" for i in range(5)),  # a copied paragraph is 40% of it
        11: f"{title}\n{title}\n{other(0, 48)}",  # a title is a third of it
        12: f"{paragraph}\n{other(0, 900)}\n{paragraph}",
    }
    kept = good_documents(odd_documents(spark, list(texts.values()))).where("doc_id >= 10")
    assert {r.doc_id for r in kept.collect()} == {11, 12}


def test_empty_table_and_null_text(spark):
    assert good_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    row = odd_documents(spark).where("text is null").select(repetition(F.col("text")).alias("m")).first()
    assert [row.m[name] for name in MEASURES] == [0] * len(MEASURES)
