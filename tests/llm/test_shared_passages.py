"""Benchmark overlap and repeated passages against sets of all word windows."""

from __future__ import annotations

import re
from collections import defaultdict

from odd_rows import SCHEMA, made_up_text, odd_documents

from cabindex.llm import benchmark_overlap as overlap
from cabindex.llm.repeated_passages import without_repeated_passages


def hits(text: str | None, windows: dict[tuple, set[str]]) -> tuple[int, int, list[str]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    hit, items = set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            if own := windows.get(tuple(words[i : i + size])):
                hit |= set(range(i, i + size))
                items |= own
    return len(words), len(hit), sorted(items)


def test_overlap_equals_set_of_windows(spark, monkeypatch):
    passage = made_up_text(9, 40)
    texts = [
        f"Before {passage.upper().replace('Ö', 'ö')}, after.",
        made_up_text(8, 300) + " " + " ".join(passage.split()[3:18]),
        "It says: Short-item here! And more words that no item has, " + made_up_text(7, 100),
        " ".join(passage.split()[:12]),
    ]
    items = [(1, passage), (2, "short ITEM"), (3, None), (4, ""), (None, made_up_text(7, 100)), (12, passage), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(r"[a-zö0-9]+", (text or "").lower())
        for i in range(len(words) - min(13, len(words)) + 1) if words and item else ():
            windows[tuple(words[i : i + 13])].add(str(item))
    documents = odd_documents(spark, texts)
    expected = sorted(((r.doc_id, *hits(r.text, windows)) for r in documents.collect()), key=repr)
    for words_at_once in (overlap.BROADCAST_WORDS, 60):  # the second takes several scans
        monkeypatch.setattr(overlap, "BROADCAST_WORDS", words_at_once)
        found = overlap.benchmark_overlap(documents, benchmark, name="row").collect()
        assert sorted(((r.doc_id, r.row.n_words, r.row.n_hit, r.row["items"]) for r in found), key=repr) == expected
        assert all(sum(s["words"] for s in r.row.spans) == r.row.n_hit for r in found)
    kept = overlap.without_benchmark_texts(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.where("doc_id >= 10").collect()} == {11, 12, 13} - {
        d for d, n, hit, _ in expected if d and hit and 20 * hit >= n
    }


def test_passages_equal_set_of_windows(spark):
    passage, other = made_up_text(21, 70), made_up_text(22, 60)
    texts = [
        made_up_text(30, 100) + "\n" + passage + "\n" + made_up_text(31, 100),
        made_up_text(32, 90) + "  " + passage + "\t" + other,
        other + " " + passage,
        " ".join(passage.split()[10:59]),
        " ".join(passage.split()[5:56]),
        "a b " * 60,
        "b a " * 60,
        passage + " " + passage,
    ]
    documents = odd_documents(spark, texts)
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in documents.collect()]
    first: dict[tuple, int] = {}
    for doc_id, words in rows:
        for i in range(len(words) - 49) if doc_id is not None else ():
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, doc_id), doc_id)
    expected = []
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - 49) if doc_id is not None else ():
            if first[tuple(words[i : i + 50])] < doc_id:
                gone |= set(range(i, i + 50))
        left = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), left))
    found = without_repeated_passages(documents, name="removed")
    assert found.columns == [*documents.columns, "removed"]
    got = [(r.doc_id, r.removed.n_words, r.removed.n_removed, b" ".join((r.text or "").encode().split())) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(n for _, _, n, _ in expected) > 400


def test_texts_without_repeats_do_not_change(spark):
    documents = odd_documents(spark, [" two  spaces\n\n and more \n"]).where("doc_id in (0, 1, 2, 6, 7, 10)")
    found = without_repeated_passages(documents).select(*documents.columns)
    assert sorted(found.collect(), key=repr) == sorted(documents.collect(), key=repr)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert without_repeated_passages(empty).count() == 0
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert overlap.without_benchmark_texts(odd_documents(spark), no_items).count() == odd_documents(spark).count()
