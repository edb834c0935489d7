"""Exact duplicates against a plain comparison of all texts, also with keys that collide."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from odd_rows import SCHEMA, odd_documents

from cabindex.llm.exact_duplicates import bucket_starts, exact_duplicates


def plain(text: str | None) -> str:
    return "".join(c for c in text or "" if c not in " \t\n\v\f\r")


def checked(rows: list, found: list) -> None:
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r.text)].append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
    want = []
    for text, members in groups.items():
        _, no_id, keep = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(None if n else i, None if no_id else keep, len(members), digest) for _, n, i in members]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == sorted(want, key=repr)
    stays = [r for r in found if r.kept]
    assert len(stays) == len(groups) and all(r.doc_id == r.keep_id for r in stays)


@pytest.mark.parametrize("key_bits", [63, 3, 1])
def test_groups_equal_plain_comparison(spark, key_bits):
    chosen = random.Random(key_bits)
    texts = [f"{' ' * chosen.randrange(3)}text {chosen.randrange(60)}\n" for _ in range(300)] + ["te xt 1", " text 1"]
    documents = odd_documents(spark, texts)
    checked(documents.collect(), exact_duplicates(documents, bucket_bytes=100, key_bits=key_bits).collect())


def test_overfull_buckets_split(spark):
    # One key with very many bytes, a close neighbour of it, and others far from both.
    keys = [(5, 90)] * 50 + [(4, 10), (200, 60), (201, 60), (90, 1)]
    starts = bucket_starts(spark.createDataFrame(keys, "key long, bytes long"), 100, 8)
    held = defaultdict(list)
    for key, size in keys:
        held[max(s for s in starts if s <= key)].append((key, size))
    assert starts == sorted(set(starts)) and set(starts) == set(held)
    assert all(sum(s for _, s in rows) <= 100 or len({k for k, _ in rows}) == 1 for rows in held.values())


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
