"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash
from odd_rows import SCHEMA, ids_and, made_up_text, odd_documents

from cabindex.llm.components import connected_components
from cabindex.llm.simhash_groups import covering_masks, fingerprint_links, near_duplicate_groups, without_near_duplicates


def by_definition(text: str | None, n: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(nodes: list, linked) -> dict:
    """The group of each node, by comparing all pairs."""
    group = {n: n for n in nodes}
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {n: new if g == old else g for n, g in group.items()}
    return group


def test_some_mask_avoids_any_three_bits():
    masks = covering_masks(3)
    assert all(any(m & d == 0 for m in masks) for d in (1 << a | 1 << b | 1 << c for a, b, c in itertools.combinations(range(64), 3)))


def test_groups_equal_comparison_of_all_pairs(spark):
    chosen, texts = random.Random(5), []
    for seed in range(6):
        words = made_up_text(seed, 300).split()
        for _ in range(6):
            words[chosen.randrange(300)] = "changed"
            texts.append(" ".join(words))
    documents = odd_documents(spark, texts)
    rows = documents.collect()
    prints = {by_definition(r.text) for r in rows}
    group = grouped(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(set(group.values())) < len(prints)
    smallest: dict[int, int] = {}
    for r in rows:
        if r.doc_id is not None:
            g = group[by_definition(r.text)]
            smallest[g] = min(smallest.get(g, r.doc_id), r.doc_id)
    expected = [(r.doc_id, by_definition(r.text), smallest.get(group[by_definition(r.text)])) for r in rows]
    found = near_duplicate_groups(documents).collect()
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=repr) == sorted(expected, key=repr)
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert [x[0] for x in ids_and(kept.collect(), "doc_id")] == sorted(smallest.values(), key=lambda x: repr((x,)))


def test_large_buckets_are_divided(spark):
    # All fingerprints differ in 12 bits at most, so buckets hold very many of them.
    chosen = random.Random(1)
    prints = sorted({sum(chosen.randrange(2) << (5 * b) for b in range(12)) for _ in range(300)})
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = fingerprint_links(frame, max_bits=1, compared=8)
    found = {r.node: r.component for r in connected_components(links).collect()}
    group = grouped(prints, lambda a, b: (a ^ b).bit_count() <= 1)
    assert {p: found.get(p, p) for p in prints} == group


def test_many_near_copies_make_no_more_rows_than_tables(spark):
    # Made-up fingerprints of near copies: a few bits are often flipped, the others hardly ever.
    chosen = np.random.default_rng(2)
    flipped = chosen.random((40_000, 64)) < np.where(np.arange(64) % 4 == 0, 0.4, 0.004)
    prints = np.unique((flipped.astype(np.int64) << np.arange(64)).sum(axis=1))
    frame = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    links = fingerprint_links(frame, max_bits=3)
    assert links.count() < 15 * len(prints)
    found = {r.node: r.component for r in connected_components(links).collect()}
    left, groups = prints, {}
    while len(left):
        group, left = left[:1], left[1:]
        edge = group
        while len(edge) and len(left):
            near = np.zeros(len(left), bool)
            for p in edge:
                near |= np.bitwise_count((left ^ p).view(np.uint64)) <= 3
            edge, left = left[near], left[~near]
            group = np.append(group, edge)
        groups |= dict.fromkeys(group.tolist(), int(group.min()))
    assert {p: found.get(p, p) for p in prints.tolist()} == groups


def test_components_of_long_chains(spark):
    order = np.random.default_rng(0).permutation(200)
    links = [(int(a), int(b)) for a, b in zip(order[:150], order[1:150], strict=False)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {int(n): int(order[:150].min()) for n in order[:150]}


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
