"""The Merkle manifest against a tree that is built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from cabindex.llm.merkle_manifest import fold, merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, root int, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each node all siblings on the way to it."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    sources: dict = {}
    for r in rows:
        sources.setdefault(r[1], []).append((r, leaf_of(r[:5])))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in order:
        leaves = sorted(sources[s], key=lambda x: (x[0][0] is not None, x[0][0] or 0, x[1]))
        trees.append((leaves, *tree_of([leaf for _, leaf in leaves])))
    root, above = tree_of([subroot for _, subroot, _ in trees])
    return [
        (r[0], leaf, subroot, root, sha(proof + outer), r[4] == r[5])
        for (leaves, subroot, proofs), outer in zip(trees, above, strict=True)
        for (r, leaf), proof in zip(leaves, proofs, strict=True)
    ]


@pytest.mark.parametrize("large", [1, 40, 4097, 4500])
def test_manifest_equals_plain_tree(spark, large):
    chosen = random.Random(large)
    sizes = {"big": large, None: 3, "": 1, "é": 17, "z": 1} | {f"s{i}": 2 for i in range(20)}
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = chosen.choice([None, "", "Same text", f"Tëxt {chosen.random()}"])
            changed = text and text.lower() if chosen.random() < 0.2 else text
            rows.append((len(rows) * 7 % 100_003, source, chosen.choice([None, "de"]), len(text or ""), text, changed, 1, "x"))
    rows += [(None, "z", None, None, None, None, 1, "x"), (5, "z", "de", 1, "a", "a", 1, "x"), (5, "z", "de", 1, "b", "b", 1, "x")]
    rows += [(5, "z", "de", 1, "b", "b", 1, "x")] * 2
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": "copy"}, with_proofs=True).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)
    assert all(fold(r.leaf, r.siblings) == r.root and r.verified == (r.folded_root == r.root) for r in found)


def test_one_row_and_no_row(spark):
    row = (1, "a", "en", 1, "x", "X", 1, "x")
    (one,) = merkle_manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == sha("")
    assert merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_root_shows_every_change(spark):
    rows = [(i, f"s{i % 3}", "en", 1, "x", "x", 1, "x") for i in range(100)]
    roots = set()
    for changed in (None, 17, 99):
        frame = spark.createDataFrame([(*r[:4], "y", *r[5:]) if r[0] == changed else r for r in rows], SCHEMA)
        roots |= {r.root for r in merkle_manifest(frame).select("root").distinct().collect()}
    assert len(roots) == 3
