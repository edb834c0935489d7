"""A Merkle manifest of a dataset: one root digest that every row can be checked against.

The rows of each source form a tree in which every 16 consecutive nodes have one parent,
and the roots of the sources form another such tree. Leaves are handled in superblocks of
4096. First each superblock is reduced to its root, and the roots again, until one is
left. Then the leaves of a superblock meet the nodes outside of it that their proofs need,
and one step finishes the proofs and folds every row as received up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import cache
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabindex.llm.staging import staged

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 16
# Levels of the tree within a superblock.
LEVELS = 3

NODE = "tree string, source string, place long, size long, digest string"
OUTER = "tree string, source string, block long, digest string, subroot string, root string, siblings array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values that each say how many bytes they have, so no two rows look alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def node_digest(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def fold(digest: str, siblings: list[str]) -> str:
    """The root above a node; for each level, ``siblings`` has the digests before it and those after it."""
    for before, after in batched(siblings, 2):
        digest = node_digest(before + digest + after)
    return digest


class Subtree:
    """The nodes of one superblock of a tree that has ``size`` nodes in all."""

    def __init__(self, digests: list[str], size: int):
        self.levels: list[list[str]] = []
        while size > 1 and len(self.levels) < LEVELS:
            self.levels.append(digests)
            digests = [node_digest("".join(run)) for run in batched(digests, RUN)]
            size = -(-size // RUN)
        self.root, self.size = digests[0], size

    def siblings(self, place: int) -> list[str]:
        """The digests before and after a node and each of its ancestors in their runs."""
        out = []
        for nodes in self.levels:
            first = place - place % RUN
            out += ["".join(nodes[first:place]), "".join(nodes[place + 1 : first + RUN])]
            place //= RUN
        return out


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0 on, and the ``size`` of that tree.

    The order begins with what trees are sorted by. Each range of rows is numbered on its
    own; a small table of counts then moves it to its place, so no tree is in one task.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "manifest-ranges")
    tree = Window.partitionBy("tree")
    counts = (
        ranged.groupBy("tree", "part")
        .agg(F.count("*").alias("rows"))
        .select(
            "tree",
            "part",
            F.sum("rows").over(tree).alias("size"),
            (F.sum("rows").over(tree.orderBy("part")) - F.col("rows")).alias("before"),
        )
    )
    own = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return ranged.join(counts, ["tree", "part"]).withColumn("place", F.col("before") + own - 1).drop("part", "before")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / RUN**LEVELS))


def _block_root(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    first = nodes.iloc[0]
    subtree = Subtree(nodes["digest"].tolist(), int(first["size"]))
    row = (first["tree"], first["source"], first["block"], subtree.size, subtree.root)
    return pd.DataFrame([row], columns=["tree", "source", "place", "size", "digest"])


def _with_siblings(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """What the superblocks below need from outside, for each node of a superblock of their roots."""
    nodes = nodes.sort_values("place")
    above = outer.iloc[0]
    subtree = Subtree(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))
    return pd.DataFrame(
        {
            "tree": nodes["tree"],
            "source": nodes["source"],
            "block": nodes["place"],
            "digest": nodes["digest"],
            "subroot": above["subroot"],
            "root": above["root"],
            "siblings": [subtree.siblings(i) + list(above["siblings"]) for i in range(len(nodes))],
        }
    )


def _joined_with_outer(nodes: DataFrame, of_sources: bool, step: Callable, schema: str) -> DataFrame:
    """``step`` on each superblock of ``nodes`` together with the nodes outside of it."""
    keys = ["tree", "block"]
    outer = _outer_nodes(nodes, of_sources)
    return _in_blocks(nodes).groupBy(*keys).cogroup(outer.groupBy(*keys)).applyInPandas(step, schema)


def _outer_nodes(nodes: DataFrame, of_sources: bool) -> DataFrame:
    """For each superblock of ``nodes``: the roots above it, and the siblings on the way to them.

    ``of_sources`` tells that the nodes are in the tree above the sources' roots.
    """
    blocks = staged(_in_blocks(nodes).groupBy("tree", "block").applyInPandas(_block_root, NODE), "manifest-nodes")
    if not blocks.where("size > 1").isEmpty():
        return _joined_with_outer(blocks, of_sources, _with_siblings, OUTER)
    if of_sources:
        none, no_siblings = F.lit(None).cast("string"), F.array().cast("array<string>")
        return blocks.select(
            "tree",
            F.col("place").alias("block"),
            none.alias("subroot"),
            F.col("digest").alias("root"),
            no_siblings.alias("siblings"),
        )
    # Each source is down to its root, and these are the leaves of one more tree.
    roots = _numbered(blocks.select(F.lit("").alias("tree"), "source", "digest"), ["source"])
    above = _joined_with_outer(roots, True, _with_siblings, OUTER)
    return above.select(
        F.col("source").alias("tree"),
        F.lit(0).cast("long").alias("block"),
        F.col("digest").alias("subroot"),
        "root",
        "siblings",
    )


def merkle_manifest(
    documents: DataFrame, received: dict[str, str] | None = None, with_proofs: bool = False
) -> DataFrame:
    """The place of every row in the dataset's Merkle tree, and whether it was received unchanged.

    ``documents`` has the columns ``COLUMNS``; ``received`` names the columns that hold
    values as received, such as ``{"text": "text_copy"}``; what it leaves out counts as
    unchanged. Each source's rows are leaves in the order of ``doc_id``, and sources follow
    each other by name. Returns for every row ``doc_id, leaf, subroot`` (its source's root),
    ``root, proof_sha256`` (of all siblings on the way up, left to right), ``folded_root``
    (from the row as received and those siblings) and ``verified``; ``with_proofs`` adds
    ``siblings``, as ``fold`` takes them.

    Rows without a source form a tree that comes first, rows without an id come first in
    their tree, and repeated ids follow each other by digest. An empty table gives no rows.
    """
    received = received or {}
    id_type = documents.schema["doc_id"].dataType.simpleString()
    leaves = staged(
        documents.select(
            "doc_id",
            # Sorts as sources do, with null first.
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
            row_digest(*(F.col(c) for c in COLUMNS)).alias("digest"),
            row_digest(*(F.col(received.get(c, c)) for c in COLUMNS)).alias("received"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "manifest-leaves",
    )
    leaves = staged(
        _numbered(leaves.withColumn("source", F.col("tree")), ["tree", "doc_id", "digest", "row"]), "manifest-places"
    )

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        above = outer.iloc[0]
        outside = list(above["siblings"])
        after = "".join(outside)
        fold_outside = cache(lambda digest: fold(digest, outside))
        subtree = Subtree(rows["digest"].tolist(), int(rows["size"].iloc[0]))
        siblings = [subtree.siblings(i) for i in range(len(rows))]
        out = pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "leaf": rows["digest"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof_sha256": [node_digest("".join(s) + after) for s in siblings],
                "folded_root": [fold_outside(fold(r, s)) for r, s in zip(rows["received"], siblings, strict=True)],
            }
        )
        out["verified"] = out["folded_root"] == out["root"]
        if with_proofs:
            out["siblings"] = [s + outside for s in siblings]
        return out

    schema = (
        f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
        f"verified boolean{', siblings array<string>' if with_proofs else ''}"
    )
    return _joined_with_outer(leaves, False, finish, schema)
