"""Groups of near-duplicate texts by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, and texts are linked when their fingerprints differ in at
most ``max_bits`` of them. Each table compares only the bits of one mask. The masks
come from a code: bit ``i`` has a vector of ``max_bits + 1`` binary digits, and each
mask takes the bits whose vector has an odd product with the mask's own. As
``max_bits`` vectors never span the space, some mask avoids any ``max_bits`` given
bits, so every pair to be linked meets in some table; no link depends on luck.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cabindex.llm.components import connected_components
from cabindex.llm.staging import staged
from cabindex.llm.words import LOWER_CASE, hash_slices, split_words, text_groups

BITS = 64
# Fingerprints of one bucket that are compared in one task; a larger bucket is divided further. Half a million
# different near copies of one text stay below it, so they make no more rows than there are tables.
COMPARED = 16_384
# Comparisons of one step within a bucket.
CELLS = 1 << 18
LANES = np.uint64(0x0101010101010101)


def covering_masks(max_bits: int, level: int = 0) -> list[int]:
    """Bit masks of which one at least avoids any ``max_bits`` bits. Each level deals the bits anew."""
    vectors = [i % (2 ** (max_bits + 1) - 1) + 1 for i in range(BITS)]
    random.Random(level).shuffle(vectors)
    return [
        sum(1 << i for i, v in enumerate(vectors) if (v & mask).bit_count() % 2) for mask in range(1, 2 ** (max_bits + 1))
    ]


def fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is in over half of the shingles' hashes."""
    words = split_words(texts, LOWER_CASE)
    n = np.diff(words.first)
    shingles = np.where(n > 0, np.maximum(n - shingle_words + 1, 1), 0)
    before = np.cumsum(shingles) - shingles
    total = int(shingles.sum())
    begin = np.repeat(words.first[:-1] - before, shingles) + np.arange(total)
    last = begin + np.repeat(np.minimum(n, shingle_words), shingles) - 1
    hashes = hash_slices(words.buffer, words.start[begin], words.end[last])
    # A byte counts up to 255, so bits are summed in parts of 255 hashes first.
    parts = -(-shingles // 255)
    part_of = np.cumsum(parts) - parts
    part_begin = np.repeat(before, parts) + 255 * (np.arange(int(parts.sum())) - np.repeat(part_of, parts))
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(shingles)
    if not len(some):
        return out
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, part_begin)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), part_of[some])
        most = 2 * counts > shingles[some, None]
        out[some] |= (most.astype(np.uint64) << (8 * np.arange(8, dtype=np.uint64) + np.uint64(bit))).sum(
            axis=1, dtype=np.uint64
        )
    return out


def fingerprint(text, shingle_words: int):
    """Column with the fingerprint of a text as a BIGINT; texts without words have 0."""

    @arrow_udf("bigint")
    def of_texts(column: pa.Array) -> pa.Array:
        parts = [fingerprints(texts, shingle_words) for _, texts in text_groups(column)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))

    return of_texts(text)


def _star(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Pairs of places that connect what is connected among the fingerprints of a bucket, one less than there are nodes.

    What is found leaves the search at once, so a dense bucket takes far fewer comparisons than it has pairs.
    """
    left = np.arange(len(prints))
    while len(left):
        root, left = left[0], left[1:]
        edges = [np.array([root])]
        while edges and len(left):
            edge, at_once = edges.pop(), CELLS // len(left) + 1
            if len(edge) > at_once:
                edges.append(edge[at_once:])
            near = (np.bitwise_count(prints[edge[:at_once], None] ^ prints[left]) <= max_bits).any(axis=0)
            if near.any():
                found, left = left[near], left[~near]
                edges.append(found)
                yield np.column_stack([np.full(len(found), root), found])


def _bucket_links(max_bits: int, compared: int):
    """Links within buckets, for rows sorted by bucket. Rows of too large buckets are passed on, without a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.column_stack([np.asarray(c) for c in batch.columns])
            large = rows[:, 3] > compared
            if large.any():
                mask, print_ = rows[large, 0], rows[large, 2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mask), pa.array(print_), pa.nulls(len(mask), pa.int64())], ["mask", "a", "b"]
                )
            rows = np.concatenate([held, rows[~large]])
            begin = np.flatnonzero(np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))[: len(rows)]
            if len(begin) and len(rows) - begin[-1] < rows[-1, 3]:
                held, rows, begin = rows[begin[-1] :], rows[: begin[-1]], begin[:-1]
            else:
                held = rows[:0]
            if not len(rows):
                continue
            prints = rows[:, 2].view(np.uint64) if rows.flags.f_contiguous else rows[:, 2].copy().view(np.uint64)
            size = rows[begin, 3]
            two = begin[size == 2]
            two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
            pairs = [np.column_stack([two, two + 1])]
            for at, n in zip(begin[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                pairs.extend(found + at for found in _star(prints[at : at + n], max_bits))
            a, b = np.concatenate(pairs).T
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(a), pa.int64()), pa.array(rows[a, 2]), pa.array(rows[b, 2])], ["mask", "a", "b"]
            )

    return run


def fingerprint_links(prints: DataFrame, max_bits: int, compared: int = COMPARED) -> DataFrame:
    """Links ``a, b`` with the same connected groups as links between all fingerprints within ``max_bits`` bits.

    In each bucket only one link for each further member of a group is listed, so a group of n
    fingerprints gives about n links in a table and not n * n. Buckets of more than
    ``compared`` fingerprints are divided by further masks until they are smaller.
    """
    members = prints.select(F.lit(0).cast("long").alias("mask"), F.col("fingerprint"))
    links = []
    for level in itertools.count():
        masks = F.array(*(F.lit(m - (m >> 63 << 64)).cast("long") for m in covering_masks(max_bits, level)))
        rows = members.withColumn("more", F.explode(masks)).select(
            F.col("mask").bitwiseOR(F.col("more")).alias("mask"), "fingerprint"
        )
        if level:
            rows = rows.distinct()
        bucket = Window.partitionBy("mask", "bucket")
        found = staged(
            rows.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("bucket"), "fingerprint")
            .withColumn("n", F.count("*").over(bucket))
            .where("n > 1")
            .mapInArrow(_bucket_links(max_bits, compared), "mask long, a long, b long"),
            "bucket-links",
        )
        links.append(found.where("b is not null").select("a", "b"))
        members = found.where("b is null").select("mask", F.col("a").alias("fingerprint"))
        if members.isEmpty():
            break
    union = links[0]
    for more in links[1:]:
        union = union.union(more)
    return union.distinct()


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every row of ``documents`` (``doc_id, text``).

    Returns ``doc_id, text_key, fingerprint, component_id, stays``: ``text_key`` is a
    hash of id and text that tells rows of one id apart, ``component_id`` the smallest id that links
    reach, and ``stays`` is true for the row to keep of each group: the smallest id,
    and among repeated rows of that id all rows of one text. Missing and empty texts
    have fingerprint 0 and are linked like others. Rows without an id are grouped too;
    they come last in their group, and a group of only such rows has a null
    ``component_id``.
    """
    rows = staged(
        documents.select(
            "doc_id", F.xxhash64("doc_id", "text").alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    different = staged(rows.groupBy("fingerprint").agg(first), "different-fingerprints")
    reached = connected_components(fingerprint_links(different, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = different.join(reached, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    firsts = groups.groupBy("component").agg(F.min("first").alias("kept"))
    groups = staged(groups.join(firsts, "component").select("fingerprint", "kept"), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("kept.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))).alias("stays"),
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group, with all its columns; of repeated rows one stays."""
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    key = ["id_or_0", "text_key"]
    kept = groups.where("stays").select(F.coalesce("doc_id", F.lit(0)).alias("id_or_0"), "text_key").distinct()
    rows = documents.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.lit(0)).alias("id_or_0"),
        F.xxhash64("doc_id", "text").alias("text_key"),
    )
    return rows.join(kept, key).dropDuplicates(key).select("row.*")
