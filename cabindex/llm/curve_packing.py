"""Packing of documents into token sequences in the order of a space-filling curve.

A document's words are hashed into a vector, the vector is projected to a few
dimensions, and the place of that point on a Hilbert curve is the document's key.
Documents close to each other on the curve have similar words. They are range-sorted by
key, joined to one stream of ids in each partition, and the stream is cut into
sequences, so only the last sequence of a partition is short.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cabindex.llm.staging import staged
from cabindex.llm.token_files import parts_of, with_end
from cabindex.llm.token_ids import text_encoder
from cabindex.llm.words import LOWER_CASE, hash_words, split_words, text_groups

HASHED = 256
DIMENSIONS = 4
BITS = 15  # for each dimension
ROW_BITS = 12


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2 ** bits``, a row for each point."""
    x = points.T.astype(np.int64).copy()
    # Undo the turns and mirrorings of each level of the curve, from the largest squares down.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(turned)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | axis >> level & 1
    return keys


def points_of(texts: list[bytes | None]) -> np.ndarray:
    """A point for each text from its hashed words; texts without words share one point."""
    words = split_words(texts, LOWER_CASE)
    bucket = (hash_words(words) >> np.uint64(56)).astype(np.int64)
    counts = np.bincount(words.text_of() * HASHED + bucket, minlength=len(texts) * HASHED)
    vectors = np.sqrt(counts.reshape(-1, HASHED))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    vectors -= vectors.sum(axis=1, keepdims=True) / HASHED  # what all longer texts have in common
    projected = vectors @ np.random.default_rng(0).standard_normal((HASHED, DIMENSIONS))
    # The logistic function spreads the projections over the whole grid.
    return (((1 << BITS) - 1) / (1 + np.exp(-4 * projected))).astype(np.int64)


def curve_place(text: Column, row: Column, starts: Broadcast | None = None) -> Column:
    """Struct column with the place of a text on the curve, ``curve_key``, and its ``part`` by the first key of each.

    The last bits of the key come from ``row``, a hash of the row, so that very many copies of a text can be parted.
    """

    @arrow_udf("curve_key bigint, part int")
    def run(column: pa.Array, row: pa.Array) -> pa.Array:
        keys = np.concatenate([np.zeros(0, np.int64), *(hilbert_keys(points_of(texts)) for _, texts in text_groups(column))])
        keys = keys >> ROW_BITS << ROW_BITS | np.asarray(row) & (1 << ROW_BITS) - 1
        part = np.searchsorted(starts.value[1:], keys, side="right") if starts else np.zeros(len(keys))
        return pa.StructArray.from_arrays([pa.array(keys), pa.array(part.astype(np.int32))], ["curve_key", "part"])

    return run(text, row)


def _part_starts(keys: DataFrame, parts: int) -> np.ndarray:
    """The first ``curve_key`` of each of ``parts`` ranges with as many ``bytes`` each, as far as keys allow.

    Long texts lie close together on the curve, so ranges of as many rows each would be uneven.
    Each range partition adds up its own rows; the driver gets one key for each part.
    """
    tasks = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(tasks, "curve_key").withColumn("task", F.spark_partition_id())
    ranged = staged(ranged, "curve-ranges")
    order = Window.orderBy("task")  # one row for each task
    totals = ranged.groupBy("task").agg(F.sum("bytes").alias("own")).select(
        "task", (F.sum("own").over(order) - F.col("own")).alias("before"), F.sum("own").over(Window.partitionBy()).alias("all")
    )
    end = F.col("before") + F.sum("bytes").over(Window.partitionBy("task").orderBy("curve_key", "row"))
    part = F.floor((end - 1) * parts / F.col("all")).alias("part")
    placed = ranged.join(F.broadcast(totals), "task").select("curve_key", part)
    return np.sort(np.asarray(placed.groupBy("part").agg(F.min("curve_key")).toArrow()[1], np.int64))


def packed_sequences(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pieces of all documents in sequences of ``size`` tokens.

    ``documents`` has ``doc_id, text``. Each text is encoded and followed by ``end_id``; a
    null or empty text has only that. Returns a row for each piece: ``doc_id, start`` (in
    the document), ``length, ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``
    (of the whole document), ``sequence_id`` and ``offset`` (in the sequence). Sequences
    are full, but for the last one of each partition.
    """
    row = F.xxhash64("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1).cast("long")
    keys = documents.select(
        curve_place(F.col("text"), row)["curve_key"].alias("curve_key"),
        n_bytes.alias("bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    starts = documents.sparkSession.sparkContext.broadcast(_part_starts(staged(keys, "curve-keys"), parts_of(documents)))
    rows = documents.select("doc_id", "text", curve_place(F.col("text"), row, starts).alias("place"))
    rows = rows.select("doc_id", "text", "place.*").repartitionById(max(1, len(starts.value)), "part")
    rows = rows.sortWithinPartitions("curve_key", "doc_id").select("doc_id", "text")

    model = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_sequence, at = text_encoder(model.value), TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for begin, texts in text_groups(batch.column("text")):
                ids, first = with_end(*encoder.encode(texts), end_id)
                # Cuts of the stream: between documents, and where a sequence is full.
                cuts = np.union1d(first, np.arange(-at % size, len(ids), size))
                start, length = cuts[:-1], np.diff(cuts)
                doc = np.searchsorted(first, start, side="right") - 1
                offsets = pa.py_buffer((4 * cuts).astype(np.int32))
                columns = [
                    batch.column("doc_id").take(pa.array(begin + doc)),
                    pa.array(start - first[doc]),
                    pa.array(length),
                    pa.Array.from_buffers(pa.binary(), len(start), [None, offsets, pa.py_buffer(ids.astype("<u4"))]),
                    pa.array(np.diff(first)[doc]),
                    pa.array(first_sequence + (at + start) // size),
                    pa.array((at + start) % size),
                ]
                at += len(ids)
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
                )

    return rows.mapInArrow(
        run,
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long",
    )
