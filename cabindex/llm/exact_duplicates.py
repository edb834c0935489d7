"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal when they are identical without white space. The index has two tables on
the folder that all executors share: the texts, and buckets that hold a range of hash keys
each. The directory doubles while buckets are overfull: each doubling looks at one more bit
of the keys and splits only those buckets. A bucket then has one owner task, which chains
texts with the same key and compares them byte by byte, so a collision never joins two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cabindex.llm.staging import staged

KEY_BITS = 63
# Bytes of text in a bucket. A bucket with a single key can't be split and may hold more.
BUCKET_BYTES = 32 << 20
SPACE = b" \t\n\v\f\r"

# A row for each document. Only the first of equal texts in a batch has the text and counts for all of them.
TEXTS = (
    "row long, doc_id {id}, leader long, key long, bytes long, text binary, copies long, "
    "best struct<fewer_chars long, no_id boolean, doc_id {id}, row long>"
)
BUCKETS = "key long, leader long, keep_row long, keep_id {id}, group_size long, text_sha256 string"


def _texts(key_bits: int, id_type: pa.DataType):
    """Keys of normalised texts, with equal texts of a batch put together before anything is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, compress = TaskContext.get().partitionId() << 33, zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            ids = batch.column("doc_id").to_pylist()
            seen: dict[bytes, dict] = {}
            leaders = []
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                plain = (text.as_py() or b"").translate(None, SPACE)
                best = (-chars[i], ids[i] is None, ids[i], row + i)
                first = seen.get(plain)
                if first is None:
                    key = xxhash.xxh64_intdigest(plain) >> 64 - key_bits
                    seen[plain] = first = {"at": i, "key": key, "copies": 0, "best": best}
                elif _rank(best) < _rank(first["best"]):
                    first["best"] = best
                first["copies"] += 1
                leaders.append(first)
            own = [first["at"] == i for i, first in enumerate(leaders)]
            lead = [first if o else None for first, o in zip(leaders, own, strict=True)]
            texts = iter(seen)
            plain = [next(texts) if o else None for o in own]
            fields = zip(*(first["best"] for first in seen.values()), strict=True)
            best = pa.StructArray.from_arrays(
                [pa.array(v, t) for v, t in zip(fields, (pa.int64(), pa.bool_(), id_type, pa.int64()), strict=True)],
                ["fewer_chars", "no_id", "doc_id", "row"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(own))),
                    batch.column("doc_id").cast(id_type),
                    pa.array([row + first["at"] for first in leaders], pa.int64()),
                    pa.array([x and x["key"] for x in lead], pa.int64()),
                    pa.array([None if p is None else len(p) for p in plain], pa.int64()),
                    pa.array([None if p is None else compress(p) for p in plain], pa.binary()),
                    pa.array([x and x["copies"] for x in lead], pa.int64()),
                    best.take(pa.array(np.where(own, np.cumsum(own) - 1, -1), mask=~np.array(own))),
                ],
                ["row", "doc_id", "leader", "key", "bytes", "text", "copies", "best"],
            )
            row += len(own)

    return run


def _rank(best: tuple) -> tuple:
    """Sorts the row to keep first: most characters, then the smallest id, then the first row."""
    fewer_chars, no_id, doc_id, row = best
    return (fewer_chars, no_id, row) if no_id else (fewer_chars, no_id, doc_id, row)


def bucket_starts(keys: DataFrame, bucket_bytes: int, key_bits: int = KEY_BITS) -> list[int]:
    """The first key of each bucket, in order, for ``keys`` with ``key, bytes``.

    The driver holds one number for every ``bucket_bytes`` of text or so.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    # Until then, buckets are overfull on average.
    depth, starts, full = min(max(0, (total // bucket_bytes).bit_length() - 1), key_bits), [], None
    while True:
        rows = keys.withColumn("slot", F.shiftright("key", key_bits - depth))
        if full is not None:
            rows = rows.join(F.broadcast(full), F.shiftright("slot", 1) == full["full"])
        slots = rows.groupBy("slot").agg(
            F.sum("bytes").alias("bytes"), (F.min("key") < F.max("key")).alias("divisible")
        )
        found = slots.select("slot", (F.col("divisible") & (F.col("bytes") > bucket_bytes)).alias("overfull")).toArrow()
        slot, overfull = (np.asarray(c) for c in found.columns)
        starts += (slot[~overfull] << key_bits - depth).tolist()
        if not overfull.any():
            return sorted(starts)
        full = keys.sparkSession.createDataFrame(found.filter(found["overfull"]).select(["slot"]).rename_columns(["full"]))
        depth += 1


def _owner(id_type: pa.DataType):
    """Chains of equal texts, for the texts of a bucket in the order of their keys."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(c) for c in ("key", "leader", "copies", "best", "text")]
            yield from zip(*(c.to_pylist() for c in columns[:3]), *columns[3:], strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = zstandard.ZstdDecompressor().decompress
        names = ["key", "leader", "keep_row", "keep_id", "group_size", "text_sha256"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), id_type, pa.int64(), pa.string()]
        out: list[tuple] = []
        for key, same_key in groupby(entries(batches), itemgetter(0)):
            chain: dict[bytes, list] = {}  # a dict compares the bytes of texts with the same hash
            for _, leader, copies, best, text in same_key:
                row = tuple(best.as_py().values())
                group = chain.setdefault(plain(text.as_py()), [row, 0, []])
                group[0] = min(group[0], row, key=_rank)
                group[1] += copies
                group[2].append(leader)
            for text, (best, size, leaders) in chain.items():
                digest = hashlib.sha256(text).hexdigest()
                out += [(key, leader, best[3], best[2], size, digest) for leader in leaders]
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)

    return run


def exact_duplicates(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = KEY_BITS) -> DataFrame:
    """The group of equal texts that each row of ``documents`` (``doc_id, text``) is in, and whether it stays.

    White space doesn't count, and a null text is an empty one. Returns for every row
    ``doc_id, keep_id`` (``doc_id`` of the row that stays), ``group_size, kept`` and
    ``text_sha256`` of the text without white space. One row of each group stays: the one with
    the most characters, then the smallest id. Rows without an id come after the others, and
    of rows alike in both the first one read stays.
    """
    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    id_type = spark.createDataFrame([], f"doc_id {kind}").toArrow().schema.field(0).type
    texts = staged(
        documents.select("doc_id", "text").mapInArrow(_texts(key_bits, id_type), TEXTS.format(id=kind)), "index-texts"
    )
    leaders = texts.where("row = leader")
    starts = np.array(bucket_starts(leaders.select("key", "bytes"), bucket_bytes, key_bits), np.int64)
    directory = spark.sparkContext.broadcast(starts)

    @arrow_udf("int")
    def bucket(key: pa.Array) -> pa.Array:
        return pa.array((np.searchsorted(directory.value, np.asarray(key), side="right") - 1).astype(np.int32))

    buckets = staged(
        leaders.select("key", "leader", "copies", "best", "text", bucket("key").alias("bucket"))
        .repartitionById(max(1, len(starts)), "bucket")
        .sortWithinPartitions("key")
        .mapInArrow(_owner(id_type), BUCKETS.format(id=kind)),
        "index-buckets",
    )
    return texts.select("row", "doc_id", "leader").join(buckets, "leader").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )
