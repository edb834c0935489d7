"""Token ids of documents as binary segments with Elias-Fano coded document boundaries.

A token file is a folder of Parquet files with one row per segment. ``ids`` is the
concatenated array of all token ids of a run of documents, two bytes each where the
vocabulary allows. Where each document ends in it is an Elias-Fano code, so finding a
document takes one select and no table of 64-bit offsets. Spark commits the files of
each task as a whole, so a task that is lost and run again leaves nothing half written.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cabindex.llm.elias_fano import EliasFano
from cabindex.llm.token_ids import text_encoder
from cabindex.llm.words import text_groups

# Bytes of text in a partition, and so of one part of the ordered whole.
PART_BYTES = 8 << 20

SEGMENT = (
    "part int, start_in_part long, doc_ids array<{id}>, id_bytes int, ids binary, "
    "low_bits int, low binary, high binary, counts binary"
)


def parts_of(documents: DataFrame) -> int:
    """How many partitions of about ``PART_BYTES`` the texts fill."""
    return (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1


def with_end(ids: np.ndarray, first: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with an end id after each text, and where each text then begins and ends."""
    return np.insert(ids, first[1:], end_id), first + np.arange(len(first))


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode each ``text`` and write the ids in ascending order of ``doc_id``.

    Every document is followed by ``end_id``; a null or empty text has only that. Rows
    without an id come first, and rows of one id follow each other.
    """
    order = ["doc_id", "text_key"]
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    rows = rows.repartitionByRange(parts_of(documents), *order).sortWithinPartitions(*order)

    model = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = text_encoder(model.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for begin, texts in text_groups(batch.column("text")):
                ids, first = with_end(*encoder.encode(texts), end_id)
                ends = EliasFano.encode(first[1:])
                row = {
                    "part": part,
                    "start_in_part": start,
                    "doc_ids": batch.column("doc_id").slice(begin, len(texts)).to_pylist(),
                    "id_bytes": ids.dtype.itemsize,
                    "ids": ids.tobytes(),
                    "low_bits": ends.low_bits,
                    "low": ends.low,
                    "high": ends.high,
                    "counts": ends.counts,
                }
                start += len(ids)
                yield pa.RecordBatch.from_pylist([row], pa.schema(segment_type))

    id_type = rows.schema["doc_id"].dataType
    schema = SEGMENT.format(id=id_type.simpleString())
    segment_type = _arrow_fields(documents.sparkSession, schema)
    rows.drop("text_key").mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)


def _arrow_fields(spark: SparkSession, schema: str) -> list[pa.Field]:
    return list(to_arrow_schema(spark.createDataFrame([], schema).schema))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file in any order.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens`` and ``ids``,
    its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    id_type = segments.schema["doc_ids"].dataType.elementType
    schema = f"part int, doc_id {id_type.simpleString()}, start_in_part long, n_tokens long, ids binary"
    kinds = _arrow_fields(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                size = len(row["doc_ids"])
                code = EliasFano(size, *(row[c].as_py() for c in ("low_bits", "low", "high", "counts")))
                first = np.append(0, code.numbers())
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['id_bytes'].as_py()}").astype("<u4")
                offsets = pa.py_buffer((4 * first).astype(np.int32))
                columns = [
                    pa.array(np.full(size, row["part"].as_py(), np.int32)),
                    row["doc_ids"].values.cast(kinds[1].type),
                    pa.array(row["start_in_part"].as_py() + first[:-1]),
                    pa.array(np.diff(first)),
                    pa.Array.from_buffers(pa.binary(), size, [None, offsets, pa.py_buffer(ids)]),
                ]
                yield pa.RecordBatch.from_arrays(columns, [k.name for k in kinds])

    sizes = segments.groupBy("part").agg(
        F.max(F.col("start_in_part") + F.octet_length("ids") / F.col("id_bytes")).cast("long").alias("size")
    )
    # One row for each part: some ten thousand for a terabyte.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return (
        segments.mapInArrow(run, schema)
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")
    )
