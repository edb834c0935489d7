"""Answering lookup requests as they arrive, against the saved route index.

Requests land as Parquet files in ``requested_at`` order. Each micro-batch
is validated and answered as an ordinary batch query: the batch's distinct
keys (bounded by the batch size) are broadcast to pick the matching index
rows with a semi join, so the index is scanned but never shuffled, and the
few picked rows are joined back to the requests, keeping misses with
``found = false``. Answers go to a batch log whose folders are named by
batch id, so after a stop and restart no request is answered twice and
none is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabindex.operators.joins import bounded_broadcast
from cabindex.operators.lookup import ANSWER_WITH_MISSES_COLUMNS, lookup_many
from cabindex.operators.route_index import INDEX_COLUMNS, KEY
from cabindex.sources.requests import valid_request_keys
from cabindex.sources.tables import ROUTE_REQUEST_SCHEMA
from cabindex.streaming.batch_log import landed_files, read_batches, write_batch

# Distinct request keys of one micro-batch broadcast to pick index rows.
MAX_BATCH_KEYS = 1_000_000

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("found", T.BooleanType()),
        T.StructField("average_duration", T.DoubleType()),
        T.StructField("average_amount", T.DoubleType()),
    ]
)


def landed_requests(spark: SparkSession, landing_dir: str, *, files_per_batch: int = 1) -> DataFrame:
    """A stream of landed request files with the declared request schema, oldest first."""
    return landed_files(spark, landing_dir, ROUTE_REQUEST_SCHEMA, files_per_batch)


def answer_requests(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Answers to one batch of valid request keys, misses kept, picking index rows by semi join."""
    wanted = bounded_broadcast(keys.select(*KEY).distinct(), MAX_BATCH_KEYS)
    picked = index.select(*INDEX_COLUMNS).join(wanted, KEY, "left_semi")
    return lookup_many(picked, keys, keep_misses=True)


def start_request_answers(
    spark: SparkSession,
    landing_dir: str,
    index: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer every valid request that lands, writing one answer row per request to ``output_dir``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's keys are read twice (bounded count, join); keep them for the batch.
        keys = valid_request_keys(batch).persist()
        write_batch(answer_requests(index, keys), output_dir, batch_id)
        keys.unpersist()

    writer = (
        landed_requests(spark, landing_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("request_answers")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """The answers written so far."""
    return read_batches(spark, output_dir, ANSWER_SCHEMA).select(*ANSWER_WITH_MISSES_COLUMNS)

