"""Alarms for zones from which no trip records come any more.

The feed's clock is the latest ``received_at`` so far. A zone is silent once the clock is more than
``SILENCE`` past its last record, whichever zone's record moved the clock. Each
micro-batch compares the clock with every zone's last record, so an alarm is raised while
the silence lasts. What is kept between batches is one row for each zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabindex.streaming.batch_log import committed_batches, read_batches, write_batch
from cabindex.streaming.trip_feed import landed_feed

SILENCE = "INTERVAL 6 HOURS"
ALARMS = T.StructType(
    [
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("last_received_at", T.TimestampType()),
        T.StructField("alarm_at", T.TimestampType()),
    ]
)
# ``clock`` is the clock when the row was written; until then, alarms for the zone were raised.
WATCHED = T.StructType(
    [
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("clock", T.TimestampType()),
    ]
)


def next_alarms(records: DataFrame, watched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The alarms that new records bring, and each zone's last record after them.

    ``records`` has ``pickup_id, received_at``; one without a zone only moves the clock.
    ``watched`` is what the call before returned, at first an empty table.
    """
    clock = records.agg(F.max("received_at")).first()[0]
    before = watched.agg(F.max("clock")).first()[0]
    clock = F.lit(max(filter(None, (clock, before)), default=None)).cast("timestamp")
    signs = records.where("pickup_id IS NOT NULL").select("pickup_id", "received_at", F.lit(None).cast("timestamp").alias("clock"))
    signs = signs.union(watched.select(*WATCHED.names)).groupBy("pickup_id", "received_at").agg(F.max("clock").alias("clock"))
    following = F.lead("received_at").over(Window.partitionBy("pickup_id").orderBy("received_at"))
    alarm_at = F.col("received_at") + F.expr(SILENCE)
    timed = signs.select("pickup_id", "received_at", "clock", following.alias("following"), alarm_at.alias("alarm_at"))
    due = (F.coalesce("following", clock) > F.col("alarm_at")) & ~F.coalesce(F.col("clock") > F.col("alarm_at"), F.lit(False))
    alarms = timed.where(due).select("pickup_id", F.col("received_at").alias("last_received_at"), "alarm_at")
    last = signs.groupBy("pickup_id").agg(F.max("received_at").alias("received_at")).withColumn("clock", clock)
    return alarms, last


def start_silence_alarms(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch feed files that land in the order of ``received_at``, and write alarms as they fall due."""
    watched_dir, alarms_dir = f"{state_dir.rstrip('/')}/watched", f"{state_dir.rstrip('/')}/alarms"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again starts from what the batch before it left.
        earlier = max((i for i in committed_batches(spark, watched_dir) if i < batch_id), default=-1)
        watched = read_batches(spark, watched_dir, WATCHED).where(F.col("batch_id") == earlier)
        alarms, last = next_alarms(batch.select("pickup_id", "received_at"), watched.drop("batch_id"))
        write_batch(alarms, alarms_dir, batch_id)
        write_batch(last, watched_dir, batch_id)

    writer = (
        landed_feed(spark, landing_dir, files_per_batch=files_per_batch, bytes_per_batch=bytes_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("zone_silence")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alarms(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alarms raised so far."""
    return read_batches(spark, f"{state_dir.rstrip('/')}/alarms", ALARMS).drop("batch_id")
