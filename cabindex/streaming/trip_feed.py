"""Streaming upserts of the typed trip feed, and pickup counts per zone and 15-minute window.

Feed records land as Parquet files in ``received_at`` order, in batches of
any size. Each micro-batch is reduced to the latest version of every trip it
holds and appended to a version log (``<state>/versions``). The current
trips table is the latest version per ``trip_id`` over the log: a trip's
row is replaced only by a row with a later ``received_at``, so a late
older version never wins, whatever order batches arrive in. Appending costs
work in proportion to the batch, not to the table; the read is one
aggregate with map-side combining over the latest snapshot written by
``compact_trip_state`` and the batches after it.

Pickup counts per zone and window follow the current versions, so a
correction that moves a trip to another zone or window moves its count too,
and records of any lateness still count (no window state is dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabindex.sources.tables import TAXI_TRIP_SCHEMA
from cabindex.sources.trip_feed import latest_versions
from cabindex.streaming.batch_log import compact, landed_files, read_folded, write_batch

WINDOW = "15 minutes"


def landed_feed(
    spark: SparkSession, landing_dir: str, *, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stream of landed feed files with the declared feed schema, oldest first (see ``batch_log.landed_files``)."""
    return landed_files(spark, landing_dir, TAXI_TRIP_SCHEMA, files_per_batch, bytes_per_batch)


def start_trip_upserts(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge every landed batch of feed records into the current-trips state by ``trip_id``."""
    versions_dir = f"{state_dir.rstrip('/')}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch), versions_dir, batch_id)

    writer = (
        landed_feed(spark, landing_dir, files_per_batch=files_per_batch, bytes_per_batch=bytes_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("trip_upserts")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_trips(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current version of every trip merged so far."""
    return read_folded(spark, f"{state_dir.rstrip('/')}/versions", TAXI_TRIP_SCHEMA, latest_versions)


def compact_trip_state(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the version log written so far into one base snapshot of current trips."""
    return compact(spark, f"{state_dir.rstrip('/')}/versions", TAXI_TRIP_SCHEMA, latest_versions)


def zone_window_pickups(trips: DataFrame, window: str = WINDOW) -> DataFrame:
    """Distinct trips per pickup zone and pickup-time window (windows start on the quarter hour).

    Trips with a null ``pickup_id`` are left out.
    """
    t = trips.where(F.col("pickup_id").isNotNull() & F.col("pickup_ts").isNotNull())
    w = F.window("pickup_ts", window)
    counted = t.groupBy("pickup_id", w.alias("w")).agg(F.count_distinct("trip_id").alias("trips"))
    return counted.select(
        "pickup_id",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "trips",
    )


def current_zone_window_pickups(spark: SparkSession, state_dir: str) -> DataFrame:
    """Pickup counts per zone and window over the current trips of the upsert state."""
    return zone_window_pickups(current_trips(spark, state_dir))
