"""The typed trip feed: one row per delivery of a trip record.

A trip may be delivered more than once. Rows with the same ``trip_id`` and
``received_at`` are identical redeliveries; a later ``received_at`` is a
correction and the latest one is current.

Reducing to the current version is a hash aggregate on ``trip_id`` that keeps
the greatest ``(received_at, row)`` struct. Partial aggregation collapses
copies inside every map task before the shuffle, so even a trip delivered
millions of times moves one row per task; no window has to sort a whole
trip's deliveries in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabindex.sources.tables import TAXI_TRIP_SCHEMA

FEED_COLUMNS = [f.name for f in TAXI_TRIP_SCHEMA.fields]


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per ``trip_id``: the row with the greatest ``received_at``, all columns as stored."""
    others = [c for c in FEED_COLUMNS if c not in ("trip_id", "received_at")]
    latest = feed.groupBy("trip_id").agg(F.max(F.struct("received_at", *others)).alias("_v"))
    return latest.select("trip_id", *[F.col(f"_v.{c}").alias(c) for c in FEED_COLUMNS if c != "trip_id"]).select(
        *FEED_COLUMNS
    )


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Trips delivered more than once: deliveries, versions and first and last totals."""
    per_version = feed.groupBy("trip_id", "received_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("total_amount").alias("_total")
    )
    report = per_version.groupBy("trip_id").agg(
        F.sum("_copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("received_at", "_total")).alias("_first"),
        F.max(F.struct("received_at", "_total")).alias("_last"),
    )
    return report.where(F.col("deliveries") >= 2).select(
        "trip_id",
        "deliveries",
        "versions",
        F.col("_first.received_at").alias("first_received_at"),
        F.col("_last.received_at").alias("last_received_at"),
        F.col("_first._total").alias("first_total"),
        F.col("_last._total").alias("last_total"),
    )


def null_counts(feed: DataFrame) -> DataFrame:
    """Missing values per column: ``column_name, nulls, total_rows``, one row per column.

    One pass computes every count as a partial aggregate; the wide row is
    then unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}") for c in feed.columns
    ]
    wide = feed.agg(*aggs)
    stacked = wide.select(
        "total_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls")) for c in feed.columns])
        ).alias("_c"),
    )
    return stacked.select(
        F.col("_c.column_name").alias("column_name"),
        F.coalesce(F.col("_c.nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.col("total_rows").cast("long").alias("total_rows"),
    )
