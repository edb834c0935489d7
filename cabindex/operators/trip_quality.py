"""Audits of landed trip files and accepted trips.

All of these are hash aggregates over classified lines or trips, with
partial aggregation before the one shuffle, so a file or a zone holding a
large share of the rows is reduced on the map side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabindex.sources.trip_lines import MALFORMED_REASONS

# Flags for trip values the index build lets through unchecked.
ANOMALY_FLAGS = [
    "negative_duration",
    "zero_duration",
    "negative_amount",
    "zero_amount",
    "zone_out_of_range",
    "outside_month",
]
# Zone numbers of the zone lookup.
ZONE_RANGE = (1, 265)


def file_arrival_summary(classified: DataFrame) -> DataFrame:
    """Per landed file: arrival time, lines, accepted trips, rejected lines and pickup range."""
    accepted = F.col("reason").isNull()
    return classified.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(accepted.cast("long")).alias("trips"),
        F.sum(F.col("reason").isin(*MALFORMED_REASONS).cast("long")).alias("rejected"),
        F.min("pickup_ts").alias("first_pickup"),
        F.max("pickup_ts").alias("last_pickup"),
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: header text, its field count, whether it has 17 fields, stray headers, CR endings.

    ``lines`` are classified lines (``line`` without the carriage return and
    ``value`` as stored). Header text comes from line 1; the count of later
    lines equal to it is a conditional sum in the same aggregate.
    """
    is_first = F.col("line_no") == 1
    agg = lines.groupBy("source_file").agg(
        F.max(F.when(is_first, F.col("line"))).alias("header"),
        F.sum(((F.col("line") == F.col("file_header")) & ~is_first).cast("long")).alias("repeated_headers"),
        F.max(F.col("value").endswith("\r")).alias("crlf"),
    )
    fields = F.size(F.split(F.col("header"), ",", -1))
    return agg.select(
        "source_file",
        "header",
        F.when(F.col("header").isNotNull(), fields).cast("int").alias("header_fields"),
        F.coalesce(fields == 17, F.lit(False)).alias("header_ok"),
        "repeated_headers",
        "crlf",
    )


def repeated_lines(classified: DataFrame) -> DataFrame:
    """Accepted lines whose text occurs more than once in the same file."""
    accepted = classified.where(F.col("reason").isNull())
    return (
        accepted.groupBy("source_file", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


def _month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def anomaly_counts(trips: DataFrame, *, year: int, month: int) -> DataFrame:
    """Trips per unchecked-value flag (six rows; a trip may carry several flags)."""
    start, end = _month_bounds(year, month)
    lo, hi = ZONE_RANGE
    # Text literals cast to TIMESTAMP_NTZ: no session time zone is involved.
    start_lit = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    end_lit = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    conds = {
        "negative_duration": F.col("dropoff_ts") < F.col("pickup_ts"),
        "zero_duration": F.col("dropoff_ts") == F.col("pickup_ts"),
        "negative_amount": F.col("total_amount") < 0,
        "zero_amount": F.col("total_amount") == 0,
        "zone_out_of_range": ~F.col("pickup_id").between(lo, hi) | ~F.col("dropoff_id").between(lo, hi),
        "outside_month": (F.col("pickup_ts") < start_lit) | (F.col("pickup_ts") >= end_lit),
    }
    wide = trips.agg(*[F.sum(F.coalesce(c, F.lit(False)).cast("long")).alias(n) for n, c in conds.items()])
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("flag"), F.col(n).alias("trips")) for n in ANOMALY_FLAGS])).alias(
            "_f"
        )
    )
    return stacked.select("_f.flag", F.coalesce(F.col("_f.trips"), F.lit(0)).cast("long").alias("trips"))


def unknown_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone numbers on each side of trips that the zone lookup lacks, with trip counts.

    Trips are first counted per side and zone (a partial aggregate), and only
    those few rows meet the zone lookup in an anti join.
    """
    sides = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pickup_id").alias("zone_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_id").alias("zone_id")),
            )
        ).alias("_s")
    ).select("_s.side", "_s.zone_id")
    counted = sides.where(F.col("zone_id").isNotNull()).groupBy("side", "zone_id").agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select("zone_id").distinct()
    return counted.join(known, "zone_id", "left_anti").select("side", "zone_id", "trips")
