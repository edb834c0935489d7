"""Approximate route statistics with bounded state per group.

``route_duration_quantiles``  Greenwald-Khanna quantile sketches per route (``percentile_approx``)
``distinct_routes``           HyperLogLog++ distinct counts per weekday (``approx_count_distinct``)
``heavy_hitter_routes``       routes above a share of all trips, from frequent-items sketches (``approx_top_k``)
``weekday_only_routes``       routes that weekends lack, from the difference of two Theta sketches
``example_trips``             a few trips of each route, each trip being as likely to be chosen

Each sketch is merged across tasks, so the shuffle carries one small
summary per group and task whatever the number of trips.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import trip_minutes, weekday_name
from cabindex.operators.route_index import complete_trips

# Rank error of the quantile sketches is 1 / QUANTILE_ACCURACY of a route's trips.
QUANTILE_ACCURACY = 1000
# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01


def route_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per directed route: exact trip count and approximate 50th and 90th percentile minutes.

    Each reported value is the minutes of one of the route's trips whose
    rank is within ``n / accuracy`` of the asked rank.
    """
    f = complete_trips(trips).select("pickup_id", "dropoff_id", trip_minutes("pickup_ts", "dropoff_ts").alias("m"))
    q = f.groupBy("pickup_id", "dropoff_id").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx("m", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select(
        "pickup_id",
        "dropoff_id",
        "trips",
        F.col("_q")[0].cast("int").alias("p50_minutes"),
        F.col("_q")[1].cast("int").alias("p90_minutes"),
    )


def distinct_routes(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per weekday: approximate number of distinct directed routes that carried trips."""
    f = complete_trips(trips).select(
        weekday_name("pickup_ts").alias("weekday"), F.struct("pickup_id", "dropoff_id").alias("route")
    )
    return f.groupBy("weekday").agg(F.approx_count_distinct("route", rsd).cast("long").alias("distinct_routes"))


def heavy_hitter_routes(trips: DataFrame, *, report_share: float = 0.0015, error_share: float = 0.0005) -> DataFrame:
    """Directed routes with an estimated share of all trips of at least ``report_share``.

    ``approx_top_k`` keeps a frequent-items sketch for each task and merges them. Its estimates
    are off by at most 3.5 / (4/3 of the items tracked) of all trips, so as many items are tracked
    as keep that below ``error_share``. Every route of at least ``report_share + error_share`` is
    reported, and none below ``report_share - error_share``.
    """
    tracked = min(1_000_000, math.ceil(3.5 / error_share))
    most = min(tracked, math.ceil(1 / max(report_share - error_share, 1 / tracked)))
    # Both zones in one number, which the sketch holds as a primitive.
    route = F.shiftleft(F.col("pickup_id").cast("long"), 32).bitwiseOR(
        F.col("dropoff_id").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    )
    found = (
        complete_trips(trips)
        .select(route.alias("route"))
        .agg(F.expr(f"approx_top_k(route, {most}, {tracked})").alias("top"), F.count("*").alias("trips"))
        .select("trips", F.inline("top"))
    )
    return found.where(F.col("count") >= report_share * F.col("trips")).select(
        F.shiftright("item", 32).cast("int").alias("pickup_id"),
        F.col("item").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("dropoff_id"),
        F.col("count").alias("estimated_trips"),
    )


# A Theta sketch keeps up to two to this power of hashes, for a relative error of about 1%.
THETA_LOG_SIZE = 14


def weekday_only_routes(trips: DataFrame) -> DataFrame:
    """Directed routes served in each hour of the day on weekdays but not at weekends, estimated.

    Returns ``hour, weekday_routes, weekend_routes, weekday_only``. The error of each is about 1% of all
    routes in that hour. One pass fills a sketch for each hour and part of the week.
    """
    trips = complete_trips(trips)
    route = F.shiftleft(F.col("pickup_id").cast("long"), 32) + F.col("dropoff_id")
    weekend = F.weekday("pickup_ts") > 4

    def sketch(chosen: Column) -> Column:
        return F.theta_sketch_agg(F.when(chosen, route), THETA_LOG_SIZE)

    hours = trips.groupBy(F.hour("pickup_ts").alias("hour")).agg(
        sketch(~weekend).alias("weekdays"), sketch(weekend).alias("weekends")
    )
    return hours.select(
        "hour",
        F.theta_sketch_estimate("weekdays").alias("weekday_routes"),
        F.theta_sketch_estimate("weekends").alias("weekend_routes"),
        F.theta_sketch_estimate(F.theta_difference("weekdays", "weekends")).alias("weekday_only"),
    )


def example_trips(trips: DataFrame, examples: int = 5) -> DataFrame:
    """Up to ``examples`` trips of each directed route, the same ones in every run.

    The trips with the smallest hashes of their ``trip_id`` are chosen, so none is more likely than
    another. Every task keeps only its own smallest before the shuffle, however busy a route is.
    Trips without a zone are left out.
    """
    trips = trips.where("pickup_id IS NOT NULL AND dropoff_id IS NOT NULL")
    route = Window.partitionBy("pickup_id", "dropoff_id").orderBy(F.xxhash64("trip_id"), "trip_id")
    return trips.withColumn("example", F.row_number().over(route)).where(F.col("example") <= examples)
