"""Trips that were delivered again under another id, traced to their first record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What two records of the same trip have in common, and how far apart their times may be.
SAME = ["pickup_id", "dropoff_id", "total_amount"]
TIMES = ["pickup_ts", "dropoff_ts"]
APART_SECONDS = 60
# Trips are compared within spans of this length. A longer span means fewer trips that belong to two.
SPAN_SECONDS = 240


def _second(time: str) -> Column:
    """The second that a wall-clock time is in, counted from 1970 on, in any session time zone."""
    day = F.unix_date(F.to_date(time)).cast("long")
    return ((day * 24 + F.hour(time)) * 60 + F.minute(time)) * 60 + F.floor(F.second(time))


def _span(second: Column) -> Column:
    return F.floor(second / SPAN_SECONDS)


def in_reach(trips: DataFrame) -> DataFrame:
    """Every trip once for each pair of spans that a matching trip can be in: one to four rows, two on average."""
    for time in TIMES:
        ends = [_span(_second(time) + apart) for apart in (-APART_SECONDS, APART_SECONDS)]
        trips = trips.withColumn(f"{time}_span", F.explode(F.sequence(*ends)))
    return trips


def trip_originals(feed: DataFrame) -> DataFrame:
    """The first record of every trip in the feed: ``trip_id, original_id``.

    Two trips match if their current versions agree in ``SAME`` and both times are within
    ``APART_SECONDS``; a null matches nothing. ``original_id`` is the matching trip that was received
    first (of those received together, the least id), or the trip itself.

    Trips that agree in all five columns become one row before any are compared. Rows meet
    only those of the same spans of time, in which there are so many seconds each, so the work for a
    trip stays bounded however many trips a route has. Only matches with an earlier trip are kept.
    """
    current = F.max(F.struct("received_at", *TIMES, *SAME)).alias("current")
    trips = feed.groupBy("trip_id").agg(F.min("received_at").alias("first_received"), current)
    trips = trips.select(
        "trip_id", F.struct("first_received", "trip_id").alias("own"), *(f"current.{c}" for c in TIMES + SAME)
    )
    alike = trips.dropna(subset=TIMES + SAME).groupBy(*SAME, *TIMES).agg(F.min("own").alias("first"), F.max("own").alias("last"))
    near = in_reach(alike.select(*SAME, *TIMES, F.col("first").alias("near")))
    near = near.withColumnsRenamed({time: f"near_{time}" for time in TIMES})
    spans = {f"{time}_span": _span(_second(time)) for time in TIMES}
    matches = alike.select(*SAME, *TIMES, "last").withColumns(spans).join(near, [*SAME, *spans]).where("near < last")
    for time in TIMES:
        apart = F.expr(f"INTERVAL {APART_SECONDS} SECONDS")
        matches = matches.where(F.col(f"near_{time}").between(F.col(time) - apart, F.col(time) + apart))
    originals = matches.groupBy(*SAME, *TIMES).agg(F.min("near").alias("original"))
    return trips.join(originals, SAME + TIMES, "left").select(
        "trip_id", F.least("original", "own")["trip_id"].alias("original_id")
    )
