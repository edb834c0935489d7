"""Answers to requests beyond the plain index lookup: as of the time of asking, and with fallbacks.

Trips are reduced to counts and exact sums before any request is joined, so a route
that holds a third of all trips is as small as any other, and a route that a third of
all requests ask for meets a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabindex.operators.joins import MAX_BROADCAST_FILES, bounded_broadcast
from cabindex.operators.route_index import KEY, aggregate_features, mean_of, trip_features

ROUTE = ["pickup_id", "dropoff_id"]
SUMS = ["trips", "sum_minutes", "sum_amount"]
# Pairs of zones or boroughs; above this many rows they are joined without a broadcast hint.
MAX_BROADCAST_ROUTES = 1_000_000


def _answer(sums: Column) -> list[Column]:
    """Trip count and means from a struct of ``SUMS``, which is null without trips."""
    return [
        F.coalesce(sums["trips"], F.lit(0)).cast("long").alias("trips"),
        mean_of(sums["sum_minutes"], sums["trips"]).alias("average_duration"),
        mean_of(sums["sum_amount"], sums["trips"]).alias("average_amount"),
    ]


def _with_known_landings(requests: DataFrame, landings: DataFrame) -> DataFrame:
    """Add ``known_at``: a time up to ``requested_at`` with no landing after it and before the request.

    It is the last landing on the day of the request, or else the start of that day, so there are few
    different ones however many requests there are.
    """
    day = F.floor(F.unix_seconds("landed_at") / 86400)
    by_day = landings.groupBy(day.alias("day")).agg(F.collect_set("landed_at").alias("landed"))
    asked = requests.withColumn("day", F.floor(F.unix_seconds("requested_at") / 86400))
    rows = asked.join(bounded_broadcast(by_day, MAX_BROADCAST_FILES), "day", "left")
    last = F.array_max(F.filter("landed", lambda t: t <= F.col("requested_at")))
    return rows.withColumn("known_at", F.coalesce(last, F.timestamp_seconds(F.col("day") * 86400))).drop("day", "landed")


def answers_as_of(trips: DataFrame, landings: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each request from the trips whose file had landed by the time it was asked.

    ``trips`` has the trip columns and ``landed_at``, ``landings`` has a row or more for each
    ``landed_at``, ``requests`` has ``request_id, requested_at`` and the index key. Returns a row for
    each request, with 0 trips and null means if none had landed.
    """
    landed = aggregate_features(trip_features(trips, keep=["landed_at"]), [*KEY, "landed_at"])
    requests = _with_known_landings(requests, landings.select("landed_at").distinct())
    asked = requests.select(*KEY, F.col("known_at").alias("at")).distinct().withColumn("asked", F.lit(True))
    steps = landed.withColumnRenamed("landed_at", "at").unionByName(asked, allowMissingColumns=True)
    # Rows of one key: at most two for each landing. Equal times count together.
    until = Window.partitionBy(*KEY).orderBy("at")
    sums = F.struct(*(F.sum(c).over(until).alias(c) for c in SUMS)).alias("sums")
    known = steps.select(*KEY, F.col("at").alias("known_at"), "asked", sums).where("asked")
    return requests.join(known, [*KEY, "known_at"], "left").select("request_id", *KEY, *_answer(F.col("sums")))


def _summed(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    """The sums of each ``key``, as a struct ``name``."""
    added = rows.groupBy(*key).agg(*(F.sum(c).alias(c) for c in SUMS))
    return bounded_broadcast(added.select(*key, F.struct(*SUMS).alias(name)), MAX_BROADCAST_ROUTES)


def estimates(index: DataFrame, zones: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer each request from the narrowest level that has a trip.

    ``index`` is a counted index, best a saved one since every level reads it. The levels are ``hour``
    (the index key), ``route`` (both zones at any time) and ``borough`` (the boroughs of both zones at
    any time); without a trip in any, ``level`` is ``none``. Means are over trips, not over index rows.
    A zone that ``zones`` does not list is in no borough.
    """
    pickup, dropoff = (
        bounded_broadcast(
            zones.select(F.col("zone_id").alias(f"{end}_id"), F.col("borough").alias(f"{end}_borough")), MAX_BROADCAST_ROUTES
        )
        for end in ("pickup", "dropoff")
    )
    boroughs = ["pickup_borough", "dropoff_borough"]
    flows = index.join(pickup, "pickup_id").join(dropoff, "dropoff_id")
    answered = (
        requests.join(index.select(*KEY, F.struct(*SUMS).alias("hour_sums")), KEY, "left")
        .join(_summed(index, ROUTE, "route_sums"), ROUTE, "left")
        .join(pickup, "pickup_id", "left")
        .join(dropoff, "dropoff_id", "left")
        .join(_summed(flows, boroughs, "borough_sums"), boroughs, "left")
    )
    level = F.lit("none")
    for name in ("borough", "route", "hour"):
        level = F.when(F.col(f"{name}_sums").isNotNull(), name).otherwise(level)
    sums = F.coalesce("hour_sums", "route_sums", "borough_sums")
    return answered.select("request_id", level.alias("level"), sums.alias("sums")).select(
        "request_id", "level", *_answer(F.col("sums"))
    )
