"""How few cabs could do the work: chained trips, and trips that could have shared a cab.

Both questions follow events in the order of time. A zone or route may hold a third of all
trips, so its events are followed in each hour or day on their own, and one row for each of
those is then put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import hour_start

# Parties whose pickups are at most this far apart can share a cab.
SHARED_WITHIN = "INTERVAL 5 MINUTES"


def fewest_cabs(trips: DataFrame) -> DataFrame:
    """Cabs that each zone must have before the first trip, and has after the last one.

    A cab waits where its last trip ended and takes trips that start there then or later. So
    a zone must begin with as many cabs as its departures ever outnumber its arrivals.
    Trips without a zone, or without a ``dropoff_ts`` later than ``pickup_ts``, are left out.
    Returns ``zone_id, cabs_at_start, cabs_at_end`` for zones where a trip starts or ends.
    """
    ends = (("pickup_id", "pickup_ts", -1), ("dropoff_id", "dropoff_ts", 1))
    moves = F.array(
        *(F.struct(F.col(z).alias("zone_id"), F.col(t).alias("at"), F.lit(n).alias("cabs")) for z, t, n in ends)
    )
    driven = trips.where("dropoff_ts > pickup_ts AND pickup_id IS NOT NULL AND dropoff_id IS NOT NULL")
    # A cab that arrives can leave at the same moment, so only the net change counts.
    changes = driven.select(F.inline(moves)).groupBy("zone_id", "at").agg(F.sum("cabs").alias("cabs"))
    in_hour = Window.partitionBy("zone_id", "hour").orderBy("at")
    hours = (
        changes.withColumn("hour", hour_start("at"))
        .withColumn("so_far", F.sum("cabs").over(in_hour))
        .groupBy("zone_id", "hour")
        .agg(F.min("so_far").alias("lowest"), F.sum("cabs").alias("cabs"))
    )
    before = F.sum("cabs").over(Window.partitionBy("zone_id").orderBy("hour")) - F.col("cabs")
    zones = (
        hours.withColumn("lowest", before + F.col("lowest"))
        .groupBy("zone_id")
        .agg(F.greatest(F.lit(0).cast("long"), -F.min("lowest")).alias("cabs_at_start"), F.sum("cabs").alias("more"))
    )
    return zones.select("zone_id", "cabs_at_start", (F.col("cabs_at_start") + F.col("more")).alias("cabs_at_end"))


def shared_rides(trips: DataFrame) -> DataFrame:
    """The most pairs of trips on each directed route that could have shared a cab.

    Trips whose pickups follow each other at most ``SHARED_WITHIN`` apart form a run, and
    neighbours in a run can share, so half of each run can be saved. Trips without a
    zone are left out. Returns ``pickup_id, dropoff_id, trips, shared_pairs``.
    """
    route = ["pickup_id", "dropoff_id"]
    moments = (
        trips.where("pickup_id IS NOT NULL AND dropoff_id IS NOT NULL")
        .groupBy(*route, F.col("pickup_ts").alias("at"))
        .agg(F.count("*").alias("trips"))
        .withColumn("day", F.to_date("at"))
    )
    in_day, days = Window.partitionBy(*route, "day").orderBy("at"), Window.partitionBy(*route).orderBy("day")

    def from_earlier_days(rows: DataFrame, column: str, name: str) -> DataFrame:
        """``rows`` with the latest value of a column on the days before, by route."""
        latest = rows.groupBy(*route, "day").agg(F.max(column).alias(name))
        earlier = F.last(name, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
        return rows.join(latest.withColumn(name, earlier), [*route, "day"])

    timed = from_earlier_days(moments, "at", "day_before").withColumn(
        "previous", F.coalesce(F.lag("at").over(in_day), "day_before")
    )
    begins = F.col("previous").isNull() | (F.col("at") > F.col("previous") + F.expr(SHARED_WITHIN))
    timed = from_earlier_days(timed.withColumn("begin", F.when(begins, F.col("at"))), "begin", "begin_before")
    run = F.coalesce(F.max("begin").over(in_day), "begin_before").alias("run")
    runs = timed.select(*route, run, "trips").groupBy(*route, "run").agg(F.sum("trips").alias("trips"))
    return runs.groupBy(*route).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs")
    )
