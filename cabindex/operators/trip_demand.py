"""Demand over time: trips under way at once, and a forecast of pickups per zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import hour_start

HOURS_PER_WEEK = 168
# Whole weeks before the forecast that it learns from, so each hour of the week counts as often.
LEARNED_WEEKS = 3
# A rate follows its own counts rather than what is expected of it once it has about this many trips.
PRIOR_TRIPS = 50


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """The greatest number of trips under way at one moment of each hour, and its earliest moment.

    A trip is under way from ``pickup_ts`` until just before ``dropoff_ts``; one without a later
    ``dropoff_ts`` never is. Returns ``hour_start, peak_trips, peak_at`` for hours with a trip under way.

    Trips are reduced to the net change at each moment, and those to one row for each hour. Only
    these hours are put in one order; within an hour there is at most a row for each moment.
    """
    ends = F.array(
        *(F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("pickup_ts", 1), ("dropoff_ts", -1)))
    )
    changes = trips.where("dropoff_ts > pickup_ts").select(F.inline(ends)).groupBy("at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour_start", hour_start("at"))

    in_order = Window.orderBy("hour_start")
    hours = changes.groupBy("hour_start").agg(F.sum("change").alias("change")).select(
        "hour_start",
        "change",
        F.sum("change").over(in_order).alias("after"),
        F.lead("hour_start").over(in_order).alias("next"),
    )
    # What is under way when an hour begins, also for hours without a change of their own.
    hour = F.expr("INTERVAL 1 HOUR")
    unchanged = F.when(
        (F.col("after") > 0) & (F.col("next") > F.col("hour_start") + hour),
        F.sequence(F.col("hour_start") + hour, F.col("next") - hour, hour),
    )
    begun = hours.select("hour_start", (F.col("after") - F.col("change")).alias("change")).union(
        hours.select(F.explode(unchanged), "after")
    )

    # Rows of the same moment count together.
    until = Window.partitionBy("hour_start").orderBy("at")
    moments = begun.withColumn("at", F.col("hour_start")).unionByName(changes)
    under_way = moments.select("hour_start", "at", F.sum("change").over(until).alias("trips")).where("trips > 0")
    peak = F.min(F.struct((-F.col("trips")).alias("less"), "at")).alias("peak")
    return under_way.groupBy("hour_start").agg(peak).select(
        "hour_start", (-F.col("peak.less")).alias("peak_trips"), F.col("peak.at").alias("peak_at")
    )


def _rate(counted: Column, times: int, expected: Column) -> Column:
    """Trips each time, from those counted in ``times`` times and the expected rate."""
    return expected * (counted + PRIOR_TRIPS) / (expected * times + PRIOR_TRIPS)


def zone_demand_forecast(trips: DataFrame, start: dt.datetime) -> DataFrame:
    """Expected and real pickups of every zone in each hour of the week from ``start`` on.

    ``start`` is a full hour. Returns ``pickup_id, hour_start, forecast_trips, actual_trips`` for every
    ``pickup_id`` among the trips; trips without one are left out. The forecast learns from the
    ``LEARNED_WEEKS`` before ``start`` alone: the share of each hour of the day and then of the week over
    all zones, times the zone's own mean, moved towards the zone's own counts as far as those are many.
    """
    first = F.lit(start.isoformat(" ")).cast("timestamp_ntz")
    since = (hour_start("pickup_ts") - first).cast("interval hour").cast("int")
    hours = trips.where("pickup_id IS NOT NULL").select("pickup_id", since.alias("since"))
    learned = F.col("since").between(-LEARNED_WEEKS * HOURS_PER_WEEK, -1)
    actual = F.col("since").between(0, HOURS_PER_WEEK - 1)
    counted = hours.groupBy("pickup_id", F.pmod("since", F.lit(HOURS_PER_WEEK)).cast("int").alias("hour")).agg(
        F.count_if(learned).alias("learned"), F.count_if(actual).alias("actual")
    )
    # From here on there are at most 168 rows for each zone.
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("hour")
    rows = counted.select("pickup_id").distinct().select("pickup_id", all_hours)
    rows = rows.join(counted, ["pickup_id", "hour"], "left").fillna(0, ["learned", "actual"])

    def total(*key: str | Column) -> Column:
        return F.sum("learned").over(Window.partitionBy(*key))

    rows = rows.select(
        "*",
        total("pickup_id").alias("of_zone"),
        total("hour").alias("of_hour"),
        total(F.col("hour") % 24).alias("of_hour_of_day"),
        total(F.lit(0)).alias("of_all"),
    )
    for_all = _rate(F.col("of_hour"), LEARNED_WEEKS, F.col("of_hour_of_day") / (7 * LEARNED_WEEKS))
    share = F.coalesce(F.try_divide(F.col("of_zone"), F.col("of_all")), F.lit(0.0))
    return rows.select(
        "pickup_id",
        (first + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        _rate(F.col("learned"), LEARNED_WEEKS, for_all * share).alias("forecast_trips"),
        F.col("actual").alias("actual_trips"),
    )
