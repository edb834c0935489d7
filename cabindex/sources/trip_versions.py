"""The trip table as it was known at any past moment.

The feed corrects trips by delivering them again. The versions table keeps every version of
every trip with the time span in which it was the current one: from ``received_at`` until
``replaced_at``, which is null for versions that still hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabindex.sources.tables import TAXI_TRIP_SCHEMA

VERSION_SCHEMA = T.StructType([*TAXI_TRIP_SCHEMA.fields, T.StructField("replaced_at", T.TimestampType())])


def write_trip_versions(feed: DataFrame, path: str) -> None:
    """Save every version of every trip in the feed, identical redeliveries once.

    Files hold spans of ``received_at``, so readers of a past state skip what came later.
    """
    key = ["trip_id", "received_at"]
    others = [c for c in TAXI_TRIP_SCHEMA.names if c not in key]
    versions = feed.groupBy(*key).agg(F.max(F.struct(*others)).alias("_row")).select(*key, "_row.*")
    replaced = F.lead("received_at").over(Window.partitionBy("trip_id").orderBy("received_at"))
    versions = versions.withColumn("replaced_at", replaced).select(*VERSION_SCHEMA.names)
    versions.repartitionByRange("received_at").write.parquet(path)


def read_trip_versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def trips_as_known(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The whole trip table from the records received before ``moment``, each trip once."""
    at = F.lit(moment)
    known = (F.col("received_at") < at) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= at))
    return versions.where(known).select(*TAXI_TRIP_SCHEMA.names)


def _utc_date(instant: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int"))


def totals_as_known(versions: DataFrame) -> DataFrame:
    """Trips and takings of each pickup date, as known at the end of every UTC day with records.

    Returns ``known_on, pickup_date, trips, total_amount`` for dates that have trips in the
    table of that day. A version counts from the day it came, and counts back on the day
    it was replaced, so the trips are read once, however many days there are.
    """
    amount = F.coalesce("total_amount", F.lit(0))
    changes = F.array(
        *(
            F.struct(_utc_date(at).alias("day"), F.lit(sign).alias("trips"), (amount * sign).alias("amount"))
            for at, sign in (("received_at", 1), ("replaced_at", -1))
        )
    )
    by_day = (
        versions.select(F.to_date("pickup_ts").alias("pickup_date"), F.inline(changes))
        .where("day IS NOT NULL")
        .groupBy("pickup_date", "day")
        .agg(F.sum("trips").alias("trips"), F.sum("amount").alias("amount"))
    )
    # From here on there is a row for each two dates at most.
    days = versions.select(_utc_date("received_at").alias("known_on")).distinct()
    last = days.agg(F.max("known_on")).first()[0]
    dates = Window.partitionBy("pickup_date").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(dates), 1), F.lit(last).cast("date"))
    totals = by_day.select(
        "pickup_date",
        "day",
        until.alias("until"),
        F.sum("trips").over(dates).alias("trips"),
        F.sum("amount").over(dates).cast("decimal(22,2)").alias("total_amount"),
    )
    each_day = F.explode(F.sequence("day", "until")).alias("known_on")
    known = totals.where("trips > 0").select("pickup_date", each_day, "trips", "total_amount")
    return known.join(days, "known_on").select("known_on", "pickup_date", "trips", "total_amount")
