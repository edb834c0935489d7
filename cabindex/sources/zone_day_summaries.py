"""Saved summaries of how long trips took, for each pickup zone and day.

A summary is a KLL sketch, which tells any quantile of the minutes within a small rank error
and merges with others. So any span of days is answered without the trips, and a late file
only adds its own summaries. Each delivery has a folder of its own: saving a delivery
again replaces it, and never counts a trip twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sketches of this size are off by about a 300th of the trips; up to this many trips they are exact.
SKETCH_SIZE = 1000
SCHEMA = "pickup_id int, day date, trips long, minutes binary, delivery string"


def save_day_summaries(features: DataFrame, path: str, delivery: str) -> None:
    """Add the trips of one delivery, given by ``pickup_id, pickup_ts, minutes``, to the summaries in ``path``."""
    summaries = features.groupBy("pickup_id", F.to_date("pickup_ts").alias("day")).agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_bigint("minutes", SKETCH_SIZE).alias("minutes")
    )
    summaries.write.mode("overwrite").parquet(f"{path}/delivery={delivery}")


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def _merged(share: float) -> list[Column]:
    minutes = F.kll_sketch_get_quantile_bigint(F.kll_merge_agg_bigint("minutes", SKETCH_SIZE), F.lit(share))
    return [F.sum("trips").alias("trips"), minutes.cast("int").alias("minutes")]


def minutes_quantile(summaries: DataFrame, first: dt.date, last: dt.date, share: float = 0.9) -> DataFrame:
    """``pickup_id, trips, minutes``: that share of the zone's trips from ``first`` to ``last`` took at most ``minutes``."""
    return summaries.where(F.col("day").between(first, last)).groupBy("pickup_id").agg(*_merged(share))


def slow_trip_trend(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Minutes that nine tenths of a zone's trips stayed within, over the ``days`` up to each day.

    Returns ``pickup_id, last_day, trips, p90_minutes`` for every day on which a trip starts in the zone.
    """
    last_days = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("last_day")
    spans = summaries.select("pickup_id", last_days, "trips", "minutes")
    with_trips = summaries.select("pickup_id", F.col("day").alias("last_day")).distinct()
    return (
        spans.join(with_trips, ["pickup_id", "last_day"], "left_semi")
        .groupBy("pickup_id", "last_day")
        .agg(*_merged(0.9))
        .withColumnRenamed("minutes", "p90_minutes")
    )
