"""Trips under way, the pickup forecast, request answers with fallbacks, and the compacted index."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cabindex.operators.request_answers import answers_as_of, estimates
from cabindex.operators.route_index import build_index, build_index_with_counts
from cabindex.operators.trip_demand import trips_in_progress, zone_demand_forecast
from cabindex.sources.tables import TAXI_TRIP_SCHEMA
from cabindex.sources.trip_feed import latest_versions
from cabindex.streaming.batch_log import write_batch
from cabindex.streaming.compacted_index import compact_sources, compacted_index
from cabindex.streaming.trip_files import PARTIAL_INDEX_SCHEMA

MONDAY = dt.datetime(2025, 3, 3)


def at(hour: int, minute: int = 0, second: int = 0) -> dt.datetime:
    return MONDAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_trips_in_progress(spark):
    trips = [
        (at(8, 10), at(8, 20)),
        (at(8, 20), at(8, 30)),  # begins as the one before ends
        (at(8, 25), at(11, 0)),  # spans hours without any change, and ends as an hour begins
        (at(8, 40), at(8, 40)),  # no length
        (at(8, 50), at(8, 45)),  # ends before it begins
        (at(8, 50), None),
        (at(12), at(12, 5)),
        (at(12), at(12, 5)),
    ]
    got = trips_in_progress(spark.createDataFrame(trips, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz"))
    assert sorted(map(tuple, got.collect())) == [
        (at(8), 2, at(8, 25)),
        (at(9), 1, at(9)),
        (at(10), 1, at(10)),
        (at(12), 2, at(12)),
    ]
    assert trips_in_progress(got.where("false").selectExpr("hour_start pickup_ts", "peak_at dropoff_ts")).count() == 0


def test_wall_clock_times_ignore_the_session_zone(spark, new_york):
    # 02:05 does not exist in New York on this night.
    trip = [(dt.datetime(2025, 3, 9, 1, 40), dt.datetime(2025, 3, 9, 2, 5), 1, 2, 5)]
    schema = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_id int, dropoff_id int, total_amount int"
    trips = spark.createDataFrame(trip, schema).withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))
    assert build_index(trips).first().average_duration == 25
    hours = sorted(r.hour_start for r in trips_in_progress(trips).collect())
    assert hours == [dt.datetime(2025, 3, 9, 1), dt.datetime(2025, 3, 9, 2)]


def test_forecast_beats_the_mean_of_each_zone(spark):
    # Made-up demand: zone 1 has ten times the trips of zone 2, and evenings are busier than nights.
    start = dt.datetime(2025, 3, 25)
    hours = spark.range(28 * 24).select(F.col("id").cast("int").alias("h"), F.explode(F.array(F.lit(1), F.lit(2))).alias("zone"))
    mean = F.when(F.col("zone") == 1, 20).otherwise(2) * (1 + F.sin((F.col("h") % 24 - 12) / 12 * 3.14159))
    n = F.floor(mean + F.rand(3) * 4).cast("int")
    trips = hours.select(
        F.col("zone").alias("pickup_id"),
        (F.lit("2025-03-04 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("h"))).alias("pickup_ts"),
        F.explode(F.array_repeat(F.lit(0), n)),
    )
    late = spark.createDataFrame([(3, dt.datetime(2025, 5, 1)), (None, start)], "pickup_id int, pickup_ts timestamp_ntz")
    rows = zone_demand_forecast(trips.select("pickup_id", "pickup_ts").union(late), start).collect()
    assert len(rows) == 3 * 168 and min(r.hour_start for r in rows) == start
    assert all(r.forecast_trips >= 0 for r in rows)
    assert {(r.forecast_trips, r.actual_trips) for r in rows if r.pickup_id == 3} == {(0.0, 0)}
    for zone in (1, 2):
        own = [r for r in rows if r.pickup_id == zone]
        flat = sum(r.actual_trips for r in own) / 168
        error = sum((r.forecast_trips - r.actual_trips) ** 2 for r in own)
        assert error < 0.5 * sum((flat - r.actual_trips) ** 2 for r in own)


def _trips(spark, rows):
    schema = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_id int, dropoff_id int, total_amount decimal(12,2), landed_at timestamp"
    return spark.createDataFrame([(at(8), at(8, m), a, b, None, landed) for m, a, b, landed in rows], schema).fillna(0).withColumn(
        "total_amount", F.lit(1).cast("decimal(12,2)")
    )


def test_answers_as_of(spark):
    days = [dt.datetime(2025, 4, d, 8) for d in (1, 2, 5)]
    trips = _trips(spark, [(10, 1, 2, days[0]), (20, 1, 2, days[1]), (30, 1, 2, days[2]), (5, 3, 4, days[2])])
    asked = [
        (1, days[0] - dt.timedelta(seconds=1), 1),
        (2, days[0], 1),
        (3, days[1] + dt.timedelta(days=1), 1),
        (4, days[2] + dt.timedelta(days=9), 1),
        (5, days[2], 9),
    ]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, pickup_id int").selectExpr(
        "*", "'monday' weekday", "8 hour", "2 dropoff_id"
    )
    got = {r.request_id: (r.trips, r.average_duration) for r in answers_as_of(trips, trips, requests).collect()}
    assert got == {1: (0, None), 2: (1, 10.0), 3: (2, 15.0), 4: (3, 20.0), 5: (0, None)}


def test_estimates_fall_back(spark):
    index = build_index_with_counts(_trips(spark, [(10, 1, 2, None), (20, 1, 2, None), (40, 3, 2, None)]))
    zones = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A"), (4, "A")], "zone_id int, borough string")
    asked = [(1, "monday", 1), (2, "friday", 1), (3, "monday", 4), (4, "monday", 99)]
    requests = spark.createDataFrame(asked, "request_id long, weekday string, pickup_id int").selectExpr(
        "*", "8 hour", "2 dropoff_id"
    )
    got = {r.request_id: (r.level, r.trips, r.average_duration) for r in estimates(index, zones, requests).collect()}
    assert got == {1: ("hour", 2, 15.0), 2: ("route", 2, 15.0), 3: ("borough", 3, 70 / 3), 4: ("none", 0, None)}


def test_compaction_replaces_corrected_trips(spark, scratch):
    files, feed, out = f"{scratch}/files", f"{scratch}/feed", f"{scratch}/out"

    def arrive(batch: int, minutes: int, received: dt.datetime) -> None:
        trip = {"trip_id": 1, "pickup_ts": at(8), "dropoff_ts": at(8, minutes), "pickup_id": 1, "dropoff_id": 2}
        row = spark.createDataFrame([tuple({**trip, "received_at": received}.get(c) for c in TAXI_TRIP_SCHEMA.names)], _nullable())
        row = row.withColumn("total_amount", F.lit(1).cast("decimal(12,2)"))
        write_batch(latest_versions(row), f"{feed}/versions", batch)
        counted = build_index_with_counts(row)
        write_batch(counted.select(*PARTIAL_INDEX_SCHEMA.names), f"{files}/partials", batch)
        compact_sources(spark, files, feed, out)

    def state():
        return sorted((r.source, r.trips, r.sum_minutes) for r in compacted_index(spark, out).collect())

    arrive(0, 10, at(9))
    assert state() == [("feed", 1, 10), ("files", 1, 10)]
    arrive(1, 30, at(10))
    assert state() == [("feed", 1, 30), ("files", 2, 40)]
    arrive(2, 50, at(7))  # an older version arrives late
    compact_sources(spark, files, feed, out)
    assert state() == [("feed", 1, 30), ("files", 3, 90)]


def _nullable():
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TAXI_TRIP_SCHEMA.fields)
