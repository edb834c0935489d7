"""Demand jobs over the typed trip feed: fleet size, shared rides, and next week's pickups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cabindex.operators import demand_shifts, fleet, trip_demand, zone_groups
from cabindex.plans.audit_jobs import TRIP_DEDUP_LATEST_SQL
from cabindex.plans.index_jobs import accepted_trip_lines
from cabindex.sources.tables import read_table
from cabindex.sources.trip_feed import latest_versions

# The last week of the feed's month is forecast from the weeks before it.
FORECAST_START = dt.datetime(2025, 3, 25)


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of current trips under way at the same moment, for every hour."""
    return trip_demand.trips_in_progress(latest_versions(read_table(spark, data_dir, "taxi_trips")))


# The number under way is greatest when an hour begins or when a trip does.
TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT pickup_ts, dropoff_ts FROM ({TRIP_DEDUP_LATEST_SQL}) l WHERE dropoff_ts > pickup_ts),
m AS (
  SELECT unnest(generate_series(date_trunc('hour', pickup_ts), dropoff_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS moment
  FROM t UNION SELECT pickup_ts FROM t),
n AS (
  SELECT moment, count(*) AS trips FROM m JOIN t ON t.pickup_ts <= moment AND t.dropoff_ts > moment GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, trips AS peak_trips, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY date_trunc('hour', moment) ORDER BY trips DESC, moment) = 1
"""


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and real pickups per zone for each hour of the forecast week."""
    return trip_demand.zone_demand_forecast(latest_versions(read_table(spark, data_dir, "taxi_trips")), FORECAST_START)


def fewest_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the fewest cabs that can drive all current trips must start, and where they end."""
    return fleet.fewest_cabs(latest_versions(read_table(spark, data_dir, "taxi_trips")))


FEWEST_CABS_SQL = f"""
WITH t AS (
  SELECT * FROM ({TRIP_DEDUP_LATEST_SQL}) l
  WHERE dropoff_ts > pickup_ts AND pickup_id IS NOT NULL AND dropoff_id IS NOT NULL),
m AS (
  SELECT zone_id, moment, sum(cabs) AS cabs FROM (
    SELECT pickup_id AS zone_id, pickup_ts AS moment, -1 AS cabs FROM t UNION ALL SELECT dropoff_id, dropoff_ts, 1 FROM t) e
  GROUP BY zone_id, moment),
b AS (SELECT zone_id, cabs, sum(cabs) OVER (PARTITION BY zone_id ORDER BY moment) AS balance FROM m)
SELECT zone_id, CAST(greatest(0, -min(balance)) AS BIGINT) AS cabs_at_start,
       CAST(greatest(0, -min(balance)) + sum(cabs) AS BIGINT) AS cabs_at_end
FROM b GROUP BY zone_id
"""


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most pairs of current trips on each route that could have shared a cab."""
    return fleet.shared_rides(latest_versions(read_table(spark, data_dir, "taxi_trips")))


SHARED_RIDE_POTENTIAL_SQL = f"""
WITH t AS (
  SELECT pickup_id, dropoff_id, pickup_ts,
         pickup_ts <= lag(pickup_ts) OVER (PARTITION BY pickup_id, dropoff_id ORDER BY pickup_ts) + INTERVAL 5 MINUTE AS near
  FROM ({TRIP_DEDUP_LATEST_SQL}) l WHERE pickup_id IS NOT NULL AND dropoff_id IS NOT NULL),
r AS (
  SELECT *, count(*) FILTER (near IS NOT TRUE) OVER (
    PARTITION BY pickup_id, dropoff_id ORDER BY pickup_ts, near NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM t)
SELECT pickup_id, dropoff_id, CAST(sum(n) AS BIGINT) AS trips, CAST(sum(n // 2) AS BIGINT) AS shared_pairs
FROM (SELECT pickup_id, dropoff_id, run, count(*) AS n FROM r GROUP BY ALL) g GROUP BY pickup_id, dropoff_id
"""


def zone_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones of the accepted trips, grouped so that few trips leave a group."""
    return zone_groups.zone_exchange_groups(accepted_trip_lines(spark, data_dir))


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the current trips that start in a zone rose or fell for good."""
    return demand_shifts.demand_shifts(latest_versions(read_table(spark, data_dir, "taxi_trips")))
