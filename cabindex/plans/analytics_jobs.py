"""Trip analytics beside the index: zone names, flows, demand profiles, rankings and the zone graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabindex.operators.route_sketches import (
    distinct_routes,
    example_trips,
    heavy_hitter_routes,
    route_duration_quantiles,
    weekday_only_routes,
)
from cabindex.operators.trip_stats import (
    borough_flows,
    route_daily_stats,
    route_direction_asymmetry,
    route_duration_medians,
    route_peak_hours,
    top_routes_per_weekday,
    with_zone_names,
    zone_activity,
    zone_hourly_pickups,
)
from cabindex.operators.zone_graph import fastest_ways, flow_rank, hops_from, route_edges
from cabindex.plans.index_jobs import accepted_trip_lines, saved_index
from cabindex.plans.trip_sql import ROUTE_INDEX_SQL, TRIP_FEATURES_SQL
from cabindex.sources.tables import read_table
from cabindex.sources.trip_feed import latest_versions

# The pickup zone that holds the largest share of trips; reachability starts there.
HOT_PICKUP_ZONE = 132


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_trip_lines(spark, data_dir)


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def route_index_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved route index with zone names and boroughs of both zones."""
    return with_zone_names(saved_index(spark, data_dir), _zones(spark, data_dir))


ROUTE_INDEX_ZONE_NAMES_SQL = f"""
SELECT i.*, p.zone_name AS pickup_zone, p.borough AS pickup_borough, d.zone_name AS dropoff_zone,
       d.borough AS dropoff_borough
FROM ({ROUTE_INDEX_SQL}) i LEFT JOIN zones p ON p.zone_id = i.pickup_id LEFT JOIN zones d ON d.zone_id = i.dropoff_id
"""


def borough_flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, average minutes and amount from each pickup borough to each drop-off borough."""
    return borough_flows(_trips(spark, data_dir), _zones(spark, data_dir))


BOROUGH_FLOW_SUMMARY_SQL = f"""
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
       CAST(sum(t.minutes) AS DOUBLE) / count(*) AS average_duration,
       CAST(sum(t.total_amount) AS DOUBLE) / count(*) AS average_amount
FROM ({TRIP_FEATURES_SQL}) t LEFT JOIN zones p ON p.zone_id = t.pickup_id LEFT JOIN zones d ON d.zone_id = t.dropoff_id
GROUP BY p.borough, d.borough
"""


def zone_hourly_pickups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone, weekday and hour of day."""
    return zone_hourly_pickups(_trips(spark, data_dir))


ZONE_HOURLY_PICKUPS_SQL = f"""
SELECT pickup_id, weekday, hour, count(*) AS trips FROM ({TRIP_FEATURES_SQL}) t GROUP BY pickup_id, weekday, hour
"""


def top_routes_per_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest directed routes of each weekday."""
    return top_routes_per_weekday(_trips(spark, data_dir), 10)


TOP_ROUTES_PER_WEEKDAY_SQL = f"""
SELECT weekday, CAST(rank AS INTEGER) AS rank, pickup_id, dropoff_id, trips FROM (
  SELECT weekday, pickup_id, dropoff_id, count(*) AS trips,
         row_number() OVER (PARTITION BY weekday ORDER BY count(*) DESC, pickup_id, dropoff_id) AS rank
  FROM ({TRIP_FEATURES_SQL}) t GROUP BY weekday, pickup_id, dropoff_id) r
WHERE rank <= 10
"""


def route_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every directed route, its busiest pickup hour."""
    return route_peak_hours(_trips(spark, data_dir))


ROUTE_PEAK_HOUR_SQL = f"""
WITH h AS (SELECT pickup_id, dropoff_id, hour, count(*) AS n FROM ({TRIP_FEATURES_SQL}) t GROUP BY 1, 2, 3)
SELECT pickup_id, dropoff_id, CAST(sum(n) AS BIGINT) AS trips, CAST(arg_max(hour, n * 100 - hour) AS INTEGER) AS peak_hour,
       max(n) AS peak_trips
FROM h GROUP BY pickup_id, dropoff_id
"""


def route_daily_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and averages per pickup date and directed route."""
    return route_daily_stats(_trips(spark, data_dir))


ROUTE_DAILY_STATS_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, pickup_id, dropoff_id, count(*) AS trips,
       CAST(sum(minutes) AS DOUBLE) / count(*) AS average_duration,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS average_amount
FROM ({TRIP_FEATURES_SQL}) t GROUP BY 1, 2, 3
"""


def route_duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median trip minutes per directed route."""
    return route_duration_medians(_trips(spark, data_dir))


ROUTE_DURATION_MEDIAN_SQL = f"""
SELECT pickup_id, dropoff_id, count(*) AS trips, CAST(median(minutes) AS DOUBLE) AS median_minutes
FROM ({TRIP_FEATURES_SQL}) t GROUP BY pickup_id, dropoff_id
"""


def zone_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: trips starting, trips ending and mean minutes of trips leaving."""
    return zone_activity(_trips(spark, data_dir))


ZONE_ACTIVITY_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL}),
z AS (SELECT pickup_id AS zone_id FROM t UNION SELECT dropoff_id FROM t)
SELECT z.zone_id,
       (SELECT count(*) FROM t WHERE t.pickup_id = z.zone_id) AS pickups,
       (SELECT count(*) FROM t WHERE t.dropoff_id = z.zone_id) AS dropoffs,
       (SELECT CAST(sum(minutes) AS DOUBLE) / count(*) FROM t WHERE t.pickup_id = z.zone_id) AS average_outbound_minutes
FROM z
"""


def route_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile trip minutes per directed route."""
    return route_duration_quantiles(_trips(spark, data_dir))


def distinct_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct directed routes per weekday."""
    return distinct_routes(_trips(spark, data_dir))


def heavy_hitter_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed routes carrying a large share of all trips, with estimated counts."""
    return heavy_hitter_routes(_trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary visit share of each zone for a rider following trip counts."""
    return flow_rank(route_edges(_trips(spark, data_dir)))


def zone_reachability_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest trip legs from the hot pickup zone to every reachable zone."""
    return hops_from(route_edges(_trips(spark, data_dir)), HOT_PICKUP_ZONE)


ZONE_REACHABILITY_HOPS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT pickup_id AS src, dropoff_id AS dst FROM ({TRIP_FEATURES_SQL}) t),
r(node, hops) AS (
  SELECT {HOT_PICKUP_ZONE}, 0 WHERE EXISTS (SELECT 1 FROM e WHERE src = {HOT_PICKUP_ZONE} OR dst = {HOT_PICKUP_ZONE})
  UNION
  SELECT e.dst, r.hops + 1 FROM r JOIN e ON e.src = r.node WHERE r.hops < 400)
SELECT CAST(node AS INTEGER) AS zone_id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY node
"""


def route_direction_asymmetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average minutes in each direction of every zone pair, to show one-sided routes."""
    return route_direction_asymmetry(_trips(spark, data_dir))


ROUTE_DIRECTION_ASYMMETRY_SQL = f"""
WITH r AS (SELECT pickup_id, dropoff_id, count(*) AS n, sum(minutes) AS m FROM ({TRIP_FEATURES_SQL}) t
           WHERE pickup_id <> dropoff_id GROUP BY 1, 2)
SELECT least(pickup_id, dropoff_id) AS zone_a, greatest(pickup_id, dropoff_id) AS zone_b,
       CAST(sum(CASE WHEN pickup_id < dropoff_id THEN n ELSE 0 END) AS BIGINT) AS trips_ab,
       CAST(sum(CASE WHEN pickup_id > dropoff_id THEN n ELSE 0 END) AS BIGINT) AS trips_ba,
       CAST(sum(CASE WHEN pickup_id < dropoff_id THEN m END) AS DOUBLE)
         / nullif(sum(CASE WHEN pickup_id < dropoff_id THEN n ELSE 0 END), 0) AS average_duration_ab,
       CAST(sum(CASE WHEN pickup_id > dropoff_id THEN m END) AS DOUBLE)
         / nullif(sum(CASE WHEN pickup_id > dropoff_id THEN n ELSE 0 END), 0) AS average_duration_ba
FROM r GROUP BY 1, 2
"""



def zone_fastest_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest way between any two zones, with changes where these are faster than the direct route."""
    return fastest_ways(_trips(spark, data_dir))


def weekday_only_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of routes that are served on weekdays but not at weekends, by hour of the day."""
    return weekday_only_routes(_trips(spark, data_dir))


def route_trip_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five current trips of every directed route, chosen without bias, to check its averages by hand."""
    return example_trips(latest_versions(read_table(spark, data_dir, "taxi_trips")))
