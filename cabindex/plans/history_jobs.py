"""Jobs over the history of trips: past states of the feed, repeated records, and answers from earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.operators import index_accuracy, trip_originals
from cabindex.operators.route_index import trip_features
from cabindex.plans.audit_jobs import TRIP_DEDUP_LATEST_SQL
from cabindex.plans.index_jobs import accepted_trip_lines
from cabindex.plans.trip_sql import TRIP_FEATURES_SQL
from cabindex.session import work_dir
from cabindex.sources import trip_versions, zone_day_summaries
from cabindex.sources.tables import read_table


def trip_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and takings per pickup date as known at the end of each day, from a saved table of all trip versions."""
    path = work_dir(spark, "trip-versions")
    trip_versions.write_trip_versions(read_table(spark, data_dir, "taxi_trips"), path)
    return trip_versions.totals_as_known(trip_versions.read_trip_versions(spark, path))


TRIP_TOTALS_AS_KNOWN_SQL = """
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', received_at) AS DATE) AS known_on FROM taxi_trips),
known AS (
  SELECT known_on, t.* FROM days JOIN taxi_trips t ON timezone('UTC', t.received_at) < known_on + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY known_on, trip_id ORDER BY received_at DESC) = 1)
SELECT known_on, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22, 2)) AS total_amount
FROM known GROUP BY ALL
"""


def trip_originals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original record of every trip, for trips delivered again under another id."""
    return trip_originals.trip_originals(read_table(spark, data_dir, "taxi_trips"))


TRIP_ORIGINALS_SQL = f"""
WITH t AS (
  SELECT l.*, f.first_received FROM ({TRIP_DEDUP_LATEST_SQL}) l
  JOIN (SELECT trip_id, min(received_at) AS first_received FROM taxi_trips GROUP BY trip_id) f USING (trip_id))
SELECT a.trip_id, coalesce(arg_min(b.trip_id, (b.first_received, b.trip_id)), a.trip_id) AS original_id
FROM t a LEFT JOIN t b ON a.pickup_id = b.pickup_id AND a.dropoff_id = b.dropoff_id AND a.total_amount = b.total_amount
  AND abs(date_diff('second', a.pickup_ts, b.pickup_ts)) <= 60 AND abs(date_diff('second', a.dropoff_ts, b.dropoff_ts)) <= 60
GROUP BY a.trip_id
"""


def index_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the index of earlier days had an answer for each day's trips, and its median errors."""
    return index_accuracy.index_accuracy_by_day(accepted_trip_lines(spark, data_dir))


INDEX_ACCURACY_BY_DAY_SQL = f"""
WITH t AS (SELECT *, CAST(pickup_ts AS DATE) AS pickup_date FROM ({TRIP_FEATURES_SQL}) f),
f AS (
  SELECT pickup_date, minutes, total_amount, count(*) OVER earlier AS n,
         CAST(sum(minutes) OVER earlier AS DOUBLE) / count(*) OVER earlier AS average_duration,
         CAST(sum(total_amount) OVER earlier AS DOUBLE) / count(*) OVER earlier AS average_amount
  FROM t WINDOW earlier AS (
    PARTITION BY weekday, hour, pickup_id, dropoff_id ORDER BY pickup_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT pickup_date, count(*) AS trips, count(*) FILTER (n > 0) AS answered,
       median(abs(minutes - average_duration)) FILTER (n > 0) AS duration_error,
       median(abs(CAST(total_amount AS DOUBLE) - average_amount)) FILTER (n > 0) AS amount_error
FROM f GROUP BY pickup_date
"""


def zone_slow_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the slowest tenth of each zone's trips took over the last seven days, from saved daily summaries.

    The files that landed last are added to the summaries of the others.
    """
    path = work_dir(spark, "zone-day-summaries")
    last = read_table(spark, data_dir, "trip_file_lines").agg(F.max("landed_at")).first()[0]
    trips = trip_features(accepted_trip_lines(spark, data_dir, keep=["landed_at"]), keep=["pickup_ts", "landed_at"])
    is_late = F.col("landed_at") == F.lit(last)
    for delivery, chosen in (("first", ~is_late), ("late", is_late)):
        zone_day_summaries.save_day_summaries(trips.where(chosen), path, delivery)
    return zone_day_summaries.slow_trip_trend(zone_day_summaries.read_day_summaries(spark, path))
