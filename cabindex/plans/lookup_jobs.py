"""Lookup jobs: requests validated in bulk and answered from the saved route index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import WEEKDAY_NAMES, weekday_number
from cabindex.operators.lookup import filter_index, lookup, lookup_many, lookup_many_sql, lookup_sql
from cabindex.operators.request_answers import answers_as_of, estimates
from cabindex.operators.route_index import COUNTED_INDEX_COLUMNS
from cabindex.plans.index_jobs import accepted_trip_lines, route_index_with_counts, saved_index
from cabindex.plans.trip_sql import ROUTE_INDEX_SQL, TRIP_FEATURES_SQL
from cabindex.session import work_dir
from cabindex.sources.hits_csv import read_hits, write_hits
from cabindex.sources.index_store import read_counted_index, write_index
from cabindex.sources.requests import (
    REQUEST_OUTCOMES,
    request_weekday_names,
    valid_request_keys,
    validate_requests,
)
from cabindex.sources.tables import read_table

# Example keys for the single-key lookups: Monday 00:00 from zone 41 to 24, and Monday 02:00 from 246 to 239.
POINT_KEY = {"weekday": 1, "hour": 0, "pickup_id": 41, "dropoff_id": 24}
POINT_KEY_SQL = {"weekday": 1, "hour": 2, "pickup_id": 246, "dropoff_id": 239}


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_requests")


# ---------------------------------------------------------------- requests


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its parsed integers and the first reason it is invalid."""
    return validate_requests(_requests(spark, data_dir))


# Strict integer text in DuckDB: trimmed, optional sign, digits, fits INTEGER.
_INT = "CASE WHEN regexp_full_match(trim({c}, ' \t\n\r\x0b\x0c'), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' \t\n\r\x0b\x0c') AS INTEGER) END"

REQUEST_VALIDATION_SQL = f"""
WITH p AS (
  SELECT request_id, {_INT.format(c='weekday_text')} AS weekday_no, {_INT.format(c='hour_text')} AS hour,
         {_INT.format(c='pickup_text')} AS pickup_id, {_INT.format(c='dropoff_text')} AS dropoff_id
  FROM route_requests)
SELECT *, CASE
  WHEN weekday_no IS NULL OR weekday_no NOT BETWEEN 1 AND 7 THEN 'bad_weekday'
  WHEN hour IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_hour'
  WHEN pickup_id IS NULL OR pickup_id NOT BETWEEN 1 AND 265 THEN 'bad_pickup'
  WHEN dropoff_id IS NULL OR dropoff_id NOT BETWEEN 1 AND 265 THEN 'bad_dropoff'
END AS reject_reason
FROM p
"""

_DAYS_SQL = "['" + "', '".join(WEEKDAY_NAMES) + "']"

VALID_REQUEST_KEYS_SQL = f"""
SELECT request_id, {_DAYS_SQL}[weekday_no] AS weekday, hour, pickup_id, dropoff_id
FROM ({REQUEST_VALIDATION_SQL}) v WHERE reject_reason IS NULL
"""


def weekday_number_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's weekday name from its weekday number (1 Monday); null otherwise."""
    return request_weekday_names(_requests(spark, data_dir))


WEEKDAY_NUMBER_NAMES_SQL = f"""
SELECT request_id, CASE WHEN weekday_no BETWEEN 1 AND 7 THEN {_DAYS_SQL}[weekday_no] END AS weekday
FROM ({REQUEST_VALIDATION_SQL}) v
"""


def request_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per validation outcome (five rows, zero where none)."""
    checked = validate_requests(_requests(spark, data_dir))
    counts = checked.groupBy(F.coalesce(F.col("reject_reason"), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    outcomes = spark.createDataFrame([(o,) for o in REQUEST_OUTCOMES], "outcome string")
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )


REQUEST_REJECT_COUNTS_SQL = f"""
WITH o(outcome) AS (VALUES ('valid'), ('bad_weekday'), ('bad_hour'), ('bad_pickup'), ('bad_dropoff')),
c AS (SELECT coalesce(reject_reason, 'valid') AS outcome, count(*) AS requests
      FROM ({REQUEST_VALIDATION_SQL}) v GROUP BY 1)
SELECT o.outcome, CAST(coalesce(c.requests, 0) AS BIGINT) AS requests FROM o LEFT JOIN c USING (outcome)
"""


# ---------------------------------------------------------------- single keys and filters


def route_lookup_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday, hour 0, zone 41 to zone 24 in the saved index."""
    return lookup(saved_index(spark, data_dir), **POINT_KEY)


ROUTE_LOOKUP_POINT_SQL = (
    f"SELECT * FROM ({ROUTE_INDEX_SQL}) i WHERE weekday = 'monday' AND hour = 0 AND pickup_id = 41 AND dropoff_id = 24"
)


def route_lookup_point_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday, hour 2, zone 246 to zone 239 through SQL with bound parameters."""
    view = "route_index"
    saved_index(spark, data_dir).createOrReplaceTempView(view)
    return lookup_sql(spark, view, **POINT_KEY_SQL)


ROUTE_LOOKUP_POINT_SQL_SQL = (
    f"SELECT * FROM ({ROUTE_INDEX_SQL}) i WHERE weekday = 'monday' AND hour = 2 AND pickup_id = 246 AND dropoff_id = 239"
)


def filter_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """All index rows of the directed route 41 to 24."""
    return filter_index(saved_index(spark, data_dir), pickup_id=41, dropoff_id=24)


FILTER_ROUTE_SQL = f"SELECT * FROM ({ROUTE_INDEX_SQL}) i WHERE pickup_id = 41 AND dropoff_id = 24"


def filter_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """All index rows of weekday number 1 (Monday)."""
    return filter_index(saved_index(spark, data_dir), weekday=1)


FILTER_WEEKDAY_SQL = f"SELECT * FROM ({ROUTE_INDEX_SQL}) i WHERE weekday = 'monday'"


def filter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """All index rows of pickup hour 0."""
    return filter_index(saved_index(spark, data_dir), hour=0)


FILTER_HOUR_SQL = f"SELECT * FROM ({ROUTE_INDEX_SQL}) i WHERE hour = 0"


# ---------------------------------------------------------------- batches of requests


def route_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request whose key has an index row, with the index averages."""
    return lookup_many(saved_index(spark, data_dir), valid_request_keys(_requests(spark, data_dir)))


ROUTE_LOOKUP_BATCH_SQL = f"""
SELECT r.request_id, r.weekday, r.hour, r.pickup_id, r.dropoff_id, i.average_duration, i.average_amount
FROM ({VALID_REQUEST_KEYS_SQL}) r JOIN ({ROUTE_INDEX_SQL}) i USING (weekday, hour, pickup_id, dropoff_id)
"""


def route_lookup_batch_with_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request, with ``found`` and null averages on a miss."""
    return lookup_many(saved_index(spark, data_dir), valid_request_keys(_requests(spark, data_dir)), keep_misses=True)


ROUTE_LOOKUP_BATCH_WITH_MISSES_SQL = f"""
SELECT r.request_id, r.weekday, r.hour, r.pickup_id, r.dropoff_id, i.weekday IS NOT NULL AS found,
       i.average_duration, i.average_amount
FROM ({VALID_REQUEST_KEYS_SQL}) r LEFT JOIN ({ROUTE_INDEX_SQL}) i USING (weekday, hour, pickup_id, dropoff_id)
"""


def route_lookup_batch_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch lookup as one SQL statement over named request and index views."""
    valid_request_keys(_requests(spark, data_dir)).createOrReplaceTempView("valid_requests")
    saved_index(spark, data_dir).createOrReplaceTempView("route_index")
    return lookup_many_sql(spark, "valid_requests", "route_index")


def request_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested weekday: valid requests, hits and the hit rate."""
    answers = route_lookup_batch_with_misses(spark, data_dir)
    per_day = answers.groupBy("weekday").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("found").cast("long")).alias("hits")
    )
    return per_day.select(
        weekday_number("weekday").alias("weekday_no"),
        "weekday",
        "requests",
        "hits",
        (F.col("hits") / F.col("requests")).alias("hit_rate"),
    )


REQUEST_HIT_RATES_SQL = f"""
SELECT CAST(list_position({_DAYS_SQL}, weekday) AS INTEGER) AS weekday_no, weekday, count(*) AS requests,
       CAST(sum(CASE WHEN found THEN 1 ELSE 0 END) AS BIGINT) AS hits,
       sum(CASE WHEN found THEN 1 ELSE 0 END) / count(*) AS hit_rate
FROM ({ROUTE_LOOKUP_BATCH_WITH_MISSES_SQL}) a GROUP BY weekday
"""


def lookup_hits_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch answers as hit lines with a trailing 1, and read them back."""
    out = work_dir(spark, "lookup-hits")
    write_hits(route_lookup_batch(spark, data_dir), out)
    return read_hits(spark, out)


LOOKUP_HITS_CSV_EXPORT_SQL = f"""
SELECT weekday, lpad(CAST(hour AS VARCHAR), 2, '0') AS hour_text, pickup_id, dropoff_id,
       average_duration, average_amount, 1 AS tag
FROM ({ROUTE_LOOKUP_BATCH_SQL}) b
"""


def request_answers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request answered from the trip files that had landed when it was asked."""
    requests = valid_request_keys(_requests(spark, data_dir), keep=["requested_at"])
    trips = accepted_trip_lines(spark, data_dir, keep=["landed_at"])
    return answers_as_of(trips, read_table(spark, data_dir, "trip_file_lines"), requests)


REQUEST_ANSWERS_AS_OF_SQL = f"""
SELECT r.request_id, r.weekday, r.hour, r.pickup_id, r.dropoff_id, count(t.minutes) AS trips,
       CAST(sum(t.minutes) AS DOUBLE) / count(t.minutes) AS average_duration,
       CAST(sum(t.total_amount) AS DOUBLE) / count(t.minutes) AS average_amount
FROM ({VALID_REQUEST_KEYS_SQL}) r JOIN route_requests q USING (request_id)
LEFT JOIN ({TRIP_FEATURES_SQL}) t
  ON t.weekday = r.weekday AND t.hour = r.hour AND t.pickup_id = r.pickup_id AND t.dropoff_id = r.dropoff_id
     AND t.landed_at <= q.requested_at
GROUP BY ALL
"""


def request_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for every valid request: from its hour, else its route, else its boroughs."""
    out = work_dir(spark, "counted-route-index")
    saved = write_index(route_index_with_counts(spark, data_dir), out, columns=COUNTED_INDEX_COLUMNS)
    requests = valid_request_keys(_requests(spark, data_dir))
    return estimates(read_counted_index(spark, saved), read_table(spark, data_dir, "zones"), requests)


REQUEST_ESTIMATES_SQL = f"""
WITH t AS MATERIALIZED ({TRIP_FEATURES_SQL}), r AS ({VALID_REQUEST_KEYS_SQL}),
h AS (SELECT weekday, hour, pickup_id, dropoff_id, count(*) AS n, sum(minutes) AS m, sum(total_amount) AS a
      FROM t GROUP BY ALL),
o AS (SELECT pickup_id, dropoff_id, count(*) AS n, sum(minutes) AS m, sum(total_amount) AS a FROM t GROUP BY ALL),
b AS (SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS n, sum(minutes) AS m,
             sum(total_amount) AS a
      FROM t JOIN zones p ON p.zone_id = t.pickup_id JOIN zones d ON d.zone_id = t.dropoff_id GROUP BY ALL)
SELECT r.request_id,
       CASE WHEN h.n > 0 THEN 'hour' WHEN o.n > 0 THEN 'route' WHEN b.n > 0 THEN 'borough' ELSE 'none' END AS level,
       coalesce(h.n, o.n, b.n, 0) AS trips,
       CAST(coalesce(h.m, o.m, b.m) AS DOUBLE) / coalesce(h.n, o.n, b.n) AS average_duration,
       CAST(coalesce(h.a, o.a, b.a) AS DOUBLE) / coalesce(h.n, o.n, b.n) AS average_amount
FROM r LEFT JOIN h USING (weekday, hour, pickup_id, dropoff_id)
LEFT JOIN o ON o.pickup_id = r.pickup_id AND o.dropoff_id = r.dropoff_id
LEFT JOIN zones p ON p.zone_id = r.pickup_id LEFT JOIN zones d ON d.zone_id = r.dropoff_id
LEFT JOIN b ON b.pickup_borough = p.borough AND b.dropoff_borough = d.borough
"""
