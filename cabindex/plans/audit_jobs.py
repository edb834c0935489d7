"""Audit jobs over landed trip files and the typed trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabindex.operators.trip_quality import (
    anomaly_counts,
    file_arrival_summary,
    header_check,
    repeated_lines,
    unknown_zones,
)
from cabindex.plans.index_jobs import accepted_trip_lines
from cabindex.plans.trip_sql import CLASSIFIED_LINES_SQL, TRIP_FEATURES_SQL
from cabindex.sources.tables import read_table
from cabindex.sources.trip_feed import latest_versions, null_counts, redelivery_report
from cabindex.sources.trip_lines import classify_lines

# The month the trip files cover.
TRIP_MONTH = (2025, 3)


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_lines(read_table(spark, data_dir, "trip_file_lines"))


def file_arrival_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed trip file: arrival, lines, trips, rejected lines and pickup time range."""
    return file_arrival_summary(_classified(spark, data_dir))


FILE_ARRIVAL_SUMMARY_SQL = f"""
SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS trips,
       count(*) FILTER (WHERE reason IN ('field_count', 'bad_timestamp', 'bad_zone', 'bad_amount')) AS rejected,
       min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM ({CLASSIFIED_LINES_SQL}) c GROUP BY source_file
"""


def trip_file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed trip file: header text and field count, stray headers and CR line endings."""
    return header_check(_classified(spark, data_dir))


TRIP_FILE_HEADER_CHECK_SQL = """
WITH l AS (
  SELECT source_file, line_no, value,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM trip_file_lines),
h AS (SELECT source_file, line AS header FROM l WHERE line_no = 1)
SELECT l.source_file, any_value(h.header) AS header, CAST(len(string_split(any_value(h.header), ',')) AS INTEGER) AS header_fields,
       coalesce(len(string_split(any_value(h.header), ',')) = 17, false) AS header_ok,
       count(*) FILTER (WHERE l.line_no <> 1 AND l.line = h.header) AS repeated_headers,
       bool_or(suffix(l.value, chr(13))) AS crlf
FROM l LEFT JOIN h USING (source_file) GROUP BY l.source_file
"""


def repeated_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trip lines that occur more than once in the same file."""
    return repeated_lines(_classified(spark, data_dir))


REPEATED_TRIP_LINES_SQL = f"""
SELECT source_file, line, count(*) AS copies, min(line_no) AS first_line_no
FROM ({CLASSIFIED_LINES_SQL}) c WHERE reason IS NULL GROUP BY source_file, line HAVING count(*) >= 2
"""


def trip_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted trips per unchecked-value flag, for the month the files cover."""
    year, month = TRIP_MONTH
    return anomaly_counts(accepted_trip_lines(spark, data_dir), year=year, month=month)


TRIP_ANOMALY_COUNTS_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE dropoff_ts < pickup_ts) AS negative_duration,
         count(*) FILTER (WHERE dropoff_ts = pickup_ts) AS zero_duration,
         count(*) FILTER (WHERE total_amount < 0) AS negative_amount,
         count(*) FILTER (WHERE total_amount = 0) AS zero_amount,
         count(*) FILTER (WHERE pickup_id NOT BETWEEN 1 AND 265 OR dropoff_id NOT BETWEEN 1 AND 265) AS zone_out_of_range,
         count(*) FILTER (WHERE pickup_ts < TIMESTAMP '2025-03-01' OR pickup_ts >= TIMESTAMP '2025-04-01') AS outside_month
  FROM t)
SELECT flag, trips FROM c UNPIVOT (trips FOR flag IN (negative_duration, zero_duration, negative_amount, zero_amount,
                                                      zone_out_of_range, outside_month))
"""


def trips_unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone numbers trips use that the zone lookup lacks, per side, with trip counts."""
    return unknown_zones(accepted_trip_lines(spark, data_dir), read_table(spark, data_dir, "zones"))


TRIPS_UNKNOWN_ZONES_SQL = f"""
WITH t AS ({TRIP_FEATURES_SQL}),
s AS (SELECT 'pickup' AS side, pickup_id AS zone_id FROM t UNION ALL SELECT 'dropoff', dropoff_id FROM t)
SELECT side, zone_id, count(*) AS trips FROM s WHERE zone_id NOT IN (SELECT zone_id FROM zones)
GROUP BY side, zone_id
"""


def trip_feed_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the typed trip feed."""
    return null_counts(read_table(spark, data_dir, "taxi_trips"))


# Columns of the typed trip feed, in table order.
_FEED_COLUMNS = (
    "trip_id vendor_id pickup_ts dropoff_ts passenger_count trip_distance rate_code_id store_and_fwd_flag "
    "pickup_id dropoff_id payment_type fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge "
    "total_amount received_at"
).split()
TRIP_FEED_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS total_rows FROM taxi_trips"
    for c in _FEED_COLUMNS
)


def trip_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every trip in the typed feed."""
    return latest_versions(read_table(spark, data_dir, "taxi_trips"))


TRIP_DEDUP_LATEST_SQL = """
SELECT * FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
"""


def trip_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered more than once, with deliveries, versions and how the total changed."""
    return redelivery_report(read_table(spark, data_dir, "taxi_trips"))


TRIP_REDELIVERY_REPORT_SQL = """
SELECT trip_id, count(*) AS deliveries, count(DISTINCT received_at) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       arg_min_null(total_amount, received_at) AS first_total, arg_max_null(total_amount, received_at) AS last_total
FROM taxi_trips GROUP BY trip_id HAVING count(*) >= 2
"""
