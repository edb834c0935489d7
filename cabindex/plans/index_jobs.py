"""Route index jobs: build from raw trip files or the typed feed, save, and derive per-trip views.

Every job takes the Spark session and the data folder holding the stored
tables, and returns a DataFrame. Jobs that save something write under a
fresh folder below ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.functions.sql_functions import register_trip_functions
from cabindex.operators.joins import bounded_broadcast
from cabindex.operators.route_index import (
    build_index,
    build_index_with_counts,
    coarse_index,
    preview,
    trip_features,
    trip_samples,
)
from cabindex.plans.trip_sql import CLASSIFIED_LINES_SQL, ROUTE_INDEX_SQL, TRIP_FEATURES_SQL, route_index_sql
from cabindex.session import work_dir
from cabindex.sources.index_store import read_index, write_index
from cabindex.sources.tables import read_table, table_path
from cabindex.sources.trip_feed import latest_versions
from cabindex.sources.trip_lines import (
    INGEST_OUTCOMES,
    MAX_BROADCAST_FILES,
    classify_lines,
    parse_trips,
    read_ingested_trips,
    read_trip_lines,
    read_trip_text_files,
    strip_carriage_return,
    text_file_headers,
    write_ingested,
)


def build_route_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    header: str | None = None,
    on_malformed: str = "drop",
    allow_extra_fields: bool = False,
) -> DataFrame:
    """Build the route index from a table of raw trip lines and save it partitioned by weekday.

    ``input_path`` is a trip-line table (``source_file, line_no, landed_at,
    value``); ``header`` is the header text when all files share one
    (otherwise line 1 of each file is its header); ``on_malformed`` is
    ``"drop"`` or ``"fail"``. A rerun replaces the previous output, and a
    failing run leaves it as it was. Returns the saved index read back.
    """
    lines = read_trip_lines(spark, input_path)
    trips = parse_trips(lines, header=header, on_malformed=on_malformed, allow_extra_fields=allow_extra_fields)
    write_index(build_index(trips), output_path)
    return read_index(spark, output_path)


def build_route_index_from_text(
    spark: SparkSession,
    paths: str | list[str],
    output_path: str,
    *,
    header: str | None = None,
    on_malformed: str = "drop",
    allow_extra_fields: bool = False,
) -> DataFrame:
    """Build and save the route index from raw comma-separated trip files read as text.

    Without ``header`` the first line of each file is its header, and lines of the file equal to it
    are left out too. A first line that is a trip is no header, so such a file loses no trip.
    Returns the saved index read back.
    """
    lines = read_trip_text_files(spark, paths)
    if header is None:
        heads = bounded_broadcast(text_file_headers(lines), MAX_BROADCAST_FILES)
        is_header = strip_carriage_return("value").eqNullSafe(F.col("file_header"))
        lines = lines.join(heads, "source_file", "left").where(~is_header)
        header = ""
    trips = parse_trips(lines, header=header, on_malformed=on_malformed, allow_extra_fields=allow_extra_fields)
    write_index(build_index(trips), output_path)
    return read_index(spark, output_path)


def accepted_trip_lines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Typed trips of the data folder's raw trip files (default ingest rules)."""
    return parse_trips(read_table(spark, data_dir, "trip_file_lines"), **options)


def built_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route index of the data folder's raw trip files, computed without saving."""
    return build_index(accepted_trip_lines(spark, data_dir))


def saved_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route index of the data folder, save it, and return the saved table."""
    out = work_dir(spark, "route-index")
    return build_route_index(spark, table_path(data_dir, "trip_file_lines"), out)


# ---------------------------------------------------------------- raw-file ingest


def ingest_trip_lines(
    spark: SparkSession, input_path: str, output_path: str, *, header: str | None = None, allow_extra_fields: bool = False
) -> None:
    """Ingest a trip-line table: typed trips and the quarantine of malformed lines, written in one pass."""
    lines = read_trip_lines(spark, input_path)
    write_ingested(classify_lines(lines, header=header, allow_extra_fields=allow_extra_fields), output_path)


def trip_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips from raw trip lines, one row per well-formed line with repeats; the malformed
    lines are kept apart with their reasons in the same ingested table."""
    out = work_dir(spark, "ingested-trip-lines")
    ingest_trip_lines(spark, table_path(data_dir, "trip_file_lines"), out)
    return read_ingested_trips(spark, out)


TRIP_LINES_PARSE_SQL = f"""
SELECT source_file, line_no, pickup_ts, dropoff_ts, pickup_id, dropoff_id, total_amount
FROM ({CLASSIFIED_LINES_SQL}) c WHERE reason IS NULL
"""


def ingest_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip lines per ingest outcome (seven rows, zero where none)."""
    classified = classify_lines(read_table(spark, data_dir, "trip_file_lines"))
    counts = classified.groupBy(F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    outcomes = spark.createDataFrame([(o,) for o in INGEST_OUTCOMES], "outcome string")
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


INGEST_REJECT_COUNTS_SQL = f"""
WITH o(outcome) AS (VALUES ('blank'), ('header'), ('field_count'), ('bad_timestamp'), ('bad_zone'),
                           ('bad_amount'), ('accepted')),
c AS (SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS lines FROM ({CLASSIFIED_LINES_SQL}) x GROUP BY 1)
SELECT o.outcome, CAST(coalesce(c.lines, 0) AS BIGINT) AS lines FROM o LEFT JOIN c USING (outcome)
"""


def trip_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index key and both measures for every accepted trip line."""
    feats = trip_features(accepted_trip_lines(spark, data_dir), keep=["source_file", "line_no"])
    return feats.select("source_file", "line_no", "weekday", "hour", "pickup_id", "dropoff_id", "minutes", "total_amount")


TRIP_FEATURES_CHECK_SQL = f"""
SELECT source_file, line_no, weekday, hour, pickup_id, dropoff_id, minutes, total_amount FROM ({TRIP_FEATURES_SQL}) t
"""


# ---------------------------------------------------------------- index builds


def route_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the route index from raw trip files; returns the saved index."""
    return saved_index(spark, data_dir)


def route_index_build_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route index through SQL: named trip functions, a trips view and one grouped statement."""
    register_trip_functions(spark)
    trips = accepted_trip_lines(spark, data_dir)
    view = "trip_fields"
    trips.select(
        F.col("pickup_ts").cast("string").alias("pickup_datetime"),
        F.col("dropoff_ts").cast("string").alias("dropoff_datetime"),
        "pickup_id",
        "dropoff_id",
        "total_amount",
    ).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT weekday, CAST(hour AS INT) AS hour, pickup_id, dropoff_id,
               CAST(sum(minutes) FILTER (WHERE complete) AS DOUBLE) / count_if(complete) AS average_duration,
               CAST(sum(total_amount) FILTER (WHERE complete) AS DOUBLE) / count_if(complete) AS average_amount
        FROM (
          SELECT weekday_name(pickup_datetime) AS weekday,
                 hour_text(pickup_datetime) AS hour,
                 pickup_id, dropoff_id,
                 CAST(trip_minutes(pickup_datetime, dropoff_datetime) AS BIGINT) AS minutes,
                 total_amount,
                 pickup_id IS NOT NULL AND dropoff_id IS NOT NULL AND total_amount IS NOT NULL AS complete
          FROM {view}
        ) t
        GROUP BY weekday, hour, pickup_id, dropoff_id
        HAVING count_if(complete) > 0
        """
    )


def route_index_elapsed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route index with elapsed minutes: trips in the night the clocks change count real time."""
    return build_index(accepted_trip_lines(spark, data_dir), time_zone="America/New_York")


def route_index_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route index accepting lines with more than 17 fields (first seventeen positions read)."""
    return build_index(accepted_trip_lines(spark, data_dir, allow_extra_fields=True))


ROUTE_INDEX_EXTRA_FIELDS_SQL = route_index_sql(
    TRIP_FEATURES_SQL.replace(CLASSIFIED_LINES_SQL, CLASSIFIED_LINES_SQL.replace("len(f) <> 17", "len(f) < 17"))
)


def route_index_strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route index in strict mode: any malformed trip line stops the job and nothing is written."""
    out = work_dir(spark, "route-index-strict")
    return build_route_index(spark, table_path(data_dir, "trip_file_lines"), out, on_malformed="fail")


def route_index_from_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route index from the typed feed, every delivered record counted."""
    return build_index(read_table(spark, data_dir, "taxi_trips"))


TYPED_FEED_FEATURES_SQL = """
SELECT lower(dayname(pickup_ts)) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour, pickup_id, dropoff_id,
       date_diff('second', pickup_ts, dropoff_ts) // 60 AS minutes, total_amount
FROM {source}
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pickup_id IS NOT NULL AND dropoff_id IS NOT NULL
  AND total_amount IS NOT NULL
"""
ROUTE_INDEX_FROM_TRIPS_SQL = route_index_sql(TYPED_FEED_FEATURES_SQL.format(source="taxi_trips"))


def route_index_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route index from the typed feed, each trip counted once in its current version."""
    return build_index(latest_versions(read_table(spark, data_dir, "taxi_trips")))


LATEST_TRIPS_SQL = """
(SELECT * FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)
"""
ROUTE_INDEX_LATEST_TRIPS_SQL = route_index_sql(TYPED_FEED_FEATURES_SQL.format(source=LATEST_TRIPS_SQL))


def route_index_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route index counting identical accepted lines of the same file once."""
    classified = classify_lines(read_table(spark, data_dir, "trip_file_lines"))
    trips = classified.where(F.col("reason").isNull()).dropDuplicates(["source_file", "line"])
    return build_index(trips)


ROUTE_INDEX_DISTINCT_LINES_SQL = route_index_sql(
    f"SELECT * FROM ({TRIP_FEATURES_SQL}) t QUALIFY row_number() OVER (PARTITION BY source_file, line ORDER BY line_no) = 1"
)


def route_index_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable route index: trip count, minute sum and amount sum beside the means."""
    return build_index_with_counts(accepted_trip_lines(spark, data_dir))


ROUTE_INDEX_WITH_COUNTS_SQL = f"""
SELECT weekday, hour, pickup_id, dropoff_id, count(*) AS trips, CAST(sum(minutes) AS BIGINT) AS sum_minutes,
       CAST(sum(total_amount) AS DECIMAL(22, 2)) AS sum_amount,
       CAST(sum(minutes) AS DOUBLE) / count(*) AS average_duration,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS average_amount
FROM ({TRIP_FEATURES_SQL}) t GROUP BY weekday, hour, pickup_id, dropoff_id
"""


def route_index_coarse_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index per weekday and directed route over all hours."""
    return coarse_index(accepted_trip_lines(spark, data_dir))


ROUTE_INDEX_COARSE_HOURS_SQL = f"""
SELECT weekday, pickup_id, dropoff_id, count(*) AS trips,
       CAST(sum(minutes) AS DOUBLE) / count(*) AS average_duration,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS average_amount
FROM ({TRIP_FEATURES_SQL}) t GROUP BY weekday, pickup_id, dropoff_id
"""


def index_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the index, rebuild and save again to the same folder, and read it back."""
    out = work_dir(spark, "route-index-reload")
    path = table_path(data_dir, "trip_file_lines")
    build_route_index(spark, path, out)
    build_route_index(spark, path, out)
    return read_index(spark, out)


def index_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten index rows in key order."""
    return preview(saved_index(spark, data_dir), 10)


INDEX_PREVIEW_SQL = f"SELECT * FROM ({ROUTE_INDEX_SQL}) i ORDER BY weekday, hour, pickup_id, dropoff_id LIMIT 10"


def trip_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-key lists of every trip's minutes and amount, sorted."""
    return trip_samples(accepted_trip_lines(spark, data_dir))


def sql_trip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday, hour and minutes rules applied through SQL to the original timestamp texts."""
    register_trip_functions(spark)
    classified = classify_lines(read_table(spark, data_dir, "trip_file_lines"))
    view = "accepted_trip_texts"
    classified.where(F.col("reason").isNull()).select(
        "source_file", "line_no", "pickup_text", "dropoff_text"
    ).createOrReplaceTempView(view)
    return spark.sql(
        f"""
        SELECT source_file, line_no, weekday_name(pickup_text) AS weekday, hour_text(pickup_text) AS hour_text,
               trip_minutes(pickup_text, dropoff_text) AS minutes
        FROM {view}
        """
    )


SQL_TRIP_FUNCTIONS_SQL = f"""
SELECT source_file, line_no, weekday, lpad(CAST(hour AS VARCHAR), 2, '0') AS hour_text, minutes
FROM ({TRIP_FEATURES_SQL}) t
"""
