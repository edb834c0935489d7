"""Lookups in the route index: partial filters, one key, or a whole table of requests.

Filters are plain predicates on the index columns. On a saved index they
become partition pruning (weekday) and Parquet pushed filters (hour, zones).
A batch of requests is answered with one equi-join on the four key columns
instead of one scan per request; adaptive execution measures both sides and
broadcasts the smaller one only when it fits the configured threshold, and
otherwise shuffles both with skew splitting, so many requests for one hot
route do not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import WEEKDAY_NAMES
from cabindex.operators.route_index import INDEX_COLUMNS, KEY
from cabindex.sources.requests import HOUR_RANGE, WEEKDAY_RANGE, ZONE_RANGE

ANSWER_COLUMNS = ["request_id"] + KEY + ["average_duration", "average_amount"]
ANSWER_WITH_MISSES_COLUMNS = ["request_id"] + KEY + ["found", "average_duration", "average_amount"]


def _check(name: str, value: int, lo: int, hi: int) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer, not {value!r}")
    if not lo <= value <= hi:
        raise ValueError(f"{name} must be between {lo} and {hi}, not {value}")
    return value


def weekday_name_of(number: int) -> str:
    """Weekday name for a number 1-7 (1 is Monday); other numbers are an error."""
    return WEEKDAY_NAMES[_check("weekday", number, *WEEKDAY_RANGE) - 1]


def filter_index(
    index: DataFrame,
    *,
    weekday: int | None = None,
    hour: int | None = None,
    pickup_id: int | None = None,
    dropoff_id: int | None = None,
) -> DataFrame:
    """Index rows matching every given part of the key; omitted parts match anything.

    ``weekday`` is a day number (1 Monday to 7 Sunday); all values are
    compared as integers, so a zone typed ``041`` matches zone 41.
    """
    cond = F.lit(True)
    if weekday is not None:
        cond = cond & (F.col("weekday") == F.lit(weekday_name_of(weekday)))
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(int(hour)))
    if pickup_id is not None:
        cond = cond & (F.col("pickup_id") == F.lit(int(pickup_id)))
    if dropoff_id is not None:
        cond = cond & (F.col("dropoff_id") == F.lit(int(dropoff_id)))
    return index.where(cond).select(*INDEX_COLUMNS)


def lookup(index: DataFrame, *, weekday: int, hour: int, pickup_id: int, dropoff_id: int) -> DataFrame:
    """The index row of one key, or no row on a miss (no fallback to a nearby key).

    Out-of-range arguments raise ``ValueError``: weekday 1-7, hour 0-23,
    zones 1-265.
    """
    _check("weekday", weekday, *WEEKDAY_RANGE)
    _check("hour", hour, *HOUR_RANGE)
    _check("pickup_id", pickup_id, *ZONE_RANGE)
    _check("dropoff_id", dropoff_id, *ZONE_RANGE)
    return filter_index(index, weekday=weekday, hour=hour, pickup_id=pickup_id, dropoff_id=dropoff_id)


def lookup_many(index: DataFrame, request_keys: DataFrame, *, keep_misses: bool = False) -> DataFrame:
    """Answer a table of valid requests (``request_id`` plus the four key columns) in one join.

    Each request gets its own row, also when several ask for the same key.
    With ``keep_misses`` every request is kept, ``found`` tells whether its
    key has an index row and the averages are null on a miss.
    """
    idx = index.select(*INDEX_COLUMNS)
    if not keep_misses:
        return request_keys.join(idx, KEY, "inner").select(*ANSWER_COLUMNS)
    marked = idx.withColumn("found", F.lit(True))
    joined = request_keys.join(marked, KEY, "left")
    return joined.select(
        "request_id",
        *KEY,
        F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "average_duration",
        "average_amount",
    )


POINT_LOOKUP_SQL = """
SELECT weekday, hour, pickup_id, dropoff_id, average_duration, average_amount
FROM IDENTIFIER(:index_view)
WHERE weekday = :weekday AND hour = :hour AND pickup_id = :pickup_id AND dropoff_id = :dropoff_id
"""


def lookup_sql(
    spark: SparkSession, index_view: str, *, weekday: int, hour: int, pickup_id: int, dropoff_id: int
) -> DataFrame:
    """One key through SQL; every value is a bound parameter, never part of the statement text."""
    _check("hour", hour, *HOUR_RANGE)
    _check("pickup_id", pickup_id, *ZONE_RANGE)
    _check("dropoff_id", dropoff_id, *ZONE_RANGE)
    args = {
        "index_view": index_view,
        "weekday": weekday_name_of(weekday),
        "hour": hour,
        "pickup_id": pickup_id,
        "dropoff_id": dropoff_id,
    }
    return spark.sql(POINT_LOOKUP_SQL, args=args)


BATCH_LOOKUP_SQL = """
SELECT r.request_id, r.weekday, r.hour, r.pickup_id, r.dropoff_id, i.average_duration, i.average_amount
FROM IDENTIFIER(:requests_view) AS r
JOIN IDENTIFIER(:index_view) AS i
  ON r.weekday = i.weekday AND r.hour = i.hour AND r.pickup_id = i.pickup_id AND r.dropoff_id = i.dropoff_id
"""


def lookup_many_sql(spark: SparkSession, requests_view: str, index_view: str) -> DataFrame:
    """Answer the valid requests of one view from the index of another, in one SQL statement."""
    return spark.sql(BATCH_LOOKUP_SQL, args={"requests_view": requests_view, "index_view": index_view})
