"""Lookup requests as users typed them, validated in bulk.

A request names a weekday number (1 Monday to 7 Sunday), an hour (0-23) and
a pickup and drop-off zone (1-265), all as text. Validation parses each field
strictly and gives the first reason a request is invalid, in the order the
fields are asked for: ``bad_weekday``, ``bad_hour``, ``bad_pickup``,
``bad_dropoff``; a valid request has a null reason. It is a row-wise
projection, so it scales with the request table and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabindex.functions.text_numbers import parse_strict_int
from cabindex.functions.trip_columns import weekday_from_number

REQUEST_REJECT_REASONS = ["bad_weekday", "bad_hour", "bad_pickup", "bad_dropoff"]
REQUEST_OUTCOMES = ["valid"] + REQUEST_REJECT_REASONS

# Valid ranges of the four request fields.
WEEKDAY_RANGE = (1, 7)
HOUR_RANGE = (0, 23)
ZONE_RANGE = (1, 265)


def _outside(col: str, lo: int, hi: int):
    return F.col(col).isNull() | ~F.col(col).between(lo, hi)


def validate_requests(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and range-check typed requests; ``keep`` names further columns to carry along.

    Input columns: ``request_id, weekday_text, hour_text, pickup_text,
    dropoff_text``. Output: ``request_id, weekday_no, hour, pickup_id,
    dropoff_id, reject_reason``; the integers are null where the text is not
    an integer, and kept even when out of range.
    """
    parsed = requests.select(
        "request_id",
        parse_strict_int("weekday_text").alias("weekday_no"),
        parse_strict_int("hour_text").alias("hour"),
        parse_strict_int("pickup_text").alias("pickup_id"),
        parse_strict_int("dropoff_text").alias("dropoff_id"),
        *keep,
    )
    reason = (
        F.when(_outside("weekday_no", *WEEKDAY_RANGE), F.lit("bad_weekday"))
        .when(_outside("hour", *HOUR_RANGE), F.lit("bad_hour"))
        .when(_outside("pickup_id", *ZONE_RANGE), F.lit("bad_pickup"))
        .when(_outside("dropoff_id", *ZONE_RANGE), F.lit("bad_dropoff"))
    )
    return parsed.withColumn("reject_reason", reason)


def valid_request_keys(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid requests with their index key: ``request_id, weekday, hour, pickup_id, dropoff_id``, then ``keep``."""
    checked = validate_requests(requests, keep).where(F.col("reject_reason").isNull())
    return checked.select(
        "request_id",
        weekday_from_number("weekday_no").alias("weekday"),
        "hour",
        "pickup_id",
        "dropoff_id",
        *keep,
    )


def request_weekday_names(requests: DataFrame) -> DataFrame:
    """Each request's weekday name (null unless its weekday number is 1-7)."""
    return requests.select("request_id", weekday_from_number(parse_strict_int("weekday_text")).alias("weekday"))
