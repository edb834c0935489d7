"""Native column functions for trip keys, measures and request parsing."""

from cabindex.functions.text_numbers import parse_strict_int
from cabindex.functions.trip_columns import (
    WEEKDAY_NAMES,
    hour_of_day,
    parse_wall_timestamp,
    trip_minutes,
    two_digit_hour,
    weekday_from_number,
    weekday_name,
    weekday_number,
)

__all__ = [
    "WEEKDAY_NAMES",
    "hour_of_day",
    "parse_strict_int",
    "parse_wall_timestamp",
    "trip_minutes",
    "two_digit_hour",
    "weekday_from_number",
    "weekday_name",
    "weekday_number",
]
