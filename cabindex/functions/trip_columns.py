"""Column expressions for the trip rules the route index is keyed by.

Every function here returns a native Spark ``Column``: the rules run inside
whole-stage code generation on the executors, and no Python worker is
started. Timestamps are ``TIMESTAMP_NTZ`` (local wall-clock time), so the
session time zone never changes a weekday, an hour or a duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case English weekday names, Monday first; position n-1 holds day n.
WEEKDAY_NAMES = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]

# year-month-day hour:minute:second with a four-digit year and one- or
# two-digit other parts; calendar validity is checked by the cast after it.
WALL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _weekday_array() -> Column:
    return F.array(*[F.lit(name) for name in WEEKDAY_NAMES])


def parse_wall_timestamp(text: str | Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` text to ``TIMESTAMP_NTZ``, or null.

    The shape check comes first because a bare cast also accepts a date
    alone, a ``T`` separator and fractions of a second. The cast then
    rejects impossible dates (Feb 30) and clock times (24:00, :60).
    """
    t = _col(text)
    return F.when(t.rlike(WALL_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def weekday_name(ts: str | Column) -> Column:
    """Lower-case English weekday name of a timestamp (``monday`` .. ``sunday``)."""
    return F.element_at(_weekday_array(), F.weekday(_col(ts)) + 1)


def weekday_from_number(n: str | Column) -> Column:
    """Weekday name for a day number, 1 Monday to 7 Sunday; null otherwise (0 is not Sunday)."""
    c = _col(n)
    return F.when(c.between(1, 7), F.element_at(_weekday_array(), c.cast("int")))


def weekday_number(name: str | Column) -> Column:
    """Day number 1-7 (Monday 1) of a lower-case weekday name; null for other text."""
    pos = F.array_position(_weekday_array(), _col(name)).cast("int")
    return F.when(pos > 0, pos)


def hour_of_day(ts: str | Column) -> Column:
    """Hour 0-23 of a timestamp, taken from the parsed value (so ``8:05:09`` gives 8)."""
    return F.hour(_col(ts))


def hour_start(ts: str | Column) -> Column:
    """The full hour that a wall-clock time is in, untouched by clock changes of any time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), F.lit(0), F.lit(0))


def two_digit_hour(hour: str | Column) -> Column:
    """Hour as the two-digit text the text index layouts use (``'00'`` .. ``'23'``)."""
    return F.lpad(_col(hour).cast("string"), 2, "0")


def in_utc(ts: str | Column, time_zone: str) -> Column:
    """The UTC time of a wall-clock time in ``time_zone``.

    A time that a clock change skips or repeats has the offset in force before the change.
    """
    return F.convert_timezone(F.lit(time_zone), F.lit("UTC"), _col(ts))


def trip_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Wall-clock trip length in whole minutes, truncated toward zero.

    -90 s gives -1, 59 s gives 0 and 3 min 18 s gives 3. The times are subtracted
    as they are: ``timestamp_diff`` would first take them as times in the session's
    zone and be an hour off across a clock change.
    """
    return (_col(dropoff) - _col(pickup)).cast("interval minute").cast("int")
