"""The route index: average trip minutes and amount per weekday, hour and directed route.

The index key is ``(weekday, hour, pickup_id, dropoff_id)``. All dates that
share a weekday are pooled; routes are directed; durations are truncated to
whole minutes before averaging; no value is range-checked.

The build is a single hash aggregate: partial aggregation on every map task
keeps fixed-size state (count, exact sums), so one exchange moves at most one
row per key and task, and a key holding a third of all trips costs no more
than any other. With valid zones the index has at most 7 x 24 x 265 x 265
rows, however many trips there are.

Means are computed as exact sums over a count: the minute sum is a ``BIGINT``
and the amount sum a ``DECIMAL``, cast to double only for the final division.
That makes the result independent of row order and partitioning, which a
floating ``avg`` is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabindex.functions.trip_columns import hour_of_day, in_utc, trip_minutes, weekday_name

KEY = ["weekday", "hour", "pickup_id", "dropoff_id"]
INDEX_COLUMNS = KEY + ["average_duration", "average_amount"]
COUNTED_INDEX_COLUMNS = KEY + ["trips", "sum_minutes", "sum_amount", "average_duration", "average_amount"]
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("weekday", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("average_duration", T.DoubleType()),
        T.StructField("average_amount", T.DoubleType()),
    ]
)
SUM_AMOUNT_TYPE = T.DecimalType(22, 2)
MEASURE_COLUMNS = ["pickup_ts", "dropoff_ts", "pickup_id", "dropoff_id", "total_amount"]


def complete_trips(trips: DataFrame) -> DataFrame:
    """Trips with all five columns the index needs; a null would break the divisor."""
    cond = None
    for c in MEASURE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return trips.where(cond)


def trip_features(trips: DataFrame, *, keep: list[str] | None = None, time_zone: str | None = None) -> DataFrame:
    """Index key and both measures for every trip: weekday, hour, zones, minutes, amount.

    ``keep`` names extra input columns to carry along (for example
    ``source_file`` and ``line_no``). With ``time_zone``, minutes are elapsed
    time between wall-clock times of that zone.
    """
    keep = keep or []
    ends = [in_utc(c, time_zone) if time_zone else F.col(c) for c in ("pickup_ts", "dropoff_ts")]
    return trips.select(
        *keep,
        weekday_name("pickup_ts").alias("weekday"),
        hour_of_day("pickup_ts").alias("hour"),
        F.col("pickup_id").cast("int").alias("pickup_id"),
        F.col("dropoff_id").cast("int").alias("dropoff_id"),
        trip_minutes(*ends).alias("minutes"),
        F.col("total_amount"),
    )


def mean_of(total: Column, count: Column) -> Column:
    """Unrounded mean as a double from an exact sum and a count."""
    return total.cast("double") / count.cast("double")


FEATURE_COLUMNS = ["weekday", "hour", "pickup_id", "dropoff_id", "minutes", "total_amount"]


def aggregate_features(features: DataFrame, key: list[str]) -> DataFrame:
    """Per-key trip count and exact sums of minutes and amount, over trips with no null feature.

    Incomplete trips are excluded inside the aggregate (conditional count and
    sums, then ``trips > 0``) rather than by a filter in front of it: a
    filter there would be pushed into the parsing projection and repeat its
    expressions, while the conditions here are evaluated once per row.
    """
    ok = None
    for c in FEATURE_COLUMNS:
        ok = F.col(c).isNotNull() if ok is None else ok & F.col(c).isNotNull()
    counted = features.groupBy(*key).agg(
        F.count(F.when(ok, F.lit(1))).alias("trips"),
        F.sum(F.when(ok, F.col("minutes").cast("long"))).alias("sum_minutes"),
        F.sum(F.when(ok, F.col("total_amount"))).cast(SUM_AMOUNT_TYPE).alias("sum_amount"),
    )
    return counted.where(F.col("trips") > 0)


def with_means(counted: DataFrame) -> DataFrame:
    """Add ``average_duration`` and ``average_amount`` from counts and sums."""
    return counted.withColumn("average_duration", mean_of(F.col("sum_minutes"), F.col("trips"))).withColumn(
        "average_amount", mean_of(F.col("sum_amount"), F.col("trips"))
    )


def build_index_with_counts(trips: DataFrame, *, time_zone: str | None = None) -> DataFrame:
    """Mergeable index: trips, minute sum and amount sum per key, beside the means.

    Two such indexes of separate batches combine by adding counts and sums
    per key; the means follow from the combined values.
    """
    counted = aggregate_features(trip_features(trips, time_zone=time_zone), KEY)
    return with_means(counted).select(*COUNTED_INDEX_COLUMNS)


def build_index(trips: DataFrame, *, time_zone: str | None = None) -> DataFrame:
    """The route index of typed trips (``pickup_ts, dropoff_ts, pickup_id, dropoff_id, total_amount``).

    Minutes are wall-clock time, or elapsed time where ``time_zone`` names the trips' zone.
    """
    return build_index_with_counts(trips, time_zone=time_zone).select(*INDEX_COLUMNS)


def merge_counted(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two counted indexes key by key: counts and sums add up, means are recomputed."""
    both = a.select(*KEY, "trips", "sum_minutes", "sum_amount").unionByName(
        b.select(*KEY, "trips", "sum_minutes", "sum_amount")
    )
    summed = both.groupBy(*KEY).agg(
        F.sum("trips").alias("trips"),
        F.sum("sum_minutes").alias("sum_minutes"),
        F.sum("sum_amount").cast(SUM_AMOUNT_TYPE).alias("sum_amount"),
    )
    return with_means(summed).select(*COUNTED_INDEX_COLUMNS)


def coarse_index(trips: DataFrame) -> DataFrame:
    """Index per weekday and directed route over all hours, with the trip count.

    Means are over the trips themselves, not means of the hourly averages.
    """
    key = ["weekday", "pickup_id", "dropoff_id"]
    counted = aggregate_features(trip_features(trips), key)
    return with_means(counted).select(*key, "trips", "average_duration", "average_amount")


def trip_samples(trips: DataFrame) -> DataFrame:
    """Per-key samples: every trip's minutes and amount, sorted by minutes then amount.

    Identical (minutes, amount) pairs of a key are counted first, so the
    shuffle moves one row per distinct pair and task, however many trips
    repeat it; the sorted counted pairs are then expanded back to one
    element per trip. The output row of a key still holds one element per
    trip, as the samples are defined; it is an inspection tool next to the
    index, not part of the index build.
    """
    feats = trip_features(complete_trips(trips))
    pairs = feats.groupBy(*KEY, "minutes", "total_amount").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("minutes", F.col("total_amount").alias("amount"), "n"))).alias("_pairs")
    )
    expanded = F.flatten(
        F.transform(
            "_pairs",
            lambda p: F.array_repeat(F.struct(p["minutes"].alias("minutes"), p["amount"].alias("amount")), p["n"].cast("int")),
        )
    )
    return counted.select(*KEY, expanded.alias("samples"))


def preview(index: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` index rows in key order (weekday text, hour, pickup, drop-off).

    A global top-n: each task keeps its own best ``n`` and only those meet
    in one final task, so the cost does not grow with the index.
    """
    return index.orderBy(*[F.col(c).asc() for c in KEY]).limit(n)
