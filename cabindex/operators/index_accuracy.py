"""How well the route index would have answered each day's trips from earlier days alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabindex.operators.medians import weighted_medians
from cabindex.operators.route_index import KEY, trip_features
from cabindex.session import checkpoint_root


def index_accuracy_by_day(trips: DataFrame) -> DataFrame:
    """Trips of each pickup date, how many had an answer, and the median error of the answers.

    A trip's answer is the index row of its key, built from the trips with an earlier pickup
    date. Returns ``pickup_date, trips, answered, duration_error, amount_error``; both errors are
    null for dates without answers. Every day's index comes from running totals of
    each key, not from a build for each day.
    """
    checkpoint_root(trips.sparkSession)
    day = [*KEY, "pickup_date"]
    # Alike trips have the same error, so they are counted first. Both errors and the totals read these counts.
    counts = (
        trip_features(trips, keep=["pickup_ts"])
        .groupBy(*KEY, F.to_date("pickup_ts").alias("pickup_date"), "minutes", F.col("total_amount").alias("amount"))
        .agg(F.count("*").alias("trips"))
        .checkpoint()
    )
    totals = counts.groupBy(*day).agg(
        F.sum("trips").alias("trips"),
        F.sum(F.col("minutes") * F.col("trips")).alias("minutes"),
        F.sum((F.col("amount") * F.col("trips")).cast("decimal(32,2)")).alias("amount"),
    )
    earlier = Window.partitionBy(*KEY).orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("trips").over(earlier)
    answers = totals.select(
        *day,
        "trips",
        *((F.sum(c).over(earlier).cast("double") / n).alias(f"average_{c}") for c in ("minutes", "amount")),
    ).checkpoint()
    result = answers.groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"),
        F.coalesce(F.sum(F.when(F.col("average_minutes").isNotNull(), F.col("trips"))), F.lit(0)).alias("answered"),
    )
    answered = answers.dropna(subset=["average_minutes"]).drop("trips")
    for measure, name in (("minutes", "duration_error"), ("amount", "amount_error")):
        alike = counts.groupBy(*day, measure).agg(F.sum("trips").alias("trips"))
        error = F.abs(F.col(measure).cast("double") - F.col(f"average_{measure}"))
        errors = alike.join(answered, day).select("pickup_date", error.alias("error"), "trips")
        medians = weighted_medians(errors, "pickup_date", "error", "trips").withColumnRenamed("median", name)
        result = result.join(medians, "pickup_date", "left")
    return result
