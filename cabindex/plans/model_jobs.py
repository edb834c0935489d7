"""Learned views of trips: duration and amount predictors, fare anomalies, zone clusters, sampled previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.operators.trip_models import (
    BackoffModel,
    fare_anomaly_scores,
    holdout_split,
    model_rows,
    sampled_index,
    zone_clusters,
)
from cabindex.plans.index_jobs import accepted_trip_lines
from cabindex.sources.tables import read_table
from cabindex.sources.trip_feed import latest_versions
from cabindex.sources.trip_lines import parse_trips, sampled_lines

# Share of trips kept for the sampled index preview.
PREVIEW_FRACTION = 0.1


def _current_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(latest_versions(read_table(spark, data_dir, "taxi_trips")))


def _held_out_predictions(spark: SparkSession, data_dir: str, target: str, statistic: str) -> DataFrame:
    train, test = holdout_split(_current_feed_rows(spark, data_dir))
    model = BackoffModel.fit(train, target, statistic=statistic)
    return model.predict(test, f"predicted_{target}").select(
        "trip_id",
        "weekday",
        "hour",
        "pickup_id",
        "dropoff_id",
        F.col(target).alias(target),
        f"predicted_{target}",
        F.col("baseline").alias(f"baseline_{target}"),
        "support",
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip minutes predicted for held-out current trips by a back-off model trained on the rest."""
    return _held_out_predictions(spark, data_dir, "minutes", "median")


def trip_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip total amount predicted for held-out current trips by a back-off model trained on the rest."""
    return _held_out_predictions(spark, data_dir, "amount", "median")


def fare_anomaly_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current trip scored by how unusual its amount and minutes are for its route and hour."""
    return fare_anomaly_scores(_current_feed_rows(spark, data_dir))


def zone_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by weekly pickup profile of the accepted raw trips."""
    trips = accepted_trip_lines(spark, data_dir)
    rows = model_rows(trips.withColumn("trip_id", F.lit(0).cast("long")))
    return zone_clusters(rows)


def route_index_sampled_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route index averages estimated from a sample of the raw trip lines, with standard errors."""
    lines = sampled_lines(read_table(spark, data_dir, "trip_file_lines"), PREVIEW_FRACTION)
    return sampled_index(parse_trips(lines), fraction=PREVIEW_FRACTION)
