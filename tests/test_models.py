"""Learned views on invented trips with known structure: held-out accuracy, outliers, clusters, sampling error."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cabindex.operators.route_index import build_index
from cabindex.operators.trip_models import (
    BackoffModel,
    evaluate,
    fare_anomaly_scores,
    holdout_split,
    sampled_index,
    zone_clusters,
)
from cabindex.sources.trip_lines import parse_trips, sampled_lines

from trip_rows import HEADER, lines_df, trip_line


DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


@pytest.fixture(scope="module")
def rows(spark):
    """Invented trips whose minutes depend on route and rush hour, with noise and a few huge values."""
    rnd = random.Random(9)
    data = []
    for i in range(12000):
        pu, do = rnd.randint(1, 12), rnd.randint(1, 12)
        hour = rnd.randint(0, 23)
        base = 5 + 3 * abs(pu - do) + (10 if hour in (8, 9, 17, 18) else 0)
        minutes = base + rnd.gauss(0, 2)
        if rnd.random() < 0.01:
            minutes = rnd.choice([-100, 5000])
        amount = 3 + 2.5 * abs(pu - do) + rnd.gauss(0, 1)
        data.append((i, rnd.choice(DAYS), hour, pu, do, float(minutes), float(amount)))
    return spark.createDataFrame(
        data, "trip_id long, weekday string, hour int, pickup_id int, dropoff_id int, minutes double, amount double"
    ).cache()


@pytest.mark.parametrize("statistic,target", [("median", "minutes"), ("median", "amount"), ("mean", "amount")])
def test_backoff_model_beats_constant_on_held_out_trips(spark, rows, statistic, target):
    train, test = holdout_split(rows)
    assert train.count() + test.count() == rows.count()
    model = BackoffModel.fit(train, target, statistic=statistic, min_support=5)
    # Scored on held-out trips without the injected extremes, which no model can predict.
    clean = test.where(F.col("minutes").between(-50, 1000))
    m = evaluate(model.predict(clean), target).first()
    assert m.rows == clean.count()
    assert m.mae < 0.6 * m.baseline_mae


def test_unseen_keys_fall_back(spark, rows):
    train, _ = holdout_split(rows)
    model = BackoffModel.fit(train, "minutes")
    unseen = spark.createDataFrame([(1, "monday", 3, 500, 501, 0.0, 0.0)], rows.schema)
    r = model.predict(unseen).first()
    assert r.prediction == pytest.approx(r.baseline)
    assert r.support == train.count()


def test_anomaly_scores_flag_injected_outliers(spark):
    rnd = random.Random(12)
    data = []
    for i in range(4 * 24 * 30):
        route, hour = i % 4, (i // 4) % 24
        minutes = 10 + 5 * route + (10 if hour in (8, 17) else 0) + rnd.gauss(0, 1.5)
        amount = 8 + 4 * route + rnd.gauss(0, 0.5)
        if i % 97 == 0:
            minutes, amount = rnd.choice([(-100.0, amount), (5000.0, amount), (minutes, 900.0)])
        data.append((i, "monday", hour, route + 1, route + 2, float(minutes), float(amount)))
    df = spark.createDataFrame(data, "trip_id long, weekday string, hour int, pickup_id int, dropoff_id int, minutes double, amount double")
    scored = fare_anomaly_scores(df)
    assert scored.count() == df.count()
    assert scored.where("flagged").count() < 0.05 * df.count()
    extreme = scored.where(F.col("minutes").isin(-100.0, 5000.0) | (F.col("amount") == 900.0))
    assert extreme.count() > 0 and extreme.where("flagged").count() == extreme.count()


def test_zone_clusters_separate_two_profiles(spark):
    rnd = random.Random(4)
    data = []
    for zone in range(1, 21):
        morning = zone <= 10
        for i in range(400):
            hour = rnd.choice([7, 8, 9]) if morning else rnd.choice([19, 20, 21])
            data.append((zone * 1000 + i, rnd.choice(DAYS), hour, zone, 1, 10.0, 10.0))
    df = spark.createDataFrame(data, "trip_id long, weekday string, hour int, pickup_id int, dropoff_id int, minutes double, amount double")
    clusters = {r.zone_id: r.cluster for r in zone_clusters(df, k=2).collect()}
    assert len(set(clusters[z] for z in range(1, 11))) == 1
    assert len(set(clusters[z] for z in range(11, 21))) == 1
    assert clusters[1] != clusters[11]


def test_sampled_index_standard_errors_cover_full_means(spark):
    rnd = random.Random(2)
    data = []
    for i in range(40000):
        key = rnd.randint(0, 9)
        minutes = 10 * key + rnd.randint(0, 20)
        p = f"2025-03-03 {key:02d}:00:00"
        d = f"2025-03-03 {key + (minutes // 60):02d}:{minutes % 60:02d}:00"
        data.append((p, d, key, key, f"{key + rnd.random():.2f}"))
    trips = spark.createDataFrame(data, "p string, d string, pickup_id int, dropoff_id int, a string").select(
        F.col("p").cast("timestamp_ntz").alias("pickup_ts"),
        F.col("d").cast("timestamp_ntz").alias("dropoff_ts"),
        "pickup_id",
        "dropoff_id",
        F.col("a").cast("decimal(12,2)").alias("total_amount"),
    )
    est = sampled_index(trips.sample(fraction=0.1, seed=5), fraction=0.1)
    full = build_index(trips).withColumnRenamed("average_duration", "fd").withColumnRenamed("average_amount", "fa")
    j = est.join(full, ["weekday", "hour", "pickup_id", "dropoff_id"]).collect()
    assert len(j) == 10
    for r in j:
        assert 300 <= r.sampled_trips <= 500
        assert abs(r.average_duration - r.fd) <= 4 * r.duration_stderr
        assert abs(r.average_amount - r.fa) <= 4 * r.amount_stderr


def test_every_sampled_row_states_an_error(spark):
    rnd = random.Random(4)
    texts = [HEADER]
    for _ in range(20000):
        minutes = f"2025-03-03 08:{rnd.randint(10, 40)}:00"
        texts.append(trip_line("2025-03-03 08:00:00", minutes, str(rnd.randint(1, 30)), str(rnd.randint(1, 30)), "5.00"))
    lines = lines_df(spark, {"a.csv": texts})
    full = build_index(parse_trips(lines)).withColumnRenamed("average_duration", "mean")
    est = sampled_index(parse_trips(sampled_lines(lines, 0.1)), fraction=0.1)
    found = est.join(full, ["weekday", "hour", "pickup_id", "dropoff_id"]).collect()
    assert all(r.duration_stderr > 0 for r in found)
    covered = sum(abs(r.average_duration - r["mean"]) <= 2 * r.duration_stderr for r in found)
    assert covered >= 0.93 * len(found) > 600


def test_equal_trips_give_no_huge_scores(spark):
    rows = [(i, "monday", 8, 1, 2, 10 if i else 11, 5.0) for i in range(20)]
    df = spark.createDataFrame(rows, "trip_id long, weekday string, hour int, pickup_id int, dropoff_id int, minutes int, amount double")
    assert fare_anomaly_scores(df).agg({"score": "max"}).first()[0] == 1.0
