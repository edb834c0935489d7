"""Route index builds: DataFrame and SQL agree, counted indexes merge, samples and previews obey their laws."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from cabindex.operators.route_index import (
    INDEX_COLUMNS,
    KEY,
    build_index,
    build_index_with_counts,
    coarse_index,
    merge_counted,
    preview,
    trip_samples,
)
from cabindex.sources.trip_lines import parse_trips

from trip_rows import HEADER, lines_df, rows_of, trip_line


def random_files(seed: int, n_files: int = 3, n_lines: int = 300):
    """Invented trip files with hot keys, repeats, negative and long durations and odd lines."""
    rnd = random.Random(seed)
    files = {}
    for f in range(n_files):
        texts = [HEADER]
        for _ in range(n_lines):
            day = rnd.randint(1, 31)
            h, m, s = rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(0, 59)
            pickup = f"2025-03-{day:02d} {h:02d}:{m:02d}:{s:02d}"
            secs = rnd.choice([rnd.randint(-200, 3600), rnd.randint(0, 200000), 59, -59, -90])
            total = (day - 1) * 86400 + h * 3600 + m * 60 + s + secs
            d, rem = divmod(total, 86400)
            dropoff = f"2025-{3 + d // 31:02d}-{d % 31 + 1:02d} {rem // 3600:02d}:{rem % 3600 // 60:02d}:{rem % 60:02d}" if total >= 0 else "2025-02-28 23:00:00"
            pu = "132" if rnd.random() < 0.3 else str(rnd.randint(1, 8))
            do = str(rnd.randint(1, 6))
            amount = f"{rnd.randint(-500, 9000) / 100:.2f}"
            line = trip_line(pickup, dropoff, pu, do, amount)
            texts.append(line)
            if rnd.random() < 0.05:
                texts.append(line)
            if rnd.random() < 0.03:
                texts.append(rnd.choice(["", HEADER, "junk", line + "\r", line.replace(",", ";")]))
        files[f"f{f}.csv"] = texts
    return files


@pytest.fixture(scope="module")
def trips(spark):
    return parse_trips(lines_df(spark, random_files(1))).cache()


def brute_index(trips):
    """The index computed row by row in Python, as a check."""
    out: dict = {}
    for r in trips.collect():
        days = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
        secs = (r.dropoff_ts - r.pickup_ts).total_seconds()
        minutes = int(secs / 60)
        key = (days[r.pickup_ts.weekday()], r.pickup_ts.hour, r.pickup_id, r.dropoff_id)
        n, sm, sa = out.get(key, (0, 0, 0))
        out[key] = (n + 1, sm + minutes, sa + r.total_amount)
    return {k: (n, sm / n, float(sa) / n) for k, (n, sm, sa) in out.items()}


def test_index_equals_brute_force(spark, trips):
    want = brute_index(trips)
    got = {tuple(r[c] for c in KEY): r for r in build_index_with_counts(trips).collect()}
    assert got.keys() == want.keys()
    for k, (n, d, a) in want.items():
        assert got[k].trips == n
        assert got[k].average_duration == pytest.approx(d, rel=1e-12, abs=1e-12)
        assert got[k].average_amount == pytest.approx(a, rel=1e-12, abs=1e-12)


def test_index_does_not_depend_on_partitioning(spark, trips):
    a = rows_of(build_index(trips), *INDEX_COLUMNS)
    b = rows_of(build_index(trips.repartition(7, "pickup_id")), *INDEX_COLUMNS)
    c = rows_of(build_index(trips.coalesce(1)), *INDEX_COLUMNS)
    assert a == b == c


def test_counted_indexes_merge_like_one_build(spark, trips):
    a, b = trips.randomSplit([0.5, 0.5], seed=3)
    merged = merge_counted(build_index_with_counts(a), build_index_with_counts(b))
    whole = build_index_with_counts(trips)
    cols = KEY + ["trips", "sum_minutes", "sum_amount"]
    assert rows_of(merged, *cols) == rows_of(whole, *cols)


def test_typed_feed_rows_with_nulls_are_left_out(spark):
    feed = spark.createDataFrame(
        [
            ("2025-03-03 00:00:00", "2025-03-03 00:10:00", 1, 2, "5.00"),
            ("2025-03-03 00:00:00", None, 1, 2, "7.00"),
            ("2025-03-03 00:00:00", "2025-03-03 00:20:00", None, 2, "7.00"),
            ("2025-03-03 00:00:00", "2025-03-03 00:30:00", 1, 2, None),
        ],
        "p string, d string, pickup_id int, dropoff_id int, a string",
    ).select(
        F.col("p").cast("timestamp_ntz").alias("pickup_ts"),
        F.col("d").cast("timestamp_ntz").alias("dropoff_ts"),
        "pickup_id",
        "dropoff_id",
        F.col("a").cast("decimal(12,2)").alias("total_amount"),
    )
    rows = build_index(feed).collect()
    assert [(r.weekday, r.hour, r.pickup_id, r.dropoff_id, r.average_duration, r.average_amount) for r in rows] == [
        ("monday", 0, 1, 2, 10.0, 5.0)
    ]


def test_samples_laws(spark, trips):
    samples = {tuple(r[c] for c in KEY): r.samples for r in trip_samples(trips).collect()}
    index = {tuple(r[c] for c in KEY): r for r in build_index_with_counts(trips).collect()}
    assert samples.keys() == index.keys()
    for k, s in samples.items():
        pairs = [(x.minutes, x.amount) for x in s]
        assert pairs == sorted(pairs)
        assert len(pairs) == index[k].trips
        assert sum(p[0] for p in pairs) / len(pairs) == pytest.approx(index[k].average_duration)
        assert float(sum(p[1] for p in pairs)) / len(pairs) == pytest.approx(index[k].average_amount)


def test_coarse_index_pools_hours(spark, trips):
    counted = build_index_with_counts(trips)
    by_route = counted.groupBy("weekday", "pickup_id", "dropoff_id").agg(
        F.sum("trips").alias("trips"), (F.sum("sum_minutes") / F.sum("trips")).alias("average_duration")
    )
    coarse = coarse_index(trips)
    cols = ["weekday", "pickup_id", "dropoff_id", "trips"]
    assert rows_of(coarse, *cols) == rows_of(by_route, *cols)


def test_preview_is_first_ten_in_key_order(spark, trips):
    index = build_index(trips)
    got = [tuple(r[c] for c in KEY) for r in preview(index, 10).collect()]
    want = sorted(tuple(r[c] for c in KEY) for r in index.collect())[:10]
    assert got == want


def test_elapsed_minutes_in_the_nights_clocks_change(spark):
    from cabindex.functions.trip_columns import in_utc, trip_minutes

    # Forward in the night to March 9, back in the night to November 2.
    times = [
        ("2025-03-09 01:50:00", "2025-03-09 03:10:00", 20),
        ("2025-03-09 02:50:00", "2025-03-09 03:10:00", -40),
        ("2025-11-02 00:30:00", "2025-11-02 02:30:00", 180),
        ("2025-03-10 01:50:00", "2025-03-10 03:10:59", 80),
    ]
    df = spark.createDataFrame(times, "a string, b string, minutes int")
    a, b = (in_utc(F.col(c).cast("timestamp_ntz"), "America/New_York") for c in ("a", "b"))
    assert [r.m for r in df.select(trip_minutes(a, b).alias("m")).collect()] == [20, -40, 180, 80]


def test_sql_build_leaves_out_incomplete_trips(spark, scratch):
    from cabindex.plans.index_jobs import route_index_build, route_index_build_sql

    # Zones and amounts of digits only that are too large for their types.
    times = ("2025-03-03 00:00:00", "2025-03-03 00:10:00")
    texts = [HEADER, trip_line(*times, "41", "24", "10.00"), trip_line(*times, "99999999999", "24", "5.00")]
    texts.append(trip_line(*times, "41", "24", "9" * 20 + ".00"))
    lines_df(spark, {"a.csv": texts}).write.parquet(f"{scratch}/trip_file_lines.parquet")
    want = route_index_build(spark, scratch)
    got = route_index_build_sql(spark, scratch).select(*want.columns)
    assert got.collect() == want.collect() and got.count() == 1
