"""Trip analytics, sketches and the zone graph against brute-force answers on invented trips."""

from __future__ import annotations

import collections
import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabindex.operators.route_sketches import (
    distinct_routes,
    example_trips,
    heavy_hitter_routes,
    route_duration_quantiles,
    weekday_only_routes,
)
from cabindex.operators.trip_quality import anomaly_counts, header_check, repeated_lines
from cabindex.operators.zone_graph import fastest_ways, flow_rank, hops_from, route_edges
from cabindex.sources.trip_feed import latest_versions, null_counts, redelivery_report
from cabindex.sources.tables import TAXI_TRIP_SCHEMA
from cabindex.sources.trip_lines import classify_lines, parse_trips

from trip_rows import HEADER, lines_df, trip_line

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def invented_trips(seed: int, n: int = 3000):
    """Trip lines with a hot pickup zone holding a third of the trips and a few very long trips."""
    rnd = random.Random(seed)
    texts = [HEADER]
    for _ in range(n):
        day, h, m = rnd.randint(1, 28), rnd.choice([8, 8, 9, 17, rnd.randint(0, 23)]), rnd.randint(0, 50)
        minutes = rnd.choice([rnd.randint(1, 40), rnd.randint(1, 40), rnd.randint(-3, 600)])
        pu = 132 if rnd.random() < 0.33 else rnd.randint(1, 30)
        do = rnd.choice([rnd.randint(1, 30), 999, 0]) if rnd.random() < 0.05 else rnd.randint(1, 30)
        p = f"2025-03-{day:02d} {h:02d}:{m:02d}:00"
        total = (day * 24 + h) * 60 + m + minutes
        d = f"2025-03-{total // 1440:02d} {total % 1440 // 60:02d}:{total % 60:02d}:00" if total // 1440 <= 31 else "2025-04-01 00:00:00"
        texts.append(trip_line(p, d, str(pu), str(do), f"{rnd.randint(-100, 8000) / 100:.2f}"))
    return texts


@pytest.fixture(scope="module")
def trips(spark):
    return parse_trips(lines_df(spark, {"t.csv": invented_trips(5)})).cache()


@pytest.fixture(scope="module")
def pdf(trips):
    df = trips.toPandas()
    df["minutes"] = [int((d - p).total_seconds() / 60) for p, d in zip(df.pickup_ts, df.dropoff_ts)]
    df["weekday"] = [DAYS[p.weekday()] for p in df.pickup_ts]
    df["hour"] = [p.hour for p in df.pickup_ts]
    df["amount"] = df.total_amount.astype(float)
    return df


def test_quantile_sketch_rank_error(spark, trips, pdf):
    got = {(r.pickup_id, r.dropoff_id): r for r in route_duration_quantiles(trips).collect()}
    for (a, b), g in pdf.groupby(["pickup_id", "dropoff_id"]):
        m = np.sort(g.minutes.to_numpy())
        n = len(m)
        row = got[(a, b)]
        assert row.trips == n and row.p50_minutes <= row.p90_minutes
        for value, q in ((row.p50_minutes, 0.5), (row.p90_minutes, 0.9)):
            ranks = np.nonzero(m == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(1, 0.01 * n)


def test_distinct_routes_within_five_percent(spark, trips, pdf):
    got = {r.weekday: r.distinct_routes for r in distinct_routes(trips).collect()}
    for day, g in pdf.groupby("weekday"):
        exact = len(set(zip(g.pickup_id, g.dropoff_id)))
        assert abs(got[day] - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, trips, pdf):
    n = len(pdf)
    exact = pdf.groupby(["pickup_id", "dropoff_id"]).size()
    for parts in (1, 4):
        got = {(r.pickup_id, r.dropoff_id): r.estimated_trips for r in heavy_hitter_routes(trips.repartition(parts)).collect()}
        for key, c in exact.items():
            if c >= 0.002 * n:
                assert key in got
            if c < 0.001 * n:
                assert key not in got
        for key, est in got.items():
            assert abs(exact[key] - est) <= 0.0005 * n


def test_heavy_hitters_tiny_capacity_still_bounded(spark, trips, pdf):
    # A coarse summary (error share 5%) must still stay within its bound.
    n = len(pdf)
    exact = pdf.groupby(["pickup_id", "dropoff_id"]).size()
    got = {(r.pickup_id, r.dropoff_id): r.estimated_trips for r in heavy_hitter_routes(trips.repartition(3), report_share=0.0, error_share=0.05).collect()}
    for key, est in got.items():
        assert abs(exact[key] - est) <= 0.05 * n


def test_flow_rank_matches_linear_solve(spark):
    edges = spark.createDataFrame(
        [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (4, 1, 1.0), (1, 5, 1.0)], "src int, dst int, weight double"
    )
    got = {r.zone_id: r.rank for r in flow_rank(edges).collect()}
    nodes = [1, 2, 3, 4, 5]
    idx = {z: i for i, z in enumerate(nodes)}
    w = np.zeros((5, 5))
    for s, d, x in edges.collect():
        w[idx[s], idx[d]] += x
    out = w.sum(1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1 / 5)
    r = np.linalg.solve(np.eye(5) - 0.85 * p.T, np.full(5, 0.15 / 5))
    r /= r.sum()
    assert sum(got.values()) == pytest.approx(1.0)
    for z in nodes:
        assert got[z] == pytest.approx(r[idx[z]], rel=1e-9)


def test_hops_breadth_first(spark):
    edges = spark.createDataFrame(
        [(132, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (132, 3, 1.0), (3, 132, 1.0), (7, 8, 1.0), (4, 132, 1.0)],
        "src int, dst int, weight double",
    )
    got = {r.zone_id: r.hops for r in hops_from(edges, 132).collect()}
    assert got == {132: 0, 1: 1, 3: 1, 2: 2}
    assert hops_from(edges, 500).count() == 0


def test_route_edges_count_trips(spark, trips, pdf):
    got = {(r.src, r.dst): r.weight for r in route_edges(trips).collect()}
    assert got == {k: float(v) for k, v in pdf.groupby(["pickup_id", "dropoff_id"]).size().items()}


def test_file_audits(spark):
    files = {
        "a.csv": [HEADER + "\r", trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "1", "2", "5.00") + "\r", HEADER, "", trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "1", "2", "5.00") + "\r", "x,y"],
        "b.csv": ["only,three,fields", trip_line("2025-02-27 00:00:00", "2025-02-27 00:00:00", "300", "2", "0.00")],
    }
    classified = classify_lines(lines_df(spark, files))
    heads = {r.source_file: r for r in header_check(classified).collect()}
    assert (heads["a.csv"].header_fields, heads["a.csv"].header_ok, heads["a.csv"].repeated_headers, heads["a.csv"].crlf) == (17, True, 1, True)
    assert (heads["b.csv"].header_fields, heads["b.csv"].header_ok, heads["b.csv"].crlf) == (3, False, False)
    reps = [(r.source_file, r.copies, r.first_line_no) for r in repeated_lines(classified).collect()]
    assert reps == [("a.csv", 2, 2)]
    flags = {r.flag: r.trips for r in anomaly_counts(parse_trips(lines_df(spark, files)), year=2025, month=3).collect()}
    assert flags == {"negative_duration": 0, "zero_duration": 1, "negative_amount": 0, "zero_amount": 1, "zone_out_of_range": 1, "outside_month": 1}


def test_feed_dedup_redelivery_and_nulls(spark):
    import datetime as dt
    from decimal import Decimal

    def rec(trip, received, total, dropoff="2025-03-03 00:10:00"):
        return (trip, 1, dt.datetime(2025, 3, 3), dt.datetime.fromisoformat(dropoff), None, 1.0, 1, "N", 1, 2, 1,
                Decimal("5.00"), Decimal("0"), Decimal("0.5"), Decimal("0"), Decimal("0"), Decimal("0.3"), total, received)

    t0, t1, t2 = dt.datetime(2025, 3, 3, 1), dt.datetime(2025, 3, 4, 1), dt.datetime(2025, 3, 9, 1)
    rows = [
        rec(1, t0, Decimal("5.80")), rec(1, t0, Decimal("5.80")), rec(1, t2, Decimal("7.80"), "2025-03-03 00:12:00"), rec(1, t1, None),
        rec(2, t0, Decimal("9.00")),
        rec(3, t1, Decimal("1.00")), rec(3, t1, Decimal("1.00")),
    ]
    feed = spark.createDataFrame(rows, TAXI_TRIP_SCHEMA)
    latest = {r.trip_id: r for r in latest_versions(feed).collect()}
    assert latest[1].total_amount == Decimal("7.80") and latest[1].received_at == t2
    assert len(latest) == 3
    again = latest_versions(latest_versions(feed)).collect()
    assert sorted(again) == sorted(latest.values())
    report = {r.trip_id: r for r in redelivery_report(feed).collect()}
    assert set(report) == {1, 3}
    assert (report[1].deliveries, report[1].versions, report[1].first_total, report[1].last_total) == (4, 3, Decimal("5.80"), Decimal("7.80"))
    assert (report[3].deliveries, report[3].versions) == (2, 1)
    nulls = {r.column_name: (r.nulls, r.total_rows) for r in null_counts(feed).collect()}
    assert nulls["passenger_count"] == (7, 7) and nulls["total_amount"] == (1, 7) and nulls["trip_id"] == (0, 7)
    assert list(nulls) == [f.name for f in TAXI_TRIP_SCHEMA.fields] or set(nulls) == {f.name for f in TAXI_TRIP_SCHEMA.fields}


def test_sum_of_hot_zone_trips(spark, trips, pdf):
    hot = trips.where(F.col("pickup_id") == 132).count()
    assert hot == int((pdf.pickup_id == 132).sum()) and hot > len(pdf) / 4


def test_fastest_ways_equal_shortest_paths(spark):
    chosen, start = random.Random(8), dt.datetime(2025, 3, 3)
    minutes = {}
    for _ in range(60):
        a, b = chosen.sample(range(12), 2)
        minutes.setdefault((a, b), []).extend([chosen.randrange(1, 90)] * chosen.choice([1, 2, 3]))
    rows = [(start, start + dt.timedelta(minutes=m), a, b, 1) for (a, b), own in minutes.items() for m in own]
    rows += [(start, start - dt.timedelta(minutes=5), 0, 1, 1)] * 3 + [(start, start, 4, 4, 1)] * 3
    trips = spark.createDataFrame(rows, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_id int, dropoff_id int, total_amount int")
    direct = {route: round(60 * sum(own) / len(own)) for route, own in minutes.items() if len(own) > 1}
    best = dict(direct)
    for via in range(12):
        for a in range(12):
            for b in range(12):
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), 10**9), best[a, via] + best[via, b] + 300)
    found = fastest_ways(trips).collect()
    assert {(r.pickup_id, r.dropoff_id): round(60 * r.minutes) for r in found} == best
    assert all(((r.pickup_id, r.dropoff_id) in direct) == (r.direct_minutes is not None) for r in found)
    assert any(r.legs > 2 for r in found) and fastest_ways(trips.where("false")).count() == 0


def test_weekday_only_routes(spark, trips, pdf):
    days = pdf.assign(weekend=pdf.pickup_ts.dt.weekday > 4, hour=pdf.pickup_ts.dt.hour)
    for r in weekday_only_routes(trips).collect():
        own = days[days.hour == r.hour]
        week, end = ({*zip(own[own.weekend == w].pickup_id, own[own.weekend == w].dropoff_id)} for w in (False, True))
        assert abs(r.weekday_only - len(week - end)) <= 0.03 * len(week | end)
        assert abs(r.weekday_routes - len(week)) <= 0.03 * len(week | end)


def test_example_trips_are_spread_evenly(spark):
    trips = spark.range(40_000).select(F.col("id").alias("trip_id"), (F.col("id") % 400).alias("pickup_id"), F.lit(1).alias("dropoff_id"))
    found = example_trips(trips.repartition(7)).toPandas()
    assert len(found) == 2000 and found.groupby("pickup_id").size().eq(5).all()
    # Each tenth of the ids has about a tenth of the examples.
    assert all(130 < n < 270 for n in np.bincount(found.trip_id // 4000))
    assert set(example_trips(trips).toPandas().trip_id) == set(found.trip_id)
