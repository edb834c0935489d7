"""Past states of the feed, repeated records, answers from earlier days, daily summaries and silence alarms."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cabindex.operators.index_accuracy import index_accuracy_by_day
from cabindex.operators.medians import weighted_medians
from cabindex.operators.trip_originals import SAME, TIMES, in_reach, trip_originals
from cabindex.sources import zone_day_summaries
from cabindex.sources.tables import TAXI_TRIP_SCHEMA
from cabindex.sources.trip_versions import read_trip_versions, totals_as_known, trips_as_known, write_trip_versions
from cabindex.streaming.zone_silence import WATCHED, next_alarms

START = dt.datetime(2025, 3, 1)


def feed_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in TAXI_TRIP_SCHEMA.names) for r in rows], TAXI_TRIP_SCHEMA)


def made_up_feed(seed: int, n: int) -> list[dict]:
    chosen, rows = random.Random(seed), []
    for _ in range(n):
        at = START + dt.timedelta(seconds=chosen.randrange(600), days=chosen.randrange(3))
        rows.append(
            {
                "trip_id": chosen.randrange(n // 2),
                "received_at": START + dt.timedelta(days=5, hours=chosen.randrange(100), minutes=len(rows)),
                "pickup_ts": at,
                "dropoff_ts": None if chosen.random() < 0.1 else at + dt.timedelta(seconds=600 + chosen.randrange(90)),
                "pickup_id": chosen.choice([1, 1, 1, None]),
                "dropoff_id": 2,
                "total_amount": chosen.choice([Decimal("5.00"), Decimal("6.50"), None]),
            }
        )
    return rows + rows[:5]


def current(rows: list[dict]) -> dict[int, dict]:
    return {r["trip_id"]: r for r in sorted(rows, key=lambda r: r["received_at"])}


def test_versions_give_every_past_state(spark, scratch):
    rows = made_up_feed(1, 80)
    write_trip_versions(feed_of(spark, rows), f"{scratch}/versions")
    versions = read_trip_versions(spark, f"{scratch}/versions")
    first = min(r["received_at"] for r in rows)
    for moment in (first, first + dt.timedelta(hours=40), rows[3]["received_at"], first + dt.timedelta(days=90)):
        known = current([r for r in rows if r["received_at"] < moment])
        got = {r.trip_id: (r.received_at, r.total_amount) for r in trips_as_known(versions, moment).collect()}
        assert got == {i: (r["received_at"], r["total_amount"]) for i, r in known.items()}
    want = {}
    for day in {r["received_at"].date() for r in rows}:
        for r in current([r for r in rows if r["received_at"].date() <= day]).values():
            trips, total = want.get((day, r["pickup_ts"].date()), (0, 0))
            want[day, r["pickup_ts"].date()] = trips + 1, total + (r["total_amount"] or 0)
    assert {(r.known_on, r.pickup_date): (r.trips, r.total_amount) for r in totals_as_known(versions).collect()} == want


def test_originals_equal_comparison_of_all_pairs(spark):
    rows = made_up_feed(2, 300)
    trips, first = current(rows), {}
    for r in rows:
        first[r["trip_id"]] = min(first.get(r["trip_id"], (r["received_at"], r["trip_id"])), (r["received_at"], r["trip_id"]))
    near, same = dt.timedelta(seconds=60), ("pickup_id", "dropoff_id", "total_amount")

    def match(a: dict, b: dict) -> bool:
        if None in (a["pickup_id"], a["total_amount"], a["dropoff_ts"], b["dropoff_ts"]) or any(a[c] != b[c] for c in same):
            return False
        return abs(a["pickup_ts"] - b["pickup_ts"]) <= near and abs(a["dropoff_ts"] - b["dropoff_ts"]) <= near

    want = {i: min([first[i], *(first[j] for j in trips if match(trips[i], trips[j]))])[1] for i in trips}
    got = {r.trip_id: r.original_id for r in trip_originals(feed_of(spark, rows)).collect()}
    assert got == want and any(i != o for i, o in want.items())


def test_trips_are_compared_in_few_copies(spark):
    times = [START + dt.timedelta(seconds=i) for i in range(3600)]
    trips = feed_of(spark, [{"pickup_ts": t, "dropoff_ts": t + dt.timedelta(seconds=i * 7)} for i, t in enumerate(times)])
    copies = in_reach(trips.select(*SAME, *TIMES)).groupBy(*TIMES).count().agg(F.count("*"), F.sum("count"), F.max("count")).first()
    assert copies[0] == 3600 and copies[1] < 2.5 * 3600 and copies[2] <= 4


def test_weighted_medians(spark):
    chosen, groups = random.Random(3), defaultdict(list)
    rows = [(g, chosen.choice([0.5, 0.25, 1.5, 7.0, chosen.random() * 9]), chosen.randrange(1, 4)) for g in range(30) for _ in range(g + 1)]
    for g, value, weight in rows:
        groups[g] += [value] * weight
    got = weighted_medians(spark.createDataFrame(rows, "g int, v double, w int"), "g", "v", "w").collect()
    assert {r.g: r["median"] for r in got} == {g: statistics.median(v) for g, v in groups.items()}


def test_accuracy_uses_earlier_days_only(spark):
    chosen = random.Random(4)
    trips = []
    for _ in range(300):
        at = START + dt.timedelta(days=7 * chosen.randrange(4) + chosen.randrange(2), minutes=chosen.randrange(90))
        trips.append((at, at + dt.timedelta(minutes=chosen.randrange(40)), chosen.randrange(2), 5, Decimal(chosen.randrange(900)) / 100))
    schema = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_id int, dropoff_id int, total_amount decimal(12,2)"
    want = {}
    for day in {t[0].date() for t in trips}:
        today, errors = [t for t in trips if t[0].date() == day], []
        for at, end, a, b, amount in today:
            known = [t for t in trips if t[0].date() < day and (t[0].weekday(), t[0].hour, t[2], t[3]) == (at.weekday(), at.hour, a, b)]
            if known:
                minutes = sum((t[1] - t[0]).seconds // 60 for t in known) / len(known)
                amounts = float(sum(t[4] for t in known)) / len(known)
                errors.append((abs((end - at).seconds // 60 - minutes), abs(float(amount) - amounts)))
        medians = [statistics.median(e) for e in zip(*errors, strict=True)] if errors else [None, None]
        want[day] = (len(today), len(errors), *medians)
    got = {r.pickup_date: tuple(r)[1:] for r in index_accuracy_by_day(spark.createDataFrame(trips, schema)).collect()}
    assert got.keys() == want.keys()
    for day, row in want.items():
        assert got[day] == pytest.approx(row, abs=1e-9)


def test_summaries_answer_spans_of_days(spark, scratch):
    chosen = random.Random(5)
    rows = [(z, START + dt.timedelta(days=d), int(chosen.lognormvariate(2.5, 1))) for z in (1, 2) for d in (0, 1, 5, 9) for _ in range(3000 * z)]
    trips = spark.createDataFrame(rows, "pickup_id int, pickup_ts timestamp_ntz, minutes int").withColumn("late", F.rand(1) < 0.2)
    for delivery, chosen_rows in (("a", ~F.col("late")), ("b", F.col("late")), ("b", F.col("late"))):
        zone_day_summaries.save_day_summaries(trips.where(chosen_rows), scratch, delivery)
    summaries = zone_day_summaries.read_day_summaries(spark, scratch)
    trend = zone_day_summaries.slow_trip_trend(summaries).collect()
    assert len(trend) == 8
    span = zone_day_summaries.minutes_quantile(summaries, START.date(), START.date() + dt.timedelta(days=1), 0.5).collect()
    answers = [(r.pickup_id, (r.last_day - START.date()).days, 7, r.trips, r.p90_minutes, 0.9) for r in trend]
    answers += [(r.pickup_id, 1, 2, r.trips, r.minutes, 0.5) for r in span]
    for zone, last, days, n, minutes, share in answers:
        own = sorted(m for z, at, m in rows if z == zone and last - days < (at - START).days <= last)
        assert n == len(own) and minutes in own
        assert own.index(minutes) - 0.01 * n <= share * n <= n - own[::-1].index(minutes) + 0.01 * n


@pytest.mark.parametrize("cuts", [[], [20], [5, 6, 30, 31, 60]])
def test_silence_alarms_do_not_depend_on_batches(spark, scratch, cuts):
    chosen, six = random.Random(6), dt.timedelta(hours=6)
    times = sorted(START + dt.timedelta(minutes=30 * chosen.randrange(200)) for _ in range(80))
    records = [(chosen.choice([1, 2, 3, 4, None]), t) for t in times] + [(9, times[-1]), (None, times[-1] + six)]
    want = set()
    for zone in (1, 2, 3, 4, 9):
        own = [t for z, t in records if z == zone]
        want |= {(zone, a, a + six) for a, b in zip(own, [*own[1:], records[-1][1]], strict=True) if b - a > six}
    watched, got = spark.createDataFrame([], WATCHED), []
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(records)], strict=True)):
        batch = spark.createDataFrame(records[a:b], "pickup_id int, received_at timestamp")
        alarms, last = next_alarms(batch, watched)
        got += map(tuple, alarms.collect())
        last.write.parquet(f"{scratch}/{i}")
        watched = spark.read.parquet(f"{scratch}/{i}")
    assert len(got) == len(want) and set(got) == want
