"""Fewest cabs, shared rides, zone groups and demand shifts against plain computations on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np

from cabindex.operators.demand_shifts import demand_shifts
from cabindex.operators.fleet import fewest_cabs, shared_rides
from cabindex.operators.zone_groups import grouped, zone_exchange_groups

SCHEMA = "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pickup_id int, dropoff_id int"
START = dt.datetime(2025, 3, 8, 22)


def made_up_trips(seed: int, n: int, minutes: int) -> list[tuple]:
    chosen = random.Random(seed)
    rows = []
    for _ in range(n):
        at = START + dt.timedelta(minutes=chosen.randrange(minutes))
        end = at + dt.timedelta(minutes=chosen.randrange(-2, 90))
        rows.append((at, None if chosen.random() < 0.05 else end, chosen.choice([1, 2, 3, None]), chosen.choice([1, 2, 3])))
    return rows


def test_fewest_cabs_equals_driving_them(spark):
    rows = made_up_trips(1, 400, 3000)
    driven = sorted(r for r in rows if None not in r and r[1] > r[0])
    # Cabs are sent out one by one: a trip takes a cab that waits in its zone, else a new one.
    waiting: dict[int, list] = {1: [], 2: [], 3: []}
    started = dict.fromkeys(waiting, 0)
    for at, end, zone, to in driven:
        free = [t for t in waiting[zone] if t <= at]
        if free:
            waiting[zone].remove(free[0])
        else:
            started[zone] += 1
        waiting[to].append(end)
    got = {r.zone_id: (r.cabs_at_start, r.cabs_at_end) for r in fewest_cabs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {z: (started[z], len(waiting[z])) for z in waiting}
    assert fewest_cabs(spark.createDataFrame([], SCHEMA)).count() == 0


def most_pairs(times: list) -> int:
    """By comparing all ways to pair up a few times."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    with_first = [1 + most_pairs(rest[:i] + rest[i + 1 :]) for i, t in enumerate(rest) if t - first <= dt.timedelta(minutes=5)]
    return max([most_pairs(rest), *with_first])


def test_shared_rides_equals_best_pairing(spark):
    rows = made_up_trips(2, 60, 240)  # passes midnight
    routes: dict = {}
    for at, _, a, b in sorted(rows, key=lambda r: r[0]):
        if a is not None:
            routes.setdefault((a, b), []).append(at)
    want = {route: (len(times), most_pairs(times)) for route, times in routes.items()}
    got = {(r.pickup_id, r.dropoff_id): (r.trips, r.shared_pairs) for r in shared_rides(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want and any(pairs > 1 for _, pairs in want.values())


def test_run_over_several_days_is_one(spark):
    times = [START + dt.timedelta(minutes=5 * i) for i in range(801)]
    trips = spark.createDataFrame([(t, None, 1, 2) for t in times + [times[-1] + dt.timedelta(minutes=6)]], SCHEMA)
    assert [tuple(r) for r in shared_rides(trips).collect()] == [(1, 2, 802, 400)]


def score(flows: np.ndarray, group: tuple) -> float:
    total, same = flows.sum(), np.equal.outer(group, group)
    ends = flows.sum(axis=1)
    return flows[same].sum() / total - sum(ends[np.array(group) == g].sum() ** 2 for g in set(group)) / total**2


def test_groups_are_no_worse_than_merging_pairs():
    random = np.random.default_rng(4)
    for n in (2, 5, 9, 14):
        flows = np.triu(random.poisson(2.0, (n, n)), 1)
        flows[0, 1] += 1
        flows = flows + flows.T
        found = tuple(grouped(flows).tolist())
        assert all(found[g] == g and g <= z for z, g in enumerate(found))
        for zone, to in itertools.product(range(n), range(n + 1)):
            assert score(flows, (*found[:zone], to, *found[zone + 1 :])) <= score(flows, found) + 1e-9
        merged = tuple(range(n))
        while True:
            pairs = [(tuple(a if g == b else g for g in merged)) for a, b in itertools.combinations(sorted(set(merged)), 2)]
            best = max(pairs, key=lambda g: round(score(flows, g), 12), default=merged)
            if score(flows, best) <= score(flows, merged) + 1e-12:
                break
            merged = best
        assert score(flows, found) >= score(flows, merged) - 1e-9
    assert np.array_equal(grouped(flows * 10**12), grouped(flows))  # beyond 64-bit products


def test_zone_groups(spark):
    trips = [(5, 9)] * 8 + [(9, 5)] + [(7, 300)] * 6 + [(9, 7), (11, 11), (None, 5)]
    found = zone_exchange_groups(spark.createDataFrame(trips, "pickup_id int, dropoff_id int"))
    assert sorted(map(tuple, found.collect())) == [(5, 5), (7, 7), (9, 5), (300, 7)]
    assert zone_exchange_groups(spark.createDataFrame([], "pickup_id int, dropoff_id int")).count() == 0


def test_demand_shifts(spark):
    # Made-up demand with busy weekends: zone 1 closes on day 20, zone 2 doubles on day 30, zones 3 to 40 stay.
    random, rows = np.random.default_rng(5), []
    for day in range(60):
        for zone in range(1, 41):
            mean = (30 if day % 7 < 5 else 60) * (0 if zone == 1 and day >= 20 else 2 if zone == 2 and day >= 30 else 1)
            rows += [(START + dt.timedelta(days=day), None, zone, 1)] * int(random.poisson(mean))
    rows += [(START + dt.timedelta(days=900), None, 3, 1), (START, None, None, 1)]
    trips = spark.createDataFrame(rows, SCHEMA)
    found = sorted(demand_shifts(trips).collect())
    assert [(r.pickup_id, (r.shift_on - START.date()).days) for r in found] == [(1, 20), (2, 30)]
    assert found[0].trips_per_day_after == 0 and 1.7 < found[1].trips_per_day_after / found[1].trips_per_day_before < 2.3
    assert demand_shifts(trips.where("false")).count() == 0
