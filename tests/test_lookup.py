"""Request validation and lookups: single keys, bound SQL parameters, batches with and without misses."""

from __future__ import annotations

import pytest

from cabindex.operators.lookup import filter_index, lookup, lookup_many, lookup_many_sql, lookup_sql
from cabindex.operators.route_index import INDEX_SCHEMA
from cabindex.sources.requests import request_weekday_names, valid_request_keys, validate_requests
from cabindex.sources.tables import ROUTE_REQUEST_SCHEMA

from trip_rows import rows_of

INDEX_ROWS = [
    ("monday", 0, 41, 24, 3.5, 6.3),
    ("monday", 2, 246, 239, 10.0, 15.3),
    ("monday", 0, 24, 41, 0.0, 0.0),
    ("sunday", 23, 1, 265, 30.0, 52.0),
    ("tuesday", 0, 41, 24, 7.0, 9.0),
]

# Requests as users might type them, made up for the test, with the expected parse and reason.
REQUESTS = [
    (1, "1", "0", "41", "24", (1, 0, 41, 24, None)),
    (2, " 1 ", "02", "246", "0239", (1, 2, 246, 239, None)),
    (3, "+7", "23", "1", "265", (7, 23, 1, 265, None)),
    (4, "0", "0", "41", "24", (0, 0, 41, 24, "bad_weekday")),
    (5, "8", "0", "41", "24", (8, 0, 41, 24, "bad_weekday")),
    (6, "mon", "0", "41", "24", (None, 0, 41, 24, "bad_weekday")),
    (7, None, "0", "41", "24", (None, 0, 41, 24, "bad_weekday")),
    (8, "1", "24", "41", "24", (1, 24, 41, 24, "bad_hour")),
    (9, "1", "1.0", "41", "24", (1, None, 41, 24, "bad_hour")),
    (10, "1", "", "41", "24", (1, None, 41, 24, "bad_hour")),
    (11, "1", "0", "0", "24", (1, 0, 0, 24, "bad_pickup")),
    (12, "1", "0", "266", "24", (1, 0, 266, 24, "bad_pickup")),
    (13, "1", "0", "airport", "24", (1, 0, None, 24, "bad_pickup")),
    (14, "1", "0", "41", "-5", (1, 0, 41, -5, "bad_dropoff")),
    (15, "1", "0", "41", "99999999999", (1, 0, 41, None, "bad_dropoff")),
    (16, "1", "0", "41", "   ", (1, 0, 41, None, "bad_dropoff")),
    (17, "2", "0", "41", "24", (2, 0, 41, 24, None)),
    (18, "1", "0", "41", "24", (1, 0, 41, 24, None)),
    (19, "3", "5", "100", "100", (3, 5, 100, 100, None)),
    (20, "\t1\n", "-0", "041", "24", (1, 0, 41, 24, None)),
    (21, "1" * 3000, "0", "41", "24", (None, 0, 41, 24, "bad_weekday")),
]


@pytest.fixture(scope="module")
def index(spark):
    return spark.createDataFrame(INDEX_ROWS, INDEX_SCHEMA)


@pytest.fixture(scope="module")
def requests(spark):
    import datetime as dt

    return spark.createDataFrame(
        [(i, dt.datetime(2025, 4, 1), w, h, p, d) for i, w, h, p, d, _ in REQUESTS], ROUTE_REQUEST_SCHEMA
    )


def test_validation_parses_and_gives_first_reason(spark, requests):
    got = {r.request_id: (r.weekday_no, r.hour, r.pickup_id, r.dropoff_id, r.reject_reason) for r in validate_requests(requests).collect()}
    assert got == {i: want for i, *_, want in REQUESTS}


def test_weekday_names(spark, requests):
    got = {r.request_id: r.weekday for r in request_weekday_names(requests).collect()}
    assert got[1] == "monday" and got[3] == "sunday" and got[17] == "tuesday"
    assert got[4] is None and got[5] is None and got[6] is None


def test_point_lookup_hit_miss_and_errors(spark, index):
    hit = lookup(index, weekday=1, hour=0, pickup_id=41, dropoff_id=24).collect()
    assert [(r.weekday, r.average_duration) for r in hit] == [("monday", 3.5)]
    assert lookup(index, weekday=1, hour=1, pickup_id=41, dropoff_id=24).count() == 0
    for bad in (dict(weekday=0), dict(weekday=8), dict(hour=24), dict(pickup_id=0), dict(dropoff_id=266)):
        args = dict(weekday=1, hour=0, pickup_id=41, dropoff_id=24) | bad
        with pytest.raises(ValueError):
            lookup(index, **args)


def test_filters(spark, index):
    assert rows_of(filter_index(index, pickup_id=41, dropoff_id=24), "weekday") == [("monday",), ("tuesday",)]
    assert len(filter_index(index, weekday=1).collect()) == 3
    assert len(filter_index(index, hour=0).collect()) == 3


def test_sql_lookup_binds_values(spark, index):
    index.createOrReplaceTempView("test_index")
    row = lookup_sql(spark, "test_index", weekday=1, hour=2, pickup_id=246, dropoff_id=239).collect()
    assert [(r.weekday, r.hour, r.average_amount) for r in row] == [("monday", 2, 15.3)]
    # A view name carrying SQL text is an identifier, never a statement.
    with pytest.raises(Exception):
        lookup_sql(spark, "test_index; DROP VIEW test_index", weekday=1, hour=2, pickup_id=246, dropoff_id=239).collect()
    assert spark.catalog.tableExists("test_index")


def test_batch_lookup_hits_and_misses(spark, index, requests):
    keys = valid_request_keys(requests)
    hits = {r.request_id: (r.weekday, r.average_duration) for r in lookup_many(index, keys).collect()}
    assert hits == {1: ("monday", 3.5), 2: ("monday", 10.0), 3: ("sunday", 30.0), 17: ("tuesday", 7.0), 18: ("monday", 3.5), 20: ("monday", 3.5)}
    all_valid = {r.request_id: r for r in lookup_many(index, keys, keep_misses=True).collect()}
    assert set(all_valid) == {1, 2, 3, 17, 18, 19, 20}
    assert all_valid[19].found is False and all_valid[19].average_duration is None
    assert all(all_valid[i].found for i in hits)


def test_batch_lookup_sql_equals_dataframe(spark, index, requests):
    valid_request_keys(requests).createOrReplaceTempView("test_requests")
    index.createOrReplaceTempView("test_index")
    cols = ["request_id", "weekday", "hour", "pickup_id", "dropoff_id", "average_duration", "average_amount"]
    assert rows_of(lookup_many_sql(spark, "test_requests", "test_index"), *cols) == rows_of(
        lookup_many(index, valid_request_keys(requests)), *cols
    )
