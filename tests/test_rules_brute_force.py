"""Column rules checked against plain Python versions on thousands of generated texts."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from cabindex.functions.text_numbers import parse_strict_int
from cabindex.functions.trip_columns import parse_wall_timestamp, trip_minutes, weekday_name
from cabindex.operators.lookup import lookup, lookup_many, lookup_sql
from cabindex.operators.route_index import INDEX_SCHEMA

DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}")


def python_timestamp(text: str):
    """The wall-clock timestamp rule written out in Python."""
    if not SHAPE.fullmatch(text):
        return None
    date, clock = text.split(" ")
    y, mo, d = (int(x) for x in date.split("-"))
    h, mi, s = (int(x) for x in clock.split(":"))
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def timestamp_texts(n: int, seed: int):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.choice([2024, 2025, 1999, 2400])
        parts = [rnd.randint(0, 13), rnd.randint(0, 32), rnd.randint(0, 25), rnd.randint(0, 61), rnd.randint(0, 61)]
        pads = [rnd.random() < 0.7 for _ in parts]
        mo, d, h, mi, s = (f"{v:02d}" if p else str(v) for v, p in zip(parts, pads))
        text = f"{y}-{mo}-{d} {h}:{mi}:{s}"
        text = rnd.choice([text, text, text, text.replace(" ", "T"), text + ".5", " " + text, text[:10], text + "\n"])
        out.append(text)
    return out


def test_timestamp_rule_matches_python(spark):
    texts = timestamp_texts(3000, 1)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_wall_timestamp("t").alias("ts")).collect()}
    for t in texts:
        assert got[t] == python_timestamp(t), t


def test_weekday_and_minutes_match_python(spark):
    rnd = random.Random(2)
    pairs = []
    for _ in range(2000):
        a = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 200 * 86400))
        b = a + dt.timedelta(seconds=rnd.randint(-5000, 90000))
        pairs.append((a.strftime("%Y-%m-%d %H:%M:%S"), b.strftime("%Y-%m-%d %H:%M:%S")))
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", parse_wall_timestamp("a").alias("pa"), parse_wall_timestamp("b").alias("pb")
    )
    rows = df.select("a", "b", weekday_name("pa").alias("w"), trip_minutes("pa", "pb").alias("m")).collect()
    for r in rows:
        a, b = dt.datetime.fromisoformat(r.a), dt.datetime.fromisoformat(r.b)
        assert r.w == DAYS[a.weekday()]
        assert r.m == int((b - a).total_seconds() / 60)


def python_int(text):
    """The request integer rule written out in Python."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def test_request_integer_rule_matches_python(spark):
    rnd = random.Random(3)
    alphabet = "0123456789+-. \tabx"
    texts = [None, "", " ", "2147483647", "2147483648", "-2147483648", "-2147483649", "007", "+0", "1e3", "٣"]
    texts += ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_strict_int("t").alias("v")).collect()]
    assert got == [python_int(t) for t in texts]


@pytest.fixture(scope="module")
def index(spark):
    rnd = random.Random(4)
    rows = {}
    for _ in range(300):
        key = (rnd.choice(DAYS), rnd.randint(0, 23), rnd.randint(1, 20), rnd.randint(1, 20))
        rows[key] = (rnd.random() * 50, rnd.random() * 80)
    return spark.createDataFrame([k + v for k, v in rows.items()], INDEX_SCHEMA)


def test_point_sql_and_batch_lookups_agree(spark, index):
    index.createOrReplaceTempView("agreement_index")
    keys = [(d, h, p, q) for d in (1, 3, 7) for h in (0, 8) for p in (1, 5) for q in (2, 9)]
    requests = spark.createDataFrame(
        [(i, DAYS[d - 1], h, p, q) for i, (d, h, p, q) in enumerate(keys)],
        "request_id long, weekday string, hour int, pickup_id int, dropoff_id int",
    )
    batch = {r.request_id: r for r in lookup_many(index, requests, keep_misses=True).collect()}
    for i, (d, h, p, q) in enumerate(keys):
        point = lookup(index, weekday=d, hour=h, pickup_id=p, dropoff_id=q).collect()
        sql = lookup_sql(spark, "agreement_index", weekday=d, hour=h, pickup_id=p, dropoff_id=q).collect()
        assert point == sql
        if point:
            assert batch[i].found and batch[i].average_duration == point[0].average_duration
        else:
            assert batch[i].found is False


def test_index_column_text_round_trip(spark, index):
    from cabindex.sources.index_text import import_index_lines, nested_lines, pair_lines

    cols = [f.name for f in INDEX_SCHEMA.fields]
    want = sorted(tuple(r) for r in index.select(*cols).collect())
    for make in (nested_lines, pair_lines):
        lines = make(index).select(F.lit("x").alias("source_file"), F.lit(1).cast("long").alias("line_no"), F.col("line").alias("value"))
        assert sorted(tuple(r) for r in import_index_lines(lines).select(*cols).collect()) == want
