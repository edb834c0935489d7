"""Ingest of raw trip lines: reject reasons, typed trips, header handling, strict mode."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import parse_wall_timestamp
from cabindex.operators.route_index import build_index, trip_features
from cabindex.sources.trip_lines import accepted_trips, classify_lines, parse_trips

from trip_rows import HEADER, lines_df, rows_of, trip_line

# Invented trip lines covering every ingest rule; the expected reason is beside each.
GOLDEN_A = [
    (HEADER, "header"),
    (trip_line("2025-03-03 00:21:05", "2025-03-03 00:24:23", "41", "24", "5.80"), None),
    (trip_line("2025-03-10 00:59:59", "2025-03-10 01:04:58", "41", "24", "6.80"), None),
    (trip_line("2025-03-03 02:00:00", "2025-03-03 02:10:00", "246", "239", "15.30"), None),
    (trip_line("2025-03-03 02:00:00", "2025-03-03 02:10:00", "246", "239", "15.30"), None),
    (trip_line("2025-03-03 00:30:00", "2025-03-03 00:30:59", "24", "41", "0.00"), None),
    (trip_line("2025-03-09 23:50:00", "2025-03-10 00:20:30", "1", "265", "52.00"), None),
    (trip_line("2025-03-04 10:01:30", "2025-03-04 10:00:00", "7", "7", "-3.30"), None),
    (trip_line("2025-03-05 12:00:00", "2025-03-05 12:05:00", "0", "999", "9.00"), None),
    ("", "blank"),
    (HEADER, "header"),
    ("1,2025-03-03 00:21:05,2025-03-03 00:24:23", "field_count"),
    (trip_line("2025-03-06 08:00:00", "2025-03-06 08:07:00", "10", "20", "8.00") + ",2.50", "field_count"),
    (trip_line("not-a-date", "2025-03-06 08:07:00", "10", "20", "8.00"), "bad_timestamp"),
    (trip_line("2025-03-06 08:00:00", "2025-03-06 08:07:00", "10", "20", "abc"), "bad_amount"),
    (trip_line("2025-3-7 8:05:09", "2025-03-07 08:15:09", "0132", "41", "12.5") + "\r", None),
    (trip_line("2025-02-30 10:00:00", "2025-03-01 10:00:00", "10", "20", "8.00"), "bad_timestamp"),
    (trip_line("2025-03-07T08:15:00", "2025-03-07 08:20:00", "10", "20", "8.00"), "bad_timestamp"),
    (trip_line("2025-03-07 08:15:00", "2025-03-07 08:20:00", "41a", "20", "8.00"), "bad_zone"),
    (trip_line("2025-03-07 08:15:00", "2025-03-07 08:20:00", "41", "20", "$12.30"), "bad_amount"),
    (trip_line("2025-03-07 08:15:00", "2025-03-07 08:20:00", "41", "20", "12.345"), "bad_amount"),
    (trip_line("2025-03-01 24:00:00", "2025-03-02 00:20:00", "41", "20", "8.00"), "bad_timestamp"),
    (" ", "field_count"),
    (trip_line("2025-03-09 01:50:00", "2025-03-09 03:10:00", "5", "6", "20.00"), None),
    (trip_line("2025-03-07 08:15:00.000", "2025-03-07 08:20:00", "41", "20", "8.00"), "bad_timestamp"),
    (trip_line("2025-03-07 08:15:00", "2025-03-07 08:20:00", "", "20", "8.00"), "bad_zone"),
    (trip_line("2025-03-07 08:15:00", "2025-03-07 08:20:00", "41", "20", ""), "bad_amount"),
    ("\r", "blank"),
]
# A second file whose line 1 is a trip line: line 1 is its header all the same.
GOLDEN_B = [
    (trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "50", "60", "10.00"), "header"),
    (trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "50", "60", "10.00"), "header"),
    (trip_line("2025-03-03 00:00:00", "2025-03-03 00:12:00", "50", "60", "11.00"), None),
]

EXPECTED_INDEX = {
    ("monday", 0, 41, 24): (3.5, 6.3),
    ("monday", 2, 246, 239): (10.0, 15.3),
    ("monday", 0, 24, 41): (0.0, 0.0),
    ("sunday", 23, 1, 265): (30.0, 52.0),
    ("tuesday", 10, 7, 7): (-1.0, -3.3),
    ("wednesday", 12, 0, 999): (5.0, 9.0),
    ("friday", 8, 132, 41): (10.0, 12.5),
    ("sunday", 1, 5, 6): (80.0, 20.0),
    ("monday", 0, 50, 60): (12.0, 11.0),
}


@pytest.fixture()
def golden(spark):
    return lines_df(spark, {"a.csv": [t for t, _ in GOLDEN_A], "b.csv": [t for t, _ in GOLDEN_B]})


def _index_dict(df):
    return {
        (r.weekday, r.hour, r.pickup_id, r.dropoff_id): (r.average_duration, r.average_amount) for r in df.collect()
    }


def test_every_line_gets_its_first_reason(spark, golden):
    got = {(r.source_file, r.line_no): r.reason for r in classify_lines(golden).collect()}
    want = {("a.csv", i + 1): reason for i, (_, reason) in enumerate(GOLDEN_A)}
    want.update({("b.csv", i + 1): reason for i, (_, reason) in enumerate(GOLDEN_B)})
    assert got == want


def test_fast_parse_agrees_with_classification(spark, golden):
    for extra in (False, True):
        slow = accepted_trips(classify_lines(golden, allow_extra_fields=extra))
        fast = parse_trips(golden, allow_extra_fields=extra)
        cols = slow.columns
        assert fast.columns == cols
        assert rows_of(fast, *cols) == rows_of(slow, *cols)


def test_typed_values(spark, golden):
    trips = {(r.source_file, r.line_no): r for r in parse_trips(golden).collect()}
    unpadded = trips[("a.csv", 16)]
    assert str(unpadded.pickup_ts) == "2025-03-07 08:05:09"
    assert unpadded.pickup_id == 132
    assert str(unpadded.total_amount) == "12.50"
    assert len(trips) == 11


def test_golden_index(spark, golden):
    got = _index_dict(build_index(parse_trips(golden)))
    assert got.keys() == EXPECTED_INDEX.keys()
    for k, (d, a) in EXPECTED_INDEX.items():
        assert got[k][0] == pytest.approx(d, abs=1e-12)
        assert got[k][1] == pytest.approx(a, abs=1e-12)


def test_extra_fields_are_read_by_position(spark, golden):
    got = _index_dict(build_index(parse_trips(golden, allow_extra_fields=True)))
    assert got[("thursday", 8, 10, 20)] == pytest.approx((7.0, 8.0))
    assert len(got) == len(EXPECTED_INDEX) + 1


def test_given_header_replaces_line_one_rule(spark, golden):
    reasons = {
        (r.source_file, r.line_no): r.reason for r in classify_lines(golden, header=HEADER).collect()
    }
    assert reasons[("b.csv", 1)] is None
    assert reasons[("a.csv", 1)] == "header"


def test_strict_mode_fails_with_reason(spark, golden):
    with pytest.raises(PySparkException) as info:
        parse_trips(golden, on_malformed="fail").count()
    assert "malformed trip line" in str(info.value)


def test_strict_mode_passes_clean_files(spark):
    clean = lines_df(
        spark,
        {"c.csv": [HEADER, "", trip_line("2025-03-03 00:00:00", "2025-03-03 00:05:00", "1", "2", "3.00"), HEADER]},
    )
    assert parse_trips(clean, on_malformed="fail").count() == 1


def test_rejects_unknown_policy(spark, golden):
    with pytest.raises(ValueError):
        parse_trips(golden, on_malformed="ignore")


def test_features_ignore_session_time_zone(spark, golden):
    before = rows_of(trip_features(parse_trips(golden), keep=["source_file", "line_no"]), "source_file", "line_no", "weekday", "hour", "minutes")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = rows_of(trip_features(parse_trips(golden), keep=["source_file", "line_no"]), "source_file", "line_no", "weekday", "hour", "minutes")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    # 01:50 to 03:10 on the night clocks change is 80 wall-clock minutes.
    assert ("a.csv", 24, "sunday", 1, 80) in after


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2025-03-07 08:05:09", True),
        ("2025-3-7 8:5:9", True),
        ("2024-02-29 00:00:00", True),
        ("2025-02-29 00:00:00", False),
        ("2025-03-07 23:59:60", False),
        ("2025-03-07", False),
        ("2025-03-07 08:05:09.5", False),
        ("25-03-07 08:05:09", False),
        ("NULL", False),
        ("", False),
        ("2025-03-07 08:05:09\n", False),
    ],
)
def test_wall_timestamp_rule(spark, text, ok):
    value = spark.range(1).select(parse_wall_timestamp(F.lit(text)).alias("t")).first().t
    assert (value is not None) == ok


def test_numbers_beyond_their_types_are_rejected(spark):
    ends = ("2025-03-07 08:15:00", "2025-03-07 08:20:00")
    cases = [
        (HEADER, "header"),
        (trip_line(*ends, "2147483647", "0002147483647", "-9999999999.99"), None),
        (trip_line(*ends, "2147483648", "1", "8.00"), "bad_zone"),
        (trip_line(*ends, "1", "10000000000", "8.00"), "bad_zone"),
        (trip_line(*ends, "1", "1", "0010000000000"), "bad_amount"),
        (trip_line(*ends, "1", "1", "009999999999"), None),
        (trip_line(*ends, "1", "1", "-10000000000.00"), "bad_amount"),
    ]
    lines = lines_df(spark, {"a.csv": [text for text, _ in cases]})
    got = [r.reason for r in classify_lines(lines).orderBy("line_no").collect()]
    assert got == [reason for _, reason in cases]
    trips = parse_trips(lines).collect()
    assert sorted((r.line_no, r.pickup_id, r.dropoff_id) for r in trips) == [(2, 2**31 - 1, 2**31 - 1), (6, 1, 1)]
    assert all(r.total_amount is not None for r in trips)
