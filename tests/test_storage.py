"""Saved indexes: Parquet save and reload, text layouts, hit lines, and incremental merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cabindex.operators.route_index import INDEX_COLUMNS, INDEX_SCHEMA, build_index_with_counts
from cabindex.plans.index_jobs import build_route_index
from cabindex.sources.hits_csv import read_hits, write_hits
from cabindex.sources.index_store import read_index, write_index
from cabindex.sources.index_text import (
    classify_index_lines,
    export_index_text,
    import_index_lines,
    read_exported_lines,
)
from cabindex.sources.tables import INDEX_LINE_SCHEMA
from cabindex.sources.trip_lines import (
    classify_lines,
    parse_trips,
    read_ingested_trips,
    read_quarantine,
    rejected_lines,
    write_ingested,
)

from trip_rows import HEADER, lines_df, rows_of, trip_line

INDEX_ROWS = [
    ("monday", 0, 41, 24, 3.5, 6.3),
    ("monday", 2, 246, 239, 10.0, 15.3),
    ("tuesday", 10, 7, 7, -1.0, -3.3),
    ("sunday", 23, 1, 265, 1e16, 0.1 + 0.2),
    ("friday", 8, 132, 41, 14.333333333333334, 12.920000000000002),
]


@pytest.fixture()
def index(spark):
    return spark.createDataFrame(INDEX_ROWS, INDEX_SCHEMA)


def test_save_overwrite_reload(spark, index, scratch):
    path = f"{scratch}/index"
    write_index(index, path)
    write_index(index, path)
    back = read_index(spark, path)
    assert back.columns == INDEX_COLUMNS
    assert back.schema == INDEX_SCHEMA
    assert rows_of(back, *INDEX_COLUMNS) == sorted(INDEX_ROWS)


def test_index_stays_readable_when_a_write_fails_at_any_step(spark, index, scratch, monkeypatch):
    import os

    from cabindex.sources import index_store

    path = f"{scratch}/index"
    write_index(index, path)
    for step in ("write_partitioned_index", "current_version"):
        with monkeypatch.context() as m:
            m.setattr(index_store, step, lambda *a, **b: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                write_index(index.where("hour = 0"), path)
        assert rows_of(read_index(spark, path), *INDEX_COLUMNS) == sorted(INDEX_ROWS)
    os.makedirs(f"{path}/v00000009-{'0' * 32}")  # as an interrupted copy would leave it
    assert rows_of(read_index(spark, path), *INDEX_COLUMNS) == sorted(INDEX_ROWS)
    assert os.listdir(scratch) == ["index"]


def test_rebuild_replaces_every_weekday_even_in_dynamic_mode(spark, index, scratch):
    path = f"{scratch}/index"
    write_index(index, path)
    old = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_index(index.where(F.col("weekday") == "monday"), path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", old)
    assert rows_of(read_index(spark, path), "weekday") == [("monday",), ("monday",)]


def test_lookup_on_saved_index_prunes_and_pushes_down(spark, index, scratch):
    path = f"{scratch}/index"
    write_index(index, path)
    plan = read_index(spark, path).where((F.col("weekday") == "monday") & (F.col("hour") == 0))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(weekday" in plan and "= monday" in plan
    assert "PushedFilters: [IsNotNull(hour), EqualTo(hour,0)]" in plan


def _files(bad: bool):
    lines = [HEADER, trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "41", "24", "5.00")]
    if bad:
        lines.append("a,b,c")
    return {"x.csv": lines}


def test_failed_strict_build_leaves_nothing_on_a_fresh_target(spark, scratch):
    import os

    bad = f"{scratch}/bad_lines"
    lines_df(spark, _files(True)).write.parquet(bad)
    out = f"{scratch}/fresh"
    with pytest.raises(PySparkException):
        build_route_index(spark, bad, out, on_malformed="fail")
    assert not os.path.exists(out)


def test_failed_strict_build_keeps_earlier_index(spark, scratch):
    good = f"{scratch}/good_lines"
    bad = f"{scratch}/bad_lines"
    lines_df(spark, _files(False)).write.parquet(good)
    lines_df(spark, _files(True)).write.parquet(bad)
    out = f"{scratch}/index"
    first = rows_of(build_route_index(spark, good, out, on_malformed="fail"), *INDEX_COLUMNS)
    assert first == [("monday", 0, 41, 24, 10.0, 5.0)]
    with pytest.raises(PySparkException) as info:
        build_route_index(spark, bad, out, on_malformed="fail")
    assert "field_count" in str(info.value)
    assert rows_of(read_index(spark, out), *INDEX_COLUMNS) == first


@pytest.mark.parametrize("layout", ["nested", "pair"])
def test_text_round_trip(spark, index, scratch, layout):
    path = f"{scratch}/{layout}"
    export_index_text(index, path, layout=layout)
    lines = read_exported_lines(spark, path)
    assert lines.count() == len(INDEX_ROWS)
    texts = [r.line for r in lines.collect()]
    if layout == "nested":
        assert "(('monday', '00', '41', '24'), (3.5, 6.3))" in texts
    else:
        assert "('monday', '00', '41', '24') (3.5, 6.3)" in texts
    table = lines.select(F.lit(path).alias("source_file"), F.lit(1).cast("long").alias("line_no"), F.col("line").alias("value"))
    back = import_index_lines(table).select(*INDEX_COLUMNS)
    assert rows_of(back, *INDEX_COLUMNS) == sorted(INDEX_ROWS)


# Index lines in both layouts, with damaged ones; made up for the test.
TEXT_LINES = [
    ("(('monday', '00', '41', '24'), (3.5, 6.3))", ("monday", 0, 41, 24, 3.5, 6.3)),
    ("('monday', '00', '41', '24') (3.5, 6.3)\t", ("monday", 0, 41, 24, 3.5, 6.3)),
    ("(('friday', '23', '7', '132'), (np.float64(2.0), np.float64(-1e+16)))", ("friday", 23, 7, 132, 2.0, -1e16)),
    ("('friday', '23', '7', '132') (np.float64(2.0), 4.25)  ", ("friday", 23, 7, 132, 2.0, 4.25)),
    ("(('monday', '0', '41', '24'), (3.5, 6.3))", None),
    ("(('Monday', '00', '41', '24'), (3.5, 6.3))", None),
    ("(('monday', '00', '41', '24'),(3.5, 6.3))", None),
    ("(('monday', '00', '41', '24'), (3.5, 6.3)", None),
    ("('tuesday", None),
    ("", None),
    ("Traceback (most recent call last):", None),
    ("(('monday', '00', '41', '24'), (nan, 6.3))", None),
    ("(('monday', '00', '41', '24'), (3.5, 6.3))\r", None),
]


def test_text_import_accepts_exact_layouts_only(spark):
    df = spark.createDataFrame([("p", i + 1, t) for i, (t, _) in enumerate(TEXT_LINES)], INDEX_LINE_SCHEMA)
    got = {r.line_no: tuple(r[c] for c in INDEX_COLUMNS) for r in import_index_lines(df).collect()}
    want = {i + 1: w for i, (_, w) in enumerate(TEXT_LINES) if w is not None}
    assert got == want
    flags = {r.line_no: r.well_formed for r in classify_index_lines(df).collect()}
    assert sum(flags.values()) == len(want)


def test_hit_lines_round_trip(spark, scratch):
    answers = spark.createDataFrame(
        [(1, "monday", 2, 246, 239, 10.0, 15.3), (2, "friday", 8, 132, 41, 14.333333333333334, 1e16)],
        "request_id long, weekday string, hour int, pickup_id int, dropoff_id int, average_duration double, average_amount double",
    )
    path = f"{scratch}/hits"
    write_hits(answers, path)
    text = sorted(r.value for r in spark.read.text(path).collect())
    assert "monday,02,246,239,10.0,15.3,1" in text
    back = rows_of(read_hits(spark, path), "weekday", "hour_text", "pickup_id", "dropoff_id", "average_duration", "average_amount", "tag")
    assert back == sorted([("friday", "08", 132, 41, 14.333333333333334, 1e16, 1), ("monday", "02", 246, 239, 10.0, 15.3, 1)])


def test_ingest_keeps_rejects_apart_in_one_table(spark, scratch):
    files = {"x.csv": [HEADER, trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "41", "24", "5.00"), "a,b", "", HEADER,
                       trip_line("2025-03-03 00:00:00", "2025-03-03 00:10:00", "41x", "24", "5.00")]}
    lines = lines_df(spark, files)
    path = f"{scratch}/ingested"
    write_ingested(classify_lines(lines), path)
    trips = read_ingested_trips(spark, path)
    assert rows_of(trips, *trips.columns) == rows_of(parse_trips(lines), *trips.columns)
    quarantine = read_quarantine(spark, path)
    assert rows_of(quarantine, "source_file", "line_no", "reason", "line") == [("x.csv", 3, "field_count", "a,b"), ("x.csv", 6, "bad_zone", files["x.csv"][5])]
    assert rows_of(quarantine, "source_file", "line_no", "reason") == rows_of(rejected_lines(classify_lines(lines)), "source_file", "line_no", "reason")


def test_build_from_text_files_matches_line_table(spark, scratch):
    from cabindex.plans.index_jobs import build_route_index_from_text
    from cabindex.sources.trip_lines import read_trip_text_files, text_file_headers

    files = {
        "a.csv": [HEADER, trip_line("2025-03-03 00:21:05", "2025-03-03 00:24:23", "41", "24", "5.80"), "",
                  trip_line("2025-03-10 00:59:59", "2025-03-10 01:04:58", "41", "24", "6.80"), "a,b"],
        "b.csv": [HEADER, trip_line("2025-03-03 02:00:00", "2025-03-03 02:10:00", "246", "239", "15.30"), HEADER],
        # A file without a header keeps its first trip.
        "c.csv": [trip_line("2025-03-04 10:00:00", "2025-03-04 10:03:00", "7", "7", "4.00")],
    }
    folder = f"{scratch}/text"
    import os

    os.makedirs(folder)
    for name, texts in files.items():
        with open(f"{folder}/{name}", "w", newline="") as fh:
            fh.write("\r\n".join(texts) + "\r\n")
    lines = read_trip_text_files(spark, folder)
    assert {(r.source_file[-5:], r.file_header) for r in text_file_headers(lines).collect()} == {("a.csv", HEADER), ("b.csv", HEADER)}
    index = build_route_index_from_text(spark, folder, f"{scratch}/index")
    with_numbers = lines_df(spark, files)
    want = build_index_with_counts(parse_trips(with_numbers, header=HEADER)).select(*INDEX_COLUMNS)
    assert rows_of(index, *INDEX_COLUMNS) == rows_of(want, *INDEX_COLUMNS)
    assert len(index.collect()) == 3
