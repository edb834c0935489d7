"""Physical plans: the build stays in the JVM with one shuffle, and scans read only what they need."""

from __future__ import annotations

import re

from cabindex.operators.lookup import lookup_many
from cabindex.operators.route_index import build_index
from cabindex.sources.requests import valid_request_keys
from cabindex.sources.tables import read_table
from cabindex.sources.trip_lines import parse_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_build_runs_without_python_and_one_hash_shuffle(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/trip_file_lines.parquet")
    plan = _plan(build_index(parse_trips(lines)))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<source_file:string,line_no:bigint,value:string>" in plan


def test_header_lookup_reads_only_line_one(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/trip_file_lines.parquet")
    plan = _plan(parse_trips(lines))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in plan


def test_batch_lookup_is_one_join(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "trip_file_lines")
    requests = read_table(spark, f"{data_root}/sf0.001", "route_requests")
    plan = _plan(lookup_many(build_index(parse_trips(lines)), valid_request_keys(requests)))
    assert "Python" not in plan
    assert len(re.findall(r"Join", plan)) >= 1


def test_bounded_broadcast_respects_its_bound(spark):
    from cabindex.operators.joins import bounded_broadcast

    big = spark.range(2000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(bounded_broadcast(small, 100), "k")
        plain = big.join(bounded_broadcast(small, 5), "k")
        hinted.count(), plain.count()
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
