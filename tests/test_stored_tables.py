"""Jobs over the stored tables compared with their DuckDB statements, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from cabindex.plans import (
    audit_jobs,
    demand_jobs,
    history_jobs,
    index_jobs,
    lookup_jobs,
    text_jobs,
)
from cabindex.plans.trip_sql import ROUTE_INDEX_SQL

TABLES = ["trip_file_lines", "taxi_trips", "route_requests", "index_lines", "zones"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def _duck(folder, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


# Jobs most exposed to nulls, repeated rows and repeated keys.
ODD_CASES = [
    (index_jobs.route_index_build, ROUTE_INDEX_SQL),
    (index_jobs.ingest_reject_counts, index_jobs.INGEST_REJECT_COUNTS_SQL),
    (index_jobs.route_index_from_trips, index_jobs.ROUTE_INDEX_FROM_TRIPS_SQL),
    (index_jobs.route_index_latest_trips, index_jobs.ROUTE_INDEX_LATEST_TRIPS_SQL),
    (audit_jobs.trip_dedup_latest, audit_jobs.TRIP_DEDUP_LATEST_SQL),
    (audit_jobs.trip_redelivery_report, audit_jobs.TRIP_REDELIVERY_REPORT_SQL),
    (audit_jobs.trip_feed_null_counts, audit_jobs.TRIP_FEED_NULL_COUNTS_SQL),
    (lookup_jobs.request_validation, lookup_jobs.REQUEST_VALIDATION_SQL),
    (lookup_jobs.route_lookup_batch_with_misses, lookup_jobs.ROUTE_LOOKUP_BATCH_WITH_MISSES_SQL),
    (text_jobs.index_text_import, text_jobs.INDEX_TEXT_IMPORT_SQL),
    (lookup_jobs.request_estimates, lookup_jobs.REQUEST_ESTIMATES_SQL),
    (demand_jobs.trips_in_progress, demand_jobs.TRIPS_IN_PROGRESS_SQL),
    (demand_jobs.fewest_cabs, demand_jobs.FEWEST_CABS_SQL),
    (demand_jobs.shared_ride_potential, demand_jobs.SHARED_RIDE_POTENTIAL_SQL),
    (history_jobs.trip_totals_as_known, history_jobs.TRIP_TOTALS_AS_KNOWN_SQL),
    (history_jobs.trip_originals_job, history_jobs.TRIP_ORIGINALS_SQL),
    (history_jobs.index_accuracy_by_day, history_jobs.INDEX_ACCURACY_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_job_matches_statement_on_odd_tables(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    df = job(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    cols, want = _duck(folder, sql)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    assert df.columns == list(cols)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)


def test_strict_ingest_fails_on_stored_lines(spark, data_root):
    from pyspark.errors import PySparkException

    with pytest.raises(PySparkException):
        index_jobs.route_index_strict_ingest(spark, os.path.join(data_root, "sf0.001")).collect()
