"""Helpers to build small trip-line tables in tests."""

from __future__ import annotations

import datetime as dt

from cabindex.sources.trip_lines import TRIP_LINE_SCHEMA

HEADER = (
    "vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,rate_code_id,store_and_fwd_flag,"
    "pu_location_id,do_location_id,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,"
    "improvement_surcharge,total_amount"
)
LANDED = dt.datetime(2025, 4, 2, 8, 0, 0)


def trip_line(pickup: str, dropoff: str, pu: str, do: str, amount: str, vendor: str = "1") -> str:
    """A 17-field trip line with the given pickup, drop-off, zones and total amount."""
    return ",".join([vendor, pickup, dropoff, "1", "1.00", "1", "N", pu, do, "1", "5.00", "0", "0.5", "0", "0", "0.3", amount])


def lines_df(spark, files: dict[str, list[str]], landed: dict[str, dt.datetime] | None = None):
    """A trip-line table from {file name: [line texts]}, numbering lines from 1."""
    rows = []
    for name, texts in files.items():
        when = (landed or {}).get(name, LANDED)
        rows += [(name, i + 1, when, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TRIP_LINE_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
