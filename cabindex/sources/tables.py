"""Reading the stored tables of a data folder, each with a declared schema.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):

``trip_file_lines``  raw trip files, one row per line
``taxi_trips``       the typed trip feed, one row per delivery of a trip record
``route_requests``   lookup requests as users typed them
``index_lines``      a route index saved earlier as text, one row per line
``zones``            the zone lookup
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabindex.sources.trip_lines import TRIP_LINE_SCHEMA

MONEY = T.DecimalType(12, 2)

TAXI_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("rate_code_id", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", MONEY),
        T.StructField("extra", MONEY),
        T.StructField("mta_tax", MONEY),
        T.StructField("tip_amount", MONEY),
        T.StructField("tolls_amount", MONEY),
        T.StructField("improvement_surcharge", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ROUTE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("weekday_text", T.StringType()),
        T.StructField("hour_text", T.StringType()),
        T.StructField("pickup_text", T.StringType()),
        T.StructField("dropoff_text", T.StringType()),
    ]
)

INDEX_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

SCHEMAS = {
    "trip_file_lines": TRIP_LINE_SCHEMA,
    "taxi_trips": TAXI_TRIP_SCHEMA,
    "route_requests": ROUTE_REQUEST_SCHEMA,
    "index_lines": INDEX_LINE_SCHEMA,
    "zones": ZONE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
