"""Lookup hits as comma-separated lines with a trailing constant 1.

Each hit is ``weekday,HH,pickup,dropoff,average_duration,average_amount,1``,
for example ``monday,02,246,239,10.0,15.3,1``. The request id is not
written. Doubles are written in Spark's shortest round-trip form, so they
read back to the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabindex.functions.trip_columns import two_digit_hour

HIT_SCHEMA = T.StructType(
    [
        T.StructField("weekday", T.StringType()),
        T.StructField("hour_text", T.StringType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("average_duration", T.DoubleType()),
        T.StructField("average_amount", T.DoubleType()),
        T.StructField("tag", T.IntegerType()),
    ]
)


def tag_hits(answers: DataFrame) -> DataFrame:
    """Answers in hit-line column order, with the constant ``tag`` 1."""
    return answers.select(
        "weekday",
        two_digit_hour("hour").alias("hour_text"),
        "pickup_id",
        "dropoff_id",
        "average_duration",
        "average_amount",
        F.lit(1).alias("tag"),
    )


def write_hits(answers: DataFrame, path: str) -> None:
    """Write answers as hit lines, replacing ``path``."""
    tag_hits(answers).write.mode("overwrite").option("header", "false").csv(path)


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read hit lines back with their declared schema."""
    return spark.read.schema(HIT_SCHEMA).option("header", "false").option("mode", "FAILFAST").csv(path)
