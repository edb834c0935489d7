"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weighted_medians(rows: DataFrame, by: str, value: str, weight: str) -> DataFrame:
    """The exact median of ``value`` in each group, every row counting ``weight`` times.

    Returns ``by`` and ``median``, the mean of the two middle values if there are two. Rows are first
    counted by the whole part of their value. Only rows that share it with a middle
    value are put in order, so a group is never sorted as a whole.
    """
    counted = rows.groupBy(by, value).agg(F.sum(weight).alias("n")).withColumn("whole", F.floor(value))
    parts = counted.groupBy(by, "whole").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(by)
    total = F.sum("n").over(group)
    parts = parts.select(
        by,
        "whole",
        (F.sum("n").over(group.orderBy("whole")) - F.col("n")).alias("before"),
        F.col("n").alias("own"),
        F.floor((total + 1) / 2).alias("lower"),
        F.floor(total / 2 + 1).alias("upper"),
    )
    holds_middle = (F.col("before") < F.col("upper")) & (F.col("before") + F.col("own") >= F.col("lower"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(by, "whole").orderBy(value))
    ranked = counted.join(parts.where(holds_middle), [by, "whole"]).withColumn("upto", upto)
    middle = [F.min(F.when(F.col("upto") >= F.col(rank), F.col(value))) for rank in ("lower", "upper")]
    return ranked.groupBy(by).agg(((middle[0] + middle[1]) / 2).alias("median"))
