"""Contiguous shards of nearly equal size, from prefix sums of text sizes.

Only ids, sizes and checksums are sorted, never texts. Each range partition adds up its
own rows; one small table of partition totals then gives every partition its place in
the whole, and a row's place gives its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabindex.llm.staging import staged


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """The shard and place of every row of ``documents`` (``doc_id, text``), in order of ``doc_id``.

    A row's size is the UTF-8 length of its text (null: none) plus 1. Each shard ends at
    the document nearest to an equal share of the total. Returns ``doc_id, size,
    text_crc32, shard`` and ``slot``, which counts from 0 in each shard. Rows without an
    id come first, rows of one id follow each other.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select(
        "doc_id",
        (F.length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = ["doc_id", "text_crc32", "row"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that every later step sees the same partitions.
    ranged = staged(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "size-ranges")

    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row for each partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    own = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("bytes_before") + F.sum("size").over(own)
    middle = 2 * end - F.col("size")  # twice the byte in the middle of the row
    placed = staged(
        ranged.join(F.broadcast(places), "part").select(
            "doc_id",
            "size",
            "text_crc32",
            F.floor(middle * shards / (2 * F.col("total"))).cast("int").alias("shard"),
            (F.col("rows_before") + F.count("*").over(own) - 1).alias("place"),
        ),
        "sharded",
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
