"""One compacted route index over both streams: landed trip files and the typed trip feed.

The trip-file stream leaves partial counts with every batch, the feed stream leaves trip versions.
Compaction folds each log into its snapshot, which readers then use in place of the folded batches,
and saves the counted index of both as one table. The feed's snapshot keeps the newest version of
every trip, so a correction that arrives later replaces the trip rather than adding to it. Both
streams go on after a compaction; the next one reads the snapshots and the batches since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.operators.route_index import COUNTED_INDEX_COLUMNS, build_index_with_counts
from cabindex.sources.index_store import current_version, write_index
from cabindex.streaming.trip_feed import compact_trip_state, current_trips
from cabindex.streaming.trip_files import compact_route_index, current_counted_index

SOURCE_COLUMNS = ["source", *COUNTED_INDEX_COLUMNS]


def compact_sources(spark: SparkSession, files_state: str, feed_state: str, path: str) -> None:
    """Fold both states and save their indexes at ``path``, as ``source`` files and feed.

    The sources are kept apart, since they may tell of the same trips. The table is a new version each
    time, so a compaction that fails leaves the one before it. Without new batches its rows stay the same.
    """
    compact_route_index(spark, files_state)
    compact_trip_state(spark, feed_state)
    files = current_counted_index(spark, files_state).withColumn("source", F.lit("files"))
    feed = build_index_with_counts(current_trips(spark, feed_state)).withColumn("source", F.lit("feed"))
    write_index(files.unionByName(feed), path, columns=SOURCE_COLUMNS)


def compacted_index(spark: SparkSession, path: str) -> DataFrame:
    """The table saved by the latest compaction."""
    return spark.read.parquet(current_version(spark, path)).select(*SOURCE_COLUMNS)
