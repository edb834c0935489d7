"""The saved route index: Parquet partitioned by weekday, in versions.

Each write makes a new version folder beside the target and moves it in when it is
complete; readers take the latest complete version. A build that fails at any step
leaves the index before it readable, and nothing where there was none. Versions are
kept until their owner removes them, so a reader never loses the files it reads.

Within each weekday folder rows are clustered by hour and route, so Parquet
row-group statistics let a lookup by hour or zone skip most of a file; the
weekday itself is pruned by folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.operators.route_index import INDEX_COLUMNS, INDEX_SCHEMA

# Files per weekday folder when writing: hours are spread over this many
# tasks, keeping files large while bounding each task's share of the index.
HOUR_BUCKETS_PER_WEEKDAY = 4

VERSION = re.compile("v([0-9]{8})-[0-9a-f]{32}")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (never a caller's path)."""
    fs, jpath = _hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def write_partitioned_index(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Write index rows partitioned by weekday, clustered by hour and route within each file."""
    bucket = (F.col("hour") % HOUR_BUCKETS_PER_WEEKDAY).alias("_bucket")
    (
        df.select(*columns)
        .repartition("weekday", bucket)
        .sortWithinPartitions("hour", "pickup_id", "dropoff_id")
        .write.mode(mode)
        # A rebuild replaces every weekday folder, whatever the session's overwrite mode.
        .option("partitionOverwriteMode", "static")
        .partitionBy("weekday")
        .parquet(path)
    )


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the latest complete version at ``path``, or ``path`` itself if it holds none."""
    fs, root = _hadoop_fs(spark, path)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    for name in sorted((n for n in names if VERSION.fullmatch(n)), reverse=True):
        if fs.exists(_hadoop_fs(spark, f"{path.rstrip('/')}/{name}/_SUCCESS")[1]):
            return f"{path.rstrip('/')}/{name}"
    return path


def write_index(index: DataFrame, path: str, *, columns: list[str] | None = None) -> str:
    """Save an index partitioned by weekday as the new version at ``path``; returns the version's folder."""
    spark, run = index.sparkSession, uuid.uuid4().hex
    building = f"{path.rstrip('/')}.building-{run}"
    try:
        write_partitioned_index(index, building, columns or INDEX_COLUMNS)
        found = VERSION.fullmatch(current_version(spark, path).rpartition("/")[2])
        version = f"{path.rstrip('/')}/v{int(found[1]) + 1 if found else 1:08d}-{run}"
        fs, source = _hadoop_fs(spark, building)
        fs.mkdirs(_hadoop_fs(spark, path)[1])
        if not fs.rename(source, _hadoop_fs(spark, version)[1]):
            raise OSError(f"could not move the finished index to {version}")
    except Exception:
        remove_own_folder(spark, building)
        raise
    return version


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a saved index with its declared schema and column order."""
    return spark.read.schema(INDEX_SCHEMA).parquet(current_version(spark, path)).select(*INDEX_COLUMNS)


def read_counted_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved counted index (trips and sums beside the means) in column order."""
    from cabindex.operators.route_index import COUNTED_INDEX_COLUMNS

    return spark.read.parquet(path).select(*COUNTED_INDEX_COLUMNS)
