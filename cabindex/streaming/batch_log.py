"""Idempotent per-batch output for streaming jobs, with compaction.

Each micro-batch writes its rows to ``<table>/batch_id=<id>``, replacing
that folder. Structured Streaming replays an unfinished batch with the same
id after a restart, so a replay overwrites its own earlier attempt and no
row is written twice; the checkpoint records finished batches, so none is
skipped.

Each batch is written folded, such as one row per key. Readers fold the log with a job-specific reduction (latest version per
trip, sum per index key). ``compact`` writes that reduction over every
committed batch up to some id as a base snapshot (``<table>_base/upto=<id>``,
complete once Spark's success marker is there); ``read_folded`` then reads
the newest complete base plus only the later batch folders, which partition
pruning skips to, so reading stays proportional to recent batches. A snapshot
or batch that stands alone is read as it is, without another fold. Nothing
already written is deleted: a snapshot only lets readers skip what it folds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A file source skips files that are older than this, compared with the newest it has read. Files may
# land long after they were last changed, so the limit is as good as none. The price: the driver
# remembers the name of every file of that time, some hundred bytes each.
MAX_FILE_AGE = "3650d"


def landed_files(
    spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stream of landed Parquet files, oldest first.

    A micro-batch takes ``files_per_batch`` files, or with ``bytes_per_batch`` as many
    as have that size, one at least. A batch has a fixed cost and a file is read by few tasks,
    so many small files are taken in much sooner by size.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.schema(schema).option(*limit).option("latestFirst", "false")
    return stream.option("maxFileAge", MAX_FILE_AGE).parquet(landing_dir)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder of a batch-log table, replacing earlier attempts."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _complete_ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Ids of ``<root>/<prefix><id>`` folders that hold Spark's success marker, ascending."""
    fs, jroot, jvm = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    ids = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{status.getPath().toString()}/_SUCCESS")):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Ids of the batches whose output is completely written."""
    return _complete_ids(spark, table_dir, "batch_id=")


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows of a batch-log table (``schema`` plus ``batch_id``); empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    fs, path, _ = _fs(spark, table_dir)
    if not fs.exists(path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_dir)


def _base_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_base"


def _folded(
    spark: SparkSession,
    table_dir: str,
    schema: T.StructType,
    fold: Callable[[DataFrame], DataFrame],
    bases: list[int],
    batches: list[int],
    upto: int | None = None,
) -> DataFrame:
    """The newest of ``bases`` and the batches after it, up to ``upto``, folded unless there is only one of them.

    Both are stored folded, so one alone needs no shuffle.
    """
    after = bases[-1] if bases else -1
    later = [b for b in batches if b > after]
    log = read_batches(spark, table_dir, schema).where(F.col("batch_id") > F.lit(after))
    if upto is not None:
        log = log.where(F.col("batch_id") <= F.lit(upto))
    if not bases:
        return log.where(F.col("batch_id") == later[0]).drop("batch_id") if len(later) == 1 else fold(log.drop("batch_id"))
    base = spark.read.schema(schema).parquet(f"{_base_dir(table_dir)}/upto={after}")
    return fold(base.unionByName(log.drop("batch_id"))) if later else base


def read_folded(
    spark: SparkSession, table_dir: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """``fold`` applied to the newest complete base snapshot and every batch after it."""
    bases = _complete_ids(spark, _base_dir(table_dir), "upto=")
    return _folded(spark, table_dir, schema, fold, bases, committed_batches(spark, table_dir))


def compact(
    spark: SparkSession, table_dir: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Write the fold of every committed batch as a new base snapshot; returns the id it covers.

    Returns None when there is nothing new to fold. The fold must give rows
    of ``schema`` and be idempotent (folding its own output changes nothing).
    """
    batches = committed_batches(spark, table_dir)
    bases = _complete_ids(spark, _base_dir(table_dir), "upto=")
    if not batches or (bases and bases[-1] >= batches[-1]):
        return None
    upto = batches[-1]
    # Fold only batches up to ``upto``; later ones stay in the log.
    folded = _folded(spark, table_dir, schema, fold, bases, batches, upto)
    folded.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(f"{_base_dir(table_dir)}/upto={upto}")
    return upto
