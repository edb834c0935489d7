"""Streaming ingest of landed trip files and a continuously maintained route index.

Trip files land in a folder as line tables (``source_file, line_no,
landed_at, value``; one landed file per source file). A file stream with a
declared schema picks up new files in arrival order; each micro-batch holds
whole files, so per-file header detection works inside the batch.

``start_trip_line_ingest``  appends typed trips and a quarantine of rejected lines
``start_route_index_stream``  appends each batch's per-key counts and sums; the
                              index is their sum per key (``current_route_index``)

Progress is checkpointed; after a stop, the next start resumes with the
first file not yet committed, and a replayed batch overwrites its own
output, so every file is counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabindex.operators.route_index import (
    COUNTED_INDEX_COLUMNS,
    INDEX_COLUMNS,
    KEY,
    SUM_AMOUNT_TYPE,
    build_index_with_counts,
    with_means,
)
from cabindex.sources.index_store import read_index, remove_own_folder, write_index
from cabindex.sources.trip_lines import (
    MALFORMED_REASONS,
    TRIP_COLUMNS,
    TRIP_LINE_SCHEMA,
    accepted_trips,
    classify_lines,
    rejected_lines,
)
from cabindex.streaming.batch_log import compact, landed_files, read_batches, read_folded, write_batch

# Batches after which the index stream folds its partial counts, so reading them stays as quick.
COMPACT_EVERY = 20
# Published versions of its own that a running stream keeps for readers.
KEPT_VERSIONS = 5

TRIP_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("total_amount", T.DecimalType(12, 2)),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)
PARTIAL_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("weekday", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("sum_minutes", T.LongType()),
        T.StructField("sum_amount", SUM_AMOUNT_TYPE),
    ]
)


def landed_trip_files(
    spark: SparkSession, landing_dir: str, *, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """A stream of landed trip-line files, oldest first (see ``batch_log.landed_files``)."""
    return landed_files(spark, landing_dir, TRIP_LINE_SCHEMA, files_per_batch, bytes_per_batch)


def _classified(batch: DataFrame, only_malformed: tuple[str, ...] = ("line",)) -> DataFrame:
    """The batch's lines as trips or with their reason, kept while it is written.

    The columns ``only_malformed`` are kept for malformed lines alone, which takes less memory and time.
    """
    malformed = F.col("reason").isin(*MALFORMED_REASONS)
    columns = [*TRIP_COLUMNS, "reason", "line"]
    kept = [F.when(malformed, F.col(c)).alias(c) if c in only_malformed else F.col(c) for c in columns]
    return classify_lines(batch).select(*kept).persist()


def _start(stream: DataFrame, handler, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_trip_line_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse newly landed trip files into ``<output>/trips`` and ``<output>/quarantine``."""
    trips_dir = f"{output_dir.rstrip('/')}/trips"
    quarantine_dir = f"{output_dir.rstrip('/')}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(batch)
        write_batch(accepted_trips(classified).select(*TRIP_COLUMNS), trips_dir, batch_id)
        write_batch(rejected_lines(classified), quarantine_dir, batch_id)
        classified.unpersist()

    stream = landed_trip_files(spark, landing_dir, files_per_batch=files_per_batch, bytes_per_batch=bytes_per_batch)
    return _start(stream, handle, checkpoint_dir, "trip_line_ingest", available_now)


def ingested_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed trip table written by the ingest stream."""
    return read_batches(spark, f"{output_dir.rstrip('/')}/trips", TRIP_TABLE_SCHEMA).select(*TRIP_COLUMNS)


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rejected lines written by the ingest stream, with their reasons."""
    return read_batches(spark, f"{output_dir.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")


def start_route_index_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 1,
    bytes_per_batch: int | None = None,
    available_now: bool = True,
    publish: bool = True,
) -> StreamingQuery:
    """Keep the route index current as trip files land.

    Every batch stores the per-key trip counts and exact sums of its files
    (``<state>/partials``) and its quarantine (``<state>/quarantine``). Sums
    and counts merge by addition, so the index over all files is one
    aggregate over the partials, whose size is bounded by the key space
    times the number of batches since the last compaction, at most ``COMPACT_EVERY``.
    With ``publish`` the index over all batches so far is saved after every
    batch at ``<state>/index``, the weekday-partitioned table lookups read
    (``published_route_index``); a replayed batch publishes the same table.
    """
    partials_dir = f"{state_dir.rstrip('/')}/partials"
    quarantine_dir = f"{state_dir.rstrip('/')}/quarantine"

    published: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(batch, ("source_file", "line_no", "line"))
        counted = build_index_with_counts(accepted_trips(classified)).select(*[f.name for f in PARTIAL_INDEX_SCHEMA])
        write_batch(counted, partials_dir, batch_id)
        write_batch(rejected_lines(classified), quarantine_dir, batch_id)
        classified.unpersist()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_route_index(spark, state_dir)
        if publish:
            published.append(write_index(current_route_index(spark, state_dir), _published_dir(state_dir)))
            if len(published) > KEPT_VERSIONS:
                remove_own_folder(spark, published.pop(0))

    stream = landed_trip_files(spark, landing_dir, files_per_batch=files_per_batch, bytes_per_batch=bytes_per_batch)
    return _start(stream, handle, checkpoint_dir, "route_index_stream", available_now)


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEY).agg(
        F.sum("trips").alias("trips"),
        F.sum("sum_minutes").alias("sum_minutes"),
        F.sum("sum_amount").cast(SUM_AMOUNT_TYPE).alias("sum_amount"),
    )


def current_counted_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counted route index over every batch processed so far."""
    summed = read_folded(spark, f"{state_dir.rstrip('/')}/partials", PARTIAL_INDEX_SCHEMA, _sum_partials)
    return with_means(summed).select(*COUNTED_INDEX_COLUMNS)


def compact_route_index(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the per-batch partials written so far into one base snapshot (see ``batch_log.compact``)."""
    return compact(spark, f"{state_dir.rstrip('/')}/partials", PARTIAL_INDEX_SCHEMA, _sum_partials)


def current_route_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The route index over every batch processed so far."""
    return current_counted_index(spark, state_dir).select(*INDEX_COLUMNS)


def _published_dir(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/index"


def published_route_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The index table the stream saved after its latest batch."""
    return read_index(spark, _published_dir(state_dir))

