"""Ingest of raw trip files: every line is classified, well-formed trips are typed.

A raw trip line has 17 comma-separated fields with no quoting. Five are read
by position: 1 pickup time, 2 drop-off time, 7 pickup zone, 8 drop-off zone
and 16 total amount (counting from 0). Each line gets the first reason that
applies, in this order:

``blank``          the line is empty (after a trailing carriage return is removed)
``header``         line 1 of its file, or equal to that line
``field_count``    not exactly 17 fields (fewer than 17 when extra fields are allowed)
``bad_timestamp``  field 1 or 2 is not a real ``yyyy-M-d H:m:s`` wall-clock time
``bad_zone``       field 7 or 8 is not solely ASCII digits, or above 2147483647
``bad_amount``     field 16 is not ``-?digits`` with an optional one- or two-digit fraction, or beyond
                   9999999999.99 either way

Lines with no reason are trips. The work is one narrow projection per line
plus a join with the per-file header lines. That side has one row per file;
it is broadcast after a bounded count, and only past that bound joined by a
shuffle that adaptive execution splits when skewed, so a file holding a
third of all lines never lands in one task and the lines are not moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabindex.functions.trip_columns import WALL_TIMESTAMP_PATTERN, parse_wall_timestamp
from cabindex.operators.joins import MAX_BROADCAST_FILES, bounded_broadcast

# Reject reasons in the order they are tested.
REJECT_REASONS = ["blank", "header", "field_count", "bad_timestamp", "bad_zone", "bad_amount"]
# Every ingest outcome: the reasons, then ``accepted`` for lines that become trips.
INGEST_OUTCOMES = REJECT_REASONS + ["accepted"]
# Reasons that mark a malformed trip line; blank and header lines are never errors.
MALFORMED_REASONS = ["field_count", "bad_timestamp", "bad_zone", "bad_amount"]

TRIP_FIELD_COUNT = 17
PICKUP_FIELD, DROPOFF_FIELD, PICKUP_ZONE_FIELD, DROPOFF_ZONE_FIELD, AMOUNT_FIELD = 1, 2, 7, 8, 16



def _digits_up_to(most: int) -> str:
    """A pattern for whole numbers from 0 to ``most``, with any number of leading zeros."""
    digits = str(most)
    lower = [f"{digits[:i]}[0-{int(d) - 1}][0-9]{{{len(digits) - i - 1}}}" for i, d in enumerate(digits) if d != "0"]
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(lower)}|{digits})"


# Numbers that fit their types: INT and DECIMAL(12,2).
_ZONE = _digits_up_to(2**31 - 1)
ZONE_PATTERN = rf"^{_ZONE}\z"
AMOUNT_PATTERN = r"^-?0*[0-9]{1,10}(\.[0-9]{1,2})?\z"

AMOUNT_TYPE = T.DecimalType(12, 2)

# The shape of a well-formed trip line as one pattern: 17 comma-separated
# fields, timestamps at 1 and 2, digit zones at 7 and 8, an amount at 16.
# A line matches exactly when none of the field_count, timestamp-shape,
# bad_zone and bad_amount tests fires, so the accepted path needs one
# regular-expression pass per line instead of one per test.
_TS = WALL_TIMESTAMP_PATTERN[1:-2]
_ANY = "[^,]*"
_AMOUNT = AMOUNT_PATTERN[1:-2]
TRIP_LINE_PATTERN = (
    rf"^{_ANY},{_TS},{_TS},{_ANY},{_ANY},{_ANY},{_ANY},{_ZONE},{_ZONE}"
    + f",{_ANY}" * 7
    + rf",{_AMOUNT}\z"
)
# The same with any number of further fields after position 16.
TRIP_LINE_PATTERN_EXTRA = TRIP_LINE_PATTERN[:-2] + rf"(?:,{_ANY})*\z"

TRIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

TRIP_COLUMNS = ["source_file", "line_no", "pickup_ts", "dropoff_ts", "pickup_id", "dropoff_id", "total_amount"]


def strip_carriage_return(value: str | Column) -> Column:
    """The line text without one trailing carriage return."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.endswith("\r"), F.substring(v, F.lit(1), F.length(v) - 1)).otherwise(v)


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def classify_lines(
    lines: DataFrame,
    *,
    header: str | None = None,
    allow_extra_fields: bool = False,
) -> DataFrame:
    """Label every raw trip line with its reject reason (null for a trip).

    ``lines`` needs ``source_file``, ``line_no`` and ``value``; other columns
    pass through. When ``header`` is given it is the header text for every
    file and no per-file header lookup runs; otherwise line 1 of each file is
    its header. Returns the input columns plus ``line`` (text without the
    trailing carriage return), ``file_header`` (the header text of the
    line's file), ``reason`` and the typed trip columns
    ``pickup_ts``, ``dropoff_ts``, ``pickup_id``, ``dropoff_id`` and
    ``total_amount``, and the original timestamp texts ``pickup_text`` and
    ``dropoff_text`` (all null unless ``reason`` is null).
    """
    df = lines.withColumn("line", strip_carriage_return("value"))

    if header is None:
        heads = _file_heads(df).withColumnRenamed("file_header", "_header")
        df = df.join(heads, df["source_file"] == heads["_head_file"], "left").drop("_head_file")
        is_header = (F.col("line_no") == 1) | (F.col("line") == F.col("_header"))
    else:
        df = df.withColumn("_header", F.lit(header))
        is_header = F.col("line") == F.col("_header")

    df = df.withColumn("_fields", F.split(F.col("line"), ",", -1))
    n_fields = F.size(F.col("_fields"))
    bad_count = n_fields < TRIP_FIELD_COUNT if allow_extra_fields else n_fields != TRIP_FIELD_COUNT

    df = df.withColumn("_pickup_ts", parse_wall_timestamp(_field(PICKUP_FIELD))).withColumn(
        "_dropoff_ts", parse_wall_timestamp(_field(DROPOFF_FIELD))
    )
    zone_ok = _field(PICKUP_ZONE_FIELD).rlike(ZONE_PATTERN) & _field(DROPOFF_ZONE_FIELD).rlike(ZONE_PATTERN)
    amount_ok = _field(AMOUNT_FIELD).rlike(AMOUNT_PATTERN)

    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(is_header, F.lit("header"))
        .when(bad_count, F.lit("field_count"))
        .when(F.col("_pickup_ts").isNull() | F.col("_dropoff_ts").isNull(), F.lit("bad_timestamp"))
        .when(~zone_ok, F.lit("bad_zone"))
        .when(~amount_ok, F.lit("bad_amount"))
    )
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return df.select(
        *[c for c in lines.columns],
        "line",
        F.col("_header").alias("file_header"),
        "reason",
        F.when(ok, F.col("_pickup_ts")).alias("pickup_ts"),
        F.when(ok, F.col("_dropoff_ts")).alias("dropoff_ts"),
        F.when(ok, _field(PICKUP_ZONE_FIELD).try_cast("int")).alias("pickup_id"),
        F.when(ok, _field(DROPOFF_ZONE_FIELD).try_cast("int")).alias("dropoff_id"),
        F.when(ok, _field(AMOUNT_FIELD).try_cast(AMOUNT_TYPE)).alias("total_amount"),
        F.when(ok, _field(PICKUP_FIELD)).alias("pickup_text"),
        F.when(ok, _field(DROPOFF_FIELD)).alias("dropoff_text"),
    )


def fail_on_malformed(classified: DataFrame) -> DataFrame:
    """Make any malformed trip line stop the job with an error naming its reason.

    Blank and header lines never fail. The check is a native expression, so
    it runs inside the same scan as the rest of the plan and the first bad
    row any task meets raises.
    """
    bad = F.col("reason").isin(*MALFORMED_REASONS)
    message = F.concat(
        F.lit("malformed trip line ("),
        F.col("reason"),
        F.lit(") in "),
        F.col("source_file"),
        F.lit(" at line "),
        F.col("line_no").cast("string"),
    )
    return classified.withColumn("reason", F.when(bad, F.raise_error(message).cast("string")).otherwise(F.col("reason")))


def accepted_trips(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The typed trips of classified lines, one row per accepted line (repeats kept)."""
    return classified.where(F.col("reason").isNull()).select(*TRIP_COLUMNS, *keep)


def rejected_lines(classified: DataFrame, *, include_blank_and_header: bool = False) -> DataFrame:
    """The quarantine: rejected lines with file, line number, reason and text."""
    out = classified.where(F.col("reason").isNotNull())
    if not include_blank_and_header:
        out = out.where(F.col("reason").isin(*MALFORMED_REASONS))
    return out.select("source_file", "line_no", "reason", "line")


def _file_heads(df: DataFrame) -> DataFrame:
    """One row per file with its line 1 (``_head_file, file_header``), marked for broadcast when
    the number of files allows.

    The filter on ``line_no`` reaches the Parquet scan, so row groups and
    pages without a line 1 are skipped. Broadcasting keeps the lines where
    they are: no line is shuffled to find its file's header.
    """
    heads = df.where(F.col("line_no") == 1).select(
        F.col("source_file").alias("_head_file"), F.col("line").alias("file_header")
    )
    return bounded_broadcast(heads, MAX_BROADCAST_FILES)


def _with_headers(lines: DataFrame, header: str | None) -> tuple[DataFrame, Column]:
    """Lines with ``line`` (carriage return removed) and the test that marks header lines."""
    df = lines.withColumn("line", strip_carriage_return("value"))
    if header is not None:
        return df.withColumn("file_header", F.lit(header)), F.col("line") == F.col("file_header")
    heads = _file_heads(df)
    df = df.join(heads, df["source_file"] == heads["_head_file"], "left").drop("_head_file")
    return df, (F.col("line_no") == 1) | (F.col("line") == F.col("file_header"))


def parse_trips(
    lines: DataFrame,
    *,
    header: str | None = None,
    on_malformed: str = "drop",
    allow_extra_fields: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed trips from raw trip lines (``source_file, line_no, pickup_ts, dropoff_ts, pickup_id,
    dropoff_id, total_amount``), one per accepted line, repeats kept. ``keep`` names further
    columns of ``lines`` to carry along.

    ``on_malformed`` is ``"drop"`` (default: malformed lines are left out) or
    ``"fail"`` (the first malformed line stops the job). Blank and header
    lines are always left out.

    The accepted lines are found with one whole-line pattern and a calendar
    check of the two timestamps, and only those lines are split into typed
    columns. This gives the same lines as ``classify_lines`` with a null
    reason, at a fraction of its per-line work.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    if on_malformed == "fail":
        classified = fail_on_malformed(
            classify_lines(lines, header=header, allow_extra_fields=allow_extra_fields)
        )
        return accepted_trips(classified, keep)
    df, is_header = _with_headers(lines, header)
    pattern = TRIP_LINE_PATTERN_EXTRA if allow_extra_fields else TRIP_LINE_PATTERN
    head3 = F.split(F.col("line"), ",", 4)
    ok = (
        (F.col("line") != "")
        & ~is_header
        & F.col("line").rlike(pattern)
        & F.get(head3, 1).try_cast("timestamp_ntz").isNotNull()
        & F.get(head3, 2).try_cast("timestamp_ntz").isNotNull()
    )
    fields = F.split(F.col("line"), ",", -1)
    return df.where(ok).select(
        "source_file",
        "line_no",
        F.get(fields, PICKUP_FIELD).try_cast("timestamp_ntz").alias("pickup_ts"),
        F.get(fields, DROPOFF_FIELD).try_cast("timestamp_ntz").alias("dropoff_ts"),
        F.get(fields, PICKUP_ZONE_FIELD).try_cast("int").alias("pickup_id"),
        F.get(fields, DROPOFF_ZONE_FIELD).try_cast("int").alias("dropoff_id"),
        F.get(fields, AMOUNT_FIELD).try_cast(AMOUNT_TYPE).alias("total_amount"),
        *keep,
    )


def sampled_lines(lines: DataFrame, fraction: float) -> DataFrame:
    """A part of the lines, chosen by a hash of file and line number, with line 1 of every file.

    Line 1 is the file's header, so parsing the sample gives each trip with probability ``fraction``.
    """
    chosen = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(1_000_000)) < round(fraction * 1_000_000)
    return lines.where(chosen | (F.col("line_no") == 1))


def read_trip_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of trip file lines (``source_file, line_no, landed_at, value``) with its declared schema."""
    return spark.read.schema(TRIP_LINE_SCHEMA).parquet(path)


INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
        T.StructField("pickup_id", T.IntegerType()),
        T.StructField("dropoff_id", T.IntegerType()),
        T.StructField("total_amount", AMOUNT_TYPE),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def write_ingested(classified: DataFrame, path: str) -> None:
    """Write trips and rejected lines in one pass, as one table partitioned by ``reason``.

    Trips go to ``reason=accepted`` (typed columns, no line text); every
    malformed line goes to the folder of its reason with its text. Blank and
    header lines are left out. One scan and one write serve both outputs.
    """
    out = classified.where(F.col("reason").isNull() | F.col("reason").isin(*MALFORMED_REASONS)).select(
        "source_file",
        "line_no",
        "pickup_ts",
        "dropoff_ts",
        "pickup_id",
        "dropoff_id",
        "total_amount",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason"),
    )
    out.write.mode("overwrite").partitionBy("reason").parquet(path)


def read_ingested_trips(spark: SparkSession, path: str) -> DataFrame:
    """The typed trips of an ingested table (its ``reason=accepted`` part)."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(path).where(F.col("reason") == "accepted").select(*TRIP_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of an ingested table, with file, line number, reason and text."""
    df = spark.read.schema(INGESTED_SCHEMA).parquet(path)
    return df.where(F.col("reason") != "accepted").select("source_file", "line_no", "reason", "line")


def read_trip_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw trip files read as text: ``source_file, line_no, value``, one row per line.

    Files are split across tasks like any text input; Spark's reader ends
    lines at ``\n``, ``\r`` or ``\r\n``. Line numbers are not known
    without a sequential pass per file, so ``line_no`` is null and headers
    are recognised by their text (see ``text_file_headers``). ``block_start`` and ``row`` tell
    where a line was read.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row"),
    )


def text_file_headers(lines: DataFrame) -> DataFrame:
    """The header of each text file: its first line, unless that is a trip (``source_file, file_header``).

    ``lines`` come from ``read_trip_text_files``. Rows of a partition are in file order, and only
    the part of a file that begins at its first byte holds its first line.
    """
    firsts = (
        lines.where("block_start = 0")
        .groupBy("source_file")
        .agg(F.min_by("value", "row").alias("value"))
        .withColumn("line_no", F.lit(None).cast("long"))
    )
    trips = parse_trips(firsts, header="").select("source_file")
    return firsts.join(trips, "source_file", "left_anti").select(
        "source_file", strip_carriage_return("value").alias("file_header")
    )
