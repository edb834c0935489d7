"""Text index jobs: import an index saved earlier as text, export as text, compare and rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.operators.lookup import lookup_many
from cabindex.operators.route_index import KEY
from cabindex.plans.index_jobs import built_index
from cabindex.plans.lookup_jobs import VALID_REQUEST_KEYS_SQL
from cabindex.plans.trip_sql import ROUTE_INDEX_SQL
from cabindex.session import work_dir
from cabindex.sources.index_store import read_index, write_index
from cabindex.sources.index_text import (
    classify_index_lines,
    distinct_index,
    export_index_text,
    import_index_lines,
    read_exported_lines,
)
from cabindex.sources.requests import valid_request_keys
from cabindex.sources.tables import read_table

# Relative difference above which two averages count as changed.
CHANGE_TOLERANCE = 1e-9


def _index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_lines")


def index_text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every well-formed line of a saved text index, repeats kept."""
    return import_index_lines(_index_lines(spark, data_dir))


# A number as decimal or exponent text, optionally wrapped as np.float64(...).
_NUM = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_MEAN = rf"(?:np\.float64\({_NUM}\)|{_NUM})"
_KEY = r"\('([a-z]+)', '([0-9]{2})', '([0-9]+)', '([0-9]+)'\)"
_NESTED = rf"\({_KEY}, \(({_MEAN}), ({_MEAN})\)\)"
_PAIR = rf"{_KEY} \(({_MEAN}), ({_MEAN})\)"


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_GROUPS = "['w', 'h', 'p', 'd', 'a', 'b']"

INDEX_TEXT_IMPORT_SQL = rf"""
WITH t AS (SELECT source_file, line_no, regexp_replace(value, '[ \t]+$', '') AS line FROM index_lines),
m AS (
  SELECT source_file, line_no,
         CASE WHEN regexp_full_match(line, {_lit(_NESTED)}) THEN regexp_extract(line, {_lit('^' + _NESTED + '$')}, {_GROUPS})
              WHEN regexp_full_match(line, {_lit(_PAIR)}) THEN regexp_extract(line, {_lit('^' + _PAIR + '$')}, {_GROUPS})
         END AS g
  FROM t)
SELECT source_file, line_no, g.w AS weekday, CAST(g.h AS INTEGER) AS hour, TRY_CAST(g.p AS INTEGER) AS pickup_id,
       TRY_CAST(g.d AS INTEGER) AS dropoff_id,
       CAST(regexp_replace(g.a, '^np\.float64\((.*)\)$', '\1') AS DOUBLE) AS average_duration,
       CAST(regexp_replace(g.b, '^np\.float64\((.*)\)$', '\1') AS DOUBLE) AS average_amount
FROM m WHERE g IS NOT NULL
"""


def index_import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part file of the saved text index: lines, well-formed lines and malformed lines."""
    classified = classify_index_lines(_index_lines(spark, data_dir))
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("well_formed").cast("long")).alias("well_formed"),
        F.sum((~F.col("well_formed")).cast("long")).alias("malformed"),
    )


INDEX_IMPORT_REJECTS_SQL = f"""
WITH w AS (SELECT source_file, count(*) AS n FROM ({INDEX_TEXT_IMPORT_SQL}) i GROUP BY source_file)
SELECT l.source_file, count(*) AS lines, CAST(coalesce(any_value(w.n), 0) AS BIGINT) AS well_formed,
       CAST(count(*) - coalesce(any_value(w.n), 0) AS BIGINT) AS malformed
FROM index_lines l LEFT JOIN w USING (source_file) GROUP BY l.source_file
"""


def request_lookup_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests answered from the distinct rows of the saved text index."""
    old = distinct_index(index_text_import(spark, data_dir))
    return lookup_many(old, valid_request_keys(read_table(spark, data_dir, "route_requests")))


DISTINCT_TEXT_INDEX_SQL = f"""
SELECT DISTINCT weekday, hour, pickup_id, dropoff_id, average_duration, average_amount FROM ({INDEX_TEXT_IMPORT_SQL}) i
"""

REQUEST_LOOKUP_TEXT_INDEX_SQL = f"""
SELECT r.request_id, r.weekday, r.hour, r.pickup_id, r.dropoff_id, i.average_duration, i.average_amount
FROM ({VALID_REQUEST_KEYS_SQL}) r JOIN ({DISTINCT_TEXT_INDEX_SQL}) i USING (weekday, hour, pickup_id, dropoff_id)
"""


def _export(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    out = work_dir(spark, f"index-text-{layout}")
    export_index_text(built_index(spark, data_dir), out, layout=layout)
    return read_exported_lines(spark, out)


def index_text_export_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route index written as nested-layout text and read back as lines."""
    return _export(spark, data_dir, "nested")


def index_text_export_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route index written as pair-layout text and read back as lines."""
    return _export(spark, data_dir, "pair")


def index_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys added, removed or changed between the saved text index and a fresh build.

    A full outer join on the key: both sides have at most one row per key
    (the key space is bounded), so the join is one shuffle of index rows.
    """
    old = distinct_index(index_text_import(spark, data_dir)).select(
        *KEY, F.col("average_duration").alias("old_duration"), F.col("average_amount").alias("old_amount")
    )
    new = built_index(spark, data_dir).select(
        *KEY, F.col("average_duration").alias("new_duration"), F.col("average_amount").alias("new_amount")
    )
    both = old.withColumn("_in_old", F.lit(True)).join(new.withColumn("_in_new", F.lit(True)), KEY, "full_outer")

    def differs(a: str, b: str):
        scale = F.greatest(F.abs(F.col(a)), F.abs(F.col(b)))
        return F.abs(F.col(a) - F.col(b)) > F.lit(CHANGE_TOLERANCE) * scale

    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(differs("old_duration", "new_duration") | differs("old_amount", "new_amount"), F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(*KEY, "change", "old_duration", "old_amount", "new_duration", "new_amount")
    )


INDEX_CHANGE_REPORT_SQL = f"""
WITH o AS ({DISTINCT_TEXT_INDEX_SQL}), n AS ({ROUTE_INDEX_SQL}),
j AS (
  SELECT coalesce(o.weekday, n.weekday) AS weekday, coalesce(o.hour, n.hour) AS hour,
         coalesce(o.pickup_id, n.pickup_id) AS pickup_id, coalesce(o.dropoff_id, n.dropoff_id) AS dropoff_id,
         o.weekday IS NOT NULL AS in_old, n.weekday IS NOT NULL AS in_new,
         o.average_duration AS old_duration, o.average_amount AS old_amount,
         n.average_duration AS new_duration, n.average_amount AS new_amount
  FROM o FULL OUTER JOIN n ON o.weekday = n.weekday AND o.hour = n.hour AND o.pickup_id = n.pickup_id
                          AND o.dropoff_id = n.dropoff_id),
c AS (
  SELECT *, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
    WHEN abs(old_duration - new_duration) > 1e-9 * greatest(abs(old_duration), abs(new_duration))
      OR abs(old_amount - new_amount) > 1e-9 * greatest(abs(old_amount), abs(new_amount)) THEN 'changed' END AS change
  FROM j)
SELECT weekday, hour, pickup_id, dropoff_id, change, old_duration, old_amount, new_duration, new_amount
FROM c WHERE change IS NOT NULL
"""


def route_index_rebuild_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved text index and save it as the typed, weekday-partitioned index table."""
    out = work_dir(spark, "route-index-from-text")
    write_index(distinct_index(index_text_import(spark, data_dir)), out)
    return read_index(spark, out)


ROUTE_INDEX_REBUILD_FROM_TEXT_SQL = DISTINCT_TEXT_INDEX_SQL
