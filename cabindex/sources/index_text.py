"""Route index as text: the nested and pair layouts, export and import.

Two text layouts hold one index row per line:

nested  ``(('monday', '00', '41', '24'), (3.5, 6.3))``
pair    ``('monday', '00', '41', '24') (3.5, 6.3)``

Some writers print each mean as ``np.float64(3.5)`` and may end a pair
line with a tab. Import trims trailing spaces and tabs and accepts exactly
those two shapes; everything else is malformed and dropped. Both directions
are row-wise projections over text lines, so they scale with the index and
run with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import two_digit_hour
from cabindex.operators.route_index import INDEX_COLUMNS

# A number written as decimal or exponent text, for example 3.5, -2, 1e+16.
NUMBER_TEXT = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A mean: a number, optionally wrapped as np.float64(...).
MEAN_TEXT = rf"(?:np\.float64\({NUMBER_TEXT}\)|{NUMBER_TEXT})"
KEY_TEXT = r"\('([a-z]+)', '([0-9]{2})', '([0-9]+)', '([0-9]+)'\)"

IMPORTED_COLUMNS = ["source_file", "line_no"] + INDEX_COLUMNS


def trim_index_line(value: str | Column) -> Column:
    """Line text without trailing spaces and tabs."""
    v = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(v, r"[ \t]+\z", "")


# Either layout, as one pattern: a line is checked with a single match.
INDEX_LINE = rf"^(?:\({KEY_TEXT}, \(({MEAN_TEXT}), ({MEAN_TEXT})\)\)|{KEY_TEXT} \(({MEAN_TEXT}), ({MEAN_TEXT})\))\z"


def classify_index_lines(lines: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the decoded index columns to rows of index text (``value``).

    A well-formed line, stripped of its quotes, parentheses and
    ``np.float64`` wrappers, is six tokens separated by ``", "`` or ``" "``:
    weekday, hour, both zones and both means.
    """
    df = lines.withColumn("_line", trim_index_line("value")).withColumn("well_formed", F.col("_line").rlike(INDEX_LINE))
    bare = F.regexp_replace(F.col("_line"), r"np\.float64\(|[()']", "")
    df = df.withColumn("_tok", F.when(F.col("well_formed"), F.split(bare, ", | ", -1)))

    def tok(i: int) -> Column:
        return F.get(F.col("_tok"), i)

    return df.select(
        *lines.columns,
        "well_formed",
        tok(0).alias("weekday"),
        tok(1).try_cast("int").alias("hour"),
        tok(2).try_cast("int").alias("pickup_id"),
        tok(3).try_cast("int").alias("dropoff_id"),
        tok(4).try_cast("double").alias("average_duration"),
        tok(5).try_cast("double").alias("average_amount"),
    )


def import_index_lines(lines: DataFrame) -> DataFrame:
    """Typed index rows of every well-formed line (``source_file, line_no`` kept); repeats kept."""
    return classify_index_lines(lines).where(F.col("well_formed")).select(*IMPORTED_COLUMNS)


def distinct_index(imported: DataFrame) -> DataFrame:
    """One row per key from imported lines (repeated lines collapse)."""
    return imported.select(*INDEX_COLUMNS).dropDuplicates(INDEX_COLUMNS)


def read_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a text index folder as ``source_file, line_no, value`` rows.

    Line numbers are not needed to decode the index, so they are null here;
    files written by ``export_index_text`` have one row per line.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value"),
    )


def mean_text(value: str | Column) -> Column:
    """A double as number text in the style Python prints (``3.5``, ``1e+16``)."""
    v = F.col(value) if isinstance(value, str) else value
    s = v.cast("string")
    s = F.regexp_replace(s, r"E([0-9])", "e+$1")
    return F.regexp_replace(s, r"E-", "e-")


def nested_lines(index: DataFrame) -> DataFrame:
    """Each index row as one nested-layout line, in column ``line``."""
    return index.select(
        F.format_string(
            "(('%s', '%s', '%s', '%s'), (%s, %s))",
            "weekday",
            two_digit_hour("hour"),
            F.col("pickup_id").cast("string"),
            F.col("dropoff_id").cast("string"),
            mean_text("average_duration"),
            mean_text("average_amount"),
        ).alias("line")
    )


def pair_lines(index: DataFrame) -> DataFrame:
    """Each index row as one pair-layout line (no trailing tab), in column ``line``."""
    return index.select(
        F.format_string(
            "('%s', '%s', '%s', '%s') (%s, %s)",
            "weekday",
            two_digit_hour("hour"),
            F.col("pickup_id").cast("string"),
            F.col("dropoff_id").cast("string"),
            mean_text("average_duration"),
            mean_text("average_amount"),
        ).alias("line")
    )


def export_index_text(index: DataFrame, path: str, *, layout: str = "nested") -> None:
    """Write the index as text lines in the ``nested`` or ``pair`` layout, replacing ``path``."""
    if layout == "nested":
        lines = nested_lines(index)
    elif layout == "pair":
        lines = pair_lines(index)
    else:
        raise ValueError(f"layout must be 'nested' or 'pair', not {layout!r}")
    lines.write.mode("overwrite").text(path)


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text export folder, in column ``line``."""
    return spark.read.text(path).select(F.col("value").alias("line"))
