"""Join helpers for small sides whose size must be checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A per-file table (one row per landed file) is broadcast up to this many rows:
# about 100 bytes per row, so at most a few hundred megabytes.
MAX_BROADCAST_FILES = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unmarked.

    The count stops at ``max_rows + 1``. Above the bound the planner is left
    to a shuffle join, which adaptive execution splits when skewed. Marking
    the small side explicitly matters at scale: planned from file statistics
    alone, a filtered per-file table looks as large as the table it came
    from, and a sort-merge join would shuffle the large side first.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
