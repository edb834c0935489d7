"""Strict parsing of numbers typed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, after surrounding white space is removed.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_strict_int(text: str | Column) -> Column:
    """Integer of a text, or null.

    Surrounding white space is removed; what is left must be an optional
    ``+``/``-`` sign and one or more ASCII digits that fit a 32-bit integer.
    Leading zeros are allowed. Decimals (``41.0``), words and blanks give null.
    ``try_cast`` handles the overflow case without failing the task.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    # Spark's trim removes spaces only; strip other white space too.
    t = F.regexp_replace(t, r"^\s+|\s+$", "")
    return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))
