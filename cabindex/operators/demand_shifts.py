"""Days on which a zone's demand rose or fell for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A level must last for this many days to count as one.
LEAST_DAYS = 7
# How much more likely (as a logarithm) the days must be with a shift than without it. At 12, some
# hundred zones without a shift give a false one in about one of fifty runs.
EVIDENCE = 12.0
# Days with less than this share of the usual number of trips are outside of what the feed covers.
COVERED = 0.2

SHIFTS = "pickup_id int, shift_on date, trips_per_day_before double, trips_per_day_after double, evidence double"


def levels(trips: np.ndarray, expected: np.ndarray) -> list[int]:
    """Where the best division of a series into levels begins a new one; 0 is always first.

    ``expected`` has the weight of each day. Trips scatter around the level times the weight,
    more widely than by chance where neighbouring days do. Dynamic programming
    compares all divisions: the best one up to a day extends the best one up to some day before.
    """
    n = len(trips)
    count, weight = np.append(0, np.cumsum(trips)), np.append(0, np.cumsum(expected))
    level = count[-1] / weight[-1]
    steps = np.diff(trips / expected) ** 2 / (level * (1 / expected[1:] + 1 / expected[:-1]))
    scatter = max(1.0, float(np.median(steps)) / 0.455)  # 0.455: what chance alone gives
    best, begin = np.full(n + 1, -np.inf), np.zeros(n + 1, int)
    best[0] = 0
    for end in range(LEAST_DAYS, n + 1):
        at = np.arange(0, end - LEAST_DAYS + 1)
        own, days = count[end] - count[at], weight[end] - weight[at]
        with np.errstate(divide="ignore", invalid="ignore"):
            likely = np.where(own > 0, own * np.log(own / days), 0.0) / scatter
        score = best[at] + likely - EVIDENCE * (at > 0)
        begin[end] = at[score.argmax()]
        best[end] = score.max()
    found, end = [], n
    while end:
        end = begin[end]
        found.append(int(end))
    return found[::-1]


def shifts(trips: pd.Series, expected: pd.Series) -> list[tuple]:
    """The begin of each new level in a series by day, the trips on an average day before and after it, and the evidence."""
    if len(trips) < 2 * LEAST_DAYS:
        return []
    begins, rows = [*levels(trips.to_numpy(float), expected.to_numpy(float)), len(trips)], []
    for first, at, end in zip(begins, begins[1:], begins[2:], strict=False):
        counts = trips.iloc[first:at].sum(), trips.iloc[at:end].sum()
        days = expected.iloc[first:at].sum(), expected.iloc[at:end].sum()
        parts = [*zip(counts, days, strict=True), (sum(counts), sum(days))]
        before, after, both = (c * np.log(c / d) if c else 0.0 for c, d in parts)
        rows.append((trips.index[at], counts[0] / days[0], counts[1] / days[1], before + after - both))
    return rows


def demand_shifts(trips: DataFrame) -> DataFrame:
    """Every day from which on clearly more or fewer trips start in a zone than before.

    Returns ``pickup_id, shift_on``, the trips on an average day before and after, each up to the next
    shift, and ``evidence``: how much more likely, as a logarithm, the shift makes the counts. Days are
    weighed by what all zones usually have on that weekday, so a weekend is no shift; days that the feed
    hardly covers are left out. Spark counts the trips; a task sees one number for each day of a zone.
    """
    counts = (
        trips.where("pickup_id IS NOT NULL")
        .groupBy("pickup_id", F.to_date("pickup_ts").alias("day"))
        .agg(F.count("*").alias("trips"))
    )
    # One row for each day. A usual day is the one that an average trip is on, whatever stray dates there are.
    days = counts.groupBy("day").agg(F.sum("trips").alias("all_trips")).toPandas().sort_values("day").set_index("day")["all_trips"]
    days = days[days > COVERED * (days**2).sum() / max(days.sum(), 1)].astype(float)
    weekday = [day.weekday() for day in days.index]
    expected = days.groupby(weekday).transform("median")
    expected = expected / expected.mean()

    def of_zone(zone: pd.DataFrame) -> pd.DataFrame:
        trips = zone.set_index("day")["trips"].reindex(expected.index, fill_value=0)
        rows = [(zone["pickup_id"].iloc[0], *row) for row in shifts(trips, expected)]
        return pd.DataFrame(rows, columns=["pickup_id", "shift_on", "trips_per_day_before", "trips_per_day_after", "evidence"])

    return counts.groupBy("pickup_id").applyInPandas(of_zone, SHIFTS)
