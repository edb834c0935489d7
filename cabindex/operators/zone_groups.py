"""Groups of zones that mostly exchange trips with each other."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many zones the trips between them no longer fit one matrix on the driver.
MAX_ZONES = 5000


def grouped(flows: np.ndarray) -> np.ndarray:
    """The group of each zone, as the least number in it, from the trips between every two zones.

    ``flows`` is symmetric with an empty diagonal. The score of a grouping is its modularity: the
    share of trips within groups, less what chance would give. From single zones on, the two
    groups whose merger raises the score most are merged, then single zones move while
    that raises it. All sums are whole numbers, so ties are ties.
    """
    total = int(flows.sum())
    flows = flows.astype(np.int64 if total < 2**31 else object)
    ends, n = flows.sum(axis=1), len(flows)
    group = np.arange(n)
    between, of_group = flows.copy(), ends.copy()
    upper = np.triu(np.ones((n, n), bool), 1)
    while n:
        gain = np.where(upper, total * between - np.multiply.outer(of_group, of_group), 0)
        a, b = divmod(int(gain.argmax()), n)
        if gain[a, b] <= 0:
            break
        group[group == b] = a
        between[a] += between[b]
        between[:, a] += between[:, b]
        of_group[a] += of_group[b]
        # An empty group has no trips and so nothing to gain.
        between[b], between[:, b], of_group[b] = 0, 0, 0

    moved = True
    while moved:
        moved = False
        for zone in range(n):
            own = group[zone]
            with_group = np.zeros(n, flows.dtype)
            np.add.at(with_group, group, flows[zone])
            of_group = np.zeros(n, flows.dtype)
            np.add.at(of_group, group, ends)
            of_group[own] -= ends[zone]
            score = total * with_group - ends[zone] * of_group
            best = int(score.argmax())  # an empty group scores 0
            if score[best] > score[own]:
                group[zone], moved = best, True
    least = np.full(n, n)
    np.minimum.at(least, group, np.arange(n))
    return least[group]


def zone_exchange_groups(trips: DataFrame) -> DataFrame:
    """Zones grouped so that few trips leave a group: ``zone_id, group_id`` (the least zone in the group).

    Trips within one zone are left out. Spark counts the trips between zones; only these
    counts, whose number does not grow with the trips, are grouped on the driver.
    """
    a, b = F.least("pickup_id", "dropoff_id"), F.greatest("pickup_id", "dropoff_id")
    counts = trips.where("pickup_id != dropoff_id").groupBy(a.alias("a"), b.alias("b")).agg(F.count("*").alias("trips"))
    table = counts.limit(MAX_ZONES**2 // 2 + 1).toArrow()
    ends = np.stack([np.asarray(table["a"]), np.asarray(table["b"])])
    zones, (low, high) = np.unique(ends, return_inverse=True)
    if len(zones) > MAX_ZONES:
        raise ValueError(f"trips name over {MAX_ZONES} zones")
    flows = np.zeros((len(zones), len(zones)), np.int64)
    flows[low, high] = flows[high, low] = np.asarray(table["trips"])
    rows = zip(zones.tolist(), zones[grouped(flows)].tolist(), strict=True)
    return trips.sparkSession.createDataFrame(list(rows), "zone_id int, group_id int")
