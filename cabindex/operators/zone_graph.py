"""The zone graph: zones as nodes, directed routes that carried trips as edges.

Trips are first reduced to weighted edges, one row per directed route,
with a hash aggregate. The graph is then bounded by the zone key space (a
few hundred zones), independent of the trip count. Both algorithms iterate
as DataFrame joins and aggregates over those edges; the iterated state is
checkpointed to the shared checkpoint folder at intervals, so the lineage
stays short and a lost executor recomputes a few rounds, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import trip_minutes
from cabindex.operators.route_index import complete_trips
from cabindex.session import checkpoint_root

DAMPING = 0.85
# Stop once no rank moves by more than this over CHECKPOINT_EVERY rounds; ranks sum to 1.
RANK_TOLERANCE = 1e-12
MAX_RANK_ROUNDS = 500
# Rounds chained in one plan between checkpoints of the ranks.
CHECKPOINT_EVERY = 20


def route_edges(trips: DataFrame) -> DataFrame:
    """Weighted directed edges ``src, dst, weight`` (trips from src to dst, self-trips included)."""
    t = complete_trips(trips)
    return t.groupBy(F.col("pickup_id").alias("src"), F.col("dropoff_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _cut_lineage(df: DataFrame) -> DataFrame:
    # Make sure the session names a checkpoint folder before checkpointing.
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _rank_round(ranks: DataFrame, norm: DataFrame, n: int, damping: float) -> DataFrame:
    """One round of ``y(v) = (1 - d) / N + d * sum(y(u) * p(u, v))``.

    Mass reaching a dangling node leaves the vector here; spreading it
    evenly instead would only rescale the fixed point, so the ranks are the
    fixed point divided by its sum. A round is then one join and one
    aggregate with no global sum. ``norm`` holds a zero-weight self edge
    for every node, so every node gets a row without a join against the
    node list.
    """
    return (
        norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
        .groupBy(F.col("dst").alias("node"))
        .agg((F.lit((1.0 - damping) / n) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
    )


def flow_rank(
    edges: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
    max_rounds: int = MAX_RANK_ROUNDS,
) -> DataFrame:
    """Stationary visit share of a random rider following trip counts (PageRank with dangling nodes).

    ``rank(v) = (1 - d) / N + d * (sum over u with out-weight W(u) > 0 of
    rank(u) * w(u, v) / W(u) + sum over dangling u of rank(u) / N)``,
    solved by power iteration from the uniform vector. Raises RuntimeError if the
    ranks have not settled after ``max_rounds``.
    """
    spark = edges.sparkSession
    edges = _cut_lineage(edges)
    nodes = _cut_lineage(_nodes(edges))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "zone_id int, rank double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = _cut_lineage(
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p")))
    )
    ranks = _cut_lineage(nodes.withColumn("rank", F.lit(1.0 / n)))
    done = 0
    while done < max_rounds:
        start = ranks
        for _ in range(min(CHECKPOINT_EVERY, max_rounds - done)):
            ranks = _rank_round(ranks, norm, n, damping)
            done += 1
        ranks = _cut_lineage(ranks)
        moved = (
            ranks.join(start.withColumnRenamed("rank", "_before"), "node")
            .agg(F.max(F.abs(F.col("rank") - F.col("_before"))))
            .first()[0]
        )
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {moved} after {max_rounds} rounds")
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select(F.col("node").cast("int").alias("zone_id"), (F.col("rank") / total).alias("rank"))


def hops_from(edges: DataFrame, start: int) -> DataFrame:
    """Least number of edges from ``start`` to every reachable node (breadth-first search).

    Each round joins the frontier with the edges and keeps nodes not yet
    seen; it ends when the frontier is empty, after at most the graph's
    diameter plus one rounds. ``start`` itself has 0 hops when it is a node.
    """
    links = _cut_lineage(edges.select("src", "dst").distinct())
    seen = _cut_lineage(_nodes(links).where(F.col("node") == start).select("node", F.lit(0).alias("hops")))
    frontier = seen
    hop = 0
    while frontier.limit(1).count() > 0:
        hop += 1
        reached = (
            frontier.select(F.col("node").alias("src"))
            .join(links, "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(seen, "node", "left_anti")
        )
        frontier = _cut_lineage(reached.select("node", F.lit(hop).alias("hops")))
        seen = _cut_lineage(seen.unionByName(frontier))
    return seen.select(F.col("node").cast("int").alias("zone_id"), F.col("hops").cast("int").alias("hops"))


def fastest_ways(trips: DataFrame, *, least_trips: int = 2, change_minutes: int = 5) -> DataFrame:
    """The fastest way from each zone to every other one, over any number of legs.

    A leg takes the average minutes of its route's trips, to the second; routes with fewer than
    ``least_trips`` trips are no legs, and nor are trips that end before they begin. Each change of cab
    takes ``change_minutes``. Returns ``pickup_id, dropoff_id, minutes, legs, direct_minutes`` (null
    without a direct leg) for zones with a way between them.

    Each round adds one leg to the ways that the round before it found. There are as many ways as
    pairs of zones at most, however many trips.
    """
    driven = complete_trips(trips).where("dropoff_ts > pickup_ts AND pickup_id != dropoff_id")
    legs = (
        driven.groupBy("pickup_id", "dropoff_id")
        .agg(F.count("*").alias("n"), F.sum(trip_minutes("pickup_ts", "dropoff_ts")).alias("minutes"))
        .where(F.col("n") >= least_trips)
    )
    # Whole seconds add up exactly, so the rounds end once nothing is faster.
    seconds = F.round(60 * F.col("minutes") / F.col("n")).cast("long")
    leg = F.struct(seconds.alias("seconds"), F.lit(1).alias("legs"))
    direct = _cut_lineage(legs.select("pickup_id", "dropoff_id", leg.alias("way")))
    onward = direct.select(F.col("pickup_id").alias("change"), F.col("dropoff_id").alias("to"), F.col("way").alias("next"))
    longer_way = F.struct(
        (F.col("way.seconds") + F.col("next.seconds") + 60 * change_minutes).alias("seconds"),
        (F.col("way.legs") + 1).alias("legs"),
    )
    ways = found = direct
    while not found.isEmpty():
        longer = found.join(onward, F.col("dropoff_id") == F.col("change")).where("pickup_id != to")
        longer = longer.select("pickup_id", F.col("to").alias("dropoff_id"), longer_way.alias("way"))
        known = ways.select("pickup_id", "dropoff_id", "way", F.col("way").alias("known"))
        both = known.union(longer.withColumn("known", F.lit(None))).groupBy("pickup_id", "dropoff_id")
        ways = _cut_lineage(both.agg(F.min("way").alias("way"), F.min("known").alias("known")))
        found = ways.where("known IS NULL OR way < known").drop("known")
    return ways.join(direct.withColumnRenamed("way", "direct"), ["pickup_id", "dropoff_id"], "left").select(
        "pickup_id",
        "dropoff_id",
        (F.col("way.seconds") / 60).alias("minutes"),
        "way.legs",
        (F.col("direct.seconds") / 60).alias("direct_minutes"),
    )
