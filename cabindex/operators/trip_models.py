"""Learned views of trips: back-off predictors, anomaly scores, zone clusters, sampled index previews.

``BackoffModel``         predicts a trip measure from weekday, hour and both zones
``fare_anomaly_scores``  robust scores of how unusual a trip's amount and minutes are
``zone_clusters``        k-means over each zone's weekly pickup profile
``sampled_index``        route index averages from a Bernoulli sample, with standard errors

The predictor is the index idea made robust for sparse keys: a mean per
index key, shrunk toward the mean of a coarser key (weekday and route,
then route, then pickup zone, then all trips) in proportion to how few
trips the finer key has. Training counts alike trips once and derives all levels
from these counts. Prediction joins one table per level; each is bounded by the
key space and broadcast after a check of its size, so the trips stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabindex.functions.trip_columns import hour_of_day, trip_minutes, weekday_name
from cabindex.operators.joins import bounded_broadcast
from cabindex.session import checkpoint_root

# Key columns of the back-off levels, coarsest first (the empty key is all trips).
BACKOFF_LEVELS = [
    [],
    ["pickup_id"],
    ["pickup_id", "dropoff_id"],
    ["weekday", "pickup_id", "dropoff_id"],
    ["weekday", "hour", "pickup_id", "dropoff_id"],
]
# Weight of the coarser estimate, in trips: a key with this many trips is halfway between.
PRIOR_TRIPS = 5.0
# One trip in HOLDOUT_BUCKETS goes to the evaluation set, chosen by a hash of its id.
HOLDOUT_BUCKETS = 5
MODEL_FEATURES = ["weekday", "hour", "pickup_id", "dropoff_id"]
# Tables with a row for each key are broadcast up to this many rows, some hundred megabytes.
MAX_BROADCAST_KEYS = 2_000_000
# Pseudo-pickups of the all-zone profile blended into each zone's weekly profile.
PROFILE_PRIOR_PICKUPS = 50.0


def model_rows(feed: DataFrame) -> DataFrame:
    """Trips of a typed feed as model rows: id, features, minutes and amount (incomplete rows dropped)."""
    rows = feed.select(
        "trip_id",
        weekday_name("pickup_ts").alias("weekday"),
        hour_of_day("pickup_ts").alias("hour"),
        "pickup_id",
        "dropoff_id",
        trip_minutes("pickup_ts", "dropoff_ts").cast("double").alias("minutes"),
        F.col("total_amount").cast("double").alias("amount"),
    )
    return rows.dropna(subset=MODEL_FEATURES + ["minutes", "amount"])


def holdout_split(rows: DataFrame, buckets: int = HOLDOUT_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Deterministic train and held-out parts: a trip is held out when its id hashes to bucket 0."""
    bucket = F.pmod(F.xxhash64("trip_id"), F.lit(buckets))
    return rows.where(bucket != 0), rows.where(bucket == 0)


# Rollup column order: each back-off level is a prefix of it.
ROLLUP_ORDER = ["pickup_id", "dropoff_id", "weekday", "hour"]


def _level_name(key: list[str]) -> str:
    return "all" if not key else "_".join(key)


def _grouping_id(key: list[str]) -> int:
    """``grouping_id()`` of a rollup level: one bit per rollup column left out, first column highest."""
    bits = 0
    for c in ROLLUP_ORDER:
        bits = (bits << 1) | (0 if c in key else 1)
    return bits


@dataclass
class BackoffModel:
    """Per-level statistics of the target; see the module text for the estimate.

    With ``statistic="mean"`` each level keeps a count and a sum and the
    estimate is shrunk toward the coarser level. With ``"median"`` each
    level keeps a count and the median, and
    the finest level with at least ``min_support`` trips answers; medians
    minimise absolute error and ignore the extreme durations and refunds
    that distort means.
    """

    target: str
    statistic: str
    levels: list[tuple[list[str], DataFrame]]
    prior_trips: float = PRIOR_TRIPS
    min_support: int = 30

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        target: str,
        *,
        statistic: str = "median",
        prior_trips: float = PRIOR_TRIPS,
        min_support: int = 30,
    ) -> "BackoffModel":
        if statistic not in ("mean", "median"):
            raise ValueError(f"statistic must be 'mean' or 'median', not {statistic!r}")
        n = F.col("_trips")
        value = F.sum(F.col(target) * n) if statistic == "mean" else F.percentile(target, 0.5, n)
        # The levels are the prefixes of one rollup, so a single scan computes them all. A rollup copies
        # its rows for each level, so alike trips are counted first. The
        # result, bounded by the key space, is read once per level, so it is checkpointed.
        checkpoint_root(rows.sparkSession)
        rolled = (
            rows.groupBy(*ROLLUP_ORDER, target)
            .agg(F.count(F.lit(1)).alias("_trips"))
            .rollup(*ROLLUP_ORDER)
            .agg(F.sum(n).cast("double").alias("_n"), value.cast("double").alias("_v"), F.grouping_id().alias("_level"))
            .checkpoint(eager=True)
        )
        levels = []
        for key in BACKOFF_LEVELS:
            name = _level_name(key)
            level = rolled.where(F.col("_level") == F.lit(_grouping_id(key))).select(
                *key, F.col("_n").alias(f"n_{name}"), F.col("_v").alias(f"v_{name}")
            )
            levels.append((key, level))
        return cls(target, statistic, levels, prior_trips, min_support)

    def predict(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        """Add the estimate, ``baseline`` (the statistic over all training trips) and
        ``support`` (training trips behind the finest key that has any)."""
        out = rows
        estimate: Column | None = None
        baseline: Column | None = None
        support: Column = F.lit(0.0)
        drop: list[str] = []
        for key, agg in self.levels:
            name = _level_name(key)
            if key:
                out = out.join(bounded_broadcast(agg, MAX_BROADCAST_KEYS), key, "left")
                n = F.coalesce(F.col(f"n_{name}"), F.lit(0.0))
                v = F.col(f"v_{name}")
                drop += [f"n_{name}", f"v_{name}"]
            else:
                # The level of all trips is one row: read it as scalar subqueries.
                n = agg.select(f"n_{name}").scalar()
                v = agg.select(f"v_{name}").scalar()
            if self.statistic == "mean":
                s = F.coalesce(v, F.lit(0.0))
                if estimate is None:
                    estimate = s / n
                    baseline = estimate
                else:
                    estimate = (s + F.lit(self.prior_trips) * estimate) / (n + F.lit(self.prior_trips))
            else:
                if estimate is None:
                    estimate = v
                    baseline = v
                else:
                    estimate = F.when(n >= F.lit(float(self.min_support)), v).otherwise(estimate)
            support = F.when(n > 0, n).otherwise(support)
        return (
            out.withColumn(output, estimate)
            .withColumn("baseline", baseline)
            .withColumn("support", support.cast("long"))
            .drop(*drop)
        )


def evaluate(predictions: DataFrame, actual: str, predicted: str = "prediction") -> DataFrame:
    """Held-out accuracy: rows, mean absolute and root mean squared error of the model and of the
    training mean (``baseline``) for comparison."""
    e = F.col(predicted) - F.col(actual)
    b = F.col("baseline") - F.col(actual)
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(b)).alias("baseline_mae"),
        F.sqrt(F.avg(b * b)).alias("baseline_rmse"),
    )


# Spread of amounts (in money) and minutes that trips of any group are taken to have at least.
LEAST_SPREAD = 1.0


def _group_stats(rows: DataFrame, key: list[str], i: int) -> DataFrame:
    med = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias(f"n{i}"),
        F.percentile_approx("amount", 0.5, 1000).alias(f"ma{i}"),
        F.percentile_approx("minutes", 0.5, 1000).alias(f"mm{i}"),
    )
    mad = med.select(*key)
    for value, centre, spread in (("amount", f"ma{i}", f"da{i}"), ("minutes", f"mm{i}", f"dm{i}")):
        # Counted per value first, so a busy group sends its different values and not its trips.
        counted = rows.groupBy(*key, value).agg(F.count(F.lit(1)).alias("n")).join(med.select(*key, centre), key)
        distance = F.abs(F.col(value) - F.col(centre)).cast("double")
        mad = mad.join(counted.groupBy(*key).agg(F.percentile(distance, 0.5, F.col("n")).alias(spread)), key, "left")
    return med.join(mad, key, "left")


def fare_anomaly_scores(rows: DataFrame, *, min_group_trips: int = 5) -> DataFrame:
    """Per trip: robust z-scores of amount and minutes against its route and hour.

    The centre is the median and the spread 1.4826 times the median absolute
    deviation of the trip's (route, hour) group; groups with fewer than
    ``min_group_trips`` trips use the route's, and routes that small use
    all trips'. Medians come from bounded-size quantile sketches. ``score``
    is the larger of the two scores, and ``flagged`` marks scores above 5.
    """
    # Every statistic below reads the trips again; materialise them once so the
    # work that produced them (such as picking current versions) is not repeated.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    levels = [["pickup_id", "dropoff_id", "hour"], ["pickup_id", "dropoff_id"]]
    out = rows
    for i, key in enumerate(levels):
        stats = _group_stats(rows, key, i).checkpoint(eager=True)
        out = out.join(bounded_broadcast(stats, MAX_BROADCAST_KEYS), key, "left")
    # All trips: one row of statistics, read as scalar subqueries.
    g = len(levels)
    ma_all = rows.agg(F.percentile_approx("amount", 0.5, 1000)).scalar()
    mm_all = rows.agg(F.percentile_approx("minutes", 0.5, 1000)).scalar()
    da_all = rows.agg(F.percentile_approx(F.abs(F.col("amount") - ma_all), 0.5, 1000)).scalar()
    dm_all = rows.agg(F.percentile_approx(F.abs(F.col("minutes") - mm_all), 0.5, 1000)).scalar()
    overall = {"ma": ma_all, "mm": mm_all, "da": da_all, "dm": dm_all}

    def pick(prefix: str) -> Column:
        c = overall[prefix]
        for i in reversed(range(g)):
            c = F.when(F.col(f"n{i}") >= min_group_trips, F.col(f"{prefix}{i}")).otherwise(c)
        return c

    def robust_z(value: str, centre: Column, spread: Column) -> Column:
        scale = F.greatest(spread * F.lit(1.4826), F.lit(LEAST_SPREAD))
        return F.abs(F.col(value) - centre) / scale

    scored = out.select(
        "trip_id",
        "weekday",
        "hour",
        "pickup_id",
        "dropoff_id",
        "minutes",
        "amount",
        robust_z("amount", pick("ma"), pick("da")).alias("amount_score"),
        robust_z("minutes", pick("mm"), pick("dm")).alias("duration_score"),
    )
    return scored.withColumn("score", F.greatest("amount_score", "duration_score")).withColumn(
        "flagged", F.col("score") > 5
    )


SLOTS = 7 * 24


def weekly_profiles(rows: DataFrame, prior_pickups: float = PROFILE_PRIOR_PICKUPS) -> DataFrame:
    """Per pickup zone: ``pickups`` and ``profile``, its share of pickups in each of the 168
    weekday-hour slots (Monday 00 first).

    Each zone's shares are blended with the all-zone shares as if
    ``prior_pickups`` extra pickups followed the all-zone profile, so a zone
    with a handful of pickups is not read as a spiky profile of its own.
    Trips are counted once per (zone, slot); that table is bounded by zones
    times 168 and is checkpointed, so the trips are read once.
    """
    from cabindex.functions.trip_columns import weekday_number
    from cabindex.session import checkpoint_root

    slot = ((weekday_number("weekday") - 1) * 24 + F.col("hour")).alias("slot")
    checkpoint_root(rows.sparkSession)
    counts = rows.groupBy("pickup_id", slot).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    # The all-zone profile is 168 numbers whatever the data size; fetch it once.
    slot_totals = {int(r["slot"]): int(r["n"]) for r in counts.groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    total = float(sum(slot_totals.values())) or 1.0
    overall = F.array(*[F.lit(slot_totals.get(i, 0) / total) for i in range(SLOTS)])
    per_zone = counts.groupBy("pickup_id").agg(
        F.sum("n").alias("pickups"), F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("_m")
    )
    prior = F.lit(prior_pickups)
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda i: (F.coalesce(F.element_at("_m", i), F.lit(0)) + prior * F.element_at(overall, i + 1))
        / (F.col("pickups") + prior),
    )
    return per_zone.select("pickup_id", "pickups", profile.alias("profile"))


def zone_clusters(rows: DataFrame, *, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by weekly profile with k-means; one row per zone with its cluster.

    ``peak_slot`` names the weekday and hour with the largest share of the
    zone's pickups, and ``distance`` is the distance to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    from cabindex.functions.trip_columns import WEEKDAY_NAMES

    prof = weekly_profiles(rows)
    feats = prof.withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    clustered = model.transform(feats)
    centres = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])
    centre = F.element_at(centres, F.col("cluster") + 1)
    dist = F.sqrt(
        F.aggregate(F.zip_with("profile", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
    )
    peak = F.array_position("profile", F.array_max("profile")) - 1
    days = F.array(*[F.lit(d) for d in WEEKDAY_NAMES])
    return clustered.select(
        F.col("pickup_id").alias("zone_id"),
        F.col("cluster").cast("int"),
        "pickups",
        F.concat_ws(" ", F.element_at(days, (peak / 24).cast("int") + 1), F.lpad((peak % 24).cast("string"), 2, "0")).alias(
            "peak_slot"
        ),
        dist.alias("distance"),
    )


# Sampled trips from which on a key's own spread is used for its standard errors.
OWN_SPREAD_TRIPS = 10


def sampled_index(sample: DataFrame, *, fraction: float) -> DataFrame:
    """Route index averages estimated from a random sample of trips, with standard errors.

    ``sample`` holds each trip with probability ``fraction``. Per key: sampled trips,
    the sample means, their standard errors (standard deviation over the square root of
    the sampled trips) and the estimated number of trips. Keys with few sampled trips
    take the standard deviation of all sampled trips, so each row states an error.
    """
    feats = sample.select(
        weekday_name("pickup_ts").alias("weekday"),
        hour_of_day("pickup_ts").alias("hour"),
        "pickup_id",
        "dropoff_id",
        trip_minutes("pickup_ts", "dropoff_ts").cast("double").alias("minutes"),
        F.col("total_amount").cast("double").alias("amount"),
    ).dropna()
    agg = feats.groupBy(*MODEL_FEATURES).agg(
        F.count(F.lit(1)).alias("sampled_trips"),
        F.avg("minutes").alias("average_duration"),
        F.avg("amount").alias("average_amount"),
        F.stddev_samp("minutes").alias("minutes_spread"),
        F.stddev_samp("amount").alias("amount_spread"),
    )
    root_n = F.sqrt(F.col("sampled_trips").cast("double"))

    def error(value: str) -> Column:
        overall = feats.agg(F.coalesce(F.stddev_samp(value), F.lit(0.0))).scalar()
        own = F.col("sampled_trips") >= OWN_SPREAD_TRIPS
        return F.when(own, F.col(f"{value}_spread")).otherwise(overall) / root_n

    return agg.select(
        *MODEL_FEATURES,
        "sampled_trips",
        (F.col("sampled_trips") / F.lit(fraction)).alias("estimated_trips"),
        "average_duration",
        "average_amount",
        error("minutes").alias("duration_stderr"),
        error("amount").alias("amount_stderr"),
    )
