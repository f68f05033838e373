"""Sampling with replacement, reproducible under any order and partitioning of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draws(*key: Column, rate: float = 1.0, seed: int = 1) -> Column:
    """How often a row is drawn: a Poisson number with mean ``rate`` (up to 100) that depends on ``key`` only."""
    if not 0 <= rate <= 100:
        raise ValueError("rate must be between 0 and 100")
    u = F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) / float(1 << 53)
    term = reached = math.exp(-rate)
    steps, k = [], 0
    while term > 2.0 ** -60 or k < rate:
        steps.append(reached)
        k += 1
        term *= rate / k
        reached += term
    reached_by_u = [(u >= x).cast("int") for x in steps]  # plain comparisons compile; u is computed once for all
    return sum(reached_by_u[1:], reached_by_u[0]) if rate else F.lit(0)


def sample_with_replacement(df: DataFrame, key: list[str], fraction: float, seed: int = 1) -> DataFrame:
    """About ``fraction`` times the rows of ``df``, each drawn any number of times. ``key`` tells rows apart."""
    n = draws(*[F.col(c) for c in key], rate=fraction, seed=seed)
    return df.withColumn("_drawn", F.explode(F.array_repeat(F.lit(0), n))).drop("_drawn")


def install_rates(impressions: DataFrame, resamples: int = 1000, seed: int = 1) -> DataFrame:
    """Install rate per screen with a 95% interval, from drawing devices with replacement.

    A device brings all its impressions each time it is drawn. Resample 0 is the table itself.
    Each device meets every resample, so the devices stay spread over all shuffle partitions,
    however few bytes they have.
    """
    parts = int(impressions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per = impressions.groupBy("screen", "device_id").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("yes"))
    per = per.repartition(parts, "device_id").select("*", F.explode(F.sequence(F.lit(0), F.lit(resamples))).alias("r"))
    times = F.when(F.col("r") == 0, 1).otherwise(draws(F.col("device_id"), F.col("r"), seed=seed))
    sums = per.withColumn("times", times).groupBy("screen", "r").agg(
        F.count("*").alias("devices"), F.sum(F.col("n") * F.col("times")).alias("n"),
        F.sum(F.col("yes") * F.col("times")).alias("yes")).where("n > 0")
    own, rate = F.col("r") == 0, F.col("yes") / F.col("n")
    ends = F.percentile(F.when(~own, rate), F.array(F.lit(0.025), F.lit(0.975)))
    return sums.groupBy("screen").agg(
        *[F.max(F.when(own, F.col(c))).alias(name) for c, name in (("devices", "devices"), ("n", "impressions"), ("yes", "installs"))],
        F.max(F.when(own, rate)).alias("rate"), F.get(ends, 0).alias("low"), F.get(ends, 1).alias("high"))
