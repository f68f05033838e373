import numpy as np
from pyspark.sql import functions as F

from quarry.operators.resampling import draws, install_rates, sample_with_replacement


def test_draws_follow_a_poisson_law(spark):
    for rate in (0.3, 1.0, 7.5):
        got = spark.range(40_000).select(draws(F.col("id"), rate=rate, seed=4).alias("n")).agg(F.avg("n"), F.var_samp("n")).first()
        assert abs(got[0] - rate) < 5 * (rate / 40_000) ** 0.5 and abs(got[1] / rate - 1) < 0.06
    assert spark.range(9).where(draws(F.col("id"), rate=0) > 0).isEmpty()


def test_a_seed_gives_the_same_rows_under_any_partitioning(spark):
    df = spark.range(4_000).withColumn("x", F.col("id") % 3)
    one = sorted(map(tuple, sample_with_replacement(df, ["id"], 1.5, seed=2).collect()))
    assert one == sorted(map(tuple, sample_with_replacement(df.repartition(7).orderBy("x"), ["id"], 1.5, seed=2).collect()))
    assert abs(len(one) - 6_000) < 400 and len(set(one)) < len(one)
    assert one != sorted(map(tuple, sample_with_replacement(df, ["id"], 1.5, seed=3).collect()))


def test_intervals_match_plain_resampling(spark):
    """Devices with one to nine impressions each; two screens, one of them null."""
    rng = np.random.default_rng(8)
    rows = [(None if d % 4 == 0 else "big", f"d{d}", int(rng.random() < (d % 10) / 12)) for d in range(800) for _ in range(1 + d % 9)]
    df = spark.createDataFrame(rows, "screen string, device_id string, label int")
    got = {r.screen: r for r in install_rates(df).collect()}
    for screen in (None, "big"):
        own = [(d, y) for s, d, y in rows if s == screen]
        names = sorted({d for d, _ in own})
        n, yes = (np.array([sum(v for e, v in pairs if e == d) for d in names]) for pairs in ([(d, 1) for d, _ in own], own))
        drawn = rng.multinomial(800, [1 / 800] * len(names) + [1 - len(names) / 800], 20_000)[:, :-1]
        low, high = np.percentile(drawn @ yes / (drawn @ n), [2.5, 97.5])
        r = got[screen]
        assert (r.devices, r.impressions, r.installs, r.rate) == (len(names), len(own), sum(yes), sum(yes) / len(own))
        assert max(abs(r.low - low), abs(r.high - high)) < (high - low) / 10
    assert set(map(tuple, install_rates(df.repartition(5)).collect())) == {tuple(r) for r in got.values()}


def test_draws_are_compiled_and_devices_stay_spread(spark):
    df = spark.range(50).select(F.lit("s").alias("screen"), F.col("id").alias("device_id"), F.lit(1).alias("label"))
    plan = install_rates(df)._jdf.queryExecution().optimizedPlan().toString()
    assert "lambda" not in plan and "RepartitionByExpression [device_id" in plan
    assert f", {spark.conf.get('spark.sql.shuffle.partitions')}" in plan.split("RepartitionByExpression", 1)[1].splitlines()[0]
