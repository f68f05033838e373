"""Indexes, counters, samples and quality measures against plain Python on small rows."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.operators import calls, ml, shop, traffic
from quarry.operators.relational import hot_keys
from quarry.plans import clickstream


def test_user_item_index_has_each_pair_on_both_sides(spark):
    rows = [("i2", "u1", "2026/12/18 9:05"), ("i1", "u1", "2026/12/18 10:00"), ("i2", "u1", "2026/12/19 0:00"),
            ("i1", "u2", "2026/12/18 9:59"), ("i3", "u2", "2026/12/18 9:59")]
    actions = spark.createDataFrame([(i, u, "click", t) for i, u, t in rows], "item_id string, user_id string, action string, vtime string")
    got = {(r.side, r.id): r.members for r in shop.user_item_index(actions).collect()}
    assert got == {("user", "u1"): ["i2", "i1"], ("user", "u2"): ["i1", "i3"],
                   ("item", "i1"): ["u2", "u1"], ("item", "i2"): ["u1"], ("item", "i3"): ["u2"]}


def test_call_counters_leave_out_types_without_calls(spark):
    rows = [("a", 0, 10), ("a", 0, None), ("a", None, 5), ("b", 2, None)]
    df = spark.createDataFrame(rows, "number string, type int, length int")
    got = {r.number: (r.counters, r.talk_seconds) for r in calls.type_counters(df).collect()}
    assert got == {"a": ({"type_0": 2, "type_null": 1}, 15), "b": ({"type_2": 1}, 0)}


def test_hash_sample_is_stable_and_near_its_share(spark):
    df = spark.range(20_000).withColumnRenamed("id", "call_id")
    first, again = ({r[0] for r in calls.hash_sample(x, "call_id", 0.1, 5).collect()} for x in (df, df.repartition(3)))
    assert first == again
    assert abs(len(first) - 2000) < 5 * math.sqrt(1800)


def test_hot_keys_come_with_their_share(spark):
    df = spark.range(100_000).select(F.when(F.col("id") % 5 == 0, "hot").when(F.col("id") % 10 == 1, "warm")
                                      .otherwise(F.concat(F.lit("k"), F.col("id") % 997)).alias("monitor_id"))
    got = [(r["rank"], r.monitor_id, r.est_share) for r in hot_keys(df, "monitor_id", 0.05, 3).orderBy("rank").collect()]
    assert [x[:2] for x in got[:2]] == [(1, "hot"), (2, "warm")] and len(got) == 3
    assert abs(got[0][2] - 0.2) < 0.02 and abs(got[1][2] - 0.1) < 0.02


def _passages(spark, cars):
    """Rows (hour, car) of two days, one passage each."""
    rows = [(f"2026-12-{18 + d}", f"2026-12-{18 + d} {h:02d}:00:00", c, "0001", 10 * h + i)
            for d in range(2) for i, (h, c) in enumerate(cars)]
    return spark.createDataFrame(rows, "date string, t string, car string, monitor_id string, speed int").select(
        F.col("date").cast("date").alias("date"), F.col("t").cast("timestamp").alias("action_time"), "car", "monitor_id", "speed")


def test_sampled_cars_fill_each_hours_quota(spark):
    # 49 cars in one hour and 1 in another: the day's quota of 49 gives quotas of 48 and 0.
    cars = [(8, f"c{i}") for i in range(49)] + [(9, "c0")]
    df = _passages(spark, cars)
    got = Counter((str(r.date), r.hour) for r in traffic.stratified_sample(df, n=98).collect())
    assert got == {("2026-12-18", 8): 49 * 49 // 50, ("2026-12-19", 8): 49 * 49 // 50}


def test_speed_quantiles_are_near_the_exact_ranks(spark):
    df = _passages(spark, [(1, f"c{i}") for i in range(200)])
    for r in traffic.speed_quantiles(df).collect():
        assert r.passages == 200 and abs(r.p50 - (10 + 100)) <= 2 and abs(r.p95 - (10 + 190)) <= 2


def test_log_lines_are_numbered_in_landing_order(spark, scratch):
    rows = [("x", f, n) for f in ("/b", "/B", "/a") for n in (2, 10, 1)] + [("x", "/a", 1)]
    spark.createDataFrame(rows, "line string, source_file string, line_no long").write.parquet(f"{scratch}/access_log.parquet")
    got = [(r.idx, r.source_file, r.line_no) for r in clickstream.index_log_lines(spark, scratch).orderBy("idx").collect()]
    assert got == [(i, *x) for i, x in enumerate(sorted({(f, n) for _, f, n in rows}))]


def test_prediction_metrics_count_every_cell(spark):
    rows = [(0, 0), (0, 2), (1, 1), (1, 1)]
    got = ml.prediction_metrics(spark.createDataFrame(rows, "label int, prediction int")).collect()
    cells = defaultdict(int, {(r.label, r.prediction): r["count"] for r in got})
    assert cells == Counter(rows)
    assert {(r.accuracy, r.mae, r.rmse) for r in got} == {(0.75, 0.5, 1.0)}
