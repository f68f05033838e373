from pyspark.sql import functions as F

from quarry.operators import relational as rel
from quarry.operators.calls import bucket_sample


def test_dense_index_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"), (F.col("id") % 3).alias("g"))
    out = rel.with_dense_index(df, [F.col("g"), F.col("v")], "idx").collect()
    assert sorted(r["idx"] for r in out) == list(range(1000))
    order = [(r["g"], r["v"]) for r in sorted(out, key=lambda r: r["idx"])]
    assert order == sorted(order)


def test_salted_aggregate_equals_plain(spark):
    df = spark.range(0, 5000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 17).cast("string")).alias("k"),
                                     F.col("id").alias("v"))
    salted = {r["k"]: (r["sum"], r["count"]) for r in rel.salted_aggregate(df, ["k"], "v").collect()}
    plain = {r["k"]: (r["s"], r["n"]) for r in df.groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("n")).collect()}
    assert salted == plain


def test_range_join_equals_between(spark):
    ranges = spark.createDataFrame([(0, 9, "a"), (10, 70000, "b"), (200000, 200000, "c")], "lo bigint, hi bigint, place string")
    pts = spark.createDataFrame([(x,) for x in [0, 9, 10, 65536, 70000, 70001, 200000, None]], "p bigint")
    got = sorted((r["p"], r["place"]) for r in rel.range_join(pts, ranges, "p", "lo", "hi").collect() if r["p"] is not None)
    assert got == [(0, "a"), (9, "a"), (10, "b"), (65536, "b"), (70000, "b"), (70001, None), (200000, "c")]


def test_cogroup_missing_side_is_empty(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    b = spark.createDataFrame([("a", 4), ("b", 5), ("d", 6)], "k string, v int")
    got = {r["k"]: (r["x"], r["y"]) for r in rel.cogroup_lists(a, b, "k", "v", "v", "x", "y").collect()}
    assert got == {"a": ([1], [4]), "b": ([2], [5]), "c": ([3], []), "d": ([], [6])}


def test_bucket_sample_example(spark):
    ages = spark.createDataFrame([(a,) for a in [11, 22, 33, 44, 55, 66, 77, 88]], "age int")
    assert sorted(r["age"] for r in bucket_sample(ages, "age", 2, 4).collect()) == [33, 77]


def test_grouping_sets_label_real_nulls_apart(spark):
    df = spark.createDataFrame([("d", None, 1), ("d", "x", 2)], "day string, platform string, v int")
    out = rel.rollup_levels(df, ["day", "platform"], [["day", "platform"], ["day"]], [F.sum("v").alias("s")]).collect()
    got = sorted(((r["platform"] or "<null>"), r["s"]) for r in out)
    assert got == [("<null>", 1), ("all", 3), ("x", 2)]
