import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import keyed
from quarry.operators import relational as rel
from quarry.sources import files


def test_salted_join_equals_plain_join(spark):
    big = spark.range(0, 3000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise((F.col("id") % 7).cast("string")).alias("k"),
                                      F.col("id"))
    small = spark.createDataFrame([("hot", "H")] + [(str(i), f"v{i}") for i in range(5)], "k string, v string")
    plain = big.join(small, "k")
    for hot in (None, spark.createDataFrame([("hot",)], "k string")):
        salted = rel.salted_join(big, small, ["k"], n=8, hot_keys=hot)
        assert salted.count() == plain.count()
        assert salted.select(*plain.columns).exceptAll(plain).count() == 0


def test_null_key_join_keeps_null_rows_once(spark):
    a = spark.createDataFrame([("x", 1), (None, 2), (None, 3)], "k string, a int")
    b = spark.createDataFrame([("x", "bx"), (None, "bn")], "k string, b string")
    got = sorted((r["a"], r["b"]) for r in rel.null_key_join(a, b, "k").collect())
    assert got == [(1, "bx"), (2, None), (3, None)]
    assert rel.null_key_join(a, b, "k", keep_nulls=False).count() == 1


def test_zip_rows_and_group_concat(spark):
    a = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    b = spark.createDataFrame([("c",), ("a",), ("b",)], "y string")
    got = sorted((r["x"], r["y"]) for r in rel.zip_rows(a, b, [F.col("x")], [F.col("y")]).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    df = spark.createDataFrame([("r", "0001"), ("r", "0002"), ("r", "0001")], "road string, m string")
    assert rel.group_concat_counts(df, ["road"], "m").first()["m_counts"] == "0001=2|0002=1"


def test_flatten_and_lateral_view(spark):
    df = spark.createDataFrame([(1, [("a", 1), ("b", 2)], {"k": "v"})],
                               "id int, scores array<struct<course:string,score:int>>, addr map<string,string>")
    assert rel.flatten_nested(df.drop("addr"), "scores").count() == 2
    lv = rel.lateral_view(df, ("scores", "s"), ("addr", "a")).collect()
    assert len(lv) == 2 and lv[0]["a_key"] == "k"


def test_latest_versions_hides_deleted(spark):
    c = spark.createDataFrame([("r1", 1, "a", False), ("r1", 2, "b", False), ("r1", 3, None, True), ("r1", 4, "d", False),
                               ("r2", 1, "x", False)], "row string, ts int, value string, deleted boolean")
    got = {(r["row"], r["value"]) for r in keyed.latest_versions(c, ["row"], "ts", n=2).collect()}
    assert got == {("r1", "d"), ("r2", "x")}


def test_cells_to_rows_newest_value(spark):
    cells = spark.createDataFrame([("k", "info", "age", 1, "30"), ("k", "info", "age", 2, "31"), ("k", "info", "name", 1, "z"),
                                   ("j", "info", "name", 1, "y")], "row_key string, family string, qualifier string, ts int, value string")
    got = {r["row_key"]: (r["age"], r["name"]) for r in
           keyed.cells_to_rows(cells, "row_key", {"info:age": "age", "info:name": "name"}, {"age": "int"}).collect()}
    assert got == {"k": (31, "z"), "j": (None, "y")}


def test_activity_bitmaps(spark):
    ev = spark.createDataFrame([("u1", dt.date(2027, 1, 1)), ("u1", dt.date(2027, 1, 2)), ("u2", dt.date(2027, 1, 2))],
                               "user string, day date")
    assert {r["user"] for r in keyed.activity_bitmaps(ev, "user", "day", "2027-01-01", "2027-01-02", "and").collect()} == {"u1"}
    got = {r["user"]: r["bitmap"] for r in keyed.activity_bitmaps(ev, "user", "day", "2027-01-01", "2027-01-02").collect()}
    assert got == {"u1": 3, "u2": 2}


def test_weighted_leaderboard_union_and_intersection(spark):
    b = spark.createDataFrame([("clicks", "a", 3.0), ("clicks", "b", 1.0), ("pays", "a", 1.0), ("pays", "c", 2.0)],
                              "board string, member string, score double")
    u = {r["member"]: r["score"] for r in keyed.weighted_leaderboard(b, {"clicks": 1, "pays": 5}).collect()}
    assert u == {"a": 8.0, "b": 1.0, "c": 10.0}
    i = [r["member"] for r in keyed.weighted_leaderboard(b, {"clicks": 1, "pays": 5}, how="intersect").collect()]
    assert i == ["a"]


def test_read_delimited_footer_and_nulls(spark, scratch):
    path = f"{scratch}/people.txt"
    with open(path, "w") as f:
        f.write("id,name\n1,ann\n2,\\N\nTRAILER 2\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    got = [tuple(r) for r in files.read_delimited(spark, path, schema, sep=",", header=True, null_value="\\N",
                                                  footer_pattern="^TRAILER").orderBy("id").collect()]
    assert got == [(1, "ann"), (2, None)]


def test_read_regex(spark):
    lines = spark.createDataFrame([('1.2.3.4 - - [x] "GET /a HTTP/1.1" 200',), ("junk",)], "v string")
    got = files.read_regex(lines, "v", r'^(\S+) \S+ \S+ \[([^\]]*)\] "(\S+) (\S+) [^"]*" (\d+)$', ["ip", "t", "m", "u", "s"]).collect()
    assert tuple(got[0]) == ("1.2.3.4", "x", "GET", "/a", "200") and got[1]["ip"] is None


def test_even_join_equals_plain_join_with_even_tasks(spark):
    """One user has half of all rows; no task then makes over three times the median's pairs."""
    rows = [("busy", i) for i in range(1500)] + [(f"u{i % 300}", i) for i in range(1500)]
    df = rel.cut_lineage(spark.createDataFrame(rows, "user string, item long"))
    a, b = df.select("user", F.col("item").alias("x")), df.select("user", F.col("item").alias("y"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = rel.even_join(a, b, "user", parts=400)
        heavy = joined.where("user = 'busy'").groupBy(F.spark_partition_id().alias("task")).count()
        made = sorted(r["count"] for r in heavy.collect())
        assert len(made) == 8 and made[-1] <= 3 * made[4]
        assert joined.count() == joined.distinct().count() == 1500 * 1500 + 300 * 25
        assert joined.exceptAll(a.join(b, "user")).isEmpty()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert rel.even_join(a.limit(0), b, "user").isEmpty()
