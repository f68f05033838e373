import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.web import last_wins, query_pairs
from quarry.sources import access_log as al

SEP = "^A"


def _log(spark, lines):
    rows = [(line, "/logs/2026/12/18/access-00-p00.log", i + 1) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line string, source_file string, line_no bigint")


def test_query_pairs_skip_blank_undecodable_and_keep_last(spark):
    df = spark.createDataFrame([("a=1&a=2&b&c=&d=%zz&e=x+y&f=1=2",)], "q string")
    got = df.select(last_wins(query_pairs(F.col("q"))).alias("m")).first()["m"]
    assert got == {"a": "2", "e": "x y", "f": "1=2"}


def test_parse_valid_line_types_and_server_fields_win(spark):
    # a made-up tracker line; the query tries to overwrite the server's ip and time
    line = SEP.join(["  10.0.0.1", "1449411239.595", "host", "/log.gif?en=e_cr&ip=9.9.9.9&s_time=1&c_time=12&cua=3.5&kv_x=%E4%BC%9A&tt=a+b  "])
    row = al.parse_access_log(_log(spark, [line])).first()
    assert row["ip"] == "10.0.0.1"
    assert row["s_time"] == 1449411239595
    assert row["en"] == "e_cr" and row["c_time"] == 12
    assert float(row["cua"]) == 3.5
    assert row["extra"] == {"kv_x": "会"}
    assert row["tt"] == "a b"


def test_reject_reasons_in_order(spark):
    # deliberately spoiled log lines, made up for the test
    lines = ["   ", "a" + SEP + "1", SEP.join(["ip", "12x", "h", "/p?x=1"]), SEP.join(["ip", "12", "h", "/p"]),
             SEP.join(["ip", "12.5", "h", "/p?en=e_l"]) + SEP + SEP]
    rej = {r["line_no"]: r["reason"] for r in al.reject_lines(_log(spark, lines)).collect()}
    assert rej == {1: "empty", 2: "fields", 3: "time", 4: "query"}
    ok = al.parse_access_log(_log(spark, lines)).collect()
    assert [r["line_no"] for r in ok] == [5] and ok[0]["s_time"] == 12500


def test_parse_and_reject_partition_the_distinct_lines(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet")
    distinct = log.select("source_file", "line_no").distinct().count()
    parsed = al.parse_access_log(log).select("source_file", "line_no")
    rejected = al.reject_lines(log).select("source_file", "line_no")
    assert parsed.count() + rejected.count() == distinct
    assert parsed.intersect(rejected).count() == 0


def test_etl_counts_laws(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet")
    for r in al.etl_counts(log).collect():
        rejected = r["rejected_empty"] + r["rejected_fields"] + r["rejected_time"] + r["rejected_query"]
        assert r["accepted"] + rejected == r["distinct_lines"]
        assert r["kept"] <= r["accepted"]
        assert r["input_rows"] - r["distinct_lines"] == r["repeated_rows"]
        assert isinstance(r["landing_day"], dt.date)
