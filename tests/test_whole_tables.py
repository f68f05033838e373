"""Rules that decide whether a row counts at all."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import clickstream, ml, registry, traffic
from quarry.plans import streams
from quarry.plans import traffic as traffic_jobs
from quarry.sources import access_log, files
from quarry.sources.tables import read_table


def test_streams_read_folders_of_files_in_any_order(spark, data_dir, scratch):
    rows = read_table(spark, f"{data_dir}/sf0.001", "passages")
    late_first = rows.repartitionByRange(4, F.col("action_time").desc())
    late_first.write.parquet(f"{scratch}/passages.parquet")
    batch = {tuple(r) for r in traffic_jobs.monitor_flow(spark, scratch).select("monitor_id", "passages").collect()}
    streamed = streams.stream_running_monitor_counts(spark, scratch)
    assert {tuple(r) for r in streamed.select("monitor_id", "passages").collect()} == batch
    assert batch


def test_lines_with_an_endless_time_are_rejected(spark):
    # Log lines made up for the test.
    lines = [f"10.0.0.1^A{t}^Ahost^A/log.gif?en=e_pv" for t in ("1" * 25, "1450569596.991")]
    log = spark.createDataFrame([(x, "/logs/2027/01/05/a.log", i) for i, x in enumerate(lines)], access_log.ACCESS_LOG_SCHEMA)
    assert [(r.line_no, r.reason) for r in access_log.reject_lines(log).collect()] == [(0, "time")]
    assert [r.line_no for r in access_log.parse_access_log(log).collect()] == [1]
    assert access_log.etl_counts(log).first().accepted == 1


def test_member_ids_match_to_the_very_end(spark):
    ids = spark.createDataFrame([("abc",), ("abc\n",), ("a-b",)], "id string")
    assert [r.id for r in ids.where(F.col("id").rlike(clickstream.MEMBER_ID_PATTERN)).collect()] == ["abc"]


def test_reloading_a_day_keeps_members_known_before(spark, monkeypatch):
    day = dt.date(2027, 1, 5)
    schema = "member_id string, first_day date, created_at timestamp"
    known = spark.createDataFrame([("old", day, dt.datetime(2027, 1, 5, 9))], schema)
    loaded = known.union(spark.createDataFrame([("stale", day, dt.datetime(2027, 1, 5, 9))], schema))
    none = spark.createDataFrame([], "u_mid string, first_day date, first_ms long")
    monkeypatch.setattr(registry, "first_member_days", lambda events, members: none)
    assert [r.member_id for r in registry.load_member_days(loaded, known, none, [day]).collect()] == ["old"]


def test_roc_with_one_class_has_no_auc(spark):
    rows = ml.roc_auc(spark.createDataFrame([(0.1, 1), (0.9, 1)], "s double, y int"), "s", "y").collect()
    assert len(rows) == 2 and all(r.auc is None and r.fpr is None for r in rows)


def test_minutes_without_passages_have_nine_empty_features(spark):
    one = spark.createDataFrame([("0001", dt.datetime(2027, 1, 5, 9), 50)], "monitor_id string, action_time timestamp, speed int")
    assert traffic.congestion_features(one).first().features == [None] * 9


def test_each_file_loses_its_own_header(spark, scratch):
    for i in range(2):
        spark.createDataFrame([("id,tags",), (f"{i},a:1;b:2",)], "value string").coalesce(1).write.mode("append").text(scratch + "/in")
    df = files.read_delimited(spark, scratch + "/in", spark.createDataFrame([], "id int, tags string").schema, sep=",", header=True)
    assert sorted(r.id for r in df.collect()) == [0, 1]
    items, pairs = files.split_nested("tags", ";", ":")
    assert df.where("id = 1").select(items, pairs).first()[1] == {"a": "1", "b": "2"}
