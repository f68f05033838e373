"""Streams are fed split copies of the tables, several files at a time, with a stop
and a restart in between; the final sinks must equal the batch results."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.clickstream import dedupe_events
from quarry.sources import access_log as al
from quarry.sources.passages import load_passages
from quarry.streaming import jobs


def land(df, folder, parts, order):
    """Write ``df`` as ``parts`` files in landing order under ``folder``."""
    ranked = df.withColumn("__part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_calls_land_exactly_once_across_restart(spark, data_dir, scratch):
    calls = spark.read.parquet(f"{data_dir}/sf0.001/call_records.parquet")
    src = f"{scratch}/calls_src"
    land(calls, f"{scratch}/staged", 4, ["received_at", "call_id"])
    import shutil
    shutil.copytree(f"{scratch}/staged/part1", f"{src}/part1")
    out = f"{scratch}/calls_out"
    jobs.calls_exactly_once(spark, src + "/*", out)
    for p in (2, 3, 4):
        shutil.copytree(f"{scratch}/staged/part{p}", f"{src}/part{p}")
    first = jobs.calls_exactly_once(spark, src + "/*", out).count()
    again = jobs.calls_exactly_once(spark, src + "/*", out)  # nothing new: no batch, no change
    assert first == again.count() == calls.count()
    assert again.select("call_id").distinct().count() == calls.count()


def test_clean_events_stream_equals_batch_after_restart(spark, data_dir, scratch):
    log = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet")
    land(log, f"{scratch}/staged", 3, ["source_file", "line_no"])
    import shutil
    src = f"{scratch}/log_src"
    shutil.copytree(f"{scratch}/staged/part1", f"{src}/part1")
    out = f"{scratch}/log_out"
    jobs.clean_events(spark, src + "/*", out)
    for p in (2, 3):
        shutil.copytree(f"{scratch}/staged/part{p}", f"{src}/part{p}")
    streamed = jobs.clean_events(spark, src + "/*", out)
    batch = dedupe_events(al.parse_lines(log))
    keys = ["s_time", "u_ud", "u_mid", "en"]
    assert streamed.count() == batch.count()
    assert streamed.select(*keys).distinct().count() == batch.count()
    assert streamed.select("row_key", "source_file", "line_no").exceptAll(batch.select("row_key", "source_file", "line_no")).count() == 0


def test_congestion_windows_equal_batch(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/passages.parquet")
    land(raw, f"{scratch}/staged", 2, ["action_time", "monitor_id", "camera_id", "car"])
    import shutil
    src = f"{scratch}/p_src"
    shutil.copytree(f"{scratch}/staged/part1", f"{src}/part1")
    out = f"{scratch}/p_out"
    jobs.congestion(spark, src + "/*", out, watermark="30 days")
    shutil.copytree(f"{scratch}/staged/part2", f"{src}/part2")
    streamed = jobs.congestion(spark, src + "/*", out, watermark="30 days")
    p = load_passages(raw)
    batch = (p.groupBy(F.window("action_time", "300 seconds", "5 seconds").alias("w"), "monitor_id")
             .agg(F.count(F.lit(1)).alias("passages"), F.sum("speed").cast("bigint").alias("speed_sum"))
             .select("monitor_id", F.col("w.start").alias("window_start"), "passages", "speed_sum"))
    s = streamed.select("monitor_id", "window_start", "passages", "speed_sum")
    assert s.count() == batch.count()
    assert s.exceptAll(batch).count() == 0
    assert streamed.where("mean_speed * passages - speed_sum > 1e-6").count() == 0


@pytest.mark.parametrize(("job", "table"), [(jobs.congestion, "passages"), (jobs.window_top_pages, "access_log")])
def test_windows_of_a_batch_are_never_gathered_on_the_driver(spark, data_dir, scratch, job, table):
    """A batch has far more windows than panes, so no broadcast may hold them."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        assert job(spark, f"{data_dir}/sf0.001/{table}.parque[t]", f"{scratch}/out").count() > 1000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_first_seen_and_blacklist(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/passages.parquet")
    land(raw, f"{scratch}/staged", 2, ["action_time", "monitor_id", "camera_id"])
    src = f"{scratch}/staged/*"
    seen = jobs.first_seen_cars(spark, src, f"{scratch}/seen")
    p = load_passages(raw)
    assert seen.count() == p.select("car").distinct().count()
    firsts = p.groupBy("car").agg(F.min(F.struct("action_time", "monitor_id", "camera_id")).alias("f")).select("car", "f.*")
    assert seen.exceptAll(firsts.select(*seen.columns)).count() == 0
    # made-up blacklist for the test: the first car flagged, the second cleared
    cars = [r["car"] for r in p.select("car").distinct().orderBy("car").limit(2).collect()]
    bl = spark.createDataFrame([(cars[0], True), (cars[1], False)], "car string, flag boolean")
    kept = jobs.blacklist_cars(spark, src, f"{scratch}/bl", bl, watermark="30 days")
    hits = jobs.blacklist_hits(spark, src, f"{scratch}/hits", bl, watermark="30 days")
    assert kept.where(F.col("car") == cars[0]).count() == 0
    assert kept.count() + sum(r["hits"] for r in hits.collect()) == p.count()


def test_running_monitor_counts_equal_batch(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/passages.parquet")
    land(raw, f"{scratch}/staged", 3, ["action_time", "car"])
    got = {r["monitor_id"]: (r["passages"], r["cars"]) for r in
           jobs.running_monitor_counts(spark, f"{scratch}/staged/*", f"{scratch}/out", watermark="30 days").collect()}
    p = load_passages(raw)
    want = {r["monitor_id"]: (r["n"], r["c"]) for r in
            p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("car").alias("c")).collect()}
    assert got == want


def test_late_calls_go_to_side_table(spark, scratch):
    import datetime as dt
    base = dt.datetime(2026, 12, 18, 8, 0)
    rows = [(1, "a", "b", "C1", 10, 0, base, base + dt.timedelta(seconds=5)),
            (2, "a", "b", "C1", None, 1, base + dt.timedelta(minutes=1), base + dt.timedelta(minutes=45)),
            (3, "a", "b", "C1", 7, 2, base + dt.timedelta(minutes=2), base + dt.timedelta(minutes=3))]
    df = spark.createDataFrame(rows, jobs.CALLS_SCHEMA)
    df.coalesce(1).write.parquet(f"{scratch}/src/p1")
    got = jobs.calls_per_cell_hour(spark, f"{scratch}/src/*", f"{scratch}/out").collect()
    assert [(r["calls"], r["talk_seconds"]) for r in got] == [(2, 17)]
    assert spark.read.parquet(f"{scratch}/out/late").count() == 1


def test_window_top_pages_equal_batch(spark, data_dir, scratch):
    from pyspark.sql import Window
    log = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet")
    land(log, f"{scratch}/staged", 2, ["source_file", "line_no"])
    got = jobs.window_top_pages(spark, f"{scratch}/staged/*", f"{scratch}/out", watermark="30 days")
    ev = dedupe_events(al.parse_lines(log)).where("en = 'e_pv' AND p_url IS NOT NULL AND trim(p_url) <> ''")
    counts = (ev.groupBy(F.window(F.timestamp_millis("s_time"), "60 minutes", "15 seconds").alias("w"), "p_url")
              .agg(F.count(F.lit(1)).alias("views")).select(F.col("w.start").alias("window_start"), "p_url", "views"))
    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("p_url"))
    want = counts.withColumn("rank", F.row_number().over(w)).where("rank <= 3").select("window_start", "rank", "p_url", "views")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_hours_of_a_log_get_few_files(spark, scratch):
    import glob
    # Log lines made up for the test: 60 hours with 40 lines each.
    line = F.concat(F.lit("10.0.0.1^A"), 1_798_700_000 + F.col("id") % 60 * 3600, F.lit(".5^Ahost^A/x.gif?en=e_pv&n="), F.col("id"))
    log = spark.range(2400).select(*[{"source_file": F.lit("/logs/a"), "line_no": F.col("id"), "line": line}.get(
        f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in al.ACCESS_LOG_SCHEMA])
    log.write.parquet(f"{scratch}/log/part")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = jobs.log_to_hour_folders(spark, f"{scratch}/log/*", f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert out.count() == 2400 and out.select("bucket").distinct().count() == 60
    assert len(glob.glob(f"{scratch}/out/hours/**/*.txt", recursive=True)) < 60 + 8
    assert spark.read.text(f"{scratch}/out/hours").select("value").exceptAll(log.select("line")).isEmpty()


def test_days_of_a_batch_are_those_of_its_events(spark, data_dir):
    log = spark.read.parquet(f"{data_dir}/sf0.001/access_log.parquet")
    times, events = al.valid_times(log), al.parse_lines(log).select("s_time")
    assert times.exceptAll(events).isEmpty() and events.exceptAll(times).isEmpty()
