"""Streaming jobs. Each takes a source folder (and an optional file glob), an output
folder holding its sinks and checkpoints, and a trigger; with no trigger it processes
everything available and returns. Calling it again with the same output folder
resumes from the checkpoint: files already read are skipped and no batch is
written twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import day_of_ms, utc_date, utc_trunc_hour
from quarry.functions.text import is_blank, strip_ws
from quarry.operators.clickstream import EVENT_COLUMNS, dedupe_events
from quarry.sources import access_log as al
from quarry.sources.passages import PASSAGE_COLUMNS, RAW_COLUMNS, typed_passages
from quarry.sources.tables import path_exists, spread, write_and_read
from quarry.streaming.operators import stream_union
from quarry.streaming.sinks import (BatchFolders, earlier_batches, file_stream, latest_rows,
                                    null_safe_anti, read_batches, start, with_lateness)

PASSAGES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()), T.StructField("number", T.StringType()),
    T.StructField("other", T.StringType()), T.StructField("cell", T.StringType()),
    T.StructField("length", T.IntegerType()), T.StructField("type", T.IntegerType()),
    T.StructField("ts", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
])
EVENT_KEYS = ["s_time", "u_ud", "u_mid", "en"]
LINE_KEYS = ["source_file", "line_no"]


def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType(list(df.schema.fields))


# ---------------------------------------------------------------- clickstream

def clean_events(spark: SparkSession, source: str, out: str, glob: str | None = None,
                 trigger: str | None = None) -> DataFrame:
    """New log files become deduplicated events, written by day, each event once.

    Within a batch the smallest (source_file, line_no) of a key is kept; keys that an
    earlier batch already wrote are dropped by a null-safe anti-join against the
    event table, pruned to the batch's days.
    """
    table = f"{out}/events"

    def batch(df: DataFrame, batch_id: int) -> None:
        lines = spread(df)
        ev = dedupe_events(al.parse_lines(lines)).withColumn("day", day_of_ms(F.col("s_time")))
        prior = earlier_batches(spark, table, batch_id, _schema_of(ev))
        if prior is not None:
            days = al.valid_times(lines).select(day_of_ms(F.col("s_time"))).distinct().collect()  # a batch spans few days
            prior = prior.where(F.col("day").isin(*[r[0] for r in days]))
        ev = null_safe_anti(ev, prior, EVENT_KEYS)
        ev.write.mode("overwrite").partitionBy("day").parquet(f"{table}/batch_id={batch_id}")

    raw = file_stream(spark, source, al.ACCESS_LOG_SCHEMA, glob)
    start(raw.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return event_batches(spark, out).select(*EVENT_COLUMNS)


def event_batches(spark: SparkSession, out: str) -> DataFrame:
    """The events that ``clean_events`` wrote to ``out``, with their ``day`` and ``batch_id``."""
    return read_batches(spark, f"{out}/events", _event_schema(spark))


def session_orders(spark: SparkSession, source: str, out: str, glob: str | None = None) -> DataFrame:
    """The pages each session viewed in an hour beside the orders it placed.

    New log lines first become deduplicated events. Page views and orders are then two
    streams over the events, brought together per (session, hour) in one keyed state; a side
    without rows is an empty list. Every call takes what is new and returns when done.
    """
    clean_events(spark, source, out, glob)
    events = f"{out}/events"
    if not path_exists(spark, events):  # no file has landed yet
        return spark.createDataFrame([], "session string, hour timestamp, pages array<string>, orders array<string>")
    schema = T.StructType([f for f in _event_schema(spark) if f.name in ("s_time", "en", "u_sd", "p_url", "oid")])

    def side(kind: str, value: str, name: str) -> DataFrame:
        s = file_stream(spark, events, schema).where((F.col("en") == kind) & ~is_blank(F.col(value)) & ~is_blank(F.col("u_sd")))
        return s.select(strip_ws(F.col("u_sd")).alias("session"), utc_trunc_hour(F.timestamp_millis("s_time")).alias("hour"),
                        F.lit(name).alias("side"), F.struct("s_time", F.col(value).alias("value")).alias("item"))

    def in_order(name: str) -> Column:
        items = F.sort_array(F.collect_list(F.when(F.col("side") == name, F.col("item"))))
        return F.transform(items, lambda x: x["value"]).alias(name)

    both = stream_union(side("e_pv", "p_url", "pages"), side("e_crt", "oid", "orders"))
    grouped = both.groupBy("session", "hour").agg(in_order("pages"), in_order("orders"))
    start(grouped.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{out}/session_hours"))
          .option("checkpointLocation", f"{out}/checkpoint_session_hours"))
    return latest_rows(read_batches(spark, f"{out}/session_hours", _schema_of(grouped)), ["session", "hour"])


def _event_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], al.ACCESS_LOG_SCHEMA)
    return _schema_of(dedupe_events(al.parse_lines(empty)).withColumn("day", day_of_ms(F.col("s_time"))))


def _new_lines(spark: SparkSession, df: DataFrame, table: str, batch_id: int, schema: T.StructType) -> DataFrame:
    lines = df.dropDuplicates(LINE_KEYS)
    return null_safe_anti(lines, earlier_batches(spark, table, batch_id, schema), LINE_KEYS)


def route_rejects(spark: SparkSession, source: str, out: str, glob: str | None = None,
                  trigger: str | None = None) -> DataFrame:
    """One source, two sinks: parsed events and rejected lines, each with its own
    checkpoint; every distinct line reaches exactly one of them once."""
    ev_table, err_table = f"{out}/events", f"{out}/errors"
    line_schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])

    def events(df, batch_id):
        new = _new_lines(spark, df, ev_table, batch_id, line_schema)
        al.parse_lines(new).write.mode("overwrite").parquet(f"{ev_table}/batch_id={batch_id}")

    def errors(df, batch_id):
        new = _new_lines(spark, df, err_table, batch_id, line_schema)
        rej = al.with_line_check(new).where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
        rej.write.mode("overwrite").parquet(f"{err_table}/batch_id={batch_id}")

    raw = file_stream(spark, source, al.ACCESS_LOG_SCHEMA, glob)
    q1 = raw.writeStream.foreachBatch(events).option("checkpointLocation", f"{out}/checkpoint_events")
    q2 = raw.writeStream.foreachBatch(errors).option("checkpointLocation", f"{out}/checkpoint_errors")
    start(q1, trigger)
    start(q2, trigger)
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
                           T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])
    return read_batches(spark, err_table, schema).drop("batch_id")


def log_to_hour_folders(spark: SparkSession, source: str, out: str, glob: str | None = None,
                        trigger: str | None = None) -> DataFrame:
    """Land raw lines as text under one folder per UTC event hour (``rejected`` for
    lines that do not parse), with a manifest of where each line went."""
    text_dir, manifest = f"{out}/hours", f"{out}/manifest"
    schema = T.StructType([T.StructField("bucket", T.StringType()), T.StructField("source_file", T.StringType()),
                           T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])

    def batch(df, batch_id):
        new = _new_lines(spark, df, manifest, batch_id, schema)
        chk = al.with_line_check(new)
        secs = F.get("_f", 1).try_cast("decimal(38,18)")
        ms = F.floor(secs * 1000).try_cast("bigint")
        bucket = F.when(F.col("reason").isNull() & ms.isNotNull(),
                        F.date_format(F.timestamp_millis(ms), "yyyy/MM/dd/HH")).otherwise(F.lit("rejected"))
        rows = write_and_read(chk.select(bucket.alias("bucket"), "source_file", "line_no", "line"), f"{manifest}/batch_id={batch_id}")
        # Neighbouring hours go to one task, so the number of files doesn't grow with tasks times hours.
        by_hour = rows.repartitionByRange("bucket", "source_file", "line_no")
        (by_hour.select("line", "bucket", F.lit(batch_id).alias("batch_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").text(text_dir))

    prior_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")  # folder names are UTC hours
    try:
        raw = file_stream(spark, source, al.ACCESS_LOG_SCHEMA, glob)
        start(raw.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior_tz)
    return read_batches(spark, manifest, schema).drop("batch_id")


def window_top_pages(spark: SparkSession, source: str, out: str, glob: str | None = None,
                     trigger: str | None = None, size: str = "60 minutes", slide: str = "15 seconds",
                     watermark: str | None = None, n: int = 3) -> DataFrame:
    """Streaming SQL over deduplicated page views: views per page in sliding event-time
    windows, and each window's top pages.

    The streaming query counts views per (slide-long pane, page), one state row per
    pane instead of one per window; each micro-batch then recomputes the windows that
    hold an updated pane from the pane table and writes those window counts.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    per = size_s // slide_s
    raw = file_stream(spark, source, al.ACCESS_LOG_SCHEMA, glob)
    views = (al.parse_lines(raw).where((F.col("en") == "e_pv") & ~is_blank(F.col("p_url")))
             .withColumn("ts", F.timestamp_millis("s_time")))
    pv = with_lateness(views, "ts", watermark).dropDuplicates(EVENT_KEYS + ["ts"])
    view = f"page_views_{abs(hash(out))}"
    pv.createOrReplaceTempView(view)
    panes = spark.sql(f"""
        SELECT window(ts, '{slide}').start AS pane, p_url, count(*) AS views
        FROM {view} GROUP BY window(ts, '{slide}'), p_url""")
    pane_table, window_table = f"{out}/panes", f"{out}/windows"
    pane_schema = T.StructType([T.StructField("pane", T.TimestampType()), T.StructField("p_url", T.StringType()),
                                T.StructField("views", T.LongType())])

    def windows_of(rows: DataFrame) -> DataFrame:
        start_ = F.timestamp_seconds(F.unix_seconds("pane") - F.col("k") * slide_s)
        return (rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("k"))
                .select(start_.alias("window_start"), "p_url", "views", "updated"))

    def batch(df: DataFrame, batch_id: int) -> None:
        current = latest_rows(_panes_near(df, pane_table, batch_id, pane_schema, size_s), ["pane", "p_url"])
        counts = (windows_of(current).groupBy("window_start", "p_url")
                  .agg(F.sum("views").cast("bigint").alias("views"), F.max("updated").alias("updated"))
                  .where("updated").drop("updated"))
        counts.write.mode("overwrite").parquet(f"{window_table}/batch_id={batch_id}")

    start(panes.writeStream.outputMode("update").foreachBatch(batch)
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("p_url", T.StringType()),
                           T.StructField("views", T.LongType())])
    final = latest_rows(read_batches(spark, window_table, schema), ["window_start", "p_url"])
    from quarry.operators.relational import top_n_per_group
    return top_n_per_group(final, ["window_start"], [F.col("views").desc(), F.col("p_url")], n).select(
        "window_start", F.col("rank").cast("int"), "p_url", "views")


def _panes_near(df: DataFrame, table: str, batch_id: int, schema: T.StructType, size_s: int) -> DataFrame:
    """Write a batch of panes; return all panes that can share a window with them, ``updated`` if this batch wrote them.

    Only files with panes of that time are read, so a batch costs the same however long the stream has run.
    The mark tells which windows to emit, without a join: a batch has many more windows than panes, and
    a join judged by the size of the panes would gather all windows on the driver.
    """
    spark, path = df.sparkSession, f"{table}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    new = spark.read.schema(schema).parquet(path)
    first, last = new.agg(F.unix_seconds(F.min("pane")), F.unix_seconds(F.max("pane"))).first()
    near = read_batches(spark, table, schema).where(F.col("batch_id") <= batch_id)
    if first is not None:
        near = near.where(F.col("pane").between(*[F.timestamp_seconds(F.lit(s)) for s in (first - size_s, last + size_s)]))
    return near.withColumn("updated", F.col("batch_id") == batch_id)


# ---------------------------------------------------------------- passages

def typed_passage_stream(spark: SparkSession, source: str, glob: str | None, watermark: str | None) -> DataFrame:
    """Accepted passages of a raw passage stream; exact repeated raw rows count once
    (with a watermark only within it, so that the state stays bounded)."""
    raw = file_stream(spark, source, PASSAGES_SCHEMA, glob)
    t = typed_passages(raw).where(F.col("reason").isNull())
    return with_lateness(t, "action_time", watermark).dropDuplicates([f"_{c}" for c in RAW_COLUMNS] + ["action_time"])


def _seconds(interval: str) -> int:
    n, unit = interval.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def congestion(spark: SparkSession, source: str, out: str, glob: str | None = None, trigger: str | None = None,
               size: str = "300 seconds", slide: str = "5 seconds", watermark: str | None = None) -> DataFrame:
    """Mean speed per monitor over sliding event-time windows.

    The stream keeps one state row per (monitor, slide-long pane) instead of one per
    window, a factor size/slide less state. Each micro-batch writes its updated panes,
    then recomputes every window that holds one of them from the pane table and emits
    those window updates.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    per = size_s // slide_s
    p = typed_passage_stream(spark, source, glob, watermark)
    panes = (p.groupBy(F.window("action_time", slide).alias("w"), "monitor_id")
             .agg(F.count(F.lit(1)).alias("passages"), F.sum("speed").cast("bigint").alias("speed_sum"))
             .select("monitor_id", F.col("w.start").alias("pane"), "passages", "speed_sum"))
    pane_table, window_table = f"{out}/panes", f"{out}/windows"
    pane_schema = T.StructType([T.StructField("monitor_id", T.StringType()), T.StructField("pane", T.TimestampType()),
                                T.StructField("passages", T.LongType()), T.StructField("speed_sum", T.LongType())])

    def windows_of(pane_rows: DataFrame) -> DataFrame:
        start = F.timestamp_seconds(F.unix_seconds("pane") - F.col("k") * slide_s)
        return (pane_rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("k"))
                .select("monitor_id", start.alias("window_start"), "passages", "speed_sum", "updated"))

    def batch(df: DataFrame, batch_id: int) -> None:
        current = latest_rows(_panes_near(df, pane_table, batch_id, pane_schema, size_s), ["monitor_id", "pane"])
        sums = (windows_of(current).groupBy("monitor_id", "window_start")
                .agg(F.sum("passages").alias("passages"), F.sum("speed_sum").alias("speed_sum"), F.max("updated").alias("updated"))
                .where("updated"))
        (sums.select("monitor_id", "window_start",
                     F.timestamp_seconds(F.unix_seconds("window_start") + size_s).alias("window_end"),
                     "passages", F.col("speed_sum").cast("bigint"))
         .write.mode("overwrite").parquet(f"{window_table}/batch_id={batch_id}"))

    start(panes.writeStream.outputMode("update").foreachBatch(batch)
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = T.StructType([T.StructField("monitor_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()), T.StructField("passages", T.LongType()),
                           T.StructField("speed_sum", T.LongType())])
    final = latest_rows(read_batches(spark, window_table, schema), ["monitor_id", "window_start"])
    return final.withColumn("mean_speed", F.col("speed_sum") / F.col("passages"))


def first_seen_cars(spark: SparkSession, source: str, out: str, glob: str | None = None,
                    trigger: str | None = None) -> DataFrame:
    """Each car's first passage passes and joins the seen list; later ones are dropped.
    The seen list is the sink itself, read back (pruned to the batch's cars)."""
    table = f"{out}/seen"
    schema = T.StructType([T.StructField("car", T.StringType()), T.StructField("action_time", T.TimestampType()),
                           T.StructField("monitor_id", T.StringType()), T.StructField("camera_id", T.StringType())])

    def batch(df, batch_id):
        t = typed_passages(df).where(F.col("reason").isNull())
        first = t.groupBy("car").agg(F.min(F.struct("action_time", "monitor_id", "camera_id")).alias("f")) \
                 .select("car", "f.action_time", "f.monitor_id", "f.camera_id")
        prior = earlier_batches(spark, table, batch_id, schema)
        new = first if prior is None else first.join(prior.select("car"), "car", "left_anti")
        new.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    raw = file_stream(spark, source, PASSAGES_SCHEMA, glob)
    start(raw.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out}/checkpoint"), trigger)
    return read_batches(spark, table, schema).drop("batch_id")


def blacklist_cars(spark: SparkSession, source: str, out: str, blacklist: DataFrame, glob: str | None = None,
                   trigger: str | None = None, watermark: str | None = None) -> DataFrame:
    """Passages of cars not flagged true on the blacklist (a stream-static anti-join)."""
    p = typed_passage_stream(spark, source, glob, watermark).select(*PASSAGE_COLUMNS)
    flagged = blacklist.where(F.col("flag")).select("car")
    kept = p.join(flagged, "car", "left_anti").select(*PASSAGE_COLUMNS)
    sink = f"{out}/passages"
    start(kept.writeStream.outputMode("append").foreachBatch(BatchFolders(sink))
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = _schema_of(p)
    return read_batches(spark, sink, schema).drop("batch_id")


def blacklist_hits(spark: SparkSession, source: str, out: str, blacklist: DataFrame, glob: str | None = None,
                   trigger: str | None = None, watermark: str | None = None) -> DataFrame:
    """Running count of passages per blacklisted (flag true) car."""
    p = typed_passage_stream(spark, source, glob, watermark)
    hits = p.join(blacklist.where(F.col("flag")).select("car"), "car", "left_semi").groupBy("car").agg(
        F.count(F.lit(1)).alias("hits"))
    sink = f"{out}/hits"
    start(hits.writeStream.outputMode("update").foreachBatch(BatchFolders(sink))
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = T.StructType([T.StructField("car", T.StringType()), T.StructField("hits", T.LongType())])
    return latest_rows(read_batches(spark, sink, schema), ["car"])


def running_monitor_counts(spark: SparkSession, source: str, out: str, glob: str | None = None,
                           trigger: str | None = None, watermark: str | None = None) -> DataFrame:
    """Running passages and distinct cars per monitor since the start, as two stateful
    queries over one source: a count, and a (monitor, car) deduplication then a count."""
    p = typed_passage_stream(spark, source, glob, watermark)
    counts = p.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("passages"))
    cars = p.select("monitor_id", "car").dropDuplicates(["monitor_id", "car"]).groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("cars"))
    start(counts.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{out}/passages"))
          .option("checkpointLocation", f"{out}/checkpoint_passages"), trigger)
    start(cars.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{out}/cars"))
          .option("checkpointLocation", f"{out}/checkpoint_cars"), trigger)
    a = latest_rows(read_batches(spark, f"{out}/passages", T.StructType(
        [T.StructField("monitor_id", T.StringType()), T.StructField("passages", T.LongType())])), ["monitor_id"])
    b = latest_rows(read_batches(spark, f"{out}/cars", T.StructType(
        [T.StructField("monitor_id", T.StringType()), T.StructField("cars", T.LongType())])), ["monitor_id"])
    return a.join(b, "monitor_id", "full").fillna(0, subset=["passages", "cars"])


# ---------------------------------------------------------------- calls

def _call_stream(spark, source, glob):
    return file_stream(spark, source, CALLS_SCHEMA, glob)


def dropped_calls(spark: SparkSession, source: str, out: str, glob: str | None = None,
                  trigger: str | None = None, watermark: str | None = None) -> DataFrame:
    """Running calls and dropped calls per (UTC day, cell); in production the trigger
    is every 5 seconds of processing time."""
    s = with_lateness(_call_stream(spark, source, glob), "ts", watermark)
    agg = (s.groupBy(F.window("ts", "1 day").alias("w"), "cell")
           .agg(F.count(F.lit(1)).alias("calls"), F.count_if(F.col("type").isin(1, 2)).alias("dropped"))
           .select(utc_date(F.col("w.start")).alias("day"), "cell", "calls", "dropped"))
    sink = f"{out}/cells"
    start(agg.writeStream.outputMode("update").foreachBatch(BatchFolders(sink))
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("cell", T.StringType()),
                           T.StructField("calls", T.LongType()), T.StructField("dropped", T.LongType())])
    final = latest_rows(read_batches(spark, sink, schema), ["day", "cell"])
    return final.withColumn("drop_rate", F.col("dropped") / F.col("calls"))


def calls_exactly_once(spark: SparkSession, source: str, out: str, glob: str | None = None,
                       trigger: str | None = None) -> DataFrame:
    """Land call records by day; batch N replaces only its own folder, so a replayed
    batch leaves the table unchanged."""
    s = _call_stream(spark, source, glob).withColumn("day", utc_date(F.col("ts")))
    table = f"{out}/calls"
    start(s.writeStream.foreachBatch(BatchFolders(table, partition_by=["day"]))
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = T.StructType(list(CALLS_SCHEMA.fields)).add("day", T.DateType())
    return read_batches(spark, table, schema).drop("batch_id")


def calls_per_cell_hour(spark: SparkSession, source: str, out: str, glob: str | None = None,
                        trigger: str | None = None, lateness_minutes: int = 30) -> DataFrame:
    """Hourly calls per cell by event time; records that arrive more than
    ``lateness_minutes`` after they start go to a side table instead."""
    s = _call_stream(spark, source, glob)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > lateness_minutes * 60 * 1_000_000
    start(s.where(late).writeStream.foreachBatch(BatchFolders(f"{out}/late"))
          .option("checkpointLocation", f"{out}/checkpoint_late"), trigger)
    on_time = s.where(~late)  # no watermark: files may arrive in any order
    agg = (on_time.groupBy(F.window("ts", "1 hour").alias("w"), "cell")
           .agg(F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("talk_seconds"))
           .select("cell", F.col("w.start").alias("hour"), "calls", "talk_seconds"))
    start(agg.writeStream.outputMode("update").foreachBatch(BatchFolders(f"{out}/hours"))
          .option("checkpointLocation", f"{out}/checkpoint_hours"), trigger)
    schema = T.StructType([T.StructField("cell", T.StringType()), T.StructField("hour", T.TimestampType()),
                           T.StructField("calls", T.LongType()), T.StructField("talk_seconds", T.LongType())])
    return latest_rows(read_batches(spark, f"{out}/hours", schema), ["cell", "hour"])


def callbacks(spark: SparkSession, source: str, out: str, glob: str | None = None, trigger: str | None = None,
              within_minutes: int = 10, watermark: str | None = None) -> DataFrame:
    """Stream-stream self-join: calls returned by the callee within ``within_minutes``."""
    x = with_lateness(_call_stream(spark, source, glob), "ts", watermark).alias("x")
    y = with_lateness(_call_stream(spark, source, glob), "ts", watermark).alias("y")
    cond = ((F.col("y.number") == F.col("x.other")) & (F.col("y.other") == F.col("x.number"))
            & (F.col("x.number") != F.col("x.other")) & (F.col("y.ts") > F.col("x.ts"))
            & (F.col("y.ts") <= F.col("x.ts") + F.expr(f"INTERVAL {within_minutes} MINUTES")))
    pairs = x.join(y, cond, "inner").select(
        F.col("x.call_id").alias("call_id"), F.col("y.call_id").alias("callback_id"),
        F.col("x.number").alias("number"), F.col("x.other").alias("other"),
        ((F.unix_micros(F.col("y.ts")) - F.unix_micros(F.col("x.ts"))) / 1_000_000).alias("delay_seconds"))
    sink = f"{out}/pairs"
    start(pairs.writeStream.outputMode("append").foreachBatch(BatchFolders(sink))
          .option("checkpointLocation", f"{out}/checkpoint"), trigger)
    schema = T.StructType([T.StructField("call_id", T.LongType()), T.StructField("callback_id", T.LongType()),
                           T.StructField("number", T.StringType()), T.StructField("other", T.StringType()),
                           T.StructField("delay_seconds", T.DoubleType())])
    return read_batches(spark, sink, schema).drop("batch_id")
