import datetime as dt

from pyspark.sql import functions as F

from quarry.streaming import operators as so
from quarry.streaming.sinks import file_stream, latest_rows, read_batches


def test_sliding_event_in_three_windows_and_routes(spark, scratch):
    base = dt.datetime(2027, 1, 1, 0, 0, 7)
    rows = [(base, "a", "ERROR x"), (base + dt.timedelta(seconds=30), "b", "ok")]
    df = spark.createDataFrame(rows, "ts timestamp, k string, msg string")
    df.coalesce(1).write.parquet(f"{scratch}/src/p1")
    s = file_stream(spark, f"{scratch}/src/*", df.schema)
    agg = so.stream_sliding(s, "ts", ["k"], [F.count(F.lit(1)).alias("n")], "15 seconds", "5 seconds", "1 minute")
    sink = f"{scratch}/win"
    so.stream_foreach_batch(agg.select("k", F.col("window.start").alias("w"), "n"),
                            lambda b, i: b.write.mode("overwrite").parquet(f"{sink}/batch_id={i}"),
                            f"{scratch}/ck", mode="update")
    got = latest_rows(read_batches(spark, sink, agg.select("k", F.col("window.start").alias("w"), "n").schema), ["k", "w"])
    assert got.where("k = 'a'").count() == 3
    so.stream_route(s, {"errors": F.col("msg").startswith("ERROR"), "rest": ~F.col("msg").startswith("ERROR")}, f"{scratch}/routed")
    assert spark.read.parquet(f"{scratch}/routed/errors").count() == 1
    so.stream_to_files(s, "ts", f"{scratch}/files", f"{scratch}/ck_files")
    assert spark.read.parquet(f"{scratch}/files").select("bucket").distinct().count() == 1
