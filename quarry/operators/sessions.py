"""Sessionization by inactivity gap, distributed even for one very busy visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def sessionize(events: DataFrame, user: str, ts: str, tiebreak: str, gap_ms: int = 360_000,
               bucket_ms: int = HOUR_MS) -> DataFrame:
    """One row per session: (user, session_no, start_ms, end_ms, events).

    A session starts at a user's first row and wherever the gap to the previous row is
    strictly over ``gap_ms``. Rows are windowed per (user, time bucket) rather than per
    user, so a visitor holding a large share of all rows is spread over many tasks:
    the previous row of a bucket's first row and the session numbers before a bucket
    come from a small per-bucket summary.
    """
    rows = events.select(F.col(user).alias("u"), F.col(ts).alias("t"), F.col(tiebreak).alias("k"))
    rows = rows.withColumn("b", F.floor(F.col("t") / bucket_ms))
    summary = rows.groupBy("u", "b").agg(F.min("t").alias("bmin"), F.max("t").alias("bmax"))
    wb = Window.partitionBy("u").orderBy("b")
    summary = summary.withColumn("prev_max", F.lag("bmax").over(wb))

    wr = Window.partitionBy("u", "b").orderBy("t", "k")
    rows = rows.join(summary.select("u", "b", "prev_max"), ["u", "b"])
    prev = F.coalesce(F.lag("t").over(wr), F.col("prev_max"))
    rows = rows.withColumn("start", (prev.isNull() | ((F.col("t") - prev) > gap_ms)).cast("int"))
    rows = rows.withColumn("n_in_bucket", F.sum("start").over(wr.rowsBetween(Window.unboundedPreceding, 0)))

    starts = rows.groupBy("u", "b").agg(F.sum("start").alias("bstarts"))
    starts = starts.withColumn("before", F.coalesce(
        F.sum("bstarts").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = rows.join(starts.select("u", "b", "before"), ["u", "b"]).withColumn(
        "session_no", (F.col("before") + F.col("n_in_bucket")).cast("int"))
    return (numbered.groupBy("u", "session_no")
            .agg(F.min("t").alias("start_ms"), F.max("t").alias("end_ms"), F.count(F.lit(1)).alias("events"))
            .select(F.col("u").alias(user), "session_no", "start_ms", "end_ms", "events"))
