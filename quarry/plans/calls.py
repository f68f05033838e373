"""Phone call record jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.operators import calls as cl
from quarry.operators.bitmaps import active_in_periods, daily_bitmaps
from quarry.sources.tables import read_table


def _calls(spark, root):
    return read_table(spark, root, "call_records")


def call_history(spark, root, start="2026-12-31 00:00:00Z", end="2027-01-07 00:00:00Z"):
    return cl.call_history(_calls(spark, root), start, end)


def latest_calls(spark, root):
    return cl.latest_calls(_calls(spark, root))


def cell_drop_rate(spark, root):
    return cl.cell_drop_rate(_calls(spark, root))


def pack_daily_calls(spark, root):
    return cl.pack_daily(_calls(spark, root))


def call_graph_pagerank(spark, root):
    edges, nodes = cl.call_graph(_calls(spark, root))
    return cl.pagerank(edges, nodes)


def mutual_contacts(spark, root):
    return cl.mutual_contacts(_calls(spark, root))


def active_call_days(spark, root, start="2026-12-28", end="2027-01-03"):
    return cl.active_days(_calls(spark, root), start, end)


def call_type_counters(spark, root):
    return cl.type_counters(_calls(spark, root))


def contact_feed(spark, root):
    return cl.contact_feed(_calls(spark, root))


def mask_numbers(spark, root):
    return cl.mask_numbers(_calls(spark, root))


def bucket_sample_calls(spark, root):
    return cl.bucket_sample(_calls(spark, root), "call_id", 2, 4)


def sample_calls(spark, root, fraction: float = 0.1, seed: int = 5):
    return cl.hash_sample(_calls(spark, root), "call_id", fraction, seed).select("call_id", "number", "cell", "ts")


def weekly_active_callers(spark, root):
    """Per week from Monday: numbers that called on any of its days, and on every one."""
    calls = _calls(spark, root).select("number", utc_date(F.col("ts")).alias("day"))
    maps, _ = daily_bitmaps(calls, "number", "day")
    week = F.date_sub("day", F.weekday("day"))
    return active_in_periods(maps, week, 7).withColumnRenamed("period", "week")
