"""Streaming jobs over a folder of tables: each stream reads the table
``<name>.parquet`` (a file, or a folder to which files are added) and keeps its checkpoints and sinks in a fresh run
folder below ``spark.checkpoint.dir``."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.runtime import run_dir
from quarry.sources.passages import load_passages
from quarry.sources.tables import read_table
from quarry.streaming import jobs, orders, trips


def _files(root, name):
    """A pattern for the table's file, or for its folder of part files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_clean_events(spark, root):
    return jobs.clean_events(spark, _files(root, "access_log"), run_dir(spark, "stream_clean_events"))


def stream_route_rejects(spark, root):
    return jobs.route_rejects(spark, _files(root, "access_log"), run_dir(spark, "stream_route_rejects"))


def stream_log_to_hour_folders(spark, root):
    return jobs.log_to_hour_folders(spark, _files(root, "access_log"), run_dir(spark, "stream_log_hours"))


def stream_window_top_pages(spark, root):
    return jobs.window_top_pages(spark, _files(root, "access_log"), run_dir(spark, "stream_top_pages"))


def stream_congestion(spark, root):
    return jobs.congestion(spark, _files(root, "passages"), run_dir(spark, "stream_congestion"))


def stream_first_seen_cars(spark, root):
    return jobs.first_seen_cars(spark, _files(root, "passages"), run_dir(spark, "stream_first_seen"))


def car_blacklist(spark, root):
    """Blacklist built from the distinct cars of the passages: plates ending in 7 are
    flagged, plates ending in 3 are listed as cleared, other cars are not listed."""
    cars = load_passages(read_table(spark, root, "passages")).select("car").distinct()
    flag = F.when(F.col("car").endswith("7"), True).when(F.col("car").endswith("3"), False)
    return cars.select("car", flag.alias("flag")).where(F.col("flag").isNotNull())


def stream_blacklist_cars(spark, root):
    return jobs.blacklist_cars(spark, _files(root, "passages"), run_dir(spark, "stream_blacklist"), car_blacklist(spark, root))


def stream_blacklist_hits(spark, root):
    return jobs.blacklist_hits(spark, _files(root, "passages"), run_dir(spark, "stream_blacklist_hits"), car_blacklist(spark, root))


def stream_running_monitor_counts(spark, root):
    return jobs.running_monitor_counts(spark, _files(root, "passages"), run_dir(spark, "stream_monitor_counts"))


def stream_dropped_calls(spark, root):
    return jobs.dropped_calls(spark, _files(root, "call_records"), run_dir(spark, "stream_dropped_calls"))


def stream_calls_exactly_once(spark, root):
    return jobs.calls_exactly_once(spark, _files(root, "call_records"), run_dir(spark, "stream_calls"))


def calls_per_cell_hour(spark, root):
    return jobs.calls_per_cell_hour(spark, _files(root, "call_records"), run_dir(spark, "stream_cell_hours"))


def stream_callbacks(spark, root):
    return jobs.callbacks(spark, _files(root, "call_records"), run_dir(spark, "stream_callbacks"))


def stream_session_orders(spark, root):
    return jobs.session_orders(spark, _files(root, "access_log"), run_dir(spark, "stream_session_orders"))


def stream_car_trips(spark, root):
    return trips.car_trips(spark, _files(root, "passages"), run_dir(spark, "stream_car_trips"))


def stream_current_orders(spark, root):
    return orders.follow_orders(spark, _files(root, "order_messages"), run_dir(spark, "stream_current_orders"))
