"""Road-traffic jobs over the raw passages table, the camera registry and areas."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from quarry.operators import traffic as tr
from quarry.runtime import run_dir
from quarry.sources.passages import load_passages as type_passages
from quarry.sources.passages import rejected_passages
from quarry.sources.tables import read_table, spread, write_and_read


def passages(spark, root):
    """Typed, distinct passages; the input of every other traffic job."""
    return type_passages(spread(read_table(spark, root, "passages")))


def load_passages(spark, root):
    """Ingest: write the typed table by date and the rejected rows with reasons."""
    out = run_dir(spark, "load_passages")
    raw = spread(read_table(spark, root, "passages"))
    write_and_read(rejected_passages(raw), f"{out}/quarantine")
    return write_and_read(type_passages(raw), f"{out}/passages", partition_by=["date"]).select(
        "date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id")


def monitor_health(spark, root):
    return tr.monitor_health(passages(spark, root), read_table(spark, root, "cameras"))


def monitor_flow(spark, root):
    return tr.monitor_flow(passages(spark, root))


def top_monitors(spark, root):
    return tr.top_monitors(passages(spark, root))


def top_monitor_details(spark, root):
    return tr.top_monitor_details(passages(spark, root))


def speeding_monitors(spark, root):
    return tr.speeding_monitors(passages(spark, root))


def fastest_cars(spark, root):
    return tr.fastest_cars(passages(spark, root))


def common_vehicles(spark, root, a: str = "01", b: str = "02"):
    return tr.common_vehicles(passages(spark, root), a, b)


def vehicle_tracks(spark, root):
    """Daily car tracks, written to the car track table."""
    tracks = tr.vehicle_tracks(passages(spark, root))
    return write_and_read(tracks, f"{run_dir(spark, 'car_tracks')}/tracks")


def stratified_vehicle_sample(spark, root, n: int = 100, seed: int = 7):
    """Sampled cars, written with every passage of those cars as a side table."""
    out = run_dir(spark, "vehicle_sample")
    p = passages(spark, root)
    sample = write_and_read(tr.stratified_sample(p, n, seed), f"{out}/cars")
    write_and_read(p.join(sample.select("car").distinct(), "car", "left_semi"), f"{out}/passages")
    return sample


ROUTE = ["0040", "0041", "0042", "0043", "0044"]


def route_conversion(spark, root, route=tuple(ROUTE)):
    return tr.route_conversion(passages(spark, root), list(route))


def area_top_roads(spark, root):
    report = tr.area_top_roads(passages(spark, root), read_table(spark, root, "areas"))
    return write_and_read(report, f"{run_dir(spark, 'area_road_report')}/report")


def congestion_features(spark, root):
    return tr.congestion_features(passages(spark, root))


def congestion_forecast(spark, root):
    """Train one model per monitor; save the kept models and a monitor -> model table."""
    from quarry.operators.forecast import congestion_forecast as forecast
    out = run_dir(spark, "congestion_models")
    p = passages(spark, root)
    feats = tr.congestion_features(p)
    models = write_and_read(forecast(feats, tr.latest_minute_features(p)), f"{out}/models",
                            partition_by=["monitor_id"])
    index = models.select("monitor_id", F.concat(F.lit(f"{out}/models/monitor_id="), "monitor_id").alias("model_path"))
    write_and_read(index, f"{out}/model_index")
    return models.select("monitor_id", "accuracy", "predicted_class")


def top_days_per_month(spark, root):
    return tr.top_days_per_month(passages(spark, root))


def monitor_range_cars(spark, root, start="2027-01-01 08:00:00", end="2027-01-01 09:00:00"):
    # Parameters are UTC wall-clock times.
    return tr.monitor_range_cars(passages(spark, root), start + "Z", end + "Z")


def hot_monitors(spark, root, fraction: float = 0.05, k: int = 3):
    from quarry.operators.relational import hot_keys
    return hot_keys(read_table(spark, root, "passages"), "monitor_id", fraction, k)


def speed_quantiles(spark, root):
    return tr.speed_quantiles(passages(spark, root))


def car_daily_stats(spark, root):
    return tr.car_daily_stats(passages(spark, root))


def unregistered_cameras(spark, root):
    return tr.unregistered_cameras(passages(spark, root), read_table(spark, root, "cameras"))


def road_hierarchy(spark, root):
    return tr.road_hierarchy(passages(spark, root), read_table(spark, root, "areas"))


def traffic_task_summary(spark, root, task: str | None = None):
    """Monitor health counts for a task's inclusive date range, as one report row.

    The task row holds JSON parameters, as a task table would; the row is written to
    the monitor state table.
    """
    task = task or json.dumps({"task_id": "t1", "start": "2026-12-20", "end": "2026-12-22"})
    params = (spark.createDataFrame([(task,)], "params string")
              .select(F.from_json("params", "task_id string, start date, end date").alias("p")).select("p.*"))
    p = params.first()  # one configuration row
    rows = passages(spark, root).where(F.col("date").between(F.lit(p["start"]), F.lit(p["end"])))
    health = tr.monitor_health(rows, read_table(spark, root, "cameras"))
    detail = F.array_join(F.sort_array(F.collect_list(F.when(~F.col("normal"), F.concat(
        F.col("monitor_id"), F.lit(":"), F.array_join("faulty_cameras", ",")))))
        , "~")
    summary = health.agg(
        F.count_if("normal").alias("normal_monitors"),
        F.sum(F.when(F.col("normal"), F.col("registered")).otherwise(0)).cast("bigint").alias("normal_cameras"),
        F.count_if(~F.col("normal")).alias("abnormal_monitors"),
        F.sum(F.size("faulty_cameras")).cast("bigint").alias("abnormal_cameras"),
        detail.alias("abnormal_detail"))
    summary = summary.select(F.lit(p["task_id"]).alias("task_id"), "*")
    return write_and_read(summary, f"{run_dir(spark, 'monitor_state')}/state")


def speed_linear_regression(spark, root):
    from quarry.operators.ml import speed_regression
    return speed_regression(passages(spark, root))


def car_following(spark, root, first: str | None = None, last: str | None = None, cars: list[str] | None = None):
    """Cars that follow another car past three or more monitors."""
    return tr.car_following(passages(spark, root), first, last, cars)


def monitor_typical_speed(spark, root):
    """Typical speed per monitor and hour of day."""
    return tr.monitor_typical_speed(passages(spark, root))


def passage_retention(spark, root, day: str | None = None, keep_days: int = 14):
    """Keep a passage table to ``keep_days`` days before ``day`` (default: yesterday in UTC).

    The job makes a catalog table of its own, registers the date folders that landed in it, and
    drops expired dates with their files; files of kept dates are not touched. Returns the
    rows of each date before the job, and whether it was dropped.
    """
    today = dt.date.fromisoformat(day) if day else dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    oldest = F.lit(today - dt.timedelta(days=keep_days))
    name = f"passages_{uuid.uuid4().hex}"
    rows = passages(spark, root)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {name} ({fields}) USING parquet PARTITIONED BY (`date`)")
    place = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first().data_type
    rows.write.mode("append").partitionBy("date").parquet(place)
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    counts = spark.table(name).groupBy("date").agg(F.count(F.lit(1)).alias("passages"))
    report = write_and_read(counts.withColumn("dropped", F.col("date") <= oldest), f"{run_dir(spark, 'retention')}/report")
    for r in report.where("dropped").select("date").collect():
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (`date` = DATE'{r.date}')")
    return report
