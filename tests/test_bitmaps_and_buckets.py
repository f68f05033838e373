import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.bitmaps import active_in_periods, daily_bitmaps
from quarry.plans import learning


def test_bitmaps_count_like_sets_over_many_days(spark):
    """90 days; users 0 to 9 are active on all of them, others on a few."""
    rng = random.Random(1)
    days = [dt.date(2026, 11, 1) + dt.timedelta(i) for i in range(90)]
    rows = [(f"u{i}", d) for d in days for i in [*range(10), *rng.sample(range(10, 50_000), 5)]]
    df = spark.createDataFrame(rows + rows[:9] + [(None, days[0])], "user string, day date")
    maps, numbers = daily_bitmaps(df, "user", "day")
    got = active_in_periods(maps, F.lit("all"), 90).first()
    assert (got.any_day, got.every_day) == (len({u for u, _ in rows}), 10) and numbers.count() == got.any_day
    months = {r.period: (r.any_day, r.every_day) for r in active_in_periods(maps, F.month("day"), 31).collect()}
    assert months[12] == (len({u for u, d in rows if d.month == 12}), 10) and months[11][1] == 0


def test_bucketed_tables_join_without_a_shuffle(spark, data_dir):
    df = learning.device_installs(spark, f"{data_dir}/sf0.001")
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    shown = spark.read.parquet(f"{data_dir}/sf0.001/app_impressions.parquet")
    known = spark.read.parquet(f"{data_dir}/sf0.001/app_history.parquet")
    got = df.agg(F.sum("impressions"), F.sum("installs"), F.count("*")).first()
    kept = shown.join(known, "device_id", "left_semi")
    assert tuple(got) == (kept.count(), kept.where("label = 1").count(), kept.select("device_id").distinct().count())
