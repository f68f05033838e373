"""Road-traffic analytics over typed camera passages.

A *monitor* is the set of cameras facing one way on one road. Inputs are the typed
passages (``quarry.sources.passages.load_passages``), the camera registry and areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date, utc_hour, utc_trunc_minute
from quarry.operators.aggregates import register_trimmed_mean
from quarry.operators.relational import top_n_per_group, with_dense_index
from quarry.runtime import checked_broadcast, cut_lineage


def monitor_health(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Per registry monitor: registered cameras, seen ones, the unseen list, normal."""
    reg = cameras.select("monitor_id", "camera_id").distinct()
    seen = passages.select("monitor_id", "camera_id").distinct().withColumn("__seen", F.lit(True))
    j = reg.join(seen, ["monitor_id", "camera_id"], "left")
    out = j.groupBy("monitor_id").agg(
        F.count(F.lit(1)).cast("int").alias("registered"),
        F.count_if(F.col("__seen").isNotNull()).cast("int").alias("seen"),
        F.sort_array(F.collect_list(F.when(F.col("__seen").isNull(), F.col("camera_id")))).alias("faulty_cameras"))
    return out.withColumn("normal", F.size("faulty_cameras") == 0)


def monitor_flow(passages: DataFrame) -> DataFrame:
    return passages.groupBy("monitor_id").agg(
        F.sort_array(F.collect_set("camera_id")).alias("cameras"),
        F.count(F.lit(1)).alias("passages"),
        F.count_distinct("car").alias("cars"),
    ).select("monitor_id", "cameras", F.size("cameras").cast("int").alias("camera_count"), "passages", "cars")


def top_monitors(passages: DataFrame, n: int = 5) -> DataFrame:
    counts = passages.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("passages"))
    ranked = top_n_per_group(counts, [], [F.col("passages").desc(), F.col("monitor_id")], n)
    return ranked.select(F.col("rank").cast("int"), "monitor_id", "passages")


def top_monitor_details(passages: DataFrame, n: int = 5) -> DataFrame:
    top = F.broadcast(top_monitors(passages, n).select("monitor_id"))  # at most n rows
    return passages.join(top, "monitor_id", "left_semi").select(*passages.columns)


def speeding_monitors(passages: DataFrame, n: int = 5) -> DataFrame:
    s = F.col("speed")
    counts = passages.groupBy("monitor_id").agg(
        F.count_if(s >= 120).alias("high"), F.count_if((s >= 90) & (s < 120)).alias("medium"),
        F.count_if((s >= 60) & (s < 90)).alias("normal"), F.count_if(s < 60).alias("low"))
    order = [F.col(c).desc() for c in ("high", "medium", "normal", "low")] + [F.col("monitor_id")]
    return top_n_per_group(counts, [], order, n).select(
        F.col("rank").cast("int"), "monitor_id", "high", "medium", "normal", "low")


def fastest_cars(passages: DataFrame, monitors: int = 5, n: int = 10) -> DataFrame:
    top = F.broadcast(speeding_monitors(passages, monitors).select("monitor_id"))  # at most `monitors` rows
    rows = passages.join(top, "monitor_id", "left_semi")
    order = [F.col("speed").desc(), F.col("action_time"), F.col("car"), F.col("camera_id")]
    return top_n_per_group(rows, ["monitor_id"], order, n).select(
        "monitor_id", F.col("rank").cast("int"), "car", "speed", "action_time", "camera_id")


def common_vehicles(passages: DataFrame, a: str = "01", b: str = "02", by: str = "area_id") -> DataFrame:
    """Cars seen in both ``a`` and ``b`` (areas, or monitors with ``by='monitor_id'``),
    found with one aggregation instead of intersecting two car sets."""
    hits = passages.where(F.col(by).isin(a, b)).groupBy("car").agg(
        F.max((F.col(by) == a).cast("int")).alias("in_a"), F.max((F.col(by) == b).cast("int")).alias("in_b"))
    return hits.where((F.col("in_a") == 1) & (F.col("in_b") == 1)).select("car")


TRACK_ORDER = ["action_time", "monitor_id", "camera_id"]


def vehicle_tracks(passages: DataFrame, cars: DataFrame | None = None) -> DataFrame:
    """Each car's monitors per date in time order, joined with ``,``."""
    rows = passages if cars is None else passages.join(cars.select("car"), "car", "left_semi")
    packed = rows.groupBy("date", "car").agg(
        F.sort_array(F.collect_list(F.struct(*TRACK_ORDER))).alias("p"))
    return packed.select("date", "car", F.array_join(F.transform("p", lambda x: x["monitor_id"]), ",").alias("track"),
                         F.size("p").cast("bigint").alias("passages"))


def route_conversion(passages: DataFrame, route: Sequence[str]) -> DataFrame:
    """Occurrences of each route prefix as consecutive monitors in daily car tracks,
    overlapping matches included, and the rate to the previous prefix."""
    route = list(route)
    w = Window.partitionBy("date", "car").orderBy(*TRACK_ORDER)
    rows = passages.select("date", "car", *TRACK_ORDER)
    for i in range(1, len(route)):
        rows = rows.withColumn(f"__n{i}", F.lead("monitor_id", i).over(w))
    aggs = []
    for k in range(1, len(route) + 1):
        cond = F.col("monitor_id") == route[0]
        for i in range(1, k):
            cond = cond & (F.col(f"__n{i}") == route[i])
        aggs.append(F.count_if(cond).alias(f"k{k}"))
    counts = rows.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(",".join(route[:k])).alias("prefix"), F.col(f"k{k}").alias("occurrences"))
        for k in range(1, len(route) + 1)])).alias("x")).select("x.*")
    prev = F.lag("occurrences").over(Window.orderBy("k"))  # one row per prefix
    return stacked.select(F.col("k").cast("int"), "prefix", "occurrences",
                          F.when(prev > 0, F.col("occurrences") / prev).cast("double").alias("rate"))


def area_top_roads(passages: DataFrame, areas: DataFrame, n: int = 3) -> DataFrame:
    """Busiest roads per area name, with a ``monitor=count|...`` breakdown."""
    names = checked_broadcast(areas.select("area_id", "area_name"))
    rows = passages.where(F.col("area_id").isNotNull()).join(names, "area_id")
    per_monitor = rows.groupBy("area_name", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("c"))
    per_road = per_monitor.groupBy("area_name", "road_id").agg(
        F.sum("c").alias("passages"),
        F.sort_array(F.collect_list(F.struct("monitor_id", "c"))).alias("m"))
    ranked = top_n_per_group(per_road, ["area_name"], [F.col("passages").desc(), F.col("road_id")], n)
    breakdown = F.array_join(F.transform("m", lambda x: F.concat(x["monitor_id"], F.lit("="), x["c"].cast("string"))), "|")
    return ranked.select("area_name", F.col("rank").cast("int"), "road_id", "passages", breakdown.alias("monitor_counts"))


def top_days_per_month(passages: DataFrame, n: int = 2) -> DataFrame:
    daily = passages.groupBy(utc_date(F.col("action_time")).alias("day")).agg(F.max("speed").alias("peak_speed"))
    daily = daily.withColumn("year", F.year("day")).withColumn("month", F.month("day"))
    ranked = top_n_per_group(daily, ["year", "month"], [F.col("peak_speed").desc(), F.col("day")], n)
    return ranked.select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("rank").cast("int"), "day",
                         F.col("peak_speed").cast("int"))


def monitor_range_cars(passages: DataFrame, start: str, end: str) -> DataFrame:
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    rows = passages.where(F.col("action_time").between(lo, hi))
    out = rows.groupBy("monitor_id").agg(F.sort_array(F.collect_set("car")).alias("cars"))
    return out.withColumn("car_count", F.size("cars").cast("int"))


def speed_quantiles(passages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("speed", [0.5, 0.95], accuracy)
    out = passages.groupBy("date", "monitor_id").agg(F.count(F.lit(1)).alias("passages"), q.alias("q"))
    return out.select("date", "monitor_id", "passages", F.get("q", 0).cast("int").alias("p50"),
                      F.get("q", 1).cast("int").alias("p95"))


def car_daily_stats(passages: DataFrame) -> DataFrame:
    return passages.groupBy("date", "car").agg(
        F.count(F.lit(1)).alias("passages"), F.count_distinct("monitor_id").alias("monitors"),
        F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"),
        F.max("speed").cast("int").alias("max_speed"))


def unregistered_cameras(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    rows = passages.join(cameras.select("monitor_id", "camera_id"), ["monitor_id", "camera_id"], "left_anti")
    return rows.groupBy("monitor_id", "camera_id").agg(
        F.count(F.lit(1)).alias("passages"), F.min("action_time").alias("first_seen"),
        F.max("action_time").alias("last_seen"))


def road_hierarchy(passages: DataFrame, areas: DataFrame) -> DataFrame:
    links = passages.where(F.col("area_id").isNotNull()).select("area_id", "road_id", "monitor_id").distinct()
    area_nodes = (links.groupBy("area_id").agg(F.sort_array(F.collect_set(F.concat(F.lit("road:"), "road_id"))).alias("children"))
                  .join(areas.select("area_id", "area_name"), "area_id", "left")
                  .select(F.concat(F.lit("area:"), "area_id").alias("node"), F.col("area_name").alias("name"), "children"))
    road_nodes = (links.groupBy("road_id").agg(F.sort_array(F.collect_set(F.concat(F.lit("monitor:"), "monitor_id"))).alias("children"))
                  .select(F.concat(F.lit("road:"), "road_id").alias("node"), F.lit(None).cast("string").alias("name"), "children"))
    return area_nodes.unionByName(road_nodes)


def stratified_sample(passages: DataFrame, n: int = 100, seed: int = 7) -> DataFrame:
    """About ``n`` distinct (date, hour, car) units spread over days and hours in
    proportion to traffic; cars are chosen by a seeded hash, so a seed fixes the sample."""
    units = passages.select("date", utc_hour(F.col("action_time")).alias("hour"), "car").distinct()
    days = units.select(F.count_distinct("date")).scalar()
    day_quota = F.floor(F.lit(n) / days)
    per_hour = units.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("cars"))
    w_day = Window.partitionBy("date")
    per_hour = per_hour.withColumn("quota", F.floor(F.col("cars") * day_quota / F.sum("cars").over(w_day)))
    ranked = units.join(per_hour.select("date", "hour", "quota"), ["date", "hour"])
    key = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("car")))
    w = Window.partitionBy("date", "hour").orderBy(key, F.col("car"))
    return (ranked.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= F.col("quota"))
            .select("date", F.col("hour").cast("int"), "car"))


def minute_means(passages: DataFrame) -> DataFrame:
    minute = utc_trunc_minute(F.col("action_time"))
    return passages.groupBy("monitor_id", minute.alias("minute")).agg(F.avg("speed").alias("s"))


def minute_features(means: DataFrame) -> DataFrame:
    """(monitor_id, minute, features): mean speeds of the monitor, then of its
    neighbours numbered one below and one above, at that minute and the two before.

    Each minute mean is sent once to every (monitor, minute, slot) it feeds, then one
    aggregation pivots the nine slots; no self-join per lag.
    """
    num = F.col("monitor_id").cast("int")
    slots = []
    for g, dm in enumerate((0, 1, -1)):  # own monitor; feeds m+1 as its m-1; feeds m-1 as its m+1
        for lag in range(3):
            slots.append(F.struct(
                F.lpad((num + dm).cast("string"), 4, "0").alias("target"),
                (F.col("minute") + F.expr(f"INTERVAL {lag} MINUTES")).alias("t"),
                F.lit(g * 3 + lag).alias("slot")))
    fed = means.select("s", F.explode(F.array(*slots)).alias("x")).select("x.target", "x.t", "x.slot", "s")
    feats = fed.groupBy(F.col("target").alias("monitor_id"), F.col("t").alias("minute")).agg(
        *[F.max(F.when(F.col("slot") == i, F.col("s"))).alias(f"f{i}") for i in range(9)])
    return feats.select("monitor_id", "minute", F.array(*[F.col(f"f{i}").cast("double") for i in range(9)]).alias("features"))


def congestion_features(passages: DataFrame) -> DataFrame:
    """Per (monitor, minute t) with a passage in minute t+1: label = min(10, speed
    div 10) of minute t+1's mean, and the nine mean-speed features of minute t."""
    means = minute_means(passages)
    labels = means.select("monitor_id", (F.col("minute") - F.expr("INTERVAL 1 MINUTES")).alias("minute"),
                          F.least(F.lit(10), F.floor(F.col("s") / 10)).cast("int").alias("label"))
    return labels.join(minute_features(means), ["monitor_id", "minute"], "left").select(
        "monitor_id", "minute", "label", F.coalesce("features", F.array_repeat(F.lit(None).cast("double"), 9)).alias("features"))


def latest_minute_features(passages: DataFrame) -> DataFrame:
    """Features of each monitor's latest minute with a passage: the input of a
    forecast for the minute after it."""
    means = minute_means(passages)
    last = means.groupBy("monitor_id").agg(F.max("minute").alias("minute"))
    return minute_features(means).join(last, ["monitor_id", "minute"], "left_semi")


def car_following(passages: DataFrame, first: str | None = None, last: str | None = None,
                  cars: Sequence[str] | None = None, seconds: int = 300, monitors: int = 3) -> DataFrame:
    """Cars that pass the same monitors as another car shortly after it, on the same day.

    Optional: an inclusive date range and the followed cars. Passages meet only within a
    monitor and a time slot, so a busy monitor is spread over its slots. Cars are numbered, the
    followers of a passage travel as one list of numbers, and only those met often enough become rows.
    """
    rows = passages.select("date", "monitor_id", "car", F.unix_seconds("action_time").alias("t")).distinct()
    if first:
        rows = rows.where(F.col("date") >= F.lit(first).cast("date"))
    if last:
        rows = rows.where(F.col("date") <= F.lit(last).cast("date"))
    rows = cut_lineage(rows)
    numbers = with_dense_index(rows.select("car").distinct(), [F.col("car")], "id").select("car", F.col("id").cast("int"))
    ahead = rows.where(F.col("car").isin(*cars)) if cars is not None else rows
    ahead, rows = (df.join(numbers, "car").select("date", "monitor_id", F.col("id").alias("car"), "t") for df in (ahead, rows))
    slot = F.floor(F.col("t") / seconds)
    ahead = ahead.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    slots = rows.groupBy("date", "monitor_id", slot.alias("slot")).agg(F.collect_list(F.struct("t", "car")).alias("near"))
    behind = F.filter("near", lambda x: (x["car"] != F.col("car")) & (x["t"] > F.col("t")) & (x["t"] <= F.col("t") + seconds))
    met = (ahead.join(slots, ["date", "monitor_id", "slot"])
           .select("date", "car", "monitor_id", F.transform(behind, lambda x: x["car"]).alias("followers"))
           .repartition("date", "car")  # serves all groupings below
           .groupBy("date", "car", "monitor_id").agg(F.array_distinct(F.flatten(F.collect_list("followers"))).alias("followers"))
           .groupBy("date", "car").agg(F.sort_array(F.flatten(F.collect_list("followers"))).alias("met")))
    # A follower stands there once for each monitor: it has m - monitors + 1 places with itself ``monitors`` - 1 places on.
    often = F.filter("met", lambda x, i: x == F.get("met", i + (monitors - 1)))
    found = (met.select("date", "car", F.explode(often).alias("follower"))
             .groupBy("date", "car", "follower").agg((F.count(F.lit(1)) + (monitors - 1)).alias("monitors")))
    for c in ("car", "follower"):
        found = found.join(numbers.select(F.col("id").alias(c), F.col("car").alias("name")), c).drop(c).withColumnRenamed("name", c)
    return found.select("date", "car", "follower", "monitors")


def monitor_typical_speed(passages: DataFrame) -> DataFrame:
    """Mean speed per monitor and hour of day without the slowest and fastest tenth.

    Equal speeds are counted first, so a busy monitor comes down to one row per speed.
    """
    spark = passages.sparkSession
    register_trimmed_mean(spark)
    speeds = (passages.groupBy("monitor_id", utc_hour(F.col("action_time")).alias("hour"), "speed")
              .agg(F.count(F.lit(1)).alias("n")))
    # Python aggregates can't stand beside others, so a window adds the totals first.
    return spark.sql("""SELECT monitor_id, hour, passages, trimmed_mean(speed, n) AS typical_speed
                        FROM (SELECT *, sum(n) OVER (PARTITION BY monitor_id, hour) AS passages FROM {speeds})
                        GROUP BY monitor_id, hour, passages""", speeds=speeds)
