from pyspark.sql import functions as F

from quarry.sources.passages import load_passages
from quarry.streaming.trips import car_trips


def plain_trips(rows, gap=1800):
    """Trips of (car, seconds, monitor) rows, followed one by one."""
    latest, open_trips, out = max(r[1] for r in rows), {}, []
    for car, at, monitor in sorted(rows, key=lambda r: (r[1], r[2])):
        trip = open_trips.setdefault(car, [])
        if trip and at - trip[-1][0] > gap:
            out.append((car, trip))
            trip = open_trips[car] = []
        trip.append((at, monitor))
    out += [(car, t) for car, t in open_trips.items() if latest - t[-1][0] > gap]
    return {(car, t[0][0], t[-1][0], len(t), len({m for _, m in t}), t[0][1], t[-1][1]) for car, t in out}


def test_trips_are_reported_once_however_the_stream_is_cut(spark, data_dir, scratch):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/passages.parquet").where("action_time < '2026-12-21'")
    rows = [(r.car, r.s, r.monitor_id) for r in load_passages(raw).select(
        "car", F.unix_seconds("action_time").alias("s"), "monitor_id").collect()]
    want = plain_trips(rows)
    # Cuts within a second, between copies of a row, and within a trip.
    ordered = raw.orderBy("action_time", "car", "monitor_id").toPandas()
    cuts = [0, 1, len(ordered) // 3, len(ordered) // 3 + 7, len(ordered) // 2, len(ordered)]

    def found(df):
        return [(r.car, r.s, r.e, r.passages, r.monitors, r.first_monitor, r.last_monitor) for r in df.select(
            "*", F.unix_seconds("start_time").alias("s"), F.unix_seconds("end_time").alias("e")).collect()]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        spark.createDataFrame(ordered[a:b], raw.schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        got = found(car_trips(spark, f"{scratch}/in/*", f"{scratch}/out"))  # stops after each call
        assert len(got) == len(set(got)) and set(got) <= want
    assert set(got) == want and len(want) > 20
    whole = found(car_trips(spark, f"{scratch}/in/*", f"{scratch}/out_whole"))
    assert len(whole) == len(want) and set(whole) == want
