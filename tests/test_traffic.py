import datetime as dt

from quarry.operators import traffic as tr
from quarry.sources.passages import load_passages, rejected_passages

RAW = "date string, monitor_id string, camera_id string, car string, action_time string, speed string, road_id string, area_id string"


def raw(spark, rows):
    full = []
    for r in rows:
        d = dict(date="2026-12-18", monitor_id="0001", camera_id="00001", car="A1", action_time="2026-12-18 08:00:00",
                 speed="50", road_id="01", area_id="01")
        d.update(r)
        full.append(tuple(d[c] for c in ["date", "monitor_id", "camera_id", "car", "action_time", "speed", "road_id", "area_id"]))
    return spark.createDataFrame(full, RAW)


def test_load_passages_types_and_rejects(spark):
    rows = [dict(car=" ab1 ", speed=" 30"), dict(car=" ab1 ", speed=" 30"), dict(speed="NaN"), dict(speed="3O"),
            dict(speed="-5"), dict(car=None), dict(car="  "), dict(action_time="bad"), dict(area_id=" ", speed="120")]
    ok = load_passages(raw(spark, rows)).collect()
    assert sorted((r["car"], r["speed"], r["area_id"]) for r in ok) == [("A1", 120, None), ("AB1", 30, "01")]
    reasons = sorted(r["reason"] for r in rejected_passages(raw(spark, rows)).collect())
    assert reasons == ["action_time", "car", "car", "speed", "speed", "speed"]


def test_route_conversion_example(spark):
    times = [f"2026-12-18 08:0{i}:00" for i in range(6)]
    rows = [dict(monitor_id=m, action_time=t) for m, t in zip(["1", "2", "1", "3", "1", "2"], times)]
    out = {r["k"]: r for r in tr.route_conversion(load_passages(raw(spark, rows)), ["1", "2"]).collect()}
    assert out[1]["occurrences"] == 3 and out[2]["occurrences"] == 2
    assert out[1]["rate"] is None and abs(out[2]["rate"] - 2 / 3) < 1e-12


def test_top_days_per_month_on_different_days(spark):
    rows = [dict(action_time="2026-10-01 08:00:00", speed="34"), dict(action_time="2026-10-01 09:00:00", speed="38"),
            dict(action_time="2026-10-02 09:00:00", speed="36"), dict(action_time="2026-10-03 09:00:00", speed="35")]
    got = [(r["rank"], r["day"], r["peak_speed"]) for r in tr.top_days_per_month(load_passages(raw(spark, rows))).orderBy("rank").collect()]
    assert got == [(1, dt.date(2026, 10, 1), 38), (2, dt.date(2026, 10, 2), 36)]


def test_monitor_health_silent_camera_and_monitor(spark):
    cams = spark.createDataFrame([("0001", "00001"), ("0001", "00002"), ("0009", "00009")], "monitor_id string, camera_id string")
    p = load_passages(raw(spark, [dict(), dict(monitor_id="0005", camera_id="00005")]))
    got = {r["monitor_id"]: (r["registered"], r["seen"], r["faulty_cameras"], r["normal"]) for r in tr.monitor_health(p, cams).collect()}
    assert got == {"0001": (2, 1, ["00002"], False), "0009": (1, 0, ["00009"], False)}


def test_speeding_bands_and_common_vehicles(spark):
    rows = [dict(speed="120", car="X"), dict(speed="119", car="X", area_id="02"), dict(speed="60"), dict(speed="59", area_id=" ")]
    p = load_passages(raw(spark, rows))
    r = tr.speeding_monitors(p).first()
    assert (r["high"], r["medium"], r["normal"], r["low"]) == (1, 1, 1, 1)
    assert [x["car"] for x in tr.common_vehicles(p, "01", "02").collect()] == ["X"]


def test_vehicle_tracks_keep_repeats_in_time_order(spark):
    rows = [dict(monitor_id="0002", action_time="2026-12-18 08:02:00"), dict(monitor_id="0001", action_time="2026-12-18 08:01:00"),
            dict(monitor_id="0001", action_time="2026-12-18 08:03:00")]
    r = tr.vehicle_tracks(load_passages(raw(spark, rows))).first()
    assert (r["track"], r["passages"]) == ("0001,0002,0001", 3)


def test_congestion_features_slots(spark):
    rows = [dict(monitor_id="0002", action_time="2026-12-18 08:00:10", speed="40"),
            dict(monitor_id="0002", action_time="2026-12-18 08:01:10", speed="95"),
            dict(monitor_id="0001", action_time="2026-12-18 08:00:20", speed="20"),
            dict(monitor_id="0003", action_time="2026-12-18 07:59:20", speed="30")]
    got = {r["minute"].strftime("%H:%M"): r for r in tr.congestion_features(load_passages(raw(spark, rows))).where("monitor_id = '0002'").collect()}
    r = got["08:00"]
    assert r["label"] == 9
    assert r["features"] == [40.0, None, None, 20.0, None, None, None, 30.0, None]
