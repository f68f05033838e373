"""Reports, lasting tables loaded day by day, text imports and car pairs, on small made-up rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import clickstream as cs
from quarry.operators import traffic as tr
from quarry.plans import clickstream as jobs
from quarry.plans import shop
from quarry.plans import traffic as traffic_jobs
from quarry.sources.files import read_nested
from quarry.sources.tables import read_table, write_and_read
from quarry.streaming import jobs as streams

DAY = 86_400_000
FIRST = 20_440 * DAY  # 2025-12-18


def events(spark, rows):
    """Rows of dicts as events; columns left out are null."""
    schema = ("source_file string, line_no bigint, s_time bigint, en string, pl string, u_ud string, u_mid string, "
              "oid string, cua decimal(18,2), cut string, pt string, ca string, ac string, du bigint")
    names = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple({"source_file": "f", "line_no": i, "pl": "ios", **r}.get(n) for n in names)
                                  for i, r in enumerate(rows)], schema)


def test_order_attributes_come_from_the_first_event_that_has_them(spark):
    rows = [dict(s_time=FIRST + 5, en="e_crt", oid="a", cua=Decimal("10.50"), cut=" "),
            dict(s_time=FIRST + DAY, en="e_cs", oid="a", cut="EUR", cua=Decimal(99)),
            dict(s_time=FIRST + 2 * DAY, en="e_cs", oid="a"), dict(s_time=FIRST, en="e_cr", oid="b", pt="card"),
            dict(s_time=FIRST, en="e_crt", oid=" "), dict(s_time=FIRST, en="e_pv", oid="c")]
    got = {tuple(r) for r in cs.order_report(events(spark, rows)).collect()}
    d, zero, paid = dt.date(2025, 12, 18), Decimal("0.00"), Decimal("10.50")
    assert got == {(d, "EUR", "unknown", 1, 0, 0, paid, zero, zero), (d + dt.timedelta(1), "EUR", "unknown", 0, 1, 0, zero, paid, zero),
                   (d, "unknown", "card", 0, 0, 1, zero, zero, zero)}


def test_custom_events_count_visitors_anew_for_all_platforms(spark):
    one = dict(s_time=FIRST, en="e_e", ca="video", ac="play", u_ud="v")
    rows = [dict(one, du=4), dict(one, pl="web"), dict(one, pl="web", u_ud=" ", du=8), dict(one, ac=""), dict(one, en="e_pv")]
    got = {(r.platform, r.events, r.visitors, r.mean_duration) for r in cs.custom_event_report(events(spark, rows)).collect()}
    assert got == {("ios", 1, 1, 4.0), ("web", 2, 1, 8.0), ("all", 3, 1, 6.0)}


def test_days_load_in_any_order_and_again(spark, scratch):
    rows = [dict(s_time=FIRST + d * DAY + i, en=en, u_ud=u, u_mid=m) for i, (d, en, u, m) in enumerate(
        [(0, "e_pv", "a", "m1"), (0, "e_crt", "a", None), (1, "e_pv", "a", "m2"), (1, "e_pv", "b", None), (2, "e_l", "b", "m1")])]
    ev = cs.with_day(events(spark, rows))
    days = [dt.date(2025, 12, 18) + dt.timedelta(i) for i in range(3)]

    def profiles(order, name):
        for d in order:
            jobs.load_visitor_day(ev, f"{scratch}/{name}", d)
        return {tuple(r) for r in cs.visitor_profiles(spark.read.parquet(f"{scratch}/{name}")).collect()}

    want = {("a", days[0], days[1], 2, 2, 1, "m2"), ("b", days[1], days[2], 2, 1, 0, "m1")}
    assert profiles(days, "x") == profiles([days[2], days[0], days[1], days[0]], "y") == want


def test_rerun_of_a_registry_day_changes_nothing(spark, scratch):
    rows = [dict(s_time=FIRST + d * DAY, en="e_pv", u_mid=m) for d, m in [(0, "old"), (0, "new"), (1, "new"), (1, "late"), (0, "bad\n"), (0, "New")]]
    ev = cs.with_day(events(spark, rows))
    day = dt.date(2025, 12, 18)
    known = spark.createDataFrame([("old", day, None, None)], jobs.REGISTRY_SCHEMA)
    table = f"{scratch}/registry"
    write_and_read(known, table, partition_by=["loaded_day"])
    for d in (day, day + dt.timedelta(1), day, day):
        jobs.load_registry_day(ev, table, d)
        rows = sorted((r.member_id, r.first_day, r.loaded_day) for r in spark.read.schema(jobs.REGISTRY_SCHEMA).parquet(table).collect() if r.loaded_day)
    assert rows == [("New", day, day), ("late", day + dt.timedelta(1), day + dt.timedelta(1)), ("new", day, day)]
    assert spark.read.schema(jobs.REGISTRY_SCHEMA).parquet(table).where("member_id = 'old' AND loaded_day IS NULL").count() == 1


def test_followers_match_brute_force(spark):
    rng, start = np.random.default_rng(2), dt.datetime(2027, 1, 5, 9)
    rows = [(start.date(), f"{m:04}", f"c{c}", start + dt.timedelta(seconds=int(t)))
            for m, c, t in zip(rng.integers(0, 6, 150), rng.integers(0, 6, 150), rng.integers(0, 60, 150) * 60)]
    met = defaultdict(set)
    for _, m, a, t in rows:
        for _, n, b, u in rows:
            if m == n and a != b and 0 < (u - t).total_seconds() <= 300:
                met[a, b].add(m)
    df = spark.createDataFrame(rows, "date date, monitor_id string, car string, action_time timestamp")
    got = {(r.car, r.follower): r.monitors for r in tr.car_following(df).collect()}
    assert got == {k: len(v) for k, v in met.items() if len(v) >= 3} and got
    assert {r.car for r in tr.car_following(df, "2027-01-05", "2027-01-05", ["c1"]).collect()} == {a for a, _ in got if a == "c1"}
    assert tr.car_following(df, first="2027-01-06").count() == 0


def test_typical_speed_leaves_out_a_tenth_at_each_end(spark):
    speeds = [200] * 2 + [50] * 10 + [60] * 8 + [1]
    at = dt.datetime(2027, 1, 5, 9)
    df = spark.createDataFrame([("1", at, s) for s in speeds] + [("2", at, 7)], "monitor_id string, action_time timestamp, speed int")
    got = {r.monitor_id: (r.passages, r.typical_speed) for r in tr.monitor_typical_speed(df).collect()}
    assert got == {"1": (21, float(np.mean(sorted(speeds)[2:-2]))), "2": (1, 7.0)}


def test_retention_drops_old_dates_only(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    report = traffic_jobs.passage_retention(spark, root, day="2027-01-14").collect()
    rows = traffic_jobs.passages(spark, root).groupBy("date").count().collect()
    assert {(r.date, r.passages, r.dropped) for r in report} == {(r[0], r[1], r[0] <= dt.date(2026, 12, 31)) for r in rows}
    table = max((t.name for t in spark.catalog.listTables() if t.name.startswith("passages_")))
    assert {r.date for r in spark.table(table).select("date").distinct().collect()} == {r.date for r in report if not r.dropped}


def test_csv_texts_survive_and_headers_go(spark, scratch):
    lines = ['item_id,user_id,action,vtime\n"a,b","say ""x""","back\\",2027/1/5 9:07\nitem_id,user_id,action,vtime\n',
             'item_id,user_id,action,vtime\n"two\nlines", pad ,,""\nx,y,z,2027/01/5 9:07\n']
    for i, text in enumerate(lines):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").option("lineSep", "\n").text(f"{scratch}/csv")
    got = {tuple(r)[:4]: r.action_time for r in shop.import_actions(spark, f"{scratch}/csv").where("item_id IS NOT NULL").collect()}
    assert set(got) == {("a,b", 'say "x"', "back\\", "2027/1/5 9:07"), ("item_id", "user_id", "action", "vtime"),
                        ("two\nlines", " pad ", None, ""), ("x", "y", "z", "2027/01/5 9:07")}
    assert [k[0] for k, v in got.items() if v] == ["a,b"]


def test_nested_text_becomes_lists_and_maps(spark, scratch):
    lines = ["d1\x01a\x02\x02a\x01model\x03\\N\x02pay\x03low", "d2\x01\x01", "\\N\x01\\N\x01\\N"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/nested")
    rows = read_nested(spark, f"{scratch}/nested", {"id": "text", "apps": "list", "traits": "map"}).collect()
    assert {r.id: (r.apps, r.traits) for r in rows} == {
        "d1": (["a", "", "a"], {"model": None, "pay": "low"}), "d2": ([], {}), None: (None, None)}


def test_session_hours_equal_batch_after_a_stop(spark, data_dir, scratch):
    log = read_table(spark, f"{data_dir}/sf0.001", "access_log")
    half = F.col("source_file") < "/logs/2027/01/01"
    for lot in (half, ~half):  # the log lands in two lots
        log.where(lot).repartition(2).write.mode("append").parquet(f"{scratch}/landed")
        streamed = streams.session_orders(spark, f"{scratch}/landed", f"{scratch}/out")
    want = defaultdict(lambda: ([], []))
    for r in streams.event_batches(spark, f"{scratch}/out").orderBy("s_time").collect():
        value = {"e_pv": r.p_url, "e_crt": r.oid}.get(r.en)
        if value and value.strip() and r.u_sd and r.u_sd.strip():
            want[r.u_sd.strip(), r.s_time // 3_600_000][r.en == "e_crt"].append((r.s_time, value))
    got = {(r.session, r.at // 3600): (r.pages, r.orders) for r in streamed.withColumn("at", F.unix_seconds("hour")).collect()}
    assert got == {k: tuple([v for _, v in sorted(side)] for side in both) for k, both in want.items()}


def test_daily_visitors_shuffle_no_titles_or_urls(spark, data_dir):
    plan = jobs.active_users(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line and "min(" in line]
    assert aggregates and not any(c in line for line in aggregates for c in ("p_url", "tt", "b_iev"))


def test_retention_counts_each_visitor_once_a_day(spark):
    rows = [dict(s_time=FIRST + d * DAY + i, en="e_l", u_ud=u) for i, (u, d) in enumerate(
        [("a", 0), ("a", 0), ("b", 0), ("a", 2), ("c", 2), ("c", 3), ("a", 3), (" ", 1), (None, 0)])]
    got = {tuple(r) for r in cs.visitor_retention(events(spark, rows)).collect()}
    first, third = dt.date(2025, 12, 18), dt.date(2025, 12, 20)
    assert got == {(first, 0, 2, 2, 1.0), (first, 2, 1, 2, 0.5), (first, 3, 1, 2, 0.5), (third, 0, 1, 1, 1.0), (third, 1, 1, 1, 1.0)}
