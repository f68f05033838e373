import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import clickstream as cs
from quarry.operators.sessions import sessionize

EV_SCHEMA = ("row_key string, source_file string, line_no bigint, s_time bigint, en string, pl string, "
             "u_ud string, u_sd string, u_mid string, ip string, b_iev string, p_url string, p_ref string, "
             "tt string, oid string, cua decimal(18,2)")
DAY0 = 1_797_552_000_000  # 2026-12-18 00:00 UTC in ms


def ev(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(row_key=f"k{i:04d}", source_file="f", line_no=i, s_time=DAY0, en="e_pv", pl="website", u_ud="u1",
                 u_sd="s1", u_mid=None, ip="1.2.3.4", b_iev=None, p_url="http://shop/p", p_ref=None, tt=None,
                 oid=None, cua=None)
        d.update(r)
        full.append(tuple(d[c] for c in cs.EVENT_COLUMNS))
    return spark.createDataFrame(full, EV_SCHEMA)


def as_dict(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_dedupe_keeps_smallest_line_and_row_key(spark):
    parsed = spark.createDataFrame(
        [("b", 2, 1449411239595, "e_cr", "u", None, "website"), ("a", 9, 1449411239595, "e_cr", "u", None, "website"),
         ("a", 1, 1449411239595, "e_cr", "u", None, "ios"), ("a", 3, 5, "e_zz", "u", None, "x")],
        "source_file string, line_no bigint, s_time bigint, en string, u_ud string, u_mid string, pl string")
    for c in ["ip", "u_sd", "b_iev", "p_url", "p_ref", "tt", "oid"]:
        parsed = parsed.withColumn(c, F.lit(None).cast("string"))
    parsed = parsed.withColumn("cua", F.lit(None).cast("decimal(18,2)"))
    out = cs.dedupe_events(parsed).collect()
    assert len(out) == 1 and (out[0]["source_file"], out[0]["line_no"], out[0]["pl"]) == ("a", 1, "ios")
    import zlib
    assert out[0]["row_key"] == f"1449411239595_{zlib.crc32(b'ue_cr') % 100_000_000}"


def test_one_launch_gives_platform_and_all(spark):
    e = ev(spark, [dict(en="e_l", pl="android")])
    got = as_dict(cs.new_users(e), ["day", "platform"], "new_users")
    assert got == {(dt.date(2026, 12, 18), "android"): 1, (dt.date(2026, 12, 18), "all"): 1}
    b = cs.new_users(e.withColumn("browser", F.lit("Chrome")).withColumn("browser_version", F.lit("40")), browser=True)
    assert b.count() == 4


def test_active_users_all_is_recomputed_not_summed(spark):
    e = ev(spark, [dict(pl="ios", u_ud="a"), dict(pl="android", u_ud="a"), dict(pl="android", u_ud="b"),
                   dict(pl="  ", u_ud="c"), dict(u_ud=None)])
    got = as_dict(cs.active_users(e), ["platform"], "active_users")
    assert got == {("ios",): 1, ("android",): 2, ("all",): 2}


def test_session_length_sums_then_rounds_up(spark):
    e = ev(spark, [dict(u_sd="s1", s_time=DAY0), dict(u_sd="s1", s_time=DAY0 + 400),
                   dict(u_sd=" s2 ", s_time=DAY0 + 1000), dict(u_sd="s2", s_time=DAY0 + 1400)])
    r = cs.session_stats(e).where("platform = 'all'").first()
    assert (r["sessions"], r["session_length"]) == (2, 1)


def test_hourly_session_time_across_the_hour_is_lost(spark):
    h9 = DAY0 + 9 * 3_600_000
    e = ev(spark, [dict(s_time=h9 + 59 * 60_000), dict(s_time=h9 + 61 * 60_000)])
    rows = {r["kpi"]: r for r in cs.hourly_sessions(e).where("platform = 'all'").collect()}
    assert rows["sessions"]["hour_09"] == 1 and rows["sessions"]["hour_10"] == 1
    assert rows["session_length"]["hour_09"] == 0 and rows["session_length"]["hour_10"] == 0


def test_inbound_bounces_example(spark):
    rules = spark.createDataFrame([(1, "all"), (2, "other"), (3, "http://a.example"), (4, "http://b.example")],
                                  "id bigint, url string")
    own = "http://shop.lumenmart.example/x"
    e = ev(spark, [dict(u_sd="s1", s_time=DAY0, p_ref="http://a.example/1"),
                   dict(u_sd="s2", s_time=DAY0, p_ref="http://a.example/1"), dict(u_sd="s2", s_time=DAY0 + 1, p_ref=own),
                   dict(u_sd="s3", s_time=DAY0, p_ref="http://a.example/1"),
                   dict(u_sd="s3", s_time=DAY0 + 1, p_ref="http://b.example/2")])
    got = as_dict(cs.inbound_bounces(e, rules).where("platform = 'all'"), ["source_id"], "bounces")
    assert got == {(3,): 2, (4,): 1, (1,): 2}
    inside = cs.inbound_bounces(ev(spark, [dict(u_sd="s1", s_time=DAY0, p_ref=own)]), rules).where("platform = 'all'")
    assert as_dict(inside, ["source_id"], "bounces") == {(1,): 0}


def test_view_depth_all_sums_platforms(spark):
    e = ev(spark, [dict(pl="ios", u_ud="a"), dict(pl="android", u_ud="a")])
    r = cs.view_depth(e, "u_ud").where("platform = 'all'").first()
    assert (r["pv1"], r["pv2"]) == (2, 0)


def test_sessionize_strict_gap(spark):
    e = ev(spark, [dict(s_time=0), dict(s_time=360_000), dict(s_time=721_000)])
    got = sorted((r["session_no"], r["start_ms"], r["end_ms"], r["events"]) for r in
                 sessionize(e, "u_ud", "s_time", "row_key", 360_000).collect())
    assert got == [(1, 0, 360_000, 2), (2, 721_000, 721_000, 1)]


def test_sessionize_matches_brute_force_across_buckets(spark):
    import random
    rnd = random.Random(3)
    times = sorted(rnd.randrange(0, 20 * 3_600_000) for _ in range(400))
    e = ev(spark, [dict(s_time=t, u_ud="u" + str(i % 3)) for i, t in enumerate(times)])
    got = sorted((r["u_ud"], r["session_no"], r["start_ms"], r["end_ms"], r["events"])
                 for r in sessionize(e, "u_ud", "s_time", "row_key", 360_000).collect())
    want = []
    for u in ("u0", "u1", "u2"):
        ts = sorted(t for i, t in enumerate(times) if "u" + str(i % 3) == u)
        sessions, cur = [], [ts[0]]
        for t in ts[1:]:
            if t - cur[-1] > 360_000:
                sessions.append(cur)
                cur = [t]
            else:
                cur.append(t)
        sessions.append(cur)
        want += [(u, i + 1, s[0], s[-1], len(s)) for i, s in enumerate(sessions)]
    assert got == sorted(want)


def test_normalize_region_rules(spark):
    places = spark.createDataFrame([(p,) for p in ["广东省广州市", "局域网", "美国", "内蒙古呼和浩特市", "北京市朝阳区",
                                                   "上海市浦东新区", "重庆市城口县", "香港", "新疆乌鲁木齐市", "广东省"]], "place string")
    got = {r["place"]: (r["country"], r["province"], r["city"]) for r in cs.normalize_region(places).collect()}
    assert got["广东省广州市"] == ("中国", "广东省", "广州市")
    assert got["局域网"] == ("中国", "上海市", "unknown")
    assert got["美国"] == ("unknown", "unknown", "unknown")
    assert got["内蒙古呼和浩特市"] == ("中国", "内蒙古自治区", "呼和浩特市")
    assert got["北京市朝阳区"] == ("中国", "北京市", "朝阳区")
    assert got["重庆市城口县"] == ("中国", "重庆市", "城口县")
    assert got["香港"] == ("中国", "香港特别行政区", "unknown")
    assert got["新疆乌鲁木齐市"] == ("中国", "新疆", "乌鲁木齐市")
    assert got["广东省"] == ("中国", "广东省", "unknown")


def test_ip_location_range_join_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    starts = sorted(rnd.sample(range(0, 2 ** 32 - 10_000_000, 1000), 200))
    ranges = []
    for i, s in enumerate(starts[:-1]):
        hi = min(starts[i + 1] - 1, s + rnd.randrange(0, 30_000_000))
        ranges.append((s, hi, f"p{i}", ""))
    rdf = spark.createDataFrame(ranges, "lo bigint, hi bigint, place string, isp string")
    ips = [".".join(str(rnd.randrange(256)) for _ in range(4)) for _ in range(300)] + ["300.1.1.1", "a.b.c.d", "1.2.3"]
    got = {r["ip"]: r["place"] for r in cs.enrich_ip_location(spark.createDataFrame([(i,) for i in ips], "ip string"), rdf).collect()}
    for ip in ips:
        parts = ip.split(".")
        if len(parts) != 4 or not all(p.isdigit() and int(p) <= 255 for p in parts):
            assert got[ip] is None
            continue
        n = int(parts[0]) * 2 ** 24 + int(parts[1]) * 2 ** 16 + int(parts[2]) * 256 + int(parts[3])
        want = next((p for lo, hi, p, _ in ranges if lo <= n <= hi), None)
        assert got[ip] == want


def test_user_agent_lowest_rule_wins(spark):
    rules = spark.createDataFrame([
        (1, "browser", r"Edg/([0-9]+)", "Edge", None, 1), (2, "browser", r"Chrome/([0-9]+\.[0-9]+)", "Chrome", None, 1),
        (3, "os", r"Windows NT 10", "Windows", "Windows 10", None)],
        "rule_id bigint, target string, pattern string, name string, version string, version_group int")
    agents = spark.createDataFrame([("Mozilla Chrome/99.1 Edg/100 Windows NT 10.0",), ("curl",)], "b_iev string")
    got = {r["b_iev"]: tuple(r)[1:] for r in cs.enrich_user_agent(agents, rules).collect()}
    assert got["Mozilla Chrome/99.1 Edg/100 Windows NT 10.0"] == ("Edge", "100", "Windows", "Windows 10")
    assert got["curl"] == (None, None, None, None)


def test_classify_referrer(spark):
    rules = spark.createDataFrame([(1, "all"), (2, "other"), (3, "http://www.seek.example"), (4, r"http://(www\.)?seek\.example"),
                                   (5, "http://t.chirp"), (6, r"http://\p{L}+\.letters"), (7, "http://[")], "id bigint, url string")
    refs = spark.createDataFrame([(r,) for r in ["http://seek.example/x", "www.seek.example/?q", "t.chirp.example/a",
                                                 "http://shop.lumenmart.example/p", "http://bad host/", "http://other.example", "http://abc.letters/"]],
                                 "p_ref string")
    got = {r["p_ref"]: r["source_id"] for r in cs.classify_referrer(refs, rules).collect()}
    assert got == {"http://seek.example/x": 4, "www.seek.example/?q": 3, "t.chirp.example/a": 5,
                   "http://shop.lumenmart.example/p": 0, "http://bad host/": 0, "http://other.example": 2,
                   "http://abc.letters/": 6}


def test_a_line_break_after_a_host_or_address_spoils_it(spark):
    """A host with any character but letters, digits, dots and hyphens has source 0; an address
    that isn't four parts of 0 to 255 has no number."""
    rules = spark.createDataFrame([(3, "http://bar.com"), (4, "http://b.r")], "id bigint, url string")
    refs = spark.createDataFrame([("http://bar.com\n",), ("http://bar.com",)], "p_ref string")
    assert {r.p_ref: r.source_id for r in cs.classify_referrer(refs, rules).collect()} == {"http://bar.com\n": 0, "http://bar.com": 3}
    ips = spark.createDataFrame([("1.2.3.4\n",), ("1.2.3.4",), ("1.2.3.256",)], "ip string")
    got = {r.ip: r.n for r in ips.select("ip", cs.ipv4_number(F.col("ip")).alias("n")).collect()}
    assert got == {"1.2.3.4\n": None, "1.2.3.4": 16909060, "1.2.3.256": None}


def test_date_dimension_week_rules(spark):
    e = ev(spark, [dict(s_time=DAY0 + 14 * 86_400_000)])  # 2027-01-01, a Friday
    got = {r["grain"]: r for r in cs.date_dimension(e).collect()}
    assert got["week"]["calendar"] == dt.date(2026, 12, 27)
    assert got["week"]["week"] == 53 and got["week"]["day"] == 27
    assert (got["season"]["season"], got["season"]["month"]) == (1, 0)
    assert got["year"]["calendar"] == dt.date(2027, 1, 1)


def test_total_users_carry_forward_over_skipped_days(spark):
    e = ev(spark, [dict(en="e_l", u_ud="a", s_time=DAY0), dict(en="e_l", u_ud="b", s_time=DAY0 + 2 * 86_400_000),
                   dict(en="e_pv", u_ud="c", s_time=DAY0 + 3 * 86_400_000)])
    got = as_dict(cs.total_users(e).where("platform = 'website'"), ["day"], "total_users")
    assert got == {(dt.date(2026, 12, 18),): 1, (dt.date(2026, 12, 19),): 1, (dt.date(2026, 12, 20),): 2,
                   (dt.date(2026, 12, 21),): 2}


def test_new_members_on_first_day_only(spark):
    known = spark.createDataFrame([("m1", dt.date(2026, 1, 1))], "member_id string, first_day date")
    e = ev(spark, [dict(u_mid="m1"), dict(u_mid="m2"), dict(u_mid="m2", s_time=DAY0 + 86_400_000),
                   dict(u_mid="bad-id"), dict(u_mid="M2")])
    got = as_dict(cs.new_members(e, known).where("platform = 'all'"), ["day"], "new_members")
    assert got == {(dt.date(2026, 12, 18),): 2}
