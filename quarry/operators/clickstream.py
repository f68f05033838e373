"""Clickstream warehouse: event deduplication, enrichment and the daily KPIs.

Every KPI is per UTC day. Platform levels are the platform as written plus ``all``;
browser levels are (browser, version) and (browser, ``all``). Distinct counts are
recomputed at each level with grouping sets, never summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_of_ms, hour_of_ms, sunday_week_number, sunday_week_start
from quarry.functions.text import is_blank, strip_ws
from quarry.functions.web import url_host
from quarry.operators.relational import pivot_zero_filled, range_join, rollup_levels
from quarry.runtime import bounded_rows, checked_broadcast
from quarry.sources.access_log import EVENT_KINDS

UNKNOWN = "unknown"
ALL = "all"

EVENT_COLUMNS = ["row_key", "source_file", "line_no", "s_time", "en", "pl", "u_ud", "u_sd",
                 "u_mid", "ip", "b_iev", "p_url", "p_ref", "tt", "oid", "cua"]

# Grouping sets: the platform level, and platform x browser level.
PLATFORM_DIMS = ["day", "platform"]
PLATFORM_SETS = [["day", "platform"], ["day"]]
BROWSER_DIMS = ["day", "platform", "browser", "browser_version"]
BROWSER_SETS = [["day", "platform", "browser", "browser_version"], ["day", "platform", "browser"],
                ["day", "browser", "browser_version"], ["day", "browser"]]

HOURS = list(range(24))
HOUR_COLUMNS = [f"hour_{h:02d}" for h in HOURS]

# View-depth buckets: name, lowest and highest view count (None = open).
DEPTH_BUCKETS = [("pv1", 1, 1), ("pv2", 2, 2), ("pv3", 3, 3), ("pv4", 4, 4), ("pv5_10", 5, 9),
                 ("pv10_30", 10, 29), ("pv30_60", 30, 59), ("pv60_plus", 60, None)]

MEMBER_ID_PATTERN = r"^[0-9a-zA-Z]{1,32}\z"
OWN_HOST = "shop.lumenmart.example"


# ---------------------------------------------------------------- deduplication

def event_row_key(s_time: Column, parts: Sequence[Column]) -> Column:
    """``s_time`` + ``_`` + CRC-32 of the non-blank parts, modulo 10^8."""
    kept = [F.when(is_blank(p), F.lit(None)).otherwise(p) for p in parts]
    crc = F.crc32(F.encode(F.concat_ws("", *kept), "UTF-8"))
    return F.concat(s_time.cast("string"), F.lit("_"), (crc % F.lit(100_000_000)).cast("string"))


def dedupe_events(parsed: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row per (s_time, u_ud, u_mid, en) among the six event kinds, nulls equal.

    The row with the smallest (source_file, line_no) is kept. The aggregate combines
    map-side, so repeated landings collapse before the shuffle. Only
    ``columns`` and the four keys are shuffled, so name those that are needed.
    """
    keys = ["s_time", "u_ud", "u_mid", "en"]
    rest = [c for c in columns if c not in (*keys, "row_key", "source_file", "line_no")]
    kept = (parsed.where(F.col("en").isin(*EVENT_KINDS))
            .groupBy(*keys)
            .agg(F.min(F.struct("source_file", "line_no", *rest)).alias("r")))
    out = kept.select(*keys, "r.*")
    out = out.withColumn("row_key", event_row_key(F.col("s_time"), [F.col("u_ud"), F.col("u_mid"), F.col("en")]))
    return out.select(*columns)


def with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", day_of_ms(F.col("s_time")))


# ---------------------------------------------------------------- enrichment

def enrich_user_agent(agents: DataFrame, rules: DataFrame, agent: str = "b_iev",
                      max_rules: int = 5000) -> DataFrame:
    """Browser, browser version, OS family and OS version of each distinct agent.

    For each target the rule with the lowest ``rule_id`` whose pattern matches
    anywhere wins; its literal version, else the text of its version group. The rule
    table is a bounded lookup: it is checked and inlined as one CASE chain per target,
    so matching runs in generated code with no join.
    """
    rows = bounded_rows(rules.orderBy("rule_id"), max_rules, "agent_rules")
    a = F.col(agent)

    def chain(target: str) -> tuple[Column, Column]:
        name, version = None, None
        for r in rows:
            if r["target"] != target:
                continue
            hit = a.rlike(r["pattern"])
            if r["version"] is not None:
                v = F.lit(r["version"])
            elif r["version_group"] is not None:
                v = F.regexp_extract(a, r["pattern"], int(r["version_group"]))
            else:
                v = F.lit(None).cast("string")
            name = (F.when(hit, F.lit(r["name"])) if name is None else name.when(hit, F.lit(r["name"])))
            version = (F.when(hit, v) if version is None else version.when(hit, v))
        none = F.lit(None).cast("string")
        return (name if name is not None else none), (version if version is not None else none)

    bn, bv = chain("browser")
    on, ov = chain("os")
    empty = a.isNull() | (a == "")

    def pick(c: Column) -> Column:
        return F.when(empty, F.lit(None).cast("string")).otherwise(c)
    return agents.select(a, pick(bn).alias("browser"), pick(bv).alias("browser_version"),
                         pick(on).alias("os"), pick(ov).alias("os_version"))


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted quad of parts 0-255, else null."""
    ok = ip.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z")  # $ would let a line break follow
    parts = F.split(ip, r"\.")
    nums = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = None
    for n in nums:
        c = n.isNotNull() & (n <= 255)
        in_range = c if in_range is None else in_range & c
    value = nums[0] * 16777216 + nums[1] * 65536 + nums[2] * 256 + nums[3]
    return F.when(ok & in_range, value)


def enrich_ip_location(ips: DataFrame, ranges: DataFrame, ip: str = "ip") -> DataFrame:
    """Place text and carrier of the inclusive address range holding each distinct ip."""
    pts = ips.select(ip).distinct().withColumn("ip_number", ipv4_number(F.col(ip)))
    rng = ranges.select("lo", "hi", "place", "isp")
    exploded_bound = 200_000
    rb = checked_broadcast(
        rng.withColumn("__b", F.explode(F.sequence(F.shiftright("lo", 16), F.shiftright("hi", 16)))),
        exploded_bound)
    pb = pts.withColumn("__b", F.shiftright("ip_number", 16))
    joined = pb.join(rb, (pb["__b"] == rb["__b"]) & pb["ip_number"].between(rb["lo"], rb["hi"]), "left")
    return joined.select(pb[ip], pb["ip_number"], rb["place"], rb["isp"])


def normalize_region(places: DataFrame, place: str = "place") -> DataFrame:
    """Split place text into (country, province, city) by the warehouse's place rules."""
    p = strip_ws(F.col(place))
    unk = F.lit(UNKNOWN)

    def through(rest: Column, ch: str) -> Column:
        i = F.instr(rest, ch)
        return F.when(i > 1, F.substring(rest, F.lit(1), i))

    prov_i = F.instr(p, "省")
    after_prov = F.substr(p, prov_i + 1)
    city_prov = F.when(F.instr(after_prov, "市") > 0, F.substring(after_prov, F.lit(1), F.instr(after_prov, "市")))
    head2 = F.substring(p, 1, 2)
    rest3 = F.substr(p, F.lit(4))
    rest2 = F.substr(p, F.lit(3))
    muni_city = F.coalesce(through(rest3, "区"), through(rest3, "县"))
    rules = [
        (p == "局域网", F.lit("上海市"), F.lit(None)),
        (prov_i > 1, F.substring(p, F.lit(1), prov_i), city_prov),
        (head2 == "内蒙", F.lit("内蒙古自治区"), through(rest3, "市")),
        (head2.isin("广西", "西藏", "宁夏", "新疆"), head2, through(rest2, "市")),
        (head2.isin("北京", "天津", "上海", "重庆"), F.concat(head2, F.lit("市")), muni_city),
        (head2.isin("香港", "澳门"), F.concat(head2, F.lit("特别行政区")), F.lit(None)),
    ]
    country = prov = city = None
    for cond, pv, cv in rules:
        if country is None:
            country, prov, city = F.when(cond, F.lit("中国")), F.when(cond, pv), F.when(cond, cv)
        else:
            country, prov, city = country.when(cond, F.lit("中国")), prov.when(cond, pv), city.when(cond, cv)
    return (places.select(p.alias(place)).distinct()
            .select(place, F.coalesce(country, unk).alias("country"),
                    F.coalesce(prov, unk).alias("province"), F.coalesce(city, unk).alias("city")))


def event_locations(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """(ip, country, province, city) for each distinct ip of ``events``; no place gives
    ``unknown`` at every level, and an unknown level blanks the levels below it."""
    located = enrich_ip_location(events.select("ip").where(F.col("ip").isNotNull()), ranges)
    regions = normalize_region(ranges.select("place"))
    j = located.withColumn("place", strip_ws(F.col("place"))).join(regions, "place", "left")
    country = F.coalesce("country", F.lit(UNKNOWN))
    province = F.when(country == UNKNOWN, F.lit(UNKNOWN)).otherwise(F.coalesce("province", F.lit(UNKNOWN)))
    city = F.when((country == UNKNOWN) | (province == UNKNOWN), F.lit(UNKNOWN)).otherwise(
        F.coalesce("city", F.lit(UNKNOWN)))
    return j.select("ip", country.alias("country"), province.alias("province"), city.alias("city"))


def with_location(events: DataFrame, ranges: DataFrame) -> DataFrame:
    loc = event_locations(events, ranges)
    out = events.join(loc, "ip", "left")
    return out.fillna(UNKNOWN, subset=["country", "province", "city"])


def with_browser(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add browser and browser_version; null browsers and versions read ``unknown``."""
    agents = enrich_user_agent(events.select("b_iev").where(F.col("b_iev").isNotNull()).distinct(), rules)
    out = events.join(agents.select("b_iev", "browser", "browser_version"), "b_iev", "left")
    browser = F.coalesce("browser", F.lit(UNKNOWN))
    version = F.when(F.col("browser").isNull(), F.lit(UNKNOWN)).otherwise(F.coalesce("browser_version", F.lit(UNKNOWN)))
    return out.withColumn("browser_version", version).withColumn("browser", browser)


def classify_referrer(refs: DataFrame, rules: DataFrame, own_hosts: Sequence[str] = (OWN_HOST,),
                      ref: str = "p_ref", max_rules: int = 5000) -> DataFrame:
    """Inbound source id of each distinct referrer.

    0 for own hosts and malformed hosts; else the lowest rule id >= 3 whose url equals
    ``http://host``, is a prefix of it, or matches all of it as a regular expression;
    else 2 (other). The rule table is a checked lookup inlined as a CASE chain.
    """
    rows = bounded_rows(rules.where(F.col("id") >= 3).orderBy("id"), max_rules, "referrer_rules")
    host = url_host(F.col(ref))
    target = F.concat(F.lit("http://"), F.col("host"))
    sid = None
    for r in rows:
        url = r["url"]
        hit = (target == F.lit(url)) | target.startswith(F.lit(url))
        if _valid_regex(refs.sparkSession, url):
            hit = hit | target.rlike("^(?:" + url + r")\z")
        sid = F.when(hit, F.lit(int(r["id"]))) if sid is None else sid.when(hit, F.lit(int(r["id"])))
    sid = F.lit(2) if sid is None else sid.otherwise(F.lit(2))
    bad = (F.col("host") == "") | ~F.col("host").rlike(r"^[a-z0-9.\-]+\z") | F.col("host").isin(*own_hosts)
    return (refs.select(ref).where(~is_blank(F.col(ref))).distinct()
            .withColumn("host", host)
            .withColumn("source_id", F.when(bad, F.lit(0)).otherwise(sid).cast("bigint")))


def _valid_regex(spark: SparkSession, pattern: str) -> bool:
    """Whether Spark's ``rlike`` can read the pattern; Python's dialect differs (``\\p{L}``)."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except IllegalArgumentException:
        return False


def with_source(events: DataFrame, rules: DataFrame) -> DataFrame:
    src = classify_referrer(events.select("p_ref"), rules)
    return events.join(src.select("p_ref", "source_id"), "p_ref", "left")


# ---------------------------------------------------------------- KPI helpers

def _platform_rows(events: DataFrame) -> DataFrame:
    return with_day(events).where(~is_blank(F.col("pl"))).withColumn("platform", F.col("pl"))


def _levels(browser: bool) -> tuple[list[str], list[list[str]]]:
    return (BROWSER_DIMS, BROWSER_SETS) if browser else (PLATFORM_DIMS, PLATFORM_SETS)


def new_users(events: DataFrame, browser: bool = False) -> DataFrame:
    """Distinct visitors with a launch event, per day and level."""
    dims, sets = _levels(browser)
    rows = _platform_rows(events).where((F.col("en") == "e_l") & ~is_blank(F.col("u_ud")))
    return rollup_levels(rows, dims, sets, [F.count_distinct("u_ud").alias("new_users")])


def active_users(events: DataFrame, browser: bool = False,
                 event_kinds: Sequence[str] | None = None) -> DataFrame:
    """Distinct visitors over every event kind (or ``event_kinds``), per day and level."""
    dims, sets = _levels(browser)
    rows = _platform_rows(events).where(~is_blank(F.col("u_ud")))
    if event_kinds:
        rows = rows.where(F.col("en").isin(*event_kinds))
    return rollup_levels(rows, dims, sets, [F.count_distinct("u_ud").alias("active_users")])


def approx_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily distinct visitors per platform level."""
    rows = _platform_rows(events).where(~is_blank(F.col("u_ud")))
    return rollup_levels(rows, PLATFORM_DIMS, PLATFORM_SETS,
                         [F.approx_count_distinct("u_ud", rsd).alias("est_visitors")])


def hourly_active_users(events: DataFrame) -> DataFrame:
    rows = _platform_rows(events).where(~is_blank(F.col("u_ud"))).withColumn("hour", hour_of_ms(F.col("s_time")))
    per_hour = rollup_levels(rows, ["day", "platform", "hour"], [["day", "platform", "hour"], ["day", "hour"]],
                             [F.count_distinct("u_ud").alias("n")])
    return pivot_zero_filled(per_hour, ["day", "platform"], "hour", HOURS, F.first("n"), HOUR_COLUMNS)


def active_members(events: DataFrame, browser: bool = False) -> DataFrame:
    dims, sets = _levels(browser)
    rows = _platform_rows(events).where((F.col("en") == "e_pv") & ~is_blank(F.col("u_mid")))
    return rollup_levels(rows, dims, sets, [F.count_distinct("u_mid").alias("active_members")])


def first_member_days(events: DataFrame, known: DataFrame) -> DataFrame:
    """(u_mid, first_day, first_ms) for valid member ids absent from the registry."""
    rows = _platform_rows(events).where(F.col("u_mid").rlike(MEMBER_ID_PATTERN))
    firsts = rows.groupBy("u_mid").agg(F.min("day").alias("first_day"), F.min("s_time").alias("first_ms"))
    return firsts.join(known.select(F.col("member_id").alias("u_mid")), "u_mid", "left_anti")


def new_members(events: DataFrame, known: DataFrame, browser: bool = False) -> DataFrame:
    """Distinct new members per level, counted on their first day."""
    dims, sets = _levels(browser)
    rows = _platform_rows(events).where(F.col("u_mid").rlike(MEMBER_ID_PATTERN))
    firsts = first_member_days(events, known).select("u_mid", F.col("first_day").alias("day"))
    rows = rows.join(firsts, ["u_mid", "day"], "left_semi")
    return rollup_levels(rows, dims, sets, [F.count_distinct("u_mid").alias("new_members")])


def running_totals(daily: DataFrame, last_day: Column, value: str, total: str,
                   keys: Sequence[str] = ("platform",)) -> DataFrame:
    """Every day from each key's first day through ``last_day``, with the day's value
    (0 when absent) and the running sum over all earlier days."""
    keys = list(keys)
    spans = daily.groupBy(*keys).agg(F.min("day").alias("__first"))
    spine = spans.select(*keys, F.explode(F.sequence(F.col("__first"), last_day)).alias("day"))
    filled = spine.join(daily.select(*keys, "day", value), keys + ["day"], "left").fillna(0, subset=[value])
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn(total, F.sum(value).over(w)).select("day", *keys, value, total)


def last_event_day(events: DataFrame) -> Column:
    return events.select(F.max(day_of_ms(F.col("s_time")))).scalar()


def total_users(events: DataFrame) -> DataFrame:
    return running_totals(new_users(events), last_event_day(events), "new_users", "total_users")


def total_members(events: DataFrame, known: DataFrame) -> DataFrame:
    return running_totals(new_members(events, known), last_event_day(events), "new_members", "total_members")


def session_stats(events: DataFrame, browser: bool = False) -> DataFrame:
    """Distinct sessions and total length (sum of max - min ms, then ceiling seconds)."""
    dims, sets = _levels(browser)
    rows = _platform_rows(events).where(~is_blank(F.col("u_sd"))).withColumn("sid", strip_ws(F.col("u_sd")))
    per_session = rollup_levels(rows, dims + ["sid"], [s + ["sid"] for s in sets],
                                [(F.max("s_time") - F.min("s_time")).alias("len")])
    return (per_session.groupBy(*dims)
            .agg(F.count(F.lit(1)).alias("sessions"), F.ceil(F.sum("len") / 1000).cast("bigint").alias("session_length")))


def hourly_sessions(events: DataFrame) -> DataFrame:
    rows = (_platform_rows(events).where(~is_blank(F.col("u_sd")))
            .withColumn("sid", strip_ws(F.col("u_sd"))).withColumn("hour", hour_of_ms(F.col("s_time"))))
    per_session = rollup_levels(rows, ["day", "platform", "hour", "sid"],
                                [["day", "platform", "hour", "sid"], ["day", "hour", "sid"]],
                                [(F.max("s_time") - F.min("s_time")).alias("len")])
    per_hour = per_session.groupBy("day", "platform", "hour").agg(
        F.count(F.lit(1)).alias("sessions"), F.ceil(F.sum("len") / 1000).cast("bigint").alias("session_length"))
    stacked = per_hour.select("day", "platform", "hour", F.explode(F.array(
        F.struct(F.lit("sessions").alias("kpi"), F.col("sessions").alias("v")),
        F.struct(F.lit("session_length").alias("kpi"), F.col("session_length").alias("v")))).alias("x"))
    stacked = stacked.select("day", "platform", "hour", "x.kpi", "x.v")
    return pivot_zero_filled(stacked, ["day", "platform", "kpi"], "hour", HOURS, F.first("v"), HOUR_COLUMNS)


def page_views(events: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Page-view rows per platform and browser level (browser columns attached when
    ``rules`` is given)."""
    ev = with_browser(events, rules) if rules is not None else events
    rows = _platform_rows(ev).where((F.col("en") == "e_pv") & ~is_blank(F.col("p_url")))
    sets = [["day", "platform", "browser", "browser_version"], ["day", "platform", "browser"],
            ["day", "browser", "browser_version"], ["day", "browser"]]
    return rollup_levels(rows, BROWSER_DIMS, sets, [F.count(F.lit(1)).alias("pv")])


def location_stats(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Active visitors, sessions and one-view sessions per platform and place level."""
    rows = (_platform_rows(with_location(events, ranges))
            .where((F.col("en") == "e_pv") & ~is_blank(F.col("u_ud")) & ~is_blank(F.col("u_sd"))))
    dims = ["day", "platform", "country", "province", "city"]
    places = [["country"], ["country", "province"], ["country", "province", "city"]]
    sets = [["day", "platform"] + p for p in places] + [["day"] + p for p in places]
    users = rollup_levels(rows, dims, sets, [F.count_distinct("u_ud").alias("active_users")])
    per_session = rollup_levels(rows, dims + ["u_sd"], [s + ["u_sd"] for s in sets],
                                [F.count(F.lit(1)).alias("n")])
    sess = per_session.groupBy(*dims).agg(F.count(F.lit(1)).alias("sessions"),
                                          F.count_if(F.col("n") == 1).alias("bounce_sessions"))
    return users.join(sess, dims, "inner").select(*dims, "active_users", "sessions", "bounce_sessions")


def inbound_stats(events: DataFrame, rules: DataFrame) -> DataFrame:
    rows = (_platform_rows(with_source(events, rules))
            .where((F.col("en") == "e_pv") & ~is_blank(F.col("u_ud")) & ~is_blank(F.col("u_sd"))
                   & ~is_blank(F.col("p_ref")) & (F.col("source_id") != 0)))
    dims = ["day", "platform", "source_id"]
    sets = [["day", "platform", "source_id"], ["day", "platform"], ["day", "source_id"], ["day"]]
    out = rollup_levels(rows.withColumn("source_id", F.col("source_id").cast("string")), dims, sets,
                        [F.count_distinct("u_ud").alias("active_users"), F.count_distinct("u_sd").alias("sessions")])
    sid = F.when(F.col("source_id") == ALL, F.lit(1)).otherwise(F.col("source_id").cast("bigint"))
    return out.withColumn("source_id", sid.cast("bigint"))


def _with_platform_levels(rows: DataFrame) -> DataFrame:
    """Each row once for its platform and once for ``all``, for jobs that need row order
    inside a level (windows cannot run inside grouping sets)."""
    return rows.withColumn("platform", F.explode(F.array(F.col("pl"), F.lit(ALL))))


def inbound_bounces(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Bounces per external source: an external hit not followed by an internal one.

    Source 1 counts the sessions that end with an external hit; each day and platform with
    page views has it, with 0 if there is none.
    """
    rows = (with_day(with_source(events, rules))
            .where((F.col("en") == "e_pv") & ~is_blank(F.col("pl")) & ~is_blank(F.col("u_sd"))
                   & ~is_blank(F.col("p_ref"))))
    rows = _with_platform_levels(rows)
    w = Window.partitionBy("day", "platform", "u_sd").orderBy("s_time", "row_key")
    nxt = F.lead("source_id").over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    marked = rows.select("day", "platform", "source_id",
                         F.when(F.col("source_id") >= 2, ~(nxt.isNotNull() & (nxt == 0))).alias("bounce"),
                         is_last.alias("last"))
    per_source = (marked.where(F.col("source_id") >= 2).groupBy("day", "platform", "source_id")
                  .agg(F.count_if("bounce").alias("bounces")))
    ended = (marked.groupBy("day", "platform")
             .agg(F.count_if(F.col("last") & (F.col("source_id") >= 2)).alias("bounces"))
             .select("day", "platform", F.lit(1).cast("bigint").alias("source_id"), "bounces"))
    return per_source.select("day", "platform", "source_id", "bounces").unionByName(ended)


def _depth_buckets(counts: DataFrame, n: str, keys: Sequence[str]) -> DataFrame:
    aggs = []
    for name, lo, hi in DEPTH_BUCKETS:
        cond = F.col(n) >= lo if hi is None else F.col(n).between(lo, hi)
        aggs.append(F.count_if(cond).alias(name))
    return counts.groupBy(*keys).agg(*aggs)


def view_depth(events: DataFrame, who: str) -> DataFrame:
    """Visitors (``who='u_ud'``) or sessions (``who='u_sd'``) by page-view count."""
    rows = _platform_rows(events).where((F.col("en") == "e_pv") & ~is_blank(F.col(who)) & ~is_blank(F.col("p_url")))
    counts = rows.groupBy("day", "platform", who).agg(F.count(F.lit(1)).alias("n"))
    per_platform = _depth_buckets(counts, "n", ["day", "platform"])
    names = [b[0] for b in DEPTH_BUCKETS]
    total = per_platform.groupBy("day").agg(*[F.sum(c).alias(c) for c in names]).withColumn("platform", F.lit(ALL))
    return per_platform.unionByName(total).select("day", "platform", *names)


def date_dimension(events: DataFrame) -> DataFrame:
    """Year, season, month, week and day rows for every day with events."""
    days = with_day(events).select("day").distinct()
    d = F.col("day")
    q_start = F.make_date(F.year(d), (F.quarter(d) - 1) * 3 + 1, F.lit(1))
    periods = F.array(
        F.struct(F.lit("year").alias("grain"), F.trunc(d, "year").alias("calendar")),
        F.struct(F.lit("season").alias("grain"), q_start.alias("calendar")),
        F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("calendar")),
        F.struct(F.lit("week").alias("grain"), sunday_week_start(d).alias("calendar")),
        F.struct(F.lit("day").alias("grain"), d.alias("calendar")),
    )
    p = days.select(F.explode(periods).alias("p")).select("p.grain", "p.calendar").distinct()
    c, g = F.col("calendar"), F.col("grain")
    zero = F.lit(0)
    return p.select(
        "grain", "calendar",
        F.year(c).alias("year"),
        F.when(g == "year", zero).otherwise(F.quarter(c)).alias("season"),
        F.when(g.isin("year", "season"), zero).otherwise(F.month(c)).alias("month"),
        F.when(g == "week", sunday_week_number(c)).otherwise(zero).alias("week"),
        F.when(g.isin("week", "day"), F.dayofmonth(c)).otherwise(zero).alias("day"),
    ).select("grain", "calendar", *[F.col(x).cast("int") for x in ("year", "season", "month", "week", "day")])


def assign_dimension_keys(members: DataFrame, prior: DataFrame | None, cols: Sequence[str]) -> DataFrame:
    """Give new dimension members ids after ``max(id)`` of ``prior``; prior ids never change.

    New members are few per load, so numbering them needs no distributed sort; the
    prior dimension is never renumbered.
    """
    cols = list(cols)
    distinct = members.select(*cols).distinct()
    if prior is None:
        base = F.lit(0)
        new = distinct
        kept = None
    else:
        base = F.coalesce(prior.select(F.max("id")).scalar(), F.lit(0))
        new = distinct.join(prior.select(*cols), cols, "left_anti")
        kept = prior.select(F.col("id").cast("int"), *cols)
    w = Window.orderBy(*cols)
    numbered = new.select((base + F.row_number().over(w)).cast("int").alias("id"), *cols)
    return numbered if kept is None else kept.unionByName(numbered)


# ---------------------------------------------------------------- orders and custom events

ORDER_KINDS = {"e_crt": "order", "e_cs": "paid", "e_cr": "refunded"}


def custom_event_report(events: DataFrame) -> DataFrame:
    """Custom events per day, platform, category and action: rows, distinct visitors and
    mean duration. ``events`` must hold ``ca``, ``ac`` and ``du``."""
    rows = (_platform_rows(events).where((F.col("en") == "e_e") & ~is_blank(F.col("ca")) & ~is_blank(F.col("ac")))
            .withColumnsRenamed({"ca": "category", "ac": "action"}))
    dims = ["day", "platform", "category", "action"]
    visitor = F.when(~is_blank(F.col("u_ud")), F.col("u_ud"))
    return rollup_levels(rows, dims, [dims, ["day", "category", "action"]],
                         [F.count(F.lit(1)).alias("events"), F.count_distinct(visitor).alias("visitors"),
                          F.avg("du").alias("mean_duration")])


def orders(events: DataFrame) -> DataFrame:
    """One row per order id: amount, currency, payment type and the first day of each kind
    of event. Later events may name only the order, so each attribute is the first one given
    in any of its events. ``events`` must hold ``cut`` and ``pt``."""
    rows = events.where(F.col("en").isin(*ORDER_KINDS) & ~is_blank(F.col("oid")))

    def first(col: str, given: Column) -> Column:
        return F.min(F.when(given, F.struct("s_time", "source_file", "line_no", col)))[col]

    return rows.groupBy("oid").agg(
        first("cua", F.col("cua").isNotNull()).alias("amount"),
        F.coalesce(first("cut", ~is_blank(F.col("cut"))), F.lit(UNKNOWN)).alias("currency"),
        F.coalesce(first("pt", ~is_blank(F.col("pt"))), F.lit(UNKNOWN)).alias("payment_type"),
        *[day_of_ms(F.min(F.when(F.col("en") == en, F.col("s_time")))).alias(f"{kind}_day") for en, kind in ORDER_KINDS.items()])


def order_report(events: DataFrame) -> DataFrame:
    """Orders placed, paid and refunded per day, currency and payment type, with amounts."""
    steps = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_day").alias("day")) for k in ORDER_KINDS.values()]))
    rows = (orders(events).select("currency", "payment_type", "amount", steps.alias("step"))
            .select("step.*", "currency", "payment_type", "amount").where(F.col("day").isNotNull()))
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")
    return rows.groupBy("day", "currency", "payment_type").agg(
        F.count_if(F.col("kind") == "order").alias("orders"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_orders") for k in ("paid", "refunded")],
        *[F.sum(F.when(F.col("kind") == k, amount).otherwise(F.lit(0).cast("decimal(18,2)"))).alias(f"{k}_amount")
          for k in ORDER_KINDS.values()])


# ---------------------------------------------------------------- visitor profiles

def visitor_day(events: DataFrame) -> DataFrame:
    """What one or more days add to each visitor's profile: one row per visitor and day."""
    rows = with_day(events).where(~is_blank(F.col("u_ud")))
    member = F.max(F.when(~is_blank(F.col("u_mid")), F.struct("s_time", "u_mid")))
    return rows.groupBy("day", "u_ud").agg(F.count_if(F.col("en") == "e_pv").alias("page_views"),
                                           F.count_if(F.col("en") == "e_crt").alias("orders"), member.alias("member"))


def visitor_profiles(days: DataFrame) -> DataFrame:
    """Profiles from the rows of ``visitor_day`` of all loaded days."""
    return days.groupBy("u_ud").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("active_days"),
        F.sum("page_views").alias("page_views"), F.sum("orders").alias("orders"), F.max("member")["u_mid"].alias("member_id"))


def visitor_retention(events: DataFrame) -> DataFrame:
    """Per first day, how many of its new visitors are active again on each later day."""
    days = events.where(~is_blank(F.col("u_ud"))).groupBy("u_ud").agg(F.collect_set(day_of_ms(F.col("s_time"))).alias("days"))
    later = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    per = later.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return per.withColumn("cohort", cohort).withColumn("share", F.col("visitors") / F.col("cohort"))
