"""Clickstream warehouse jobs over the raw tracker log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import day_of_ms
from quarry.functions.text import is_blank
from quarry.operators import clickstream as cs
from quarry.runtime import run_dir
from quarry.sources import access_log as al
from quarry.sources.tables import (LandingTable, overwrite_partitions, read_if_there, read_table, replace_day, spread,
                                   upsert, write_and_read)


def _log(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "access_log"))


EVENT_KEYS = ("s_time", "en", "u_ud", "u_mid")


def _events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Deduplicated events: all columns, or the keys and ``columns``."""
    return cs.dedupe_events(al.parse_lines(_log(spark, root)), (*EVENT_KEYS, *columns) if columns else cs.EVENT_COLUMNS)


def _staged_events(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``_events`` written once, for jobs that read them several times."""
    return write_and_read(_events(spark, root, *columns), f"{run_dir(spark, 'events')}/events")


def _events_by_day(spark: SparkSession, root: str, folder: str, *columns: str) -> tuple[DataFrame, list[dt.date]]:
    """Write the deduplicated events once, by day, for jobs that load one day at a time."""
    events = cs.with_day(_events(spark, root, "pl")).select("day", *columns)
    table = write_and_read(events.repartition("day", F.pmod(F.hash("s_time"), F.lit(8))), folder, partition_by=["day"])
    return table, sorted(r.day for r in table.select("day").distinct().collect())


def parse_access_log(spark, root):
    return al.parse_access_log(_log(spark, root))


def reject_lines(spark, root):
    """Rejected lines; also written to a quarantine folder."""
    rej = al.reject_lines(_log(spark, root))
    return write_and_read(rej, f"{run_dir(spark, 'reject_lines')}/quarantine")


def etl_counts(spark, root):
    return al.etl_counts(_log(spark, root))


def enrich_user_agent(spark, root):
    agents = al.parse_access_log(_log(spark, root)).select("b_iev").where(F.col("b_iev").isNotNull()).distinct()
    return cs.enrich_user_agent(agents, read_table(spark, root, "agent_rules"))


def enrich_ip_location(spark, root):
    ips = al.parse_access_log(_log(spark, root)).select("ip").where(F.col("ip").isNotNull())
    return cs.enrich_ip_location(ips, read_table(spark, root, "ip_ranges"))


def normalize_region(spark, root):
    return cs.normalize_region(read_table(spark, root, "ip_ranges").select("place"))


def dedupe_events(spark, root):
    return _events(spark, root)


def clean_events(spark, root):
    """Whole daily ETL: parse, deduplicate, enrich with browser, OS and place, drop the
    raw agent string, and write the events by day next to a quarantine and counts."""
    out = run_dir(spark, "clean_events")
    checked = write_and_read(al.with_query(al.with_line_check(_log(spark, root))), f"{out}/staging/lines")
    events = write_and_read(cs.dedupe_events(al.parse_checked(checked)), f"{out}/staging/events")
    agents = cs.enrich_user_agent(events.select("b_iev").where(F.col("b_iev").isNotNull()).distinct(),
                                  read_table(spark, root, "agent_rules"))
    enriched = (events.join(agents, "b_iev", "left")
                .join(cs.event_locations(events, read_table(spark, root, "ip_ranges")), "ip", "left")
                .withColumn("day", day_of_ms(F.col("s_time")))
                .drop("b_iev"))
    enriched = enriched.fillna(cs.UNKNOWN, subset=["country", "province", "city"])
    write_and_read(al.rejects_from_checked(checked), f"{out}/quarantine")
    write_and_read(al.counts_from_checked(checked), f"{out}/counts")
    return write_and_read(enriched, f"{out}/events", partition_by=["day"])


def sessionize(spark, root, gap_ms: int = 360_000):
    from quarry.operators.sessions import sessionize as run
    ev = _events(spark, root).where(~is_blank(F.col("u_ud")))
    return run(ev, "u_ud", "s_time", "row_key", gap_ms)


def new_users(spark, root):
    return cs.new_users(_events(spark, root, "pl"))


def total_users(spark, root):
    return cs.total_users(_staged_events(spark, root, "pl"))


def active_users(spark, root):
    return cs.active_users(_events(spark, root, "pl"))


def approx_daily_visitors(spark, root):
    return cs.approx_active_users(_events(spark, root, "pl"))


def hourly_active_users(spark, root):
    return cs.hourly_active_users(_events(spark, root, "pl"))


def active_members(spark, root):
    return cs.active_members(_events(spark, root, "pl"))


def new_members(spark, root):
    return cs.new_members(_staged_events(spark, root, "pl"), read_table(spark, root, "known_members"))


def total_members(spark, root):
    return cs.total_members(_staged_events(spark, root, "pl"), read_table(spark, root, "known_members"))


def member_registry_update(spark, root):
    """Load every landed day into the registry table. A load first removes the entries
    it added before for its days, so rerunning any day yields the same table."""
    from quarry.operators.registry import load_member_days
    known = read_table(spark, root, "known_members")
    events = _events(spark, root)
    out = run_dir(spark, "member_registry")
    registry = write_and_read(known.select("member_id", "first_day", "created_at"), f"{out}/v0")
    days = [r[0] for r in events.select(day_of_ms(F.col("s_time")).alias("d")).distinct().collect()]
    return write_and_read(load_member_days(registry, known, events, days), f"{out}/v1")


def session_stats(spark, root):
    return cs.session_stats(_events(spark, root, "pl", "u_sd"))


def hourly_sessions(spark, root):
    return cs.hourly_sessions(_events(spark, root, "pl", "u_sd"))


def page_views(spark, root):
    return cs.page_views(_staged_events(spark, root, "pl", "b_iev", "p_url"), read_table(spark, root, "agent_rules"))


def location_stats(spark, root):
    return cs.location_stats(_staged_events(spark, root, "pl", "u_sd", "ip"), read_table(spark, root, "ip_ranges"))


def classify_referrer(spark, root):
    ev = _events(spark, root, "p_ref")
    return cs.classify_referrer(ev.select("p_ref"), read_table(spark, root, "referrer_rules"))


def inbound_stats(spark, root):
    return cs.inbound_stats(_staged_events(spark, root, "pl", "u_sd", "p_ref"), read_table(spark, root, "referrer_rules"))


def inbound_bounces(spark, root):
    return cs.inbound_bounces(_staged_events(spark, root, "row_key", "pl", "u_sd", "p_ref"), read_table(spark, root, "referrer_rules"))


def user_view_depth(spark, root):
    return cs.view_depth(_events(spark, root, "pl", "p_url"), "u_ud")


def session_view_depth(spark, root):
    return cs.view_depth(_events(spark, root, "pl", "u_sd", "p_url"), "u_sd")


def date_dimension(spark, root):
    return cs.date_dimension(_events(spark, root, "pl"))


BROWSER_KEYS = ["browser", "browser_version"]


def load_browsers(members: DataFrame, table: str) -> DataFrame:
    """Add the members that the dimension table doesn't have yet; rows that it has never change."""
    spark, schema = members.sparkSession, "id int, browser string, browser_version string"
    prior = read_if_there(spark, table, schema)
    extended = cs.assign_dimension_keys(members, prior, BROWSER_KEYS)
    new = write_and_read(extended.join(prior, "id", "left_anti"), f"{run_dir(spark, 'browser_dimension')}/new")
    new.select("id", *BROWSER_KEYS).write.mode("append").parquet(table)
    return read_if_there(spark, table, schema)


def assign_dimension_keys(spark, root, cutoff: str = "2027-01-01", table: str | None = None):
    """Browser dimension: number the members seen before ``cutoff``, then those of all days.

    ``table`` is the folder of a lasting dimension, which keeps its ids; without it, the job starts one.
    """
    pv = cs.page_views(_staged_events(spark, root, "pl", "b_iev", "p_url"), read_table(spark, root, "agent_rules"))
    members = write_and_read(pv.groupBy(*BROWSER_KEYS).agg(F.min("day").alias("day")),
                             f"{run_dir(spark, 'browser_members')}/members")
    table = table or f"{run_dir(spark, 'browser_dimension')}/browsers"
    load_browsers(members.where(F.col("day") < F.lit(cutoff).cast("date")), table)
    return load_browsers(members, table)


USER_MEASURES = ["new_users", "total_users", "active_users", "new_members", "total_members",
                 "active_members", "sessions", "session_length"]
BROWSER_MEASURES = ["new_users", "active_users", "new_members", "active_members", "sessions",
                    "session_length", "pv"]


def _report(spark, name, keys, measure_frames, measures, table, totals=()):
    """Upsert each measure into the rows of the loaded days, then replace these days in ``table``.

    ``totals`` run on from the table's last day before them.
    """
    out = run_dir(spark, name)
    table = table or f"{out}/report"
    schema = ", ".join(["day date"] + [f"{k} string" for k in keys[1:]] + [f"{m} bigint" for m in measures])
    rows = write_and_read(spark.createDataFrame([], schema), f"{out}/v0")
    for i, (cols, frame) in enumerate(measure_frames, start=1):
        rows = write_and_read(upsert(rows, frame, keys, cols), f"{out}/v{i}")
    rows = rows.fillna(0, subset=measures)
    if totals:
        first = rows.agg(F.min("day")).first()[0]
        before = read_if_there(spark, table, schema).where(F.col("day") < F.lit(first)).groupBy(*keys[1:]).agg(
            *[F.max_by(c, "day").alias(f"before_{c}") for c in totals])
        rows = rows.join(before, keys[1:], "left")
        for c in totals:
            rows = rows.withColumn(c, F.col(c) + F.coalesce(f"before_{c}", F.lit(0)))
    overwrite_partitions(write_and_read(rows.select(*keys, *measures), f"{out}/loaded"), table, ["day"])
    return read_if_there(spark, table, schema).select(*keys, *measures)


def _of_days(events: DataFrame, days: Sequence[dt.date] | None) -> DataFrame:
    return events if days is None else events.where(day_of_ms(F.col("s_time")).isin(*days))


def user_report(spark, root, table: str | None = None, days: Sequence[dt.date] | None = None):
    """Platform report filled by one partial upsert per measure job.

    ``table`` is the folder of a lasting report (default: a new one), of which only ``days`` are
    loaded (default: all days of the log); loading them again changes nothing. Load days in order:
    totals run on from the day before. ``known_members`` must have the members of earlier loads.
    """
    ev = _of_days(_staged_events(spark, root, "pl", "u_sd"), days)
    known = read_table(spark, root, "known_members")
    keys = ["day", "platform"]
    frames = [
        (["new_users"], cs.new_users(ev)),
        (["total_users"], cs.total_users(ev).drop("new_users")),
        (["active_users"], cs.active_users(ev)),
        (["new_members"], cs.new_members(ev, known)),
        (["total_members"], cs.total_members(ev, known).drop("new_members")),
        (["active_members"], cs.active_members(ev)),
        (["sessions", "session_length"], cs.session_stats(ev)),
    ]
    return _report(spark, "user_report", keys, frames, USER_MEASURES, table, ["total_users", "total_members"])


def browser_report(spark, root, table: str | None = None, days: Sequence[dt.date] | None = None):
    """Measures per platform and browser; ``table`` and ``days`` as for ``user_report``."""
    ev = _of_days(_staged_events(spark, root, "pl", "u_sd", "b_iev", "p_url"), days)
    ev = cs.with_browser(ev, read_table(spark, root, "agent_rules"))
    known = read_table(spark, root, "known_members")
    keys = ["day", "platform", "browser", "browser_version"]
    frames = [
        (["new_users"], cs.new_users(ev, browser=True)),
        (["active_users"], cs.active_users(ev, browser=True)),
        (["new_members"], cs.new_members(ev, known, browser=True)),
        (["active_members"], cs.active_members(ev, browser=True)),
        (["sessions", "session_length"], cs.session_stats(ev, browser=True)),
        (["pv"], cs.page_views(ev)),
    ]
    return _report(spark, "browser_report", keys, frames, BROWSER_MEASURES, table)


def daily_event_load(spark, root, day: str | None = None, log_folder: str = "/logs", table: str | None = None):
    """Load one UTC day of deduplicated events into its partition of the event table.

    Reads the day's landed files and the next day's (late lines land there), and
    replaces partition ``day`` only, so reruns give identical content. ``table`` is the folder
    of a lasting event table; without it, the job starts a new one.
    """
    d = dt.date.fromisoformat(day) if day else dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    begin, end = [f"{log_folder}/{d + dt.timedelta(days=n):%Y/%m/%d}" for n in (0, 2)]
    log = _log(spark, root).where((F.col("source_file") >= begin) & (F.col("source_file") < end))
    ev = cs.dedupe_events(al.parse_lines(log))
    ev = ev.withColumn("day", day_of_ms(F.col("s_time"))).where(F.col("day") == F.lit(d.isoformat()).cast("date"))
    cols = ["day", "row_key", "s_time", "en", "pl", "u_ud", "u_sd", "u_mid", "ip", "b_iev", "p_url",
            "p_ref", "tt", "oid", "cua"]
    table, ev = table or run_dir(spark, "event_table"), ev.select(*cols)
    replace_day(ev, table, "day", d)
    return spark.read.schema(ev.schema).parquet(table).where(F.col("day") == F.lit(d)).select(*cols)


def page_pv_uv(spark, root):
    rows = cs.with_day(_events(spark, root, "p_url")).where((F.col("en") == "e_pv") & ~is_blank(F.col("p_url")))
    uv = F.count_distinct(F.when(~is_blank(F.col("u_ud")), F.col("u_ud")))
    return rows.groupBy("day", "p_url").agg(F.count(F.lit(1)).alias("pv"), uv.alias("uv"))


def compact_access_log(spark, root, target_bytes: int = 128 * 1024 * 1024):
    """Land the log as it comes, one small file for each log folder, then rewrite these files
    into ones of about ``target_bytes``."""
    log = _log(spark, root)
    table = LandingTable(spark, "line string, source_file string, line_no bigint")
    table.land(log.repartition(F.regexp_extract("source_file", "^(.*)/", 1)).select("line", "source_file", "line_no"))
    table.compact(target_bytes)
    return table.rows()


def index_log_lines(spark, root):
    from quarry.operators.relational import with_dense_index
    lines = al.distinct_lines(_log(spark, root)).select("source_file", "line_no")
    return with_dense_index(lines, [F.col("source_file"), F.col("line_no")], "idx").select("idx", "source_file", "line_no")


def custom_event_report(spark, root):
    """Custom tracker events per day, platform, category and action."""
    return cs.custom_event_report(_events(spark, root, "pl", "ca", "ac", "du"))


def order_report(spark, root):
    """Orders placed, paid and refunded per day, currency and payment type."""
    return cs.order_report(_events(spark, root, "source_file", "line_no", "oid", "cua", "cut", "pt"))


def load_visitor_day(events: DataFrame, table: str, day: dt.date) -> None:
    """Load the events of ``day`` into the visitor table; loading it again replaces its share."""
    replace_day(cs.visitor_day(events.where(F.col("day") == F.lit(day))), table, "day", day)


def visitor_profiles(spark, root, table: str | None = None):
    """Load every day into the visitor table, one by one, and return the profiles.

    ``table`` is the folder of a lasting table; without it, the job starts a new one.
    """
    out = run_dir(spark, "visitor_profiles")
    table = table or f"{out}/visitors"
    events, days = _events_by_day(spark, root, f"{out}/events", "s_time", "en", "u_ud", "u_mid")
    for day in days:
        load_visitor_day(events, table, day)
    schema = "u_ud string, page_views bigint, orders bigint, member struct<s_time:bigint,u_mid:string>, day date"
    loaded = spark.read.schema(schema).parquet(table) if days else spark.createDataFrame([], schema)
    return cs.visitor_profiles(loaded)


REGISTRY_SCHEMA = "member_id string, first_day date, created_at timestamp, loaded_day date"


def load_registry_day(events: DataFrame, table: str, day: dt.date) -> None:
    """Add the new members of ``day`` to the registry table. Days are loaded in order; a
    rerun replaces only what this job added for that day."""
    from quarry.operators.registry import members_of_day
    others = (events.sparkSession.read.schema(REGISTRY_SCHEMA).parquet(table)
              .where(F.col("loaded_day").isNull() | (F.col("loaded_day") != F.lit(day))))
    replace_day(members_of_day(events.where(F.col("day") == F.lit(day)), others), table, "loaded_day", day)


def rerun_member_day(spark, root, day: str):
    """Load all days into a registry table, then ``day`` once more; ``reloaded`` marks the
    entries that the rerun wrote. Members known before the load have no ``loaded_day``."""
    out = run_dir(spark, "member_days")
    table, again = f"{out}/registry", dt.date.fromisoformat(day)
    known = read_table(spark, root, "member_registry").select("member_id", "first_day", "created_at")
    write_and_read(known.withColumn("loaded_day", F.lit(None).cast("date")), table, partition_by=["loaded_day"])
    events, days = _events_by_day(spark, root, f"{out}/events", "s_time", "u_mid")
    for d in [*days, again]:
        load_registry_day(events, table, d)
    reloaded = F.coalesce(F.col("loaded_day") == F.lit(again), F.lit(False))
    return (spark.read.schema(REGISTRY_SCHEMA).parquet(table)
            .select("member_id", "first_day", "created_at", reloaded.alias("reloaded")))


def visitor_retention(spark, root):
    """How many new visitors of each day come back on each later day."""
    return cs.visitor_retention(_events(spark, root))
