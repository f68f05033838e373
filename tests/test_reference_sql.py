"""Spark jobs against their reference SQL in DuckDB, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

TABLES = ["passages", "cameras", "areas", "call_records", "item_actions", "app_impressions", "app_history",
          "embeddings", "documents", "access_log", "known_members", "agent_rules", "referrer_rules", "ip_ranges"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def duck(data_dir, scale):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{t}.parquet')")
    return con


def _click_cases():
    from quarry.plans import clickstream as click
    from quarry.plans import clickstream_sql as q
    return {
        "reject_lines": (click.reject_lines, q.REJECT_LINES_SQL),
        "etl_counts": (click.etl_counts, q.ETL_COUNTS_SQL),
        "active_users": (click.active_users, q.ACTIVE_USERS_SQL),
        "new_users": (click.new_users, q.NEW_USERS_SQL),
        "active_members": (click.active_members, q.ACTIVE_MEMBERS_SQL),
        "session_stats": (click.session_stats, q.SESSION_STATS_SQL),
        "user_view_depth": (click.user_view_depth, q.USER_VIEW_DEPTH_SQL),
        "session_view_depth": (click.session_view_depth, q.SESSION_VIEW_DEPTH_SQL),
        "page_pv_uv": (click.page_pv_uv, q.PAGE_PV_UV_SQL),
        "hourly_active_users": (click.hourly_active_users, q.HOURLY_ACTIVE_USERS_SQL),
        "date_dimension": (click.date_dimension, q.DATE_DIMENSION_SQL),
        "total_users": (click.total_users, q.TOTAL_USERS_SQL),
        "new_members": (click.new_members, q.NEW_MEMBERS_SQL),
        "total_members": (click.total_members, q.TOTAL_MEMBERS_SQL),
        "enrich_user_agent": (click.enrich_user_agent, q.ENRICH_USER_AGENT_SQL),
        "page_views": (click.page_views, q.PAGE_VIEWS_SQL),
        "classify_referrer": (click.classify_referrer, q.CLASSIFY_REFERRER_SQL),
        "inbound_stats": (click.inbound_stats, q.INBOUND_STATS_SQL),
        "sessionize": (click.sessionize, q.SESSIONIZE_SQL),
        "normalize_region": (click.normalize_region, q.NORMALIZE_REGION_SQL),
        "enrich_ip_location": (click.enrich_ip_location, q.ENRICH_IP_LOCATION_SQL),
        "location_stats": (click.location_stats, q.LOCATION_STATS_SQL),
        "parse_access_log": (click.parse_access_log, q.PARSE_ACCESS_LOG_SQL),
        "hourly_sessions": (click.hourly_sessions, q.HOURLY_SESSIONS_SQL),
    }


CLICK = ["reject_lines", "etl_counts", "active_users", "new_users", "active_members", "session_stats",
         "user_view_depth", "session_view_depth", "page_pv_uv", "hourly_active_users", "date_dimension",
         "total_users", "new_members", "total_members", "enrich_user_agent", "page_views", "classify_referrer",
         "inbound_stats", "sessionize", "normalize_region", "enrich_ip_location", "location_stats",
         "parse_access_log", "hourly_sessions"]


@pytest.mark.parametrize("name", CLICK)
def test_clickstream_matches_reference_sql(spark, duck, data_dir, scale, name):
    job, sql = _click_cases()[name]
    got_df = job(spark, f"{data_dir}/{scale}")
    got = sorted((tuple(norm(x) for x in r) for r in got_df.collect()), key=repr)
    rel = duck.sql(sql)
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(want)
    assert got == want
