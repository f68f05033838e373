"""Member registry maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import day_of_ms
from quarry.operators.clickstream import MEMBER_ID_PATTERN, first_member_days


def load_member_days(registry: DataFrame, known: DataFrame, events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Registry after loading ``days``: entries a load of those days added before are
    removed, then every valid new member whose first day is one of them is added
    once. Members of ``known`` were there before any load and stay as they are. The result does not depend on which days were loaded before, or in what
    order, so a rerun of any day is idempotent."""
    d = [F.lit(x.isoformat()).cast("date") for x in days]
    loaded = F.col("first_day").isin(*d)
    kept = registry.where(~loaded).unionByName(
        registry.where(loaded).join(known.select("member_id"), "member_id", "left_semi"))
    firsts = first_member_days(events, kept.select("member_id")).where(F.col("first_day").isin(*d))
    added = firsts.select(F.col("u_mid").alias("member_id"), F.col("first_day"),
                          F.timestamp_millis("first_ms").alias("created_at"))
    return kept.unionByName(added)


def members_of_day(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry entries for the members that one day's events show first: valid ids that
    ``registry``, which holds everybody from other loads, lacks."""
    firsts = (events.where(F.col("u_mid").rlike(MEMBER_ID_PATTERN)).groupBy(F.col("u_mid").alias("member_id"))
              .agg(F.min("s_time").alias("ms")))
    return (firsts.join(registry.select("member_id"), "member_id", "left_anti")
            .select("member_id", day_of_ms(F.col("ms")).alias("first_day"), F.timestamp_millis("ms").alias("created_at")))
