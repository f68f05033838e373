"""Activity kept as one bitmap of users for each day, for any number of days and users.

Users have dense numbers. A bitmap covers a bucket of 32,768 of them, so a day's users are spread
over many rows, and periods are combined bucket by bucket without looking at single users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import with_dense_index
from quarry.runtime import cut_lineage


def daily_bitmaps(activity: DataFrame, user: str, day: str) -> tuple[DataFrame, DataFrame]:
    """(day, bucket, users) with a bitmap of the users active that day, and the users' numbers (user, no)."""
    pairs = cut_lineage(activity.select(F.col(user).alias("user"), F.col(day).alias("day")).dropna().distinct())
    numbers = with_dense_index(pairs.select("user").distinct(), [F.col("user")], "no")
    maps = pairs.join(numbers, "user").groupBy("day", F.bitmap_bucket_number("no").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("no")).alias("users"))
    return maps, numbers


def active_in_periods(bitmaps: DataFrame, period: Column, days: int) -> DataFrame:
    """(period, any_day, every_day): users active on any day, and on each of the ``days`` days, of a period."""
    per = bitmaps.groupBy(period.alias("period"), "bucket").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("any_day"),
        F.when(F.count("*") == days, F.bitmap_count(F.bitmap_and_agg("users"))).otherwise(0).alias("every_day"))
    return per.groupBy("period").agg(F.sum("any_day").alias("any_day"), F.sum("every_day").alias("every_day"))
