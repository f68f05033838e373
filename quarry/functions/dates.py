"""Date and time expressions. All are computed on the epoch, so results are in UTC
whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def day_of_ms(ms: Column) -> Column:
    """UTC date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def hour_of_ms(ms: Column) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(ms / MS_PER_HOUR), F.lit(24)).cast("int")


def ts_of_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def utc_date(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (MS_PER_DAY * 1000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / (MS_PER_HOUR * 1000)), F.lit(24)).cast("int")


def utc_trunc_hour(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_trunc_minute(ts: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def parse_utc(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text that is known to be UTC; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(fmt + "Z"))


def date_start_of_ms(ms: Column) -> Column:
    return day_of_ms(ms)


def sunday_week_start(d: Column) -> Column:
    """The Sunday that starts the Sunday-to-Saturday week holding ``d``."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def sunday_week_number(sunday: Column) -> Column:
    """Week number of a week starting on ``sunday``: week 1 holds 1 January of the
    Sunday's year; weekdays count Sunday 1 to Saturday 7; capped at 53."""
    jan1 = F.trunc(sunday, "year")
    w = F.floor((F.dayofyear(sunday) + F.dayofweek(jan1) - 2) / 7) + 1
    return F.least(F.lit(53), w).cast("int")
