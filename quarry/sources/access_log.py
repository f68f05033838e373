"""Raw tracker log lines: ``ip^Aseconds^Ahost^A/path?query``.

The separator is the two characters caret and ``A``. A line is valid when, after
trimming white space, it splits into exactly four fields (trailing empty fields are
dropped), the second is a decimal number of seconds and the fourth holds a ``?``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import strip_ws
from quarry.functions.web import last_wins, query_pairs
from quarry.sources.tables import computed_once

SEPARATOR = r"\^A"
SECONDS_PATTERN = r"^[0-9]+(\.[0-9]+)?$"

# Query keys that become their own columns, in output order; c_time, cua and du are typed.
NAMED_KEYS = ["en", "pl", "sdk", "ver", "u_ud", "u_sd", "u_mid", "c_time", "l", "b_iev",
              "b_rst", "p_url", "p_ref", "tt", "oid", "on", "cua", "cut", "pt", "ca", "ac", "du"]
TYPED_KEYS = {"c_time": "bigint", "du": "bigint", "cua": "decimal(18,2)"}
# Server-side fields that a query parameter may not overwrite.
SERVER_KEYS = ["ip", "s_time"]

# The six tracked event kinds: launch, page view, order placed, paid, refunded, custom.
EVENT_KINDS = ["e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e"]

REJECT_REASONS = ["empty", "fields", "time", "query"]

ACCESS_LOG_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])


def _fields(line: Column) -> Column:
    trimmed = strip_ws(line)
    no_trailing = F.regexp_replace(trimmed, r"(\^A)+$", "")
    return F.split(no_trailing, SEPARATOR, -1)


def _server_ms(seconds: Column) -> Column:
    """Epoch milliseconds of a text in seconds; null if they don't fit a long."""
    return F.floor(F.try_multiply(seconds.try_cast("decimal(38,18)"), F.lit(1000))).try_cast("bigint")


def with_line_check(log: DataFrame) -> DataFrame:
    """Add ``_f`` (the fields) and ``reason`` (null for a valid line, else the first
    failing check: empty, fields, time, query)."""
    df = computed_once(log, _f=_fields(F.col("line")))
    reason = (
        F.when(F.col("line").isNull() | (F.size("_f") == 1) & (strip_ws(F.col("line")) == ""), F.lit("empty"))
        .when(F.size("_f") != 4, F.lit("fields"))
        .when(~F.get("_f", 1).rlike(SECONDS_PATTERN) | _server_ms(F.get("_f", 1)).isNull(), F.lit("time"))
        .when(F.instr(F.get("_f", 3), "?") == 0, F.lit("query"))
    )
    return computed_once(df, reason=reason)


def parse_lines(log: DataFrame) -> DataFrame:
    """Typed event rows for the valid lines of ``log`` (copies are not removed here)."""
    return parse_checked(with_line_check(log))


def valid_times(log: DataFrame) -> DataFrame:
    """The server time (``s_time``) of each valid line, without parsing its query."""
    return with_line_check(log).where(F.col("reason").isNull()).select(_server_ms(F.get("_f", 1)).alias("s_time"))


def with_query(checked: DataFrame) -> DataFrame:
    """Add ``_q``, the decoded query map of each valid line (null for rejected ones)."""
    query = F.substr(F.get("_f", 3), F.instr(F.get("_f", 3), "?") + 1)
    return computed_once(checked, _q=F.when(F.col("reason").isNull(), last_wins(query_pairs(query))))


def parse_checked(checked: DataFrame) -> DataFrame:
    """Typed event rows for the valid lines of an output of ``with_line_check``
    (optionally after ``with_query``)."""
    if "_q" not in checked.columns:
        checked = with_query(checked)
    df = checked.where(F.col("reason").isNull())
    df = computed_once(
        df.select("source_file", "line_no", "_f", "_q"),
        ip=F.get("_f", 0),
        s_time=_server_ms(F.get("_f", 1)),
    )
    cols = [F.col("source_file"), F.col("line_no"), F.col("ip"), F.col("s_time")]
    for k in NAMED_KEYS:
        v = F.try_element_at("_q", F.lit(k))
        if k in TYPED_KEYS:
            v = v.try_cast(TYPED_KEYS[k])
        cols.append(v.alias(k))
    skip = F.array(*[F.lit(k) for k in NAMED_KEYS + SERVER_KEYS])
    cols.append(F.map_filter("_q", lambda k, v: ~F.array_contains(skip, k)).alias("extra"))
    return df.select(*cols)


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated landings are exact copies."""
    return log.dropDuplicates(["source_file", "line_no"])


def parse_access_log(log: DataFrame) -> DataFrame:
    """One typed event row per distinct valid line."""
    return parse_lines(distinct_lines(log))


def reject_lines(log: DataFrame) -> DataFrame:
    """Every distinct line the parser refuses, with its first failing reason."""
    return (with_line_check(distinct_lines(log)).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", "line", "reason"))


def landing_day(source_file: Column) -> Column:
    """The ``yyyy/MM/dd`` date in a landed file's path."""
    return F.try_to_date(F.regexp_extract(source_file, r"(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")


def etl_counts(log: DataFrame) -> DataFrame:
    """Per landing day: lines in, distinct, repeated, accepted, kept and rejected by reason."""
    return counts_from_checked(with_line_check(log))


def counts_from_checked(checked: DataFrame) -> DataFrame:
    """``etl_counts`` from an output of ``with_line_check`` over all landed rows."""
    if "_q" not in checked.columns:
        checked = with_query(checked)
    marked = checked.select("source_file", "line_no", "reason", F.try_element_at("_q", F.lit("en")).alias("_en"))
    per_line = (marked.groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"), F.first("reason").alias("reason"),
                     F.first("_en").isin(*EVENT_KINDS).alias("_kept")))
    return (per_line.groupBy(landing_day(F.col("source_file")).alias("landing_day"))
            .agg(F.sum("copies").alias("input_rows"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
                 F.count_if(F.col("reason").isNull()).alias("accepted"),
                 F.count_if(F.coalesce(F.col("_kept"), F.lit(False))).alias("kept"),
                 *[F.count_if(F.col("reason") == r).alias(f"rejected_{r}") for r in REJECT_REASONS]))


def rejects_from_checked(checked: DataFrame) -> DataFrame:
    return (checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")
            .dropDuplicates(["source_file", "line_no"]))
