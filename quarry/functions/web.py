"""URL and query-string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def query_pairs(query: Column) -> Column:
    """Decoded ``key=value`` pairs of a query string, as an array of (k, v) structs.

    Split on ``&``, then on the first ``=``. Pairs without ``=``, with a blank key or
    value, or whose value does not percent-decode are skipped. Values are decoded as
    UTF-8 with ``+`` as a space, untrimmed. Repeated keys are kept; see ``last_wins``.
    """
    parts = F.split(F.coalesce(query, F.lit("")), "&", -1)
    raw = F.transform(
        parts,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(F.instr(p, "=") > 0, F.try_url_decode(F.substr(p, F.instr(p, "=") + 1))).alias("v"),
        ),
    )
    return F.filter(raw, lambda e: e["v"].isNotNull() & e["k"].rlike(r"\S") & e["v"].rlike(r"\S"))


def last_wins(pairs: Column) -> Column:
    """Map from an array of (k, v) pairs where the last pair of a key wins.

    One fold over the reversed pairs keeps the first key it meets; the array is
    referenced once, so the optimizer cannot copy its decoding into the lambda.
    """
    empty = F.create_map().cast("map<string,string>")
    return F.aggregate(
        F.reverse(pairs), empty,
        lambda acc, e: F.when(F.map_contains_key(acc, e["k"]), acc)
        .otherwise(F.map_concat(acc, F.create_map(e["k"], e["v"]))),
    )


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL; ``http://`` is assumed when it has no ``://``."""
    full = F.when(F.instr(url, "://") > 0, url).otherwise(F.concat(F.lit("http://"), url))
    after = F.substr(full, F.instr(full, "://") + 3)
    return F.lower(F.regexp_extract(after, r"^([^/?#:]*)", 1))
