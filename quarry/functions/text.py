"""Text expressions: tokens, masking, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and decimal digits; CJK runs stay whole.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; null text gives an empty array.

    Tokens are cut first and lower-cased afterwards, so a case mapping that adds a
    combining mark never splits a token.
    """
    raw = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(raw, lambda t: F.lower(t))


def strip_ws(c: Column) -> Column:
    """Trim white space (not only blanks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only strings."""
    return c.isNull() | (strip_ws(c) == "")


def blank_to_null(c: Column) -> Column:
    return F.when(is_blank(c), F.lit(None)).otherwise(c)


def mask_text(c: Column, keep: int = 3, mask: str = "***") -> Column:
    """First ``keep`` characters followed by ``mask``; shorter values are kept whole."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.concat(F.substring(c, 1, keep), F.lit(mask)))


def collapse_ws(c: Column) -> Column:
    """Collapse runs of white space to one blank and trim."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))
