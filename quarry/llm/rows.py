"""Carrying a table's columns past an operator's own working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **working: Column) -> DataFrame:
    """The ``working`` columns beside all input columns, which get numbered names meanwhile.

    Working names can then never clash with columns of the input.
    """
    held = [F.col(f"`{c}`").alias(f"_in{i}") for i, c in enumerate(docs.columns)]
    return docs.select(*held, *[v.alias(k) for k, v in working.items()])


def unpacked(df: DataFrame, like: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``like`` in their order, with ``results`` in place or after them.

    A result takes the place of an input column of the same name (compared without case).
    """
    new, out = {k.lower(): k for k in results}, []
    for i, c in enumerate(like.columns):
        value = results[new.pop(c.lower())] if c.lower() in new else F.col(f"_in{i}")
        out.append(value.alias(c))
    return df.select(*out, *[results[k].alias(k) for k in new.values()])
