"""Keyed-data questions answered as table jobs: versions, cells, bitmaps, counters,
two-way indexes and leaderboards."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import top_n_per_group


def latest_versions(changes: DataFrame, keys: Sequence[str], ts: str, n: int = 1, deleted: str = "deleted") -> DataFrame:
    """Newest ``n`` versions per key, hiding versions at or before the key's last delete."""
    keys = list(keys)
    last_delete = changes.where(F.col(deleted)).groupBy(*keys).agg(F.max(ts).alias("__del"))
    live = (changes.where(~F.col(deleted)).join(last_delete, keys, "left")
            .where(F.col("__del").isNull() | (F.col(ts) > F.col("__del"))).drop("__del"))
    return top_n_per_group(live, keys, [F.col(ts).desc()], n, "version")


def cells_to_rows(cells: DataFrame, row_key: str, mapping: dict[str, str], types: dict[str, str] | None = None) -> DataFrame:
    """Wide rows from (row_key, family, qualifier, ts, value) cells: each
    ``family:qualifier`` becomes a column holding its newest value; absent cells are null."""
    types = types or {}
    name = F.concat_ws(":", "family", "qualifier")
    aggs = []
    for cell, col in mapping.items():
        v = F.max_by(F.when(name == cell, F.col("value")), F.when(name == cell, F.col("ts")))
        aggs.append((v.try_cast(types[col]) if col in types else v).alias(col))
    return cells.groupBy(row_key).agg(*aggs)


def visible_cells(cells: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, version, value): the newest put of each column that no marker hides.

    ``cells`` has (row_key, family, qualifier, version, kind, value). ``delete`` hides the puts of one
    version, ``delete_column`` and ``delete_family`` all up to theirs. A column thus shows its
    newest put that isn't deleted by itself, if that is newer than the other two markers, and all
    of this takes grouping only. Of puts with one version the greatest value counts.
    """
    kind, column = F.col("kind"), ["row_key", "family", "qualifier"]
    put = (kind == "put") & F.col("qualifier").isNotNull() & F.col("value").isNotNull()
    versions = cells.groupBy(*column, "version").agg(
        F.max(F.when(put, F.col("value"))).alias("value"), F.bool_or(kind == "delete").alias("gone"),
        *[F.max(F.when(kind == k, F.col("version"))).alias(k) for k in ("delete_column", "delete_family")])
    newest = F.max(F.when(F.col("value").isNotNull() & ~F.col("gone"), F.struct("version", "value")))
    columns = versions.groupBy(*column).agg(newest.alias("cell"), F.max("delete_column").alias("delete_column"),
                                            F.max("delete_family").alias("delete_family"))
    shown = F.col("cell").isNotNull() & F.coalesce(F.col("cell.version") > F.col("delete_column"), F.lit(True))
    families = columns.groupBy("row_key", "family").agg(
        F.max("delete_family").alias("hidden"), F.collect_list(F.when(shown, F.struct("qualifier", "cell.*"))).alias("cells"))
    return families.select("row_key", "family", "hidden", F.inline("cells")).where(
        F.col("hidden").isNull() | (F.col("version") > F.col("hidden"))).drop("hidden")


def member_rows(cells: DataFrame) -> DataFrame:
    """One typed row per member from the cells of families info, stat and tag; text that is no
    number, or too large a one, gives null."""
    def value(family: str, qualifier: str) -> Column:
        return F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.col("value")))

    def whole(text: Column, kind: str) -> Column:
        return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast(kind))
    tags = F.collect_list(F.when(F.col("family") == "tag", F.struct("qualifier", "value")))
    return visible_cells(cells).groupBy("row_key").agg(
        value("info", "name").alias("name"), whole(value("info", "birth_year"), "int").alias("birth_year"),
        value("info", "city").alias("city"), whole(value("stat", "points"), "bigint").alias("points"),
        value("stat", "level").alias("level"), F.map_from_entries(F.sort_array(tags)).alias("tags"))


def activity_bitmaps(events: DataFrame, user: str, day: str, start: str, end: str, op: str = "or") -> DataFrame:
    """Users active on any (``or``), all (``and``) or an odd number (``xor``) of the days
    of an inclusive range of up to 64 days, with a bitmap of their active days (bit i = start + i)."""
    if (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days > 63:
        raise ValueError("a bitmap of days holds 64; use operators.bitmaps for longer ranges")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = F.datediff(hi, lo) + 1
    rows = events.where(F.col(day).between(lo, hi)).select(user, F.datediff(F.col(day), lo).alias("i")).distinct()
    per = rows.groupBy(user).agg(F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), i)")).alias("bitmap"),
                                 F.count(F.lit(1)).alias("active_days"))
    keep = {"or": F.col("active_days") > 0, "and": F.col("active_days") == days,
            "xor": F.col("active_days") % 2 == 1}[op]
    return per.where(keep)


def entity_counters(increments: DataFrame, entity: str, counter: str, amount: str) -> DataFrame:
    """Named counters per entity as one map column."""
    sums = increments.groupBy(entity, counter).agg(F.sum(amount).alias("v"))
    return sums.groupBy(entity).agg(F.map_from_entries(F.collect_list(F.struct(counter, "v"))).alias("counters"))


def two_way_index(pairs: DataFrame, left: str, right: str, priority: str | None = None) -> DataFrame:
    """Each left value's right values (in ``priority`` order) and each right value's left values."""
    order = priority or right
    a = pairs.groupBy(left).agg(F.transform(F.sort_array(F.collect_set(F.struct(order, right))), lambda x: x[right]).alias("members"))
    b = pairs.groupBy(right).agg(F.sort_array(F.collect_set(left)).alias("members"))
    return (a.select(F.lit(left).alias("side"), F.col(left).alias("id"), "members")
            .unionByName(b.select(F.lit(right).alias("side"), F.col(right).alias("id"), "members")))


def hierarchy_children(nodes: DataFrame, node: str = "id", parent: str = "parent") -> DataFrame:
    """Each node's direct children; top-level nodes have a null parent."""
    kids = nodes.where(F.col(parent).isNotNull()).groupBy(parent).agg(F.sort_array(F.collect_list(node)).alias("children"))
    return (nodes.select(node, parent).join(kids.withColumnRenamed(parent, node), node, "left")
            .select(node, parent, F.coalesce("children", F.array().cast("array<string>")).alias("children"),
                    F.col(parent).isNull().alias("top_level")))


def common_follows(follows: DataFrame, pairs: DataFrame, who: str = "user", whom: str = "follows") -> DataFrame:
    """Accounts that both users of each (a, b) pair follow."""
    fa = follows.select(F.col(who).alias("a"), F.col(whom).alias("x"))
    fb = follows.select(F.col(who).alias("b"), F.col(whom).alias("x"))
    return pairs.join(fa, "a").join(fb, ["b", "x"]).select("a", "b", "x")


def weighted_leaderboard(boards: DataFrame, weights: dict[str, float], agg: str = "sum", how: str = "union",
                         n: int | None = None) -> DataFrame:
    """Union or intersection of scored sets (board, member, score) with per-board weights
    and SUM, MIN or MAX, ranked by the combined score."""
    w = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    rows = boards.where(F.col("board").isin(*weights)).withColumn("ws", F.col("score") * F.try_element_at(w, F.col("board")))
    fn = {"sum": F.sum, "min": F.min, "max": F.max}[agg]
    out = rows.groupBy("member").agg(fn("ws").alias("score"), F.count_distinct("board").alias("boards"))
    if how == "intersect":
        out = out.where(F.col("boards") == len(weights))
    ranked = out.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("member"))))
    return ranked.where(F.col("rank") <= n) if n else ranked
