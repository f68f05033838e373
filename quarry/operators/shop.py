"""Shop item actions: preferences, co-occurrence, item-based recommendations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import parse_utc
from quarry.functions.text import strip_ws
from quarry.operators.relational import even_join, top_n_per_group
from quarry.runtime import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

# Preference weight of each shop action.
ACTION_WEIGHTS = {"click": 1, "collect": 2, "cart": 3, "alipay": 4}


def clean_actions(actions: DataFrame) -> DataFrame:
    """Distinct rows with the action trimmed and lower-cased; unknown actions dropped."""
    d = actions.distinct()
    a = F.lower(strip_ws(F.col("action")))
    return d.withColumn("action", a).where(F.col("action").isin(*ACTION_WEIGHTS))


def item_preferences(actions: DataFrame) -> DataFrame:
    weights = F.create_map(*[x for k, v in ACTION_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    rows = clean_actions(actions).withColumn("w", F.try_element_at(weights, F.col("action")))
    return rows.groupBy("user_id", "item_id").agg(F.sum("w").cast("bigint").alias("score"))


def item_cooccurrence(prefs: DataFrame) -> DataFrame:
    """Users shared by each ordered item pair, diagonal included. Pair counts are
    combined map-side, and the items of a busy user meet in blocks."""
    p = cut_lineage(prefs.select("user_id", "item_id").distinct())
    a = p.select("user_id", F.col("item_id").alias("item_a"))
    b = p.select("user_id", F.col("item_id").alias("item_b"))
    return even_join(a, b, "user_id").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("users"))


def _numbered(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The number of each value in the sorted distinct values, and these; null comes first."""
    coded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.sort_indices(coded.dictionary, null_placement="at_start").to_numpy()
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order))


def _best_items(n: int, cells: int = 1 << 20):
    """Scores of a block of users for a share of the items, and each user's ``n`` best of these."""
    def each(prefs: pa.Table, cooc: pa.Table) -> pa.Table:
        (user, users), (a, known), (b, items) = map(_numbered, (prefs["user_id"], cooc["item_id"], cooc["item_b"]))
        by_item = np.argsort(a, kind="stable")
        b, shared = b[by_item], cooc["users"].to_numpy()[by_item]
        first = np.searchsorted(a[by_item], np.arange(len(known) + 1))
        item = pc.fill_null(pc.index_in(prefs["item_id"], value_set=known), -1).to_numpy()
        at = np.flatnonzero(item >= 0)
        at = at[np.argsort(user[at], kind="stable")]
        user, item, score = user[at], item[at], prefs["score"].to_numpy()[at]
        found = [np.empty((3, 0), np.int64)]
        step = max(1, cells // max(1, len(items)))
        for low in range(0, len(users), step):
            own = slice(*np.searchsorted(user, [low, low + step]))
            size = first[item[own] + 1] - first[item[own]]
            pair = np.arange(size.sum()) + np.repeat(first[item[own]] - np.cumsum(size) + size, size)
            total = np.zeros((min(step, len(users) - low), len(items)), np.int64)
            np.add.at(total.reshape(-1), np.repeat((user[own] - low) * len(items), size) + b[pair],
                      shared[pair] * np.repeat(score[own], size))
            least = np.partition(total, -n, axis=1)[:, -n, None] if n < len(items) else 1
            u, i = np.nonzero(total >= np.maximum(least, 1))
            order = np.lexsort((i, -total[u, i], u))
            u, i = u[order], i[order]
            best = np.arange(len(u)) - np.searchsorted(u, u) < n
            found.append(np.stack([u[best] + low, i[best], total[u[best], i[best]]]))
        u, i, total = np.concatenate(found, axis=1)
        return pa.table({"user_id": users.take(pa.array(u)), "item_id": items.take(pa.array(i)), "score": total})
    return each


def item_cf_recommend(prefs: DataFrame, cooc: DataFrame, n: int = 10, block: int = 4_000_000) -> DataFrame:
    """score(u, j) = sum over i of users(i, j) x score(u, i); top ``n`` per user.

    There are far more scores than rows of either input. So blocks of users meet shares of the
    items, each of about ``block`` rows, and only the ``n`` best of each such pair go on.
    """
    prefs, cooc = cut_lineage(prefs), cut_lineage(cooc.withColumnRenamed("item_a", "item_id"))
    shares = -(-cooc.count() // block) or 1
    blocks = max(-(-prefs.count() // block), -(-2 * prefs.sparkSession.sparkContext.defaultParallelism // shares))

    def dealt(df: DataFrame, by: str, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.where("item_id is not null").select(
            *df.columns, F.pmod(F.xxhash64(by), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))
    left = dealt(prefs, "user_id", "_block", blocks, "_share", shares).groupBy("_block", "_share")
    right = dealt(cooc, "item_b", "_share", shares, "_block", blocks).groupBy("_block", "_share")
    best = left.cogroup(right).applyInArrow(_best_items(n), "user_id string, item_id string, score long")
    ranked = top_n_per_group(best, ["user_id"], [F.col("score").desc(), F.col("item_id")], n)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", "score")


def item_top_users(actions: DataFrame, n: int = 3) -> DataFrame:
    per = actions.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("actions"))
    return top_n_per_group(per, ["item_id"], [F.col("actions").desc(), F.col("user_id")], n).select(
        "item_id", F.col("rank").cast("int"), "user_id", "actions")


def user_item_index(actions: DataFrame) -> DataFrame:
    """Each user's items by first action time, and each item's users likewise."""
    t = F.try_to_timestamp(F.concat(F.col("vtime"), F.lit(" +0000")), F.lit("yyyy/M/d H:mm Z"))
    firsts = actions.select("user_id", "item_id", t.alias("t")).groupBy("user_id", "item_id").agg(F.min("t").alias("t"))

    def side(name: str, key: str, member: str) -> DataFrame:
        packed = firsts.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("t", member))).alias("p"))
        return packed.select(F.lit(name).alias("side"), F.col(key).alias("id"),
                             F.transform("p", lambda x: x[member]).alias("members"))

    return side("user", "user_id", "item_id").unionByName(side("item", "item_id", "user_id"))


def item_leaderboard(actions: DataFrame, click_weight: int = 1, pay_weight: int = 5, n: int = 20) -> DataFrame:
    """Union of a click board and a purchase board with weights; one aggregation reads
    both boards."""
    rows = clean_actions(actions)
    per = rows.groupBy("item_id").agg(F.count_if(F.col("action") == "click").alias("b1"),
                                      F.count_if(F.col("action") == "alipay").alias("b2"))
    per = per.where((F.col("b1") > 0) | (F.col("b2") > 0)).select(
        "item_id", (F.col("b1") * click_weight + F.col("b2") * pay_weight).cast("bigint").alias("score"),
        ((F.col("b1") > 0).cast("int") + (F.col("b2") > 0).cast("int")).alias("boards"))
    return top_n_per_group(per, [], [F.col("score").desc(), F.col("item_id")], n).select(
        F.col("rank").cast("int"), "item_id", "score", "boards")


def action_cogroup(actions: DataFrame) -> DataFrame:
    rows = clean_actions(actions).where(F.col("action").isin("click", "alipay"))
    return rows.groupBy("user_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("action") == "click", F.col("item_id")))).alias("clicked"),
        F.sort_array(F.collect_set(F.when(F.col("action") == "alipay", F.col("item_id")))).alias("paid"))


def with_action_time(actions: DataFrame) -> DataFrame:
    """Add ``action_time``: ``vtime`` such as 2027/1/5 9:07 as a UTC time, null if it is none."""
    unpadded = F.col("vtime").rlike(r"^[0-9]{4}/[1-9][0-9]?/[1-9][0-9]? (0|[1-9][0-9]?):[0-9]{2}\z")
    return actions.withColumn("action_time", F.when(unpadded, parse_utc(F.col("vtime"), "yyyy/M/d H:mm")))
