"""Phone call record jobs: bills, feeds, counters, graph ranks and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.text import mask_text
from quarry.operators.relational import even_join, top_n_per_group
from quarry.runtime import cut_lineage

def _newest():
    return [F.col("ts").desc(), F.col("call_id").desc()]


def call_history(calls: DataFrame, start: str, end: str) -> DataFrame:
    """Each number's calls with start < ts <= end, newest first; the range is half-open
    because the stored key holds the reversed time."""
    rows = calls.where((F.col("ts") > F.lit(start).cast("timestamp")) & (F.col("ts") <= F.lit(end).cast("timestamp")))
    w = Window.partitionBy("number").orderBy(*_newest())
    return rows.withColumn("pos", F.row_number().over(w).cast("int")).select(
        "number", "pos", "call_id", "other", "cell", "ts", "length", "type")


def latest_calls(calls: DataFrame, n: int = 3) -> DataFrame:
    return top_n_per_group(calls, ["number"], _newest(), n, "pos").select(
        "number", F.col("pos").cast("int"), "call_id", "other", "ts")


def _dropped(c: str = "type"):
    return F.col(c).isin(1, 2)


def cell_drop_rate(calls: DataFrame, n: int = 10) -> DataFrame:
    per = calls.groupBy("cell").agg(F.count(F.lit(1)).alias("calls"), F.count_if(_dropped()).alias("dropped"))
    per = per.withColumn("drop_rate", F.col("dropped") / F.col("calls"))
    ranked = top_n_per_group(per, [], [F.col("drop_rate").desc(), F.col("calls").desc(), F.col("cell")], n)
    return ranked.select(F.col("rank").cast("int"), "cell", "calls", "dropped", "drop_rate")


CALL_FIELDS = ["call_id", "other", "cell", "length", "type", "ts"]


def pack_daily(calls: DataFrame) -> DataFrame:
    """One row per (number, UTC day) holding that day's calls in (ts, call_id) order."""
    packed = calls.groupBy("number", utc_date(F.col("ts")).alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("ts", "call_id", *[c for c in CALL_FIELDS if c not in ("ts", "call_id")])))
        .alias("p"))
    calls_col = F.transform("p", lambda x: F.struct(*[x[c].alias(c) for c in CALL_FIELDS]))
    return packed.select("number", "day", F.size("p").cast("int").alias("n"), calls_col.alias("calls"))


def unpack_daily(packed: DataFrame) -> DataFrame:
    return packed.select("number", F.inline("calls")).select("call_id", "number", *[c for c in CALL_FIELDS if c != "call_id"])


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 300) -> DataFrame:
    """PageRank with dangling rank spread evenly, iterated until the largest relative
    change of a rank is below ``tol``.

    Each step joins the ranks to the sources' lists of targets, which takes less shuffling
    than single edges, and sums on the target. The
    new ranks are checkpointed to the shared folder every step, so lineage stays one
    step long; one aggregate per step yields both the change and the next dangling mass.
    """
    spark = edges.sparkSession
    wired = cut_lineage(edges.select("src", "dst").distinct().groupBy("src").agg(
        F.count(F.lit(1)).alias("out"), F.collect_list("dst").alias("targets")))
    v = cut_lineage(nodes.select("node").distinct()
                    .join(wired.select(F.col("src").alias("node"), "out"), "node", "left").fillna(0, subset=["out"]))
    n = v.count()
    if n == 0:
        return spark.createDataFrame([], "node string, out_degree int, rank double")
    ranks = cut_lineage(v.select("node", "out", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("out") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        shares = ranks.where("out > 0").select(F.col("node").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
        contrib = (wired.select("src", "targets").join(shares, "src").select(F.explode("targets").alias("dst"), "share")
                   .groupBy("dst").agg(F.sum("share").alias("c")))
        new = (ranks.select("node", "out", F.col("rank").alias("prev"))
               .join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", "out", "prev",
                       ((1 - damping) / n + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n)).alias("rank")))
        new = cut_lineage(new)
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")).alias("change"),
                        F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0)).alias("d")).first()
        ranks, dangling = new.drop("prev"), stats["d"]
        if stats["change"] is not None and stats["change"] < tol:
            break
    return ranks.select("node", F.col("out").cast("int").alias("out_degree"), "rank")


def call_graph(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = calls.select(F.col("number").alias("node")).unionByName(calls.select(F.col("other").alias("node"))).distinct()
    edges = calls.where(F.col("number") != F.col("other")).select(F.col("number").alias("src"), F.col("other").alias("dst"))
    return edges, nodes


def mutual_contacts(calls: DataFrame) -> DataFrame:
    """Pairs a < b of subscribers not in contact, with their shared subscriber contacts.

    The contact lists are joined on the shared contact; the pair counts are combined
    map-side before the shuffle, and the contacts of a busy number meet in blocks.
    """
    subs = calls.select(F.col("number").alias("s")).distinct()
    und = (calls.select(F.col("number").alias("a"), F.col("other").alias("b"))
           .unionByName(calls.select(F.col("other").alias("a"), F.col("number").alias("b")))
           .where(F.col("a") != F.col("b")).distinct())
    und = cut_lineage(und)
    sub_edges = cut_lineage(und.join(subs.withColumnRenamed("s", "a"), "a", "left_semi")
                            .join(subs.withColumnRenamed("s", "b"), "b", "left_semi"))
    x = sub_edges.select(F.col("a").alias("u"), F.col("b").alias("c"))
    y = sub_edges.select(F.col("a").alias("v"), F.col("b").alias("c"))
    pairs = even_join(x, y, "c").where(F.col("u") < F.col("v")).groupBy("u", "v").agg(F.count(F.lit(1)).alias("mutual"))
    contact = und.select(F.col("a").alias("u"), F.col("b").alias("v"))
    return pairs.join(contact, ["u", "v"], "left_anti").select(F.col("u").alias("a"), F.col("v").alias("b"), "mutual")


def active_days(calls: DataFrame, start: str, end: str) -> DataFrame:
    d = utc_date(F.col("ts"))
    rows = calls.where(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    days = (F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1)
    out = rows.groupBy("number").agg(F.count_distinct(d).cast("int").alias("active_days"))
    return out.withColumn("every_day", F.col("active_days") == days)


def type_counters(calls: DataFrame) -> DataFrame:
    t = F.col("type")
    per = calls.groupBy("number").agg(
        F.count_if(t == 0).alias("c0"), F.count_if(t == 1).alias("c1"), F.count_if(t == 2).alias("c2"),
        F.count_if(t.isNull()).alias("cn"), F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("talk_seconds"))
    entries = F.array(*[F.struct(F.lit(name).alias("k"), F.col(c).alias("v"))
                        for name, c in (("type_0", "c0"), ("type_1", "c1"), ("type_2", "c2"), ("type_null", "cn"))])
    counters = F.map_from_entries(F.filter(entries, lambda e: e["v"] > 0))
    return per.select("number", counters.alias("counters"), "talk_seconds")


def contact_feed(calls: DataFrame, n: int = 5) -> DataFrame:
    """Newest ``n`` calls made by the numbers each subscriber has called.

    Each author's newest ``n`` calls are kept before the join, so a subscriber's
    candidates are at most ``n`` per followed number.
    """
    follows = calls.where(F.col("number") != F.col("other")).select(
        F.col("number").alias("follower"), F.col("other").alias("author")).distinct()
    newest = top_n_per_group(calls.select(F.col("number").alias("author"), "call_id", "ts"), ["author"], _newest(), n, "__r")
    cand = follows.join(newest.drop("__r"), "author")
    return top_n_per_group(cand, ["follower"], _newest(), n, "pos").select(
        "follower", F.col("pos").cast("int"), "call_id", "author", "ts")


def mask_numbers(calls: DataFrame) -> DataFrame:
    return calls.select("call_id", mask_text(F.col("number")).alias("number_masked"),
                        mask_text(F.col("other")).alias("other_masked"), "cell", "length", "type", "ts")


def bucket_sample(calls: DataFrame, col: str, x: int, y: int) -> DataFrame:
    """``BUCKET x OUT OF y ON col`` for an integer column: rows whose value mod y is x-1."""
    return calls.where(F.pmod(F.col(col), F.lit(y)) == x - 1)


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Seeded sample without replacement; a row's fate depends only on its key and the
    seed, so the same input gives the same rows under any partitioning."""
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10_000_000)) / 10_000_000.0
    return df.where(u < fraction)
