"""Hard negatives for contrastive training: the best rows of other labels that score almost as
high with an anchor as one of its positives does.

The scores of an anchor's positives are the upper limits of overlapping windows. They also cut
all scores into slots that do not overlap. Blocks of rows keep their best few negatives in each
slot, so what is shuffled doesn't grow with the block; joining the slots from the top down then
answers every window at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import matrix, products
from quarry.runtime import cut_lineage, run_dir
from quarry.sources.tables import write_and_read

CELLS = 1 << 22  # scores that a task holds at a time


def best_in_slots(ids: np.ndarray, scores: np.ndarray, limits: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, slot, column) of the ``k`` best scores in each slot of each anchor.

    Row i of ``scores`` belongs to anchor i and holds one score for each of ``ids``; row i of
    ``limits`` has its limits in descending order. Slot j holds scores up to limit j and above
    the next one. Equal scores go to the smaller id.
    """
    anchor, column = np.nonzero(scores <= limits[:, :1])
    found = scores[anchor, column]
    slot = (limits[anchor] >= found[:, None]).sum(1) - 1
    order = np.lexsort((ids[column], ~found, slot, anchor))
    anchor, slot, column = anchor[order], slot[order], column[order]
    group = anchor * limits.shape[1] + slot
    first = np.searchsorted(group, group)
    keep = np.arange(len(group)) - first < k
    return anchor[keep], slot[keep], column[keep]


def _met(rows: DataFrame, anchors: DataFrame, groups: int, chunks: int, meet, schema: str) -> DataFrame:
    """``meet`` applied to every pair of a group of rows and a chunk of anchors."""
    def part(n):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select(*[F.col(x).alias(x) for x in rows.columns], part(groups).alias("g"), each(chunks).alias("c"))
    right = anchors.select(*[F.col(x).alias(x) for x in anchors.columns], part(chunks).alias("c"), each(groups).alias("g"))
    return left.groupBy("g", "c").cogroup(right.groupBy("g", "c")).applyInArrow(meet, schema)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, least: int = 80,
                   group: int = 8_192, chunk: int = 4_096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables hold (vec_id, label, vector), vectors as integer arrays; a score is an inner
    product. An anchor's positives are its ``positives`` best other rows of the same label. Each
    gets the ``k`` best rows of other labels whose score is at most its own and at least
    ``least`` percent of it. Equal scores go to the smaller id. A positive with a negative score
    has no such rows.

    Rows with a null id, label or vector take no part. Of rows that share an id, the one with
    the smallest label, then vector, counts. Other columns are ignored, short vectors are filled
    up with zeros, and an empty side gives an empty result. Scores must fit 64 bits.
    """
    def ready(df):
        good = df.where("vec_id is not null and label is not null and vector is not null")
        return good.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*")
    folder = run_dir(rows.sparkSession, "hard_negatives")
    rows, anchors = (write_and_read(ready(df), f"{folder}/{name}") for df, name in ((rows, "rows"), (anchors, "anchors")))
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    m, widest = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups, chunks, width = -(-n // group) or 1, -(-m // chunk) or 1, max(width or 0, widest or 0, 1)

    def blocks(a: pa.Table, b: pa.Table):
        """Parts of the anchors ``b`` with their scores for the rows ``a``, and where labels are equal."""
        if a.num_rows and b.num_rows:
            vectors, asked = matrix(a["vector"], width), matrix(b["vector"], width)
            labels = pa.concat_tables([a.select(["label"]), b.select(["label"])])["label"].combine_chunks()
            codes = labels.dictionary_encode()
            codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
            codes = codes.indices.to_numpy()
            step = max(1, CELLS // a.num_rows)
            for i in range(0, b.num_rows, step):
                own = slice(i, i + step)
                yield own, products(asked[own], vectors), codes[a.num_rows:][own][:, None] == codes[None, :a.num_rows]

    def result(names: str, parts: list) -> pa.Table:
        cols = zip(*parts, strict=True) if parts else [[np.empty(0, np.int64)]] * len(names.split())
        return pa.table({c: np.concatenate(x).astype(np.int64) for c, x in zip(names.split(), cols, strict=True)})

    def meet_positives(a: pa.Table, b: pa.Table) -> pa.Table:
        parts, ids, own_ids = [], a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        for own, scores, same in blocks(a, b):
            same &= own_ids[own][:, None] != ids
            anchor, column = np.nonzero(same)
            found = scores[anchor, column]
            order = np.lexsort((ids[column], ~found, anchor))
            anchor, column, found = anchor[order], column[order], found[order]
            keep = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < positives
            parts.append((own_ids[own][anchor[keep]], ids[column[keep]], found[keep]))
        return result("anchor_id vec_id score", parts)

    def meet_negatives(a: pa.Table, b: pa.Table) -> pa.Table:
        parts, ids, own_ids = [], a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        limits = matrix(b["limits"], positives) if b.num_rows else None
        for own, scores, same in blocks(a, b):
            useless = same | (scores < b["lowest"].to_numpy()[own][:, None])
            scores[useless] = np.iinfo(np.int64).max  # above all limits
            anchor, slot, column = best_in_slots(ids, scores, limits[own], k)
            parts.append((own_ids[own][anchor], slot, ids[column], scores[anchor, column]))
        return result("anchor_id slot vec_id score", parts)

    near = _met(rows, anchors, groups, chunks, meet_positives, "anchor_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    near = near.withColumn("place", place).where((F.col("place") <= positives) & (F.col("score") >= 0))
    lowest = F.expr(f"score div 100 * {least} + (score % 100 * {least} + 99) div 100")  # rounded up, without overflow
    near = cut_lineage(near.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score", lowest.alias("lowest")))).alias("near")))

    limited = anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", F.col("near.score").alias("limits"), F.array_min("near.lowest").alias("lowest"))
    found = _met(rows, limited, groups, chunks, meet_negatives, "anchor_id long, slot long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    slots = found.withColumn("place", place).where(F.col("place") <= k).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score", "slot"))).alias("slots"))
    # The slots from a positive's own downwards, joined in order, begin with the best of its window.
    window = F.slice(F.filter("slots", lambda x: x["slot"] >= F.col("p.place") - 1), 1, k)
    window = F.filter(window, lambda x: x["score"] >= F.col("p.lowest"))
    return (near.select("anchor_id", F.explode("near").alias("p")).join(slots, "anchor_id")
            .select("anchor_id", "p", F.posexplode(window).alias("at", "n"))
            .select("anchor_id", F.col("p.vec_id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("n.vec_id").alias("negative_id"), F.col("p.score").alias("positive_score"),
                    F.col("n.score").alias("negative_score")))
