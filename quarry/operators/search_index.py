"""Page search on a stored index: queries read the postings of their terms, never the texts.

Pages are dealt into parts. The postings of one term in one part form a block, stored with the
highest value it can add to a score. For the best few pages, parts that can't reach them are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.search import _fields, bm25, query_terms, ranked_pages
from quarry.sources.tables import write_and_read

FIRST_PARTS = 4


def build_index(extracted: DataFrame, folder: str, pages_per_part: int = 1000) -> None:
    """Write the index of extracted pages (page_id, title, text) to the new folder ``folder``.

    A block has at most ``pages_per_part`` pages or so, however common its term is. Blocks lie in order of
    their terms, so a query reads few of the files' row groups.
    """
    fields = _fields(extracted).withColumn("dl", F.size("tokens"))
    stats = write_and_read(fields.groupBy("field").agg(F.count("*").alias("N"), F.avg("dl").alias("avgdl")), f"{folder}/stats")
    pages = stats.agg(F.max("N")).first()[0] or 1
    part = F.pmod(F.xxhash64("page_id"), F.lit(-(-pages // pages_per_part))).cast("int").alias("part")
    cells = fields.select("page_id", "field", "dl", part, F.explode("tokens").alias("term")).groupBy(
        "term", "field", "part", "page_id", "dl").agg(F.count("*").alias("f"))
    value = F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("dl") / F.col("avgdl")))
    blocks = cells.join(F.broadcast(stats), "field").groupBy("term", "field", "part").agg(  # stats: one row for each field
        F.count("*").alias("held"), F.max(value).alias("top"), F.collect_list(F.struct("page_id", "f", "dl")).alias("pages"))
    blocks.repartitionByRange("term", "part").sortWithinPartitions("term", "field", "part").write.parquet(f"{folder}/blocks")


def search(spark: SparkSession, folder: str, query: str, k: int | None = None) -> DataFrame:
    """(rank, page_id, field, score): the pages that hold any query term, or the best ``k`` of them.

    Scores and ranks are those of ``search_match``.
    """
    terms = query_terms(query)
    blocks = spark.read.parquet(f"{folder}/blocks").where(F.col("term").isin(terms))
    of_term = [F.col("term") == t for t in terms]
    dfs = blocks.groupBy("field").agg(*[F.coalesce(F.sum(F.when(t, F.col("held"))), F.lit(0)).alias(f"df{i}")
                                        for i, t in enumerate(of_term)])
    stats = F.broadcast(spark.read.parquet(f"{folder}/stats").join(dfs, "field"))  # one row for each field

    def scored(some: DataFrame) -> DataFrame:
        counts = some.select("term", "field", F.inline("pages")).groupBy("page_id", "field", "dl").agg(
            *[F.coalesce(F.max(F.when(t, F.col("f"))), F.lit(0)).alias(f"f{i}") for i, t in enumerate(of_term)])
        score = bm25({c: F.col(c) for c in ("N", "avgdl", "dl")}, *[[F.col(f"{c}{i}") for i in range(len(terms))] for c in ("f", "df")])
        return counts.join(stats, "field").select("page_id", "field", score.alias("score"))
    if k is None:
        return ranked_pages(scored(blocks))

    idf = F.lit(0.0)
    for i, t in enumerate(of_term):
        idf = F.when(t, F.ln(1 + (F.col("N") - F.col(f"df{i}") + 0.5) / (F.col(f"df{i}") + 0.5))).otherwise(idf)
    reach = (blocks.join(stats, "field").groupBy("part", "field").agg(F.sum(idf * F.col("top") * 2.2).alias("reach"))
             .groupBy("part").agg((F.max("reach") * (1 + 1e-9)).alias("reach")))  # more than rounding can add
    first = [r.part for r in reach.orderBy(F.desc("reach"), "part").limit(FIRST_PARTS).collect()]
    best = scored(blocks.where(F.col("part").isin(first))).groupBy("page_id").agg(F.max("score").alias("score"))
    last = best.orderBy(F.desc("score")).limit(k).agg(F.count("*"), F.min("score")).first()
    if last[0] == k:
        blocks = blocks.join(reach.where(F.col("reach") >= last[1]).select("part"), "part", "left_semi")
        return ranked_pages(scored(blocks).where(F.col("score") >= last[1])).where(F.col("rank") <= k)
    return ranked_pages(scored(blocks)).where(F.col("rank") <= k)
