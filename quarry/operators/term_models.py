"""Term vectors and text models whose vocabulary stays in Spark tables.

No list of terms ever reaches the driver or is broadcast, however many distinct terms there are.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.ml import split_side
from quarry.operators.relational import skewed_lookup, top_n_per_group, with_dense_index
from quarry.operators.text import term_counts
from quarry.runtime import cut_lineage

TOPIC_BUCKETS = 1 << 17


def vocabulary(counts: DataFrame) -> DataFrame:
    """(term, docs, total, term_id) from (doc_id, term, c): terms numbered from 0, the most
    frequent first, then in order of the term."""
    terms = counts.groupBy("term").agg(F.count("*").alias("docs"), F.sum("c").alias("total"))
    return with_dense_index(terms, [F.col("total").desc(), F.col("term")], "term_id")


def count_vectors(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's term counts as a sparse vector, and the vocabulary.

    Vectors are (doc_id, term_ids, counts), by ascending ``term_id``; a document without terms has
    empty ones.
    """
    counts = cut_lineage(term_counts(docs))
    terms = vocabulary(counts)
    cells = skewed_lookup(counts, terms, "term", "docs")
    packed = cells.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("term_id", "c"))).alias("v"))
    vectors = docs.select("doc_id").join(packed, "doc_id", "left").select(
        "doc_id", F.coalesce("v.term_id", F.array().cast("array<bigint>")).alias("term_ids"),
        F.coalesce("v.c", F.array().cast("array<bigint>")).alias("counts"))
    return vectors, terms


def naive_bayes_flags(docs: DataFrame, labels: DataFrame, seed: int = 5) -> DataFrame:
    """(doc_id, prediction, probability): multinomial naive Bayes with smoothing 1, learned from
    the token counts of a seeded 80% of the documents that ``labels`` (doc_id, toxic) covers.

    Counts are grouped by term and label, which gives each term the logarithm of its odds; a
    document adds up those of its terms. Terms that no training document has say nothing.
    """
    counts = cut_lineage(term_counts(docs))
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("y"))
    known = known.where(split_side(F.col("doc_id"), seed) == "train")
    n = docs.select("doc_id").join(known, "doc_id").groupBy().agg(
        F.count_if(F.col("y") == 1).alias("yes"), F.count_if(F.col("y") == 0).alias("no")).first()
    terms = cut_lineage(counts.join(known, "doc_id", "left").groupBy("term").agg(
        F.count("*").alias("docs"), *[F.coalesce(F.sum(F.when(F.col("y") == y, F.col("c"))), F.lit(0)).alias(name)
                                      for name, y in (("yes", 1), ("no", 0))]))
    seen = terms.where("yes + no > 0")
    size = seen.agg(F.count("*"), F.coalesce(F.sum("yes"), F.lit(0)), F.coalesce(F.sum("no"), F.lit(0))).first()
    odds = F.ln((F.col("yes") + 1) / (size[1] + size[0])) - F.ln((F.col("no") + 1) / (size[2] + size[0]))
    sums = skewed_lookup(counts, seen.select("term", "docs", odds.alias("odds")), "term", "docs").groupBy("doc_id").agg(
        F.sum(F.col("c") * F.col("odds")).alias("odds"))
    prior = F.ln(F.lit((n["yes"] + 1) / (n["no"] + 1)))
    out = docs.select("doc_id").join(sums, "doc_id", "left").withColumn("odds", F.coalesce("odds", F.lit(0.0)) + prior)
    return out.select("doc_id", (F.col("odds") > 0).cast("int").alias("prediction"),
                      (1 / (1 + F.exp(-F.col("odds")))).alias("probability"))


def cluster_topics(docs: DataFrame, k: int = 20, words: int = 30, seed: int = 1) -> DataFrame:
    """The heaviest words of ``k`` groups of documents, by TF-IDF of tokens longer than one character.

    Groups come from k-means over vectors hashed to a fixed number of buckets, so centres have
    one size for any vocabulary. Each group's mean weights are then taken over the terms themselves.
    """
    long_tokens = F.filter(tokens(F.col("text")), lambda t: F.length(t) > 1)
    texts = cut_lineage(docs.select("doc_id", long_tokens.alias("tokens")))
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TOPIC_BUCKETS).transform(texts)
    weighted = IDF(inputCol="tf", outputCol="features").fit(hashed).transform(hashed)
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster").fit(weighted)
    groups = cut_lineage(model.transform(weighted).select("doc_id", "cluster", "tokens"))

    n = groups.count()
    sizes = groups.groupBy("cluster").agg(F.count("*").alias("size"))
    cells = groups.select("doc_id", "cluster", F.explode("tokens").alias("word")).groupBy("doc_id", "cluster", "word").count()
    per_word = cells.groupBy("cluster", "word").agg(F.sum("count").alias("c"), F.count("*").alias("docs"))
    per_word = cut_lineage(per_word)  # a row for each cluster and word, so no word is heavy
    idf = per_word.groupBy("word").agg(F.ln((n + 1) / (F.sum("docs") + 1)).alias("idf"))
    weights = per_word.join(idf, "word").join(F.broadcast(sizes), "cluster").select(
        "cluster", "word", (F.col("c") * F.col("idf") / F.col("size")).alias("weight"))
    # A group with few words is filled up with words of weight 0, which also go in order.
    first = per_word.select("word").distinct().orderBy("word").limit(2 * words)
    others = sizes.select("cluster").crossJoin(first).join(weights, ["cluster", "word"], "left_anti")
    weights = weights.unionByName(others.withColumn("weight", F.lit(0.0)))
    top = top_n_per_group(weights, ["cluster"], [F.col("weight").desc(), F.col("word")], words)
    return top.select("cluster", F.col("rank").cast("int"), "word", "weight")
