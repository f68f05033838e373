"""Token statistics over document tables."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators.relational import skewed_lookup
from quarry.runtime import cut_lineage
from quarry.sources.tables import computed_once

# At most so many terms are broadcast with their document counts.
FREQUENT_TERMS = 100_000


def term_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, term, c): occurrences of each term in each document."""
    t = docs.select(key, F.explode(tokens(F.col(text))).alias("term"))
    return t.groupBy(key, "term").agg(F.count(F.lit(1)).alias("c"))


def word_count(docs: DataFrame) -> DataFrame:
    per_doc = term_counts(docs)
    return per_doc.groupBy(F.col("term").alias("token")).agg(
        F.sum("c").cast("bigint").alias("count"), F.count(F.lit(1)).alias("docs"))


def tf_idf(docs: DataFrame, integer_idf: bool = False) -> DataFrame:
    """tf = count / document length; tfidf = tf x ln(N / df), rounded half-up to five
    decimals. ``integer_idf=True`` divides N by df as integers first.

    Terms are counted within each text, so texts aren't shuffled unless a doc_id has several. Of
    the counts, only those of rare terms are shuffled to meet their df.
    """
    n_rows, n_docs = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    words = docs.select("doc_id", tokens(F.col("text")).alias("words"))
    if n_docs < n_rows:
        words = words.groupBy("doc_id").agg(F.flatten(F.collect_list("words")).alias("words"))
    tc = counted_in_place(words)
    dfs = cut_lineage(tc.groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    ratio = F.floor(n_docs / F.col("df")) if integer_idf else n_docs / F.col("df")
    j = skewed_lookup(tc.where(F.col("doc_id").isNotNull()), dfs, "term", "df", parts=FREQUENT_TERMS)
    tf = F.col("c") / F.col("len")
    return j.select("doc_id", "term", tf.alias("tf"), F.col("df").cast("bigint"),
                    F.round(tf * F.ln(ratio), 5).alias("tfidf"))


def counted_in_place(docs: DataFrame) -> DataFrame:
    """(doc_id, len, term, c) from (doc_id, words), without a shuffle: sorted words end a run where the next one differs."""
    run = computed_once(docs.where(F.size("words") > 0).select("doc_id", F.sort_array("words").alias("w")), len=F.size("w"))
    ends = F.filter(F.sequence(F.lit(1), F.col("len")), lambda i: ~F.get("w", i - 1).eqNullSafe(F.get("w", i)))
    run = computed_once(run, ends=ends)
    return run.select("doc_id", "len", F.inline(F.transform("ends", lambda e, k: F.struct(
        F.get("w", e - 1).alias("term"), (e - F.coalesce(F.get("ends", k - 1), F.lit(0))).alias("c")))))


def hashed_tf_idf(docs: DataFrame, buckets: int = 1000) -> DataFrame:
    """Hashed term counts (MurmurHash3 x86 32-bit, seed 42, via ``HashingTF``) weighted
    by ln((N + 1) / (df + 1))."""
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    toks = docs.select("doc_id", tokens(F.col("text")).alias("tokens"))
    hashed = HashingTF(inputCol="tokens", outputCol="v", numFeatures=buckets).transform(toks)
    numbered = F.transform(vector_to_array("v"), lambda tf, i: F.struct(i.alias("bucket"), tf.alias("tf")))
    cells = hashed.select("doc_id", F.inline(F.filter(numbered, lambda x: x["tf"] > 0)))
    dfs = cells.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return cells.join(dfs, "bucket").select(
        "doc_id", F.col("bucket").cast("int"), F.col("tf").cast("bigint"),
        (F.col("tf") * F.ln((F.lit(n_docs) + 1) / (F.col("df") + 1))).alias("weight"))
