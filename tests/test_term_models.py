import math
from collections import Counter

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators import term_models as tm
from quarry.operators.ml import split_side


def test_all_terms_of_a_large_vocabulary_are_numbered(spark):
    """300,000 distinct terms, and one term in every document."""
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("common "), F.array_join(F.transform(F.sequence(F.lit(0), F.lit(499)), lambda i: F.concat(
            F.lit("t"), (F.col("id") * 500 + i).cast("string"))), " ")).alias("text"))
    vectors, terms = tm.count_vectors(docs)
    size = terms.agg(F.count("*"), F.count_distinct("term_id"), F.min("term_id"), F.max("term_id")).first()
    assert tuple(size) == (300_001, 300_001, 0, 300_000)
    assert terms.where("term_id = 0").first()["term"] == "common"
    assert vectors.where((F.size("term_ids") == 501) & (F.get("term_ids", 0) == 0)).count() == 600


def test_count_vectors_give_the_texts_back(spark):
    texts = ["b a b", None, "", "C c a!", "a"]
    vectors, terms = tm.count_vectors(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    name = {r.term_id: r.term for r in terms.collect()}
    assert [name[i] for i in range(3)] == ["a", "b", "c"]
    got = {r.doc_id: {name[i]: c for i, c in zip(r.term_ids, r.counts)} for r in vectors.collect()}
    assert got == {0: {"a": 1, "b": 2}, 1: {}, 2: {}, 3: {"a": 1, "c": 2}, 4: {"a": 1}}


def test_naive_bayes_equals_the_library_and_reaches_its_bar(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    got = tm.naive_bayes_flags(docs, labels).join(labels, "doc_id", "left").withColumn("side", split_side(F.col("doc_id"), 5))
    toks = docs.select("doc_id", tokens(F.col("text")).alias("tokens"))
    train = toks.join(labels.where("toxic is not null"), "doc_id").where(split_side(F.col("doc_id"), 5) == "train")
    terms = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=1 << 20).fit(train)
    model = NaiveBayes(labelCol="toxic", smoothing=1.0).fit(terms.transform(train))
    want = {r[0]: r[1] for r in model.transform(terms.transform(toks)).select(
        "doc_id", F.get(vector_to_array("probability"), 1)).collect()}
    rows = got.collect()
    assert len(rows) == len(want) and all(math.isclose(r.probability, want[r.doc_id], abs_tol=1e-6) for r in rows)
    held = [r for r in rows if r.toxic is not None and r.side == "test"]
    majority = max(Counter(r.toxic for r in held).values()) / len(held)
    assert sum(r.prediction == r.toxic for r in held) / len(held) >= majority - 0.02


def test_topics_name_the_words_of_each_group(spark):
    themes = ["sun moon star", "bread milk egg", "road car bus"]
    docs = spark.createDataFrame([(i, f"{themes[i % 3]} a a a x{i}") for i in range(90)], "doc_id long, text string")
    rows = tm.cluster_topics(docs, k=3, words=3).collect()
    groups = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        groups.setdefault(r.cluster, []).append(r.word)
    assert sorted(groups.values()) == sorted(sorted(t.split()) for t in themes)
    assert all(math.isclose(r.weight, math.log(91 / 31)) for r in rows)
    few = tm.cluster_topics(spark.createDataFrame([(1, "bb cc"), (2, "dd dd"), (3, None)], "doc_id long, text string"), k=2, words=4)
    assert [(r["cluster"], r["rank"]) for r in few.orderBy("cluster", "rank").collect()] == [
        (c, i) for c in (0, 1) for i in (1, 2, 3)]
