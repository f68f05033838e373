import math

from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.operators import ml
from quarry.operators import text as tx


def test_tokens_unicode_and_cjk(spark):
    df = spark.createDataFrame([("Hello, wörld! 数据质量 x2 İs",), (None,)], "t string")
    got = [r[0] for r in df.select(tokens(F.col("t"))).collect()]
    assert got[0][:4] == ["hello", "wörld", "数据质量", "x2"] and got[1] == []


def test_hashed_idf_example(spark):
    docs = spark.createDataFrame([(1, "apple pear"), (2, "apple plum"), (3, "kiwi plum apple")], "doc_id bigint, text string")
    w = tx.hashed_tf_idf(docs).collect()
    weights = sorted({round(r["weight"] / r["tf"], 12) for r in w})
    assert 0.0 in weights and round(0.28768207245178085, 12) in weights


def test_tf_idf_term_in_every_document_is_zero(spark):
    docs = spark.createDataFrame([(1, "a b b"), (2, "a c"), (3, "A"), (4, None)], "doc_id bigint, text string")
    got = {(r["doc_id"], r["term"]): (r["tf"], r["tfidf"]) for r in tx.tf_idf(docs).collect()}
    assert got[(1, "a")] == (1 / 3, round(1 / 3 * math.log(4 / 3), 5))
    assert got[(1, "b")][1] == round(2 / 3 * math.log(4 / 1), 5)
    assert (4, "a") not in got
    everywhere = spark.createDataFrame([(1, "a b"), (2, "a")], "doc_id bigint, text string")
    assert {r["tfidf"] for r in tx.tf_idf(everywhere).where("term = 'a'").collect()} == {0.0}


def test_min_max_and_standard_scale_laws(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0, 2.0]), (2, [3.0, 5.0, 4.0]), (3, [2.0, 5.0, 9.0])], "vec_id bigint, embedding array<float>")
    mm = {r["vec_id"]: r["scaled"] for r in ml.min_max_scale(df, "vec_id", "embedding").collect()}
    assert mm[1] == [0.0, 0.5, 0.0] and mm[2][0] == 1.0 and mm[3][2] == 1.0
    ss = {r["vec_id"]: r["scaled"] for r in ml.standard_scale(df, "vec_id", "embedding").collect()}
    assert ss[1][1] == 0.0 and abs(ss[1][0] + 1.0) < 1e-12


def test_knn_matches_brute_force(spark):
    import numpy as np
    rnd = np.random.default_rng(1)
    vecs = rnd.normal(size=(120, 4))
    labels = rnd.integers(0, 3, size=120)
    df = spark.createDataFrame([(i, vecs[i].tolist(), int(labels[i])) for i in range(120)], "vec_id bigint, embedding array<double>, label int")
    q = df.where(F.col("vec_id") % 10 == 0)
    t = df.where(F.col("vec_id") % 10 != 0)
    got = {r["vec_id"]: r["prediction"] for r in ml.knn_classify(t, q, "vec_id", "embedding", "label", k=5, group_rows=30, chunk_rows=5).collect()}
    train = [i for i in range(120) if i % 10]
    for qi in range(0, 120, 10):
        d = sorted((float(np.linalg.norm(vecs[qi] - vecs[j])), j) for j in train)[:5]
        votes = {}
        for dist, j in d:
            n, s = votes.get(labels[j], (0, 0.0))
            votes[labels[j]] = (n + 1, s + dist)
        want = sorted(votes.items(), key=lambda kv: (-kv[1][0], kv[1][1], kv[0]))[0][0]
        assert got[qi] == want


def test_roc_auc_with_ties(spark):
    df = spark.createDataFrame([(3, 1), (2, 1), (2, 0), (1, 0), (1, 1)], "s int, y int")
    rows = {r["threshold"]: r for r in ml.roc_auc(df, "s", "y").collect()}
    pos, neg = [3, 2, 1], [2, 1]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / 6
    assert abs(rows[3]["auc"] - auc) < 1e-12
    assert rows[1]["tpr"] == 1.0 and rows[1]["fpr"] == 1.0 and abs(rows[2]["tpr"] - 2 / 3) < 1e-12


def test_split_is_reproducible_and_row_independent(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "vec_id")
    a = {r["vec_id"]: r["side"] for r in ml.train_test_split(df, "vec_id", 7).collect()}
    b = {r["vec_id"]: r["side"] for r in ml.train_test_split(df.where("vec_id < 2500").repartition(3), "vec_id", 7).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.02


def test_spectrum_of_a_text_is_that_of_its_code_points(spark):
    texts = ["abcabc é中😀 abc", "", "x"]
    rows = [(i, t, [float(ord(c)) for c in t]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, signal array<double>")
    of_text, of_signal = ([r.spectrum for r in ml.spectrum_features(df, "id", c, 6).orderBy("id").collect()] for c in ("text", "signal"))
    assert of_text == of_signal and any(of_text[0])
