"""Machine-learning jobs over embeddings, documents, app impressions and passages."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import apps as ap
from quarry.operators import ml
from quarry.operators import term_models as tm
from quarry.runtime import run_dir
from quarry.sources.files import write_bucketed
from quarry.sources.tables import read_table, spread, write_and_read


def _emb(spark, root):
    return read_table(spark, root, "embeddings")


def train_test_split(spark, root):
    return ml.train_test_split(_emb(spark, root), "vec_id", seed=7)


def min_max_scale(spark, root):
    return ml.min_max_scale(_emb(spark, root), "vec_id", "embedding")


def standard_scale(spark, root):
    return ml.standard_scale(_emb(spark, root), "vec_id", "embedding")


def _knn(spark, root):
    e = _emb(spark, root)
    queries = e.where(F.col("vec_id") % 10 == 0)
    train = e.where(F.col("vec_id") % 10 != 0)
    return ml.knn_classify(train, queries, "vec_id", "embedding", "label", k=5)


def knn_classify(spark, root):
    return _knn(spark, root).select("vec_id", "label", "prediction")


def prediction_metrics(spark, root):
    return ml.prediction_metrics(_knn(spark, root))


def assign_centroids(spark, root):
    e = _emb(spark, root)
    return ml.assign_centroids(e, "vec_id", "embedding", ml.label_centres(e, "embedding", "label"))


def kmeans(spark, root):
    """Ten clusters; the fitted centres are saved as a model."""
    path = f"{run_dir(spark, 'kmeans')}/model"
    return ml.kmeans_assign(_emb(spark, root), "vec_id", "embedding", k=10, seed=1, save_to=path)


def kmeans_elbow(spark, root):
    return ml.kmeans_elbow(_emb(spark, root), "embedding", range(2, 13), seed=1)


def discretize_sizes(spark, root):
    imp = read_table(spark, root, "app_impressions")
    apps = imp.groupBy("hitop_id").agg(F.max("file_size").alias("file_size"))
    return apps.select("hitop_id", "file_size", ml.discretize(F.col("file_size") / 1_000_000, ml.SIZE_BOUNDS_MB).alias("band"))


def interaction_features(spark, root):
    return ml.interaction_features(read_table(spark, root, "app_impressions"))


def roc_auc(spark, root):
    return ml.roc_auc(read_table(spark, root, "app_impressions"), "icon_count", "label")


def _install(spark, root, kind):
    return ml.install_model(read_table(spark, root, "app_impressions"), read_table(spark, root, "app_history"), kind)


def install_logistic_regression(spark, root):
    """Held-out predictions; the fitted weights are written as a report table."""
    model, test = _install(spark, root, "logistic")
    weights = spark.createDataFrame(ml.logistic_weights(model), "feature string, weight double")
    write_and_read(weights, f"{run_dir(spark, 'install_logistic_weights')}/weights")
    return ml.scored(model, test)


def install_decision_tree(spark, root):
    model, test = _install(spark, root, "tree")
    return ml.scored(model, test).select("device_id", "hitop_id", "label", "prediction")


def install_random_forest(spark, root):
    model, test = _install(spark, root, "forest")
    return ml.scored(model, test).select("device_id", "hitop_id", "label", "prediction", "probability")


def score_saved_model(spark, root):
    """Save the install model, load the saved copy and score the held-out rows with it."""
    model, test = _install(spark, root, "logistic")
    path = f"{run_dir(spark, 'install_model')}/model"
    model.write().save(path)
    loaded = PipelineModel.load(path)
    return ml.scored(loaded, test).select("device_id", "hitop_id", "probability", "prediction")


def toxic_text_classifier(spark, root):
    return tm.naive_bayes_flags(spread(read_table(spark, root, "documents")), read_table(spark, root, "labels"))


def document_vectors(spark, root):
    """Every document as a sparse vector of term counts; the numbered terms are kept as a table."""
    vectors, terms = tm.count_vectors(spread(read_table(spark, root, "documents")))
    write_and_read(terms, f"{run_dir(spark, 'document_vectors')}/terms")
    return vectors


def cluster_topics(spark, root):
    return tm.cluster_topics(spread(read_table(spark, root, "documents")), k=20, words=30)


def spectrum_classify(spark, root, bins: int = 1000):
    """Classify each document's language from the spectrum of its whole text, read as a
    signal of code points."""
    docs = spread(read_table(spark, root, "documents")).where(F.col("text").isNotNull())
    return ml.spectrum_classify(docs, "doc_id", "text", "lang", bins)


def recommender_features(spark, root):
    return ap.recommender_features(read_table(spark, root, "app_impressions"), read_table(spark, root, "app_history"))


def recommender_train(spark, root):
    """Fit on all feature rows and save the weight table."""
    feats = recommender_features(spark, root)
    weights = ap.recommender_train(feats)
    return write_and_read(weights, f"{run_dir(spark, 'recommender_weights')}/weights")


def recommender_score(spark, root):
    imp = read_table(spark, root, "app_impressions")
    hist = read_table(spark, root, "app_history")
    weights = ap.recommender_train(ap.recommender_features(imp, hist))
    weights = write_and_read(weights, f"{run_dir(spark, 'recommender_weights')}/weights")
    return ap.recommender_score(hist, imp, weights, n=5)


def device_installs(spark, root):
    """Impressions and installs per known device beside its number of listed apps.

    Both tables are stored by hash of the device, so joining and grouping them moves no rows.
    """
    history = read_table(spark, root, "app_history").select(
        "device_id", F.size(F.filter(F.split(F.coalesce("devid_applist", F.lit("")), ","), lambda a: a != "")).alias("apps"))
    shown = read_table(spark, root, "app_impressions").select("device_id", "label")
    n, tag = int(spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex
    for name, df in (("history", history), ("shown", shown)):
        write_bucketed(df, f"{name}_{tag}", "device_id", n)
    joined = spark.table(f"shown_{tag}").hint("merge").join(spark.table(f"history_{tag}"), "device_id")
    return joined.groupBy("device_id", "apps").agg(F.count("*").alias("impressions"), F.count_if(F.col("label") == 1).alias("installs"))
