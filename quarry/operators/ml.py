"""Machine learning on DataFrames with ``pyspark.ml``, plus exact vector jobs built
from array expressions."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_hour
from quarry.runtime import bounded_rows, ship_with_tasks

ship_with_tasks(__name__)


# ---------------------------------------------------------------- splits and scaling

def split_side(key: Column, seed: int, train_share: float = 0.8) -> Column:
    """'train' or 'test' from a seeded hash of the row's key: reproducible, and
    independent of other rows and of partitioning."""
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / 1_000_000.0
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, key: str, seed: int = 7, train_share: float = 0.8) -> DataFrame:
    return df.select(key, split_side(F.col(key), seed, train_share).alias("side"))


def _dims(df: DataFrame, col: str) -> int:
    return df.select(F.max(F.size(col))).first()[0] or 0


def _per_dim_stats(df: DataFrame, col: str, n: int, aggs) -> list:
    """One aggregate row of per-dimension statistics (model-sized: 'n' values each)."""
    exprs = []
    for name, fn in aggs:
        exprs += [fn(F.get(col, j).cast("double")).alias(f"{name}{j}") for j in range(n)]
    row = df.agg(*exprs).first()
    return [[row[f"{name}{j}"] for j in range(n)] for name, _ in aggs]


def min_max_scale(df: DataFrame, key: str, col: str) -> DataFrame:
    """(x - min) / (max - min) per dimension; 0.5 where a dimension is constant."""
    n = _dims(df, col)
    mins, maxs = _per_dim_stats(df, col, n, [("mn", F.min), ("mx", F.max)])
    lo = F.array(*[F.lit(float(v)) for v in mins])
    span = F.array(*[F.lit(float(b - a)) for a, b in zip(mins, maxs)])
    x = F.transform(col, lambda v: v.cast("double"))
    scaled = F.zip_with(F.zip_with(x, lo, lambda v, m: v - m), span,
                        lambda d, s: F.when(s == 0, F.lit(0.5)).otherwise(d / s))
    return df.select(key, scaled.alias("scaled"))


def standard_scale(df: DataFrame, key: str, col: str) -> DataFrame:
    """(x - mean) / sample standard deviation per dimension; 0 where it is 0."""
    n = _dims(df, col)
    means, sds = _per_dim_stats(df, col, n, [("mu", F.avg), ("sd", F.stddev_samp)])
    mu = F.array(*[F.lit(float(v)) for v in means])
    sd = F.array(*[F.lit(float(v or 0.0)) for v in sds])
    x = F.transform(col, lambda v: v.cast("double"))
    scaled = F.zip_with(F.zip_with(x, mu, lambda v, m: v - m), sd,
                        lambda d, s: F.when(s == 0, F.lit(0.0)).otherwise(d / s))
    return df.select(key, scaled.alias("scaled"))


def sq_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)


# ---------------------------------------------------------------- neighbours and centres

def label_centres(df: DataFrame, col: str, label: str, max_labels: int = 10_000) -> list:
    """Mean vector per label, collected after checking the label count is bounded."""
    n = _dims(df, col)
    df = df.where(F.col(label).isNotNull() & F.col(col).isNotNull())
    means = df.groupBy(label).agg(*[F.avg(F.get(col, j).cast("double")).alias(f"m{j}") for j in range(n)])
    rows = bounded_rows(means, max_labels, "label centres")
    return sorted((r[label], [r[f"m{j}"] for j in range(n)]) for r in rows)


def assign_centroids(df: DataFrame, key: str, col: str, centres: Sequence) -> DataFrame:
    """Nearest of the given (label, vector) centres, ties to the smaller label."""
    x = F.transform(col, lambda v: v.cast("double"))
    cands = F.array(*[F.struct(sq_distance(x, F.array(*[F.lit(float(v)) for v in vec])).alias("d"),
                               F.lit(int(lab)).alias("centre")) for lab, vec in centres])
    best = F.when(F.col(col).isNotNull(), F.array_min(cands))
    return df.select(key, best["centre"].alias("centre"), F.sqrt(best["d"]).alias("distance"))


def knn_classify(train: DataFrame, queries: DataFrame, key: str, col: str, label: str, k: int = 5,
                 group_rows: int = 16_384, chunk_rows: int = 4_096) -> DataFrame:
    """Exact k-nearest-neighbour vote.

    Training rows are hashed into groups and queries into chunks; each task compares one
    group with one chunk and keeps the ``k`` nearest rows of each query, so vectors never
    pass through the driver and all pairs are never shuffled. Majority label wins; ties go to
    the smaller summed distance, then smaller label. Queries without a vector get a null.
    """
    import numpy as np
    import pandas as pd

    rows = train.where(F.col(col).isNotNull()).select(F.col(key).alias("tid"), F.col(col).alias("v"), F.col(label).alias("label"))
    asked = queries.where(F.col(col).isNotNull()).select(F.col(key).alias("qid"), F.col(col).alias("v")).distinct()
    groups, chunks = -(-rows.count() // group_rows) or 1, -(-asked.count() // chunk_rows) or 1

    def part(name: str, n: int):
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def nearest(t: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"qid": [], "tid": [], "label": [], "d": []})]
        if len(t) and len(q):
            tm, qm = (np.array([np.asarray(v, dtype=np.float64) for v in x["v"]]) for x in (t, q))
            sizes = (tm ** 2).sum(1)
            for i in range(0, len(qm), 256):  # bounds the matrix of distances
                some = qm[i:i + 256]
                d2 = (some ** 2).sum(1)[:, None] + sizes - 2 * some @ tm.T
                last = np.partition(d2, min(k, len(tm)) - 1, axis=1)[:, min(k, len(tm)) - 1]
                at, to = np.nonzero(d2 <= (last + 1e-9 * (1 + np.abs(last)))[:, None])
                near = pd.DataFrame({"qid": q["qid"].to_numpy()[i + at], "tid": t["tid"].to_numpy()[to],
                                     "label": t["label"].to_numpy()[to], "d": np.sqrt(((some[at] - tm[to]) ** 2).sum(1))})
                found.append(near.sort_values(["qid", "d", "tid"]).groupby("qid").head(k))
        return pd.concat(found[1:] or found)

    left = rows.select("*", part("tid", groups).alias("g"), each(chunks).alias("c"))
    right = asked.select("*", part("qid", chunks).alias("c"), each(groups).alias("g"))
    cand = left.groupBy("g", "c").cogroup(right.groupBy("g", "c")).applyInPandas(
        nearest, "qid long, tid long, label int, d double")
    w = Window.partitionBy("qid").orderBy("d", "tid")
    top = cand.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
    votes = top.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("sd"))
    wv = Window.partitionBy("qid").orderBy(F.col("n").desc(), F.col("sd"), F.col("label"))
    out = votes.withColumn("r", F.row_number().over(wv)).where("r = 1").select(
        F.col("qid").alias(key), F.col("label").alias("prediction"))
    return queries.select(key, label).join(out, key, "left")


def prediction_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    err = (F.col(prediction) - F.col(label)).cast("double")
    whole = pred.agg(F.avg((F.col(prediction) == F.col(label)).cast("double")).alias("accuracy"),
                     F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
    cells = pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("count"))
    return cells.join(F.broadcast(whole), how="cross")  # one-row table of whole-set measures


def kmeans_fit(df: DataFrame, col: str, k: int, seed: int = 1, max_iter: int = 50):
    df = df.where(F.col(col).isNotNull())
    data = df.withColumn("features", array_to_vector(F.transform(col, lambda v: v.cast("double"))))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster", distanceMeasure="euclidean").fit(data)
    return model, data


def kmeans_assign(df: DataFrame, key: str, col: str, k: int = 10, seed: int = 1, save_to: str | None = None):
    model, data = kmeans_fit(df, col, k, seed)
    if save_to:
        model.write().overwrite().save(save_to)
    centres = [(i, c.tolist()) for i, c in enumerate(model.clusterCenters())]
    x = F.transform(col, lambda v: v.cast("double"))
    pred = df.select(key).join(model.transform(data).select(key, col, "cluster"), key, "left")
    dist = F.array_min(F.array(*[F.struct(sq_distance(x, F.array(*[F.lit(float(v)) for v in vec])).alias("d"),
                                          F.lit(i).alias("c")) for i, vec in centres]))
    return pred.select(key, F.col("cluster").cast("int"), F.sqrt(dist["d"]).alias("distance"))


def kmeans_elbow(df: DataFrame, col: str, ks: Sequence[int], seed: int = 1) -> DataFrame:
    spark = df.sparkSession
    data = (df.where(F.col(col).isNotNull())
            .withColumn("features", array_to_vector(F.transform(col, lambda v: v.cast("double")))).cache())
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(data)
        rows.append((int(k), float(model.summary.trainingCost)))
    data.unpersist()
    return spark.createDataFrame(rows, "k int, cost double")


# ---------------------------------------------------------------- app installs

def install_features(impressions: DataFrame, history: DataFrame) -> DataFrame:
    """Impressions left-joined to device history, with in_history, icon_count, size in
    MB and the pay ability (null as its own value)."""
    h = history.select("device_id", "devid_applist", "pay_ability")
    j = impressions.join(h, "device_id", "left")
    in_hist = F.coalesce(F.array_contains(F.split(F.col("devid_applist"), ","), F.col("hitop_id")), F.lit(False))
    return j.select("device_id", "hitop_id", "label",
                    in_hist.cast("double").alias("in_history"),
                    F.col("icon_count").cast("double").alias("icon_count"),
                    (F.col("file_size") / 1_000_000).alias("size_mb"),
                    F.coalesce("pay_ability", F.lit("null")).alias("pay"),
                    F.monotonically_increasing_id().alias("__row"))


def _install_split(df: DataFrame, seed: int) -> DataFrame:
    key = F.concat_ws("|", "device_id", "hitop_id", F.col("icon_count").cast("string"), F.col("size_mb").cast("string"),
                      F.col("label").cast("string"))
    return df.withColumn("side", split_side(key, seed))


def _install_pipeline(model, categorical_index: bool):
    idx = StringIndexer(inputCol="pay", outputCol="pay_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
    if categorical_index:
        asm = VectorAssembler(inputCols=["in_history", "icon_count", "size_mb", "pay_idx"], outputCol="features")
        return Pipeline(stages=[idx, asm, model])
    ohe = OneHotEncoder(inputCols=["pay_idx"], outputCols=["pay_vec"], dropLast=False, handleInvalid="keep")
    asm = VectorAssembler(inputCols=["in_history", "icon_count", "size_mb", "pay_vec"], outputCol="features")
    return Pipeline(stages=[idx, ohe, asm, model])


def install_model(impressions: DataFrame, history: DataFrame, kind: str, seed: int = 11):
    """Fit a logistic regression, decision tree or random forest on a seeded 80% and
    return (model, held-out rows)."""
    data = _install_split(install_features(impressions, history), 5)
    data = data.withColumn("y", F.col("label").cast("double"))
    if kind == "logistic":
        est = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, elasticNetParam=0.0,
                                 threshold=0.5, fitIntercept=True)
        pipe = _install_pipeline(est, categorical_index=False)
    elif kind == "tree":
        est = DecisionTreeClassifier(featuresCol="features", labelCol="y", impurity="entropy", maxDepth=3,
                                     maxBins=32, seed=seed)
        pipe = _install_pipeline(est, categorical_index=True)
    else:
        est = RandomForestClassifier(featuresCol="features", labelCol="y", impurity="entropy", maxDepth=3,
                                     maxBins=32, numTrees=3, featureSubsetStrategy="auto", seed=seed)
        pipe = _install_pipeline(est, categorical_index=True)
    model = pipe.fit(data.where(F.col("side") == "train"))
    return model, data.where(F.col("side") == "test")


def scored(model, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.select("device_id", "hitop_id", "label", F.get(vector_to_array("probability"), 1).alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))


def logistic_weights(model: PipelineModel) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    idx = model.stages[0]
    names = ["in_history", "icon_count", "size_mb"] + [f"pay={v}" for v in idx.labels] + ["pay=__unseen"]
    coef = lr.coefficients.toArray().tolist()
    return list(zip(names, coef)) + [("_intercept", float(lr.intercept))]


def discretize(col: Column, bounds: Sequence[float]) -> Column:
    """Band index with inclusive upper bounds; values above the last bound get the top band."""
    expr = None
    for i, b in enumerate(bounds):
        expr = F.when(col <= b, F.lit(i)) if expr is None else expr.when(col <= b, F.lit(i))
    return expr.otherwise(F.lit(len(bounds))).cast("int")


SIZE_BOUNDS_MB = [10, 50, 200]


def interaction_features(impressions: DataFrame) -> DataFrame:
    x1 = F.col("icon_count").cast("double")
    x2 = F.col("file_size") / 1_000_000
    x3 = F.col("download_count") / 1_000_000
    feats = F.array(x1, x2, x3, x1 * x2, x1 * x3, x2 * x3, x1 * x1, x2 * x2, x3 * x3)
    return impressions.select("device_id", "hitop_id", "label", feats.alias("features"))


def roc_auc(df: DataFrame, score: str, label: str, positive=1) -> DataFrame:
    """ROC points per distinct score (thresholds falling) and AUC with ties as one half.

    Counts are aggregated per distinct score first; the running sums then walk only the
    distinct scores.
    """
    per = df.groupBy(score).agg(F.count_if(F.col(label) == positive).alias("pos"),
                                F.count_if(F.col(label) != positive).alias("neg"))
    w = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per.withColumn("cum_pos", F.sum("pos").over(w)).withColumn("cum_neg", F.sum("neg").over(w))
    totals = per.agg(F.sum("pos").alias("tot_pos"), F.sum("neg").alias("tot_neg"))
    cum = cum.join(F.broadcast(totals), how="cross")  # one-row totals
    # a negative at this score is beaten by the positives above it; ties count half
    cum = cum.withColumn("wins", F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("pos") * 0.5))
    auc = cum.agg(F.try_divide(F.sum("wins"), F.first("tot_pos") * F.first("tot_neg")).alias("auc"))
    return cum.join(F.broadcast(auc), how="cross").select(
        F.col(score).alias("threshold"),
        F.when(F.col("tot_pos") > 0, F.col("cum_pos") / F.col("tot_pos")).alias("tpr"),
        F.when(F.col("tot_neg") > 0, F.col("cum_neg") / F.col("tot_neg")).alias("fpr"),
        F.when((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0), F.col("auc")).alias("auc"))


# ---------------------------------------------------------------- regression

def speed_regression(passages: DataFrame, seed: int = 13) -> DataFrame:
    """Least squares of speed on one-hot UTC hour and monitor, with an intercept; the
    model is fit on a seeded 80% and reported as (feature, weight) rows."""
    data = passages.select(F.lpad(utc_hour(F.col("action_time")).cast("string"), 2, "0").alias("hour"),
                           "monitor_id", F.col("speed").cast("double").alias("y"),
                           split_side(F.concat_ws("|", "car", F.col("action_time").cast("string"), "camera_id"),
                                      seed).alias("side"))
    hi = StringIndexer(inputCol="hour", outputCol="hi", stringOrderType="alphabetAsc")
    mi = StringIndexer(inputCol="monitor_id", outputCol="mi", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=["hi", "mi"], outputCols=["hv", "mv"], dropLast=True)
    asm = VectorAssembler(inputCols=["hv", "mv"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="y", fitIntercept=True, regParam=0.0, solver="normal")
    model = Pipeline(stages=[hi, mi, ohe, asm, lr]).fit(data.where(F.col("side") == "train"))
    hl, ml_ = model.stages[0].labels, model.stages[1].labels
    coef = model.stages[-1].coefficients.toArray().tolist()
    names = [f"hour={h}" for h in hl[:-1]] + [f"monitor={m}" for m in ml_[:-1]]
    rows = list(zip(names, coef)) + [(f"hour={hl[-1]}", 0.0), (f"monitor={ml_[-1]}", 0.0),
                                     ("_intercept", float(model.stages[-1].intercept))]
    return passages.sparkSession.createDataFrame(rows, "feature string, weight double")


# ---------------------------------------------------------------- spectra

def spectrum_features(signals: DataFrame, key: str, col: str, bins: int = 1000) -> DataFrame:
    """Magnitudes of the first ``bins`` FFT components of each whole signal (NumPy in a
    pandas UDF; shorter spectra are zero-padded). A text is the signal of its code points."""
    import numpy as np
    import pandas as pd

    @F.pandas_udf("array<double>")
    def spectrum(s: pd.Series) -> pd.Series:
        out = []
        for v in s:
            v = np.frombuffer(v.encode("utf-32-le"), "<u4") if isinstance(v, str) else v
            a = np.asarray(v if v is not None else [], dtype=np.float64)
            mag = np.abs(np.fft.rfft(a - a.mean())) if a.size else np.zeros(0)
            m = np.zeros(bins)
            m[:min(bins, mag.size)] = mag[:bins]
            out.append((m / max(a.size, 1)).tolist())
        return pd.Series(out)

    return signals.select(key, spectrum(F.col(col)).alias("spectrum"))


def spectrum_classify(signals: DataFrame, key: str, col: str, label: str, bins: int = 1000, seed: int = 9) -> DataFrame:
    feats = spectrum_features(signals, key, col, bins).join(signals.select(key, label), key)
    feats = feats.withColumn("features", array_to_vector("spectrum")).withColumn("side", split_side(F.col(key), seed))
    idx = StringIndexer(inputCol=label, outputCol="y", stringOrderType="alphabetAsc", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=100)
    model = Pipeline(stages=[idx, lr]).fit(feats.where((F.col("side") == "train") & F.col(label).isNotNull()))
    labels = model.stages[0].labels
    pred = model.transform(feats)
    names = F.array(*[F.lit(x) for x in labels])
    return pred.select(key, F.col(label).alias("label"), F.get(names, F.col("prediction").cast("int")).alias("prediction"),
                       "side")
