"""Per-monitor speed-class forecasting.

One small multinomial logistic model is trained per monitor inside
``applyInPandas``: the monitors are the groups, so Spark spreads the training over
the cluster, and each group is one monitor's minute rows (bounded by the minutes in
the span). The math is plain NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import ship_with_tasks

ship_with_tasks(__name__)

N_CLASSES = 11
N_FEATURES = 9

FORECAST_SCHEMA = ("monitor_id string, accuracy double, predicted_class int, rows long, "
                   "weights array<double>, mean array<double>, scale array<double>")


def _vector(f) -> np.ndarray:
    """Feature array with missing minutes read as 0."""
    if f is None:
        return np.zeros(N_FEATURES)
    return np.array([0.0 if v is None or v != v else float(v) for v in f])


def _fit_softmax(x: np.ndarray, y: np.ndarray, reg: float = 1e-3, steps: int = 300, lr: float = 0.5) -> np.ndarray:
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros((d + 1, N_CLASSES))
    onehot = np.eye(N_CLASSES)[y]
    for _ in range(steps):
        z = xb @ w
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        p /= p.sum(axis=1, keepdims=True)
        grad = xb.T @ (p - onehot) / n + reg * w
        w -= lr * grad
    return w


def _predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    xb = np.hstack([x, np.ones((x.shape[0], 1))])
    return np.argmax(xb @ w, axis=1)


def _split_key(monitor: str, minute: pd.Series, seed: int) -> np.ndarray:
    """Seeded hash of (monitor, minute) in [0, 1): the split does not depend on
    partitioning or on other rows."""
    keys = pd.util.hash_pandas_object(minute.astype("int64").astype(str) + f"|{monitor}|{seed}", index=False)
    return (keys.to_numpy() % np.uint64(1_000_000)).astype(np.float64) / 1_000_000


def make_trainer(min_rows: int, min_accuracy: float, train_share: float, seed: int):
    def train(pdf: pd.DataFrame, latest: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame(columns=["monitor_id", "accuracy", "predicted_class", "rows", "weights", "mean", "scale"])
        if len(pdf) < min_rows:
            return empty
        monitor = pdf["monitor_id"].iloc[0]
        pdf = pdf.sort_values("minute")
        x = np.array([_vector(f) for f in pdf["features"]])
        y = pdf["label"].to_numpy().astype(int)
        is_train = _split_key(monitor, pdf["minute"], seed) < train_share
        if is_train.sum() == 0 or (~is_train).sum() == 0:
            return empty
        mean = x[is_train].mean(axis=0)
        scale = x[is_train].std(axis=0)
        scale[scale == 0] = 1.0
        xs = (x - mean) / scale
        w = _fit_softmax(xs[is_train], y[is_train])
        acc = float((_predict(w, xs[~is_train]) == y[~is_train]).mean())
        majority = np.bincount(y[is_train], minlength=N_CLASSES).argmax()
        base = float((y[~is_train] == majority).mean())
        if acc < min_accuracy or acc <= base:
            return empty
        if len(latest):
            nxt = _vector(latest["features"].iloc[0])
        else:
            nxt = np.zeros(N_FEATURES)
        pred = int(_predict(w, ((nxt - mean) / scale)[None, :])[0])
        return pd.DataFrame([{"monitor_id": monitor, "accuracy": acc, "predicted_class": pred, "rows": len(pdf),
                              "weights": w.ravel().tolist(), "mean": mean.tolist(), "scale": scale.tolist()}])
    return train


def congestion_forecast(features: DataFrame, latest: DataFrame, min_rows: int = 200,
                        min_accuracy: float = 0.5, train_share: float = 0.8, seed: int = 3) -> DataFrame:
    """Kept per-monitor models with their held-out accuracy and the forecast for the
    minute after each monitor's latest minute (``latest`` holds that minute's features)."""
    trainer = make_trainer(min_rows, min_accuracy, train_share, seed)
    return (features.groupBy("monitor_id").cogroup(latest.groupBy("monitor_id"))
            .applyInPandas(trainer, FORECAST_SCHEMA))
