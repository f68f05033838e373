"""Aggregates that Spark SQL lacks, callable by name in queries."""

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.runtime import ship_with_tasks

ship_with_tasks(__name__)


@F.pandas_udf(DoubleType())
def trimmed_mean(value: pd.Series, n: pd.Series) -> float:
    """Mean of values that occur ``n`` times each, without the lowest and highest tenth
    (rounded down) of all occurrences. Null values don't count."""
    order = np.argsort(value.to_numpy(float), kind="stable")[:int(value.notna().sum())]
    v, n = value.to_numpy(float)[order], n.to_numpy(np.int64)[order]
    end, total = np.cumsum(n), int(n.sum())
    if not total:
        return None
    cut = total // 10
    kept = np.clip(np.minimum(end, total - cut) - np.maximum(end - n, cut), 0, None)
    return float((v * kept).sum() / (total - 2 * cut))


def register_trimmed_mean(spark: SparkSession) -> None:
    """Make ``trimmed_mean(value, n)`` known to the session's SQL."""
    spark.udf.register("trimmed_mean", trimmed_mean)
