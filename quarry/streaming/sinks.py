"""Stream sources and exactly-once sinks.

Every sink here writes micro-batch ``N`` to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a restart replaces its earlier attempt instead of
adding to it. Update-mode aggregations are read back by taking each key's row from
the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quarry.sources.tables import path_exists


def file_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None = None,
                max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """New files of ``source`` (a folder or pattern), each read once, with an explicit schema.

    A micro-batch takes all files that are there, or at most ``max_files``.
    """
    r = spark.readStream.schema(schema).format(fmt)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(source)


def with_lateness(df: DataFrame, column: str, watermark: str | None) -> DataFrame:
    """Bound the state by ``watermark``; rows that come later are then dropped. Without one
    no row is ever late, and the state grows with the number of keys."""
    return df.withWatermark(column, watermark) if watermark else df


class BatchFolders:
    """foreachBatch writer: batch N goes to ``<path>/batch_id=N``, replacing any
    earlier attempt of the same batch."""

    def __init__(self, path: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                 transform: Callable[[DataFrame, int], DataFrame] | None = None):
        self.path, self.partition_by, self.fmt, self.transform = path, list(partition_by), fmt, transform

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = self.transform(df, batch_id) if self.transform else df
        w = out.write.mode("overwrite").format(self.fmt)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.save(f"{self.path}/batch_id={batch_id}")


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame | None:
    """Rows that batches before ``batch_id`` wrote under ``path`` (None if none)."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(StructType(list(schema.fields)).add("batch_id", "long")).parquet(path).where(F.col("batch_id") < batch_id)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields)).add("batch_id", "long")
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the latest batch that emitted it (update-mode results)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r", "batch_id")


def start(writer: DataStreamWriter, trigger: str | None = None) -> StreamingQuery:
    """Start a query. With no trigger it processes everything available and returns
    when done (a batch run); with a processing-time trigger it keeps running."""
    if trigger is None:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return writer.trigger(processingTime=trigger).start()


def null_safe_anti(df: DataFrame, other: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose keys (nulls equal) are not in ``other``."""
    if other is None:
        return df
    o = other.select(*[F.col(k).alias(f"__o_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(o[f"__o_{k}"])
        cond = c if cond is None else cond & c
    return df.join(o, cond, "left_anti")
