"""Reading input tables and writing result tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.runtime import run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than there are cores.

    CPU-heavy parsing of a table stored as one small file would otherwise run in one
    task. Large inputs already have one split per file block and are left alone, so no
    shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The new columns come out of a one-element ``inline`` generator. Filters written
    later on them stay above the generator, so the optimizer cannot copy an expensive
    expression into every predicate that reads it.
    """
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select(*df.columns, F.inline(F.array(packed)))


def write_files(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Write ``df`` as JSON, Parquet, ORC or CSV files."""
    w = df.write.mode(mode).format(fmt)
    if fmt in ("parquet", "orc", "json"):
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` as Parquet under ``path`` and return the written table."""
    write_files(df, path, "parquet", "overwrite", partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing has been written there yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def replace_day(df: DataFrame, table: str, column: str, day: dt.date) -> None:
    """Make ``df`` the only content of the partition ``column=day`` of a table of days.

    Other days stay as they are, and a day without rows leaves an empty partition. If a load
    is cut off, loading the day again repairs it.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{table}/{column}={day.isoformat()}")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           columns: Sequence[str]) -> DataFrame:
    """Insert new keys; on a matching key replace only ``columns``.

    Columns of ``target`` that ``updates`` does not carry keep their values (null for
    inserted rows), so several jobs can fill one fact row. The result is lazy; stage it
    in a new location before replacing what ``target`` was read from.
    """
    keys = list(keys)
    columns = list(columns)
    u = updates.select(*keys, *columns, F.lit(True).alias("__hit"))
    t = target.alias("t")
    joined = t.join(u.alias("u"), keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in columns:
            out.append(F.when(F.col("u.__hit"), F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def compact(df: DataFrame, path: str, target_bytes: int = 128 * 1024 * 1024,
            fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Rewrite ``df`` into files of about ``target_bytes`` each.

    The row count per file is derived from the input's on-disk size, so files come out
    near the target without a hand-tuned partition count; the writer splits files that
    would exceed ``maxRecordsPerFile``.
    """
    spark = df.sparkSession
    size = _input_bytes(df)
    rows = df.count()
    per_row = max(1, size // max(rows, 1))
    per_file = max(1, target_bytes // per_row)
    n_files = max(1, -(-rows // per_file))
    (df.repartition(n_files).write.mode(mode).format(fmt)
       .option("maxRecordsPerFile", per_file).save(path))


class LandingTable:
    """A catalog table that receives many small files and is compacted from time to time.

    Each object makes its own table in a folder of its own. Its current files are one version;
    compaction writes the next one beside it and then points the catalog to it. Readers thus
    find either all old files or all new ones, also if a compaction is cut off. Landing and
    compacting take turns.
    """

    def __init__(self, spark: SparkSession, schema: str):
        self.spark, self.folder, self.version = spark, run_dir(spark, "landing"), 0
        self.name = f"landing_{uuid.uuid4().hex}"
        spark.createDataFrame([], schema).write.option("path", self.location()).saveAsTable(self.name)

    def location(self) -> str:
        return f"{self.folder}/v{self.version}"

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def land(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.location())
        self.spark.catalog.refreshTable(self.name)

    def compact(self, target_bytes: int = 128 * 1024 * 1024) -> None:
        """Rewrite all files into ones of about ``target_bytes``, then remove the old ones."""
        old, new = self.location(), f"{self.folder}/v{self.version + 1}"
        compact(self.rows(), new, target_bytes, mode="overwrite")  # over what a cut-off try has left
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{new}'")
        self.version += 1
        self.spark.catalog.refreshTable(self.name)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(old)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _input_bytes(df: DataFrame) -> int:
    jvm = df.sparkSession._jvm
    files = df.inputFiles()
    total = 0
    hconf = df.sparkSession._jsc.hadoopConfiguration()
    for f in files:
        p = jvm.org.apache.hadoop.fs.Path(f)
        total += p.getFileSystem(hconf).getFileStatus(p).getLen()
    return total
