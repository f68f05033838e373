"""Generic stream operators. Each works on a streaming DataFrame (and on a batch one),
with event-time windows and a watermark for late data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming.sinks import BatchFolders, start


def stream_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def stream_tumbling(s: DataFrame, ts: str, keys: Sequence[str], aggs: Sequence[Column], size: str,
                    watermark: str | None = None) -> DataFrame:
    """Aggregates per key in fixed event-time windows; rows behind the watermark may be dropped."""
    src = s.withWatermark(ts, watermark) if watermark else s
    return src.groupBy(F.window(ts, size).alias("window"), *keys).agg(*aggs)


def stream_sliding(s: DataFrame, ts: str, keys: Sequence[str], aggs: Sequence[Column], size: str, slide: str,
                   watermark: str | None = None) -> DataFrame:
    """Aggregates per key in sliding event-time windows (a row lies in size/slide windows)."""
    src = s.withWatermark(ts, watermark) if watermark else s
    return src.groupBy(F.window(ts, size, slide).alias("window"), *keys).agg(*aggs)


def stream_to_files(s: DataFrame, ts: str, path: str, checkpoint: str, bucket: str = "hour",
                    fmt: str = "parquet", trigger: str | None = None) -> StreamingQuery:
    """Save each micro-batch under time-bucketed folders (``bucket=...`` by the UTC
    start of the row's hour or day); replayed batches replace their own files."""
    unit = {"hour": 3600, "day": 86400}[bucket]
    b = F.date_format(F.timestamp_seconds(F.floor(F.unix_seconds(ts) / unit) * unit), "yyyy-MM-dd-HH")
    framed = s.withColumn("bucket", b)
    return start(framed.writeStream.foreachBatch(BatchFolders(path, partition_by=["bucket"], fmt=fmt))
                 .option("checkpointLocation", checkpoint), trigger)


def stream_route(s: DataFrame, routes: dict[str, Column], out: str, trigger: str | None = None) -> dict[str, StreamingQuery]:
    """One source, one sink per route: rows matching each route's predicate go to
    ``<out>/<route>``, each sink with its own checkpoint."""
    queries = {}
    for name, pred in routes.items():
        queries[name] = start(s.where(pred).writeStream.foreachBatch(BatchFolders(f"{out}/{name}"))
                              .option("checkpointLocation", f"{out}/_checkpoints/{name}"), trigger)
    return queries


def stream_foreach_batch(s: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                         trigger: str | None = None, mode: str = "append") -> StreamingQuery:
    """Arbitrary per-batch output; ``fn`` gets the batch and its id (use the id to make
    writes idempotent)."""
    return start(s.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint), trigger)
