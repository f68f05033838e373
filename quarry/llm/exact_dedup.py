"""Exact duplicates of whole texts, found batch by batch against immutable snapshots.

A snapshot holds the distinct texts of one batch in buckets by digest, and static filters over
the digests that were new. The next batch first groups its own copies. Its digests then pass
the filters, which rule nearly all new texts out without reading an earlier text; the few
that pass meet the buckets, where the texts themselves are compared.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.fuse_filter import FuseFilter, build_filter
from quarry.operators.relational import skewed_lookup
from quarry.runtime import run_dir
from quarry.sources.tables import write_and_read

BLANKS = r"[\x20\x09-\x0D]+"


def even_blanks(text: Column) -> Column:
    """A text with each run of blanks as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


class TextSnapshots:
    """Snapshots of distinct texts in a folder of its own below the shared folder.

    ``filter_keys`` is about how many digests share one filter, so that screening and building
    take little memory however large a batch is.
    """

    def __init__(self, spark: SparkSession, filter_keys: int = 8_192):
        self.spark, self.filter_keys = spark, filter_keys
        self.folder = run_dir(spark, "text_snapshots")
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.tables: list[str] = []
        self.filters: list[tuple[str, int]] = []

    def add(self, texts: DataFrame) -> DataFrame:
        """Take a batch of (doc_id, digest, body) as the next snapshot.

        Returns (digest, keep_id, copies) of its distinct texts: ``keep_id`` is the document that
        brought the text first, and of one batch the one with the smallest ``doc_id``.
        """
        table, place = f"texts_{uuid.uuid4().hex}", f"{self.folder}/{len(self.tables)}"
        first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "body"))
        (texts.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies"))
              .select("digest", "first.doc_id", "first.body", "copies")
              .write.bucketBy(self.buckets, "digest").sortBy("digest").option("path", f"{place}/texts").saveAsTable(table))
        found = self.spark.table(table)
        known = write_and_read(self._known(found), f"{place}/known")
        groups = found.select("digest", "doc_id", "copies").join(known, "digest", "left").select(
            "digest", F.when(F.col("snapshot").isNull(), F.col("doc_id")).otherwise(F.col("known_id")).alias("keep_id"),
            "copies", "snapshot")
        groups = write_and_read(groups, f"{place}/groups")
        self._add_filters(groups.where("snapshot is null").select("digest"), f"{place}/filters")
        self.tables.append(table)
        return groups.drop("snapshot")

    def _known(self, found: DataFrame) -> DataFrame:
        """(digest, snapshot, known_id) of the texts that an earlier snapshot brought."""
        kind = found.schema["doc_id"].dataType.simpleString()
        out = self.spark.createDataFrame([], f"digest binary, snapshot int, known_id {kind}")
        for i, (table, (filters, shards)) in enumerate(zip(self.tables, self.filters, strict=True)):
            passed = (_sharded(found.select("digest"), shards).groupBy("shard")
                      .cogroup(self.spark.read.parquet(filters).groupBy("shard"))
                      .applyInArrow(_screen, "digest binary"))
            new, old = found.select("digest", "body"), self.spark.table(table)
            same = new.join(passed, "digest").join(
                old.select("digest", F.col("body").alias("old_body"), F.col("doc_id").alias("known_id")), "digest")
            out = out.union(same.where("body = old_body").select("digest", F.lit(i).alias("snapshot"), "known_id"))
        return out

    def _add_filters(self, digests: DataFrame, path: str) -> None:
        shards = -(-digests.count() // self.filter_keys) or 1
        (_sharded(digests, shards).select("shard", "key").groupBy("shard")
         .applyInArrow(_filter_of, "shard long, seed long, length int, segments int, prints binary")
         .write.parquet(path))
        self.filters.append((path, shards))


def _sharded(digests: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.select("digest", key.alias("key"), F.pmod(key, F.lit(shards)).cast("long").alias("shard"))


def _filter_of(rows: pa.Table) -> pa.Table:
    made = build_filter(rows["key"].to_numpy().view(np.uint64))
    return pa.table({"shard": rows["shard"][:1], "seed": [made.seed], "length": pa.array([made.length], pa.int32()),
                     "segments": pa.array([made.segments], pa.int32()), "prints": [made.prints.tobytes()]})


def _screen(digests: pa.Table, filters: pa.Table) -> pa.Table:
    """The digests that pass their filter."""
    if not digests.num_rows or not filters.num_rows:
        return digests.select(["digest"]).slice(0, 0)
    f = filters.to_pylist()[0]
    own = FuseFilter(f["seed"], f["length"], f["segments"], np.frombuffer(f["prints"], np.uint8))
    return digests.select(["digest"]).filter(pa.array(own.holds(digests["key"].to_numpy().view(np.uint64))))


def find_copies(docs: DataFrame, batches: int = 3) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for each row of ``docs``.

    Texts are equal if they are after each run of blanks became one space; a null text is empty.
    ``keep_id`` is the smallest ``doc_id`` (a number) with the text, ``digest`` the SHA-256 of the
    text with even blanks. Every row counts in ``group_size``. Rows without a ``doc_id`` are copies
    of a row that has one; where no row of a text has one, all have no ``keep_id`` and are kept.
    Repeated rows of one document are all kept. Only ``doc_id`` and ``text`` are read. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    body = even_blanks(F.col("text"))
    texts = docs.select("doc_id", F.unhex(F.sha2(body, 256)).alias("digest"), body.alias("body"))
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.select(F.percentile_approx("doc_id", shares, 100)).first()[0] if shares else None
    edges = [None, *sorted(set(cuts or [])), None]
    store, parts = TextSnapshots(spark), []
    for above, below in zip(edges[:-1], edges[1:], strict=True):  # the smallest ids first, those without one last
        part = texts
        if above is not None:
            part = part.where((F.col("doc_id") > above) | F.col("doc_id").isNull() if below is None else F.col("doc_id") > above)
        if below is not None:
            part = part.where(F.col("doc_id") <= below)
        parts.append(store.add(part))
    groups = parts[0]
    for p in parts[1:]:
        groups = groups.union(p)
    groups = write_and_read(groups.groupBy("digest", "keep_id").agg(F.sum("copies").alias("group_size")),
                            f"{store.folder}/groups")
    rows = write_and_read(texts.select("doc_id", "digest"), f"{store.folder}/rows")
    return skewed_lookup(rows, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame, batches: int = 3) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    kept = find_copies(docs, batches).where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    own = F.unhex(F.sha2(even_blanks(docs["text"]), 256))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (own == kept["_digest"]), "left_semi")
