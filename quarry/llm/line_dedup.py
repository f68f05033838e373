"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

The runs hold, for each line key, in how many documents it was found and the largest
``doc_id`` that holds it. Documents are taken in batches: a batch merge-anti-joins the
keys that the runs have already settled and adds the rest as a sorted run of its own;
full levels are merged into one run of the next level. Everything is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import packed, unpacked
from quarry.runtime import run_dir
from quarry.sources.tables import computed_once

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


class LineRuns:
    """Sorted runs of (h1, h2, n_docs, last_doc) in the shared folder, by level.

    A key is settled once it was found in ``min_docs`` documents; later documents with a
    smaller id than its ``last_doc`` cannot change what is known about it.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, fanout: int = 3):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.folder = run_dir(spark, "line_runs")
        self.levels: list[list[str]] = [[]]
        self._made = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, h1, h2); documents must not be split over batches."""
        found = (lines.groupBy("doc_id", "h1", "h2").agg(F.lit(1).alias("one"))
                      .groupBy("h1", "h2")
                      .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")))
        if any(self.levels):
            old = self.merged().where(F.col("n_docs") >= self.min_docs).alias("old")
            found = found.alias("new").join(
                old.hint("merge"),
                [F.col("new.h1") == F.col("old.h1"), F.col("new.h2") == F.col("old.h2"),
                 F.col("new.last_doc") < F.col("old.last_doc")], "left_anti")
        self.levels[0].append(self._write(found))
        self._compact()

    def merged(self) -> DataFrame:
        """One row for each key over all runs."""
        return self._merge([p for level in self.levels for p in level])

    def _merge(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.parquet(p) for p in paths])
        return runs if len(paths) == 1 else runs.groupBy("h1", "h2").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame) -> str:
        self._made += 1
        path = f"{self.folder}/run-{self._made:05d}"
        run.sortWithinPartitions("h1", "h2").write.parquet(path)
        return path

    def _compact(self) -> None:
        """Merge each level that is full into one run of the next level."""
        level = 0
        while len(self.levels[level]) >= self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            old, self.levels[level] = self.levels[level], []
            self.levels[level + 1].append(self._write(self._merge(old)))
            for p in old:  # made by this object, and merged just now
                path = self.spark._jvm.org.apache.hadoop.fs.Path(p)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            level += 1


def _keyed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, pos, h1, h2) of each line whose key is long enough to count."""
    lines = docs.select("doc_id", "version", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
    keys = lines.select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                      batches: int = 3) -> DataFrame:
    """Drop lines whose key is found in at least ``min_docs`` documents, except in the
    document with the largest ``doc_id`` that holds it.

    Keys are compared by a 128-bit hash; keys under ``min_chars`` code points never lose a
    line. Returns the columns of ``docs`` with ``text`` replaced by the lines that stay
    (joined by a line feed), then ``n_lines`` (before dropping) and ``n_dropped``. A null or
    empty text is one empty line and comes back empty; equal rows are one document, and
    each of them comes back; rows without a ``doc_id`` come back whole and count nowhere.
    An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    work = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", text.alias("body"), F.xxhash64(text).alias("version"))
    runs = LineRuns(docs.sparkSession, min_docs)
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(c) for c in cuts}, reverse=True), None]
    for above, below in zip(edges[1:], edges[:-1], strict=True):  # the largest ids first
        part = work
        if above is not None:
            part = part.where(F.col("doc_id") > above)
        if below is not None:
            part = part.where(F.col("doc_id") <= below)
        runs.add(_keyed_lines(part, min_chars).select("doc_id", "h1", "h2"))
    shared = runs.merged().where(F.col("n_docs") >= min_docs)
    dropped = (_keyed_lines(work, min_chars).join(shared, ["h1", "h2"])
               .where(F.col("doc_id") != F.col("last_doc"))
               .groupBy("doc_id", "version")
               .agg(F.sort_array(F.collect_set("pos")).alias("gone")))
    whole = packed(docs, doc_id=F.col("doc_id"), body=text, version=F.xxhash64(text))
    joined = whole.join(dropped, ["doc_id", "version"], "left").withColumn(
        "gone", F.coalesce("gone", F.array().cast("array<int>")))
    split = computed_once(joined, lines=F.split("body", "\n")).withColumn("n", F.size("lines"))
    # Runs of kept lines lie between dropped positions; slicing them keeps the work linear.
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), "gone").alias("a"),
                        F.concat("gone", F.array("n")).alias("b"))
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("lines", g["a"] + 2, g["b"] - g["a"] - 1)))
    left = F.when(F.size("gone") == 0, F.col("body")).otherwise(F.array_join(kept, "\n"))
    return unpacked(split, docs, text=left, n_lines=F.col("n").cast("long"),
                    n_dropped=F.size("gone").cast("long"))
