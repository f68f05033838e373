"""From raw documents to token ids: filter, clean, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, tables_root) and returns a table; ``run`` writes each result to
the shared folder and gives it to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode, read_ranks
from quarry.llm.decontaminate import drop_contaminated
from quarry.llm.line_dedup import drop_shared_lines
from quarry.llm.quality import fit_rules, score_quality
from quarry.llm.simhash import keep_one_of_each_group
from quarry.runtime import run_dir
from quarry.sources.tables import read_table, write_and_read


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the quality rules, learned from the labels, score at 0.3 or more."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_rules(docs.select("doc_id", "text"), labels))
    return scored.where("score >= 0.3").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that at least three documents share, except in the last of them."""
    out = drop_shared_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle=4, max_bits=4).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts with the vocabulary in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of ``root``."""
    docs = read_table(spark, root, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, root), f"{folder}/{i}")
    return docs
