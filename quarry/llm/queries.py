"""The corpus jobs over a folder of Parquet tables: job(spark, tables_root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import decode, encode, read_ranks
from quarry.llm.decontaminate import find_leaks
from quarry.llm.exact_dedup import find_copies
from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.html_text import extract_text
from quarry.llm.language import fit_languages, identify_language
from quarry.llm.line_dedup import drop_shared_lines
from quarry.llm.quality import fit_rules, score_quality
from quarry.llm.repeats import drop_repeats
from quarry.llm.simhash import near_duplicates
from quarry.llm.token_links import add_link_counts, link_tokens
from quarry.llm.vector_search import top_k
from quarry.llm.vectors import quantized
from quarry.sources.tables import read_table


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped as shared by many documents, digest of the rest."""
    out = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document of its group."""
    out = near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)
    return out.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: quality score of rules learned from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = fit_rules(docs, labels.where(~held_out))
    return score_quality(docs, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of what they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    out = decode(encode(read_table(spark, root, "documents").select("doc_id", "text"), ranks), ranks)
    return out.select("doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language by a model learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", quantized("embedding").alias("vector"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Title and visible text of every web page."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "title", "text")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes lost to strings of 100 bytes that occurred before, digest of the rest."""
    out = drop_repeats(read_table(spark, root, "documents"), length=100)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, and how much of each item."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the first document with an equal text, and how many there are."""
    return find_copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector has a wrong label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").select(
        "vec_id", label.alias("label"), quantized("embedding", 256).alias("vector"))
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def linked_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and a piece tokenizer line up."""
    folder = os.environ["TOKENIZER_DIR"]
    models = [read_ranks(os.path.join(folder, f)) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    linked = link_tokens(read_table(spark, root, "documents"), *models, ["groups", "pairs", "times"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return add_link_counts(linked.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")
