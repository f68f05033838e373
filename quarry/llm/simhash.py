"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints are embedded as the number of set bits in each two-bit segment. The Manhattan
distance of two embeddings is never above the Hamming distance of the fingerprints, so a
range join on a grid over the embedding finds all candidates, and the exact distance
decides. Only a spanning set of links leaves a grid cell, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.runtime import cut_lineage

BLOCKS = 8
EVEN_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text, as an unsigned number.

    Words lie between ASCII blanks, A-Z count as a-z. A text with fewer words than a
    shingle is one shingle; one without words has the fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    h64 = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65536):
        part = zip(starts[i:i + 65536], stops[i:i + 65536], strict=True)
        h = np.array([h64(joined[a:b], 42) for a, b in part], dtype="<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) for each row of ``docs``; fp is the fingerprint as a signed long."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps)], ["doc_id", "fp"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(each, "doc_id long, fp long")


def _cells(fps: DataFrame, max_bits: int) -> DataFrame:
    """(cell, fp, doc_id): every grid cell in which a fingerprint can meet its neighbours.

    The embedding's 32 coordinates lie in eight blocks. Embeddings at a distance of at most
    ``max_bits`` agree on all but ``max_bits`` blocks, so there is a grid for each choice of
    the blocks that agree.
    """
    fp, even = F.col("fp"), F.lit(EVEN_BITS)
    low, high = fp.bitwiseAND(even), F.shiftrightunsigned(fp, 1).bitwiseAND(even)
    counts = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))  # two binary digits each
    width = 64 // BLOCKS
    cells = []
    for k, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - max_bits)):
        mask = sum(((1 << width) - 1) << (width * b) for b in chosen)
        cells.append(F.xxhash64(F.lit(k), F.col("counts").bitwiseAND(F.lit(mask - (mask >> 63 << 64)))))
    return fps.withColumn("counts", counts).select(F.explode(F.array(*cells)).alias("cell"), "fp", "doc_id")


def _spanning_links(max_bits: int):
    """Links that connect all neighbours within each cell; input is sorted by cell."""
    def linked(fp: np.ndarray, doc: np.ndarray) -> list[tuple[int, int]]:
        out, left = [], np.arange(len(fp))
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                i = queue.pop()
                near = np.bitwise_count(fp[left] ^ fp[i]) <= max_bits
                out += [(doc[i], doc[j]) for j in left[near]]
                queue += left[near].tolist()
                left = left[~near]
        return out

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        def emit(cell, fp, doc):
            fp = fp.view(np.uint64)  # bits of signed numbers are counted without their sign
            at = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1, append=cell[-1:] + 1))
            size, first = np.diff(at), at[:-1]
            two = first[size == 2]
            near = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= max_bits]
            a, b = doc[near].tolist(), doc[near + 1].tolist()
            for i, n in zip(first[size > 2].tolist(), size[size > 2].tolist(), strict=True):
                for x, y in linked(fp[i:i + n], doc[i:i + n]):
                    a.append(int(x))
                    b.append(int(y))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        for batch in batches:
            cols = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            cut = int(np.searchsorted(cols[0], cols[0][-1])) if len(cols[0]) else 0
            held = [c[cut:] for c in cols]  # the last cell may go on in the next batch
            if cut:
                yield emit(*[c[:cut] for c in cols])
        if len(held[0]):
            yield emit(*held)
    return each


def _by_midpoint(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``fps`` without comparing them: neighbours share a word halfway.

    Two fingerprints at most ``max_bits`` apart both lie within half of that (rounded up) of
    some word; all fingerprints around a word are linked to the smallest one when the
    distance allows it. The rows grow in proportion to the fingerprints, however dense.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    def masks(r):
        words = [sum(1 << b for b in bits) for n in range(r + 1) for bits in combinations(range(64), n)]
        return F.array(*[F.lit(w - (w >> 63 << 64)) for w in words]) if r else F.array(F.lit(0))
    around = fps.select("fp", "doc_id", F.explode(masks(far)).alias("m")).select(
        F.col("fp").bitwiseXOR(F.col("m")).alias("word"), "doc_id",
        (F.bit_count("m") <= near).alias("close"))
    least = around.where("close").groupBy("word").agg(F.min("doc_id").alias("b"))
    return around.join(least, "word").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    crowded: int = 20_000) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Returns (doc_id, fp, component_id) for each row: ``component_id`` is the smallest
    ``doc_id`` that can be reached over such links, the row's own included. Null and empty
    texts have the fingerprint 0 and are linked like any other; rows without a ``doc_id``
    get no component. Cells with over ``crowded`` different fingerprints are linked through
    midpoints instead of comparisons; the links are the same.
    """
    if not 0 <= max_bits < BLOCKS:
        raise ValueError(f"max_bits must lie between 0 and {BLOCKS - 1}")
    found = cut_lineage(fingerprints(docs, shingle))
    fps = found.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    cells = _cells(fps, max_bits)
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    full = cut_lineage(shared.where(F.col("n") > crowded))
    rows = cells.repartition("cell").sortWithinPartitions("cell", "fp")
    if full.isEmpty():
        links = rows.mapInArrow(_spanning_links(max_bits), "a long, b long")
    else:
        links = (cells.join(full, "cell", "left_anti").repartition("cell").sortWithinPartitions("cell", "fp")
                 .mapInArrow(_spanning_links(max_bits), "a long, b long"))
        dense = cells.join(full, "cell", "left_semi").select("fp", "doc_id").distinct()
        links = links.union(_by_midpoint(dense, max_bits))
    roots = components(links)
    class_of = fps.join(roots, fps.doc_id == roots.node, "left").select(
        "fp", F.coalesce("root", "doc_id").alias("component_id"))
    return found.join(class_of, "fp", "left").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group of near duplicates.

    Of rows that share a ``doc_id`` one is taken and the others are left out before groups are
    formed. Rows without a ``doc_id`` are all kept.
    """
    named = docs.where("doc_id is not null")
    repeated = cut_lineage(named.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    if not repeated.isEmpty():
        taken = cut_lineage(named.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
        named = named.join(repeated, "doc_id", "left_anti").unionByName(taken)
    groups = near_duplicates(named, shingle, max_bits).where("doc_id = component_id").select("doc_id")
    return named.join(groups, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
