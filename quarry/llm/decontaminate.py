"""Finding benchmark passages in a corpus, rephrased ones included, by latent semantics.

Documents become sequences of benchmark terms, weighted by how few different surroundings
each term has in the corpus. A randomised singular value decomposition over all passages of all documents gives a
latent space; benchmark passages that it does not represent well are added to its basis, so
no similarity to one of them is ever underrated. Passages with a high cosine are compared
word by word: longest common subsequence, and the terms that make up the answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import run_dir
from quarry.sources.tables import write_and_read

WORDS = re.compile(r"\w+").findall
STEP = 32  # words; a passage is three steps long and a new one begins at each step
LONGEST = 2 * STEP  # words of a benchmark passage; longer items are cut into several
SLICE = 1_000  # benchmark items compared in one pass
RANK = 48


def _passages(items: list) -> tuple[list[tuple[int, list[str], list[str]]], dict[str, int]]:
    """(item_id, words, answer words) of each benchmark passage, and the vocabulary."""
    out = []
    for r in items:
        words = WORDS((r.text or "").lower())
        answer = WORDS((r.answer or "").lower())
        for i in range(0, len(words), LONGEST):
            if i:  # a short end takes in words before it
                i = min(i, len(words) - STEP)
            out.append((r.item_id, words[i:i + LONGEST], answer))
    terms = sorted({w for _, words, answer in out for w in (*words, *answer)})
    return out, {w: i for i, w in enumerate(terms)}


def _as_terms(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """(doc_id, terms): each word's number in the vocabulary, or -1."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for b in batches:
            rows = [np.fromiter(map(get, WORDS(t.as_py().lower()), repeat(-1)), np.int32) for t in b.column(1)]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            flat = np.concatenate([*rows, np.empty(0, np.int32)])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                                             ["doc_id", "terms"])
    found = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    return found.mapInArrow(each, "doc_id long, terms array<int>")


def _groups(batch: pa.RecordBatch, most: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc, first step, words) of documents in groups of about ``most`` words.

    Words are laid out in whole steps, with two empty steps after each document; a longer
    document comes in parts that overlap by a passage.
    """
    ids, rows, total = [], [], 0
    def out():
        steps = np.array([-(-len(r) // STEP) + 2 for r in rows])
        flat = np.full(steps.sum() * STEP, -1, np.int32)
        for at, r in zip((np.cumsum(steps) - steps) * STEP, rows, strict=True):
            flat[at:at + len(r)] = r
        return np.array(ids), np.cumsum(steps) - steps, flat
    for doc, terms in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        values = terms.values.to_numpy()
        for i in range(0, max(len(values), 1), most):
            ids.append(doc)
            rows.append(values[i:i + most + 3 * STEP])
            total += len(rows[-1])
            if total >= most:
                yield out()
                ids, rows, total = [], [], 0
    if ids:
        yield out()


def _projected(flat: np.ndarray, weighted: np.ndarray, idf: np.ndarray, among: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each passage's weighted sum of term rows; the terms that count and their steps.

    ``among`` marks the words that are looked at.
    """
    at = np.flatnonzero((flat >= 0) & (idf[flat] > 0) & among)
    term, step = flat[at], at // STEP
    sums = np.zeros((len(flat) // STEP + 2, weighted.shape[1]), np.float32)
    if len(at):
        cut = np.flatnonzero(np.diff(step, prepend=-1))
        sums[step[cut]] = np.add.reduceat(weighted[term], cut, axis=0)
    return sums[:-2] + sums[1:-1] + sums[2:], term, step


def _surroundings(terms: DataFrame, size: int) -> np.ndarray:
    """Between how many different pairs of words each term occurs.

    Copies of a text add no new pairs, so they never make its terms look common.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(1)
            ends = lists.offsets.to_numpy()
            ends = np.unique(ends - ends[0])
            flat = np.append(lists.flatten().to_numpy(), -1).astype(np.int64)
            before, after = np.roll(flat, 1), np.roll(flat, -1)
            before[ends] = after[ends - 1] = -1
            at = np.flatnonzero(flat >= 0)
            pairs = (before[at] + 1) * (size + 1) + after[at] + 1
            yield pa.RecordBatch.from_arrays([pa.array(flat[at]), pa.array(pairs)], ["term", "pair"])
    out = np.zeros(size, np.int64)
    for r in terms.mapInArrow(each, "term long, pair long").distinct().groupBy("term").agg(F.count("*").alias("n")).collect():
        out[r.term] = r.n  # bounded by the vocabulary of the benchmark slice
    return out


def _latent_basis(terms: DataFrame, idf: np.ndarray, rank: int, seed: int = 3) -> np.ndarray:
    """Orthonormal columns that span the leading right singular vectors of all passages.

    One step of the randomised range finder: the sum over passages of a' (a W) for a random
    matrix W, gathered by term.
    """
    test = np.random.default_rng(seed).standard_normal((len(idf), rank)).astype(np.float32)
    shared = terms.sparkSession.sparkContext.broadcast((idf, test * idf[:, None]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weighted = shared.value
        total = np.zeros(weighted.shape, np.float64)
        for b in batches:
            for _, _, flat in _groups(b):
                sketch, term, step = _projected(flat, weighted, idf)
                if not len(term):
                    continue
                padded = np.vstack([np.zeros((2, sketch.shape[1]), np.float32), sketch])
                around = padded[:-2] + padded[1:-1] + padded[2:]
                order = np.argsort(term, kind="stable")
                cut = np.flatnonzero(np.diff(term[order], prepend=-1))
                total[term[order][cut]] += np.add.reduceat(around[step[order]], cut, axis=0)
        at = np.flatnonzero(total.any(1))
        rows = (total[at] * idf[at, None]).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * total.shape[1]), pa.array(rows))],
            ["term", "row"])
    sums = terms.mapInArrow(each, "term long, row array<double>").groupBy("term").agg(
        vector_to_array(Summarizer.sum(array_to_vector("row"))).alias("row"))
    found = np.zeros((len(idf), rank))
    for r in sums.collect():  # bounded by the vocabulary of the benchmark slice
        found[r.term] = r.row
    basis, size = np.linalg.qr(found)
    return basis[:, np.abs(np.diag(size)) > 1e-9 * max(1e-300, np.abs(size).max())]


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence of two sequences of terms."""
    places: dict[int, int] = {}
    for i, t in enumerate(item.tolist()):
        places[t] = places.get(t, 0) | 1 << i
    full = (1 << len(item)) - 1
    left = full
    for t in passage.tolist():
        if m := places.get(t):
            hit = left & m
            left = ((left + hit) | (left - hit)) & full
    return len(item) - left.bit_count()


def _leaks_of(docs: DataFrame, items: list, cosine: float, overlap: float) -> DataFrame:
    passages, vocabulary = _passages(items)
    spark = docs.sparkSession
    terms = write_and_read(_as_terms(docs, vocabulary), run_dir(spark, "terms"))
    found = _surroundings(terms, len(vocabulary))
    # The most common term says least, but passages of common terms only are compared too.
    idf = np.maximum(0.05, np.log((found.max() + 1) / (found + 1))).astype(np.float32)
    numbers = [np.array([vocabulary[w] for w in words], np.int64) for _, words, _ in passages]
    vectors = np.zeros((len(passages), len(idf)), np.float32)
    for row, own in zip(vectors, numbers, strict=True):
        np.add.at(row, own, idf[own])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    basis = _latent_basis(terms, idf, min(RANK, len(idf)))
    missed = vectors - (vectors @ basis) @ basis.T
    extra, size = np.linalg.qr(missed.T)
    basis = np.hstack([basis, extra[:, np.abs(np.diag(size)) > 1e-3]]).astype(np.float32)
    answers = []
    for (_, _, answer), own in zip(passages, numbers, strict=True):
        rare = sorted(set(own.tolist()), key=lambda t: (-idf[t], t))
        answers.append([vocabulary[w] for w in answer] or rare[:max(1, len(rare) // 4)])
    # A passage needs half of an answer's terms, so one with fewer terms of any answer is no match.
    telling = np.zeros(len(idf) + 1, bool)  # the last entry stands for words outside the vocabulary
    telling[[t for own in answers for t in own]] = True
    fewest = min((len(own) + 1) // 2 for own in answers)
    shared = spark.sparkContext.broadcast((idf, basis * idf[:, None], vectors @ basis, telling, fewest, numbers,
                                           answers, [i for i, _, _ in passages]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weighted, targets, telling, fewest, numbers, answers, names = shared.value
        for b in batches:
            best: dict[tuple[int, int], float] = {}
            for ids, first, flat in _groups(b):
                count = np.append(telling[flat].reshape(-1, STEP).sum(1), (0, 0))
                possible = count[:-2] + count[1:-1] + count[2:] >= fewest
                possible[first - 1] = possible[first - 2] = False  # passages begin in a document, not in the gap after it
                steps = possible.copy()
                steps[1:] |= possible[:-1]
                steps[2:] |= possible[:-2]
                latent, _, _ = _projected(flat, weighted, idf, np.repeat(steps, STEP))
                some = np.flatnonzero(possible)
                latent = latent[some]
                norm = np.sqrt(np.einsum("ij,ij->i", latent, latent))
                near = (latent @ targets.T >= cosine * norm[:, None]) & (norm[:, None] > 0)
                for w, k in zip(*np.nonzero(near), strict=True):
                    step = some[w]
                    words, item = flat[step * STEP:(step + 3) * STEP], numbers[k]
                    share = common_words(item, words) / len(item)
                    known = set(words.tolist())
                    if share >= overlap and 2 * sum(t in known for t in answers[k]) >= len(answers[k]):
                        key = int(ids[np.searchsorted(first, step, side="right") - 1]), names[k]
                        best[key] = max(best.get(key, 0), share)
            if best:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in best]), pa.array([i for _, i in best], pa.int64()), pa.array(list(best.values()))],
                    ["doc_id", "item_id", "overlap"])
    return terms.mapInArrow(each, "doc_id long, item_id long, overlap double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.4, overlap: float = 0.6) -> DataFrame:
    """(doc_id, item_id, overlap): benchmark items whose text a document holds, also rephrased.

    ``overlap`` is the share of the item's words found in the same order in one passage; words
    are compared without case and punctuation. If ``benchmark`` (item_id, text) also has
    ``answer``, half of its words must be there, else half of the item's rarest words. Documents
    and items without an id or text are never part of a leak; repeated rows give one leak; empty
    tables give none. Any number of items is compared, ``SLICE`` at a time.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long"), "text", answer.alias("answer")).distinct()
    slices = max(1, -(-items.count() // SLICE))
    part = F.pmod(F.xxhash64("item_id"), F.lit(slices))
    found = []
    for i in range(slices):
        rows = [r for r in items.where(part == i).collect() if WORDS(r.text)]
        if rows:
            found.append(_leaks_of(docs, rows, cosine, overlap))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double")
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
