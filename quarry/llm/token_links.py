"""Which tokens of two tokenizers stand for the same bytes of a text.

The tokens of a text are the rows of a sparse matrix with one column for each byte. The product
of one tokenizer's matrix with the other's transpose links all tokens that overlap. Bytes where
tokens of both end cut the text into groups, and the product of the two token-group matrices
links all tokens within a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.sparse import Rows, one_each, product_sizes, row_product
from quarry.runtime import run_dir
from quarry.sources.tables import write_and_read

AT_ONCE = 1 << 20  # bytes of text that are encoded together
BLOCK = 16 << 20  # bytes of text whose link counts are looked up together
LINKS = "array<struct<a: int, b: int>>"
COLUMNS = {"a_ids": "array<int>", "b_ids": "array<int>", "links": LINKS, "group_links": LINKS, "groups": "string",
           "pairs": "array<long>", "times": "array<int>"}
PAIR = 1 << 24  # an id pair is one number, a * PAIR + b
SIZES = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]


class Tokenizers:
    """A byte-level tokenizer A and a piece tokenizer B, with the bytes that each id stands for."""

    def __init__(self, a: bytes, b: bytes):
        import sentencepiece
        from tokenizers import Tokenizer, decoders

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.a, self.b = Tokenizer.from_str(a.decode()), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        byte_of = _byte_letters()
        words = {i: w for w, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(byte_of[c] for c in words.get(i, "")) for i in range(max(words) + 1)]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.names = [f"{i}{end}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for end in ",|;"]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of a space and each text; none where A's or B's do not give its bytes back."""
        spaced = [" " + t for t in texts]
        out = []
        for text, a, b in zip(spaced, self.a.encode_batch_fast(spaced, add_special_tokens=False),
                              self.b.encode(texts, num_threads=1), strict=True):
            ids, data = a.ids, text.encode()
            whole = len(data) > 1 and data == b"".join(map(self.a_bytes.__getitem__, ids)) == b"".join(
                map(self.b_bytes.__getitem__, b))
            out.append((ids, b) if whole else ([], []))
        return out


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    letters stand for themselves, all other bytes, in order, for the letters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligned(NamedTuple):
    """Tokens of both tokenizers in one stretch of bytes."""

    links: Rows  # tokens of A x tokens of B
    a_groups: Rows  # tokens of A x groups
    b_groups: Rows


def aligned(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Links and groups of tokens that cover the same bytes, given each token's number of bytes."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    total = int(a_ends[-1]) if len(a_ends) else 0
    a, b = (Rows(np.concatenate([[0], ends]), np.arange(total), total) for ends in (a_ends, b_ends))
    cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return Aligned(row_product(a, b.transposed()),
                   *(one_each(np.searchsorted(cuts, ends), len(cuts)) for ends in (a_ends, b_ends)))


_LOADED: dict[int, Tokenizers] = {}


def _tokenizers(a: bytes, b: bytes) -> Tokenizers:
    key = xxhash.xxh3_64_intdigest(a) ^ xxhash.xxh3_64_intdigest(b)
    if key not in _LOADED:
        _LOADED[key] = Tokenizers(a, b)
    return _LOADED[key]


def _lists(ends: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def _described(own: Tokenizers, texts: list[str], columns: Sequence[str]) -> dict[str, pa.Array]:
    """The sizes and the asked ``columns`` of some texts, which are aligned in one go."""
    ids = own.encode(texts)
    n = [np.array([len(x[side]) for x in ids]) for side in (0, 1)]
    a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.int64, n[side].sum()) for side in (0, 1))
    found = aligned(own.a_sizes[a], own.b_sizes[b])
    a_ends, b_ends = np.cumsum(n[0]), np.cumsum(n[1])
    group = np.concatenate([[0], found.a_groups.columns + 1])  # groups up to each token of A
    in_groups = found.b_groups.transposed()
    shared = np.concatenate([[0], np.cumsum(product_sizes(found.a_groups, in_groups))])

    def per_text(up_to):
        return np.diff(up_to, prepend=0)
    out = {"n_a": n[0], "n_b": n[1], "n_groups": per_text(group[a_ends]), "n_links": per_text(found.links.starts[a_ends]),
           "n_group_links": per_text(shared[a_ends])}
    out = {k: pa.array(v, pa.int64()) for k, v in out.items()}

    def positions(links: Rows) -> pa.Array:
        rows = links.row_numbers()
        text = np.searchsorted(a_ends, rows, "right")
        pair = [pa.array(rows - (a_ends - n[0])[text], pa.int32()), pa.array(links.columns - (b_ends - n[1])[text], pa.int32())]
        return _lists(links.starts[a_ends], pa.StructArray.from_arrays(pair, ["a", "b"]))
    if "a_ids" in columns:
        out["a_ids"] = _lists(a_ends, pa.array(a, pa.int32()))
    if "b_ids" in columns:
        out["b_ids"] = _lists(b_ends, pa.array(b, pa.int32()))
    if "links" in columns:
        out["links"] = positions(found.links)
    if "group_links" in columns:
        out["group_links"] = positions(row_product(found.a_groups, in_groups))
    if "groups" in columns:
        out["groups"] = pa.array(_group_texts(own.names, a, b, found, a_ends + b_ends))
    if "pairs" in columns or "times" in columns:
        text = np.repeat(np.arange(len(texts)), np.diff(found.links.starts[np.concatenate([[0], a_ends])]))
        pair = a[found.links.row_numbers()] * PAIR + b[found.links.columns]
        size = len(own.a_bytes) * PAIR
        cells, times = np.unique(text * size + pair, return_counts=True)
        ends = np.cumsum(np.bincount(cells // size, minlength=len(texts)))
        out["pairs"], out["times"] = _lists(ends, pa.array(cells % size)), _lists(ends, pa.array(times, pa.int32()))
    return out


def _group_texts(names: list[str], a: np.ndarray, b: np.ndarray, found: Aligned, ends: np.ndarray) -> list[str]:
    """The ids of each text as ``a1,a2|b1;a3|b2,b3``, one part for each group."""
    a_group, b_group = found.a_groups.columns, found.b_groups.columns
    a_count, b_count = (np.bincount(g, minlength=found.a_groups.width) for g in (a_group, b_group))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + (np.cumsum(b_count) - b_count)[a_group]] = a * 3 + np.diff(a_group, append=-1).astype(bool)
    codes[np.arange(len(b)) + np.cumsum(a_count)[b_group]] = b * 3 + 2 * np.diff(b_group, append=-1).astype(bool)
    codes, out, start = codes.tolist(), [], 0
    for end in ends.tolist():
        out.append("".join(map(names.__getitem__, codes[start:end]))[:-1])
        start = end
    return out


def link_tokens(docs: DataFrame, a: bytes, b: bytes, columns: Sequence[str] = ("a_ids", "b_ids", "links")) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_group_links, block) and ``columns`` for each row of ``docs``.

    ``a`` is the JSON of a byte-level tokenizer, which encodes a space and the text; ``b`` is the
    model of a piece tokenizer, which adds the space itself. Strings of special tokens are
    ordinary text. To choose from: the ids (``a_ids``, ``b_ids``); the positions of tokens that
    overlap (``links``) or share a group (``group_links``, which can be as many as the product of
    a group's tokens); all groups as text (``groups``); distinct linked id pairs, each as a * 2**24 + b,
    and their numbers of links (``pairs``, ``times``). ``block`` numbers stretches of rows.

    A text that is null, empty or not given back by the tokens has none: sizes are 0, lists and
    ``groups`` empty. Texts are encoded whole. Only ``doc_id`` and ``text`` are read.
    """
    sent = docs.sparkSession.sparkContext.broadcast((a, b))
    kind = docs.schema["doc_id"].dataType.simpleString()
    kinds = {"doc_id": kind, "block": "long", **dict.fromkeys(SIZES, "long"), **{c: COLUMNS[c] for c in columns}}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, first, seen = _tokenizers(*sent.value), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            rows = max(1, batch.num_rows * AT_ONCE // max(1, batch.nbytes))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                found = _described(own, [t or "" for t in part.column(1).to_pylist()], columns)
                found |= {"doc_id": part.column(0), "block": pa.array([first + seen // BLOCK] * part.num_rows)}
                yield pa.RecordBatch.from_arrays([found[c] for c in kinds], list(kinds))
                seen += part.nbytes
    return docs.select("doc_id", "text").mapInArrow(each, ", ".join(f"`{k}` {v}" for k, v in kinds.items()))


def add_link_counts(linked: DataFrame) -> DataFrame:
    """``linked`` with (n_best, count_sum) in place of (block, pairs, times).

    An id pair counts once for each row that has it. ``count_sum`` adds up the counts of a row's
    links; ``n_best`` are its links whose count is the highest that their id of A has anywhere.

    Counts are first added up in blocks of rows and looked up once for each block, so a pair
    that every row has is no heavier than the number of blocks.
    """
    folder = run_dir(linked.sparkSession, "token_links")
    rows = write_and_read(linked, f"{folder}/rows")
    used = rows.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n"))
    used = write_and_read(used, f"{folder}/pairs")
    top = F.max("count").over(Window.partitionBy(F.expr(f"pair div {PAIR}")))
    counts = used.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("best", F.col("count") == top)
    known = used.join(counts, "pair").select(F.col("block").alias("known_block"), "pair", "count", "best")
    kept = [f for f in rows.schema.fields if f.name not in ("block", "pairs", "times")]

    def look_up(a: pa.Table, b: pa.Table) -> pa.Table:
        b = b.sort_by("pair")
        pairs, times = a["pairs"].combine_chunks(), a["times"].combine_chunks().flatten().to_numpy()
        at = np.searchsorted(b["pair"].to_numpy(), pairs.flatten().to_numpy())
        ends = np.cumsum(pairs.value_lengths().to_numpy())
        sums = [np.concatenate([[0], np.cumsum(times * b[c].to_numpy()[at])])[ends] for c in ("best", "count")]
        out = a.select([f.name for f in kept])
        for name, up_to in zip(("n_best", "count_sum"), sums, strict=True):
            out = out.append_column(name, pa.array(np.diff(up_to, prepend=0), pa.int64()))
        return out
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])
    return rows.groupBy("block").cogroup(known.groupBy("known_block")).applyInArrow(look_up, schema)
