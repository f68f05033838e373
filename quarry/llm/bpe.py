"""Byte-level BPE: texts to token ids and back, with the vocabulary of a rank file.

A pre-token that is itself in the vocabulary is found through a minimal perfect hash; any
other is merged, a long one with a heap over linked bytes. Stretches of text between blanks that came up
lately are remembered with their ids, so most text isn't split any further. The vocabulary (a
file of a few MB at most) is broadcast; all texts are encoded where they lie, without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import packed, unpacked

# How the vocabulary's makers split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A blank before other text always begins a pre-token, so the text can be cut there first.
CUT = r" (?=\S)"
MAX_VOCABULARY_BYTES = 64 << 20
MEMO_WORDS = 1 << 19
SHORT = 60  # bytes of a pre-token for which a heap doesn't pay


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        data = f.read(MAX_VOCABULARY_BYTES + 1)
    if len(data) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has over {MAX_VOCABULARY_BYTES} bytes; too large to broadcast")
    return data


class PerfectHash:
    """A minimal perfect hash from n byte strings to the slots 0 to n - 1.

    Each bucket of keys has a seed that sends all its keys to free slots; the largest
    buckets choose first.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.seeds = [0] * max(1, self.n // 3)
        buckets: dict[int, list[bytes]] = {}
        for k in keys:
            buckets.setdefault(xxhash.xxh3_64_intdigest(k) % len(self.seeds), []).append(k)
        taken = bytearray(self.n)
        free, self.keys = self.n, [b""] * self.n
        for b, own in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(own) == 1 and free < self.n // 50 + 2:
                break  # the last single keys take what is left, one by one, below
            seed = 1
            while len(slots := {xxhash.xxh3_64_intdigest(k, seed) % self.n for k in own}) < len(own) or any(
                    taken[s] for s in slots):
                seed += 1
            self._place(b, seed, {xxhash.xxh3_64_intdigest(k, seed) % self.n: k for k in own}, taken)
            free -= len(own)
        rest = [(b, own) for b, own in buckets.items() if not self.seeds[b]]
        for slot, (b, own) in zip((i for i in range(self.n) if not taken[i]), rest, strict=True):
            self._place(b, -slot - 1, {slot: own[0]}, taken)

    def _place(self, bucket: int, seed: int, at: dict[int, bytes], taken: bytearray) -> None:
        self.seeds[bucket] = seed
        for slot, k in at.items():
            taken[slot], self.keys[slot] = 1, k

    def slot(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is none of the keys."""
        if not self.n:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        at = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.n
        return at if self.keys[at] == key else -1


class Memo(dict):
    """Text -> its ids as 32-bit numbers, by ``make``; texts seen lately are remembered, up to a fixed number."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(self) >= MEMO_WORDS:
            self.clear()
        if len(text) < 200:
            self[text] = ids
        return ids


class Coder:
    """Texts to ids and back, by one vocabulary."""

    def __init__(self, ranks: bytes):
        import regex

        rows = [line.split() for line in ranks.splitlines() if line]
        self.token_of = {int(r): base64.b64decode(t) for t, r in rows}
        self.rank_of = {t: i for i, t in self.token_of.items()}
        self.words, self.cut = regex.compile(SPLIT).findall, re.compile(CUT).split
        self.of_word = Memo(self._word).__getitem__
        self.after_blank = Memo(lambda text: self._stretch(" " + text)).__getitem__
        self.ids = np.array(sorted(self.token_of), np.int64)
        self.tokens = pa.array([self.token_of[i] for i in self.ids.tolist()], pa.binary())

    @cached_property
    def hash(self) -> PerfectHash:
        return PerfectHash(list(self.token_of.values()))

    @cached_property
    def id_at(self) -> list[int]:
        return [self.rank_of[k] for k in self.hash.keys]

    def _word(self, word: str) -> bytes:
        data = word.encode("utf-8", "replace")
        slot = self.hash.slot(data)
        return array("i", (self.id_at[slot],) if slot >= 0 else self.merged(data)).tobytes()

    def _stretch(self, text: str) -> bytes:
        return b"".join(map(self.of_word, self.words(text)))

    def merged(self, data: bytes) -> tuple[int, ...]:
        """Merge neighbours, the lowest rank first and the leftmost among equals."""
        return self._merged_short(data) if len(data) <= SHORT else self._merged_long(data)

    def _merged_short(self, data: bytes) -> tuple[int, ...]:
        rank, never = self.rank_of.get, 1 << 62
        ends = list(range(len(data) + 1))
        pairs = [rank(data[i:i + 2], never) for i in range(len(data) - 1)]
        while pairs and (least := min(pairs)) < never:
            i = pairs.index(least)
            del pairs[i], ends[i + 1]
            if i < len(pairs):
                pairs[i] = rank(data[ends[i]:ends[i + 2]], never)
            if i:
                pairs[i - 1] = rank(data[ends[i - 1]:ends[i + 1]], never)
        return tuple([rank(data[a:b]) for a, b in pairwise(ends)])

    def _merged_long(self, data: bytes) -> tuple[int, ...]:
        n, rank = len(data), self.rank_of.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # piece i ends where the next begins
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        pop, push = heapq.heappop, heapq.heappush
        while heap:
            _, i, end = pop(heap)
            j = after[i]
            if j >= n or j < 0 or after[j] != end:
                continue  # one of the two pieces has changed since
            after[j], after[i] = -1, end
            if end < n:
                before[end] = i
                if (r := rank(data[i:after[end]])) is not None:
                    push(heap, (r, i, after[end]))
            if (p := before[i]) >= 0 and (r := rank(data[p:end])) is not None:
                push(heap, (r, p, end))
        ids, i = [], 0
        while i < n:
            ids.append(rank(data[i:after[i]]))
            i = after[i]
        return tuple(ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit numbers."""
        first, *others = self.cut(text)
        return self._stretch(first) + b"".join(map(self.after_blank, others))

    def decode(self, ids: np.ndarray) -> pa.BinaryArray:
        """The bytes of each of the ``ids``."""
        at = np.searchsorted(self.ids, ids)
        if not np.array_equal(self.ids.take(at, mode="clip"), ids):
            raise KeyError("an id is not in the vocabulary")
        return self.tokens.take(pa.array(at))


_CODERS: dict[int, Coder] = {}


def coder(ranks: bytes) -> Coder:
    """The coder of a rank file; a worker process builds it once."""
    key = xxhash.xxh3_64_intdigest(ranks)
    if key not in _CODERS:
        _CODERS[key] = Coder(ranks)
    return _CODERS[key]


def _slices(batch: pa.RecordBatch, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of data each, one row at least."""
    rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
    for i in range(0, batch.num_rows, rows):
        yield batch.slice(i, rows)


def _cut(data: bytes | pa.Buffer, ends: np.ndarray) -> pa.BinaryArray:
    """``data`` as one binary value between each two of the ``ends``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``token_ids``, the ids of the whole text, to all rows and columns.

    A null text counts as empty and has no ids. Strings of special tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for b in (part for whole in batches for part in _slices(whole)):
            ids = [own.encode(t.as_py() or "") for t in b.column(b.num_columns - 1)]
            ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
            flat = np.frombuffer(b"".join(ids), np.int32)
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                [*b.schema.names[:-1], "ids"])
    work = packed(docs, body=F.col("text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in work.schema.fields[:-1])
    return unpacked(work.mapInArrow(each, f"{kinds}, ids array<int>"), docs, token_ids=F.col("ids"))


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id") -> DataFrame:
    """(key, n_tokens, packed_ids, decoded) from rows with ``token_ids``.

    ``packed_ids`` has the ids as little-endian unsigned 32-bit numbers, ``decoded`` the
    bytes that they stand for. Null ids count as none.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for b in (part for whole in batches for part in _slices(whole)):
            lengths = pc.fill_null(pc.list_value_length(b.column(1)), 0)
            ends = np.cumsum([0, *lengths.to_pylist()])
            ids = b.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4")
            tokens = own.decode(ids)
            starts = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset:] if len(ids) else np.zeros(1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), lengths.cast(pa.int64()), _cut(ids.tobytes(), ends * 4),
                 _cut(tokens.buffers()[2] if len(ids) else b"", starts[ends])],
                ["key", "n_tokens", "packed_ids", "decoded"])
    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(F.col(key).alias("key"), "token_ids").mapInArrow(
        each, f"key {kind}, n_tokens long, packed_ids binary, decoded binary").withColumnRenamed("key", key)
