"""Removal of long byte strings that occurred before, found with distributed suffix arrays.

Every window of ``length`` bytes belongs to the smallest hash of the short strings within it,
so equal windows meet under one key wherever they stand. Neighbouring windows with one key
travel as one piece of text, and only under keys that occur more than once. A task sorts the
suffixes of its pieces in two stages: those smaller than their successor directly, the others
by scanning the buckets of first bytes. Adjacent common prefixes then show equal windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import run_dir
from quarry.sources.tables import write_and_read

SEED = 16  # bytes of the short strings that are hashed
SEGMENT = 4 << 20
CHUNK = 1 << 18  # bytes of pieces sorted at once: their arrays stay in the processor's cache
PLAIN, PERIODIC, CROWDED = 0, 1, 2  # kinds of runs: periodic ones may repeat themselves


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as a number that sorts as they do."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    two = (padded[:-1] << np.uint64(8)) | padded[1:]
    four = (two[:-2] << np.uint64(16)) | two[2:]
    return ((four[:-4] << np.uint64(32)) | four[4:])[:len(text)]


def _sorted_directly(at: np.ndarray, eights: np.ndarray, depth: int) -> np.ndarray:
    """Positions ``at`` in the order of the first ``depth`` bytes from there."""
    if not len(at):
        return at
    padded = np.concatenate([eights, np.zeros(depth + 8, np.uint64)])
    at = at[np.argsort(padded[at])]
    key = padded[at]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    tied = np.arange(len(at))
    for deep in range(8, depth, 8):
        keep = ~new | ~np.append(new[1:], True)
        tied, new = tied[keep], new[keep]
        if not len(tied):
            break
        group, key = np.cumsum(new), padded[at[tied] + deep]
        # In repeated text most groups stay whole; only those whose next bytes differ are sorted.
        splits = np.zeros(group[-1] + 1, bool)
        splits[group[1:][~new[1:] & (key[1:] != key[:-1])]] = True
        split = np.flatnonzero(splits[group])
        order = split[np.lexsort((key[split], group[split]))]
        at[tied[split]], key[split] = at[tied[order]], key[order]
        new[1:] |= key[1:] != key[:-1]
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in the order of their first ``depth`` bytes.

    Two-stage sorting: a suffix that is smaller than its successor is sorted directly. A larger
    one stands, within its first byte's bucket, where a scan of the buckets in order meets its
    successor.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    rises = np.append(text[1:].astype(np.int16) - text[:-1], -1)
    turn = np.flatnonzero(rises)
    smaller = rises[turn[np.searchsorted(turn, np.arange(n))]] > 0
    direct = _sorted_directly(np.flatnonzero(smaller), _eights(text), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    larger[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        front = np.concatenate([*larger[byte], np.empty(0, np.int64)]).astype(np.int64)
        bucket = []
        while len(front):
            bucket.append(front)
            front = front[front > 0] - 1
            front = front[text[front] == byte]
        bucket.append(direct[ends[byte]:ends[byte + 1]])
        whole = np.concatenate(bucket)
        if not len(whole):
            continue
        out.append(whole)
        before = whole[whole > 0] - 1
        first = text[before]
        before, first = before[first > byte], first[first > byte]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else []
        for a, b in zip(cuts, [*cuts[1:], len(first)], strict=True) if len(first) else ():
            larger[first[a]].append(before[a:b])
    return np.concatenate(out)


def first_windows(pieces: list[bytes], doc: np.ndarray, start: np.ndarray, length: int
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs (doc, start, n) of windows with no equal window earlier among the pieces."""
    if not pieces:
        return (np.empty(0, np.int64),) * 3
    sizes = np.array([len(p) for p in pieces])
    text = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = suffix_array(text, length)
    order = order[offset[order] <= sizes[owner[order]] - length]
    eights = _eights(text)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for deep in [*range(0, length - 8, 8), length - 8]:
        key = eights[order + deep]
        new[1:] |= key[1:] != key[:-1]
    docs, rank = np.unique(doc, return_inverse=True)
    place = ((rank << 40) + start)[owner[order]] + offset[order]  # one number that sorts as (doc, start)
    firsts = np.sort(np.minimum.reduceat(place, np.flatnonzero(new))) if len(place) else place
    cut = np.flatnonzero(np.diff(firsts, prepend=-2) != 1)
    return docs[firsts[cut] >> 40], firsts[cut] & ((1 << 40) - 1), np.diff(cut, append=len(firsts))


def keyed_runs(text: np.ndarray, doc_end: np.ndarray, length: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, n, repeats) of runs of windows with one key in concatenated texts.

    ``doc_end`` is the end of the text that each byte belongs to. ``repeats`` is true if the
    key's string stands at two places of the run, so that the run may repeat itself.
    """
    n = len(text) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 4
    table = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    h, width, factor = table[text], 1, 0x9E3779B97F4A7C15
    while width < SEED:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    least, width, span = h, 1, length - SEED + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:span - width + n])
    good = np.flatnonzero(np.arange(n) + length <= doc_end[:n])
    key = least[good]
    cut = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (good[1:] != good[:-1] + 1)])) if len(good) else good
    start, size, key = good[cut], np.diff(cut, append=len(good)), key[cut]
    repeats = np.zeros(len(start), bool)
    spans = np.lib.stride_tricks.sliding_window_view(h, span)
    for i in range(0, len(start), 1 << 10):  # few enough to stay in the processor's cache
        a, k = start[i:i + (1 << 10)], key[i:i + (1 << 10), None]
        last = a + size[i:i + (1 << 10)] - 1
        left = a + (spans[a] == k).argmax(1)
        right = last + span - 1 - (spans[last] == k)[:, ::-1].argmax(1)
        repeats[i:i + (1 << 10)] = left != right
    return key.view(np.int64), start, size, repeats


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """(key, doc_id, place, weight): runs of windows; place is start * 2^24 + number."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids, offsets, parts):
            sizes = np.array([len(p) for p in parts])
            ends = np.cumsum(sizes)
            text = np.frombuffer(b"".join(parts), np.uint8)
            key, start, n, repeats = keyed_runs(text, np.repeat(ends, sizes), length)
            own = np.searchsorted(ends, start, side="right")
            place = start - (ends - sizes)[own] + np.array(offsets)[own] if len(start) else start
            return pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(np.array(ids, np.int64)[own] if len(start) else start),
                 pa.array((place << 24) + n), pa.array(1 + repeats.astype(np.int64))],
                ["key", "doc_id", "place", "weight"])
        ids, offsets, parts, total = [], [], [], 0
        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for i in range(0, max(len(data) - length + 1, 0), SEGMENT):
                    ids.append(doc)
                    offsets.append(i)
                    parts.append(data[i:i + SEGMENT + length - 1])
                    total += len(parts[-1])
                    if total >= SEGMENT:
                        yield rows(ids, offsets, parts)
                        ids, offsets, parts, total = [], [], [], 0
        if parts:
            yield rows(ids, offsets, parts)
    return texts.mapInArrow(each, "key long, doc_id long, place long, weight long")


def _packed_texts(texts: DataFrame) -> DataFrame:
    """(doc_id, packed): texts compressed, as they go through shuffles whole."""
    def each(batches):
        own = zstandard.ZstdCompressor(level=3)
        for b in batches:
            data = [own.compress(t.as_py().encode("utf-8", "surrogatepass")) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(data, pa.binary())], ["doc_id", "packed"])
    return texts.mapInArrow(each, "doc_id long, packed binary")


def _pieces(length: int):
    """The text of each run under a shared key; equal pieces of a task's batch go on once.

    Under a crowded key each window goes on by itself, as a digest of 128 bits.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        seen: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        size = 0
        def rows():
            docs, starts, kinds = zip(*seen.values(), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in seen], pa.int64()), pa.array(docs, pa.int64()),
                 pa.array([4 * s + k for s, k in zip(starts, kinds, strict=True)], pa.int64()),
                 pa.array([p for _, p in seen], pa.binary())], ["key", "doc_id", "start", "piece"])
        for b in batches:
            for doc, packed, runs in zip(b.column(0).to_pylist(), b.column(1), b.column(2), strict=True):
                if runs.as_py() is None:
                    continue
                data, runs = unpack(packed.as_py()), runs.values
                for key, place, kind in zip(*[runs.field(i).to_pylist() for i in range(3)], strict=True):
                    start, n = place >> 24, place & 0xFFFFFF
                    if kind == CROWDED:
                        digests = [(xxhash.xxh3_128_digest(data[i:i + length]), i) for i in range(start, start + n)]
                        found = [(int.from_bytes(x[:8], "little", signed=True), x[8:], i) for x, i in digests]
                    else:
                        found = [(key, data[start:start + n + length - 1], start)]
                    for k, piece, at in found:
                        old = seen.get((k, piece))
                        if old is None:
                            size += len(piece) + 200
                        if old is None or (doc, at) < old[:2]:
                            seen[k, piece] = (doc, at, kind)
                    if size > 96 << 20:
                        yield rows()
                        seen.clear()
                        size = 0
        if seen:
            yield rows()
    return each


def _firsts(length: int):
    """First windows under each key; input is sorted by key.

    A piece that is alone under its key and does not repeat itself needs no sorting.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        under: dict[bytes, tuple[int, int, int]] = {}  # of one key
        pieces, places, alone = [], [], []
        size, last = 0, None
        def close():
            nonlocal size
            lone = len(under) == 1
            for piece, (doc, start, kind) in under.items():
                if len(piece) < length or lone and kind == PLAIN:
                    alone.append((doc, (start << 24) + max(1, len(piece) - length + 1)))
                else:
                    pieces.append(piece)
                    places.append((doc, start))
                    size += len(piece)
            under.clear()
        def rows():
            place = np.array(places, np.int64).reshape(-1, 2)
            d, s, n = first_windows(pieces, place[:, 0], place[:, 1], length)
            rest = np.array(alone, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(np.append(d, rest[:, 0])), pa.array(np.append((s << 24) + n, rest[:, 1]))],
                                              ["doc_id", "place"])
        for b in batches:
            for key, doc, start, piece in zip(*[b.column(i).to_pylist() for i in range(4)], strict=True):
                if key != last:
                    close()
                    last = key
                    if size > CHUNK or len(alone) > 200_000:
                        yield rows()
                        pieces, places, alone, size = [], [], [], 0
                old = under.get(piece)
                if old is None or (doc, start >> 2) < old[:2]:
                    under[piece] = (doc, start >> 2, start & 3)
        close()
        if pieces or alone:
            yield rows()
    return each


def _without_repeats(length: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for b in batches:
            out = []
            for packed, shared, firsts in zip(b.column(1), b.column(2), b.column(3), strict=True):
                data = np.frombuffer(unpack(packed.as_py()), np.uint8)
                shared, firsts = [np.empty(0, np.int64) if x.as_py() is None else x.values.to_numpy() for x in (shared, firsts)]
                if (shared & 0xFFFFFF).sum() == (firsts & 0xFFFFFF).sum():  # every window is a first one
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                # +1 where a window's cover begins, -1 where it ends: first the windows, then their bytes.
                def marked(places, n):
                    at = places >> 24
                    step = np.bincount(at, minlength=n + 1) - np.bincount(at + (places & 0xFFFFFF), minlength=n + 1)
                    return np.cumsum(step)[:n] > 0
                again = marked(shared, len(data)) & ~marked(firsts, len(data))
                at = np.flatnonzero(again)
                gone = marked((at << 24) + length, len(data))
                edges = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                out.append((len(data), int(gone.sum()), edges, data[~gone].tobytes()))
            cols = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *[pa.array(c, pa.int64()) for c in cols[:3]], pa.array(cols[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return each


def drop_repeats(docs: DataFrame, length: int = 100, crowded: int = 10_000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text).

    Removes each byte covered by a string of ``length`` bytes that also starts earlier: in a
    document with a smaller ``doc_id``, or further ahead in the same one. Strings are judged on
    the UTF-8 bytes of the input; ``kept`` has the bytes that stay. A null text counts as empty.
    Rows with one ``doc_id`` must be copies of each other, and none is earlier than another.
    Rows without a ``doc_id`` are left out. Keys with over ``crowded`` runs are spread by single
    windows, which leaves the result as it is.
    """
    if length < SEED + 8:
        raise ValueError(f"length must be at least {SEED + 8}")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    runs = _anchors(texts, length)
    often = runs.groupBy("key").agg(F.sum("weight").alias("n")).where("n > 1")
    kind = F.when(F.col("n") > crowded, CROWDED).when(F.col("weight") > 1, PERIODIC).otherwise(PLAIN)
    shared = write_and_read(runs.join(often, "key").select("key", "doc_id", "place", kind.alias("kind")),
                            run_dir(docs.sparkSession, "shared_runs"))
    packed = _packed_texts(texts)
    by_doc = shared.groupBy("doc_id").agg(F.collect_list(F.struct("key", "place", "kind")).alias("runs"))
    # Both joins with the texts are left joins, so that Spark shuffles the texts once for both.
    pieces = packed.join(by_doc, "doc_id", "left").select("doc_id", "packed", "runs").mapInArrow(
        _pieces(length), "key long, doc_id long, start long, piece binary")
    firsts = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(_firsts(length), "doc_id long, place long")
    marks = shared.select("doc_id", "place", F.lit(True).alias("all")).union(firsts.select("doc_id", "place", F.lit(False)))
    spans = marks.groupBy("doc_id").agg(F.collect_list(F.when(F.col("all"), F.col("place"))).alias("shared"),
                                        F.collect_list(F.when(~F.col("all"), F.col("place"))).alias("firsts"))
    return packed.join(spans, "doc_id", "left").select("doc_id", "packed", "shared", "firsts").mapInArrow(
        _without_repeats(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
