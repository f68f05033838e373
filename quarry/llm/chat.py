"""Conversations as training text: turns in a template, with the spans that carry loss.

A batch of turns is assembled at once: segment lengths give offsets, offsets give scatter
indices, and headers and contents are copied into one preallocated buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates give a meaning; inside a text each is broken up by a backslash.
CONTROLS = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"
SCHEMA = "conv_id long, part int, n_turns int, text string, loss array<struct<start: int, end: int>>"


def escaped(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\\", "\\\\")
    for c in CONTROLS:
        texts = pc.replace_substring(texts, c, c[0] + "\\" + c[1:])
    return texts


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each string begins and ends."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), ends


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Formatted turns in one buffer, and the byte offsets of their headers, contents, ends.

    The offsets have three entries for each turn and the total length at the end.
    """
    heads = pc.binary_join_element_wise(START, pc.replace_substring(escaped(roles), "\n", "\\n"), "\n", "")
    (head, h), (body, b) = _bytes(heads), _bytes(escaped(texts))
    tail = np.frombuffer(f"{END}\n".encode(), np.uint8)
    source = np.concatenate([head, body, tail])
    n = len(roles)
    begins = np.stack([h[:-1], len(head) + b[:-1], np.full(n, len(head) + len(body))], 1).ravel()
    sizes = np.stack([np.diff(h), np.diff(b), np.full(n, len(tail))], 1).ravel()
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(offsets[-1], np.uint8)
    out[:] = source[np.repeat(begins - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return out, offsets


def format_conversations(turns: DataFrame, part_bytes: int = 32 << 20) -> DataFrame:
    """One row (conv_id, part, n_turns, text, loss) for each conversation.

    ``turns`` has (conv_id, turn, role, text); equal turn numbers are ordered by role, then
    text. ``loss`` has the code point spans of the assistant's escaped contents. Null roles and
    texts count as empty; rows without a ``conv_id`` are left out. A conversation of over
    ``part_bytes`` comes in several parts, cut between turns, so no task holds all of it.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(table: pa.Table, part: int) -> pa.RecordBatch:
            conv = table["conv_id"].to_numpy()
            roles = table["role"].combine_chunks()
            out, at = assemble(roles, table["text"].combine_chunks())
            first = np.flatnonzero(np.diff(conv, prepend=conv[:1] - 1))
            points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])[at]  # code points before each offset
            begin, end = points[1::3], points[2::3]
            base = np.repeat(points[::3][first], np.diff(first, append=len(conv)))
            learned = np.flatnonzero(np.array(pc.equal(pc.fill_null(roles, ""), LEARNED_ROLE)))
            spans = pa.StructArray.from_arrays([pa.array((x - base)[learned].astype(np.int32)) for x in (begin, end)],
                                               ["start", "end"])
            cuts = np.searchsorted(learned, np.append(first, len(conv))).astype(np.int32)
            texts = pa.Array.from_buffers(pa.large_string(), len(first), [
                None, pa.py_buffer(at[::3][np.append(first, len(conv))].astype(np.int64)), pa.py_buffer(out)])
            parts = np.zeros(len(first), np.int32)
            parts[:1] = part
            return pa.RecordBatch.from_arrays(
                [pa.array(conv[first]), pa.array(parts), pa.array(np.diff(first, append=len(conv)).astype(np.int32)),
                 texts.cast(pa.string()), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                ["conv_id", "part", "n_turns", "text", "loss"])
        held, part = None, 0
        for b in batches:
            if not b.num_rows:
                continue
            table = pa.Table.from_batches([b])
            table = pa.concat_tables([held, table]) if held is not None else table
            conv = table["conv_id"].to_numpy()
            cut = int(np.searchsorted(conv, conv[-1]))  # the last conversation may go on
            if cut:
                yield rows(table.slice(0, cut), part)
                part = 0
            held = table.slice(cut)
            if held.nbytes > part_bytes:
                yield rows(held, part)
                held, part = held.slice(held.num_rows), part + 1
        if held is not None and held.num_rows:
            yield rows(held, part)

    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(each, SCHEMA))


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a formatted conversation."""
    out = []
    for turn in text.split(START)[1:]:
        role, _, rest = turn.partition("\n")
        out.append((unescaped(role), unescaped(rest[:rest.rindex(END)])))
    return out


def learned_texts(text: str, loss: list[tuple[int, int]]) -> str:
    """All text under the loss mask as it was before formatting."""
    return "".join(unescaped(text[a:b]) for a, b in loss)


def digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from formatted conversations.

    (conv_id, n_turns, turns_sha256 over role, line feed, text, line feed of each turn,
    loss_chars, loss_sha256 over the text under the loss mask, formatted_chars). The parts of
    a conversation must follow each other, as ``format_conversations`` returns them.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        def row(x):
            return [x[0], x[1], x[2].hexdigest(), x[3], x[4].hexdigest(), x[5]]
        now = None
        for b in batches:
            done = []
            for r in b.to_pylist():
                if now is None or now[0] != r["conv_id"]:
                    done += [row(now)] if now else []
                    now = [r["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(r["text"]):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                learned = learned_texts(r["text"], [(x["start"], x["end"]) for x in r["loss"]])
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(r["text"])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in row(now)], names)
    return formatted.mapInArrow(each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
