"""Language identification: known words first, ever shorter character n-grams for the rest.

Word and n-gram counts are taken over the whole training table. A word or n-gram belongs to
the model if it makes up at least ``floor`` of some language's words or n-grams, so the model
has at most 1 / floor entries for each language and n-gram length, however large the table.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import packed, unpacked
from quarry.runtime import cut_lineage

WORDS = re.compile(r"[^\W\d_]+").findall
LONGEST = 4
MAX_LANGUAGES = 500
MEMO_WORDS = 1 << 19


@dataclass
class Languages:
    """Log frequencies by word and by n-gram, one row of ``table`` for each entry."""

    names: list[str]
    table: np.ndarray
    words: dict[str, int] = field(default_factory=dict)
    grams: dict[str, int] = field(default_factory=dict)

    def row(self, word: str) -> np.ndarray:
        """Log frequencies of a word, from the longest n-grams known if it is unseen."""
        if (at := self.words.get(word)) is not None:
            return self.table[at]
        edged = f"^{word}$"
        for n in range(min(LONGEST, len(edged)), 0, -1):
            known = [at for i in range(len(edged) - n + 1) if (at := self.grams.get(edged[i:i + n])) is not None]
            if known:
                return self.table[known].mean(0)
        return np.zeros(len(self.names), np.float32)


class Seen(dict):
    """Word -> its row in ``table``, for the words met lately."""

    def __init__(self, model: Languages):
        super().__init__()
        self.model, self.table = model, np.empty((1024, len(model.names)), np.float32)

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        self.table[at] = self.model.row(word)
        self[word] = at
        return at


def _word_counts(train: DataFrame) -> DataFrame:
    """(lang, entry, n): words in lower case, counted in each batch before any shuffle."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        def rows():
            flat = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*flat, strict=True)], ["lang", "entry", "n"])
        for b in batches:
            for lang, text in zip(b.column(0), b.column(1), strict=True):
                counts.setdefault(lang.as_py(), Counter()).update(WORDS(text.as_py().lower()))
                if sum(map(len, counts.values())) > MEMO_WORDS:
                    yield rows()
        if any(counts.values()):
            yield rows()
    found = train.where("text is not null and lang is not null").select("lang", "text")
    return found.mapInArrow(each, "lang string, entry string, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n"))


def fit_languages(train: DataFrame, floor: float = 2e-5) -> Languages:
    """Learn from all rows of ``train`` (text, lang); rows where either is null are left out."""
    words = cut_lineage(_word_counts(train))
    edged = words.select("lang", "n", F.concat(F.lit("^"), "entry", F.lit("$")).alias("word"))
    # The n-grams at a position are the beginnings of the longest one there.
    starts = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.substring("word", i, F.lit(LONGEST)))
    longest = edged.select("lang", "n", F.explode(starts).alias("piece")).groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    shorter = F.transform(F.sequence(F.lit(1), F.length("piece")), lambda n: F.substring("piece", F.lit(1), n))
    pieces = longest.select("lang", "n", F.explode(shorter).alias("entry")).groupBy("lang", "entry").agg(
        F.sum("n").alias("n")).withColumn("size", F.length("entry"))
    both = cut_lineage(words.select("lang", "entry", "n", F.lit(0).alias("size")).union(pieces.select("lang", "entry", "n", "size")))
    totals = both.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    sums = {(r.lang, r.size): r.total for r in totals.limit(MAX_LANGUAGES * (LONGEST + 1) + 1).collect()}
    names = sorted({lang for lang, _ in sums})
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    frequent = both.join(F.broadcast(totals), ["lang", "size"]).where(F.col("n") >= F.col("total") * floor)
    kept = both.join(frequent.select("entry", "size").distinct(), ["entry", "size"], "left_semi")
    model = Languages(names, np.empty((0, len(names)), np.float32))
    at, rows = {name: i for i, name in enumerate(names)}, []
    # Bounded: at most 1 / floor entries for each language and size.
    for r in kept.groupBy("entry", "size").agg(F.collect_list(F.struct("lang", "n")).alias("seen")).collect():
        logs = [math.log(0.5 / (sums.get((name, r.size), 0) + 1)) for name in names]
        for lang, n in r.seen:
            logs[at[lang]] = math.log((n + 0.5) / (sums[lang, r.size] + 1))
        (model.grams if r.size else model.words)[r.entry] = len(rows)
        rows.append(logs)
    model.table = np.array(rows, np.float32).reshape(-1, len(names))
    return model


def identify_language(docs: DataFrame, model: Languages) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the model's probability) from each whole text.

    ``lang_pred`` is ``und`` with a score of 0 if the text is null or has no letter, or if the
    model knows no language; equal scores go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.names, model.table, model.words, model.grams))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Languages(*shared.value)
        seen = Seen(own)
        def guess(text: str | None) -> tuple[str, float]:
            words = WORDS((text or "").lower())
            if not own.names or not any(c.isalpha() for w in words for c in w):  # digits like ½ are words too
                return "und", 0.0
            if len(seen) > MEMO_WORDS:
                seen.clear()
            at = np.fromiter(map(seen.__getitem__, words), np.int64, len(words))
            total = sum(seen.table[at[i:i + 65536]].sum(0, dtype=np.float64) for i in range(0, len(at), 65536))
            odds = np.exp(total - total.max())
            best = int(np.argmax(total))
            return own.names[best], float(odds[best] / odds.sum())
        for b in batches:
            out = [guess(t.as_py()) for t in b.column(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array([x[0] for x in out], pa.string()), pa.array([x[1] for x in out], pa.float64())],
                [*b.schema.names[:-1], "pred", "prob"])
    work = packed(docs, body=F.col("text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in work.schema.fields[:-1])
    return unpacked(work.mapInArrow(each, f"{kinds}, pred string, prob double"), docs,
                    lang_pred=F.col("pred"), score=F.col("prob"))
