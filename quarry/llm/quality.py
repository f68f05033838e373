"""Document quality by a sparse ensemble of rules over text statistics.

A random forest over whole-text statistics proposes conjunctive rules (the paths of its
trees), a lasso logistic regression keeps a few of them with weights, and the kept rules
become one Spark column expression, so scoring a corpus needs no Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import packed, unpacked
from quarry.runtime import cut_lineage
from quarry.sources.tables import computed_once


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1)).cast("double")


def _count(text: str, kind: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, F.lit(f"{kind}+"), F.lit("")))


def with_statistics(df: DataFrame, text: str) -> tuple[DataFrame, list[str]]:
    """Add statistics of the whole string column ``text``; all are 0 for an empty text."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    df = computed_once(df, _words=words, _chars=F.length(text), _letters=_count(text, r"\p{L}"),
                       _upper=_count(text, r"\p{Lu}"), _blank=_count(text, r"\s"),
                       _digits=_count(text, r"\p{N}"), _lines=F.size(F.split(text, "\n")))
    n, chars = F.size("_words"), F.col("_chars")
    repeated = F.size(F.filter("_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1))))
    stats = {
        "letters": _share(F.col("_letters"), chars),
        "upper": _share(F.col("_upper"), F.col("_letters")),
        "digits": _share(F.col("_digits"), chars),
        "symbols": _share(chars - F.col("_letters") - F.col("_digits") - F.col("_blank"), chars),
        "word_length": _share(F.col("_letters"), n),
        "new_words": _share(F.size(F.array_distinct("_words")), n),
        "repeated": _share(repeated, n),
        "line_length": _share(chars, F.col("_lines")),
        "log_words": F.log1p(n),
    }
    return computed_once(df, _stats=F.array(*[v.cast("double") for v in stats.values()])), list(stats)


@dataclass(frozen=True)
class Rules:
    """score = sigmoid(bias + sum of weights of rules that hold).

    A rule is a tuple of (statistic, above, threshold) that must all hold.
    """

    bias: float
    weighted: tuple[tuple[float, tuple[tuple[int, bool, float], ...]], ...]

    def column(self, stats: str) -> Column:
        total = F.lit(self.bias)
        for weight, rule in self.weighted:
            total = total + F.when(holds(rule, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[int, bool, float], ...], stats: str) -> Column:
    cond = F.lit(True)
    for i, above, at in rule:
        cond = cond & ((F.col(stats)[i] > at) if above else (F.col(stats)[i] <= at))
    return cond


def tree_paths(description: str) -> set[tuple[tuple[int, bool, float], ...]]:
    """The conditions on the way to each node below a root, from a forest's description."""
    found, path = set(), []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\deE]+)\)", line)
        if line.lstrip().startswith("Tree "):
            path = []
        elif m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth] + [(depth, (int(m[2]), m[3] == ">", float(m[4])))]
            found.add(tuple(sorted(p[1] for p in path)))
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, trees: int = 12,
              depth: int = 3, penalty: float = 0.002, seed: int = 7) -> Rules:
    """Learn rules from ``labels`` (doc_id, label 0 or 1) of ``docs`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id. With one
    class only (or no labels) the rules are empty and the bias says how often label 1 occurs.
    """
    some = (labels.where("label in (0, 1) and doc_id is not null").select("doc_id", "label")
            .orderBy(F.xxhash64("doc_id", F.lit(seed)), "label").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_body"))
    rows, _ = with_statistics(texts.join(F.broadcast(some), "doc_id"), "_body")
    sample = cut_lineage(rows.select("_stats", F.col("label").cast("double").alias("label"),
                                     array_to_vector("_stats").alias("features")))
    n, ones = sample.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        rate = (ones + 0.5) / (n + 1) if n else 0.5
        return Rules(math.log(rate / (1 - rate)), ())
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(sample)
    paths = sorted(tree_paths(forest.toDebugString))
    hits = F.array(*[holds(p, "_stats").cast("double") for p in paths])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40)
    model = lasso.fit(cut_lineage(sample.select("label", array_to_vector(hits).alias("features"))))
    weights = model.coefficients.toArray()
    return Rules(float(model.intercept), tuple((float(w), p) for w, p in zip(weights, paths, strict=True) if w))


def score_quality(docs: DataFrame, rules: Rules) -> DataFrame:
    """Add ``score`` (0 to 1, higher: better text) from the whole text of each row.

    A null text scores as an empty one. All rows and columns come back; a column named
    ``score`` is replaced.
    """
    work = packed(docs, _body=F.coalesce("text", F.lit("")))
    scored, _ = with_statistics(work, "_body")
    return unpacked(scored, docs, score=rules.column("_stats"))
