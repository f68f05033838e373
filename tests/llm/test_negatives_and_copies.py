import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.exact_dedup import TextSnapshots, drop_copies, find_copies
from quarry.llm.fuse_filter import build_filter
from quarry.llm.hard_negatives import hard_negatives
from quarry.llm.vector_search import top_k
from quarry.llm.vectors import products


def plain_negatives(rows, anchors, positives=5, k=5, least=80):
    out = set()
    for a, la, va in anchors:
        scored = sorted(((-sum(x * y for x, y in zip(va, v)), i, lb) for i, lb, v in rows if i != a))
        for p, pid, _ in [s for s in scored if s[2] == la][:positives]:
            fit = [(i, -s) for s, i, lb in scored if lb != la and least * -p <= 100 * -s <= 100 * -p][:k]
            out |= {(a, pid, r + 1, i, -p, s) for r, (i, s) in enumerate(fit)}
    return out


@pytest.mark.parametrize("scale", [3, 3_000_000_00])
def test_hard_negatives_match_brute_force(spark, scale):
    """Small numbers give many ties; large ones give scores beyond 2**53."""
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), [int(x) for x in rng.integers(-scale, 2 * scale, 4)]) for i in range(300)]
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(40)]  # a vector with many copies
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    asked = [r for r in rows if r[0] % 10 == 0]
    want = plain_negatives(rows, asked)
    for group, chunk in ((50, 7), (8192, 4096)):
        got = hard_negatives(df, df.where("vec_id % 10 = 0"), group=group, chunk=chunk).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [1, 1]), (0, 1, [1, 1]), (1, 1, [1]), (2, 2, [1, 0]), (3, None, [1, 0]), (None, 2, [1, 0]), (4, 2, None),
            (5, 1, [-9, 0]), (6, 2, [-1])]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("other"))
    got = hard_negatives(df, df.where("vec_id = 0"))
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 1, 1)]
    assert hard_negatives(df.limit(0), df).count() == hard_negatives(df, df.limit(0)).count() == 0


def test_vector_search_is_exact_beyond_float_precision(spark):
    big = (1 << 28) + 1
    rows = [(i, [big, big + i, 1]) for i in range(6)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [(r.vec_id, r.score) for r in top_k(df, df.where("vec_id = 0"), 3).orderBy("rank").collect()]
    assert got == [(i, big * big + big * (big + i) + 1) for i in (5, 4, 3)]
    a = np.array([[big, -big]])
    assert products(a, a)[0, 0] == 2 * big * big


def test_filters_hold_all_their_keys_and_few_others():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 5, 100, 30_000):
        keys = rng.integers(0, 2**64, n, dtype=np.uint64)
        made = build_filter(np.concatenate([keys, keys[:3]]))
        assert made.holds(keys).all()
        assert made.holds(rng.integers(0, 2**64, 20_000, dtype=np.uint64)).mean() < 0.008
        assert len(made.prints) < 1.5 * n + 200


def test_copies_match_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["a", "b", "c\n", " d"], 3)) for _ in range(200)] + ["hot \t text"] * 90 + ["hot text"] * 60
    texts += [None, "", " ", "x" * 200_000, "x" * 200_000]
    docs = spark.createDataFrame([(int(i), t, "z") for i, t in zip(rng.permutation(len(texts)), texts)],
                                 "doc_id long, text string, digest string")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for batches in (1, 4):
        got = find_copies(docs, batches).withColumn("digest", F.lower(F.hex("digest"))).collect()
        assert len(got) == len(texts) and {tuple(r) for r in got} == want
    kept = drop_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(min(g) for g in groups.values()) and kept[0].digest == "z"
    assert find_copies(odd_docs).where("kept").count() == 7 and drop_copies(no_docs).count() == 0


def test_rows_without_an_id_are_copies_of_rows_with_one(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b"), (None, "b"), (3, "a"), (4, "c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in find_copies(docs, 2).collect())
    assert got == [(0, 0, 2, True), (0, 0, 2, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (4, 4, 1, True)]


def test_a_digest_alone_makes_no_copy(spark):
    """Two texts that are given one digest here, as if the hash had failed, stay apart across snapshots."""
    store = TextSnapshots(spark)
    rows = [(1, b"same", "one text"), (2, b"same", "another text"), (3, b"same", "one text")]
    found = [store.add(spark.createDataFrame([r], "doc_id long, digest binary, body string")).first().keep_id for r in rows]
    assert found == [1, 2, 1]
