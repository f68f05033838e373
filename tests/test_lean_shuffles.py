"""Results beside plain Python, and what travels between tasks or to Python workers."""

import datetime as dt
import html
import re
from collections import Counter
from math import log
from quarry.operators import text as tx
from quarry.operators import traffic as tr


def test_tf_idf_counts_terms_in_place(spark):
    texts = {1: "b a b  B c", 2: "a", 3: "", 4: "a d d"}
    rows = [(1, "b a"), (1, "b  B c"), (2, "a"), (3, None), (4, "a d d")]
    counts = {k: Counter(t.lower().split()) for k, t in texts.items()}
    df = Counter(t for c in counts.values() for t in c)
    want = {(k, t): (n / c.total(), df[t], round(n / c.total() * log(4 / df[t]), 5)) for k, c in counts.items() for t, n in c.items()}
    for docs in (rows, list(texts.items())):
        got = tx.tf_idf(spark.createDataFrame(docs, "doc_id long, text string"))
        assert {(r.doc_id, r.term): (r.tf, r.df, r.tfidf) for r in got.collect()} == want
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" not in plan


def test_followers_are_shuffled_as_lists(spark):
    rows = spark.createDataFrame([(dt.date(2027, 1, 5), f"m{m}", c, dt.datetime(2027, 1, 5, 9, m, s)) for m in range(3) for c, s in (("a", 0), ("b", 9))],
                                 "date date, monitor_id string, car string, action_time timestamp")
    found = tr.car_following(rows)
    assert [tuple(r)[1:] for r in found.collect()] == [("a", "b", 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\([^)]*follower#\d+, monitor_id", plan)
