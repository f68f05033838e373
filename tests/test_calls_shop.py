import datetime as dt

from pyspark.sql import functions as F

from quarry.operators import calls as cl
from quarry.operators import shop as sh

CALLS = "call_id bigint, number string, other string, cell string, length int, type int, ts timestamp, received_at timestamp"


def calls(spark, rows):
    base = dt.datetime(2026, 12, 18, 8, 0, 0)
    full = [(i, a, b, "C1", 10, t, base + dt.timedelta(minutes=m), base + dt.timedelta(minutes=m)) for i, (a, b, t, m) in enumerate(rows)]
    return spark.createDataFrame(full, CALLS)


def test_pagerank_matches_power_iteration(spark):
    import numpy as np
    rows = [("a", "b", 0, 0), ("b", "c", 0, 1), ("c", "a", 0, 2), ("a", "c", 0, 3), ("d", "a", 0, 4), ("c", "e", 0, 5)]
    edges, nodes = cl.call_graph(calls(spark, rows))
    got = {r["node"]: r["rank"] for r in cl.pagerank(edges, nodes).collect()}
    names = sorted(got)
    idx = {n: i for i, n in enumerate(names)}
    out = {n: sorted({b for a, b, _, _ in rows if a == n}) for n in names}
    r = np.full(len(names), 1 / len(names))
    for _ in range(500):
        new = np.full(len(names), 0.15 / len(names))
        dangling = sum(r[idx[n]] for n in names if not out[n])
        new += 0.85 * dangling / len(names)
        for n in names:
            for m in out[n]:
                new[idx[m]] += 0.85 * r[idx[n]] / len(out[n])
        r = new
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in names:
        assert abs(got[n] - r[idx[n]]) / r[idx[n]] < 1e-7


def test_pack_and_unpack_round_trip(spark):
    c = calls(spark, [("1", "2", 0, 0), ("1", "3", None, 5), ("2", "1", 1, 3)])
    back = cl.unpack_daily(cl.pack_daily(c))
    assert back.exceptAll(c.drop("received_at").select(*back.columns)).count() == 0
    assert back.count() == 3


def test_mask_keeps_short_values_and_nulls(spark):
    # the phone number is made up for the test
    c = calls(spark, [("13812345678", "12", 0, 0)]).withColumn("other", F.when(F.lit(True), F.col("other")))
    r = cl.mask_numbers(c.unionByName(c.withColumn("other", F.lit(None).cast("string")))).collect()
    assert {(x["number_masked"], x["other_masked"]) for x in r} == {("138***", "12***"), ("138***", None)}


def test_mutual_contacts_brute_force(spark):
    rows = [("a", "c", 0, 0), ("b", "c", 0, 1), ("c", "d", 0, 2), ("a", "d", 0, 3), ("d", "b", 0, 4), ("a", "b", 0, 5), ("e", "a", 0, 6)]
    got = {(r["a"], r["b"]): r["mutual"] for r in cl.mutual_contacts(calls(spark, rows)).collect()}
    subs = {a for a, _, _, _ in rows}
    adj = {s: set() for s in subs | {b for _, b, _, _ in rows}}
    for a, b, _, _ in rows:
        adj[a].add(b)
        adj[b].add(a)
    want = {}
    for x in subs:
        for y in subs:
            if x < y and y not in adj[x]:
                m = len({z for z in adj[x] & adj[y] if z in subs})
                if m:
                    want[(x, y)] = m
    assert got == want


def test_contact_feed_takes_newest_of_followed(spark):
    rows = [("a", "b", 0, 0), ("b", "x", 0, 1), ("b", "y", 0, 2), ("c", "z", 0, 3), ("a", "c", 0, 4)]
    got = [(r["pos"], r["author"]) for r in cl.contact_feed(calls(spark, rows), n=2).where("follower = 'a'").orderBy("pos").collect()]
    assert got == [(1, "c"), (2, "b")]


def test_cooccurrence_symmetric_with_diagonal(spark):
    acts = spark.createDataFrame([("i1", "u1", "click", "2027/1/1 8:00"), ("i2", "u1", " Cart", "2027/1/1 8:01"),
                                  ("i2", "u2", "ALIPAY", "2027/1/1 8:02"), ("i3", "u2", "share", "2027/1/1 8:03"),
                                  ("i2", "u2", "ALIPAY", "2027/1/1 8:02")], "item_id string, user_id string, action string, vtime string")
    prefs = sh.item_preferences(acts)
    assert {(r["user_id"], r["item_id"]): r["score"] for r in prefs.collect()} == {("u1", "i1"): 1, ("u1", "i2"): 3, ("u2", "i2"): 4}
    co = {(r["item_a"], r["item_b"]): r["users"] for r in sh.item_cooccurrence(prefs).collect()}
    assert co == {("i1", "i1"): 1, ("i2", "i2"): 2, ("i1", "i2"): 1, ("i2", "i1"): 1}
    rec = {(r["user_id"], r["item_id"]): r["score"] for r in sh.item_cf_recommend(prefs, sh.item_cooccurrence(prefs)).collect()}
    assert rec[("u2", "i1")] == 4 and rec[("u1", "i2")] == 1 * 1 + 3 * 2
    cg = {r["user_id"]: (r["clicked"], r["paid"]) for r in sh.action_cogroup(acts).collect()}
    assert cg == {"u1": (["i1"], []), "u2": ([], ["i2"])}


def test_recommendations_in_blocks_match_brute_force(spark):
    prefs = {(f"u{u}", f"i{i}"): 1 + u * i % 4 for u in range(30) for i in range(25) if (u * 7 + i * 5) % 6 < 2}
    df = spark.createDataFrame([(*k, s) for k, s in prefs.items()], "user_id string, item_id string, score long")
    users, want = {}, set()
    for u, i in prefs:
        users.setdefault(i, set()).add(u)
    for u in {u for u, _ in prefs}:
        scores = {j: sum(len(users[i] & users[j]) * s for (v, i), s in prefs.items() if v == u) for j in users}
        best = sorted((-s, j) for j, s in scores.items() if s > 0)[:4]
        want |= {(u, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    for block in (40, 4_000_000):
        assert set(map(tuple, sh.item_cf_recommend(df, sh.item_cooccurrence(df), 4, block).collect())) == want


def test_a_busy_user_changes_no_counts(spark):
    """With eight shuffle partitions, a user with more than 1/32 of the rows is joined in blocks."""
    rows = [("busy", f"i{i}", 1) for i in range(60)] + [(f"u{i % 40}", f"i{i % 7}", 2) for i in range(280)]
    prefs = spark.createDataFrame(rows, "user_id string, item_id string, score long").distinct()
    users = {}
    for u, i, _ in set(rows):
        users.setdefault(i, set()).add(u)
    got = {(r.item_a, r.item_b): r.users for r in sh.item_cooccurrence(prefs).collect()}
    assert got == {(i, j): len(users[i] & users[j]) for i in users for j in users if users[i] & users[j]}


def test_pagerank_moves_no_single_edges(spark, monkeypatch):
    from quarry.operators import calls
    kept, cut = [], calls.cut_lineage
    monkeypatch.setattr(calls, "cut_lineage", lambda df: kept.append(cut(df)) or kept[-1])
    edges = spark.range(30).select((F.col("id") % 6).cast("string").alias("src"), (F.col("id") % 5).cast("string").alias("dst"))
    edges = edges.where("src != dst")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    ranks = calls.pagerank(edges.union(edges), nodes, max_iter=2).collect()
    assert {r.node: r.out_degree for r in ranks} == {**dict.fromkeys("01234", 4), "5": 5}
    assert abs(sum(r.rank for r in ranks) - 1) < 1e-12
    assert max(df.count() for df in kept) == 6
