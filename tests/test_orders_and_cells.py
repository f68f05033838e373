import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from quarry.operators import keyed
from quarry.streaming.orders import follow_orders


@pytest.fixture(scope="module")
def messages(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/order_messages.parquet")


def test_markers_hide_cells_like_one_by_one(spark):
    rng = random.Random(5)
    kinds = ["put"] * 6 + ["delete", "delete_column", "delete_family", "other"]
    rows = []
    for _ in range(900):
        kind = rng.choice(kinds)
        qualifier = None if kind == "delete_family" else rng.choice(["name", "points", "birth_year", None])
        value = rng.choice(["7", "-12", "99999999999", "x", "é", None, "5\n"]) if kind == "put" else None
        rows.append((f"m{rng.randrange(40)}", rng.choice(["info", "stat", "tag"]), qualifier, rng.randrange(8), kind, value))
    df = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, kind string, value string")
    best = {}
    for key, family, q, version, kind, value in rows:
        hidden = any(k == key and f == family and (
            (d == "delete" and (dq, v) == (q, version)) or (d == "delete_column" and dq == q and v >= version)
            or (d == "delete_family" and v >= version)) for k, f, dq, v, d, _ in rows)
        if kind == "put" and q is not None and value is not None and not hidden:
            best[key, family, q] = max(best.get((key, family, q), (-1, "")), (version, value))
    got = {(r.row_key, r.family, r.qualifier): (r.version, r.value) for r in keyed.visible_cells(df).collect()}
    assert got == best
    for r in keyed.member_rows(df).collect():
        year, points = (best.get((r.row_key, f, q), (0, None))[1] for f, q in (("info", "birth_year"), ("stat", "points")))
        assert r.birth_year == {"7": 7, "-12": -12}.get(year) and r.points == {"7": 7, "-12": -12, "99999999999": 99999999999}.get(points)
        assert r.tags == {q: v[1] for (k, f, q), v in best.items() if (k, f) == (r.row_key, "tag")}
    assert keyed.member_rows(df).count() == len({k for k, _, _ in best}) and keyed.member_rows(df.where(F.lit(False))).isEmpty()
