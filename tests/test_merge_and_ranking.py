"""First-arrival merge, exact top-k per group, global positions and approximate bounds."""

import datetime
import random

from pyspark.sql import functions as F

from orderlens.operators.approx import approx_order_value_quantiles, approx_top_products_by_units
from orderlens.operators.ranking import global_positions, top_k, top_per_group


def _scores(spark):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 3)}", f"k{i:04d}", rnd.randint(0, 20)) for i in range(600)]
    rows += [("hot", f"h{i:04d}", i % 7) for i in range(400)]
    return rows, spark.createDataFrame(rows, "g string, k string, v long")


def test_top_per_group_equals_brute_force(spark):
    rows, df = _scores(spark)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = sorted((r.g, r.rank, r.k) for r in top_per_group(df, ["g"], order, 3, ["k"], splits=8).collect())
    want = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_top_k_and_positions_equal_brute_force(spark):
    rows, df = _scores(spark)
    order = [F.col("v").desc(), F.col("k").desc()]
    ranked = sorted(rows, key=lambda r: (-r[2], [-ord(c) for c in r[1]]))
    got = {r.k: r.position for r in global_positions(df.repartition(5), order).collect()}
    assert got == {r[1]: i + 1 for i, r in enumerate(ranked)}
    top = [(r.rank, r.k) for r in top_k(df, order, 4).orderBy("rank").collect()]
    assert top == [(i + 1, r[1]) for i, r in enumerate(ranked[:4])]


def test_approximations_meet_their_bounds(spark):
    rnd = random.Random(5)
    rows = [(f"P{rnd.choice([1, 1, 1, 2, 3] + list(range(4, 200)))}", rnd.randint(1, 9), rnd.randint(1, 5000)) for _ in range(3000)]
    priced = spark.createDataFrame(rows, "product_id string, quantity long, gross_revenue_cents long")
    values = sorted(r[2] for r in rows)
    n = len(values)
    for row in approx_order_value_quantiles(priced).collect():
        rank = sum(1 for v in values if v <= row.value)
        assert (row.quantile - 0.01) * n <= rank <= (row.quantile + 0.01) * n
    units = {}
    for p, q, _ in rows:
        units[p] = units.get(p, 0) + q
    total = sum(units.values())
    got = {r.product_id: r.approx_units for r in approx_top_products_by_units(priced, 0.01).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.005 * total and abs(got[p] - units[p]) <= 0.005 * total for p in got)
