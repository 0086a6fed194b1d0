"""Recommendations against later orders, and bundles against plain counting."""

import os
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.ml.fpm import FPGrowth

from emporia.operators import recommendations
from emporia.plans import merchandising as jobs
from emporia.sources.tables import SCHEMAS, Shop

from support import data_dir


def test_bundles_equal_plain_counting(spark, sf_root, duck):
    baskets = duck.execute("""
        SELECT list(DISTINCT product_id) FROM order_detail WHERE quantity > 0 AND order_id IN (SELECT id FROM shop_orders)
        AND product_id IN (SELECT id FROM products) GROUP BY order_id""").fetchall()
    sets = Counter(s for (items,) in baskets for n in range(3, len(items) + 1) for s in combinations(sorted(items), n))
    want = {(",".join(map(str, s)), len(s), n) for s, n in sets.items() if n >= 3}
    assert want and {tuple(r) for r in jobs.product_bundles(spark, sf_root).collect()} == want


@pytest.mark.parametrize("one_in,least", [(2, 3), (1, 5)])
def test_bundles_need_their_share_of_orders(spark, tiny_root, one_in, least):
    # Made up for this test: five orders, of which one holds a product only in a line without quantity.
    shop = Shop(spark, tiny_root)
    a, b, c = [r.id for r in shop.products.select("id").orderBy("id").limit(3).collect()]
    orders = shop.shop_orders.limit(1).drop("id").crossJoin(spark.range(1, 6))
    lines = [(o, p, 0 if (o, p) == (5, c) else 1) for o in range(1, 6) for p in (a, b, c)]
    made = shop.replace(shop_orders=orders, order_detail=spark.createDataFrame(lines, "order_id bigint, product_id bigint, quantity int"))
    got = [tuple(r) for r in recommendations.product_bundles(made, one_in=one_in).collect()]
    assert got == ([(f"{a},{b},{c}", 3, 4)] if least <= 4 else [])


def test_more_baskets_get_more_tasks(spark, sf_root, monkeypatch):
    want = {tuple(r) for r in jobs.product_bundles(spark, sf_root).collect()}
    asked = []

    def growth(**options):
        asked.append(options["numPartitions"])
        return FPGrowth(**options)

    monkeypatch.setattr(recommendations, "FPGrowth", growth)
    monkeypatch.setattr(recommendations, "TASK_BASKETS", 50)
    assert {tuple(r) for r in jobs.product_bundles(spark, sf_root).collect()} == want
    assert asked[0] >= 10


@pytest.mark.parametrize("scale,share", [("sf0.01", 0.85), ("sf0.1", 1.0)])
def test_recommendations_beat_best_sellers(spark, scale, share):
    root = os.path.join(data_dir(), scale)
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    _, expected = con.execute(recommendations.BEST_SELLER_HITS_SQL).fetchone()
    rows = jobs.product_recommendations(spark, root).collect()
    bought = con.execute("""
        SELECT customer_id, product_id, min(date) < TIMESTAMP '2026-10-01' FROM shop_orders o JOIN order_detail d ON d.order_id = o.id
        WHERE quantity > 0 GROUP BY ALL""").fetchall()
    earlier = {(c, p) for c, p, old in bought if old}
    later = {(c, p) for c, p, old in bought if not old}
    pairs = {(r.customer_id, r.product_id) for r in rows}
    assert len(pairs) == len(rows) and not pairs & earlier
    assert len(pairs & later) > share * expected

    products = {p for (p,) in con.execute("SELECT id FROM products").fetchall()}
    known = Counter(c for c, p in earlier if p in products)
    customers = con.execute("SELECT DISTINCT id FROM accounts WHERE customer IS NOT NULL").fetchall()
    ranks = {}
    for r in rows:
        ranks.setdefault(r.customer_id, set()).add(r.rank)
    assert all(ranks.get(c, set()) == set(range(1, min(10, len(products) - known[c]) + 1)) for (c,) in customers)
    assert len(ranks) <= len(customers)


def test_later_orders_and_carts_have_no_influence(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    cut = shop.replace(shop_orders=shop.shop_orders.filter(f"date < '{jobs.RECOMMEND_AS_OF}'"),
                       shopping_cart=shop.shopping_cart.filter(f"date < '{jobs.RECOMMEND_AS_OF}'"))
    both = [recommendations.product_recommendations(s, jobs.RECOMMEND_AS_OF, jobs.LEARN_FROM).collect() for s in (shop, cut)]
    assert sorted(both[0]) == sorted(both[1])
