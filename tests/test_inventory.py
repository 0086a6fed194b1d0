import pytest
from pyspark.sql import functions as F

from emporia.operators import inventory, rebalance
from emporia.sources.tables import Shop

from support import assert_same_rows

CASES = [
    ("check_inventory", inventory.check_inventory, inventory.CHECK_INVENTORY_SQL),
    ("quote_items", inventory.quote_items, inventory.QUOTE_ITEMS_SQL),
    ("allocate_demand", inventory.allocate_demand, inventory.ALLOCATE_DEMAND_SQL),
    ("stock_coverage", inventory.stock_coverage, inventory.STOCK_COVERAGE_SQL),
    ("warehouse_rebalance", rebalance.warehouse_rebalance, rebalance.WAREHOUSE_REBALANCE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_inventory_matches_sql(spark, sf_root, duck, name, fn, sql):
    assert_same_rows(fn(Shop(spark, sf_root)), duck, sql)


def _replay(lines, stock):
    """Plain sequential model: lines in order, each drains rows largest first."""
    inv = {s[0]: s[2] for s in stock}
    prod = {s[0]: s[1] for s in stock}
    for _, p, q in lines:
        need = q
        rows = sorted((sid for sid in inv if prod[sid] == p), key=lambda sid: (-inv[sid], sid))
        for sid in rows:
            if need == 0 or inv[sid] == 0:
                break
            take = min(inv[sid], need)
            inv[sid] -= take
            need -= take
    return inv


def test_allocation_is_sequential(spark):
    stock = spark.createDataFrame([(1, 1, 1, 100), (2, 1, 2, 150)],
                                  "stock_id bigint, product_id bigint, storage_id bigint, inventory bigint")
    two = spark.createDataFrame([(1, 1, 60, 1), (2, 1, 60, 2)], "line_id bigint, product_id bigint, quantity int, o bigint")
    one = spark.createDataFrame([(1, 1, 120, 1)], "line_id bigint, product_id bigint, quantity int, o bigint")
    after_two = {r.stock_id: r.inventory_after for r in
                 inventory.allocate_lines(two, stock, ["o"], F.lit(0))["stock"].collect()}
    after_one = {r.stock_id: r.inventory_after for r in
                 inventory.allocate_lines(one, stock, ["o"], F.lit(0))["stock"].collect()}
    assert after_two == {1: 40, 2: 90}
    assert after_one == {1: 100, 2: 30}


def test_allocate_order_lines_matches_replay(spark, sf_root):
    shop = Shop(spark, sf_root)
    out = inventory.allocate_order_lines(shop)
    lines = [(r.line_id, r.product_id, r.quantity) for r in
             inventory.order_lines_in_id_order(shop).orderBy("order_id", "line_id").collect()]
    stock = [(r.stock_id, r.product_id, r.inventory) for r in inventory.stock_rows(shop).collect()]
    want = _replay(lines, stock)
    got = {r.stock_id: r.inventory_after for r in out["result"].collect()}
    assert got == want
    short = out["shortfall"].agg(F.sum("shortfall")).first()[0]
    taken = out["picks"].agg(F.sum("units")).first()[0]
    assert short + taken == sum(q for _, _, q in lines)
    assert min(got.values()) >= 0


def test_allocation_with_hot_buckets(spark):
    """Bucketed running demand gives the same picks as one bucket."""
    stock = spark.createDataFrame([(1, 7, 1, 30), (2, 7, 2, 45), (3, 7, 3, 45)],
                                  "stock_id bigint, product_id bigint, storage_id bigint, inventory bigint")
    rows = [(i, 7, (i % 5) + 1, i) for i in range(1, 80)]
    lines = spark.createDataFrame(rows, "line_id bigint, product_id bigint, quantity int, o bigint")
    a = inventory.allocate_lines(lines, stock, ["o"], F.floor(F.col("o") / 7))
    b = inventory.allocate_lines(lines, stock, ["o"], F.lit(0))
    assert sorted(a["picks"].collect()) == sorted(b["picks"].collect())
    want = _replay([(i, p, q) for i, p, q, _ in rows], [(1, 7, 30), (2, 7, 45), (3, 7, 45)])
    assert {r.stock_id: r.inventory_after for r in a["stock"].collect()} == want
