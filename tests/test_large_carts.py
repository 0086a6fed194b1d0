"""A customer who opens a large stored cart again and again: carts are kept as changes, not copied. All rows are made up for the tests."""

import datetime as dt
import re
from decimal import Decimal
from pathlib import Path

import pytest
from emporia.plans import carts as jobs
from emporia.session import work_dir
from emporia.sources.tables import SCHEMAS

ITEMS, VISITS = 200, 30
START = dt.datetime(2026, 6, 30, 7, 8)
# Each visit opens the cart, removes product 1, adds three of product 2 and buys product 3.
VISIT = [("cart_get", None, None, None), ("cart_remove", 1, None, None), ("cart_add", 2, 3, None),
         ("checkout", None, None, '{"product_ids": [3, 999]}')]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("large-carts"))
    start = START - dt.timedelta(days=9)
    ids = range(1, ITEMS + 1)
    events = [(visit * 10 + k, START + dt.timedelta(seconds=600 * visit + 10 * k), op, 7, None, product, quantity,
               None, None, None, None, None, None, payload)
              for visit in range(VISITS) for k, (op, product, quantity, payload) in enumerate(VISIT)]
    rows = {
        "products": [(i, f"product {i}", None, Decimal("2.00"), 1, None) for i in ids],
        "product_storage": [(i, i, 1, 50) for i in ids],
        "accounts": [(7, "u7", "x", "Customer", start, start, "Made Up", "Other", "u7@example.com", ("street", None, 0), None, None)],
        "shopping_cart": [(i, 7, i, 1, start) for i in ids],
        "shop_orders": [(1, start, 7, "received", None, None, None)],
        "order_detail": [(1, 1, 1, 1, None, None, None)],
        "app_events": events,
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.checkout_processing, jobs.replay_carts])
def test_replayed_logs_are_kept_compressed(spark, root, job):
    def checkpoints():
        return set(Path(work_dir(spark)).glob("rdd-*"))

    before = checkpoints()
    assert job(spark, root).count()
    assert checkpoints() == before
