"""Snapshot changes, missing bills and delivery times against plain rules; all rows are made up."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from emporia.functions.defaults import with_defaults
from emporia.operators.billing import issue_missing_bills
from emporia.operators.changes import apply_changes, snapshot_changes
from emporia.operators.survival import delivery_promise
from emporia.sources.tables import Shop


def test_changes_name_the_columns_and_rebuild_the_new_snapshot(spark):
    columns = "id long, a long, b long, c string"
    old = spark.createDataFrame([(1, 5, None, "x"), (2, 1, 1, "x"), (3, None, None, None), (4, 0, 0, "y")], columns)
    new = spark.createDataFrame([(9, 1, 1, None), (4, 0, 0, "y "), (1, None, 5, "x"), (3, None, None, None)], columns)
    found = snapshot_changes(old, new)
    assert {(r.id, r.change, r.changed_columns) for r in found.collect()} == {(1, "changed", "a,b"), (2, "removed", None), (4, "changed", "c"), (9, "added", None)}
    assert sorted(map(repr, apply_changes(old, found).collect())) == sorted(map(repr, new.collect()))
    assert snapshot_changes(old, old.orderBy("c")).count() == 0


def test_only_orders_without_a_bill_get_one(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    without = {r.id for r in shop.shop_orders.join(shop.bill, shop.shop_orders.id == shop.bill.order_id, "left_anti").collect()}
    taken = spark.createDataFrame([(10**9, -1, f" ISSUED-{min(without)}")], "id long, order_id long, transaction_id string")
    shop = shop.replace(bill=shop.bill.unionByName(with_defaults(taken, "bill", "2026-01-01")))
    out = issue_missing_bills(shop, "2027-01-01 00:00:00")
    rows = out["result"].collect()
    assert {r.order_id for r in rows} == without and len(rows) == len(without) > 3
    assert {tuple(r)[3:] for r in rows} == {(datetime(2027, 1, 1), datetime(2027, 1, 8), "pending", "cash_on_delivery", None)}
    bills = out["bill"].select("id", "transaction_id").collect()
    assert len({r.id for r in bills}) == len({r.transaction_id.strip().lower() for r in bills}) == len(bills)
    assert issue_missing_bills(shop.replace(bill=out["bill"]), "2027-01-01 00:00:00")["result"].count() == 0


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, 3)], "customer_id long, quantity int")
    filled = with_defaults(rows, "shopping_cart", "2027-01-01").collect()
    assert [(r.customer_id, r.quantity, r.date) for r in filled] == [(1, None, datetime(2027, 1, 1)), (2, 3, datetime(2027, 1, 1))]
    assert with_defaults(rows.drop("quantity"), "shopping_cart", "2027-01-01").first().quantity == 1


def test_share_arrived_counts_shipments_on_the_way(spark, tiny_root):
    end = date(2027, 1, 1)
    # Carrier, days since the order, and days to arrival (None: still on the way).
    sent = [("GHTK", 30, 2), ("ghtk ", 30, 2), ("GHTK", 1, None), ("GHTK", 30, 5), ("GHTK", 9, None), ("GHTK", 30, 7), ("GHTK", 3, 40), ("GHTK", 5, -1),
            ("VNPost", 20, 3), ("VNPost", 20, 4), (None, 20, None), ("VNPost", 20, 4)]
    orders = [(i, datetime.combine(end - timedelta(days=ago), datetime.max.time())) for i, (_, ago, _) in enumerate(sent)]
    shipments = [(i, i, carrier, None if took is None else end - timedelta(days=ago - took)) for i, (carrier, ago, took) in enumerate(sent)] + [(99, 99, "GHTK", end)]
    shop = Shop(spark, tiny_root).replace(shop_orders=spark.createDataFrame(orders, "id long, date timestamp_ntz"),
                                          delivery=spark.createDataFrame(shipments, "id long, order_id long, carrier string, delivered_date date"))
    ages = defaultdict(list)
    for carrier, ago, took in sent:
        on_way = took is None or took > ago
        if on_way or took >= 0:
            ages[{"ghtk": "GHTK", "vnpost": "VNPost"}.get((carrier or "").strip().lower(), "unknown")].append((ago if on_way else took, not on_way))
    want = {}
    for carrier, own in ages.items():
        still = 1.0
        for day in sorted({d for d, arrived in own if arrived}):
            arrived, at_risk = own.count((day, True)), sum(d >= day for d, _ in own)
            still *= 1 - arrived / at_risk
            want[carrier, day] = (arrived, at_risk, pytest.approx(1 - still))
    assert {(r.carrier, r.day): tuple(r)[2:] for r in delivery_promise(shop, str(end)).collect()} == want
