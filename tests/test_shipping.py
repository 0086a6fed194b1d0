"""Shipment plans: amounts follow the order of service, stock is never exceeded, and small cases need as few shipments as possible."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from emporia.operators.shipping import ship_open_orders
from emporia.sources.tables import Shop


def plan(spark, root, stock, orders):
    """Plan shipments of made-up ``orders`` {id: {product: units}} from ``stock`` {(product, warehouse): units}."""
    start = datetime(2026, 1, 1)
    frames = {
        "products": ([(p,) for p in range(1, 9)], "id long"),
        "warehouses": ([(w,) for w in range(1, 6)], "id long"),
        "product_storage": ([(i, p, w, u) for i, ((p, w), u) in enumerate(stock.items())] + [(900, 1, 77, 5), (901, 77, 1, 5), (902, 1, 1, -5)],
                            "id long, product_id long, storage_id long, inventory long"),
        "shop_orders": ([(o, start + timedelta(hours=o // 3), " PROCESSING") for o in orders] + [(999, start, "received")], "id long, date timestamp_ntz, status string"),
        "order_detail": ([(o, p, u) for o, own in orders.items() for p, u in own.items()] + [(999, 1, 9), (1, 77, 9), (1, 2, -3)], "order_id long, product_id long, quantity int"),
    }
    out = ship_open_orders(Shop(spark, root).replace(**{name: spark.createDataFrame(*rows) for name, rows in frames.items()}))
    return {name: [tuple(r) for r in df.collect()] for name, df in out.items()}


@pytest.mark.parametrize("plenty", [True, False])
def test_plans_keep_to_stock_and_turn(spark, tiny_root, plenty):
    pick = random.Random(plenty)
    stock = {(p, w): pick.randint(1, 12) * (100 if plenty else 1) for p in range(1, 9) for w in pick.sample(range(1, 6), pick.randint(1, 3))}
    orders = {o: {p: pick.randint(1, 6) for p in pick.sample(range(1, 9), pick.randint(1, 3))} for o in range(1, 41)}
    out = plan(spark, tiny_root, stock, orders)
    left, want, lacking = defaultdict(int), {}, set()
    for (p, _), units in stock.items():
        left[p] += units
    for o, own in orders.items():
        for p, units in own.items():
            served = min(units, left[p])
            left[p] -= served
            want |= {(o, p): served} if served else {}
            lacking |= {(o, p, units - served)} if served < units else set()
    got, used = defaultdict(int), defaultdict(int)
    for o, p, w, units in out["result"]:
        assert units > 0
        got[o, p] += units
        used[p, w] += units
    assert got == want and set(out["lacking"]) == lacking
    assert len(out["result"]) == len({r[:3] for r in out["result"]})
    assert {(p, w): u for p, w, u in out["stock_left"]} == {k: u - used[k] for k, u in stock.items()}
    assert all(u >= 0 for *_, u in out["stock_left"])
    if plenty:  # No order competes with another, so each can be compared with all sets of warehouses.
        fewest = {o: next(k for k in range(1, 6) if any(all(any((p, w) in stock for w in chosen) for p in own) for chosen in combinations(range(1, 6), k)))
                  for o, own in orders.items()}
        shipments = defaultdict(set)
        for o, _, w, _ in out["result"]:
            shipments[o].add(w)
        assert {o: len(ws) for o, ws in shipments.items()} == fewest
