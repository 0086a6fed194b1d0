"""Requests and values that are malformed in ways the test tables do not hold; all made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from emporia.functions import text
from emporia.functions.columns import valid_json
from emporia.operators import  pricing, rebalance
from emporia.sources.tables import SCHEMAS, Shop
from emporia.streaming import ingest
from emporia.streaming.orders import OrderStream


def requests(spark, op, payloads, first=9_000_001, **fields):
    names = [c.split(" ")[0] for c in SCHEMAS["app_events"].split(", ")]
    rows = [{"event_id": first + i, "ts": datetime(2026, 6, 1, 12, i), "op": op, "payload": p, **fields} for i, p in enumerate(payloads)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["app_events"])


def order(shop, quantity=1, **changes):
    customer = shop.accounts.filter("role = 'Customer'").agg(F.min("id")).first()[0]
    employee = shop.accounts.filter("role = 'Employee'").agg(F.min("id")).first()[0]
    product = shop.products.agg(F.max(F.struct("price", "id")).alias("p")).first().p.id
    return json.dumps({"customer_id": customer, "employee_id": employee, "status": "processing",
                       "products": [{"product_id": product, "quantity": quantity}], **changes})


def test_flushes_do_not_hide_later_batches(spark, tiny_root, tmp_path):
    shop = Shop(spark, tiny_root)
    stream = OrderStream(shop, str(tmp_path))
    stream.apply(requests(spark, "place_order", [order(shop)]), 0)
    stream.flush()
    stream.flush()
    stream.apply(requests(spark, "place_order", [order(shop)], first=9_000_100), 1)
    stream.flush()
    assert sorted(r.event_id for r in stream.verdicts().collect()) == [9_000_001, 9_000_100]


def test_json_is_judged_strictly(spark):
    values = {'{"a": 1}': True, "{}": True, "{'a': 1}": False, '{"a":1}] x': False, '{"a":1}} x': False, '{"a":1}, {"b":2}': False, '{"a": 1} trailing': False, '{"a": NaN}': False, '{"a": 1': False, "": False}
    df = spark.createDataFrame([(v,) for v in values], "detail string").withColumn("ok", valid_json("detail"))
    assert {r.detail: r.ok for r in df.collect()} == values


def test_accents_fold_in_every_script(spark):
    df = spark.createDataFrame([("Ελλάδα Йогурт Điện café",)], "t string").select(text.tokens(F.col("t")).alias("t"))
    assert df.first().t == ["ελλαδα", "иогурт", "dien", "cafe"]


def test_the_city_named_last_gets_the_demand(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    cities = ["Ha Noi", "Noi Bai", "Noi", " ", "Hue"]
    warehouses = spark.createDataFrame([(i, c) for i, c in enumerate(cities)], "id long, city string")
    addresses = {"5 Ha Noi Bai": "noi bai", "1 Hue, HA NOI": "ha noi", "Ha Noi, Hue 3": "hue", "Elsewhere": None, None: None}
    delivery = spark.createDataFrame([(i, i, a) for i, a in enumerate(addresses)], "id long, order_id long, shipping_address string")
    placed = spark.createDataFrame([(i, "Processing ") for i in range(len(addresses))], "id long, status string")
    lines = spark.createDataFrame([(i, i, 1) for i in range(len(addresses))], "order_id long, product_id long, quantity int")
    found = rebalance.demand_by_city(shop.replace(warehouses=warehouses, delivery=delivery, shop_orders=placed, order_detail=lines))
    assert {r.product_id: r.city for r in found.collect()} == {i: c for i, c in enumerate(addresses.values()) if c}


def test_an_empty_log_can_be_ingested(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["app_events"]).write.parquet(str(tmp_path / "in" / "app_events.parquet"))
    log = ingest.stream_event_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert log.count() == 0 and "late" in log.columns


def test_an_order_without_lines_costs_nothing(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    totals = pricing.order_totals(shop.replace(discount=shop.discount.withColumn("min_value_apply", F.lit(0).cast("decimal(10,2)")),
                                               order_detail=shop.order_detail.limit(0)))
    assert totals.filter("total_amount <> 0").count() == 0
