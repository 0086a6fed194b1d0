"""The demand forecast beats last year's sales, and later orders do not change it."""

from datetime import date

from pyspark.sql import functions as F

from emporia.operators.forecast import demand_forecast
from emporia.sources.tables import Shop


def test_forecast_beats_repeating_last_year(spark, sf_root):
    shop = Shop(spark, sf_root)
    plan = {(r.product_id, r.week): r.units for r in demand_forecast(shop).collect()}
    assert len(plan) == 8 * shop.products.count()
    assert min(plan.values()) >= 0
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), F.expr("cast(date_trunc('week', date) AS date)").alias("week"))
    sold = {(r.product_id, r.week): r.units for r in shop.order_detail.filter("quantity > 0").join(orders, "order_id")
            .groupBy("product_id", "week").agg(F.sum("quantity").alias("units")).collect()}
    last_year = {(p, w): sold.get((p, date.fromordinal(w.toordinal() - 364)), 0) for p, w in plan}

    def error(guess):
        return sum((guess[k] - sold.get(k, 0)) ** 2 for k in plan)

    assert error(plan) <= 0.8 * error(last_year)


def test_later_orders_change_nothing(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    past = shop.replace(shop_orders=shop.shop_orders.filter("date < '2026-11-02'"))
    assert sorted(demand_forecast(shop).collect()) == sorted(demand_forecast(past).collect())


def test_shop_without_sales_gets_zeros(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    rows = demand_forecast(shop.replace(order_detail=shop.order_detail.limit(0))).collect()
    assert len(rows) == 8 * shop.products.count() and {r.units for r in rows} == {0.0}
