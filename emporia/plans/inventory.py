"""Stock check, quote and allocation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import forecast, inventory, rebalance, shipping
from emporia.plans.publishing import publish_and_read
from emporia.sources.tables import Shop


def check_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.check_inventory(Shop(spark, root))


def quote_items(spark: SparkSession, root: str) -> DataFrame:
    return inventory.quote_items(Shop(spark, root))


def allocate_demand(spark: SparkSession, root: str) -> DataFrame:
    return inventory.allocate_demand(Shop(spark, root))


def stock_coverage(spark: SparkSession, root: str) -> DataFrame:
    return inventory.stock_coverage(Shop(spark, root))


def warehouse_rebalance(spark: SparkSession, root: str) -> DataFrame:
    return rebalance.warehouse_rebalance(Shop(spark, root))


def allocate_order_lines(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    out = inventory.allocate_order_lines(shop)
    return publish_and_read(
        spark, "allocate_order_lines", out["result"],
        picks=out["picks"], shortfall=out["shortfall"],
        product_storage=inventory.stock_table_after(shop.product_storage, out["stock"]),
    )


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.demand_forecast(Shop(spark, root))


def ship_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Shipments of open orders, published with the stock left and what orders still lack."""
    out = shipping.ship_open_orders(Shop(spark, root))
    return publish_and_read(spark, "ship_open_orders", out.pop("result"), source=root, **out)
