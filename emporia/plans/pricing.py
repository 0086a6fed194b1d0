"""Pricing, coupon and order-total jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.functions.columns import conform
from emporia.operators import pricing
from emporia.plans.publishing import publish_and_read
from emporia.sources.tables import Shop

# Moment at which coupon validity is reported.
VALID_DISCOUNTS_AS_OF = "2026-06-30 12:00:00"


def valid_discounts(spark: SparkSession, root: str) -> DataFrame:
    return pricing.valid_discounts(Shop(spark, root), VALID_DISCOUNTS_AS_OF)


def product_discount(spark: SparkSession, root: str) -> DataFrame:
    return pricing.product_discount(Shop(spark, root))


def order_discount(spark: SparkSession, root: str) -> DataFrame:
    return pricing.order_discount(Shop(spark, root))


def delivery_discount(spark: SparkSession, root: str) -> DataFrame:
    return pricing.delivery_discount(Shop(spark, root))


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    return pricing.loyalty_points(Shop(spark, root))


def stamp_unit_price(spark: SparkSession, root: str) -> DataFrame:
    return pricing.stamp_unit_price(Shop(spark, root))


def line_subtotals(spark: SparkSession, root: str) -> DataFrame:
    return conform(pricing.line_subtotals(Shop(spark, root)),
                   "line_id bigint, order_id bigint, unit_price decimal(10,2), discount decimal(10,2), "
                   "subtotal decimal(15,2)")


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    result = conform(pricing.order_totals(shop), pricing.ORDER_TOTAL_COLUMNS)
    return publish_and_read(spark, "order_totals", result, shop_orders=pricing.orders_with_totals(shop))


def stored_total_drift(spark: SparkSession, root: str) -> DataFrame:
    return pricing.stored_total_drift(Shop(spark, root))


def order_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    return pricing.order_coupon_usage(Shop(spark, root))


def delivery_coupon_usage(spark: SparkSession, root: str) -> DataFrame:
    return pricing.delivery_coupon_usage(Shop(spark, root))


def coupon_redemptions(spark: SparkSession, root: str) -> DataFrame:
    return pricing.coupon_redemptions(Shop(spark, root))


def refresh_with_changes(spark: SparkSession, root: str, line_changes: DataFrame) -> DataFrame:
    """Apply ``line_changes`` and publish the changed lines and touched orders."""
    shop = Shop(spark, root)
    result = pricing.refresh_order_totals(shop, line_changes)
    return publish_and_read(
        spark, "refresh_order_totals", result,
        order_detail=pricing.apply_line_changes(shop.order_detail, line_changes),
        shop_orders=pricing.replace_order_totals(shop.shop_orders, result),
    )
