"""View jobs over the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import views
from emporia.sources.tables import Shop


def order_full_info(spark: SparkSession, root: str) -> DataFrame:
    return views.order_full_info(Shop(spark, root))


def product_inventory(spark: SparkSession, root: str) -> DataFrame:
    return views.product_inventory(Shop(spark, root))


def product_reviews(spark: SparkSession, root: str) -> DataFrame:
    return views.product_reviews(Shop(spark, root))


def customer_info(spark: SparkSession, root: str) -> DataFrame:
    return views.customer_info(Shop(spark, root))


def bill_summary(spark: SparkSession, root: str) -> DataFrame:
    return views.bill_summary(Shop(spark, root))


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return views.staff_directory(Shop(spark, root))
