"""Report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import reports, survival
from emporia.sources.tables import Shop


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_report(Shop(spark, root))


def customer_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_report(Shop(spark, root))


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_report(Shop(spark, root))


def delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.delivery_performance(Shop(spark, root))


def bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.bill_reconciliation(Shop(spark, root))


def coupon_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    return reports.coupon_effectiveness(Shop(spark, root))


def delivery_promise(spark: SparkSession, root: str) -> DataFrame:
    return survival.delivery_promise(Shop(spark, root), "2027-01-01")
