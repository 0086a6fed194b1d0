"""Cascade jobs: delete or re-key a given set of roots and publish the survivors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import cascade, retirement
from emporia.plans.publishing import publish_and_read
from emporia.sources.tables import Shop


def delete_accounts(spark: SparkSession, root: str, roots: DataFrame) -> DataFrame:
    out = cascade.cascade_delete_accounts(Shop(spark, root), roots)
    return publish_and_read(spark, "cascade_delete_accounts", out.pop("result"), **out)


def delete_orders(spark: SparkSession, root: str, roots: DataFrame) -> DataFrame:
    out = cascade.cascade_delete_orders(Shop(spark, root), roots)
    return publish_and_read(spark, "cascade_delete_orders", out.pop("result"), **out)


def rekey_products(spark: SparkSession, root: str, mapping: DataFrame) -> DataFrame:
    out = cascade.cascade_rekey_products(Shop(spark, root), mapping)
    return publish_and_read(spark, "cascade_rekey_products", out.pop("result"), **out)


def retire_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Delete what the shop no longer sells, uses or accepts, and publish the surviving tables."""
    shop = Shop(spark, root)
    out = retirement.retire_catalog(shop, retirement.retired_keys(shop))
    return publish_and_read(spark, "retire_catalog", out.pop("result"), source=root, **out)


def rekey_shop(spark: SparkSession, root: str) -> DataFrame:
    """Move the shop to a key range of its own, so that it can be merged with another one."""
    out = retirement.rekey_shop(Shop(spark, root))
    return publish_and_read(spark, "rekey_shop", out.pop("result"), source=root, **out)
