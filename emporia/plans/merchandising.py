"""Listing and offer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import merchandising, recommendations
from emporia.plans.pricing import VALID_DISCOUNTS_AS_OF
from emporia.plans.publishing import publish_and_read
from emporia.session import checkpointed
from emporia.sources.tables import Shop


# Recommendations use what was known at the first moment; what interest is worth is learned from the quarter before it.
RECOMMEND_AS_OF = "2026-10-01"
LEARN_FROM = "2026-07-01"


def storefront_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the listing, and the products set aside with their reason; return both in one table."""
    result = checkpointed(merchandising.storefront_catalog(Shop(spark, root)))
    return publish_and_read(spark, "storefront_catalog", result, listing=result.filter("reason IS NULL").drop("reason"),
                            set_aside=result.filter("reason IS NOT NULL"))


def wish_list_offers(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.wish_list_offers(Shop(spark, root), VALID_DISCOUNTS_AS_OF)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return merchandising.bought_together(Shop(spark, root))


def product_bundles(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.product_bundles(Shop(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.product_recommendations(Shop(spark, root), RECOMMEND_AS_OF, LEARN_FROM)
