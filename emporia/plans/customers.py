"""Customer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import activity, customers, erasure, merging
from emporia.plans.publishing import publish_and_read
from emporia.session import checkpointed, new_run_dir
from emporia.sources.tables import Shop


# Update time of rows that a merge changes, and the day from which an order keeps a customer's data.
MERGED_AT = "2027-01-01 00:00:00"
ACTIVE_SINCE = "2026-01-01"


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(Shop(spark, root))


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return customers.linked_accounts(Shop(spark, root))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Shopping attempts; their number per day and stage is published with them."""
    attempts = activity.purchase_funnel(Shop(spark, root)).transform(checkpointed)
    return publish_and_read(spark, "purchase_funnel", attempts, source=root, per_day=activity.attempts_per_day(attempts))


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Store the summaries of all days, then count active users from them alone."""
    folder = f"{new_run_dir(spark, 'active_users')}/days"
    activity.summarise_days(Shop(spark, root), folder)
    return activity.rolling_active_users(Shop(spark, root), folder)


def merge_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share an email; publish the changed tables and which account went where."""
    out = merging.merge_accounts(Shop(spark, root), MERGED_AT)
    return publish_and_read(spark, "merge_accounts", out.pop("result"), source=root, **out)


def erase_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Erase who ordered nothing since ``ACTIVE_SINCE``; publish the erased tables and request log together."""
    shop = Shop(spark, root)
    out = erasure.erase_customers(shop, erasure.inactive_customers(shop, ACTIVE_SINCE))
    return publish_and_read(spark, "erase_inactive_customers", out.pop("result"), source=root, **out)
