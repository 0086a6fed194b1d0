"""Who the customers are and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import conform, norm
from emporia.session import checkpointed
from emporia.sources.tables import Shop


def cohort_retention(shop: Shop) -> DataFrame:
    """Customers and orders per month of first order and number of months since."""
    month = F.trunc("date", "month").alias("month")
    monthly = shop.shop_orders.groupBy("customer_id", month).agg(F.count("*").alias("orders"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    df = monthly.groupBy("cohort", later.alias("months_later")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"))
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return conform(df.withColumn("share", F.col("customers") / size),
                   "cohort date, months_later int, customers bigint, orders bigint, share double")


def linked_accounts(shop: Shop) -> DataFrame:
    """Groups of accounts connected by shared emails or customer addresses.

    Every shared value ties its accounts to the smallest of them, so a value
    that many accounts share gives as many links, not pairs. Each round then
    passes the smallest known id along the links and follows it one step
    further, until no account learns of a smaller one.
    """
    values = F.array(F.struct(F.lit("email").alias("kind"), norm("email").alias("value")),
                     F.struct(F.lit("address").alias("kind"), norm("customer.address").alias("value")))
    values = shop.accounts.select(F.col("id").alias("account_id"), F.explode(values).alias("v")).select("account_id", "v.*")
    values = values.filter("value <> ''")
    hubs = values.groupBy("kind", "value").agg(F.min("account_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    links = values.join(hubs, ["kind", "value"]).select("account_id", "hub").distinct()
    links = checkpointed(links.union(links.select("hub", "account_id")).distinct())

    groups, before = checkpointed(links.groupBy("account_id").agg(F.min("hub").alias("group_id"))), None
    while (total := groups.agg(F.sum(F.col("group_id").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        known = groups.select(F.col("account_id").alias("hub"), "group_id")
        near = links.join(known, "hub").groupBy("account_id").agg(F.min("group_id").alias("near"))
        further = groups.select(F.col("account_id").alias("near"), F.col("group_id").alias("further"))
        groups = checkpointed(near.join(further, "near").select("account_id", F.least("near", "further").alias("group_id")))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return conform(groups.join(sizes, "group_id"), "account_id bigint, group_id bigint, group_size bigint")


COHORT_RETENTION_SQL = """
WITH firsts AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(date)) AS DATE) AS cohort FROM shop_orders GROUP BY customer_id
), sizes AS (SELECT cohort, COUNT(*) AS size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, CAST(o.date AS DATE)) AS INTEGER) AS months_later,
       COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS orders, COUNT(DISTINCT customer_id) / ANY_VALUE(size) AS share
FROM shop_orders o JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY ALL
"""
