"""Merge customer accounts that share an email address, with everything that refers to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import conform, norm
from emporia.functions.defaults import UPDATE_TIMES, restamped
from emporia.session import checkpointed
from emporia.sources.tables import SCHEMAS, Shop

ONLY_CUSTOMER = "customer IS NOT NULL AND employee IS NULL AND admin IS NULL"
#: References to accounts whose rows all stay.
REFERENCES = {"shop_orders": ["customer_id", "employee_id"], "warehouses": ["manager_id"]}
#: Tables in which a customer holds each product once, and the name of their count of dropped rows.
HELD_ONCE = {"reviews": "reviews_dropped", "shopping_cart": "cart_rows_dropped", "wish_list": "wishes_dropped"}


def _follow(df: DataFrame, column: str, removed: DataFrame) -> DataFrame:
    """``df`` with ``column`` pointing at survivors, and ``moved_<column>`` where it changed."""
    to = removed.select(F.col("account_id").alias(column), F.col("survivor_id").alias("_to"))
    df = df.join(to, column, "left").withColumn(f"moved_{column}", F.col("_to").isNotNull())
    return df.withColumn(column, F.coalesce("_to", column)).drop("_to")


def _held_by_survivors(df: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of all merged accounts under their survivor, with ``moved`` and ``dropped``.

    Of several rows for a product, the one with the latest date (if the table
    has dates) and then the highest id stays. Rows without a product all stay.
    """
    owner = members.select(F.col("account_id").alias("customer_id"), "survivor_id")
    rows = df.join(owner, "customer_id").withColumn("moved", F.col("customer_id") != F.col("survivor_id"))
    rows = rows.drop("customer_id").withColumnRenamed("survivor_id", "customer_id")
    latest = [F.desc(c) for c in ("date", "id") if c in df.columns]
    place = F.row_number().over(Window.partitionBy("customer_id", "product_id").orderBy(*latest))
    return rows.withColumn("_place", place).withColumn("dropped", F.col("product_id").isNotNull() & (F.col("_place") > 1)).drop("_place")


def merge_accounts(shop: Shop, as_of: str) -> dict[str, DataFrame]:
    """Merge accounts that are only customers and share an email (trimmed, case-blind) into the one with the lowest id.

    ``result`` has one row per surviving account. The other frames are the
    changed tables and ``merged_accounts``, which says where each removed
    account went. A survivor's profile gets the loyalty points of all; of the
    rows that keep an update time, exactly the moved reviews and cart rows get
    ``as_of``. Merging the changed tables again changes nothing.
    """
    accounts = shop.accounts
    customers = accounts.filter(ONLY_CUSTOMER).select(
        F.col("id").alias("account_id"), norm("email").alias("email"), F.coalesce("customer.loyalty_points", F.lit(0)).alias("points"))
    customers = customers.filter("email <> ''")
    shared = customers.groupBy("email").agg(F.min("account_id").alias("survivor_id"), (F.count("*") - 1).alias("merged"),
                                            F.sum("points").alias("loyalty_points")).filter("merged > 0")
    members = checkpointed(customers.join(shared.select("email", "survivor_id"), "email").select("account_id", "survivor_id"))
    removed = members.filter("account_id <> survivor_id")
    result = survivors = checkpointed(shared.drop("email"))

    out = {"merged_accounts": removed}
    for name, columns in REFERENCES.items():
        df = shop.table(name)
        for column in columns:
            df = _follow(df, column, removed)
        if name == "shop_orders":
            moved = df.filter("moved_customer_id").groupBy(F.col("customer_id").alias("survivor_id")).agg(F.count("*").alias("orders_moved"))
            result = result.join(moved, "survivor_id", "left")
        out[name] = conform(df, SCHEMAS[name])
    for name, count in HELD_ONCE.items():
        df = shop.table(name)
        theirs = _held_by_survivors(df, members)
        dropped = theirs.filter("dropped").groupBy(F.col("customer_id").alias("survivor_id")).agg(F.count("*").alias(count))
        result = result.join(dropped, "survivor_id", "left")
        kept = theirs.filter("NOT dropped")
        if name in UPDATE_TIMES:
            kept = restamped(kept, name, F.col("moved"), as_of)
        others = df.join(members, df.customer_id == members.account_id, "left_anti")
        out[name] = others.unionByName(kept.select(*df.columns))

    points = survivors.select(F.col("survivor_id").alias("id"), F.col("loyalty_points").alias("_points"))
    profile = F.when(F.col("_points").isNotNull(), F.col("customer").withField("loyalty_points", F.col("_points"))).otherwise(F.col("customer"))
    left = accounts.join(removed, accounts.id == removed.account_id, "left_anti").join(points, "id", "left")
    out["accounts"] = conform(left.withColumn("customer", profile), SCHEMAS["accounts"])
    result = conform(result.na.fill(0), "survivor_id bigint, merged bigint, orders_moved bigint, reviews_dropped bigint, "
                                        "cart_rows_dropped bigint, wishes_dropped bigint, loyalty_points bigint")
    return out | {"result": result}


MERGE_ACCOUNTS_SQL = """
WITH customers AS (
  SELECT DISTINCT id, lower(trim(email)) AS email, coalesce(customer.loyalty_points, 0) AS points FROM accounts
  WHERE customer IS NOT NULL AND employee IS NULL AND admin IS NULL AND trim(email) <> ''
), members AS (
  SELECT id, points, min(id) OVER (PARTITION BY email) AS survivor_id FROM customers
  QUALIFY count(*) OVER (PARTITION BY email) > 1
), survivors AS (
  SELECT survivor_id, count(*) - 1 AS merged, CAST(sum(points) AS BIGINT) AS loyalty_points FROM members GROUP BY survivor_id
), held AS (
  SELECT 'r' AS kind, customer_id, product_id FROM reviews UNION ALL SELECT 'c', customer_id, product_id FROM shopping_cart
  UNION ALL SELECT 'w', customer_id, product_id FROM wish_list
), dropped AS (
  SELECT survivor_id, kind, count(product_id) - count(DISTINCT product_id) AS n
  FROM held JOIN members ON customer_id = id GROUP BY survivor_id, kind
)
SELECT survivor_id, merged,
       (SELECT count(*) FROM shop_orders JOIN members m ON customer_id = m.id WHERE m.survivor_id = s.survivor_id AND m.id <> m.survivor_id),
       coalesce((SELECT n FROM dropped d WHERE d.survivor_id = s.survivor_id AND kind = 'r'), 0),
       coalesce((SELECT n FROM dropped d WHERE d.survivor_id = s.survivor_id AND kind = 'c'), 0),
       coalesce((SELECT n FROM dropped d WHERE d.survivor_id = s.survivor_id AND kind = 'w'), 0),
       loyalty_points
FROM survivors s
"""
