"""Retire parts of the catalog and move a shop to new keys, carried through all foreign keys at once.

Both jobs decide first which parent keys are affected and then visit every
table once: a table's rows are joined with the affected keys of the parents
that it names, so no table waits for another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import as_of_ts, conform
from emporia.sources.tables import Shop

#: Per table: references whose rows go with their parent, and references that are emptied.
RETIRED = {
    "categories": ({"id": "categories"}, {}),
    "products": ({"id": "products"}, {}),
    "discount": ({"id": "discount"}, {}),
    "warehouses": ({"id": "warehouses"}, {}),
    "product_storage": ({"product_id": "products", "storage_id": "warehouses"}, {}),
    "reviews": ({"product_id": "products"}, {}),
    "shopping_cart": ({"product_id": "products"}, {}),
    "wish_list": ({"product_id": "products"}, {}),
    "shop_orders": ({}, {"discount_order_id": "discount"}),
    "order_detail": ({}, {"product_id": "products", "discount_product_id": "discount"}),
    "delivery": ({}, {"delivery_discount": "discount"}),
}

#: Per table: references that follow a changed key, and references that are emptied by it.
REKEYED = {
    "shop_orders": ({"employee_id": "accounts"}, {"discount_order_id": "discount"}),
    "order_detail": ({"order_id": "shop_orders"}, {"discount_product_id": "discount"}),
    "bill": ({"order_id": "shop_orders"}, {}),
    "delivery": ({"order_id": "shop_orders", "delivery_discount": "discount"}, {}),
    "product_storage": ({"storage_id": "warehouses"}, {}),
    "reviews": ({"customer_id": "accounts"}, {}),
    "shopping_cart": ({"customer_id": "accounts"}, {}),
    "wish_list": ({"customer_id": "accounts"}, {}),
}


def _keys(df: DataFrame, column: str = "id") -> DataFrame:
    return df.select(F.col(column).alias("key")).filter("key IS NOT NULL").distinct()


def _marked(df: DataFrame, parents: dict[str, str], keys: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``hit_<column>``, true where the column names one of its parent's ``keys``."""
    for column, parent in parents.items():
        found = keys[parent].select(F.col("key").alias(f"key_{column}"))
        df = df.join(found, df[column] == found[f"key_{column}"], "left").withColumn(
            f"hit_{column}", F.col(f"key_{column}").isNotNull()).drop(f"key_{column}")
    return df


def retired_keys(shop: Shop, expired_before: str = "2026-01-01") -> dict[str, DataFrame]:
    """Keys to delete per parent table.

    They are the category with the fewest products (but at least one), products
    without stock, coupons that ended before ``expired_before`` and the warehouse
    of least capacity, the lowest id on ties, with the products and
    coupons of that category.
    """
    filled = _keys(shop.categories).join(
        shop.products.groupBy(F.col("category_id").alias("key")).agg(F.count("*").alias("n")), "key")
    category = filled.orderBy("n", "key").limit(1).select("key")
    warehouse = shop.warehouses.orderBy(F.col("capacity").asc_nulls_last(), "id").limit(1)
    stocked = _keys(shop.product_storage.filter("inventory > 0"), "product_id")

    def of_category(name: str) -> DataFrame:
        df = shop.table(name)
        return _keys(df.join(category, df.category_id == category.key, "left_semi"))

    unstocked = _keys(shop.products).join(stocked, "key", "left_anti")
    expired = _keys(shop.discount.filter(F.col("end_date") < as_of_ts(expired_before)))
    return {
        "categories": category,
        "products": unstocked.union(of_category("products")).distinct(),
        "discount": expired.union(of_category("discount")).distinct(),
        "warehouses": _keys(warehouse),
    }


def retire_catalog(shop: Shop, gone: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Delete the keys ``gone`` (per parent table, column ``key``) with every dependent row and reference.

    ``result`` has one row per table: rows deleted, references emptied, rows
    left. References that pointed nowhere before stay as they are.
    """
    out, counts = {}, []
    for name, (cascade, nulled) in RETIRED.items():
        df = shop.table(name)
        marked = _marked(df, cascade | nulled, gone)
        deleted = reduce(lambda a, b: a | b, [F.col(f"hit_{c}") for c in cascade], F.lit(False))
        emptied = reduce(lambda a, b: a + b, [F.col(f"hit_{c}").cast("bigint") for c in nulled], F.lit(0))
        counts.append(marked.agg(F.count_if(deleted).alias("rows_deleted"), F.coalesce(F.sum(emptied), F.lit(0)).alias("refs_nulled"),
                                 F.count_if(~deleted).alias("rows_left")).withColumn("table_name", F.lit(name)))
        out[name] = marked.filter(~deleted).select(
            *[F.when(~F.col(f"hit_{c}"), F.col(c)).alias(c) if c in nulled else c for c in df.columns])
    result = reduce(DataFrame.unionByName, counts)
    return out | {"result": conform(result, "table_name string, rows_deleted bigint, refs_nulled bigint, rows_left bigint")}


def rekey_shop(shop: Shop, offset: int = 10**15) -> dict[str, DataFrame]:
    """Raise the ids of all accounts, orders, coupons and warehouses by ``offset``.

    An account that an order names as customer (``has_orders``) or a warehouse
    as manager (``manages_warehouse``) keeps its id and is listed in
    ``blocked_accounts``. ``result`` counts, per key and reference column, the
    values that changed, were emptied, or stayed. References to unknown rows
    and to blocked accounts stay.
    """
    customers = _keys(shop.shop_orders, "customer_id").withColumn("reason", F.lit("has_orders"))
    managers = _keys(shop.warehouses, "manager_id").withColumn("reason", F.lit("manages_warehouse"))
    named = customers.union(managers).groupBy("key").agg(F.min("reason").alias("reason"))
    blocked = _keys(shop.accounts).join(named, "key")
    moved = {name: _keys(shop.table(name)) for name in ("shop_orders", "discount", "warehouses")}
    moved["accounts"] = _keys(shop.accounts).join(named, "key", "left_anti")

    out, counts = {"blocked_accounts": blocked.select(F.col("key").alias("account_id"), "reason")}, []
    for name in ("accounts", "discount", "warehouses", *REKEYED):
        df = shop.table(name)
        follow, nulled = REKEYED.get(name, ({}, {}))
        if name == "accounts":
            follow = {"id": "accounts"}
        marked = _marked(df, follow | nulled, moved)
        if name in ("shop_orders", "discount", "warehouses"):
            # Every key of these tables moves, so there is nothing to look up.
            marked, follow = marked.withColumn("hit_id", F.col("id").isNotNull()), {"id": name, **follow}
        columns = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(f"hit_{c}") & F.lit(c in follow)).alias("changed"),
                            F.count_if(F.col(f"hit_{c}") & F.lit(c in nulled)).alias("nulled"),
                            F.count_if(F.col(c).isNotNull() & ~F.col(f"hit_{c}")).alias("kept")) for c in follow | nulled]
        counts.append(marked.agg(F.array(*columns).alias("found")).select(F.lit(name).alias("table_name"), F.inline("found")))
        value = {c: F.when(F.col(f"hit_{c}"), F.col(c) + F.lit(offset) if c in follow else None).otherwise(F.col(c)).alias(c)
                 for c in follow | nulled}
        out[name] = marked.select(*[value.get(c, F.col(c)) for c in df.columns])
    result = reduce(DataFrame.unionByName, counts)
    return out | {"result": conform(result, "table_name string, column_name string, changed bigint, nulled bigint, kept bigint")}


RETIRE_CATALOG_SQL = """
WITH cat AS (SELECT c.id FROM (SELECT DISTINCT id FROM categories) c JOIN products p ON p.category_id = c.id GROUP BY c.id ORDER BY count(*), c.id LIMIT 1),
p AS (SELECT id FROM products WHERE category_id IN (FROM cat)
      OR id NOT IN (SELECT product_id FROM product_storage WHERE inventory > 0 AND product_id IS NOT NULL)),
d AS (SELECT id FROM discount WHERE category_id IN (FROM cat) OR end_date < '2026-01-01'),
w AS (SELECT id FROM warehouses ORDER BY capacity NULLS LAST, id LIMIT 1)
SELECT 'categories' AS table_name, count(*) FILTER (id IN (FROM cat)) AS rows_deleted, 0::BIGINT AS refs_nulled,
       count(*) FILTER (id NOT IN (FROM cat)) AS rows_left FROM categories
UNION ALL SELECT 'products', count(*) FILTER (id IN (FROM p)), 0, count(*) FILTER (id NOT IN (FROM p)) FROM products
UNION ALL SELECT 'discount', count(*) FILTER (id IN (FROM d)), 0, count(*) FILTER (id NOT IN (FROM d)) FROM discount
UNION ALL SELECT 'warehouses', count(*) FILTER (id IN (FROM w)), 0, count(*) FILTER (id NOT IN (FROM w)) FROM warehouses
UNION ALL SELECT 'product_storage', count(*) FILTER (g), 0, count(*) FILTER (NOT g)
  FROM (SELECT coalesce(product_id IN (FROM p), false) OR coalesce(storage_id IN (FROM w), false) AS g FROM product_storage)
UNION ALL SELECT 'reviews', count(*) FILTER (g), 0, count(*) FILTER (NOT g) FROM (SELECT coalesce(product_id IN (FROM p), false) AS g FROM reviews)
UNION ALL SELECT 'shopping_cart', count(*) FILTER (g), 0, count(*) FILTER (NOT g) FROM (SELECT coalesce(product_id IN (FROM p), false) AS g FROM shopping_cart)
UNION ALL SELECT 'wish_list', count(*) FILTER (g), 0, count(*) FILTER (NOT g) FROM (SELECT coalesce(product_id IN (FROM p), false) AS g FROM wish_list)
UNION ALL SELECT 'shop_orders', 0, count(*) FILTER (discount_order_id IN (FROM d)), count(*) FROM shop_orders
UNION ALL SELECT 'order_detail', 0, count(*) FILTER (product_id IN (FROM p)) + count(*) FILTER (discount_product_id IN (FROM d)), count(*) FROM order_detail
UNION ALL SELECT 'delivery', 0, count(*) FILTER (delivery_discount IN (FROM d)), count(*) FROM delivery
"""
