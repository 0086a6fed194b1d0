"""Deletes and key changes carried through the shop's foreign keys.

Each referential action becomes a join: cascades are semi/anti joins on the
deleted or changed keys, "set null" is a left join with ``when``, and a
restriction is a semi join that blocks the root before anything is
removed. Roots are decided first, so a blocked root deletes nothing even
when the block sits further down a cascade. The key sets are small next
to the tables, so the joins plan as broadcasts of the keys when they fit
and as shuffles when they do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import conform
from emporia.sources.tables import Shop


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("_root")).agg(F.count("*").alias(name))


def cascade_delete_accounts(shop: Shop, roots: DataFrame) -> dict[str, DataFrame]:
    """Delete accounts ``roots`` (column ``account_id``) with their dependants.

    Restrict: an account named by an order as customer (``has_orders``) or
    by a warehouse as manager (``manages_warehouse``) is kept. Cascade: its
    reviews and stored cart rows go. Set null: orders it handled lose their
    employee.
    """
    roots = roots.select(F.col("account_id").alias("_root")).distinct()
    as_customer = shop.shop_orders.select(F.col("customer_id").alias("_root")).distinct().withColumn("_o", F.lit(True))
    as_manager = shop.warehouses.select(F.col("manager_id").alias("_root")).distinct().withColumn("_m", F.lit(True))
    verdict = roots.join(as_customer, "_root", "left").join(as_manager, "_root", "left").withColumn(
        "reason", F.when(F.col("_o"), "has_orders").when(F.col("_m"), "manages_warehouse"))
    free = verdict.filter(F.col("reason").isNull()).select("_root")

    reviews_gone = shop.reviews.join(free, shop.reviews.customer_id == free._root, "left_semi")
    carts_gone = shop.shopping_cart.join(free, shop.shopping_cart.customer_id == free._root, "left_semi")
    unassigned = shop.shop_orders.join(free, shop.shop_orders.employee_id == free._root, "left_semi")

    result = (verdict.join(_count_by(reviews_gone, "customer_id", "reviews_deleted"), "_root", "left")
              .join(_count_by(carts_gone, "customer_id", "cart_rows_deleted"), "_root", "left")
              .join(_count_by(unassigned, "employee_id", "orders_unassigned"), "_root", "left")
              .select(F.col("_root").alias("account_id"), F.col("reason").isNotNull().alias("blocked"), "reason",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in
                        ("reviews_deleted", "cart_rows_deleted", "orders_unassigned")]))

    orders = shop.shop_orders
    gone_emp = free.withColumnRenamed("_root", "_emp").withColumn("_gone", F.lit(True))
    orders_after = (orders.join(gone_emp, orders.employee_id == gone_emp._emp, "left")
                    .withColumn("employee_id", F.when(F.col("_gone"), F.lit(None).cast("bigint"))
                                .otherwise(F.col("employee_id")))
                    .select(*orders.columns))
    return {
        "result": conform(result, "account_id bigint, blocked boolean, reason string, reviews_deleted bigint, "
                                  "cart_rows_deleted bigint, orders_unassigned bigint"),
        "accounts": shop.raw("accounts").join(free, F.col("id") == free._root, "left_anti"),
        "reviews": shop.reviews.join(free, shop.reviews.customer_id == free._root, "left_anti"),
        "shopping_cart": shop.shopping_cart.join(free, shop.shopping_cart.customer_id == free._root, "left_anti"),
        "shop_orders": orders_after,
    }


def cascade_delete_orders(shop: Shop, roots: DataFrame) -> dict[str, DataFrame]:
    """Delete orders ``roots`` (column ``order_id``); any bill blocks (``has_bill``).

    Lines and shipments of a deleted order cascade; stock is not restored.
    """
    roots = roots.select(F.col("order_id").alias("_root")).distinct()
    billed = shop.bill.select(F.col("order_id").alias("_root")).distinct().withColumn("_b", F.lit(True))
    verdict = roots.join(billed, "_root", "left").withColumn("reason", F.when(F.col("_b"), "has_bill"))
    free = verdict.filter(F.col("reason").isNull()).select("_root")
    lines_gone = shop.order_detail.join(free, shop.order_detail.order_id == free._root, "left_semi")
    ships_gone = shop.delivery.join(free, shop.delivery.order_id == free._root, "left_semi")
    result = (verdict.join(_count_by(lines_gone, "order_id", "lines_deleted"), "_root", "left")
              .join(_count_by(ships_gone, "order_id", "deliveries_deleted"), "_root", "left")
              .select(F.col("_root").alias("order_id"), F.col("reason").isNotNull().alias("blocked"), "reason",
                      F.coalesce("lines_deleted", F.lit(0)).alias("lines_deleted"),
                      F.coalesce("deliveries_deleted", F.lit(0)).alias("deliveries_deleted")))
    return {
        "result": conform(result, "order_id bigint, blocked boolean, reason string, lines_deleted bigint, "
                                  "deliveries_deleted bigint"),
        "shop_orders": shop.shop_orders.join(free, F.col("id") == free._root, "left_anti"),
        "order_detail": shop.order_detail.join(free, shop.order_detail.order_id == free._root, "left_anti"),
        "delivery": shop.delivery.join(free, shop.delivery.order_id == free._root, "left_anti"),
    }


def cascade_rekey_products(shop: Shop, mapping: DataFrame) -> dict[str, DataFrame]:
    """Give products new ids (``mapping``: ``old_id, new_id``) and carry the change.

    Cascade to stock rows, reviews and stored carts; set null on order lines.
    Rows naming products outside the mapping are untouched.
    """
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    out: dict[str, DataFrame] = {}
    counts = []

    def rekey(name: str, col: str, action: str) -> None:
        df = shop.table(name)
        j = df.join(m, df[col] == m._old, "left")
        hit = F.col("_new").isNotNull()
        new_val = F.col("_new") if action == "cascade" else F.lit(None).cast("bigint")
        out[name] = j.withColumn(col, F.when(hit, new_val).otherwise(F.col(col))).select(*df.columns)
        counts.append(j.agg(
            F.count_if(hit & F.lit(action == "cascade")).alias("rows_rekeyed"),
            F.count_if(hit & F.lit(action == "set_null")).alias("rows_nulled"),
        ).withColumn("table_name", F.lit(name)))

    rekey("products", "id", "cascade")
    rekey("product_storage", "product_id", "cascade")
    rekey("order_detail", "product_id", "set_null")
    rekey("reviews", "product_id", "cascade")
    rekey("shopping_cart", "product_id", "cascade")
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    out["result"] = conform(result, "table_name string, rows_rekeyed bigint, rows_nulled bigint")
    return out
