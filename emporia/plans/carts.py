"""Cart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import carts
from emporia.plans.publishing import publish_and_read
from emporia.session import checkpointed, stored
from emporia.sources.tables import Shop

# Moment at which the cart each customer sees is resolved.
RESOLVE_AS_OF = "2026-06-30 12:00:00"


def add_to_cart(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    result = checkpointed(carts.add_to_cart(shop))
    return publish_and_read(spark, "add_to_cart", result, source=root, shopping_cart=carts.cart_table(shop, result))


def cart_documents(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_documents(Shop(spark, root))


def replay_carts(spark: SparkSession, root: str) -> DataFrame:
    """Final live carts with their expiry, published as the live-cart table."""
    final = carts.final_carts(stored(carts.replay(Shop(spark, root)), "cart-log"))
    return publish_and_read(spark, "replay_carts", final, source=root)


def resolve_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return carts.resolve_at(carts.resolve_carts(shop, carts.replay(shop, RESOLVE_AS_OF)), RESOLVE_AS_OF)


def sync_carts(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    finals = carts.final_carts(stored(carts.replay(shop), "cart-log"))
    result = checkpointed(carts.sync_carts(shop, finals))
    written = finals.select(F.col("user_id").alias("customer_id"), "product_id",
                            (F.col("expires_at") - F.expr(f"INTERVAL {carts.CART_TTL_S} SECONDS")).alias("date"))
    table = carts.cart_table(shop, result.join(written, ["customer_id", "product_id"], "left"))
    return publish_and_read(spark, "sync_carts", result, source=root, shopping_cart=table)


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return carts.cart_abandonment(carts.replay(Shop(spark, root)))


def checkout_processing(spark: SparkSession, root: str) -> DataFrame:
    """Checkout verdicts; new orders and lines and the live carts after checkout are published."""
    shop = Shop(spark, root)
    folded = stored(carts.replay(shop), "cart-log")
    made = carts.checkout_orders(shop, folded)
    return publish_and_read(
        spark, "checkout_processing", carts.checkout_verdicts(shop, folded), source=root,
        shop_orders=shop.shop_orders.unionByName(made["new_orders"]),
        order_detail=shop.order_detail.unionByName(made["new_lines"]),
        live_carts=carts.final_carts(folded),
    )
