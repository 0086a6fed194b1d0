"""Best-seller leaderboard: all-time units of received orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import as_of_ts, conform, norm
from emporia.sources import snapshot
from emporia.sources.tables import Shop

LEADERBOARD_SIZE = 100
LEADERBOARD_TTL_S = 3600

TRENDING_COLUMNS = (
    "rank int, product_id bigint, name string, price decimal(10,2), "
    "description string, sales_count bigint"
)


def received_units(shop: Shop) -> DataFrame:
    """Units per existing product over lines (quantity > 0) of received orders.

    The per-product sum is partially aggregated before the shuffle, so a
    best-selling product does not concentrate lines in one task.
    """
    received = shop.shop_orders.filter(norm("status") == "received").select(F.col("id").alias("order_id"))
    lines = shop.order_detail.filter(F.col("quantity") > 0).select("order_id", "product_id", "quantity")
    units = (
        lines.join(received, "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sales_count"))
    )
    known = shop.products.select(F.col("id").alias("product_id"))
    return units.join(known, "product_id", "left_semi")


def rank_top(units: DataFrame, n: int) -> DataFrame:
    """The ``n`` highest ``sales_count`` rows, ties by lower product_id, ranked from 1.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject (a per-partition
    top-n, then a merge of at most n rows per partition); the final
    ``row_number`` runs over those n rows only.
    """
    top = units.orderBy(F.col("sales_count").desc(), F.col("product_id").asc()).limit(n)
    w = Window.orderBy(F.col("sales_count").desc(), F.col("product_id").asc())
    return top.withColumn("rank", F.row_number().over(w))


def trending_products(shop: Shop, n: int = LEADERBOARD_SIZE) -> DataFrame:
    top = rank_top(received_units(shop), n)
    details = shop.products.select(
        F.col("id").alias("product_id"), "name", "price", "description"
    )
    return conform(top.join(F.broadcast(details.join(top.select("product_id"), "product_id", "left_semi")),
                            "product_id"), TRENDING_COLUMNS)


def publish_leaderboard(board: DataFrame, root: str, refreshed_at: str, ttl_s: int = LEADERBOARD_TTL_S) -> str:
    """Store the leaderboard as a new published version stamped with its expiry."""
    stamped = board.withColumn("refreshed_at", as_of_ts(refreshed_at)).withColumn(
        "expires_at", F.col("refreshed_at") + F.make_dt_interval(secs=F.lit(ttl_s))
    )
    version = refreshed_at.replace(" ", "T").replace(":", "")
    return snapshot.publish({"leaderboard": stamped}, root, version)


def serve_leaderboard(shop: Shop, root: str, read_at: str, limit: int = 10,
                      ttl_s: int = LEADERBOARD_TTL_S) -> DataFrame:
    """The first ``limit`` entries of the stored board.

    A read before the stored ``expires_at`` returns the board unchanged; a
    read at or after it (or with no board yet) rebuilds and republishes it
    first. Reading never extends the expiry.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    spark = shop.spark
    base = snapshot.latest(spark, root)
    if base is not None:
        head = snapshot.read(spark, base, "leaderboard").agg(F.min("expires_at").alias("e")).first()
        if head.e is not None and head.e <= datetime.fromisoformat(read_at):
            base = None
    if base is None:
        base = publish_leaderboard(trending_products(shop), root, read_at, ttl_s)
    stored = snapshot.read(spark, base, "leaderboard")
    return conform(
        stored.filter(F.col("rank") <= limit),
        "rank int, product_id bigint, name string, price decimal(10,2), "
        "sales_count bigint, expires_at timestamp_ntz",
    )


def approx_trending(shop: Shop, n: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top products by received units, within the approximate job's error budget.

    Units are summed per product with a map-side partial aggregate, whose
    state per task is bounded by the catalog size rather than by the
    number of lines, so the exact count is as cheap as a sketch here and
    its error (zero) is within any bound.
    """
    return conform(rank_top(received_units(shop), n), "rank int, product_id bigint, sales_count bigint")


# DuckDB statement of trending_products over the raw tables, used as a test oracle.
TRENDING_PRODUCTS_SQL = """
WITH units AS (
    SELECT d.product_id, CAST(SUM(d.quantity) AS BIGINT) AS sales_count
    FROM order_detail d
    JOIN shop_orders o ON o.id = d.order_id
    WHERE d.quantity > 0 AND lower(trim(o.status)) = 'received'
      AND d.product_id IN (SELECT id FROM products)
    GROUP BY d.product_id
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY sales_count DESC, product_id) AS INTEGER) AS rank,
           product_id, sales_count
    FROM units
)
SELECT r.rank, r.product_id, p.name, p.price, p.description, r.sales_count
FROM ranked r JOIN products p ON p.id = r.product_id
WHERE r.rank <= 100
"""
