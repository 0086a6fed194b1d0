"""What the shop shows and offers: its listing, wished products on offer, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import CATEGORY_COUPON, as_of_ts, conform
from emporia.functions.coupons import of_type, valid_at
from emporia.operators.inventory import stock_rows
from emporia.operators.orders import product_rating_summary
from emporia.sources.tables import Shop


def stock_on_hand(shop: Shop) -> DataFrame:
    """Units that can be sold per product; products without stock rows are absent."""
    return stock_rows(shop).groupBy("product_id").agg(F.sum("inventory").alias("stock"))


def storefront_catalog(shop: Shop) -> DataFrame:
    """Every product with category, stock and rating, and the reason if it cannot be listed."""
    products = shop.products.select(F.col("id").alias("product_id"), F.trim("name").alias("name"), "category_id", "price")
    categories = shop.categories.select(F.col("id").alias("category_id"), F.trim("name").alias("category"), F.lit(True).alias("known"))
    df = (products.join(categories, "category_id", "left").join(stock_on_hand(shop), "product_id", "left")
          .join(product_rating_summary(shop), "product_id", "left")
          .withColumns({"stock": F.coalesce("stock", F.lit(0)), "n_reviews": F.coalesce("n_reviews", F.lit(0))}))
    reason = (F.when(F.col("known").isNull(), "unknown_category").when(F.col("price") <= 0, "bad_price")
              .when(F.col("stock") == 0, "out_of_stock"))
    return conform(df.withColumn("reason", reason),
                   "product_id bigint, name string, category string, price decimal(10,2), stock bigint, "
                   "n_reviews bigint, avg_rating double, reason string")


def wish_list_offers(shop: Shop, as_of: str) -> DataFrame:
    """Wished products that the customer has not ordered and the shop has, at the price after the best coupon.

    The best coupon is chosen once per product, not once per wish.
    """
    products = shop.products.filter("price > 0").select(F.col("id").alias("product_id"), "category_id", "price")
    products = products.join(stock_on_hand(shop).filter("stock > 0"), "product_id", "left_semi")
    coupons = shop.discount.filter(valid_at(as_of_ts(as_of)) & of_type(CATEGORY_COUPON) & F.col("max_discount").isNotNull())
    coupons = coupons.select("category_id", "min_value_apply", "max_discount", (-F.col("id")).alias("minus_id"))
    best = (products.join(coupons, "category_id").filter("min_value_apply <= price")
            .groupBy("product_id").agg(F.max(F.struct("max_discount", "minus_id")).alias("best")))
    offers = products.join(best, "product_id", "left").select(
        "product_id", "price", (-F.col("best.minus_id")).alias("discount_id"),
        (F.col("price") - F.coalesce("best.max_discount", F.lit(0).cast("decimal(10,2)"))).alias("offer_price"))

    customers = shop.accounts.filter("customer IS NOT NULL").select(F.col("id").alias("customer_id"))
    wishes = shop.wish_list.select("customer_id", "product_id").distinct().join(customers, "customer_id", "left_semi")
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), "customer_id")
    ordered = shop.order_detail.select("order_id", "product_id").join(orders, "order_id")
    df = wishes.join(ordered, ["customer_id", "product_id"], "left_anti").join(offers, "product_id")
    return conform(df, "customer_id bigint, product_id bigint, price decimal(10,2), discount_id bigint, "
                       "offer_price decimal(11,2)")


def bought_together(shop: Shop, n: int = 10) -> DataFrame:
    """The ``n`` products that most orders hold together with each product.

    Each pair is counted once, smaller id first, and mirrored after counting.
    """
    known = shop.products.select(F.col("id").alias("product_id"))
    orders = shop.shop_orders.select(F.col("id").alias("order_id"))
    lines = shop.order_detail.filter("quantity > 0").select("order_id", "product_id")
    baskets = lines.join(known, "product_id", "left_semi").join(orders, "order_id", "left_semi").distinct()
    pairs = (baskets.withColumnRenamed("product_id", "a").join(baskets.withColumnRenamed("product_id", "b"), "order_id")
             .filter("a < b").groupBy("a", "b").agg(F.count("*").alias("orders_together")))
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")))
    pairs = pairs.select(F.explode(sides).alias("side"), "orders_together").select("side.*", "orders_together")
    order = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_id")
    top = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    holding = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    df = top.join(holding, "product_id").withColumn("share", F.col("orders_together") / F.col("orders"))
    return conform(df, "product_id bigint, rank int, other_id bigint, orders_together bigint, share double")


_STOCK_SQL = """
SELECT product_id, SUM(inventory) AS stock FROM product_storage WHERE inventory >= 0 GROUP BY product_id
"""

WISH_LIST_OFFERS_SQL = f"""
WITH stock AS ({_STOCK_SQL}), wishes AS (
  SELECT DISTINCT w.customer_id, w.product_id, p.price, p.category_id
  FROM wish_list w JOIN products p ON p.id = w.product_id JOIN stock s ON s.product_id = p.id
  WHERE p.price > 0 AND s.stock > 0
    AND w.customer_id IN (SELECT id FROM accounts WHERE customer IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM shop_orders o JOIN order_detail d ON d.order_id = o.id
                    WHERE o.customer_id = w.customer_id AND d.product_id = w.product_id)
), ranked AS (
  SELECT w.*, c.id AS discount_id, c.max_discount,
         row_number() OVER (PARTITION BY w.customer_id, w.product_id ORDER BY c.max_discount DESC NULLS LAST, c.id) AS place
  FROM wishes w LEFT JOIN discount c
    ON c.category_id = w.category_id AND lower(trim(c.type_discount)) = 'discount on categories' AND c.is_active
   AND c.start_date <= TIMESTAMP '2026-06-30 12:00:00' AND TIMESTAMP '2026-06-30 12:00:00' <= c.end_date
   AND c.usagecount < c.usagelimit AND c.min_value_apply <= w.price AND c.max_discount IS NOT NULL
)
SELECT customer_id, product_id, price, discount_id,
       CAST(price - coalesce(max_discount, 0) AS DECIMAL(11,2)) AS offer_price
FROM ranked WHERE place = 1
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT order_id, product_id FROM order_detail
  WHERE quantity > 0 AND order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM products)
), pairs AS (
  SELECT x.product_id, y.product_id AS other_id, COUNT(*) AS orders_together
  FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_id) AS rank FROM pairs
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, other_id, orders_together,
       orders_together / (SELECT COUNT(*) FROM baskets b WHERE b.product_id = r.product_id) AS share
FROM ranked r WHERE rank <= 10
"""
