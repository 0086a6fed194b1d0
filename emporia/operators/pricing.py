"""Prices, coupons, subtotals, order totals and coupon counters.

Every discount is the coupon's flat ``max_discount``: never a percentage,
never capped by the amount it applies to, 0 when the coupon is missing,
unknown, invalid or of another type, and NULL when a qualifying coupon has
no amount. Coupons are a catalog-sized table, so their joins plan as
broadcast hash joins and hot coupons cause no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions import coupons as cp
from emporia.functions.columns import (
    CATEGORY_COUPON, DELIVERY_COUPON, DISCOUNT_TYPES, ORDER_COUPON, as_of_ts, conform, declared,
)
from emporia.functions.sequence import running_index
from emporia.sources.tables import Shop


def zero() -> Column:
    return F.lit(0).cast("decimal(10,2)")


def coupon_columns(shop: Shop, key: str, prefix: str = "c_") -> DataFrame:
    d = shop.discount
    return d.select(F.col("id").alias(key), *[F.col(c).alias(prefix + c) for c in d.columns if c != "id"])


def valid_discounts(shop: Shop, as_of: str) -> DataFrame:
    t = as_of_ts(as_of)
    df = shop.discount.filter(cp.valid_at(t)).select(
        F.col("id").alias("discount_id"), "discount_code",
        declared("type_discount", DISCOUNT_TYPES).alias("discount_type"),
        "min_value_apply", "max_discount",
        (F.col("usagelimit") - F.col("usagecount")).alias("remaining_uses"),
    )
    return conform(df, "discount_id bigint, discount_code string, discount_type string, "
                       "min_value_apply decimal(10,2), max_discount decimal(10,2), remaining_uses bigint")


def stamp_unit_price(shop: Shop) -> DataFrame:
    prices = shop.products.select(F.col("id").alias("product_id"), F.col("price").alias("unit_price"))
    df = shop.order_detail.select(F.col("id").alias("line_id"), "product_id",
                                  F.col("unit_price").alias("recorded_price"))
    df = df.join(prices, "product_id", "left").withColumn(
        "changed", ~F.col("unit_price").eqNullSafe(F.col("recorded_price")))
    return conform(df, "line_id bigint, recorded_price decimal(10,2), unit_price decimal(10,2), changed boolean")


def price_lines(lines: DataFrame, shop: Shop, counter: Column | None = None) -> DataFrame:
    """Price lines at their time ``t`` with the current catalog.

    ``lines`` holds ``line_id, product_id, quantity, discount_product_id, t``
    and, when coupon uses are being replayed, the counter column named by
    ``counter``. Adds ``unit_price``, ``discount`` and ``subtotal``
    (= unit_price * quantity - discount, the discount taken once per line).
    """
    prod = shop.products.select(F.col("id").alias("product_id"), F.col("price").alias("unit_price"),
                                F.col("category_id").alias("_p_category"))
    df = lines.join(prod, "product_id", "left").join(
        coupon_columns(shop, "discount_product_id"), "discount_product_id", "left")
    applies = (
        F.col("c_usagelimit").isNotNull()
        & cp.valid_at(F.col("t"), counter, "c_")
        & cp.of_type(CATEGORY_COUPON, "c_")
        & (F.col("c_category_id") == F.col("_p_category"))
        & (F.col("c_min_value_apply") <= F.col("quantity") * F.col("unit_price"))
    )
    df = df.withColumn("discount", cp.flat_discount(applies, "c_"))
    df = df.withColumn("subtotal", (F.col("unit_price") * F.col("quantity") - F.col("discount")).cast("decimal(20,2)"))
    return df.drop(*[c for c in df.columns if c.startswith("c_") or c == "_p_category"])


def discount_orders(orders: DataFrame, shop: Shop, counter: Column | None = None) -> DataFrame:
    """Add the order coupon's ``discount`` to rows of ``order_id, discount_order_id, t, lines_total``."""
    df = orders.join(coupon_columns(shop, "discount_order_id"), "discount_order_id", "left")
    applies = (
        F.col("c_usagelimit").isNotNull()
        & cp.valid_at(F.col("t"), counter, "c_")
        & cp.of_type(ORDER_COUPON, "c_")
        & (F.col("lines_total") >= F.col("c_min_value_apply"))
    )
    df = df.withColumn("discount", cp.flat_discount(applies, "c_").cast("decimal(15,2)"))
    return df.drop(*[c for c in df.columns if c.startswith("c_")])


def stored_lines_at_order_date(shop: Shop) -> DataFrame:
    """Lines with quantity > 0, with their order's date as ``t`` (NULL for unknown orders)."""
    dates = shop.shop_orders.select(F.col("id").alias("order_id"), F.col("date").alias("t"))
    lines = shop.order_detail.filter(F.col("quantity") > 0).select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "discount_product_id")
    return lines.join(dates, "order_id", "left")


def line_subtotals(shop: Shop) -> DataFrame:
    return price_lines(stored_lines_at_order_date(shop), shop)


def product_discount(shop: Shop) -> DataFrame:
    return conform(line_subtotals(shop), "line_id bigint, discount decimal(10,2)")


def order_totals(shop: Shop, subtotals: DataFrame | None = None) -> DataFrame:
    """Recomputed totals: line subtotals summed per order, minus the order coupon.

    Subtotals are summed per order before the join with orders.
    """
    subtotals = line_subtotals(shop) if subtotals is None else subtotals
    sums = subtotals.groupBy("order_id").agg(F.sum("subtotal").alias("lines_total"))
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), "discount_order_id", F.col("date").alias("t"))
    df = orders.join(sums, "order_id", "left").withColumn("_empty", F.col("lines_total").isNull()).withColumn(
        "lines_total", F.coalesce(F.col("lines_total"), zero()).cast("decimal(20,2)"))
    df = discount_orders(df, shop)
    total = F.when(F.col("_empty"), zero()).otherwise(F.col("lines_total") - F.col("discount"))
    return df.withColumn("total_amount", total.cast("decimal(20,2)")).drop("_empty")


ORDER_TOTAL_COLUMNS = "order_id bigint, lines_total decimal(20,2), discount decimal(15,2), total_amount decimal(20,2)"


def order_discount(shop: Shop) -> DataFrame:
    return conform(order_totals(shop), "order_id bigint, lines_total decimal(20,2), discount decimal(15,2)")


def orders_with_totals(shop: Shop) -> DataFrame:
    """The orders table with ``total_amount`` replaced by the recomputed total."""
    totals = order_totals(shop).select("order_id", F.col("total_amount").alias("_new_total"))
    o = shop.shop_orders
    return (o.join(totals, o.id == totals.order_id, "left")
            .withColumn("total_amount", F.col("_new_total").cast("decimal(15,2)"))
            .select(*o.columns))


def delivery_discount(shop: Shop) -> DataFrame:
    dates = shop.shop_orders.select(F.col("id").alias("order_id"), F.col("date").alias("t"))
    df = shop.delivery.select(F.col("id").alias("delivery_id"), "order_id", F.col("price_delivery").alias("fee"),
                              F.col("delivery_discount").alias("coupon_id"))
    df = df.join(dates, "order_id", "left").join(coupon_columns(shop, "coupon_id"), "coupon_id", "left")
    applies = (
        F.col("c_usagelimit").isNotNull()
        & cp.valid_at(F.col("t"), None, "c_")
        & cp.of_type(DELIVERY_COUPON, "c_")
        & (F.col("c_min_value_apply") <= F.col("fee"))
    )
    df = df.withColumn("discount", cp.flat_discount(applies, "c_"))
    return conform(df, "delivery_id bigint, fee decimal(10,2), discount decimal(10,2)")


def loyalty_points(shop: Shop) -> DataFrame:
    df = shop.shop_orders.select(
        F.col("id").alias("order_id"), "customer_id",
        F.floor(F.col("total_amount") / F.lit(10000).cast("decimal(5,0)")).alias("points"))
    return conform(df, "order_id bigint, customer_id bigint, points bigint")


def stored_total_drift(shop: Shop) -> DataFrame:
    totals = order_totals(shop).select("order_id", F.col("total_amount").alias("computed_total"))
    o = shop.shop_orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("stored_total"))
    df = o.join(totals, "order_id", "left").filter(
        ~F.coalesce(F.col("stored_total") == F.col("computed_total"), F.lit(False)))
    df = df.withColumn("difference", F.col("computed_total") - F.col("stored_total"))
    return conform(df, "order_id bigint, stored_total decimal(15,2), computed_total decimal(20,2), "
                       "difference decimal(21,2)")


def refresh_order_totals(shop: Shop, line_changes: DataFrame) -> DataFrame:
    """Apply line updates and deletes, then recompute the touched orders only.

    ``line_changes`` holds ``line_id, op`` (update or delete) and, for
    updates, the new ``quantity``. Subtotals are fixed when a line is
    inserted, so an updated line keeps its subtotal; deleted lines drop
    out; nothing is restocked.
    """
    subtotals = line_subtotals(shop)
    changes = line_changes.select("line_id", "op")
    touched = (subtotals.join(changes, "line_id").select("order_id").distinct())
    deleted = changes.filter(F.col("op") == "delete").select("line_id")
    remaining = subtotals.join(touched, "order_id", "left_semi").join(deleted, "line_id", "left_anti")
    sums = remaining.groupBy("order_id").agg(F.sum("subtotal").alias("lines_total"))
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), "discount_order_id", F.col("date").alias("t"))
    df = orders.join(touched, "order_id", "left_semi").join(sums, "order_id", "left").withColumn(
        "lines_total", F.coalesce(F.col("lines_total"), zero()).cast("decimal(20,2)"))
    df = discount_orders(df, shop)
    df = df.withColumn("total_amount", (F.col("lines_total") - F.col("discount")).cast("decimal(20,2)"))
    return conform(df, ORDER_TOTAL_COLUMNS)


def order_coupon_usage(shop: Shop) -> DataFrame:
    uses = shop.shop_orders.groupBy(F.col("discount_order_id").alias("discount_id")).agg(F.count("*").alias("order_uses"))
    df = shop.discount.select(F.col("id").alias("discount_id"), "usagecount").join(uses, "discount_id", "left")
    df = df.withColumn("order_uses", F.coalesce("order_uses", F.lit(0))).withColumn(
        "usagecount_after", F.col("usagecount") + F.col("order_uses"))
    return conform(df, "discount_id bigint, order_uses bigint, usagecount_after bigint")


def delivery_coupon_usage(shop: Shop) -> DataFrame:
    uses = shop.delivery.groupBy(F.col("delivery_discount").alias("discount_id")).agg(F.count("*").alias("delivery_uses"))
    df = shop.discount.select(F.col("id").alias("discount_id"), "usagecount").join(uses, "discount_id", "left")
    df = df.withColumn("delivery_uses", F.coalesce("delivery_uses", F.lit(0))).withColumn(
        "usagecount_after", F.col("usagecount") + F.col("delivery_uses"))
    return conform(df, "discount_id bigint, delivery_uses bigint, usagecount_after bigint")


def coupon_redemptions(shop: Shop) -> DataFrame:
    """The counter each coupon use sees, in arrival order.

    Order uses come at the order's date; a shipment's use comes right after
    its order. Positions per coupon are computed by day buckets plus
    offsets, so a coupon used by a large share of orders is not funnelled
    into a single window task.
    """
    known = shop.discount.select(F.col("id").alias("discount_id"))
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), F.col("date").alias("order_date"),
                                     "discount_order_id")
    order_uses = orders.filter(F.col("discount_order_id").isNotNull()).select(
        F.col("discount_order_id").alias("discount_id"), "order_date", "order_id",
        F.lit(0).alias("kind_rank"), F.lit(None).cast("bigint").alias("delivery_id"),
        F.lit("order").alias("kind"), F.col("order_id").alias("source_id"))
    ship_uses = shop.delivery.filter(F.col("delivery_discount").isNotNull()).join(
        orders.select("order_id", "order_date"), "order_id").select(
        F.col("delivery_discount").alias("discount_id"), "order_date", "order_id",
        F.lit(1).alias("kind_rank"), F.col("id").alias("delivery_id"),
        F.lit("delivery").alias("kind"), F.col("id").alias("source_id"))
    uses = order_uses.unionByName(ship_uses).join(known, "discount_id", "left_semi")
    order = [F.col("order_date"), F.col("order_id"), F.col("kind_rank"), F.col("delivery_id")]
    seq = running_index(uses, ["discount_id"], order, F.to_date("order_date"))
    limits = shop.discount.select(F.col("id").alias("discount_id"), "usagecount", "usagelimit")
    df = seq.join(limits, "discount_id").withColumn("counter", F.col("usagecount") + F.col("seq")).withColumn(
        "under_limit", F.col("counter") < F.col("usagelimit"))
    return conform(df, "discount_id bigint, kind string, source_id bigint, seq bigint, counter bigint, "
                       "under_limit boolean")


# DuckDB statements of the pricing rules over the raw tables, used as test oracles.
_PRICED_LINES = """
WITH lines AS (
    SELECT d.id AS line_id, d.order_id, d.product_id, d.quantity, d.discount_product_id, o.date AS t
    FROM order_detail d LEFT JOIN shop_orders o ON o.id = d.order_id
    WHERE d.quantity > 0
), priced AS (
    SELECT l.*, p.price AS unit_price,
           CAST(CASE WHEN c.is_active AND c.start_date <= l.t AND l.t <= c.end_date
                      AND c.usagecount < c.usagelimit
                      AND lower(trim(c.type_discount)) = 'discount on categories'
                      AND c.category_id = p.category_id
                      AND c.min_value_apply <= l.quantity * p.price
                THEN c.max_discount ELSE 0 END AS DECIMAL(10,2)) AS discount
    FROM lines l LEFT JOIN products p ON p.id = l.product_id
    LEFT JOIN discount c ON c.id = l.discount_product_id
), subtotals AS (
    SELECT *, CAST(unit_price * quantity - discount AS DECIMAL(15,2)) AS subtotal FROM priced
), totals AS (
    SELECT o.id AS order_id, CAST(coalesce(s.lines_total, 0) AS DECIMAL(20,2)) AS lines_total,
           CAST(CASE WHEN c.is_active AND c.start_date <= o.date AND o.date <= c.end_date
                      AND c.usagecount < c.usagelimit
                      AND lower(trim(c.type_discount)) = 'discount on order'
                      AND coalesce(s.lines_total, 0) >= c.min_value_apply
                THEN c.max_discount ELSE 0 END AS DECIMAL(15,2)) AS discount
    FROM shop_orders o
    LEFT JOIN (SELECT order_id, SUM(subtotal) AS lines_total FROM subtotals GROUP BY order_id) s
           ON s.order_id = o.id
    LEFT JOIN discount c ON c.id = o.discount_order_id
)
"""

LINE_SUBTOTALS_SQL = _PRICED_LINES + "SELECT line_id, order_id, unit_price, discount, subtotal FROM subtotals"

PRODUCT_DISCOUNT_SQL = _PRICED_LINES + "SELECT line_id, discount FROM subtotals"

ORDER_DISCOUNT_SQL = _PRICED_LINES + "SELECT order_id, lines_total, discount FROM totals"

ORDER_TOTALS_SQL = _PRICED_LINES + """
SELECT order_id, lines_total, discount, CAST(lines_total - discount AS DECIMAL(20,2)) AS total_amount FROM totals
"""

STORED_TOTAL_DRIFT_SQL = _PRICED_LINES + """
SELECT o.id AS order_id, o.total_amount AS stored_total,
       CAST(t.lines_total - t.discount AS DECIMAL(20,2)) AS computed_total,
       CAST((t.lines_total - t.discount) - o.total_amount AS DECIMAL(21,2)) AS difference
FROM shop_orders o JOIN totals t ON t.order_id = o.id
WHERE o.total_amount IS NULL OR (t.lines_total - t.discount) IS NULL
   OR o.total_amount <> t.lines_total - t.discount
"""

STAMP_UNIT_PRICE_SQL = """
SELECT d.id AS line_id, d.unit_price AS recorded_price, p.price AS unit_price,
       p.price IS DISTINCT FROM d.unit_price AS changed
FROM order_detail d LEFT JOIN products p ON p.id = d.product_id
"""

VALID_DISCOUNTS_SQL = """
SELECT id AS discount_id, discount_code,
       CASE lower(trim(type_discount)) WHEN 'discount on order' THEN 'Discount on order'
            WHEN 'discount on delivery' THEN 'Discount on delivery'
            WHEN 'discount on categories' THEN 'Discount on categories' END AS discount_type,
       min_value_apply, max_discount, CAST(usagelimit - usagecount AS BIGINT) AS remaining_uses
FROM discount
WHERE is_active AND start_date <= TIMESTAMP '2026-06-30 12:00:00'
  AND TIMESTAMP '2026-06-30 12:00:00' <= end_date AND usagecount < usagelimit
"""

DELIVERY_DISCOUNT_SQL = """
SELECT d.id AS delivery_id, d.price_delivery AS fee,
       CAST(CASE WHEN c.is_active AND c.start_date <= o.date AND o.date <= c.end_date
                  AND c.usagecount < c.usagelimit
                  AND lower(trim(c.type_discount)) = 'discount on delivery'
                  AND c.min_value_apply <= d.price_delivery
            THEN c.max_discount ELSE 0 END AS DECIMAL(10,2)) AS discount
FROM delivery d LEFT JOIN shop_orders o ON o.id = d.order_id
LEFT JOIN discount c ON c.id = d.delivery_discount
"""

LOYALTY_POINTS_SQL = """
SELECT id AS order_id, customer_id, CAST(floor(total_amount / 10000) AS BIGINT) AS points FROM shop_orders
"""

ORDER_COUPON_USAGE_SQL = """
SELECT c.id AS discount_id, CAST(count(o.id) AS BIGINT) AS order_uses,
       CAST(c.usagecount + count(o.id) AS BIGINT) AS usagecount_after
FROM discount c LEFT JOIN shop_orders o ON o.discount_order_id = c.id
GROUP BY c.id, c.usagecount
"""

DELIVERY_COUPON_USAGE_SQL = """
SELECT c.id AS discount_id, CAST(count(d.id) AS BIGINT) AS delivery_uses,
       CAST(c.usagecount + count(d.id) AS BIGINT) AS usagecount_after
FROM discount c LEFT JOIN delivery d ON d.delivery_discount = c.id
GROUP BY c.id, c.usagecount
"""

COUPON_REDEMPTIONS_SQL = """
WITH uses AS (
    SELECT o.discount_order_id AS discount_id, o.date AS order_date, o.id AS order_id, 0 AS kind_rank,
           NULL::BIGINT AS delivery_id, 'order' AS kind, o.id AS source_id
    FROM shop_orders o WHERE o.discount_order_id IN (SELECT id FROM discount)
    UNION ALL
    SELECT d.delivery_discount, o.date, o.id, 1, d.id, 'delivery', d.id
    FROM delivery d JOIN shop_orders o ON o.id = d.order_id
    WHERE d.delivery_discount IN (SELECT id FROM discount)
), seq AS (
    SELECT *, row_number() OVER (PARTITION BY discount_id
                                 ORDER BY order_date, order_id, kind_rank, delivery_id NULLS FIRST) AS seq
    FROM uses
)
SELECT s.discount_id, s.kind, s.source_id, CAST(s.seq AS BIGINT) AS seq,
       CAST(c.usagecount + s.seq AS BIGINT) AS counter, c.usagecount + s.seq < c.usagelimit AS under_limit
FROM seq s JOIN discount c ON c.id = s.discount_id
"""


def apply_line_changes(lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """The order_detail table after ``line_changes`` (quantity updates and deletes).

    Stored subtotals are left as they were: they are only set on insert.
    """
    ch = line_changes.select(F.col("line_id").alias("id"), "op", F.col("quantity").alias("_new_q"))
    out = lines.join(ch, "id", "left").filter(~F.coalesce(F.col("op") == "delete", F.lit(False)))
    out = out.withColumn("quantity", F.when(F.col("op") == "update", F.col("_new_q")).otherwise(F.col("quantity")))
    return out.select(*lines.columns)


def replace_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """``orders`` with ``total_amount`` replaced for the orders present in ``totals``."""
    t = totals.select(F.col("order_id").alias("id"), F.col("total_amount").alias("_t"), F.lit(True).alias("_hit"))
    out = orders.join(t, "id", "left").withColumn(
        "total_amount", F.when(F.col("_hit"), F.col("_t").cast("decimal(15,2)")).otherwise(F.col("total_amount")))
    return out.select(*orders.columns)
