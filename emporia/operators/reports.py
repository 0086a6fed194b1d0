"""Revenue, customer, inventory, delivery and billing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import CARRIERS, DISCOUNT_TYPES, conform, declared, norm
from emporia.operators import inventory, pricing, views
from emporia.sources.tables import Shop


def revenue_report(shop: Shop) -> DataFrame:
    """Units, gross, line discounts and net by month and category, with subtotals.

    One ``rollup`` produces the category rows, the month subtotals and the
    grand total in a single aggregation.
    """
    done = shop.shop_orders.filter(norm("status").isin("delivered", "received")).select(
        F.col("id").alias("order_id"), F.trunc("date", "month").alias("month"))
    cats = shop.products.select(F.col("id").alias("product_id"), "category_id")
    disc = pricing.line_subtotals(shop).select("line_id", F.col("discount").alias("line_discount"))
    lines = shop.order_detail.filter(F.col("quantity") > 0).select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price")
    df = lines.join(done, "order_id").join(cats, "product_id").join(disc, "line_id", "left")
    agg = df.rollup("month", "category_id").agg(
        F.sum("quantity").alias("units"),
        F.coalesce(F.sum(F.col("unit_price") * F.col("quantity")), F.lit(0)).alias("gross"),
        F.coalesce(F.sum("line_discount"), F.lit(0)).alias("discounts"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "month").otherwise("total")
    out = agg.withColumn("level", level).withColumn("net", F.col("gross") - F.col("discounts"))
    return conform(out, "level string, month date, category_id bigint, units bigint, gross decimal(25,2), "
                        "discounts decimal(25,2), net decimal(25,2)")


def customer_report(shop: Shop) -> DataFrame:
    totals = pricing.order_totals(shop).select("order_id", "total_amount")
    orders = shop.shop_orders.select(
        F.col("id").alias("order_id"), "customer_id", "date",
        F.floor(F.col("total_amount") / F.lit(10000).cast("decimal(5,0)")).alias("points"))
    per = orders.join(totals, "order_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spend"),
        F.max("date").alias("last_order_at"), F.sum("points").alias("points_earned"))
    df = views.customer_info(shop).select("customer_id").join(per, "customer_id", "left")
    df = (df.withColumn("orders", F.coalesce("orders", F.lit(0)))
          .withColumn("spend", F.coalesce("spend", F.lit(0)))
          .withColumn("points_earned", F.coalesce("points_earned", F.lit(0))))
    return conform(df, "customer_id bigint, orders bigint, spend decimal(25,2), last_order_at timestamp_ntz, "
                       "points_earned bigint")


def inventory_report(shop: Shop) -> DataFrame:
    prices = shop.products.select(F.col("id").alias("product_id"), "price")
    rows = inventory.stock_rows(shop).join(prices, "product_id")
    per_product = rows.groupBy("storage_id", "product_id").agg(
        F.sum("inventory").alias("units"), F.sum(F.col("inventory") * F.col("price")).alias("value"))
    per_house = per_product.groupBy("storage_id").agg(
        F.sum("units").alias("units"), F.sum("value").alias("stock_value"),
        F.count_if(F.col("units") == 0).alias("out_of_stock"))
    df = shop.warehouses.select(F.col("id").alias("storage_id"), "city", "capacity").join(
        per_house, "storage_id", "left")
    df = (df.withColumn("units", F.coalesce("units", F.lit(0)))
          .withColumn("stock_value", F.coalesce("stock_value", F.lit(0)))
          .withColumn("out_of_stock", F.coalesce("out_of_stock", F.lit(0)))
          .withColumn("capacity_share", F.when(F.col("capacity") > 0, F.col("units") / F.col("capacity")))
          .withColumnRenamed("storage_id", "warehouse_id"))
    return conform(df, "warehouse_id bigint, city string, units bigint, stock_value decimal(25,2), "
                       "out_of_stock bigint, capacity_share double")


def delivery_performance(shop: Shop) -> DataFrame:
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), F.col("date").alias("order_date"))
    df = shop.delivery.join(orders, "order_id").select(
        F.coalesce(declared("carrier", CARRIERS), F.lit("unknown")).alias("carrier"),
        F.trunc("order_date", "month").alias("month"), "delivered_date", "estimated_date",
        F.datediff("delivered_date", F.to_date("order_date")).alias("days"))
    agg = df.groupBy("carrier", "month").agg(
        F.count("*").alias("shipments"), F.count("delivered_date").alias("delivered"),
        F.avg("days").alias("avg_days"),
        F.count_if(F.col("delivered_date") > F.col("estimated_date")).alias("late"))
    return conform(agg, "carrier string, month date, shipments bigint, delivered bigint, avg_days double, "
                        "late bigint")


def bill_reconciliation(shop: Shop) -> DataFrame:
    """Payment-record findings; one row per (kind, order, bill)."""
    bills = shop.bill.select(F.col("id").alias("bill_id"), "order_id", "status", "paid_date")
    orders = shop.shop_orders.select(F.col("id").alias("order_id"))
    per_order = bills.groupBy("order_id").agg(F.count("*").alias("n"))
    no_bill = orders.join(per_order, "order_id", "left_anti").select(
        F.lit("no_bill").alias("kind"), "order_id", F.lit(None).cast("bigint").alias("bill_id"))
    several = bills.join(orders, "order_id", "left_semi").join(per_order.filter(F.col("n") >= 2), "order_id",
                                                                "left_semi").select(
        F.lit("several_bills").alias("kind"), "order_id", "bill_id")
    orphan = bills.join(orders, "order_id", "left_anti").select(F.lit("orphan_bill").alias("kind"), "order_id",
                                                                "bill_id")
    paid = F.coalesce(norm("status") == "paid", F.lit(False))
    no_date = bills.filter(paid & F.col("paid_date").isNull()).select(
        F.lit("paid_without_date").alias("kind"), "order_id", "bill_id")
    no_paid = bills.filter(~paid & F.col("paid_date").isNotNull()).select(
        F.lit("date_without_paid").alias("kind"), "order_id", "bill_id")
    df = no_bill.unionByName(several).unionByName(orphan).unionByName(no_date).unionByName(no_paid)
    return conform(df, "kind string, order_id bigint, bill_id bigint")


# DuckDB statements of the reports over the raw tables, used as test oracles.
REVENUE_REPORT_SQL = pricing._PRICED_LINES + """
, base AS (
    SELECT date_trunc('month', o.date)::DATE AS month, p.category_id, d.quantity,
           d.unit_price * d.quantity AS gross, s.discount
    FROM order_detail d JOIN shop_orders o ON o.id = d.order_id JOIN products p ON p.id = d.product_id
    LEFT JOIN subtotals s ON s.line_id = d.id
    WHERE d.quantity > 0 AND lower(trim(o.status)) IN ('delivered', 'received')
), agg AS (
    SELECT CASE WHEN grouping(month, category_id) = 0 THEN 'category'
                WHEN grouping(month, category_id) = 1 THEN 'month' ELSE 'total' END AS level,
           month, category_id, CAST(SUM(quantity) AS BIGINT) AS units,
           CAST(coalesce(SUM(gross), 0) AS DECIMAL(25,2)) AS gross,
           CAST(coalesce(SUM(discount), 0) AS DECIMAL(25,2)) AS discounts
    FROM base GROUP BY ROLLUP (month, category_id)
)
SELECT level, month, category_id, units, gross, discounts, CAST(gross - discounts AS DECIMAL(25,2)) AS net FROM agg
"""

CUSTOMER_REPORT_SQL = pricing._PRICED_LINES + """
, cust AS (SELECT DISTINCT id FROM accounts WHERE lower(trim(role)) = 'customer' AND customer IS NOT NULL),
per AS (
    SELECT o.customer_id, count(*) AS orders, SUM(t.lines_total - t.discount) AS spend, max(o.date) AS last_order_at,
           SUM(floor(o.total_amount / 10000)) AS points
    FROM shop_orders o JOIN totals t ON t.order_id = o.id GROUP BY o.customer_id
)
SELECT c.id AS customer_id, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(p.spend, 0) AS DECIMAL(25,2)) AS spend, p.last_order_at,
       CAST(coalesce(p.points, 0) AS BIGINT) AS points_earned
FROM cust c LEFT JOIN per p ON p.customer_id = c.id
"""

INVENTORY_REPORT_SQL = """
WITH rows AS (SELECT s.storage_id, s.product_id, s.inventory, p.price FROM product_storage s
              JOIN products p ON p.id = s.product_id WHERE s.inventory >= 0),
pp AS (SELECT storage_id, product_id, SUM(inventory) AS units, SUM(inventory * price) AS value
       FROM rows GROUP BY storage_id, product_id),
ph AS (SELECT storage_id, SUM(units) AS units, SUM(value) AS value, count(*) FILTER (WHERE units = 0) AS oos
       FROM pp GROUP BY storage_id)
SELECT w.id AS warehouse_id, w.city, CAST(coalesce(h.units, 0) AS BIGINT) AS units,
       CAST(coalesce(h.value, 0) AS DECIMAL(25,2)) AS stock_value, CAST(coalesce(h.oos, 0) AS BIGINT) AS out_of_stock,
       CASE WHEN w.capacity > 0 THEN coalesce(h.units, 0) / w.capacity END AS capacity_share
FROM warehouses w LEFT JOIN ph h ON h.storage_id = w.id
"""

DELIVERY_PERFORMANCE_SQL = """
WITH d AS (
    SELECT CASE lower(trim(v.carrier)) WHEN 'ghtk' THEN 'GHTK' WHEN 'j&t express' THEN 'J&T Express'
                WHEN 'ninja van' THEN 'Ninja Van' WHEN 'vnpost' THEN 'VNPost'
                WHEN 'shopee express' THEN 'Shopee Express' ELSE 'unknown' END AS carrier,
           date_trunc('month', o.date)::DATE AS month, v.delivered_date, v.estimated_date,
           v.delivered_date - o.date::DATE AS days
    FROM delivery v JOIN shop_orders o ON o.id = v.order_id
)
SELECT carrier, month, CAST(count(*) AS BIGINT) AS shipments, CAST(count(delivered_date) AS BIGINT) AS delivered,
       avg(days) AS avg_days, CAST(count(*) FILTER (WHERE delivered_date > estimated_date) AS BIGINT) AS late
FROM d GROUP BY carrier, month
"""

BILL_RECONCILIATION_SQL = """
WITH per AS (SELECT order_id, count(*) AS n FROM bill GROUP BY order_id)
SELECT 'no_bill' AS kind, o.id AS order_id, NULL::BIGINT AS bill_id FROM shop_orders o
WHERE o.id NOT IN (SELECT order_id FROM bill)
UNION ALL
SELECT 'several_bills', b.order_id, b.id FROM bill b JOIN per p ON p.order_id = b.order_id
WHERE p.n >= 2 AND b.order_id IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'orphan_bill', b.order_id, b.id FROM bill b WHERE b.order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'paid_without_date', order_id, id FROM bill WHERE lower(trim(status)) = 'paid' AND paid_date IS NULL
UNION ALL
SELECT 'date_without_paid', order_id, id FROM bill
WHERE coalesce(lower(trim(status)) = 'paid', false) = false AND paid_date IS NOT NULL
"""


def coupon_effectiveness(shop: Shop) -> DataFrame:
    """Per coupon: uses as order, line and shipment coupon, the discount it granted and the revenue it touched.

    Discounts are the recomputed flat amounts (order coupon on the line
    total, category coupon per line, delivery coupon per shipment); revenue
    is the recomputed total of the orders naming the coupon. Each side is
    aggregated per coupon before the joins.
    """
    totals = pricing.order_totals(shop)
    per_order = totals.groupBy(F.col("discount_order_id").alias("discount_id")).agg(
        F.count("*").alias("order_uses"), F.sum("discount").alias("_od"), F.sum("total_amount").alias("revenue"))
    per_line = pricing.line_subtotals(shop).filter(F.col("discount_product_id").isNotNull()).groupBy(
        F.col("discount_product_id").alias("discount_id")).agg(F.count("*").alias("line_uses"),
                                                              F.sum("discount").alias("_ld"))
    ships = pricing.delivery_discount(shop).join(
        shop.delivery.select(F.col("id").alias("delivery_id"), "delivery_discount"), "delivery_id")
    per_ship = ships.filter(F.col("delivery_discount").isNotNull()).groupBy(
        F.col("delivery_discount").alias("discount_id")).agg(F.count("*").alias("delivery_uses"),
                                                            F.sum("discount").alias("_dd"))
    df = (shop.discount.select(F.col("id").alias("discount_id"),
                               declared("type_discount", DISCOUNT_TYPES).alias("discount_type"))
          .join(per_order, "discount_id", "left").join(per_line, "discount_id", "left")
          .join(per_ship, "discount_id", "left"))
    zero = F.lit(0)
    df = df.select(
        "discount_id", "discount_type",
        F.coalesce("order_uses", zero).alias("order_uses"), F.coalesce("line_uses", zero).alias("line_uses"),
        F.coalesce("delivery_uses", zero).alias("delivery_uses"),
        (F.coalesce("_od", zero) + F.coalesce("_ld", zero) + F.coalesce("_dd", zero)).alias("discount_granted"),
        F.coalesce("revenue", zero).alias("revenue"))
    return conform(df, "discount_id bigint, discount_type string, order_uses bigint, line_uses bigint, "
                       "delivery_uses bigint, discount_granted decimal(25,2), revenue decimal(25,2)")


COUPON_EFFECTIVENESS_SQL = pricing._PRICED_LINES + """
, od AS (SELECT o.discount_order_id AS id, count(*) AS n, SUM(t.discount) AS d, SUM(t.lines_total - t.discount) AS rev
         FROM totals t JOIN shop_orders o ON o.id = t.order_id GROUP BY 1),
ld AS (SELECT discount_product_id AS id, count(*) AS n, SUM(discount) AS d FROM subtotals
       WHERE discount_product_id IS NOT NULL GROUP BY 1),
dd AS (SELECT v.delivery_discount AS id, count(*) AS n,
              SUM(CASE WHEN c.is_active AND c.start_date <= o.date AND o.date <= c.end_date
                        AND c.usagecount < c.usagelimit AND lower(trim(c.type_discount)) = 'discount on delivery'
                        AND c.min_value_apply <= v.price_delivery THEN c.max_discount ELSE 0 END) AS d
       FROM delivery v LEFT JOIN shop_orders o ON o.id = v.order_id LEFT JOIN discount c ON c.id = v.delivery_discount
       WHERE v.delivery_discount IS NOT NULL GROUP BY 1)
SELECT k.id AS discount_id,
       CASE lower(trim(k.type_discount)) WHEN 'discount on order' THEN 'Discount on order'
            WHEN 'discount on delivery' THEN 'Discount on delivery'
            WHEN 'discount on categories' THEN 'Discount on categories' END AS discount_type,
       CAST(coalesce(od.n, 0) AS BIGINT) AS order_uses, CAST(coalesce(ld.n, 0) AS BIGINT) AS line_uses,
       CAST(coalesce(dd.n, 0) AS BIGINT) AS delivery_uses,
       CAST(coalesce(od.d, 0) + coalesce(ld.d, 0) + coalesce(dd.d, 0) AS DECIMAL(25,2)) AS discount_granted,
       CAST(coalesce(od.rev, 0) AS DECIMAL(25,2)) AS revenue
FROM discount k LEFT JOIN od ON od.id = k.id LEFT JOIN ld ON ld.id = k.id LEFT JOIN dd ON dd.id = k.id
"""
