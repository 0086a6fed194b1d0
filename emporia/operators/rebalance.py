"""Stock transfers towards the cities that ask for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import conform, norm
from emporia.sources.tables import Shop


def demand_by_city(shop: Shop) -> DataFrame:
    """Units in processing orders per product and warehouse city.

    An order belongs to the city that the address of its first shipment names
    last, the longer name where two end together. Warehouse cities are few, so
    each address is searched for all of them; orders to other places are left out.
    """
    cities = [r.city for r in shop.warehouses.select(norm("city").alias("city")).distinct().collect() if r.city]
    names = F.array(*(F.lit(c) for c in cities)).cast("array<string>")
    first = shop.delivery.groupBy("order_id").agg(F.min_by("shipping_address", "id").alias("address"))
    from_end = F.transform(names, lambda c: F.struct(
        F.position(F.reverse(c), F.reverse(F.lower("address"))).alias("at"), (-F.length(c)).alias("shorter"), c.alias("city")))
    last = F.array_min(F.filter(from_end, lambda named: named["at"] > 0))
    placed = first.select("order_id", last["city"].alias("city")).filter("city IS NOT NULL")
    processing = shop.shop_orders.filter(norm("status") == "processing").select(F.col("id").alias("order_id"))
    lines = shop.order_detail.filter("quantity > 0").select("order_id", "product_id", "quantity")
    return (lines.join(placed.join(processing, "order_id", "left_semi"), "order_id")
            .groupBy("product_id", "city").agg(F.sum("quantity").alias("demand")))


def warehouse_rebalance(shop: Shop) -> DataFrame:
    """Transfers of products that one warehouse holds alone while other cities ask for them.

    What the warehouse's own city does not need is handed out by demand,
    largest first, and never more than a city asks for.
    """
    warehouses = shop.warehouses.select(F.col("id").alias("storage_id"), norm("city").alias("city"))
    products = shop.products.select(F.col("id").alias("product_id"))
    stock = shop.product_storage.filter("inventory > 0").distinct()
    stock = stock.join(products, "product_id", "left_semi").join(warehouses, "storage_id")
    held = stock.groupBy("product_id").agg(
        F.min("storage_id").alias("from_warehouse_id"), F.max("storage_id").alias("last"),
        F.min("city").alias("from_city"), F.sum("inventory").alias("stock"))
    held = held.filter("from_warehouse_id = last").drop("last")

    demand = demand_by_city(shop).join(held, "product_id")
    own = F.sum(F.when(F.col("city") == F.col("from_city"), F.col("demand"))).over(Window.partitionBy("product_id"))
    demand = demand.withColumn("local_demand", F.coalesce(own, F.lit(0))).filter("city <> from_city")
    first = warehouses.groupBy("city").agg(F.min("storage_id").alias("to_warehouse_id"))
    order = Window.partitionBy("product_id").orderBy(F.desc("demand"), "to_warehouse_id")
    before = F.sum("demand").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("demand")
    spare = F.greatest(F.lit(0), F.col("stock") - F.col("local_demand"))
    df = demand.join(first, "city").withColumn("move_units", F.greatest(F.lit(0), F.least(F.col("demand"), spare - before)))
    return conform(df, "product_id bigint, from_warehouse_id bigint, to_warehouse_id bigint, stock bigint, "
                       "local_demand bigint, demand bigint, move_units bigint")


WAREHOUSE_REBALANCE_SQL = """
WITH cities AS (
  SELECT lower(trim(city)) AS city, MIN(id) AS warehouse_id FROM warehouses WHERE trim(city) <> '' GROUP BY 1
), addresses AS (
  SELECT order_id, lower(arg_min(shipping_address, id)) AS address FROM delivery GROUP BY order_id
), placed AS (
  SELECT order_id, city, row_number() OVER (PARTITION BY order_id
           ORDER BY position(reverse(city) IN reverse(address)), length(city) DESC) AS place
  FROM addresses JOIN cities ON contains(address, city)
), demand AS (
  SELECT d.product_id, p.city, SUM(d.quantity) AS demand
  FROM order_detail d JOIN shop_orders o ON o.id = d.order_id JOIN placed p ON p.order_id = o.id AND p.place = 1
  WHERE d.quantity > 0 AND lower(trim(o.status)) = 'processing' GROUP BY ALL
), held AS (
  SELECT s.product_id, MIN(w.id) AS from_id, ANY_VALUE(lower(trim(w.city))) AS from_city, SUM(s.inventory) AS stock
  FROM (SELECT DISTINCT * FROM product_storage WHERE inventory > 0) s JOIN warehouses w ON w.id = s.storage_id
  WHERE s.product_id IN (SELECT id FROM products) GROUP BY s.product_id HAVING COUNT(DISTINCT w.id) = 1
), asked AS (
  SELECT h.*, c.warehouse_id, d.demand, coalesce((SELECT SUM(l.demand) FROM demand l
           WHERE l.product_id = h.product_id AND l.city = h.from_city), 0) AS local_demand
  FROM held h JOIN demand d USING (product_id) JOIN cities c ON c.city = d.city WHERE d.city <> h.from_city
)
SELECT product_id, from_id AS from_warehouse_id, warehouse_id AS to_warehouse_id, CAST(stock AS BIGINT) AS stock,
       CAST(local_demand AS BIGINT) AS local_demand, CAST(demand AS BIGINT) AS demand,
       CAST(greatest(0, least(demand, greatest(0, stock - local_demand) - coalesce(SUM(demand) OVER (
         PARTITION BY product_id ORDER BY demand DESC, warehouse_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS BIGINT) AS move_units
FROM asked
"""
