"""Weekly demand forecast per product, for purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import conform
from emporia.sources.tables import Shop


def demand_forecast(shop: Shop, first_week: str = "2026-11-02", weeks: int = 8) -> DataFrame:
    """Expected units of every product in ``weeks`` weeks from the Monday ``first_week``.

    A product's average daily sales over the year before ``first_week`` are
    multiplied by how busy the whole shop was on each calendar day of that
    year, so sale days that return on the same date raise the right week even
    when it falls differently. Orders from ``first_week`` on are never read.
    """
    start = F.lit(first_week).cast("date")
    year_ago = F.add_months(start, -12)
    orders = shop.shop_orders.filter((F.col("date") >= year_ago) & (F.col("date") < start)).select(
        F.col("id").alias("order_id"), F.to_date("date").alias("day"))
    products = shop.products.select(F.col("id").alias("product_id")).distinct()
    lines = shop.order_detail.filter("quantity > 0").select("order_id", "product_id", "quantity")
    sold = lines.join(orders, "order_id").join(products, "product_id", "left_semi").groupBy("product_id", "day").agg(
        F.sum("quantity").alias("units"))

    length = F.datediff(start, year_ago)
    # One row per day of the year and one per week: small whatever the shop sells.
    days = sold.groupBy("day").agg(F.sum("units").alias("units"))
    average = days.agg((F.sum("units") / length).alias("average"))
    week = F.floor(F.datediff(F.add_months("day", 12), start) / 7).cast("int")
    busy = days.groupBy(week.alias("n")).agg(F.sum("units").alias("units")).withColumn("all", F.lit(1)).join(
        average.withColumn("all", F.lit(1)), "all").select("n", (F.col("units") / F.col("average")).alias("days"))
    busy = busy.filter(F.col("n") < weeks).agg(F.map_from_entries(F.collect_list(F.struct("n", "days"))).alias("busy"))

    level = sold.groupBy("product_id").agg((F.sum("units") / length).alias("daily"))
    plan = products.join(level, "product_id", "left").withColumn("all", F.lit(1)).join(
        F.broadcast(busy.withColumn("all", F.lit(1))), "all").withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    units = F.coalesce(F.col("daily") * F.try_element_at("busy", F.col("n")), F.lit(0.0))
    return conform(plan.select("product_id", F.date_add(start, F.col("n") * 7).alias("week"), units.alias("units")),
                   "product_id bigint, week date, units double")
