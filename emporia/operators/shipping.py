"""Shipments of open orders from as few warehouses as possible.

What each order gets of a product depends on earlier orders only, so running sums give it. Which warehouse sends
it is a set cover per order under shared stock, planned in passes over all orders at once: every order asks the
warehouse that can send most of its products, and is served if stock also covers all who asked there before it.
The last pass splits what is left over the warehouses that still have some.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import norm
from emporia.functions.sequence import running_sum
from emporia.session import checkpointed
from emporia.sources.tables import Shop

IN_TURN = ("date", "order_id")
DAY = F.to_date


def served_amounts(shop: Shop, stock: DataFrame) -> DataFrame:
    """Per open order and product: ``wanted`` units, and those that earlier orders leave it (``need``)."""
    orders = shop.shop_orders.filter(norm("status") == "processing").select(F.col("id").alias("order_id"), "date")
    lines = shop.order_detail.filter("quantity > 0").join(shop.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    wanted = lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("wanted")).join(orders, "order_id")
    wanted = running_sum(wanted, ["product_id"], [F.col(c) for c in IN_TURN], F.col("wanted"), DAY("date"), "before", inclusive=False)
    held = stock.groupBy("product_id").agg(F.sum("units").alias("held"))
    left = F.coalesce("held", F.lit(0)) - F.col("before")
    return wanted.join(held, "product_id", "left").select(
        *IN_TURN, "product_id", "wanted", F.greatest(F.lit(0), F.least("wanted", left)).alias("need"))


def _reduce_stock(stock: DataFrame, sent: DataFrame) -> DataFrame:
    taken = sent.groupBy("product_id", "storage_id").agg(F.sum("units").alias("taken"))
    left = stock.join(taken, ["product_id", "storage_id"], "left")
    return left.select("product_id", "storage_id", (F.col("units") - F.coalesce("taken", F.lit(0))).alias("units"))


def _one_warehouse_each(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Shipments of one pass: what the best warehouse of each order can send, for orders not outrun by earlier ones."""
    able = lines.join(stock.withColumnRenamed("units", "held"), "product_id").filter("held >= need")
    # Equally good warehouses are chosen by a hash, so that not all orders ask the same one.
    rank = F.struct(F.count("*").alias("products"), F.xxhash64("order_id", "storage_id").alias("turn"), F.col("storage_id").alias("storage_id"))
    best = able.groupBy("order_id", "storage_id").agg(rank.alias("rank")).groupBy("order_id").agg(F.max("rank")["storage_id"].alias("storage_id"))
    asked = able.join(best, ["order_id", "storage_id"])
    asked = running_sum(asked, ["product_id", "storage_id"], [F.col(c) for c in IN_TURN], F.col("need"), DAY("date"), "asked_so_far")
    outrun = asked.filter("asked_so_far > held").select("order_id").distinct()
    return asked.join(outrun, "order_id", "left_anti").select("order_id", "product_id", "storage_id", F.col("need").alias("units"))


def _split(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Shipments of lines in turn from each product's warehouses in turn, the fullest first."""
    lines = running_sum(lines, ["product_id"], [F.col(c) for c in IN_TURN], F.col("need"), DAY("date"), "to_unit")
    fullest = Window.partitionBy("product_id").orderBy(F.desc("units"), "storage_id")
    stock = stock.filter("units > 0").withColumn("last_unit", F.sum("units").over(fullest.rowsBetween(Window.unboundedPreceding, 0)))
    overlap = F.least("to_unit", "last_unit") - F.greatest(F.col("to_unit") - F.col("need"), F.col("last_unit") - F.col("units"))
    return lines.join(stock, "product_id").select("order_id", "product_id", "storage_id", overlap.alias("units")).filter("units > 0")


def ship_open_orders(shop: Shop, passes: int = 4) -> dict[str, DataFrame]:
    """Shipments (order, product, warehouse, units), the stock left in each warehouse, and what each order still lacks.

    Orders are served by date, then id. More ``passes`` find fewer shipments
    where stock is scarce; whatever they leave is shipped all the same.
    """
    warehouses, products = shop.warehouses.select(F.col("id").alias("storage_id")), shop.products.select(F.col("id").alias("product_id"))
    stock = shop.product_storage.filter("inventory > 0").join(warehouses, "storage_id", "left_semi").join(products, "product_id", "left_semi")
    stock = checkpointed(stock.groupBy("product_id", "storage_id").agg(F.sum("inventory").alias("units")))
    amounts = checkpointed(served_amounts(shop, stock))
    lines = amounts.filter("need > 0").select(*IN_TURN, "product_id", "need")
    # Only the shipments of each pass are stored; open lines and stock follow from all of them so far.
    sent, left, open_lines = None, stock, lines
    for _ in range(passes):
        found = checkpointed(_one_warehouse_each(open_lines, left))
        if found.isEmpty():
            break
        sent = found if sent is None else sent.unionByName(found)
        left, open_lines = _reduce_stock(stock, sent), lines.join(sent, ["order_id", "product_id"], "left_anti")
    rest = _split(open_lines, left)
    result = checkpointed(rest if sent is None else sent.unionByName(rest))
    return {"result": result.select("order_id", "product_id", "storage_id", F.col("units").cast("bigint").alias("units")),
            "stock_left": _reduce_stock(stock, result),
            "lacking": amounts.filter("wanted > need").select("order_id", "product_id", (F.col("wanted") - F.col("need")).alias("units"))}
