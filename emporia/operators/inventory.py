"""Stock checks, quotes and allocation of demand to warehouses.

Allocation follows the shop's rule: a line drains its product's stock rows
ranked by current inventory (largest first, ties by lower stock id),
taking each row fully before moving to the next. Because the ranking
changes after every line, lines of one product are replayed in order.
That replay is bounded: once a product's cumulative demand reaches its
total stock, every later line is pure shortfall and is settled without
replay. Cumulative demand is a bucketed running sum, so a best-selling
product's lines are spread over many tasks; only the lines that still find
stock (at most one per unit of stock) reach the per-product fold.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import conform, norm
from emporia.functions.sequence import running_sum
from emporia.session import checkpointed, portable
from emporia.sources.tables import Shop

PICK_SCHEMA = "line_id bigint, stock_id bigint, units bigint"


def cart_add_requests(shop: Shop) -> DataFrame:
    ev = shop.events((F.col("op") == "cart_add") & F.col("product_id").isNotNull())
    return ev.select("event_id", "ts", "user_id", "product_id",
                     F.coalesce(F.col("quantity"), F.lit(1)).alias("quantity"))


def stock_totals(shop: Shop) -> DataFrame:
    """Summed inventory per product over all its stock rows (negative values included)."""
    return shop.product_storage.groupBy("product_id").agg(
        F.sum("inventory").alias("stock"), F.count("*").alias("stock_rows"))


def check_inventory(shop: Shop) -> DataFrame:
    df = cart_add_requests(shop).join(stock_totals(shop), "product_id", "left").withColumn(
        "stock", F.coalesce("stock", F.lit(0))).withColumn("enough", F.col("stock") >= F.col("quantity"))
    return conform(df, "event_id bigint, product_id bigint, quantity int, stock bigint, enough boolean")


def quote_requests(requests: DataFrame, shop: Shop) -> DataFrame:
    """Price ``requests`` (``event_id, product_id, quantity``) as cart items, or give the reason not."""
    prod = shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("_name"),
                                F.col("price").alias("_price"), F.lit(True).alias("_known"))
    df = requests.join(stock_totals(shop), "product_id", "left").join(prod, "product_id", "left")
    reason = (F.when(F.col("_known").isNull() | F.col("stock_rows").isNull(), F.lit("product_not_found"))
              .when(F.col("stock") < F.col("quantity"), F.lit("not_enough_inventory")))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return (df.withColumn("name", F.when(ok, F.col("_name")))
            .withColumn("price", F.when(ok, F.col("_price")))
            .withColumn("total", F.when(ok, F.col("_price") * F.col("quantity"))))


QUOTE_COLUMNS = ("event_id bigint, product_id bigint, quantity int, reason string, name string, "
                 "price decimal(10,2), total decimal(20,2)")


def quote_items(shop: Shop) -> DataFrame:
    return conform(quote_requests(cart_add_requests(shop), shop), QUOTE_COLUMNS)


def stock_rows(shop: Shop) -> DataFrame:
    """Stock rows that can be drawn from: inventory >= 0 and a known product."""
    known = shop.products.select(F.col("id").alias("product_id"))
    return shop.product_storage.filter(F.col("inventory") >= 0).join(known, "product_id", "left_semi").select(
        F.col("id").alias("stock_id"), "product_id", "storage_id", "inventory")


def open_demand(shop: Shop) -> DataFrame:
    processing = shop.shop_orders.filter(norm("status") == "processing").select(F.col("id").alias("order_id"))
    return (shop.order_detail.filter(F.col("quantity") > 0).join(processing, "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("demand")))


def allocate_demand(shop: Shop) -> DataFrame:
    """One demand per product drained over its stock rows, largest first."""
    rows = stock_rows(shop)
    demand = open_demand(shop).filter(F.col("demand") > 0)
    w = Window.partitionBy("product_id").orderBy(F.col("inventory").desc(), F.col("stock_id").asc())
    df = rows.join(demand, "product_id").withColumn(
        "stock_before", F.coalesce(F.sum("inventory").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    df = df.withColumn("take", F.greatest(F.lit(0), F.least(F.col("inventory"), F.col("demand") - F.col("stock_before"))))
    total = F.sum("inventory").over(Window.partitionBy("product_id"))
    df = (df.withColumn("inventory_before", F.col("inventory"))
          .withColumn("inventory_after", F.col("inventory") - F.col("take"))
          .withColumn("shortfall", F.greatest(F.lit(0), F.col("demand") - total)))
    return conform(df, "stock_id bigint, product_id bigint, storage_id bigint, inventory_before bigint, "
                       "take bigint, inventory_after bigint, shortfall bigint")


def stock_coverage(shop: Shop) -> DataFrame:
    stock = stock_rows(shop).groupBy("product_id").agg(F.sum("inventory").alias("stock"))
    df = (shop.products.select(F.col("id").alias("product_id"))
          .join(open_demand(shop), "product_id", "left").join(stock, "product_id", "left")
          .withColumn("demand", F.coalesce("demand", F.lit(0)))
          .withColumn("stock", F.coalesce("stock", F.lit(0))))
    cov = (F.when(F.col("demand") == 0, "no_demand").when(F.col("stock") == 0, "unstocked")
           .when(F.col("stock") < F.col("demand"), "short").otherwise("covered"))
    return conform(df.withColumn("coverage", cov), "product_id bigint, demand bigint, stock bigint, coverage string")


def _picks(rows: Iterable[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """What each line takes from which stock row, always from the fullest (the lowest id on ties).

    ``rows`` (product, kind, id, units) come product by product, first its stock
    (kind 0), then its lines in order; only the stock left is held in memory.
    """
    for _, of_product in groupby(rows, itemgetter(0)):
        stock: list[tuple[int, int]] = []
        for _, kind, row_id, units in of_product:
            if kind == 0:
                if units > 0:
                    heappush(stock, (-units, row_id))
                continue
            while units > 0 and stock:
                minus_left, stock_id = heappop(stock)
                take = min(-minus_left, units)
                units -= take
                if minus_left + take < 0:
                    heappush(stock, (minus_left + take, stock_id))
                yield row_id, stock_id, take


def _drain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = (row for pdf in batches for row in zip(*(pdf[c].tolist() for c in ("product_id", "_kind", "_id", "_units"))))
    picks = _picks(rows)
    while some := list(islice(picks, 10_000)):
        yield pd.DataFrame(some, columns=["line_id", "stock_id", "units"])


def allocate_lines(lines: DataFrame, stock: DataFrame, order: list[str], bucket: Column) -> dict[str, DataFrame]:
    """Drain ``stock`` with ``lines`` replayed in ``order`` per product.

    ``lines``: ``line_id, product_id, quantity`` plus the ``order`` columns;
    ``bucket`` is a coarse, non-decreasing function of that order used to
    spread the running demand of hot products. ``stock``: ``stock_id,
    product_id, storage_id, inventory``. Returns ``picks`` (line, stock row,
    units), ``shortfall`` per line and the resulting ``stock``.
    """
    totals = stock.groupBy("product_id").agg(F.sum("inventory").alias("_stock"))
    ranked = running_sum(lines, ["product_id"], [F.col(c) for c in order], F.col("quantity").cast("bigint"),
                         bucket, "_before", inclusive=False)
    ranked = ranked.join(totals, "product_id", "left").withColumn("_stock", F.coalesce("_stock", F.lit(0)))
    keep = list(dict.fromkeys(["line_id", "product_id", "quantity", *order]))
    active = ranked.filter(F.col("_before") < F.col("_stock")).select(*keep)

    # Stock rows and the lines that still find stock travel together, hash-partitioned by
    # product and sorted so that each product's stock rows come first, then its lines in order.
    both = (stock.select("product_id", F.lit(0).alias("_kind"), F.col("stock_id").alias("_id"),
                         F.col("inventory").alias("_units"), *[F.lit(None).alias(c) for c in order
                                                               if c not in ("line_id",)])
            .unionByName(active.select("product_id", F.lit(1).alias("_kind"), F.col("line_id").alias("_id"),
                                       F.col("quantity").cast("bigint").alias("_units"),
                                       *[c for c in order if c != "line_id"]), allowMissingColumns=True))
    sort_cols = ["product_id", "_kind", *[c if c != "line_id" else "_id" for c in order], "_id"]
    both = both.repartition("product_id").sortWithinPartitions(*sort_cols)

    # The picks feed the shortfall, the new stock and the published picks: computed once.
    picks = checkpointed(both.mapInPandas(_drain, PICK_SCHEMA))
    taken = picks.groupBy("line_id").agg(F.sum("units").alias("_taken"))
    shortfall = lines.select("line_id", "product_id", "quantity").join(taken, "line_id", "left").select(
        "line_id", "product_id", (F.col("quantity") - F.coalesce("_taken", F.lit(0))).alias("shortfall"))
    drawn = picks.groupBy("stock_id").agg(F.sum("units").alias("_drawn"))
    after = stock.join(drawn, "stock_id", "left").withColumn("inventory_before", F.col("inventory")).withColumn(
        "inventory_after", F.col("inventory") - F.coalesce("_drawn", F.lit(0))).drop("_drawn")
    return {"picks": picks, "shortfall": shortfall, "stock": after}


def order_lines_in_id_order(shop: Shop) -> DataFrame:
    known = shop.products.select(F.col("id").alias("product_id"))
    return (shop.order_detail.filter(F.col("quantity") > 0).join(known, "product_id", "left_semi")
            .select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity"))


def allocate_order_lines(shop: Shop) -> dict[str, DataFrame]:
    out = allocate_lines(order_lines_in_id_order(shop), stock_rows(shop), ["order_id", "line_id"],
                         F.floor(F.col("order_id") / F.lit(100000)))
    out["result"] = conform(out["stock"], "stock_id bigint, product_id bigint, storage_id bigint, "
                                          "inventory_before bigint, inventory_after bigint")
    return out


def stock_table_after(product_storage: DataFrame, stock_after: DataFrame) -> DataFrame:
    """The product_storage table with drawn rows at their new inventory."""
    new = stock_after.select(F.col("stock_id").alias("id"), F.col("inventory_after"))
    out = product_storage.join(new, "id", "left").withColumn(
        "inventory", F.coalesce("inventory_after", "inventory"))
    return out.select(*product_storage.columns)


# DuckDB statements of the stock rules over the raw tables, used as test oracles.
CHECK_INVENTORY_SQL = """
WITH req AS (SELECT DISTINCT event_id, product_id, coalesce(quantity, 1) AS quantity
             FROM app_events WHERE op = 'cart_add' AND product_id IS NOT NULL),
st AS (SELECT product_id, SUM(inventory) AS stock FROM product_storage GROUP BY product_id)
SELECT r.event_id, r.product_id, r.quantity, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       coalesce(s.stock, 0) >= r.quantity AS enough
FROM req r LEFT JOIN st s ON s.product_id = r.product_id
"""

QUOTE_ITEMS_SQL = """
WITH req AS (SELECT DISTINCT event_id, product_id, coalesce(quantity, 1) AS quantity
             FROM app_events WHERE op = 'cart_add' AND product_id IS NOT NULL),
st AS (SELECT product_id, SUM(inventory) AS stock FROM product_storage GROUP BY product_id),
v AS (
    SELECT r.*, p.name AS pname, p.price AS pprice,
           CASE WHEN p.id IS NULL OR s.product_id IS NULL THEN 'product_not_found'
                WHEN s.stock < r.quantity THEN 'not_enough_inventory' END AS reason
    FROM req r LEFT JOIN st s ON s.product_id = r.product_id LEFT JOIN products p ON p.id = r.product_id
)
SELECT event_id, product_id, quantity, reason,
       CASE WHEN reason IS NULL THEN pname END AS name,
       CASE WHEN reason IS NULL THEN pprice END AS price,
       CAST(CASE WHEN reason IS NULL THEN pprice * quantity END AS DECIMAL(20,2)) AS total
FROM v
"""

_STOCK_AND_DEMAND = """
WITH rows AS (SELECT id AS stock_id, product_id, storage_id, inventory FROM product_storage
              WHERE inventory >= 0 AND product_id IN (SELECT id FROM products)),
demand AS (SELECT d.product_id, SUM(d.quantity) AS demand FROM order_detail d
           JOIN shop_orders o ON o.id = d.order_id
           WHERE d.quantity > 0 AND lower(trim(o.status)) = 'processing' GROUP BY d.product_id)
"""

ALLOCATE_DEMAND_SQL = _STOCK_AND_DEMAND + """
, ranked AS (
    SELECT r.*, m.demand,
           coalesce(SUM(r.inventory) OVER (PARTITION BY r.product_id ORDER BY r.inventory DESC, r.stock_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
           SUM(r.inventory) OVER (PARTITION BY r.product_id) AS total
    FROM rows r JOIN demand m ON m.product_id = r.product_id WHERE m.demand > 0
)
SELECT stock_id, product_id, storage_id, inventory AS inventory_before,
       CAST(greatest(0, least(inventory, demand - before)) AS BIGINT) AS take,
       CAST(inventory - greatest(0, least(inventory, demand - before)) AS BIGINT) AS inventory_after,
       CAST(greatest(0, demand - total) AS BIGINT) AS shortfall
FROM ranked
"""

STOCK_COVERAGE_SQL = _STOCK_AND_DEMAND + """
SELECT p.id AS product_id, CAST(coalesce(m.demand, 0) AS BIGINT) AS demand,
       CAST(coalesce(s.stock, 0) AS BIGINT) AS stock,
       CASE WHEN coalesce(m.demand, 0) = 0 THEN 'no_demand' WHEN coalesce(s.stock, 0) = 0 THEN 'unstocked'
            WHEN s.stock < m.demand THEN 'short' ELSE 'covered' END AS coverage
FROM products p LEFT JOIN demand m ON m.product_id = p.id
LEFT JOIN (SELECT product_id, SUM(inventory) AS stock FROM rows GROUP BY product_id) s ON s.product_id = p.id
"""


portable(sys.modules[__name__])
