"""Bills for orders that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import as_of_ts, conform
from emporia.functions.defaults import with_defaults
from emporia.sources.tables import SCHEMAS, Shop

DUE_DAYS = 7
ISSUED_COLUMNS = SCHEMAS["bill"].replace("id bigint", "bill_id bigint", 1)


def issue_missing_bills(shop: Shop, as_of: str) -> dict[str, DataFrame]:
    """A pending bill, due in a week, for every order that no bill names; ``bill`` is the table with them added.

    New ids follow the largest one in use, and the order's id makes each
    transaction id unique, so a rerun over the same tables issues the same bills.
    """
    orders = shop.shop_orders.select(F.col("id").alias("order_id")).join(shop.bill.select("order_id"), "order_id", "left_anti")
    last = shop.bill.agg(F.max("id")).first()[0] or 0
    first = orders.agg(F.min("order_id")).first()[0] or 0
    prefix = "issued-"
    while not orders.join(shop.bill, F.lower(F.trim("transaction_id")) == F.concat(F.lit(prefix), orders.order_id), "left_semi").isEmpty():
        prefix += "new-"
    issued = orders.select(
        (F.col("order_id") - first + last + 1).alias("id"), "order_id", F.concat(F.lit(prefix), "order_id").alias("transaction_id"),
        (as_of_ts(as_of) + F.make_dt_interval(days=F.lit(DUE_DAYS))).alias("due_date"), F.lit("pending").alias("status"))
    issued = with_defaults(issued, "bill", as_of)
    return {"result": conform(issued.withColumnRenamed("id", "bill_id"), ISSUED_COLUMNS), "bill": shop.bill.unionByName(issued)}
