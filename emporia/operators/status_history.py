"""Payments and status requests applied together, and the status history that follows.

What a request can do depends on earlier ones in two ways only: a payment
settles the bill, and the last effective request set the current status. Both
are running values over an order's requests, so no row-by-row replay is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import ORDER_STATUSES, conform, declared, norm
from emporia.session import checkpointed
from emporia.sources.tables import Shop


def _judged(shop: Shop) -> DataFrame:
    """Every request with its ``reason`` if refused, and the status it really changes its order to."""
    events = shop.events(F.col("op").isin("pay", "set_status")).select("event_id", "ts", "op", "order_id", "new_status")
    bills = shop.bill.groupBy("order_id").agg(F.min(F.struct("id", "status")).alias("bill"), F.count("*").alias("bills"))
    ships = shop.delivery.groupBy("order_id").agg(F.min(F.struct("id", "delivered_date")).alias("ship"))
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), norm("status").alias("stored"), F.lit(True).alias("known"))
    df = events.join(bills, "order_id", "left").join(ships, "order_id", "left").join(orders, "order_id", "left")

    # Requests without an order have nothing in common, so each is a partition of its own.
    own = Window.partitionBy("order_id", F.when(F.col("order_id").isNull(), F.col("event_id"))).orderBy("ts", "event_id")
    before = own.rowsBetween(Window.unboundedPreceding, -1)
    pay, status = F.col("op") == "pay", F.coalesce(norm("bill.status"), F.lit("pending"))
    payable = (F.col("bills") == 1) & ~status.isin("paid", "canceled", "refunded")
    df = df.withColumn("settled", F.coalesce(F.max(pay & payable).over(before), F.lit(False)))

    refused = (F.when(F.col("bills").isNull(), "no_bill").when(F.col("bills") > 1, "ambiguous_bill")
               .when((status == "paid") | F.col("settled"), "already_paid")
               .when(status.isin("canceled", "refunded"), "canceled_or_refunded"))
    unpaid = F.col("bill.status").isNotNull() & (status != "paid") & ~F.col("settled")
    gate = (F.when(F.col("bills").isNull(), "no_bill").when(F.col("ship").isNull(), "no_delivery")
            .when(unpaid, "unpaid").when(F.col("ship.delivered_date").isNull(), "undelivered"))
    df = df.withColumns({"target": F.when(pay, "received").otherwise(declared("new_status", ORDER_STATUSES)),
                         "pay_reason": F.when(pay, refused), "gate": gate})
    # A paid bill passes the gate, so a payment moves its order under the same rule as a request.
    shipped = F.col("ship.delivered_date").isNotNull()
    passes = F.when(pay, F.col("pay_reason").isNull() & shipped).otherwise((F.col("target") == "processing") | F.col("gate").isNull())
    df = df.withColumn("effect", F.when(F.col("known") & passes, F.col("target")))
    df = df.withColumn("current", F.coalesce(F.last("effect", ignorenulls=True).over(before), "stored"))
    same = F.col("target").eqNullSafe(F.col("current"))
    reason = F.when(pay, F.col("pay_reason")).when(F.col("known").isNull(), "unknown_order").when(
        F.col("target").isNull(), "bad_status").when((F.col("target") != "processing") & ~same, F.col("gate"))
    return df.select("event_id", "ts", "op", "order_id", "new_status", F.col("bill.id").alias("bill_id"), reason.alias("reason"),
                     F.when(~same, F.col("effect")).alias("status"))


def order_status_history(shop: Shop) -> dict[str, DataFrame]:
    """Periods of unchanged status of every order, and the bills, orders and refusals that result.

    The first period holds the stored status and has no event. Requests are
    handled in order of time, then id; refused ones and those that change
    nothing start no period.
    """
    judged = checkpointed(_judged(shop))
    changes = judged.filter("status IS NOT NULL")
    first = shop.shop_orders.select(F.col("id").alias("order_id"), norm("status").alias("status"),
                                    F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    periods = first.unionByName(changes.select("order_id", "status", "event_id", F.col("ts").alias("valid_from")))
    # Nulls sort first, so the stored status leads.
    own = Window.partitionBy("order_id").orderBy("valid_from", "event_id")
    periods = periods.withColumns({"seq": F.row_number().over(own), "valid_to": F.lead("valid_from").over(own)})

    bills, orders = shop.bill, shop.shop_orders
    paid = judged.filter("op = 'pay' AND reason IS NULL").select("bill_id", F.col("ts").alias("paid_at"))
    settled = F.col("paid_at").isNotNull()
    final = changes.groupBy("order_id").agg(F.max_by("status", F.struct("ts", "event_id")).alias("final"))
    return {
        "result": conform(periods, "order_id bigint, seq int, status string, event_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"),
        "bill": bills.join(paid, bills.id == paid.bill_id, "left").withColumns(
            {"status": F.when(settled, "paid").otherwise(F.col("status")), "paid_date": F.coalesce("paid_at", "paid_date")}).select(*bills.columns),
        "shop_orders": orders.join(final, orders.id == final.order_id, "left").withColumn(
            "status", F.coalesce("final", "status")).select(*orders.columns),
        "rejected_events": judged.filter("reason IS NOT NULL").select("event_id", "ts", "op", "order_id", "new_status", "reason"),
    }
