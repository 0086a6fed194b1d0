"""How long deliveries take, judged fairly while some are still on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import CARRIERS, conform, declared
from emporia.sources.tables import Shop


def delivery_promise(shop: Shop, as_of: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of each carrier's shipments that arrive within a number of days.

    A shipment on the way on the date ``as_of`` counts as one that takes at
    least as long as it has taken so far. Shipments are first counted per
    carrier and age, so the running products see a few rows per carrier only.
    """
    end = F.lit(as_of).cast("date")
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), F.to_date("date").alias("ordered"))
    arrived = F.coalesce(F.col("delivered_date") <= end, F.lit(False))
    shipments = shop.delivery.join(orders, "order_id").select(
        F.coalesce(declared("carrier", CARRIERS), F.lit("unknown")).alias("carrier"), arrived.alias("arrived"),
        F.datediff(F.when(arrived, F.col("delivered_date")).otherwise(end), "ordered").alias("day"))
    ages = shipments.filter("day >= 0").groupBy("carrier", "day").agg(F.count_if("arrived").alias("arrived"), F.count("*").alias("ended"))
    older = Window.partitionBy("carrier").orderBy(F.desc("day"))
    ages = ages.withColumn("at_risk", F.sum("ended").over(older)).filter("arrived > 0")
    # Once all that are left have arrived the share is 1; the logarithm has no value there.
    so_far = Window.partitionBy("carrier").orderBy("day")
    still = F.exp(F.sum(F.log(1 - F.col("arrived") / F.col("at_risk"))).over(so_far))
    done = F.max(F.col("arrived") == F.col("at_risk")).over(so_far)
    return conform(ages.withColumn("share_arrived", F.when(done, 1.0).otherwise(1 - still)),
                   "carrier string, day int, arrived bigint, at_risk bigint, share_arrived double")
