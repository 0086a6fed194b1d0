"""Running best-seller totals from a stream of order lines, republished whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import conform, norm
from emporia.operators import ranking
from emporia.sources import snapshot
from emporia.sources.tables import Shop
from emporia.streaming.common import read_stream, run_until_caught_up


def start_trending(shop: Shop, out: str, checkpoint: str, max_files: int | None = None):
    """Keep units per product of received orders' lines; republish the top 100 per batch.

    The stream of lines is joined with the (static) received orders and
    summed per product; the running totals are the only state (one row per
    product). Each batch publishes a complete leaderboard as a new version
    under ``out`` with its marker last, so readers see whole boards only.
    """
    spark = shop.spark
    lines = read_stream(spark, shop.root, "order_detail", max_files).filter(F.col("quantity") > 0)
    received = shop.shop_orders.filter(norm("status") == "received").select(F.col("id").alias("order_id"))
    totals = lines.join(received, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("sales_count"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = shop.products.select(F.col("id").alias("product_id"))
        top = ranking.rank_top(batch.join(known, "product_id", "left_semi"), ranking.LEADERBOARD_SIZE)
        details = shop.products.select(F.col("id").alias("product_id"), "name", "price", "description")
        board = conform(top.join(details, "product_id"), ranking.TRENDING_COLUMNS)
        now = F.current_timestamp().cast("timestamp_ntz")
        board = board.withColumn("refreshed_at", now).withColumn(
            "expires_at", F.col("refreshed_at") + F.make_dt_interval(secs=F.lit(ranking.LEADERBOARD_TTL_S)))
        snapshot.publish({"leaderboard": board}, out, f"{batch_id:012d}")

    return (totals.writeStream.outputMode("complete").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def published(spark: SparkSession, out: str) -> DataFrame:
    base = snapshot.latest(spark, out)
    if base is None:
        return spark.createDataFrame([], ranking.TRENDING_COLUMNS)
    return conform(snapshot.read(spark, base, "leaderboard"), ranking.TRENDING_COLUMNS)


def stream_trending(shop: Shop, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    run_until_caught_up(start_trending(shop, out, checkpoint, max_files))
    return published(shop.spark, out)
