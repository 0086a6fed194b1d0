"""Order requests applied as they stream in, in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import conform
from emporia.operators import orders
from emporia.sources import snapshot
from emporia.sources.tables import SCHEMAS, Shop
from emporia.streaming.common import LATENESS, read_batches, read_stream, run_until_caught_up, with_event_time

# Versions per batch: the batch itself and the flushes after it.
FLUSHES = 1_000_000

class OrderStream:
    """State of the order stream under ``out``.

    * ``state/<version>/``: published per batch (marker last): coupon table,
      stock table, requests still pending, the latest ts seen and the
      largest order and line ids in use.
    * ``verdicts``, ``new_orders``, ``new_lines``: one folder per batch.

    A request is applied once no earlier request can still arrive (its ts
    is more than the lateness allowance behind the latest ts seen), so
    requests are applied in (ts, event_id) order even when they arrive
    late; ``flush`` applies whatever is still pending when the stream stops.
    Versions leave room for flushes after each batch, so a flush never takes
    the place of a batch that Spark has yet to number.
    """

    def __init__(self, shop: Shop, out: str):
        self.shop, self.out, self.spark = shop, out, shop.spark

    def _current(self, before: int | None):
        spark = self.spark
        versions = [v for v in snapshot.list_dirs(spark, f"{self.out}/state")
                    if snapshot.exists(spark, f"{self.out}/state/{v}/{snapshot.MARKER}")
                    and (before is None or int(v) < before)]
        if not versions:
            empty = spark.createDataFrame([], SCHEMAS["app_events"])
            ids = (self.shop.shop_orders.agg(F.max("id")).first()[0] or 0,
                   self.shop.order_detail.agg(F.max("id")).first()[0] or 0)
            return self.shop.discount, self.shop.product_storage, empty, None, ids
        base = f"{self.out}/state/{versions[-1]}"
        meta = snapshot.read(spark, base, "meta").first()
        return (snapshot.read(spark, base, "discount"), snapshot.read(spark, base, "product_storage"),
                snapshot.read(spark, base, "pending"), meta.max_ts, (meta.max_order_id, meta.max_line_id))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._apply(batch, batch_id * FLUSHES)

    def _apply(self, batch: DataFrame | None, version: int, everything: bool = False) -> None:
        coupons, stock, pending, seen, ids = self._current(version)
        names = [c.split(" ")[0] for c in SCHEMAS["app_events"].split(", ")]
        if batch is not None:
            pending = pending.unionByName(batch.select(*names)).dropDuplicates(["event_id"])
            batch_max = batch.agg(F.max("ts")).first()[0]
            seen = max([t for t in (seen, batch_max) if t is not None], default=None)
        if everything or seen is None:
            ready, rest = pending, pending.limit(0)
        else:
            horizon = F.lit(seen).cast("timestamp_ntz") - F.expr(f"INTERVAL {LATENESS}")
            ready, rest = pending.filter(F.col("ts") < horizon), pending.filter(F.col("ts") >= horizon)
        view = self.shop.replace(app_events=ready, discount=coupons, product_storage=stock)
        out = orders.order_intake(view, id_base=ids)
        for name in ("verdicts", "new_orders", "new_lines"):
            df = out["result"] if name == "verdicts" else out[name]
            df.write.mode("overwrite").parquet(f"{self.out}/{name}/batch_id={version}")
        # The largest ids now in use, so the next batch needs no scan of the order tables.
        written = [self.spark.read.parquet(f"{self.out}/{n}/batch_id={version}").agg(F.max("id")).first()[0]
                   for n in ("new_orders", "new_lines")]
        ids = (max(ids[0], written[0] or 0), max(ids[1], written[1] or 0))
        meta = self.spark.createDataFrame([(seen, ids[0], ids[1])],
                                          "max_ts timestamp_ntz, max_order_id bigint, max_line_id bigint")
        snapshot.publish({"discount": out["discount"], "product_storage": out["product_storage"],
                          "pending": rest, "meta": meta}, f"{self.out}/state", f"{version:020d}")

    def flush(self) -> None:
        """Apply every pending request (the stream has stopped; nothing earlier can arrive)."""
        done = [int(v) for v in snapshot.list_dirs(self.spark, f"{self.out}/state")]
        if done:
            self._apply(None, max(done) + 1, everything=True)

    def verdicts(self) -> DataFrame:
        df = read_batches(self.spark, f"{self.out}/verdicts", orders.INTAKE_COLUMNS)
        return conform(df, orders.INTAKE_COLUMNS)


def start_orders(shop: Shop, out: str, checkpoint: str, max_files: int | None = None):
    state = OrderStream(shop, out)
    requests = with_event_time(read_stream(shop.spark, shop.root, "app_events", max_files)).filter(
        F.col("op") == "place_order").dropDuplicatesWithinWatermark(["event_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch.drop("event_time"), batch_id)

    return (requests.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_orders(shop: Shop, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    run_until_caught_up(start_orders(shop, out, checkpoint, max_files))
    state = OrderStream(shop, out)
    state.flush()
    return state.verdicts()
