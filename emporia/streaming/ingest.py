"""Continuous ingest of the request log into a day-partitioned, de-duplicated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.columns import conform
from emporia.operators.events import ARRIVAL_RANGE, EVENT_COLUMNS, flag_late
from emporia.sources import snapshot
from emporia.streaming.common import read_batches, read_stream, run_until_caught_up, with_event_time, write_batch


def start_event_ingest(spark: SparkSession, root: str, out: str, checkpoint: str, max_files: int | None = None):
    """Start ingesting ``root``'s request log into ``out``.

    Repeated deliveries are dropped by streaming de-duplication on
    event_id within the lateness watermark (copies share their ts, so a
    copy always meets its original in the state). Each micro-batch writes
    its rows under ``out/log/batch_id=<n>/day=<date>`` and the latest ts seen
    so far under ``out/progress``; a replayed batch overwrites its own folders,
    so nothing is written twice. ``late`` compares each event with the
    latest ts of every event that arrived before it, in this batch or an
    earlier one (the log arrives in event_id order).
    """
    events = with_event_time(read_stream(spark, root, "app_events", max_files)).dropDuplicatesWithinWatermark(
        ["event_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = [int(d.partition("=")[2]) for d in snapshot.list_dirs(spark, f"{out}/progress")]
        before = max((b for b in earlier if b < batch_id), default=None)
        seen = None if before is None else spark.read.parquet(f"{out}/progress/batch_id={before}").first().max_ts
        rows = batch.drop("event_time").persist()
        flagged = flag_late(rows, seen).withColumn("day", F.to_date("ts"))
        # A day with very many events is written by several tasks, each with its own range of ids.
        write_batch(flagged.repartition("day", F.floor(F.col("event_id") / ARRIVAL_RANGE)), f"{out}/log", batch_id, ["day"])
        latest = F.greatest(F.max("ts"), F.lit(seen).cast("timestamp_ntz"))
        write_batch(rows.agg(latest.alias("max_ts")), f"{out}/progress", batch_id)
        rows.unpersist()

    return (events.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingested(spark: SparkSession, out: str) -> DataFrame:
    log = read_batches(spark, f"{out}/log", EVENT_COLUMNS + ", late boolean, day date")
    return conform(log, EVENT_COLUMNS + ", late boolean")


def stream_event_ingest(spark: SparkSession, root: str, out: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    run_until_caught_up(start_event_ingest(spark, root, out, checkpoint, max_files))
    return ingested(spark, out)
