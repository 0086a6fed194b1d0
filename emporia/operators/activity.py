"""What customers do in the shop: where shopping attempts stop, and how many people are active."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import conform
from emporia.functions.sequence import gap_segments
from emporia.session import portable
from emporia.sources.tables import Shop

ATTEMPT_S = 30 * 60
FUNNEL_COLUMNS = "search_event_id bigint, user_id bigint, started_at timestamp_ntz, cart_event_id bigint, checkout_event_id bigint, stage string"
# 2^15 registers keep merged counts within about 0.6 % of the truth (one standard error).
SKETCH_BITS = 15


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Attempts from events (user_id, segment, at, event_id, op, ts) that come in order, one event at a time."""
    names = [c.split()[0] for c in FUNNEL_COLUMNS.split(", ")]
    place, attempt, ends = None, None, 0
    for batch in batches:
        done = []
        for user, segment, at, event_id, op, ts in batch.itertuples(index=False, name=None):
            if attempt and (place != (user, segment) or at > ends):
                done.append(attempt)
                attempt = None
            place = user, segment
            if attempt is None:
                if op == "search":
                    attempt, ends = [event_id, user, ts, None, None, "search"], at + ATTEMPT_S * 1_000_000
            elif op == "cart_add" and attempt[3] is None:
                attempt[3], attempt[5] = event_id, "cart"
            elif op == "checkout" and attempt[3] is not None:
                done.append([*attempt[:4], event_id, "checkout"])
                attempt = None
        yield pd.DataFrame(done, columns=names).astype({"cart_event_id": "Int64", "checkout_event_id": "Int64"})
    if attempt:
        yield pd.DataFrame([attempt], columns=names).astype({"cart_event_id": "Int64", "checkout_event_id": "Int64"})


def purchase_funnel(shop: Shop) -> DataFrame:
    """One row per shopping attempt: its search, the first cart event and checkout that follow in order, and how far it came.

    A search starts an attempt unless one is open; it stays open for 30
    minutes or until its checkout. No attempt outlasts a longer pause, so a busy
    user's log is cut at such pauses and its parts are followed on their own,
    each event by event, without holding any of them in memory.
    """
    events = shop.events(F.col("op").isin("search", "cart_add", "checkout") & F.col("user_id").isNotNull())
    events = gap_segments(events.select("user_id", "event_id", "op", "ts"), "user_id", ATTEMPT_S + 1e-6, F.to_date("ts"))
    ordered = events.select("user_id", F.col("seg_id").alias("segment"), F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "event_id", "op", "ts")
    ordered = ordered.repartition("user_id", "segment").sortWithinPartitions("user_id", "segment", "at", "event_id")
    return ordered.mapInPandas(_follow, FUNNEL_COLUMNS)


def attempts_per_day(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy(F.to_date("started_at").alias("day"), "stage").agg(F.count("*").alias("attempts"))


def summarise_days(shop: Shop, folder: str, first: date | None = None, last: date | None = None) -> None:
    """Store one mergeable summary of active users per day of the log under ``folder``, replacing those of the same days.

    With ``first`` and ``last`` only the log of these days is read.
    """
    log = shop.delivered_events()
    if first:
        log = log.filter(F.col("ts") >= F.lit(first).cast("timestamp_ntz"))
    if last:
        log = log.filter(F.col("ts") < F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
    daily = log.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    (daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def rolling_active_users(shop: Shop, folder: str) -> DataFrame:
    """Users active in the 7 and 28 days up to each day, merged from the summaries under ``folder``."""
    stored = shop.spark.read.schema("users binary, day date").parquet(folder)
    span = stored.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    counted = stored.select("users", F.explode(F.sequence("day", F.date_add("day", 27))).alias("to"), "day")
    merged = counted.groupBy(F.col("to").alias("day")).agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("day") > F.date_sub("to", n), F.col("users")))).alias(f"active_{n}") for n in (7, 28)))
    return conform(days.join(merged, "day", "left").fillna(0), "day date, active_7 double, active_28 double")


portable(sys.modules[__name__])
