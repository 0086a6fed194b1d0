"""How many session and cart lookups a cache would answer at different times-to-live."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import conform
from emporia.operators.accounts import classify_logins
from emporia.operators.carts import apply_event, cart_events, event_rows, in_order, part_of
from emporia.session import portable
from emporia.sources.tables import Shop


def session_lookups(shop: Shop, ttls: list[int]) -> DataFrame:
    """Accesses with a token, and how many of them find a live session, per time-to-live.

    Reads never extend a session, so an access finds one exactly if the last
    login or logout of its token was a login less than the time-to-live ago.
    One pass therefore answers all times-to-live.
    """
    token = F.length(F.trim("token")) > 0
    logins = classify_logins(shop).filter((F.col("outcome") == "ok") & token).select("token", "ts", "event_id", F.lit("login").alias("op"))
    requests = shop.events(F.col("op").isin("access", "logout") & token).select("token", "ts", "event_id", "op")
    before = Window.partitionBy("token").orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    change = F.last(F.when(F.col("op") != "access", F.struct("op", "ts")), ignorenulls=True).over(before)
    accesses = logins.unionByName(requests).withColumn("change", change).filter("op = 'access'")
    login = F.when(F.col("change.op") == "login", F.col("change.ts"))
    hits = [F.struct(F.lit(t).alias("ttl_s"), F.count("*").alias("lookups"),
                     F.count_if(F.col("ts") < login + F.make_dt_interval(secs=F.lit(t))).alias("hits")) for t in ttls]
    return accesses.agg(F.array(*hits).alias("found")).select(F.inline("found"))


def _replay_all(ttls: list[int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Replay sorted cart events once per time-to-live, side by side, holding one cart each."""
    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookups, hits = 0, dict.fromkeys(ttls, 0)
        for _, rows in groupby(event_rows(batches), part_of):
            carts = dict.fromkeys(ttls)
            for r in rows:
                lookup = r["op"] == "cart_get"
                lookups += lookup
                for ttl in ttls:
                    if lookup and carts[ttl] is not None and r["ts"] < carts[ttl]["exp"]:
                        hits[ttl] += 1
                    carts[ttl], _ = apply_event(carts[ttl], r, [], ttl)
        yield pd.DataFrame({"ttl_s": ttls, "lookups": lookups, "hits": [hits[t] for t in ttls]})

    return replay


def cart_lookups(shop: Shop, ttls: list[int]) -> DataFrame:
    """Reads of a user's cart, and how many of them find a live cart (even an empty one), per time-to-live.

    A pause as long as the longest time-to-live ends every cart, so a busy user's
    log can be cut at such pauses and its parts are replayed on their own.
    """
    events = in_order(cart_events(shop, max(ttls)))
    parts = events.mapInPandas(_replay_all(ttls), "ttl_s int, lookups bigint, hits bigint")
    counts = parts.groupBy("ttl_s").agg(F.sum("lookups").alias("lookups"), F.sum("hits").alias("hits"))
    every = shop.spark.range(1).select(F.explode(F.lit(ttls)).alias("ttl_s"))
    return every.join(counts, "ttl_s", "left").na.fill(0)


def compare_ttls(shop: Shop, ttls: list[int]) -> DataFrame:
    """Lookups, hits and hit rate of the session and the cart cache for each of ``ttls`` (seconds)."""
    df = session_lookups(shop, ttls).withColumn("cache", F.lit("session")).unionByName(
        cart_lookups(shop, ttls).withColumn("cache", F.lit("cart")))
    return conform(df.withColumn("hit_rate", F.try_divide("hits", "lookups")),
                   "cache string, ttl_s int, lookups bigint, hits bigint, hit_rate double")


portable(sys.modules[__name__])
