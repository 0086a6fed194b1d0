"""Shopping attempts and active users against plain counts over the whole log."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from emporia.operators import activity
from emporia.sources.tables import SCHEMAS, Shop


def plain_funnel(events):
    """Attempts of events ``(event_id, ts, op, user_id)``."""
    users, out = defaultdict(set), set()
    for event_id, ts, op, user in events:
        users[user].add((ts, event_id, op))
    for user, own in users.items():
        attempt = None
        for ts, event_id, op in sorted(own):
            if attempt and ts - attempt[2] > timedelta(minutes=30):
                out.add((*attempt, "cart" if attempt[3] else "search"))
                attempt = None
            if attempt is None and op == "search":
                attempt = [event_id, user, ts, None, None]
            elif attempt and op == "cart_add" and attempt[3] is None:
                attempt[3] = event_id
            elif attempt and op == "checkout" and attempt[3] is not None:
                out.add((*attempt[:4], event_id, "checkout"))
                attempt = None
        if attempt:
            out.add((*attempt, "cart" if attempt[3] else "search"))
    return out


def test_attempts_equal_a_plain_replay(spark, sf_root):
    # Made up: one busy user with steps of exactly 0, 10 and 30 minutes, so that attempts end on the boundary.
    pick, now, rows = random.Random(2), datetime(2026, 5, 1, 20), []
    for k in range(400):
        now += timedelta(minutes=pick.choice((0, 10, 10, 30, 30, 31)))
        rows.append((80_000_000 + k, now, pick.choice(("search", "cart_add", "checkout")), -5))
    names = [c.split()[0] for c in SCHEMAS["app_events"].split(", ")]
    busy = spark.createDataFrame([tuple(dict(zip(("event_id", "ts", "op", "user_id"), r)).get(n) for n in names) for r in rows + rows[:50]], SCHEMAS["app_events"])
    log = Shop(spark, sf_root).raw("app_events").unionByName(busy).dropDuplicates(["event_id"])
    got = activity.purchase_funnel(Shop(spark, sf_root).replace(app_events=log))
    events = log.filter("op IN ('search', 'cart_add', 'checkout') AND user_id IS NOT NULL").select("event_id", "ts", "op", "user_id").collect()
    want = plain_funnel([tuple(r) for r in events])
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want and {r[5] for r in rows} == {"search", "cart", "checkout"}
    assert activity.attempts_per_day(got).agg(F.sum("attempts")).first()[0] == len(want)


def test_active_users_from_summaries_added_day_by_day(spark, sf_root, tmp_path):
    shop = Shop(spark, sf_root)
    users = defaultdict(set)
    for r in shop.app_events.select(F.to_date("ts").alias("day"), "user_id").distinct().collect():
        users[r.day].add(r.user_id)
    last = max(users)
    activity.summarise_days(shop, str(tmp_path), last=last - timedelta(days=2))
    for back in (1, 0):
        activity.summarise_days(shop, str(tmp_path), first=last - timedelta(days=back), last=last - timedelta(days=back))
    got = {r.day: (r.active_7, r.active_28) for r in activity.rolling_active_users(shop, str(tmp_path)).collect()}
    assert sorted(got) == [min(users) + timedelta(days=k) for k in range((last - min(users)).days + 1)]
    for day, counted in got.items():
        for n, active in zip((7, 28), counted):
            want = len(set().union(*(users.get(day - timedelta(days=k), ()) for k in range(n))) - {None})
            assert abs(active - want) <= 0.05 * want
