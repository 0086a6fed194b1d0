"""Cache lookups at several times-to-live."""

import datetime as dt

from emporia.operators import lookups
from emporia.sources.tables import SCHEMAS, Shop


def _log(spark, rows):
    start = dt.datetime(2026, 3, 1, 23, 50)
    columns = [c.split()[0] for c in SCHEMAS["app_events"].split(", ")]
    made = [{"event_id": k, "ts": start + dt.timedelta(seconds=s), "op": op, "user_id": user} for k, (s, op, user) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in made], SCHEMAS["app_events"])


def test_cart_hits_follow_writes_only(spark, tiny_root):
    # Made up for this test. A miss stores the cart for the time-to-live, a hit does not extend it, clearing removes it.
    shop = Shop(spark, tiny_root)
    rows = [(0, "cart_get", 5), (59, "cart_get", 5), (60, "cart_get", 5), (200, "cart_get", 5), (210, "cart_clear", 5), (220, "cart_get", 5),
            (4000, "cart_get", 5), (100, "cart_get", None), (70, "cart_get", 6)]
    log = _log(spark, rows)
    got = {r.ttl_s: (r.lookups, r.hits) for r in lookups.cart_lookups(shop.replace(app_events=log), [60, 180, 600]).collect()}
    assert got == {60: (7, 1), 180: (7, 2), 600: (7, 3)}
