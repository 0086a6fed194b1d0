"""Reports over logins, searches and reviews against plain counts of the same rows."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from emporia.functions.text import python_tokens
from emporia.operators import  ranking, search
from emporia.sources.tables import Shop


def test_search_terms_per_month(spark, sf_root, duck):
    searches, users = Counter(), defaultdict(set)
    for _, ts, user, payload in duck.execute("SELECT DISTINCT event_id, ts, user_id, payload FROM app_events WHERE op = 'search'").fetchall():
        try:
            asked = json.loads(payload)["q"]
        except (TypeError, ValueError, KeyError):
            continue
        for term in set(python_tokens(asked)):
            searches[ts.date().replace(day=1), term] += 1
            users[ts.date().replace(day=1), term] |= {user} - {None}
    got = {tuple(r) for r in search.search_term_counts(Shop(spark, sf_root)).collect()}
    assert got == {(*key, n, len(users[key])) for key, n in searches.items()}


def test_approximate_leaderboard_stays_within_its_error(spark, sf_root, duck):
    got = ranking.approx_trending(Shop(spark, sf_root)).orderBy("rank").collect()
    exact = {r[1]: r[5] for r in duck.execute(ranking.TRENDING_PRODUCTS_SQL).fetchall()}
    total = Shop(spark, sf_root).order_detail.agg(F.sum("quantity")).first()[0]
    assert len(got) == len(exact) and all(abs(exact[r.product_id] - r.sales_count) <= total / 1000 for r in got if r.product_id in exact)
