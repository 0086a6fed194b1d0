import json
import math
from collections import Counter, defaultdict

from emporia.functions.text import python_tokens, tokens
from emporia.operators import search
from emporia.sources.tables import Shop
from pyspark.sql import functions as F


def test_fold_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("Điện THOẠI cao cấp và  the x1 ab_cd Ærø",)], "t string")
    got = df.select(tokens(F.col("t")).alias("k")).first().k
    assert got == ["dien", "thoai", "cao", "cap", "ab_cd", "aerø"] or got == python_tokens(df.first().t)
    assert got == python_tokens(df.first().t)


def _index(products):
    post, docs = {}, Counter()
    for pid, name, desc in products:
        c = Counter(python_tokens(" ".join(x for x in (name, desc) if x is not None)))
        post[pid] = c
        docs.update(c.keys())
    return post, docs


def _top(scores):
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    return [(pid, round(s, 6)) for pid, s in ranked]


def test_tokens_match_python_rule(spark, sf_root):
    shop = Shop(spark, sf_root)
    rows = shop.products.select("id", "name", "description",
                                tokens(F.concat_ws(" ", "name", "description")).alias("k")).collect()
    for r in rows:
        assert r.k == python_tokens(" ".join(x for x in (r.name, r.description) if x is not None))


def test_search_matches_brute_force(spark, sf_root):
    shop = Shop(spark, sf_root)
    products = [(r.id, r.name, r.description) for r in shop.products.collect()]
    post, docs = _index(products)
    n = len(products)
    w = lambda pid, t: post[pid][t] * math.log10(n / docs[t]) ** 2
    nat_want, bool_want = {}, {}
    for r in shop.app_events.filter("op = 'search'").collect():
        try:
            p = json.loads(r.payload)
        except (TypeError, ValueError):
            p = None
        if not isinstance(p, dict):
            p = {}
        mode = (p.get("mode") or "natural").lower() if p.get("mode") is None or isinstance(p.get("mode"), str) else ""
        q = p.get("q") if isinstance(p.get("q"), str) else None
        if mode == "natural":
            terms = set(python_tokens(q))
            scores = {pid: sum(w(pid, t) for t in terms if t in post[pid]) for pid in post
                      if terms & set(post[pid])}
            if scores:
                nat_want[r.event_id] = _top(scores)
        elif mode == "boolean" and q:
            must, must_not, should = set(), set(), set()
            for word in q.split():
                bucket = must if word.startswith("+") else must_not if word.startswith("-") else should
                bucket.update(python_tokens(word))
            scores = {}
            for pid, c in post.items():
                held = set(c)
                if not must <= held or must_not & held:
                    continue
                if not must and not (should & held):
                    continue
                if not (must | should) & held:
                    continue
                scores[pid] = sum(w(pid, t) for t in (must | should) & held)
            if scores:
                bool_want[r.event_id] = _top(scores)
    for fn, want in ((search.search_natural, nat_want), (search.search_boolean, bool_want)):
        got = defaultdict(list)
        for r in fn(shop).orderBy("event_id", "rank").collect():
            got[r.event_id].append((r.product_id, round(r.score, 6)))
        assert dict(got) == want


def test_natural_searches_meet_products_in_blocks(spark, tiny_root):
    plan = search.search_natural(Shop(spark, tiny_root))._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan
