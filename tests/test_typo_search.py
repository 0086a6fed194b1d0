"""Typo-tolerant search against comparing every query term with every word. Words and searches are made up."""

import json
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from emporia.functions.text import python_tokens
from emporia.operators import search
from emporia.operators.spelling import similar_terms
from emporia.sources.tables import SCHEMAS, Shop


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def allowed(query: str) -> int:
    return 0 if len(query) < 4 else 1 if len(query) < 8 else 2


def mistyped(pick: random.Random, word: str) -> str:
    for _ in range(pick.randint(0, 3)):
        at, letter = pick.randrange(len(word) + 1), pick.choice("abcđ")
        word = pick.choice((word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:])) or "a"
    return word


def words(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices("abcdé漢", k=pick.choice((3, 4, 5, 7, 8, 9, 12, 40)))) for _ in range(n)]


def test_similar_terms_equal_all_pairs(spark):
    pick = random.Random(8)
    known = set(words(pick, 250)) | {"aaaa", "aaaaa", "abababab", "babababa"}
    asked = {mistyped(pick, w) for w in known} | known
    got = similar_terms(spark.createDataFrame([(q,) for q in asked], "query string"), spark.createDataFrame([(t,) for t in known], "term string"))
    want = {(q, t, d) for q in asked for t in known if abs(len(q) - len(t)) < 3 and (d := distance(q, t)) <= allowed(q)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want and len(want) > 300


def test_searches_find_mistyped_products(spark, tiny_root):
    pick = random.Random(9)
    known = words(pick, 60)
    products = [(i, " ".join(pick.choices(known, k=4)), pick.choice((None, " ".join(pick.choices(known, k=9))))) for i in range(80)]
    asked = [" ".join(mistyped(pick, w).upper() for w in pick.choices(known, k=pick.randint(1, 3))) for _ in range(40)]
    payloads = [json.dumps({"q": q}) for q in [*asked, asked[0], ""]] + ["{", None]
    names = [c.split()[0] for c in SCHEMAS["app_events"].split(", ")]
    log = spark.createDataFrame(list(enumerate(payloads)), "event_id long, payload string").withColumn("op", F.lit("search"))
    log = log.select(*(F.col(c) if c in log.columns else F.lit(None).alias(c) for c in names))
    shop = Shop(spark, tiny_root).replace(app_events=log, products=spark.createDataFrame(products, "id long, name string, description string"))

    held = {i: Counter(python_tokens(f"{name} {text or ''}")) for i, name, text in products}
    df = Counter(t for terms in held.values() for t in terms)
    want = {}
    for event, q in enumerate([*asked, asked[0]]):
        scores = Counter()
        for query in set(python_tokens(q)):
            for product, terms in held.items():
                weights = [n * math.log10(len(products) / df[t]) ** 2 / (1 + d) for t, n in terms.items() if (d := distance(query, t)) <= allowed(query)]
                if weights:
                    scores[product] += max(weights)
        for rank, (product, score) in enumerate(sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:10], 1):
            want[event, rank] = (product, round(score, 6))
    got = {(r.event_id, r.rank): (r.product_id, round(r.score, 6)) for r in search.search_typo_tolerant(shop).collect()}
    assert got == want
    plain = {(r.event_id, r.product_id): r.score for r in search.search_natural(shop).collect()}
    tolerant = {(r.event_id, r.product_id): r.score for r in search.search_typo_tolerant(shop).collect()}
    assert all(tolerant[k] >= score - 1e-9 for k, score in plain.items() if k in tolerant)


def test_mistyped_searches_meet_products_in_blocks(spark, tiny_root):
    plan = search.search_typo_tolerant(Shop(spark, tiny_root))._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInPandas" in plan
