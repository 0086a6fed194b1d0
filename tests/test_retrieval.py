"""Block-wise search against summing every weight; searches and weights are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.operators import retrieval


def _plain(weights, wanted, required, excluded, k):
    scores = {}
    for term in wanted:
        for product, weight in weights[term].items():
            scores[product] = scores.get(product, 0) + weight
    kept = {p: s for p, s in scores.items() if all(p in weights[t] for t in required) and not any(p in weights[t] for t in excluded)}
    return sorted(kept.items(), key=lambda found: (-found[1], found[0]))[:k]


@pytest.mark.parametrize("block", [40, 1_000_000])
def test_blocks_give_the_best_products(spark, monkeypatch, block):
    monkeypatch.setattr(retrieval, "BLOCK_POSTINGS", block)
    monkeypatch.setattr(retrieval, "CHUNK_SEARCHES", 30)
    rnd = random.Random(5)
    # From a word in nearly every product to rare ones; small whole weights make ties.
    weights = {f"t{n}": {p: float(rnd.choice([0, 1, 1, 2]) * (n + 1)) for p in range(120) if rnd.random() < 0.9 / (n + 1)} for n in range(8)}
    searches = []
    for search in range(90):
        wanted = rnd.sample(sorted(weights), rnd.randint(1, 4))
        required = wanted[:rnd.choice([0, 0, 1, 2])]
        excluded = rnd.sample(sorted(set(weights) - set(wanted)), rnd.choice([0, 0, 1]))
        searches.append((search, wanted, required, excluded))
    found = retrieval.best_products(
        spark.createDataFrame(searches, "search bigint, wanted array<string>, required array<string>, excluded array<string>"),
        spark.createDataFrame([(t, p, w) for t, of in weights.items() for p, w in of.items()], "term string, product_id bigint, weight double"), 5)
    got = {}
    for r in found.collect():
        got.setdefault(r.search, []).append((r.product_id, r.score))
    for search, *terms in searches:
        best = sorted(got.get(search, []), key=lambda pair: (-pair[1], pair[0]))[:5]
        assert best == _plain(weights, *terms, 5)


def test_short_searches_look_at_few_products():
    # Two frequent words that 10 products share: only these and the best of each word can be among the best.
    ids = np.arange(100_000)
    index = {"a": (ids[::2], np.ones(50_000)), "b": (np.union1d(ids[1::2], ids[:20:2]), np.ones(50_010))}
    shared = retrieval.Shared(index, 10)
    assert len(shared.candidates(["a", "b"])) <= 30
    products, scores = retrieval.best_of(shared, ["a", "b"], [], [], 10)
    assert products.tolist() == list(range(0, 20, 2)) and scores.tolist() == [2.0] * 10


def test_few_searches_are_spread_over_tasks(spark):
    searches = spark.range(500).selectExpr("id AS search", "array('a') AS wanted", "array() AS required", "array() AS excluded")
    weights = spark.createDataFrame([("a", 1, 1.0)], "term string, product_id bigint, weight double")
    found = retrieval.best_products(searches, weights, 5).withColumn("task", F.spark_partition_id())
    assert found.count() == 500
    if spark.sparkContext.defaultParallelism >= 4:
        assert found.select("task").distinct().count() > 1
