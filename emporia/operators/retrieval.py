"""The best products of many searches at once.

Searches that share a frequent word would each be joined to all its products.
Instead, products are dealt into blocks and searches into chunks, and every
chunk meets every block once. A product that holds just one or two words of a
search is among its best only if it is among the best for these words alone,
which are found once for all searches. So a short search looks
only at those and at products with three of its words. A long one walks its
rarest words first and leaves out products that can no longer be among the
best. Only the best products of each search and block are shuffled on.
"""

from __future__ import annotations

import sys
from functools import cache, lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.session import checkpointed, portable

# Postings of a block of products, and searches of a chunk.
BLOCK_POSTINGS, CHUNK_SEARCHES = 4_000_000, 50_000
# Terms of a short search, and pairs of terms whose common products are kept at hand.
SHORT_TERMS, PAIRS_KEPT = 4, 64
# Sums of the same weights in another order differ by less than this share.
ROUNDING = 1e-9

Postings = tuple[np.ndarray, np.ndarray]


def _weights_at(postings: Postings, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``products`` a term has, and its weight there (0 where it is absent)."""
    ids, weights = postings
    at = np.minimum(np.searchsorted(ids, products), len(ids) - 1)
    held = ids[at] == products
    return held, np.where(held, weights[at], 0.0)


def _candidates(terms: list[Postings], k: int) -> np.ndarray:
    """Products with one of ``terms`` at least, among them the ``k`` of the highest summed weight."""
    terms = sorted(terms, key=lambda postings: len(postings[0]))
    left = np.cumsum([postings[1].max(initial=0.0) for postings in terms][::-1])[::-1]
    products, scores = terms[0]
    for postings, reach in zip(terms[1:], left[1:]):
        least = np.partition(scores, -k)[-k] * (1 - ROUNDING) if len(scores) >= k else 0.0
        if least > reach:
            # Products with none of the terms so far cannot get among the best any more.
            near = scores + reach >= least
            products, scores = products[near], scores[near]
            scores = scores + _weights_at(postings, products)[1]
        else:
            both = np.concatenate([products, postings[0]])
            products, at = np.unique(both, return_inverse=True)
            scores = np.bincount(at, np.concatenate([scores, postings[1]]))
    if len(scores) > k:
        products = products[scores >= np.partition(scores, -k)[-k] * (1 - ROUNDING)]
    return products


def _best(products: np.ndarray, scores: np.ndarray, k: int) -> Postings:
    """The ``k`` products with the highest scores, ties by lower id."""
    if len(scores) > k:
        high = scores >= np.partition(scores, -k)[-k]
        products, scores = products[high], scores[high]
    order = np.lexsort((products, -scores))[:k]
    return products[order], scores[order]


class Shared:
    """What searches with the same terms have in common: the ``k`` best products of a term and of a pair of terms."""

    def __init__(self, index: dict[str, Postings], k: int):
        self.index, self.k = index, k
        self.best, self.both = cache(self._best), lru_cache(PAIRS_KEPT)(self._both)

    def _both(self, a: str, b: str) -> Postings:
        few, many = sorted((self.index[a], self.index[b]), key=lambda postings: len(postings[0]))
        held, weights = _weights_at(many, few[0])
        return few[0][held], few[1][held] + weights[held]

    def _best(self, *terms: str) -> np.ndarray:
        return _best(*(self.both(*terms) if len(terms) > 1 else self.index[terms[0]]), self.k)[0]

    def candidates(self, terms: list[str]) -> np.ndarray:
        """Products with one of ``terms`` at least, among them the ``k`` of the highest summed weight."""
        found = [self.best(*some) for n in (1, 2) for some in combinations(terms, n)]
        for a, b, c in combinations(terms, 3):
            products = self.both(a, b)[0]
            if len(products):
                found.append(products[_weights_at(self.index[c], products)[0]])
        return np.unique(np.concatenate(found))


def best_of(shared: Shared, wanted: list[str], required: list[str], excluded: list[str], k: int) -> Postings:
    """The ``k`` products with the highest summed weight of ``wanted`` terms, ties by lower id, and their scores.

    They hold every required term, no excluded one, and a wanted one at least.
    """
    index, nothing = shared.index, (np.empty(0, np.int64), np.empty(0))
    terms = [index[t] for t in wanted if t in index]
    if not terms or any(t not in index for t in required):
        return nothing
    barred = [index[t] for t in excluded if t in index]

    def allowed(products: np.ndarray) -> np.ndarray:
        keep = np.ones(len(products), bool)
        for postings in barred:
            keep &= ~_weights_at(postings, products)[0]
        return keep

    if len(required):
        rarest, *others = sorted((index[t] for t in required), key=lambda postings: len(postings[0]))
        products = rarest[0]
        for postings in others:
            products = products[_weights_at(postings, products)[0]]
        products = products[allowed(products)]
    elif not barred and len(terms) <= SHORT_TERMS:
        products = shared.candidates([t for t in wanted if t in index])
    else:
        open_terms = [(ids[keep], weights[keep]) for ids, weights in terms for keep in [allowed(ids)]] if barred else terms
        products = _candidates(open_terms, k)
    # Summed in the order of the terms, so that equal products get equal scores in every block.
    scores = np.zeros(len(products))
    for postings in terms:
        scores += _weights_at(postings, products)[1]
    return _best(products, scores, k)


def _index(postings: pd.DataFrame) -> dict[str, Postings]:
    ordered = zip(postings["term"], postings["products"], postings["weights"], map(np.argsort, postings["products"]))
    return {term: (products[order], weights[order]) for term, products, weights, order in ordered}


def best_products(searches: DataFrame, weights: DataFrame, k: int) -> DataFrame:
    """``(search, product_id, score)``: candidates for the ``k`` best products of each search, the best among them.

    ``searches`` has ``search`` (a number) and the distinct terms ``wanted``, ``required`` (also wanted) and ``excluded``;
    ``weights`` has one row (term, product_id, weight) per term and product, with weights from 0.
    """
    blocks = -(-weights.count() // BLOCK_POSTINGS) or 1
    # Few searches are dealt out further, so that every core gets some.
    chunks = max(-(-searches.count() // CHUNK_SEARCHES), -(-weights.sparkSession.sparkContext.defaultParallelism // blocks))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(key: str, n: int):
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    # One row per term and block, as every chunk gets a copy.
    postings = weights.filter("product_id IS NOT NULL").groupBy("term", dealt("product_id", blocks).alias("block")).agg(
        F.collect_list("product_id").alias("products"), F.collect_list("weight").alias("weights"))
    postings = postings.select("*", every(chunks).alias("chunk"))
    asked = searches.select("search", "wanted", "required", "excluded", dealt("search", chunks).alias("chunk"), every(blocks).alias("block"))

    def answer(postings: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame({"search": [], "product_id": [], "score": []})
        # Searches that begin with the same terms follow each other.
        asked = asked.iloc[sorted(range(len(asked)), key=asked["wanted"].map(tuple).tolist().__getitem__)]
        shared = Shared(_index(postings), k)
        found = [best_of(shared, *terms, k) for terms in zip(asked["wanted"], asked["required"], asked["excluded"])]
        return pd.DataFrame({"search": np.repeat(asked["search"].to_numpy(), [len(ids) for ids, _ in found]),
                             "product_id": np.concatenate([ids for ids, _ in found]),
                             "score": np.concatenate([scores for _, scores in found])})

    # With an own number of partitions Spark does not merge small ones, which still take long.
    keys = ["block", "chunk"]
    postings, asked = (rows.repartition(2 * blocks * chunks, *keys) for rows in (postings, asked))
    return postings.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(answer, "search bigint, product_id bigint, score double")


portable(sys.modules[__name__])
