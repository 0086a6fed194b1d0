"""Product search: postings, natural-language and boolean queries, term statistics.

The index is a postings table ``(term, product_id, tf, df)``. Many searches
ask for the same words, so each distinct search is answered once (see
``retrieval``), and its ten best products go to every search of these words. Weights follow the natural-language formula ``tf * log10(N / df)^2``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.columns import conform, norm
from emporia.functions.text import tokens
from emporia.operators.retrieval import best_products
from emporia.operators.spelling import similar_terms
from emporia.session import checkpointed
from emporia.sources.tables import Shop

TOP_K = 10
SEARCH_PAYLOAD = "q string, mode string"


def build_index(shop: Shop) -> DataFrame:
    """Postings over product name and description, with term and document frequency."""
    text = F.concat_ws(" ", F.col("name"), F.col("description"))
    post = (shop.products.select(F.col("id").alias("product_id"), F.explode(tokens(text)).alias("term"))
            .groupBy("term", "product_id").agg(F.count("*").alias("tf")))
    df = post.groupBy("term").agg(F.count("*").alias("df"))
    return conform(post.join(df, "term"), "term string, product_id bigint, tf bigint, df bigint")


def search_events(shop: Shop) -> DataFrame:
    return shop.events(F.col("op") == "search").select(
        "event_id", "ts", "user_id", F.from_json("payload", SEARCH_PAYLOAD).alias("p"))


def weighted(index: DataFrame, shop: Shop) -> DataFrame:
    n = shop.products.count()
    return index.withColumn("weight", F.col("tf") * F.pow(F.log10(F.lit(float(n)) / F.col("df")), 2))


def answer(searches: DataFrame, weights: DataFrame, wanted: Column, required: Column, excluded: Column, k: int = TOP_K) -> DataFrame:
    """The best products of ``searches`` (event_id, asked) by the summed ``weights`` (term, product_id, weight) of their terms.

    ``wanted``, ``required`` and ``excluded`` are arrays of terms taken from ``asked``. Equal searches are answered once.
    """
    asked = checkpointed(searches.select("asked").distinct().withColumn("search", F.monotonically_increasing_id()))
    terms = asked.select("search", wanted.alias("wanted"), required.alias("required"), excluded.alias("excluded"))
    w = Window.partitionBy("search").orderBy(F.col("score").desc(), F.col("product_id").asc())
    ranked = best_products(terms, weights, k).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    best = ranked.groupBy("search").agg(F.collect_list(F.struct("rank", "product_id", "score")).alias("best"))
    found = searches.join(asked.join(best, "search"), "asked").select("event_id", F.explode("best").alias("b")).select("event_id", "b.*")
    return conform(found, "event_id bigint, rank int, product_id bigint, score double")


def natural_searches(shop: Shop) -> DataFrame:
    """``(event_id, asked)``: natural-language searches with their distinct terms in order."""
    ev = search_events(shop).filter(F.col("p.mode").isNull() | (norm("p.mode") == "natural"))
    return ev.select("event_id", F.array_sort(F.array_distinct(tokens(F.col("p.q")))).alias("asked")).filter(F.size("asked") > 0)


def score_natural(searches: DataFrame, weights: DataFrame) -> DataFrame:
    """Answer ``searches`` with the summed ``weights`` (term, product_id, weight) of their terms."""
    none = F.array().cast("array<string>")
    return answer(searches, weights, F.col("asked"), none, none)


def search_natural(shop: Shop, index: DataFrame | None = None) -> DataFrame:
    index = build_index(shop) if index is None else index
    return score_natural(natural_searches(shop), weighted(index, shop))


def search_typo_tolerant(shop: Shop, index: DataFrame | None = None) -> DataFrame:
    """Natural-language search in which a term also finds terms that differ by a typing error or two.

    Per product, a term counts with the best weight among the terms it finds
    there, divided by one more than their distance.
    """
    index = weighted(build_index(shop) if index is None else index, shop)
    searches = checkpointed(natural_searches(shop))
    asked = searches.select(F.explode("asked").alias("query")).distinct()
    near = similar_terms(asked, index.select("term").distinct())
    weights = near.join(index, "term").groupBy(F.col("query").alias("term"), "product_id").agg(
        F.max(F.col("weight") / (1 + F.col("distance"))).alias("weight"))
    return score_natural(searches, checkpointed(weights))


def boolean_searches(shop: Shop) -> DataFrame:
    """``(event_id, asked)``: boolean searches with their distinct ``(mode, term)``; mode is must, must_not or should."""
    ev = search_events(shop).filter(norm("p.mode") == "boolean")
    mode = lambda word: F.when(word.startswith("+"), "must").when(word.startswith("-"), "must_not").otherwise("should")
    terms = F.flatten(F.transform(F.split(F.trim(F.col("p.q")), r"\s+"), lambda word: F.transform(
        tokens(word), lambda term: F.struct(mode(word).alias("mode"), term.alias("term")))))
    return ev.select("event_id", F.array_sort(F.array_distinct(terms)).alias("asked")).filter(F.size("asked") > 0)


def search_boolean(shop: Shop, index: DataFrame | None = None) -> DataFrame:
    """Products holding every required term and no excluded term (and, with no
    required term, at least one optional one), ten best per search."""
    index = weighted(build_index(shop) if index is None else index, shop)
    terms = lambda *modes: F.array_distinct(F.transform(F.filter("asked", lambda a: a["mode"].isin(*modes)), lambda a: a["term"]))
    return answer(boolean_searches(shop), index, terms("must", "should"), terms("must"), terms("must_not"))


def search_term_counts(shop: Shop) -> DataFrame:
    ev = search_events(shop)
    terms = ev.select("event_id", "user_id", F.trunc("ts", "month").alias("month"),
                      F.explode(F.array_distinct(tokens(F.col("p.q")))).alias("term"))
    df = terms.groupBy("month", "term").agg(F.count("*").alias("searches"), F.countDistinct("user_id").alias("users"))
    return conform(df, "month date, term string, searches bigint, users bigint")
