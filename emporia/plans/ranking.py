"""Leaderboard jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import ranking
from emporia.plans.publishing import stable_dir
from emporia.sources.tables import Shop

# Moment at which the leaderboard job refreshes and serves the board.
TRENDING_AS_OF = "2027-01-01 00:00:00"


def trending_products(spark: SparkSession, root: str) -> DataFrame:
    return ranking.trending_products(Shop(spark, root))


def trending_refresh(spark: SparkSession, root: str) -> DataFrame:
    board_root = stable_dir(spark, "leaderboard", root)
    return ranking.serve_leaderboard(Shop(spark, root), board_root, TRENDING_AS_OF, limit=10)


def approx_trending(spark: SparkSession, root: str) -> DataFrame:
    return ranking.approx_trending(Shop(spark, root))
