"""Search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import search
from emporia.plans.publishing import publish_and_read, stable_dir
from emporia.sources import snapshot
from emporia.sources.tables import Shop, table_path


def _indexed(spark: SparkSession, root: str) -> str:
    """The products that an index holds: where they lie and when they were last changed."""
    return f"{root}@{snapshot.changed_at(spark, table_path(root, 'products'))}"


def search_index_build(spark: SparkSession, root: str) -> DataFrame:
    """Postings table, published for the search jobs."""
    return publish_and_read(spark, "search_index", search.build_index(Shop(spark, root)), source=_indexed(spark, root))


def _index(spark: SparkSession, root: str) -> DataFrame:
    """The postings published for the products as they are, built first if there are none."""
    base = snapshot.latest(spark, stable_dir(spark, "search_index", _indexed(spark, root)))
    return snapshot.read(spark, base, "result") if base else search_index_build(spark, root)


def search_natural(spark: SparkSession, root: str) -> DataFrame:
    return search.search_natural(Shop(spark, root), _index(spark, root))


def search_typo_tolerant(spark: SparkSession, root: str) -> DataFrame:
    return search.search_typo_tolerant(Shop(spark, root), _index(spark, root))


def search_boolean(spark: SparkSession, root: str) -> DataFrame:
    return search.search_boolean(Shop(spark, root), _index(spark, root))


def search_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return search.search_term_counts(Shop(spark, root))
