"""Integrity checks, audit and validated ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import integrity
from emporia.plans.publishing import publish_and_read
from emporia.sources.tables import Shop


def check_rows(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_rows(Shop(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique(Shop(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(Shop(spark, root))


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    out = integrity.integrity_audit(Shop(spark, root))
    result = out.pop("result")
    return publish_and_read(spark, "integrity_audit", result, source=root, **out)


def ingest_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validated snapshot of the eleven shop tables, with a quarantine table."""
    out = integrity.ingest_tables(Shop(spark, root))
    result = out.pop("result")
    return publish_and_read(spark, "ingest_shop_tables", result, source=root, **out)
