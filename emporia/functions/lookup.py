"""Joins to a lookup table when one key, or null, has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one key are spread; the lookup table is repeated as often.
SPREAD = 32


def spread_join(df: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``df`` joined to a small ``lookup`` on ``key``, with the rows of each key spread by the column ``by``."""
    part = "_part"
    copies = lookup.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = df.withColumn(part, F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    return spread.join(copies, [key, part], how).drop(part)
