"""What changed between two snapshots of a table, and how to carry the changes over.

Rows are dealt into buckets by key, and each snapshot gives one digest per bucket. Only rows of buckets whose digests
differ are compared, so two snapshots that hardly differ cost two scans and almost no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _digests(df: DataFrame, key: str) -> DataFrame:
    """Row count and sum of row hashes of each bucket, whatever the order of rows."""
    # Hashes skip nulls, so which columns are null is hashed as well.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns))
    row = F.xxhash64(*df.columns, nulls).cast("decimal(38,0)")
    return df.groupBy(_bucket(key).alias("bucket")).agg(F.count("*").alias("rows"), F.sum(row).alias("digest"))


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key`` that only one snapshot holds, or whose rows differ.

    Adds ``change`` (added, removed or changed) and ``changed_columns`` (names
    joined by commas, for changed rows only) to the new values, which are null
    for removed rows. Both snapshots have the same columns, and each key once.
    """
    columns = [c for c in old.columns if c != key]
    before, after = (_digests(df, key) for df in (old, new))
    differ = before.join(after, ["bucket", "rows", "digest"], "left_anti").union(after.join(before, ["bucket", "rows", "digest"], "left_anti"))
    # One row per bucket at most, so this is small whatever the tables hold.
    differ = F.broadcast(differ.select(F.col("bucket").alias("_bucket")).distinct())
    olds, news = (df.join(differ, _bucket(key) == F.col("_bucket"), "left_semi") for df in (old, new))
    olds = olds.select(key, F.struct(*columns).alias("_old"))
    news = news.select(key, F.struct(*columns).alias("_new"))
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    both = olds.join(news, key, "full_outer").withColumns({"change": change, "changed_columns": F.concat_ws(",", *differing)})
    both = both.filter("change <> 'changed' OR changed_columns <> ''")
    return both.select(key, "change", F.when(F.col("change") == "changed", F.col("changed_columns")).alias("changed_columns"),
                       *(F.col(f"_new.{c}").alias(c) for c in columns))


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The new snapshot, from the old one and its ``changes``."""
    fresh = changes.filter("change <> 'removed'").select(*old.columns)
    return old.join(changes.select(key), key, "left_anti").select(*old.columns).union(fresh)
