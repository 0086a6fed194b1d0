"""Split a corpus into shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash. A shard that is over the
byte limit is split on one more bit, and only that shard, until every shard
fits. Repeated rows share all bits; they are numbered and split by number. All
work but the last join is DataFrame code on one narrow row per document.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import stored


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def shard(docs: DataFrame, limit: int, size: Column | None = None) -> DataFrame:
    """``docs`` (with doc_id and text) plus a struct column ``shard``.

    ``shard`` holds name (the hash bits that its documents share), bytes (of
    the document) and shard_bytes. ``size`` defaults to the UTF-8 length of
    the text, 0 for null. A document above ``limit`` gets a shard of its own;
    only such a shard can be over the limit. Where rows equal in doc_id and
    text are too many for one shard, the names of theirs end in a plus sign and
    a number. An input column of the name ``shard`` is replaced.
    """
    size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0)).cast("long")
    keyed = docs.drop("shard").withColumns({"hash": F.xxhash64("doc_id", "text"), "bytes": size})
    rows = stored(keyed.groupBy("hash").agg(F.sum("bytes").alias("bytes")), "shard-hashes")
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth, left, placed = max(0, math.ceil(math.log2(max(1, total / limit)))), rows, []
    while True:
        left = left.withColumn("prefix", _prefix(depth))
        buckets = left.groupBy("prefix").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("n"))
        buckets = stored(buckets.withColumn("fits", (F.col("shard_bytes") <= limit) | (F.col("n") == 1)), "shard-directory")
        name = F.lpad(F.bin("prefix"), depth, "0") if depth else F.lit("")
        placed.append(left.join(buckets.filter("fits"), "prefix").select("hash", name.alias("name"), "shard_bytes"))
        over = buckets.filter("NOT fits")
        if over.isEmpty():
            break
        left = left.join(over, "prefix", "left_semi").drop("prefix")
        depth += 1
    names = reduce(DataFrame.union, placed)
    # Only repeated rows can be over the limit together and within it alone.
    repeated = (F.col("shard_bytes") > limit) & (F.col("bytes") < F.col("shard_bytes"))
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("bytes", F.lit(1))))
    part = F.floor((F.row_number().over(Window.partitionBy("hash").orderBy("hash")) - 1) / each)
    split = keyed.join(names, "hash").withColumn("part", F.when(repeated, part))
    return split.select(*docs.drop("shard").columns, F.struct(
        F.when(F.col("part").isNull(), F.col("name")).otherwise(F.concat("name", F.lit("+"), "part")).alias("name"), "bytes",
        F.when(F.col("part").isNull(), F.col("shard_bytes")).otherwise(
            F.least(each * F.col("bytes"), F.col("shard_bytes") - F.col("part") * each * F.col("bytes"))).cast("long").alias("shard_bytes")).alias("shard"))
