"""Each stream ends equal to its batch twin, also when stopped and restarted."""

import os
import shutil

from pyspark.sql import functions as F

from emporia.operators import  ranking
from emporia.sources.tables import Shop
from emporia.streaming import trending


def _same(a, b, drop=()):
    a, b = a.drop(*drop), b.drop(*drop)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_log(spark, root, folder, parts=4):
    """Copy the log into ``parts`` files by event_id range, as a stream source would receive it."""
    log = spark.read.parquet(f"{root}/app_events.parquet")
    hi = log.agg(F.max("event_id")).first()[0]
    paths = []
    for k in range(parts):
        lo, up = hi * k // parts, hi * (k + 1) // parts
        chunk = log.filter((F.col("event_id") > lo) & (F.col("event_id") <= up)) if k else \
            log.filter(F.col("event_id") <= up)
        path = os.path.join(folder, f"part{k}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for k, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(landing, f"{k}-{f}")):
                os.link(os.path.join(p, f), os.path.join(landing, f"{k}-{f}"))


def test_trending_stream_equals_batch(spark, tiny_root, tmp_path):
    got = trending.stream_trending(Shop(spark, tiny_root), str(tmp_path / "b"), str(tmp_path / "c"))
    _same(got, ranking.trending_products(Shop(spark, tiny_root)))


def _landing_with_static(spark, tiny_root, tmp_path, tables, parts):
    paths = _split_log(spark, tiny_root, str(tmp_path / "parts"), parts=parts)
    src = tmp_path / "src"
    os.makedirs(src)
    for t in tables:
        shutil.copy(f"{tiny_root}/{t}.parquet", src / f"{t}.parquet")
    return paths, src
