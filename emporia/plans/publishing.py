"""Publishing helper shared by the jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession

from emporia.session import new_run_dir, work_dir
from emporia.sources import snapshot


def stable_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder that is the same on every run of ``job`` over ``source``."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark), "snapshots", job, digest)


def publish_and_read(spark: SparkSession, job: str, result: DataFrame, source: str | None = None,
                     partition_by: dict[str, list[str]] | None = None, **tables: DataFrame) -> DataFrame:
    """Publish ``result`` and the changed ``tables`` as one snapshot; return ``result`` read back.

    With ``source`` the snapshots of a job over one input share a folder. Each
    run adds a version there, so results read earlier stay whole. Reading the published
    copy cuts the lineage, so callers that keep working on the result do
    not recompute the job.
    """
    root = stable_dir(spark, job, source) if source else new_run_dir(spark, job)
    base = snapshot.publish({"result": result, **tables}, root, f"{time.time_ns():020d}", partition_by)
    return spark.read.schema(result.schema).parquet(f"{base}/result").select(*result.columns)
