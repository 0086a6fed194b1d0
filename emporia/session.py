"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "emporia", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs rely on UTC for calendar days and on AQE to coalesce small
    shuffle partitions and split skewed join partitions at run time.
    """
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published snapshots.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).
    When none is set and Spark runs in local mode, a fresh folder is
    created and registered; on a cluster the setting is required, since a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="emporia-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().removeprefix("file:")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh sub-folder of the work folder for one run of ``job``."""
    base = work_dir(spark)
    path = os.path.join(base, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df):
    """``df`` materialised with a reliable checkpoint in the shared work folder.

    The lineage is cut, so later branches reuse the rows instead of
    recomputing them, and lost executors cannot force a recomputation from
    the start.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps reuse its rows."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portable(module) -> None:
    """Pickle ``module``'s functions by value, so Python workers run them without importing the package.

    Used by the modules whose folds run in Python workers; on a cluster
    the package then does not have to be installed on every executor.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
