"""Publishing a set of tables together as one versioned snapshot.

A snapshot is a folder ``<root>/<version>/`` holding one Parquet directory
per table. The marker file ``_PUBLISHED`` is written last, after every table
has been committed, so a reader that only trusts marked versions never sees
a half-written set. Writing the same version again overwrites each table in
place, so a retried job replaces its snapshot instead of duplicating it.
File-system calls go through Hadoop's FileSystem, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def changed_at(spark: SparkSession, path: str) -> int:
    """When the file, or the newest file of the folder, was last changed (milliseconds since 1970)."""
    fs, jpath = _fs(spark, path)
    return max([fs.getFileStatus(jpath).getModificationTime(), *(s.getModificationTime() for s in fs.listStatus(jpath))])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def publish(
    tables: dict[str, DataFrame],
    root: str,
    version: str,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write ``tables`` under ``root/version`` and mark the version published."""
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    base = f"{root.rstrip('/')}/{version}"
    for name, df in tables.items():
        cols = (partition_by or {}).get(name)
        if cols:
            # Unlike repartition, this lets Spark split a value with very many rows over several tasks.
            df = df.hint("rebalance", *cols)
        writer = df.write.mode("overwrite")
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{base}/{name}")
    write_text(spark, f"{base}/{MARKER}", ",".join(sorted(tables)))
    return base


def latest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version under ``root`` (by name order)."""
    done = [v for v in list_dirs(spark, root) if exists(spark, f"{root}/{v}/{MARKER}")]
    return f"{root.rstrip('/')}/{done[-1]}" if done else None


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}")
