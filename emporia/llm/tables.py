"""Table access and small helpers shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.session import new_run_dir


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shared_uri(spark: SparkSession, job: str) -> str:
    """A new folder in the shared work folder, as a URI that Python workers can open."""
    path = new_run_dir(spark, job)
    return f"file://{path}" if path.startswith("/") else path


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents on which no model is trained."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]
