"""Record clean-up job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.operators import master_data
from emporia.plans.publishing import publish_and_read
from emporia.sources.tables import Shop

CLEANED_AS_OF = "2027-01-01 00:00:00"


def clean_master_data(spark: SparkSession, root: str) -> DataFrame:
    return publish_and_read(spark, "clean_master_data", **master_data.clean_master_data(Shop(spark, root), CLEANED_AS_OF))
