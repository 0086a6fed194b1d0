"""Published tables partitioned by a column keep all rows, and a value with many rows is split over tasks."""

from pyspark.sql import functions as F

from emporia.session import new_run_dir
from emporia.sources import snapshot


def test_busy_partition_is_written_by_several_tasks(spark):
    rows = spark.range(400_000).select(F.md5(F.col("id").cast("string")).alias("text"), F.when(F.col("id") < 390_000, 1).otherwise(2).alias("day"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        base = snapshot.publish({"log": rows}, new_run_dir(spark, "busy"), "1", {"log": ["day"]})
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    log = snapshot.read(spark, base, "log")
    assert log.count() == 400_000
    assert log.filter("day = 1").select(F.input_file_name()).distinct().count() > 1
