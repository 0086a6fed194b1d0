"""Joins of rows that mostly share one key or have none."""

from pyspark.sql import functions as F

from emporia.functions.lookup import spread_join


def test_rows_of_one_key_are_spread(spark):
    orders = spark.range(2000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 2 == 0, F.lit(5)).alias("employee_id"))
    staff = spark.createDataFrame([(5, "made up"), (6, "nobody's")], "employee_id bigint, name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = spread_join(orders, staff, "employee_id", "order_id", "left").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r.order_id, r.name) for r in joined} == {(i, None if i % 2 else "made up") for i in range(2000)} and len(joined) == 2000
    for name in ("made up", None):
        assert len({r.task for r in joined if r.name == name}) > 4
