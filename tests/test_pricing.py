import pytest

from emporia.operators import pricing
from emporia.sources.tables import Shop
from emporia.functions.columns import conform

from support import assert_same_rows


def _subtotals(shop):
    return conform(pricing.line_subtotals(shop), "line_id bigint, order_id bigint, unit_price decimal(10,2), "
                   "discount decimal(10,2), subtotal decimal(15,2)")


CASES = [
    ("line_subtotals", _subtotals, pricing.LINE_SUBTOTALS_SQL),
    ("product_discount", pricing.product_discount, pricing.PRODUCT_DISCOUNT_SQL),
    ("order_discount", pricing.order_discount, pricing.ORDER_DISCOUNT_SQL),
    ("order_totals", lambda s: conform(pricing.order_totals(s), pricing.ORDER_TOTAL_COLUMNS), pricing.ORDER_TOTALS_SQL),
    ("stored_total_drift", pricing.stored_total_drift, pricing.STORED_TOTAL_DRIFT_SQL),
    ("stamp_unit_price", pricing.stamp_unit_price, pricing.STAMP_UNIT_PRICE_SQL),
    ("valid_discounts", lambda s: pricing.valid_discounts(s, "2026-06-30 12:00:00"), pricing.VALID_DISCOUNTS_SQL),
    ("delivery_discount", pricing.delivery_discount, pricing.DELIVERY_DISCOUNT_SQL),
    ("loyalty_points", pricing.loyalty_points, pricing.LOYALTY_POINTS_SQL),
    ("order_coupon_usage", pricing.order_coupon_usage, pricing.ORDER_COUPON_USAGE_SQL),
    ("delivery_coupon_usage", pricing.delivery_coupon_usage, pricing.DELIVERY_COUPON_USAGE_SQL),
    ("coupon_redemptions", pricing.coupon_redemptions, pricing.COUPON_REDEMPTIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_pricing_matches_sql(spark, sf_root, duck, name, fn, sql):
    assert_same_rows(fn(Shop(spark, sf_root)), duck, sql)


def test_discount_taken_once_per_line(spark):
    """Two units of a 999.99 product with a 150.00 category coupon give 1849.98."""
    from emporia.functions.columns import as_of_ts
    from pyspark.sql import functions as F

    products = spark.createDataFrame(
        [(1, "phone", None, "999.99", 1, None), (3, "case", None, "249.99", 3, None)],
        "id bigint, name string, description string, price string, category_id bigint, detail string",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    discount = spark.createDataFrame(
        [(3, "CAT", "500.00", "150.00", "Discount on categories", 1, 100, 1)],
        "id bigint, discount_code string, min_value_apply string, max_discount string, type_discount string, "
        "category_id bigint, usagelimit int, usagecount bigint",
    ).select(
        "id", "discount_code", F.col("min_value_apply").cast("decimal(10,2)").alias("min_value_apply"),
        F.col("max_discount").cast("decimal(10,2)").alias("max_discount"), "type_discount",
        as_of_ts("2025-01-01 00:00:00").alias("start_date"), as_of_ts("2025-12-31 00:00:00").alias("end_date"),
        "usagecount", "category_id", "usagelimit", F.lit(True).alias("is_active"))
    shop = Shop(spark, "/nonexistent").replace(products=products, discount=discount)
    lines = spark.createDataFrame(
        [(1, 1, 2, 3), (2, 3, 1, None)],
        "line_id bigint, product_id bigint, quantity int, discount_product_id bigint",
    ).withColumn("t", as_of_ts("2025-06-01 00:00:00"))
    got = {r.line_id: (r.discount, r.subtotal) for r in pricing.price_lines(lines, shop).collect()}
    assert str(got[1][0]) == "150.00" and str(got[1][1]) == "1849.98"
    assert str(got[2][0]) == "0.00" and str(got[2][1]) == "249.99"
