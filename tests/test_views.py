import pytest

from emporia.operators import views
from emporia.sources.tables import Shop

from support import assert_same_rows

CASES = [
    ("order_full_info", views.ORDER_FULL_INFO_SQL),
    ("product_inventory", views.PRODUCT_INVENTORY_SQL),
    ("product_reviews", views.PRODUCT_REVIEWS_SQL),
    ("customer_info", views.CUSTOMER_INFO_SQL),
    ("bill_summary", views.BILL_SUMMARY_SQL),
    ("staff_directory", views.STAFF_DIRECTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_view_matches_sql(spark, sf_root, duck, name, sql):
    df = getattr(views, name)(Shop(spark, sf_root))
    assert_same_rows(df, duck, sql)
