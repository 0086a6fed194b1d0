import pytest

from emporia.operators import reports
from emporia.sources.tables import Shop

from support import assert_same_rows

CASES = [
    ("revenue_report", reports.revenue_report, reports.REVENUE_REPORT_SQL),
    ("customer_report", reports.customer_report, reports.CUSTOMER_REPORT_SQL),
    ("inventory_report", reports.inventory_report, reports.INVENTORY_REPORT_SQL),
    ("delivery_performance", reports.delivery_performance, reports.DELIVERY_PERFORMANCE_SQL),
    ("bill_reconciliation", reports.bill_reconciliation, reports.BILL_RECONCILIATION_SQL),
    ("coupon_effectiveness", reports.coupon_effectiveness, reports.COUPON_EFFECTIVENESS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_root, duck, name, fn, sql):
    assert_same_rows(fn(Shop(spark, sf_root)), duck, sql)


def test_revenue_levels_add_up(spark, sf_root):
    df = reports.revenue_report(Shop(spark, sf_root))
    rows = df.collect()
    total = [r for r in rows if r.level == "total"][0]
    assert sum(r.units for r in rows if r.level == "month") == total.units
    assert sum(r.net for r in rows if r.level == "category") == total.net
