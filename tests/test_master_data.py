from emporia.operators import master_data
from emporia.plans import master_data as jobs
from emporia.sources.tables import Shop

from support import assert_same_rows


def test_changes_match_sql(spark, sf_root, duck):
    assert_same_rows(jobs.clean_master_data(spark, sf_root), duck, master_data.CLEAN_MASTER_DATA_SQL)


def test_cleaning_twice_changes_nothing(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    once = master_data.clean_master_data(shop, "2027-01-01 00:00:00")
    assert once["result"].filter("changed_columns IS NOT NULL").count() > 0
    cleaned = shop.replace(accounts=once["accounts"], warehouses=once["warehouses"])
    again = master_data.clean_master_data(cleaned, "2028-01-01 00:00:00")["result"]
    assert again.filter("changed_columns IS NOT NULL OR updated_at >= '2028-01-01'").count() == 0
