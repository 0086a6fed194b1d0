import pytest
from pyspark.sql import functions as F

from emporia.operators import integrity
from emporia.sources.tables import Shop

from support import assert_same_rows

CASES = [
    ("check_rows", integrity.check_rows, integrity.CHECK_ROWS_SQL),
    ("check_foreign_keys", integrity.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    ("check_unique", integrity.check_unique, integrity.CHECK_UNIQUE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_integrity_matches_sql(spark, sf_root, duck, name, fn, sql):
    assert_same_rows(fn(Shop(spark, sf_root)), duck, sql)


def test_audit_sums_match_details(spark, sf_root):
    out = integrity.integrity_audit(Shop(spark, sf_root))
    s = {r.check_kind: r.v for r in out["result"].groupBy("check_kind").agg(F.sum("violations").alias("v")).collect()}
    assert s.get("rows", 0) == out["row_violations"].count()
    assert s.get("unique", 0) == out["key_violations"].count()
    assert s.get("foreign_key", 0) == out["reference_violations"].count()
    assert out["result"].filter("violations = 0").count() == 0


def test_ingest_rerun_is_clean(spark, sf_root, tmp_path):
    shop = Shop(spark, sf_root)
    out = integrity.ingest_tables(shop)
    res = {r.table_name: r for r in out["result"].collect()}
    assert res["accounts"].rows_read > res["accounts"].rows_distinct
    for t, df in out.items():
        if t not in ("result", "quarantine"):
            df.write.parquet(str(tmp_path / f"{t}.parquet"))
    again = {r.table_name: r for r in integrity.ingest_tables(Shop(spark, str(tmp_path)))["result"].collect()}
    for t, r in res.items():
        assert again[t].rows_read == r.rows_valid
        assert again[t].rows_quarantined == 0
