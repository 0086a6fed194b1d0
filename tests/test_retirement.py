"""Retired catalogs and re-keyed shops, checked against plain SQL, and against built rows for the rest."""

from emporia.operators import retirement
from emporia.plans import cascade as jobs
from emporia.sources.tables import Shop

from support import rows_of_spark


def test_retire_catalog_matches_sql(spark, sf_root, duck):
    want = sorted(duck.execute(retirement.RETIRE_CATALOG_SQL).fetchall(), key=repr)
    assert rows_of_spark(jobs.retire_catalog(spark, sf_root)) == want


def test_no_surviving_row_names_a_retired_key(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    gone = retirement.retired_keys(shop)
    out = retirement.retire_catalog(shop, gone)
    for name, (cascade, nulled) in retirement.RETIRED.items():
        assert out[name].schema.names == shop.table(name).schema.names
        for column, parent in (cascade | nulled).items():
            assert out[name].join(gone[parent], out[name][column] == gone[parent].key, "left_semi").isEmpty()


def test_rekeyed_shop_keeps_every_reference(spark, tiny_root):
    shop = Shop(spark, tiny_root)
    out = retirement.rekey_shop(shop)
    counts = {(r.table_name, r.column_name): r for r in out["result"].collect()}
    assert len(counts) == 15
    for name, (follow, nulled) in retirement.REKEYED.items():
        for column, parent in follow.items():
            def resolved(child, parents):
                keys = parents.select("id").distinct()
                return child.join(keys, child[column] == keys.id, "left_semi").count()

            assert resolved(out[name], out[parent]) == resolved(shop.table(name), shop.table(parent))
        for column in follow | nulled:
            r = counts[name, column]
            assert r.changed + r.nulled + r.kept == shop.table(name).filter(f"{column} IS NOT NULL").count()
    blocked = {r.account_id for r in out["blocked_accounts"].collect()}
    assert blocked == {r.id for r in out["accounts"].filter("id < 1e15").collect()}
    assert counts["accounts", "id"].kept == len(blocked) > 0
