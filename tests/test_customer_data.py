"""Merging accounts and erasing customers: counts against SQL, and what the changed tables hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.operators import erasure, merging
from emporia.plans import customers as jobs
from emporia.sources.tables import Shop

from support import assert_same_rows

MERGED_AT = dt.datetime(2027, 1, 1)


@pytest.mark.parametrize("job,sql", [
    (jobs.merge_accounts, merging.MERGE_ACCOUNTS_SQL), (jobs.erase_inactive_customers, erasure.ERASE_INACTIVE_CUSTOMERS_SQL),
], ids=["merge", "erase"])
def test_counts_match_sql(spark, sf_root, duck, job, sql):
    assert_same_rows(job(spark, sf_root), duck, sql)


def _rows(df):
    return {r.id: r for r in df.collect()}


def test_merged_tables_follow_the_survivor(spark, sf_root):
    shop = Shop(spark, sf_root)
    out = merging.merge_accounts(shop, jobs.MERGED_AT)
    result = {r.survivor_id: r for r in out.pop("result").collect()}
    went_to = {r.account_id: r.survivor_id for r in out.pop("merged_accounts").collect()}
    assert went_to and set(went_to.values()) == set(result)

    accounts = _rows(out["accounts"])
    assert set(accounts) == set(_rows(shop.accounts)) - set(went_to)
    assert all(accounts[s].customer.loyalty_points == r.loyalty_points for s, r in result.items())
    orders = _rows(out["shop_orders"])
    assert all(orders[i].customer_id == went_to.get(r.customer_id, r.customer_id) for i, r in _rows(shop.shop_orders).items())

    for name in merging.HELD_ONCE:
        before, after = _rows(shop.table(name)), _rows(out[name])
        want = {}
        for r in before.values():
            owner = went_to.get(r.customer_id, r.customer_id)
            key = (owner, r.product_id) if owner in result else r.id
            order = (r.date, r.id) if "date" in r else r.id
            want[key] = max(want.get(key, (order, r.id)), (order, r.id))
        assert set(after) == {i for _, i in want.values()}
        for i, r in after.items():
            moved = before[i].customer_id in went_to
            assert r.customer_id == went_to.get(before[i].customer_id, before[i].customer_id)
            if "date" in r:
                assert r.date == (MERGED_AT if moved else before[i].date)

    assert merging.merge_accounts(shop.replace(**out), jobs.MERGED_AT)["result"].count() == 0


def test_account_with_two_copies_of_a_wish_keeps_one(spark, tiny_root):
    # Made up for this test: three accounts share an address apart from case and white space, a fourth has none.
    shop = Shop(spark, tiny_root)
    person = shop.accounts.filter(merging.ONLY_CUSTOMER).limit(1).drop("id", "email").crossJoin(
        spark.createDataFrame([(1, "An@x.vn"), (2, " an@x.vn"), (3, "AN@X.VN "), (4, " "), (5, "")], "id bigint, email string"))
    wishes = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 3, 7), (4, 3, 8), (5, 4, 7), (6, 4, 7), (7, 2, None), (8, 2, None)],
                                   "id bigint, customer_id bigint, product_id bigint")
    out = merging.merge_accounts(shop.replace(accounts=person, wish_list=wishes), jobs.MERGED_AT)
    assert [(r.survivor_id, r.merged, r.wishes_dropped) for r in out["result"].collect()] == [(1, 2, 2)]
    assert {(r.id, r.customer_id) for r in out["wish_list"].collect()} == {(3, 1), (4, 1), (5, 4), (6, 4), (7, 1), (8, 1)}


def test_erased_customers_leave_no_trace(spark, sf_root):
    shop = Shop(spark, sf_root)
    erased = erasure.inactive_customers(shop, jobs.ACTIVE_SINCE)
    ids = {r.account_id for r in erased.collect()}
    out = erasure.erase_customers(shop, erased)

    def names(rows):
        return {v.strip().lower() for r in rows for v in (r.username, r.email) if v and v.strip()}

    before, after = shop.accounts.collect(), out["accounts"].collect()
    secret = names(r for r in before if r.id in ids) - names(r for r in before if r.id not in ids)
    assert secret and not secret & names(after) and not secret & names(out["app_events"].select("username", "email").distinct().collect())
    gone = {r.id: r for r in after if r.id in ids}
    assert len({r.username for r in gone.values()}) == len(ids) == len({r.email for r in gone.values()})
    assert all(r.customer.address is None and r.customer.dob is None and r.fullname == erasure.ERASED for r in gone.values())

    assert sorted(r for r in after if r.id not in ids) == sorted(r for r in shop.raw("accounts").collect() if r.id not in ids)
    for name in ("accounts", "delivery", "reviews", "app_events"):
        assert out[name].count() == shop.raw(name).count()
    named = {r.event_id for r in shop.app_events.collect() if {(v or "").strip().lower() for v in (r.username, r.email)} & secret}
    changed = shop.app_events.select(F.struct("*").alias("old"), "event_id").join(
        out["app_events"].dropDuplicates(["event_id"]).select(F.struct("*").alias("new"), "event_id"), "event_id").filter("old <> new OR NOT old <=> new")
    assert {r.event_id for r in changed.select("event_id").collect()} == named
    customer = {r.id: r.customer_id for r in shop.shop_orders.collect()}
    assert all((r.shipping_address == erasure.ERASED) == (customer.get(r.order_id) in ids) for r in out["delivery"].collect())
    assert all(r.content is None for r in out["reviews"].collect() if r.customer_id in ids)
