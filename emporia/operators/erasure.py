"""Erase the personal data of customers who stopped ordering, and keep their orders for the books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import as_of_ts, conform, norm
from emporia.operators.accounts import account_identifiers
from emporia.operators.merging import ONLY_CUSTOMER
from emporia.session import checkpointed
from emporia.sources.tables import SCHEMAS, Shop

#: Stands for an erased name or address.
ERASED = "erased"
#: As long as a real hash, but the hash of no password.
NO_PASSWORD = "*" * 60
LOGGED = ["username", "email", "password_hashed", "payload"]


def inactive_customers(shop: Shop, since: str) -> DataFrame:
    """Ids (``account_id``) of accounts that are only customers and placed no order at ``since`` or later."""
    active = shop.shop_orders.filter(F.col("date") >= as_of_ts(since)).select(F.col("customer_id").alias("account_id"))
    return shop.accounts.filter(ONLY_CUSTOMER).select(F.col("id").alias("account_id")).join(active, "account_id", "left_anti")


def _where(df: DataFrame, column: str, keys: DataFrame, changes: dict) -> DataFrame:
    """``df`` with ``changes`` made in the rows whose ``column`` is among ``keys`` (one column, no repeats)."""
    hit = keys.toDF("_key").withColumn("_hit", F.lit(True))
    marked = df.join(hit, df[column] == hit["_key"], "left")
    return marked.withColumns({c: F.when(F.col("_hit"), v).otherwise(F.col(c)) for c, v in changes.items()}).select(*df.columns)


def erase_customers(shop: Shop, erased: DataFrame) -> dict[str, DataFrame]:
    """Erase the accounts ``erased`` (column ``account_id``) from the accounts, shipments, reviews and the request log.

    A log event belongs to them if it names their username or email, unless an
    account that stays has that value too. All rows, ids, dates and amounts stay,
    repeated rows included. ``result`` counts what was found per account. Only
    ids are stored on the way, never an erased value.
    """
    erased = checkpointed(erased.distinct())
    names = account_identifiers(shop).select(F.col("id").alias("account_id"), "ident").distinct()
    kept = names.join(erased, "account_id", "left_anti").select("ident")
    private = names.join(erased, "account_id", "left_semi").join(kept, "ident", "left_anti")

    # Most events name nobody; they are written as they are, without a shuffle.
    log = shop.delivered_events()
    named = F.coalesce(F.length(norm("username")) > 0, F.lit(False)) | F.coalesce(F.length(norm("email")) > 0, F.lit(False))
    given = log.filter(named).select("event_id", F.explode(F.array(norm("username"), norm("email"))).alias("ident"))
    found = checkpointed(given.filter("ident <> ''").distinct().join(private, "ident").select("event_id", "account_id").distinct())
    nothing = {c: F.lit(None) for c in LOGGED}
    events = log.filter(~named).unionByName(_where(log.filter(named), "event_id", found.select("event_id").distinct(), nothing))

    orders = shop.shop_orders.select(F.col("id").alias("order_id"), F.col("customer_id").alias("account_id")).join(erased, "account_id", "left_semi")
    reviews = shop.reviews.filter("content IS NOT NULL").select(F.col("customer_id").alias("account_id"))
    result = erased
    for name, rows in (("shipments", shop.delivery.select("order_id").join(orders, "order_id")), ("reviews", reviews), ("events", found)):
        result = result.join(rows.groupBy("account_id").agg(F.count("*").alias(name)), "account_id", "left")

    accounts = _where(shop.raw("accounts"), "id", erased, {
        "username": F.concat_ws("-", F.lit(ERASED), "id"), "email": F.concat(F.lit(f"{ERASED}-"), "id", F.lit("@mail.invalid")),
        "fullname": F.lit(ERASED), "password_hashed": F.lit(NO_PASSWORD),
        "customer": F.col("customer").withField("address", F.lit(None).cast("string")).withField("dob", F.lit(None).cast("date"))})
    return {
        "result": conform(result.na.fill(0), "account_id bigint, shipments bigint, reviews bigint, events bigint"),
        "accounts": conform(accounts, SCHEMAS["accounts"]),
        "delivery": _where(shop.delivery, "order_id", orders.select("order_id").distinct(), {"shipping_address": F.lit(ERASED)}),
        "reviews": _where(shop.reviews, "customer_id", erased, {"content": F.lit(None)}),
        "app_events": conform(events, SCHEMAS["app_events"]),
    }


ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH gone AS (
  SELECT DISTINCT id FROM accounts WHERE customer IS NOT NULL AND employee IS NULL AND admin IS NULL
  AND id NOT IN (SELECT customer_id FROM shop_orders WHERE date >= TIMESTAMP '2026-01-01' AND customer_id IS NOT NULL)
), names AS (
  SELECT id, lower(trim(username)) AS ident FROM accounts UNION SELECT id, lower(trim(email)) FROM accounts
), private AS (
  SELECT id, ident FROM names WHERE ident <> '' AND id IN (FROM gone)
  AND ident NOT IN (SELECT ident FROM names WHERE id NOT IN (FROM gone) AND ident IS NOT NULL)
), given AS (
  SELECT event_id, lower(trim(username)) AS ident FROM app_events UNION SELECT event_id, lower(trim(email)) FROM app_events
), events AS (SELECT id, count(DISTINCT event_id) AS n FROM given JOIN private USING (ident) GROUP BY id),
shipments AS (SELECT customer_id AS id, count(*) AS n FROM delivery d JOIN shop_orders o ON o.id = d.order_id GROUP BY customer_id),
texts AS (SELECT customer_id AS id, count(content) AS n FROM reviews GROUP BY customer_id)
SELECT id AS account_id, coalesce(s.n, 0), coalesce(t.n, 0), coalesce(e.n, 0)
FROM gone LEFT JOIN shipments s USING (id) LEFT JOIN texts t USING (id) LEFT JOIN events e USING (id)
"""
