"""Declared column rules, keys and references of the shop tables.

One catalog (``ROW_RULES``, ``UNIQUE_KEYS``, ``REFERENCES``, ``ENUMS``)
drives the row checks, key checks, reference checks, the audit summary and
the validated ingest. A rule on a NULL value passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import (
    valid_json,
    ADMIN_LEVELS, BILL_STATUSES, CARRIERS, DEPARTMENTS, DISCOUNT_TYPES, ORDER_STATUSES, PAYMENT_METHODS, ROLES,
    SEXES, conform, declared, is_one_of,
)
from emporia.session import checkpointed
from emporia.sources.tables import SHOP_TABLES, Shop


def _too_long(c: str, n: int) -> Column:
    return F.char_length(F.col(c)) > n


def _not_in(c: str, values: list[str]) -> Column:
    return ~is_one_of(c, values)


# Declared column rules per table: (rule name, condition that breaks it).
def row_rules() -> dict[str, list[tuple[str, Column]]]:
    return {
        "products": [
            ("price_negative", F.col("price") < 0),
            ("name_too_long", _too_long("name", 255)),
            ("detail_not_json", F.col("detail").isNotNull() & ~valid_json("detail")),
        ],
        "warehouses": [
            ("capacity_not_positive", F.col("capacity") <= 0),
            ("city_too_long", _too_long("city", 255)),
        ],
        "product_storage": [("inventory_negative", F.col("inventory") < 0)],
        "discount": [
            ("code_too_long", _too_long("discount_code", 10)),
            ("min_negative", F.col("min_value_apply") < 0),
            ("amount_negative", F.col("max_discount") < 0),
            ("bad_discount_type", _not_in("type_discount", DISCOUNT_TYPES)),
        ],
        "accounts": [
            ("username_too_long", _too_long("username", 30)),
            ("fullname_too_long", _too_long("fullname", 30)),
            ("email_too_long", _too_long("email", 30)),
            ("bad_role", _not_in("role", ROLES)),
            ("bad_sex", _not_in("sex", SEXES)),
            ("points_negative", F.col("customer.loyalty_points") < 0),
            ("bad_department", _not_in("employee.department", DEPARTMENTS)),
            ("bad_admin_level", _not_in("admin.admin_level", ADMIN_LEVELS)),
        ],
        "shop_orders": [("bad_status", _not_in("status", ORDER_STATUSES))],
        "order_detail": [("quantity_not_positive", F.col("quantity") <= 0)],
        "bill": [
            ("bad_bill_status", _not_in("status", BILL_STATUSES)),
            ("bad_payment_method", _not_in("payment_method", PAYMENT_METHODS)),
        ],
        "delivery": [
            ("fee_negative", F.col("price_delivery") < 0),
            ("address_too_long", _too_long("shipping_address", 100)),
            ("bad_carrier", _not_in("carrier", CARRIERS)),
        ],
        "reviews": [("rating_out_of_range", ~F.col("rating").between(1, 5))],
        "shopping_cart": [("quantity_not_positive", F.col("quantity") <= 0)],
    }


# Declared primary and unique keys, columns in the order they are named.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "products": [["id"]],
    "warehouses": [["id"]],
    "product_storage": [["id"], ["product_id", "storage_id"]],
    "discount": [["id"], ["discount_code"]],
    "accounts": [["id"], ["username"]],
    "shop_orders": [["id"]],
    "order_detail": [["id"], ["order_id", "product_id"]],
    "bill": [["id"], ["transaction_id"]],
    "delivery": [["id"]],
    "reviews": [["id"], ["product_id", "customer_id"]],
    "shopping_cart": [["id"], ["product_id", "customer_id"]],
}

# Foreign keys: (child table, child column, parent set).
REFERENCES: list[tuple[str, str, str]] = [
    ("product_storage", "product_id", "products"),
    ("order_detail", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("shopping_cart", "product_id", "products"),
    ("product_storage", "storage_id", "warehouses"),
    ("shop_orders", "customer_id", "customers"),
    ("reviews", "customer_id", "customers"),
    ("shopping_cart", "customer_id", "customers"),
    ("shop_orders", "employee_id", "employees"),
    ("warehouses", "manager_id", "employees"),
    ("shop_orders", "discount_order_id", "discount"),
    ("order_detail", "discount_product_id", "discount"),
    ("delivery", "delivery_discount", "discount"),
    ("order_detail", "order_id", "shop_orders"),
    ("bill", "order_id", "shop_orders"),
    ("delivery", "order_id", "shop_orders"),
]

# Enum columns normalised to their declared spelling on ingest.
ENUMS: dict[str, dict[str, list[str]]] = {
    "discount": {"type_discount": DISCOUNT_TYPES},
    "accounts": {"role": ROLES, "sex": SEXES, "employee.department": DEPARTMENTS,
                 "admin.admin_level": ADMIN_LEVELS},
    "shop_orders": {"status": ORDER_STATUSES},
    "bill": {"status": BILL_STATUSES, "payment_method": PAYMENT_METHODS},
    "delivery": {"carrier": CARRIERS},
}


def first_column(df: DataFrame) -> str:
    return df.columns[0]


def broken_rules(df: DataFrame, table: str) -> Column:
    """Array of the names of the rules a row breaks (empty when none)."""
    checks = [F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in row_rules()[table]]
    return F.array_compact(F.array(*checks))


def check_rows(shop: Shop, tables: list[str] = SHOP_TABLES) -> DataFrame:
    parts = []
    for t in tables:
        df = shop.table(t)
        parts.append(df.select(F.lit(t).alias("table_name"), F.col(first_column(df)).alias("id"),
                               F.explode(broken_rules(df, t)).alias("rule")))
    return conform(reduce(DataFrame.unionByName, parts), "table_name string, id bigint, rule string")


def _key_part(df: DataFrame, c: str) -> Column:
    if dict(df.dtypes)[c] == "string":
        return F.lower(F.trim(F.col(c)))
    return F.col(c).cast("string")


def check_unique(shop: Shop, tables: list[str] = SHOP_TABLES) -> DataFrame:
    """Key values held by two or more distinct rows.

    Rows are grouped by the rendered key, so a hot value is pre-aggregated
    on the map side like any other.
    """
    parts = []
    for t in tables:
        df = shop.table(t)
        idc = first_column(df)
        for key in UNIQUE_KEYS[t]:
            value = F.concat_ws("|", *[_key_part(df, c) for c in key])
            has_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
            g = (df.filter(~has_null).groupBy(value.alias("key_value"))
                 .agg(F.count("*").alias("n_rows"), F.min(idc).alias("keep_id"))
                 .filter(F.col("n_rows") >= 2))
            parts.append(g.select(F.lit(t).alias("table_name"), F.lit("+".join(key)).alias("key_name"),
                                  "key_value", "n_rows", "keep_id"))
    return conform(reduce(DataFrame.unionByName, parts),
                   "table_name string, key_name string, key_value string, n_rows bigint, keep_id bigint")


def parent_keys(shop: Shop, parent: str) -> DataFrame:
    acc = shop.accounts
    if parent == "customers":
        return acc.filter(F.col("customer").isNotNull()).select(F.col("id").alias("_k"))
    if parent == "employees":
        return acc.filter(F.col("employee").isNotNull()).select(F.col("id").alias("_k"))
    return shop.table(parent).select(F.col(first_column(shop.table(parent))).alias("_k"))


def orphans(child: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent key.

    The anti join runs on the distinct child values (a partial aggregate
    collapses hot values first), and only the few missing values are joined
    back to the child rows.
    """
    values = child.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    missing = values.join(parents, "_k", "left_anti")
    return child.join(missing, child[column] == missing["_k"], "left_semi")


def check_foreign_keys(shop: Shop) -> DataFrame:
    parts = []
    for child_t, col, parent in REFERENCES:
        child = shop.table(child_t)
        bad = orphans(child, col, parent_keys(shop, parent))
        parts.append(bad.select(F.lit(child_t).alias("table_name"), F.col(first_column(child)).alias("id"),
                                F.lit(col).alias("column_name"), F.col(col).alias("missing_value")))
    return conform(reduce(DataFrame.unionByName, parts),
                   "table_name string, id bigint, column_name string, missing_value bigint")


def integrity_audit(shop: Shop) -> dict[str, DataFrame]:
    # The detail lists are both published and summarised: materialise each once.
    rows = checkpointed(check_rows(shop))
    keys = checkpointed(check_unique(shop))
    refs = checkpointed(check_foreign_keys(shop))
    summary = (
        rows.groupBy("table_name", F.lit("rows").alias("check_kind"), "rule").count()
        .unionByName(keys.groupBy("table_name", F.lit("unique").alias("check_kind"),
                                  F.col("key_name").alias("rule")).count())
        .unionByName(refs.groupBy("table_name", F.lit("foreign_key").alias("check_kind"),
                                  F.col("column_name").alias("rule")).count())
    ).withColumnRenamed("count", "violations")
    summary = conform(summary, "table_name string, check_kind string, rule string, violations bigint")
    return {"result": summary, "row_violations": rows, "key_violations": keys, "reference_violations": refs}


def normalise_enums(df: DataFrame, table: str) -> DataFrame:
    """Enum values in their declared spelling (values outside the domain are kept as they are)."""
    for c, values in ENUMS.get(table, {}).items():
        spelled = F.coalesce(declared(c, values), F.col(c))
        if "." in c:
            parent, field = c.split(".")
            df = df.withColumn(parent, F.when(F.col(parent).isNotNull(), F.col(parent).withField(field, spelled)))
        else:
            df = df.withColumn(c, spelled)
    return df


def ingest_tables(shop: Shop, tables: list[str] = SHOP_TABLES) -> dict[str, DataFrame]:
    """Collapse exact repeats, quarantine rule breakers and repeated ids, normalise enums.

    Returns the per-table summary as ``result``, ``<table>`` for each valid
    table and ``quarantine`` (table, id, reasons, row as JSON).
    """
    out: dict[str, DataFrame] = {}
    summary, quarantine = [], []
    for t in tables:
        raw = shop.raw(t)
        idc = first_column(raw)
        # Grouping by every column collapses exact repeats and keeps their multiplicity.
        distinct = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
        dup_ids = distinct.groupBy(idc).count().filter(F.col("count") > 1).select(idc, F.lit(True).alias("_dup"))
        flagged = distinct.join(dup_ids, idc, "left").withColumn(
            "_reasons", F.array_compact(F.concat(broken_rules(distinct, t),
                                                 F.array(F.when(F.col("_dup"), F.lit("duplicate_id"))))))
        # Valid rows, quarantine and counts all come from the flagged rows: materialise them once.
        flagged = checkpointed(flagged)
        bad = F.size("_reasons") > 0
        out[t] = normalise_enums(flagged.filter(~bad).select(*raw.columns), t)
        quarantine.append(flagged.filter(bad).select(
            F.lit(t).alias("table_name"), F.col(idc).alias("id"), F.col("_reasons").alias("reasons"),
            F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row")))
        summary.append(flagged.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_read"), F.count("*").alias("rows_distinct"),
                                   F.count_if(bad).alias("rows_quarantined")).withColumn("table_name", F.lit(t)))
    res = reduce(DataFrame.unionByName, summary).withColumn(
        "rows_valid", F.col("rows_distinct") - F.col("rows_quarantined"))
    out["result"] = conform(res, "table_name string, rows_read bigint, rows_distinct bigint, rows_valid bigint, "
                                 "rows_quarantined bigint")
    out["quarantine"] = reduce(DataFrame.unionByName, quarantine)
    return out


# DuckDB statements of the integrity checks over the raw tables, used as test oracles.
CHECK_ROWS_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
r AS (
    SELECT 'products' AS table_name, id, 'price_negative' AS rule FROM products WHERE price < 0
    UNION ALL SELECT 'products', id, 'name_too_long' FROM products WHERE length(name) > 255
    UNION ALL SELECT 'products', id, 'detail_not_json' FROM products WHERE detail IS NOT NULL AND NOT json_valid(detail)
    UNION ALL SELECT 'warehouses', id, 'capacity_not_positive' FROM warehouses WHERE capacity <= 0
    UNION ALL SELECT 'warehouses', id, 'city_too_long' FROM warehouses WHERE length(city) > 255
    UNION ALL SELECT 'product_storage', id, 'inventory_negative' FROM product_storage WHERE inventory < 0
    UNION ALL SELECT 'discount', id, 'code_too_long' FROM discount WHERE length(discount_code) > 10
    UNION ALL SELECT 'discount', id, 'min_negative' FROM discount WHERE min_value_apply < 0
    UNION ALL SELECT 'discount', id, 'amount_negative' FROM discount WHERE max_discount < 0
    UNION ALL SELECT 'discount', id, 'bad_discount_type' FROM discount WHERE lower(trim(type_discount))
        NOT IN ('discount on order', 'discount on delivery', 'discount on categories')
    UNION ALL SELECT 'accounts', id, 'username_too_long' FROM acc WHERE length(username) > 30
    UNION ALL SELECT 'accounts', id, 'fullname_too_long' FROM acc WHERE length(fullname) > 30
    UNION ALL SELECT 'accounts', id, 'email_too_long' FROM acc WHERE length(email) > 30
    UNION ALL SELECT 'accounts', id, 'bad_role' FROM acc WHERE lower(trim(role)) NOT IN ('customer', 'employee', 'admin')
    UNION ALL SELECT 'accounts', id, 'bad_sex' FROM acc WHERE lower(trim(sex)) NOT IN ('female', 'male', 'other')
    UNION ALL SELECT 'accounts', id, 'points_negative' FROM acc WHERE customer.loyalty_points < 0
    UNION ALL SELECT 'accounts', id, 'bad_department' FROM acc WHERE lower(trim(employee.department))
        NOT IN ('sales', 'support', 'warehouse', 'it', 'finance')
    UNION ALL SELECT 'accounts', id, 'bad_admin_level' FROM acc WHERE lower(trim(admin.admin_level))
        NOT IN ('super_admin', 'moderator', 'support')
    UNION ALL SELECT 'shop_orders', id, 'bad_status' FROM shop_orders WHERE lower(trim(status))
        NOT IN ('delivered', 'received', 'processing')
    UNION ALL SELECT 'order_detail', id, 'quantity_not_positive' FROM order_detail WHERE quantity <= 0
    UNION ALL SELECT 'bill', id, 'bad_bill_status' FROM bill WHERE lower(trim(status))
        NOT IN ('pending', 'paid', 'canceled', 'refunded')
    UNION ALL SELECT 'bill', id, 'bad_payment_method' FROM bill WHERE lower(trim(payment_method))
        NOT IN ('credit_card', 'paypal', 'bank_transfer', 'cash_on_delivery')
    UNION ALL SELECT 'delivery', id, 'fee_negative' FROM delivery WHERE price_delivery < 0
    UNION ALL SELECT 'delivery', id, 'address_too_long' FROM delivery WHERE length(shipping_address) > 100
    UNION ALL SELECT 'delivery', id, 'bad_carrier' FROM delivery WHERE lower(trim(carrier))
        NOT IN ('ghtk', 'j&t express', 'ninja van', 'vnpost', 'shopee express')
    UNION ALL SELECT 'reviews', id, 'rating_out_of_range' FROM reviews WHERE rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'shopping_cart', id, 'quantity_not_positive' FROM shopping_cart WHERE quantity <= 0
)
SELECT * FROM r
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
cust AS (SELECT id FROM acc WHERE customer IS NOT NULL),
emp AS (SELECT id FROM acc WHERE employee IS NOT NULL)
SELECT 'product_storage' AS table_name, id, 'product_id' AS column_name, product_id AS missing_value
  FROM product_storage WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'order_detail', id, 'product_id', product_id FROM order_detail WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'reviews', id, 'product_id', product_id FROM reviews WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'shopping_cart', id, 'product_id', product_id FROM shopping_cart WHERE product_id NOT IN (SELECT id FROM products)
UNION ALL SELECT 'product_storage', id, 'storage_id', storage_id FROM product_storage WHERE storage_id NOT IN (SELECT id FROM warehouses)
UNION ALL SELECT 'shop_orders', id, 'customer_id', customer_id FROM shop_orders WHERE customer_id NOT IN (SELECT id FROM cust)
UNION ALL SELECT 'reviews', id, 'customer_id', customer_id FROM reviews WHERE customer_id NOT IN (SELECT id FROM cust)
UNION ALL SELECT 'shopping_cart', id, 'customer_id', customer_id FROM shopping_cart WHERE customer_id NOT IN (SELECT id FROM cust)
UNION ALL SELECT 'shop_orders', id, 'employee_id', employee_id FROM shop_orders WHERE employee_id NOT IN (SELECT id FROM emp)
UNION ALL SELECT 'warehouses', id, 'manager_id', manager_id FROM warehouses WHERE manager_id NOT IN (SELECT id FROM emp)
UNION ALL SELECT 'shop_orders', id, 'discount_order_id', discount_order_id FROM shop_orders WHERE discount_order_id NOT IN (SELECT id FROM discount)
UNION ALL SELECT 'order_detail', id, 'discount_product_id', discount_product_id FROM order_detail WHERE discount_product_id NOT IN (SELECT id FROM discount)
UNION ALL SELECT 'delivery', id, 'delivery_discount', delivery_discount FROM delivery WHERE delivery_discount NOT IN (SELECT id FROM discount)
UNION ALL SELECT 'order_detail', id, 'order_id', order_id FROM order_detail WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'bill', id, 'order_id', order_id FROM bill WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'delivery', id, 'order_id', order_id FROM delivery WHERE order_id NOT IN (SELECT id FROM shop_orders)
"""

CHECK_UNIQUE_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
k AS (
    SELECT 'accounts' AS table_name, 'username' AS key_name, lower(trim(username)) AS key_value, id FROM acc WHERE username IS NOT NULL
    UNION ALL SELECT 'discount', 'discount_code', lower(trim(discount_code)), id FROM discount WHERE discount_code IS NOT NULL
    UNION ALL SELECT 'bill', 'transaction_id', lower(trim(transaction_id)), id FROM bill WHERE transaction_id IS NOT NULL
    UNION ALL SELECT 'reviews', 'product_id+customer_id', product_id || '|' || customer_id, id FROM reviews
        WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    UNION ALL SELECT 'shopping_cart', 'product_id+customer_id', product_id || '|' || customer_id, id FROM shopping_cart
        WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
    UNION ALL SELECT 'product_storage', 'product_id+storage_id', product_id || '|' || storage_id, id FROM product_storage
        WHERE product_id IS NOT NULL AND storage_id IS NOT NULL
    UNION ALL SELECT 'order_detail', 'order_id+product_id', order_id || '|' || product_id, id FROM order_detail
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL SELECT 'products', 'id', CAST(id AS VARCHAR), id FROM products
    UNION ALL SELECT 'accounts', 'id', CAST(id AS VARCHAR), id FROM acc
    UNION ALL SELECT 'shop_orders', 'id', CAST(id AS VARCHAR), id FROM shop_orders
    UNION ALL SELECT 'order_detail', 'id', CAST(id AS VARCHAR), id FROM order_detail
)
SELECT table_name, key_name, key_value, CAST(count(*) AS BIGINT) AS n_rows, min(id) AS keep_id
FROM k GROUP BY table_name, key_name, key_value HAVING count(*) >= 2
"""
