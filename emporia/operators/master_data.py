"""Clean-up of account and warehouse records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import ROLES, SEXES, conform, declared
from emporia.functions.defaults import restamped
from emporia.sources.tables import SCHEMAS, Shop


def _clean(df: DataFrame, values: dict[str, Column], table: str, as_of: str) -> DataFrame:
    """``df`` with the cleaned ``values``; rows that differ get ``as_of`` as update time and list their changed columns."""
    differs = [F.when(~v.eqNullSafe(F.col(c)), F.lit(c)) for c, v in values.items()]
    df = df.withColumn("changed_columns", F.nullif(F.concat_ws(",", *differs), F.lit("")))
    return restamped(df.withColumns(values), table, F.col("changed_columns").isNotNull(), as_of)


def clean_master_data(shop: Shop, as_of: str) -> dict[str, DataFrame]:
    """Cleaned ``accounts`` and ``warehouses``, and in ``result`` what changed in each row.

    Roles and sexes outside the declared values stay as they are. Cleaning
    clean tables changes nothing.
    """
    accounts = _clean(shop.accounts, {
        "role": F.coalesce(declared("role", ROLES), "role"), "fullname": F.trim("fullname"),
        "sex": F.coalesce(declared("sex", SEXES), "sex"), "email": F.lower(F.trim("email"))}, "accounts", as_of)
    warehouses = _clean(shop.warehouses, {"city": F.trim("city")}, "warehouses", as_of)
    changes = [df.select(F.lit(name).alias("table_name"), "id", "changed_columns", F.col(stamp).alias("updated_at"))
               for name, df, stamp in (("accounts", accounts, "updated_date"), ("warehouses", warehouses, "update_at"))]
    result = conform(changes[0].union(changes[1]), "table_name string, id bigint, changed_columns string, updated_at timestamp_ntz")
    return {"result": result, "accounts": conform(accounts, SCHEMAS["accounts"]), "warehouses": conform(warehouses, SCHEMAS["warehouses"])}


CLEAN_MASTER_DATA_SQL = """
WITH cleaned AS (
  SELECT DISTINCT id, updated_date,
    CASE WHEN lower(trim(role)) IN ('customer', 'employee', 'admin')
          AND role NOT IN ('Customer', 'Employee', 'Admin') THEN 'role' END AS r,
    CASE WHEN trim(fullname) <> fullname THEN 'fullname' END AS f,
    CASE WHEN lower(trim(sex)) IN ('female', 'male', 'other') AND sex NOT IN ('Female', 'Male', 'Other') THEN 'sex' END AS s,
    CASE WHEN lower(trim(email)) <> email THEN 'email' END AS e
  FROM accounts
), changes AS (
  SELECT 'accounts' AS table_name, id, nullif(concat_ws(',', r, f, s, e), '') AS changed_columns, updated_date AS stored FROM cleaned
  UNION ALL SELECT 'warehouses', id, CASE WHEN trim(city) <> city THEN 'city' END, update_at FROM warehouses
)
SELECT table_name, id, changed_columns,
       CASE WHEN changed_columns IS NULL THEN stored ELSE TIMESTAMP '2027-01-01 00:00:00' END AS updated_at
FROM changes
"""
