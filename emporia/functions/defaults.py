"""Declared column defaults and update times, applied to rows that a job inserts or changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporia.functions.columns import as_of_ts, conform
from emporia.sources.tables import SCHEMAS

NOW = object()

# Values that the shop's schema gives to omitted columns; NOW is the time of the insert.
DEFAULTS = {
    "shop_orders": {"total_amount": 0},
    "reviews": {"date": NOW},
    "accounts": {"created_date": NOW, "updated_date": NOW},
    "shopping_cart": {"quantity": 1, "date": NOW},
    "warehouses": {"create_at": NOW, "update_at": NOW},
    "bill": {"create_date": NOW, "payment_method": "cash_on_delivery"},
    "delivery": {"carrier": "GHTK"},
    "discount": {"start_date": NOW},
}
# Columns that take the time of every change to their row.
UPDATE_TIMES = {"reviews": "date", "accounts": "updated_date", "shopping_cart": "date", "warehouses": "update_at"}


def with_defaults(rows: DataFrame, table: str, as_of: str) -> DataFrame:
    """``rows`` with all columns of ``table``: omitted ones get their declared default, or null if they have none.

    As in an insert, a column that is given keeps its value, nulls included.
    """
    def default(name: str) -> Column:
        value = DEFAULTS.get(table, {}).get(name)
        return as_of_ts(as_of) if value is NOW else F.lit(value)

    names = [f.name for f in StructType.fromDDL(SCHEMAS[table]).fields]
    return conform(rows.withColumns({c: default(c) for c in names if c not in rows.columns}), SCHEMAS[table])


def restamped(rows: DataFrame, table: str, changed: Column, as_of: str) -> DataFrame:
    """``rows`` with the table's update time set to ``as_of`` exactly where ``changed`` is true."""
    stamp = UPDATE_TIMES[table]
    return rows.withColumn(stamp, F.when(changed, as_of_ts(as_of)).otherwise(F.col(stamp)))
