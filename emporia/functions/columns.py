"""Normalisation and typing helpers expressed as built-in Column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared spellings of the enum-like columns.
ORDER_STATUSES = ["delivered", "received", "processing"]
ROLES = ["Customer", "Employee", "Admin"]
SEXES = ["Female", "Male", "Other"]
ADMIN_LEVELS = ["super_admin", "moderator", "support"]
DEPARTMENTS = ["sales", "support", "warehouse", "IT", "finance"]
BILL_STATUSES = ["pending", "paid", "canceled", "refunded"]
PAYMENT_METHODS = ["credit_card", "paypal", "bank_transfer", "cash_on_delivery"]
CARRIERS = ["GHTK", "J&T Express", "Ninja Van", "VNPost", "Shopee Express"]
DISCOUNT_TYPES = ["Discount on order", "Discount on delivery", "Discount on categories"]

ORDER_COUPON = "Discount on order"
DELIVERY_COUPON = "Discount on delivery"
CATEGORY_COUPON = "Discount on categories"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased form used for case-blind comparison."""
    return F.lower(F.trim(col_of(c)))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, with empty strings turned into NULL."""
    t = F.trim(col_of(c))
    return F.when(F.length(t) > 0, t)


def declared(c: str | Column, values: list[str]) -> Column:
    """Map a dirty enum value to its declared spelling; NULL when outside the domain."""
    n = norm(c)
    expr = None
    for v in values:
        expr = (F.when(n == v.lower(), F.lit(v)) if expr is None
                else expr.when(n == v.lower(), F.lit(v)))
    return expr


def is_one_of(c: str | Column, values: list[str]) -> Column:
    return norm(c).isin([v.lower() for v in values])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to the declared types.

    A value that its declared type cannot hold becomes NULL.
    """
    schema = StructType.fromDDL(ddl)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def as_of_ts(value: str) -> Column:
    """A timestamp_ntz literal for an ``as_of`` parameter."""
    return F.lit(value).cast("timestamp_ntz")


def valid_json(name: str) -> Column:
    """True if the text is exactly one JSON value by the standard's own rules; false for NULL."""
    # Only the first value is read, so text after it could pass by closing a wrapper early; it cannot close both kinds.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    one = F.from_json(F.concat(F.lit("["), F.col(name), F.lit("]")), "array<string>", strict)
    field = F.from_json(F.concat(F.lit('{"value":'), F.col(name), F.lit("}")), "map<string,string>", strict)
    return F.coalesce((F.size(one) == 1) & field.isNotNull(), F.lit(False))
