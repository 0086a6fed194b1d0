"""Declared schemas of the shop's raw exports and a lazy table bundle.

Tables are always read with their declared schema, never an inferred one,
so a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw shop exports and the request log.
SCHEMAS: dict[str, str] = {
    "products": (
        "id bigint, name string, description string, price decimal(10,2), "
        "category_id bigint, detail string"
    ),
    "warehouses": (
        "id bigint, city string, capacity bigint, manager_id bigint, "
        "create_at timestamp_ntz, update_at timestamp_ntz"
    ),
    "product_storage": "id bigint, product_id bigint, storage_id bigint, inventory bigint",
    "discount": (
        "id bigint, discount_code string, min_value_apply decimal(10,2), "
        "max_discount decimal(10,2), type_discount string, start_date timestamp_ntz, "
        "end_date timestamp_ntz, usagecount bigint, category_id bigint, usagelimit int, "
        "is_active boolean"
    ),
    "accounts": (
        "id bigint, username string, password_hashed string, role string, "
        "created_date timestamp_ntz, updated_date timestamp_ntz, fullname string, sex string, "
        "email string, customer struct<address:string,dob:date,loyalty_points:bigint>, "
        "employee struct<department:string,internal_id:int,hire_date:timestamp_ntz>, "
        "admin struct<admin_level:string,granted_date:timestamp_ntz>"
    ),
    "shop_orders": (
        "id bigint, date timestamp_ntz, customer_id bigint, status string, "
        "total_amount decimal(15,2), employee_id bigint, discount_order_id bigint"
    ),
    "order_detail": (
        "id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
        "discount_product_id bigint, subtotal decimal(15,2)"
    ),
    "bill": (
        "id bigint, order_id bigint, transaction_id string, create_date timestamp_ntz, "
        "due_date timestamp_ntz, status string, payment_method string, paid_date timestamp_ntz"
    ),
    "delivery": (
        "id bigint, shipping_address string, carrier string, estimated_date date, "
        "delivered_date date, order_id bigint, price_delivery decimal(10,2), "
        "delivery_discount bigint"
    ),
    "reviews": (
        "id bigint, customer_id bigint, product_id bigint, rating smallint, content string, "
        "date timestamp_ntz"
    ),
    "categories": "id bigint, name string",
    "wish_list": "id bigint, customer_id bigint, product_id bigint",
    "shopping_cart": "id bigint, customer_id bigint, product_id bigint, quantity int, date timestamp_ntz",
    "app_events": (
        "event_id bigint, ts timestamp_ntz, op string, user_id bigint, token string, "
        "product_id bigint, quantity int, username string, email string, password_hashed string, "
        "role string, order_id bigint, new_status string, payload string"
    ),
}

# The eleven tables that the ingest checks and publishes together.
SHOP_TABLES = [
    "products", "warehouses", "product_storage", "discount", "accounts", "shop_orders",
    "order_detail", "bill", "delivery", "reviews", "shopping_cart",
]

# Tables whose exports may hold exact copies of a row; the copies share the key.
COPIED_BY_KEY = {"accounts": "id", "app_events": "event_id"}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table from ``root`` with its declared schema.

    ``fmt`` may be parquet, json, csv or orc; the schema is the same.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", "true")
    path = os.path.join(root, f"{name}.{fmt}") if fmt != "parquet" else table_path(root, name)
    return reader.format(fmt).load(path)


class Shop:
    """Lazily loaded bundle of shop tables under one root folder.

    Attribute access (``shop.products``) gives the table ready for business
    rules: exports that may repeat a row (accounts, the request log) are
    collapsed to one row per key. ``shop.raw(name)`` gives the file as is.
    Tables can be overridden with ``replace`` to run the rules on a changed
    snapshot without writing it first.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name, self.fmt)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self.raw(name)
            key = COPIED_BY_KEY.get(name)
            if key:
                df = df.dropDuplicates([key])
            self._frames[name] = df
        return self._frames[name]

    def events(self, condition) -> DataFrame:
        """Request-log rows matching ``condition``, one per event_id.

        Copies of an event are identical, so the filter runs before the copies
        are collapsed: only the matching rows are shuffled.
        """
        if "app_events" in self._frames:
            return self._frames["app_events"].filter(condition)
        return self.raw("app_events").filter(condition).dropDuplicates(["event_id"])

    def delivered_events(self) -> DataFrame:
        """The request log as delivered, copies kept (for measures copies cannot change)."""
        if "app_events" in self._frames:
            return self._frames["app_events"]
        return self.raw("app_events")

    def replace(self, **frames: DataFrame) -> "Shop":
        other = Shop(self.spark, self.root, self.fmt)
        other._frames = {**self._frames, **frames}
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
