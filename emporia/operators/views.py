"""Read-side views of the shop: order lines, stock, reviews, customers, bills, staff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.columns import conform, declared, norm, ROLES
from emporia.functions.lookup import spread_join
from emporia.sources.tables import Shop


def customers(shop: Shop) -> DataFrame:
    """Accounts holding a customer profile (any role), one row per id."""
    return shop.accounts.filter(F.col("customer").isNotNull())


def order_full_info(shop: Shop) -> DataFrame:
    """One row per line of an existing order of a customer, with a known product."""
    lines = shop.order_detail.select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price",
        "discount_product_id",
    )
    orders = shop.shop_orders.select(
        F.col("id").alias("order_id"), F.col("date").alias("order_date"), "status",
        "total_amount", "customer_id", "employee_id",
    )
    cust = customers(shop).select(F.col("id").alias("customer_id"), F.col("customer.address").alias("address"))
    staff = shop.accounts.select(F.col("id").alias("employee_id"), F.col("fullname").alias("employee_name"))
    # Only accounts actually named as employees take part in the lookup, so the
    # join side stays as small as the staff even when accounts grow.
    staff = staff.join(orders.select("employee_id").distinct(), "employee_id", "left_semi")
    products = shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    coupons = shop.discount.select(F.col("id").alias("discount_product_id"),
                                   F.col("discount_code").alias("discount_applied"))
    # Many orders have no employee, or the same one: names are looked up per order, with each key's orders spread.
    orders = spread_join(orders.join(cust, "customer_id"), staff, "employee_id", "order_id", "left")
    df = (
        lines.join(products, "product_id")
        .join(coupons, "discount_product_id", "left")
        .join(orders, "order_id")
    )
    return conform(df, ORDER_FULL_INFO_COLUMNS)


ORDER_FULL_INFO_COLUMNS = (
    "line_id bigint, order_id bigint, order_date timestamp_ntz, status string, "
    "total_amount decimal(15,2), customer_id bigint, address string, employee_name string, "
    "product_name string, quantity int, unit_price decimal(10,2), discount_applied string"
)


def product_inventory(shop: Shop) -> DataFrame:
    stock = shop.product_storage.select(F.col("id").alias("stock_id"), "product_id", "storage_id", "inventory")
    products = shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    houses = shop.warehouses.select(F.col("id").alias("storage_id"), F.col("city").alias("warehouse_city"))
    df = stock.join(products, "product_id").join(houses, "storage_id")
    return conform(df, "stock_id bigint, product_id bigint, product_name string, storage_id bigint, "
                       "warehouse_city string, inventory bigint")


def product_reviews(shop: Shop) -> DataFrame:
    products = shop.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    df = shop.reviews.withColumnRenamed("id", "review_id").join(products, "product_id")
    return conform(df, "review_id bigint, product_id bigint, product_name string, customer_id bigint, "
                       "rating smallint, content string, date timestamp_ntz")


def customer_info(shop: Shop) -> DataFrame:
    df = shop.accounts.filter((norm("role") == "customer") & F.col("customer").isNotNull()).select(
        F.col("id").alias("customer_id"), "fullname", "email",
        F.col("customer.address").alias("address"), "sex",
        F.col("customer.dob").alias("date_of_birth"), "created_date",
        F.col("customer.loyalty_points").alias("loyalty_points"),
    )
    return conform(df, CUSTOMER_INFO_COLUMNS)


CUSTOMER_INFO_COLUMNS = (
    "customer_id bigint, fullname string, email string, address string, sex string, "
    "date_of_birth date, created_date timestamp_ntz, loyalty_points bigint"
)


def bill_summary(shop: Shop) -> DataFrame:
    """Bills with their order's employee and undiscounted line amount.

    Lines are summed per order before any join (eager aggregation), so the
    joins see one row per order instead of one per line.
    """
    amounts = shop.order_detail.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("total_bill_amount")
    )
    orders = shop.shop_orders.select(F.col("id").alias("order_id"), "employee_id")
    staff = shop.accounts.select(F.col("id").alias("employee_id"), F.col("fullname").alias("employee_name"))
    staff = staff.join(orders.select("employee_id").distinct(), "employee_id", "left_semi")
    df = (
        shop.bill.withColumnRenamed("id", "bill_id")
        .join(spread_join(orders, staff, "employee_id", "order_id"), "order_id")
        .join(amounts, "order_id")
    )
    return conform(df, "bill_id bigint, order_id bigint, transaction_id string, create_date timestamp_ntz, "
                       "status string, payment_method string, employee_name string, "
                       "total_bill_amount decimal(25,2)")


def staff_directory(shop: Shop) -> DataFrame:
    acc = shop.accounts.withColumn("role_d", declared("role", ROLES))
    emp = acc.filter((F.col("role_d") == "Employee") & F.col("employee").isNotNull())
    adm = acc.filter((F.col("role_d") == "Admin") & F.col("admin").isNotNull())
    base = [F.col("id").alias("user_id"), "username", "fullname", F.col("role_d").alias("role"),
            "created_date", "updated_date"]
    emp = emp.select(*base, F.col("employee.department").alias("department"),
                     F.col("employee.internal_id").alias("internal_id"),
                     F.col("employee.hire_date").alias("hire_date"))
    adm = adm.select(*base, F.col("admin.admin_level").alias("admin_level"),
                     F.col("admin.granted_date").alias("granted_date"))
    df = emp.unionByName(adm, allowMissingColumns=True)
    return conform(df, "user_id bigint, username string, fullname string, role string, "
                       "created_date timestamp_ntz, updated_date timestamp_ntz, department string, "
                       "internal_id int, hire_date timestamp_ntz, admin_level string, "
                       "granted_date timestamp_ntz")


# DuckDB statements of the views over the raw tables, used as test oracles.
ORDER_FULL_INFO_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts)
SELECT d.id AS line_id, d.order_id, o.date AS order_date, o.status, o.total_amount, o.customer_id,
       c.customer.address AS address, e.fullname AS employee_name, p.name AS product_name,
       d.quantity, d.unit_price, k.discount_code AS discount_applied
FROM order_detail d
JOIN shop_orders o ON o.id = d.order_id
JOIN acc c ON c.id = o.customer_id AND c.customer IS NOT NULL
JOIN products p ON p.id = d.product_id
LEFT JOIN acc e ON e.id = o.employee_id
LEFT JOIN discount k ON k.id = d.discount_product_id
"""

PRODUCT_INVENTORY_SQL = """
SELECT s.id AS stock_id, s.product_id, p.name AS product_name, s.storage_id, w.city AS warehouse_city, s.inventory
FROM product_storage s JOIN products p ON p.id = s.product_id JOIN warehouses w ON w.id = s.storage_id
"""

PRODUCT_REVIEWS_SQL = """
SELECT r.id AS review_id, r.product_id, p.name AS product_name, r.customer_id, r.rating, r.content, r.date
FROM reviews r JOIN products p ON p.id = r.product_id
"""

CUSTOMER_INFO_SQL = """
SELECT DISTINCT id AS customer_id, fullname, email, customer.address AS address, sex,
       customer.dob AS date_of_birth, created_date, customer.loyalty_points AS loyalty_points
FROM accounts WHERE lower(trim(role)) = 'customer' AND customer IS NOT NULL
"""

BILL_SUMMARY_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts),
amounts AS (SELECT order_id, CAST(SUM(unit_price * quantity) AS DECIMAL(25,2)) AS total_bill_amount
            FROM order_detail GROUP BY order_id)
SELECT b.id AS bill_id, b.order_id, b.transaction_id, b.create_date, b.status, b.payment_method,
       e.fullname AS employee_name, a.total_bill_amount
FROM bill b JOIN shop_orders o ON o.id = b.order_id
JOIN acc e ON e.id = o.employee_id
JOIN amounts a ON a.order_id = b.order_id
"""

STAFF_DIRECTORY_SQL = """
WITH acc AS (SELECT DISTINCT * FROM accounts)
SELECT id AS user_id, username, fullname, 'Employee' AS role, created_date, updated_date,
       employee.department, employee.internal_id, employee.hire_date,
       NULL::VARCHAR AS admin_level, NULL::TIMESTAMP AS granted_date
FROM acc WHERE lower(trim(role)) = 'employee' AND employee IS NOT NULL
UNION ALL
SELECT id, username, fullname, 'Admin', created_date, updated_date,
       NULL::VARCHAR, NULL::INTEGER, NULL::TIMESTAMP, admin.admin_level, admin.granted_date
FROM acc WHERE lower(trim(role)) = 'admin' AND admin IS NOT NULL
"""
