"""Accounts exported as CSV, with the profiles as flat columns.

In the files a missing value is an empty field and an empty text is a quoted
one (``""``); quotes are doubled and backslashes mean themselves. ``has_customer``, ``has_employee``
and ``has_admin`` tell a missing profile from one without any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources.tables import SCHEMAS

PROFILES = {
    "customer": ("address", "dob", "loyalty_points"),
    "employee": ("department", "internal_id", "hire_date"),
    "admin": ("admin_level", "granted_date"),
}
FLAT_SCHEMA = (
    "id bigint, username string, password_hashed string, role string, created_date timestamp_ntz, updated_date timestamp_ntz, "
    "fullname string, sex string, email string, has_customer boolean, address string, dob date, loyalty_points bigint, "
    "has_employee boolean, department string, internal_id int, hire_date timestamp_ntz, "
    "has_admin boolean, admin_level string, granted_date timestamp_ntz"
)
FORMAT = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    # Stands for an empty field while reading; a control character keeps it apart from any text.
    "nullValue": "\u0001",
}


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """The accounts in the CSV files under ``path``, one row per id; a malformed line stops the job."""
    return spark.read.schema(FLAT_SCHEMA).options(**FORMAT).csv(path).dropDuplicates(["id"])


def nested(flat: DataFrame) -> DataFrame:
    """The rows with profiles as structs, in the schema of the ``accounts`` table."""
    profiles = {name: F.when(F.col(f"has_{name}"), F.struct(*fields)).alias(name) for name, fields in PROFILES.items()}
    columns = [c.split()[0] for c in SCHEMAS["accounts"].split(", ")[:9]]
    return flat.select(*columns, *profiles.values())
