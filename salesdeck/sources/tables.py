"""Declared schemas of the star tables and the accounts tables, and typed scans.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Scans
use the declared schema, so a file with other column types fails at read time
instead of changing results, and Catalyst still prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACT_SALES = _schema(
    ("sales_id", LongType()),
    ("date_key", DateType()),
    ("product_id", LongType()),
    ("store_id", LongType()),
    ("customer_id", LongType()),
    ("quantity", IntegerType()),
    ("gross_amount", DecimalType(12, 2)),
    ("discount_amount", DecimalType(12, 2)),
    ("net_amount", DecimalType(12, 2)),
    ("payment_method", StringType()),
    ("hour_of_day", IntegerType()),
    ("created_at", TimestampType()),
)

DIM_DATE = _schema(
    ("date_key", DateType()),
    ("y", IntegerType()),
    ("m", IntegerType()),
    ("d", IntegerType()),
    ("month_name", StringType()),
    ("weekday", IntegerType()),
    ("weekday_name", StringType()),
    ("week_of_year", IntegerType()),
)

DIM_PRODUCT = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("brand", StringType()),
    ("unit_price", DecimalType(10, 2)),
)

DIM_STORE = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("region", StringType()),
    ("city", StringType()),
)

DIM_CUSTOMER = _schema(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("gender", StringType()),
    ("sign_up_date", DateType()),
)

USERS = _schema(
    ("id", LongType()),
    ("email", StringType()),
    ("display_name", StringType()),
    ("last_login", TimestampNTZType()),
    ("created_at", TimestampNTZType()),
)

SIGNUPS = _schema(
    ("signup_id", LongType()),
    ("submitted_at", TimestampNTZType()),
    ("email", StringType()),
    ("display_name", StringType()),
)

LOGINS = _schema(
    ("login_id", LongType()),
    ("attempted_at", TimestampNTZType()),
    ("email", StringType()),
    ("succeeded", BooleanType()),
)

SCHEMAS: dict[str, StructType] = {
    "fact_sales": FACT_SALES,
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_customer": DIM_CUSTOMER,
    "users": USERS,
    "signups": SIGNUPS,
    "logins": LOGINS,
}

# Columns declared NOT NULL; every other column may be null.
NULLABLE_COLUMNS = {("users", "display_name"), ("users", "last_login")}

# Declared text lengths in characters (Unicode code points).
TEXT_LIMITS: list[tuple[str, str, int]] = [
    ("dim_date", "month_name", 12),
    ("dim_date", "weekday_name", 12),
    ("dim_product", "product_name", 100),
    ("dim_product", "category", 50),
    ("dim_product", "brand", 50),
    ("dim_store", "store_name", 100),
    ("dim_store", "region", 50),
    ("dim_store", "city", 60),
    ("dim_customer", "customer_name", 100),
    ("users", "email", 190),
    ("users", "display_name", 190),
]

# Declared enumerations.
GENDERS = ["M", "F"]
PAYMENT_METHODS = ["Cash", "Credit Card", "Mobile Pay", "QR PromptPay"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Typed scan of one table stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The five star tables as DataFrames."""

    fact_sales: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    dim_customer: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(*(read_table(spark, folder, n) for n in
                  ("fact_sales", "dim_date", "dim_product", "dim_store", "dim_customer")))
