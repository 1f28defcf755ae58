"""Declared schemas of the lake tables, their keys, required columns and relations.

The shop delivers raw tables; constraints are declared here and checked by
``operators.quality`` rather than enforced by the file format (Parquet and CSV
accept nulls and repeated keys).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _f(name: str, dtype: T.DataType, nullable: bool = False) -> T.StructField:
    return T.StructField(name, dtype, nullable)


CUSTOMER = T.StructType([
    _f("document_number", T.LongType()),
    _f("full_name", T.StringType()),
    _f("date_of_birth", T.DateType()),
    _f("address", T.StringType()),
    _f("country", T.StringType()),
])

COMPANY = T.StructType([
    _f("cuit", T.LongType()),
    _f("name", T.StringType()),
    _f("is_supplier", T.BooleanType()),
])

PRODUCT = T.StructType([
    _f("id", T.LongType()),
    _f("name", T.StringType()),
    _f("description", T.StringType(), nullable=True),
    _f("supplier_cuit", T.LongType()),
    _f("default_price", MONEY),
])

INVENTORY = T.StructType([
    _f("company_cuit", T.LongType()),
    _f("product_id", T.LongType()),
    _f("price", MONEY),
    _f("stock_count", T.IntegerType()),
])

ORDER = T.StructType([
    _f("id", T.LongType()),
    _f("order_datetime", T.TimestampNTZType()),
    _f("customer_document_number", T.LongType()),
    _f("total", MONEY),
    _f("status", T.StringType()),
])

# Order lines as delivered: quantity is exported as text.
#: One row per version of an order, as the nightly exports deliver them.
ORDER_EXPORT = T.StructType([*ORDER.fields, _f("updated_at", T.TimestampNTZType()),
                             _f("exported_at", T.TimestampNTZType())])

ORDER_LINE_RAW = T.StructType([
    _f("order_id", T.LongType()),
    _f("product_id", T.LongType()),
    _f("quantity", T.StringType()),
    _f("price_per_unit", MONEY),
    _f("total", MONEY),
])

SALES = T.StructType([
    _f("order_id", T.LongType()),
    _f("product_id", T.LongType()),
    _f("quantity", T.IntegerType()),
    _f("price_per_unit", MONEY),
    _f("total", MONEY),
])

IP2GEO = T.StructType([
    _f("ip_start", T.LongType()),
    _f("ip_end", T.LongType()),
    _f("country_abbr", T.StringType()),
    _f("country", T.StringType()),
])

WEBLOGS = T.StructType([
    _f("log", T.StringType()),
    _f("host", T.StringType()),
    _f("ipnumber", T.LongType()),
    _f("path", T.StringType()),
    _f("user", T.StringType(), nullable=True),
    _f("date_time", T.TimestampType()),
    _f("device_id", T.StringType()),
])

ACCESS_LOG = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

# Lake table name -> declared schema, in creation order.
LAKE_TABLES: dict[str, T.StructType] = {
    "customer": CUSTOMER,
    "company": COMPANY,
    "product": PRODUCT,
    "inventory": INVENTORY,
    "order": ORDER,
    "sales": SALES,
    "ip2geo": IP2GEO,
    "weblogs": WEBLOGS,
}

# Delivered table name -> lake table it loads into.
SOURCE_TO_LAKE: dict[str, str] = {
    "b2b_customer": "customer",
    "b2b_company": "company",
    "b2b_product": "product",
    "b2b_inventory": "inventory",
    "b2b_order": "order",
    "b2b_order_line": "sales",
    "ip_range": "ip2geo",
}

SHOP_TABLES = ["b2b_customer", "b2b_company", "b2b_product", "b2b_inventory",
               "b2b_order", "b2b_order_line"]

# Delivered schemas (what the landed files carry).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "b2b_customer": CUSTOMER,
    "b2b_company": COMPANY,
    "b2b_product": PRODUCT,
    "b2b_inventory": INVENTORY,
    "b2b_order": ORDER,
    "b2b_order_line": ORDER_LINE_RAW,
    "ip_range": IP2GEO,
    "access_log": ACCESS_LOG,
}

# Declared unique keys of delivered tables.
UNIQUE_KEYS: dict[str, str] = {
    "b2b_customer": "document_number",
    "b2b_company": "cuit",
    "b2b_product": "id",
    "b2b_order": "id",
}

# Declared references: (referring table, column, target table, target column).
RELATIONS: list[tuple[str, str, str, str]] = [
    ("b2b_order_line", "order_id", "b2b_order", "id"),
    ("b2b_order_line", "product_id", "b2b_product", "id"),
    ("b2b_order", "customer_document_number", "b2b_customer", "document_number"),
    ("b2b_product", "supplier_cuit", "b2b_company", "cuit"),
    ("b2b_inventory", "product_id", "b2b_product", "id"),
    ("b2b_inventory", "company_cuit", "b2b_company", "cuit"),
]


def required_columns(table: str) -> list[str]:
    """Columns declared NOT NULL for a delivered table."""
    return [f.name for f in SOURCE_SCHEMAS[table].fields if not f.nullable]


def as_nullable(schema: T.StructType) -> T.StructType:
    """The schema files are read with: every column may hold nulls."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
