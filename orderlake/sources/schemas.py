"""Declared schemas of the source, Bronze and control tables.

Source columns are fixed; a landed file is checked against these declarations before
it is read, so a renamed or retyped column fails the load by name instead of silently
turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_STAMPS = (("created_at", TS), ("updated_at", TS))

# Source objects as declared in the operational database; every one ends with the
# created_at / updated_at pair and its first column is the primary key.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", LONG),
        ("full_name", STRING),
        ("email", STRING),
        ("country", STRING),
        ("segment", STRING),
        *_STAMPS,
    ),
    "products": _struct(
        ("product_id", LONG),
        ("product_name", STRING),
        ("category", STRING),
        ("unit_price", MONEY),
        *_STAMPS,
    ),
    "orders": _struct(
        ("order_id", LONG),
        ("customer_id", LONG),
        ("order_date", TS),
        ("status", STRING),
        *_STAMPS,
    ),
    "order_items": _struct(
        ("order_item_id", LONG),
        ("order_id", LONG),
        ("product_id", LONG),
        ("quantity", INT),
        ("unit_price", MONEY),
        *_STAMPS,
    ),
    "payments": _struct(
        ("payment_id", LONG),
        ("order_id", LONG),
        ("amount", MONEY),
        ("currency", STRING),
        ("payment_status", STRING),
        ("payment_date", TS),
        *_STAMPS,
    ),
}

ENTITIES = ("customers", "products", "orders", "order_items", "payments")

PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in SOURCE_SCHEMAS.items()}

# Character limits of the source's NVARCHAR columns (table, column, limit).
LENGTH_LIMITS = (
    ("customers", "full_name", 100),
    ("customers", "email", 150),
    ("customers", "country", 50),
    ("customers", "segment", 20),
    ("products", "product_name", 150),
    ("products", "category", 50),
    ("orders", "status", 20),
    ("payments", "currency", 5),
    ("payments", "payment_status", 20),
)

# Columns the source declares NOT NULL, checked on the Silver tables (table, column).
NOT_NULL_COLUMNS = (
    ("customers", "full_name"),
    ("customers", "email"),
    ("customers", "country"),
    ("customers", "segment"),
    ("products", "product_name"),
    ("products", "category"),
    ("products", "unit_price"),
    ("orders", "customer_id"),
    ("orders", "order_date"),
    ("orders", "status"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "quantity"),
    ("order_items", "unit_price"),
    ("payments", "order_id"),
    ("payments", "amount"),
    ("payments", "currency"),
    ("payments", "payment_status"),
)

# Foreign keys (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
)

SOURCE_CONFIG_SCHEMA = _struct(
    ("object_name", STRING),
    ("source_table", STRING),
    ("target_path", STRING),
    ("load_type", STRING),
    ("watermark_column", STRING),
    ("enabled", BOOL),
)

WATERMARK_SCHEMA = _struct(
    ("object_name", STRING),
    ("last_watermark", TS),
    ("last_run_status", STRING),
    ("last_run_id", STRING),
)

AUDIT_SCHEMA = _struct(
    ("audit_id", LONG),
    ("pipeline_run_id", STRING),
    ("object_name", STRING),
    ("load_type", STRING),
    ("start_time", TS),
    ("end_time", TS),
    ("rows_read", LONG),
    ("rows_written", LONG),
    ("status", STRING),
    ("error_message", STRING),
    ("watermark_from", TS),
    ("watermark_to", TS),
)

FACT_SALES_SCHEMA = _struct(
    ("order_id", LONG),
    ("customer_id", LONG),
    ("date_key", INT),
    ("amount", MONEY),
    ("currency", STRING),
    ("order_status", STRING),
    ("payment_status", STRING),
)

# The initial mark that makes a first incremental load copy the whole history.
SEED_WATERMARK = "1900-01-01 00:00:00"


def same_type(actual: T.DataType, declared: T.DataType) -> bool:
    """Type equality for schema checks; both timestamp flavours satisfy a timestamp."""
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps):
        return isinstance(actual, stamps)
    return actual == declared
