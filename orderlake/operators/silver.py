"""Bronze to Silver: clean each entity and keep one row per business key.

Bronze keeps every landed version of a source row, including exact repeats. Silver
keeps the newest version per key (ties broken deterministically, see
:func:`orderlake.operators.dedup.latest_per_key`) and applies light cleaning:

* customers: trimmed name, trimmed lower-case email, upper-case country
* products: trimmed name
* orders: upper-case status (trailing spaces kept; comparisons trim them)
* payments: one row per **order**, so a split payment collapses to its newest row
* order lines: distinct business rows, so one id may keep two differing rows

Every function takes the Bronze DataFrame and returns the Silver one; nothing is
written here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import strip_spaces, ts_lit
from orderlake.operators.dedup import distinct_rows, latest_per_key

ORDER_ITEM_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price")


def clean_customers(versions: DataFrame) -> DataFrame:
    """Customer versions with trimmed name and email, lower-case email, upper-case country."""
    return versions.select(
        "customer_id",
        strip_spaces("full_name").alias("full_name"),
        F.lower(strip_spaces("email")).alias("email"),
        F.upper("country").alias("country"),
        "segment",
        "updated_at",
    )


def silver_customers(bronze: DataFrame) -> DataFrame:
    return clean_customers(latest_per_key(bronze, ["customer_id"]))


def silver_products(bronze: DataFrame) -> DataFrame:
    latest = latest_per_key(bronze, ["product_id"])
    return latest.select(
        "product_id",
        strip_spaces("product_name").alias("product_name"),
        "category",
        "unit_price",
    )


def silver_orders(bronze: DataFrame) -> DataFrame:
    latest = latest_per_key(bronze, ["order_id"])
    return latest.select(
        "order_id",
        "customer_id",
        "order_date",
        F.upper("status").alias("status"),
        "updated_at",
    )


def silver_payments(bronze: DataFrame) -> DataFrame:
    """Newest payment version per ``order_id``; ties go to the greatest ``payment_id``."""
    latest = latest_per_key(bronze, ["order_id"], order_by=("updated_at", "payment_id"))
    return latest.select(
        "payment_id",
        "order_id",
        "amount",
        "currency",
        F.upper("payment_status").alias("payment_status"),
        "payment_date",
        "updated_at",
    )


def silver_order_items(bronze: DataFrame) -> DataFrame:
    return distinct_rows(bronze, list(ORDER_ITEM_COLUMNS))


SILVER_BUILDERS = {
    "customers": silver_customers,
    "products": silver_products,
    "orders": silver_orders,
    "order_items": silver_order_items,
    "payments": silver_payments,
}


def build_silver(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five Silver DataFrames from a dict of Bronze DataFrames keyed by entity."""
    return {name: SILVER_BUILDERS[name](bronze[name]) for name in SILVER_BUILDERS if name in bronze}


def stamped_until(bronze: DataFrame, as_of, column: str = "updated_at") -> DataFrame:
    """Bronze rows stamped at or before ``as_of``: the source as it stood then."""
    return bronze.where(F.col(column) <= ts_lit(as_of))
