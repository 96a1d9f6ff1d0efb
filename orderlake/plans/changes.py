"""A round of changes in the operational source, and the incremental load that brings them to Bronze.

Customers order, some change their segment, payments are settled or fail, and orders are cancelled. An
incremental load after that must land every changed row once, in its last state, and no other row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import rstrip_spaces, ts_lit
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.maintenance import sample_n, union_all, update_where
from orderlake.plans.ingest import INCREMENTAL, Ingestion, SourceObject
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.schemas import PRIMARY_KEYS, SEED_WATERMARK, SOURCE_CONFIG_SCHEMA, SOURCE_SCHEMAS
from orderlake.sources.sinks import new_run_folder, stored

#: The tables that are loaded by watermark, with the column that changes.
STATE_COLUMNS = {"customers": "segment", "orders": "status", "payments": "payment_status"}


def _status(column: str):
    return F.upper(rstrip_spaces(column))


def _greatest(table: DataFrame, column: str) -> int:
    return table.agg(F.max(column)).first()[0] or 0


def place_orders(source: Mapping[str, DataFrame], count: int, at: _dt.datetime, seed: int) -> dict[str, DataFrame]:
    """New orders of ``count`` different random customers, each with one line and a payment that is due.

    Fewer if there are fewer customers, none without products. Ids continue after the greatest of each
    table. The few customers and products drawn are all that reaches the driver.
    """
    spark = source["orders"].sparkSession
    customers = sample_n(source["customers"], count, "customer_id", seed).collect()
    products = sample_n(source["products"], count, "product_id", seed).collect()
    last = {name: _greatest(source[name], PRIMARY_KEYS[name]) for name in ("orders", "order_items", "payments")}
    rows: dict[str, list[tuple]] = {name: [] for name in last}
    for n, customer in enumerate(customers if products else [], 1):
        product, order_id = products[n % len(products)], last["orders"] + n
        price = product.unit_price
        rows["orders"].append((order_id, customer.customer_id, at, "PLACED", at, at))
        rows["order_items"].append((last["order_items"] + n, order_id, product.product_id, 1, price, at, at))
        rows["payments"].append((last["payments"] + n, order_id, price, "AED", "PENDING", None, at, at))
    return {name: spark.createDataFrame(new, SOURCE_SCHEMAS[name]) for name, new in rows.items()}


def apply_changes(source: Mapping[str, DataFrame], at: _dt.datetime, seed: int = 7) -> dict[str, DataFrame]:
    """The source tables after one round of changes, all stamped ``at``.

    In this order: 25 customers order; 10 customers change their segment; 15 pending payments are paid
    and 3 others fail; 5 open orders are cancelled. An update takes the rows with the smallest ids.
    """
    stamp = {"updated_at": ts_lit(at)}
    new = place_orders(source, 25, at, seed)
    items = source["order_items"].unionByName(new["order_items"])
    orders = source["orders"].unionByName(new["orders"])
    payments = source["payments"].unionByName(new["payments"])
    other_segment = F.when(F.col("segment") == "Business", "Leisure").otherwise("Business")
    customers = update_where(source["customers"], F.lit(True), {"segment": other_segment} | stamp, 10, "customer_id")
    for outcome, count in (("PAID", 15), ("FAILED", 3)):
        pending = _status("payment_status") == "PENDING"
        payments = update_where(payments, pending, {"payment_status": F.lit(outcome)} | stamp, count, "payment_id")
    is_open = _status("status").isin("PLACED", "CONFIRMED")
    orders = update_where(orders, is_open, {"status": F.lit("CANCELLED")} | stamp, 5, "order_id")
    return {"customers": customers, "orders": orders, "order_items": items, "payments": payments}


def change_round_trip(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Loads the source, changes it, loads it again; returns the rows of the second load.

    The source holds the newest version of each row in ``data_dir``. The first load takes the watermarks
    to its newest stamp; the changes are stamped an hour later. One row per landed row: ``object_name``,
    ``row_id`` and ``state``, its new segment or status.
    """
    bronze = Warehouse(spark, data_dir).bronze
    source = {
        name: stored(latest_per_key(bronze[name], [PRIMARY_KEYS[name]]), f"source-{name}") for name in STATE_COLUMNS
    }
    stamps = union_all(*(table.agg(F.max("updated_at").alias("newest")) for table in source.values()))
    before = stamps.agg(F.max("newest")).first()[0] or _dt.datetime.fromisoformat(SEED_WATERMARK)
    after = before + _dt.timedelta(hours=1)
    source["products"] = latest_per_key(bronze["products"], ["product_id"])
    source["order_items"] = bronze["order_items"]

    def read_source(obj: SourceObject) -> DataFrame:
        return source[obj.object_name]

    ingestion = Ingestion(spark, lake_root or new_run_folder(spark, "change-round-trip"), read_source)
    config = spark.createDataFrame(
        [(name, name, f"raw/{name}", INCREMENTAL, "updated_at", True) for name in STATE_COLUMNS], SOURCE_CONFIG_SCHEMA
    )
    ingestion.ingest_all(config, before)
    source |= {name: stored(table, f"changed-{name}") for name, table in apply_changes(source, after).items()}
    _, loads = ingestion.ingest_all(config, after)
    return union_all(
        *(
            spark.read.parquet(load.landed_path).select(
                F.lit(load.object_name).alias("object_name"),
                F.col(PRIMARY_KEYS[load.object_name]).alias("row_id"),
                F.col(STATE_COLUMNS[load.object_name]).alias("state"),
            )
            for load in loads
        )
    )
