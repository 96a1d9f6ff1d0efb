"""Maintenance and seeding jobs over a data folder.

* ``derive_payments``: the seed step's one payment per live order for its line total.
* ``sample_orders``: a seeded random sample of orders, as a change batch draws it.
* ``bulk_cancel_orders``: a bulk conditional update of Silver orders.
* ``assign_surrogate_keys``: consecutive keys for newly arrived customers.
* ``generate_retail``: a synthetic source the size of the landed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import rstrip_spaces, ts_lit
from orderlake.operators import quality as Q
from orderlake.operators import synth
from orderlake.operators.maintenance import assign_keys, sample_n, update_where
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.sinks import new_run_folder


def derive_payments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One AED payment per non-cancelled Silver order for its line total."""
    silver = Warehouse(spark, data_dir).silver
    return synth.derive_payments(silver["orders"], silver["order_items"], seed)


def sample_orders(spark: SparkSession, data_dir: str, n: int = 25, seed: int = 7) -> DataFrame:
    """``n`` distinct order ids drawn without replacement; the same seed gives the same
    sample. The ids of Silver orders are the distinct ids of Bronze orders, so the
    draw needs no dedup of whole versions."""
    ids = Warehouse(spark, data_dir).bronze["orders"].select("order_id").distinct()
    return sample_n(ids, n, "order_id", seed)


def bulk_cancel_orders(
    spark: SparkSession, data_dir: str, as_of="2026-07-01 00:00:00", divisor: int = 3
) -> DataFrame:
    """Cancels open (PLACED or CONFIRMED) Silver orders whose id is divisible by
    ``divisor`` and stamps them with ``as_of``; every other row is unchanged."""
    orders = Warehouse(spark, data_dir).silver["orders"]
    open_status = F.upper(rstrip_spaces("status")).isin("PLACED", "CONFIRMED")
    rule = open_status & (F.pmod(F.col("order_id"), F.lit(divisor)) == 0)
    return update_where(orders, rule, {"status": F.lit("CANCELLED"), "updated_at": ts_lit(as_of)})


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, since="2026-06-01 00:00:00", start: int = 1_000_000
) -> DataFrame:
    """Customers first created at or after ``since`` get keys ``start + 1, ...`` in order
    of first creation, then id."""
    first_seen = (
        Warehouse(spark, data_dir)
        .bronze["customers"]
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("first_created_at"))
        .where(F.col("first_created_at") >= ts_lit(since))
    )
    keyed = assign_keys(first_seen, start, ["first_created_at", "customer_id"])
    return keyed.select("customer_id", "new_key")


def generate_retail(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generates a synthetic source at the scale of the landed one (its customer count
    over 200), stores its tables and reports rows and dangling references of each."""
    customers = Warehouse(spark, data_dir).bronze["customers"].select("customer_id").distinct().count()
    tables = synth.generate_retail(spark, max(customers, 1) / synth.CUSTOMERS_PER_SCALE, seed)
    folder = new_run_folder(spark, "synthetic-retail")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
        tables[name] = spark.read.parquet(f"{folder}/{name}.parquet")
    counts = Q.table_row_counts(tables)
    dangling = (
        Q.orphan_references(tables)
        .groupBy(F.col("child_table").alias("table_name"))
        .agg(F.sum("rows").alias("dangling_references"))
    )
    return counts.join(dangling, "table_name", "left").select(
        "table_name",
        "rows",
        F.coalesce(F.col("dangling_references"), F.lit(0)).cast("long").alias("dangling_references"),
    )
