"""Ingestion runs: success bookkeeping and a failing object."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from orderlake.plans import loading
from orderlake.plans.ingest import Ingestion, SourceObject
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.control import ControlTables

TABLES = (
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    "bronze_order_items",
    "bronze_payments",
    "source_config",
    "watermark_control",
)


def test_run_with_a_renamed_source_column_audits_and_fails(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    for t in TABLES:
        if t != "bronze_products":
            shutil.copy(f"{src}/{t}.parquet", f"{scratch}/{t}.parquet")
    spark.read.parquet(f"{src}/bronze_products.parquet").withColumnRenamed("unit_price", "price").write.parquet(
        f"{scratch}/bronze_products.parquet"
    )
    lake = f"{scratch}/lake"
    control = ControlTables(spark, lake)
    control.seed_watermarks(Warehouse(spark, scratch).control("watermark_control"))
    ingestion = Ingestion(spark, lake, loading.source_reader(spark, scratch), control)
    with pytest.raises(RuntimeError):
        ingestion.ingest_all(Warehouse(spark, scratch).control("source_config"), "2026-07-01 00:00:00")
    audit = {r.object_name: r for r in control.audit_log().collect()}
    assert audit["products"].status == "FAILED" and "unit_price" in audit["products"].error_message
    assert {k: v.status for k, v in audit.items() if k != "products"} == {
        "customers": "SUCCESS",
        "orders": "SUCCESS",
        "order_items": "SUCCESS",
        "payments": "SUCCESS",
    }
    marks = {r.object_name: r for r in control.watermarks().collect()}
    assert str(marks["orders"].last_watermark) == "2026-07-01 00:00:00"


def test_full_load_replaces_the_snapshot_only_when_complete(spark, scratch):
    source = {"rows": spark.range(100)}
    ingestion = Ingestion(spark, scratch, lambda obj: source["rows"])
    obj = SourceObject("numbers", "shop.numbers", "bronze/numbers", "FULL", None)

    def landed() -> int:
        return spark.read.parquet(ingestion.target(obj)).select("id").count()

    for _ in range(2):
        ingestion.ingest_object(obj, None, "run")
        assert landed() == 100
    # made-up source that breaks after most of its rows were copied
    source["rows"] = spark.range(50).select(
        F.when(F.col("id") == 49, F.raise_error(F.lit("source went away")).cast("long")).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception, match="source went away"):
        ingestion.ingest_object(obj, None, "run")
    assert landed() == 100
    for rows in (0, 7):
        source["rows"] = spark.range(rows)
        ingestion.ingest_object(obj, None, "run")
        assert landed() == rows


def test_incremental_run_then_nothing_new(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ingestion = loading.new_lake(spark, folder, "twice")
    obj = loading.config_object(spark, folder, "orders")
    first = ingestion.ingest_object(obj, "2026-07-01 00:00:00", "run-1")
    second = ingestion.ingest_object(obj, "2026-07-01 00:00:00", "run-2")
    assert first.rows_read == first.rows_written and second.rows_read == 0
    audit = ingestion.control.audit_log().orderBy("audit_id").collect()
    assert [a.audit_id for a in audit] == [1, 2]
    assert audit[1].watermark_from == audit[0].watermark_to
    landed = spark.read.option("recursiveFileLookup", "true").parquet(ingestion.target(obj))
    source = Warehouse(spark, folder).bronze["orders"]
    expected = source.where(
        (F.col("updated_at") > F.lit("2026-06-29 00:00:00").cast("timestamp_ntz"))
        & (F.col("updated_at") <= F.lit("2026-07-01 00:00:00").cast("timestamp_ntz"))
    ).count()
    assert landed.count() == expected
