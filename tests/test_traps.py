"""Hand-built edge cases for the pipeline's semantic traps.

All rows here are small, made-up retail records built for the tests.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.functions.columns import mask_email
from orderlake.operators import reports, security, silver, star
from orderlake.operators.maintenance import DuplicateKeyError, merge_upsert
from orderlake.operators.measures import evaluate_measures
from orderlake.plans.ingest import Ingestion, SourceObject, extract_incremental
from orderlake.sources.control import ControlTables
from orderlake.sources.layers import (
    EmptyInputError,
    MissingInputError,
    SchemaMismatchError,
    read_declared,
    require_input,
)
from orderlake.sources.schemas import FACT_SALES_SCHEMA, SOURCE_SCHEMAS

T = _dt.datetime.fromisoformat
D = Decimal
MEASURES = ["total_revenue", "paid_revenue", "order_count", "cancelled_orders", "cancellation_rate"]


def bronze(spark, entity, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS[entity])


def order(oid, status, updated, customer=1, created="2025-01-01 00:00:00", order_date="2025-03-04 10:00:00"):
    return (oid, customer, T(order_date), status, T(created), T(updated))


def payment(pid, oid, amount, status, updated, currency="AED"):
    return (pid, oid, D(amount), currency, status, None, T("2025-01-01 00:00:00"), T(updated))


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, FACT_SALES_SCHEMA)


def test_split_payment_collapses_to_newest(spark):
    orders = bronze(spark, "orders", [order(1, "COMPLETED", "2025-01-02 00:00:00")])
    payments = bronze(
        spark,
        "payments",
        [payment(10, 1, "60.00", "PAID", "2025-01-02 00:00:00"), payment(11, 1, "40.00", "PAID", "2025-01-03 00:00:00")],
    )
    fact = star.fact_sales(silver.silver_orders(orders), silver.silver_payments(payments)).collect()
    assert [(r.order_id, r.amount) for r in fact] == [(1, D("40.00"))]


def test_tied_versions_pick_the_same_survivor(spark):
    rows = [order(1, s, "2025-01-02 00:00:00") for s in ("PLACED", "CONFIRMED", "COMPLETED")]
    survivors = set()
    for perm in (rows, rows[::-1], rows[1:] + rows[:1]):
        df = bronze(spark, "orders", perm).repartition(3)
        survivors.add(silver.silver_orders(df).first().status)
    assert survivors == {"PLACED"}


def test_item_copies_and_differing_versions(spark):
    stamp = T("2025-01-02 00:00:00")
    items = bronze(
        spark,
        "order_items",
        [
            (1, 1, 1, 2, D("5.00"), stamp, stamp),
            (1, 1, 1, 2, D("5.00"), stamp, T("2025-01-03 00:00:00")),
            (2, 1, 1, 1, D("5.00"), stamp, stamp),
            (2, 1, 1, 2, D("5.00"), stamp, stamp),
        ],
    )
    out = sorted(tuple(r) for r in silver.silver_order_items(items).collect())
    assert out == [(1, 1, 1, 2, D("5.00")), (2, 1, 1, 1, D("5.00")), (2, 1, 1, 2, D("5.00"))]


def test_merge_updates_three_columns_and_keeps_currency(spark):
    target = fact_rows(spark, [(1, 7, 20250304, None, None, "PLACED", None), (2, 8, 20250305, D("9.00"), "AED", "PLACED", "PAID")])
    source = fact_rows(spark, [(1, 7, 20250304, D("12.00"), "USD", "COMPLETED", "PAID"), (2, 8, 20250305, None, "AED", "PLACED", None), (3, 9, 20250306, D("1.00"), "EUR", "PLACED", "PENDING")])
    merged = merge_upsert(target, source, ["order_id"], ["amount", "order_status", "payment_status"])
    rows = {r.order_id: tuple(r) for r in merged.collect()}
    assert rows[1] == (1, 7, 20250304, D("12.00"), None, "COMPLETED", "PAID")
    assert rows[2] == (2, 8, 20250305, None, "AED", "PLACED", None)
    assert rows[3] == (3, 9, 20250306, D("1.00"), "EUR", "PLACED", "PENDING")
    again = merge_upsert(merged, source, ["order_id"], ["amount", "order_status", "payment_status"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_merge_shuffled_path_matches_broadcast_path(spark):
    target = fact_rows(spark, [(i, i, 20250101, D(i), "AED", "PLACED", "PAID") for i in range(20)])
    source = fact_rows(spark, [(i, 99, 20250102, None, "USD", "COMPLETED", None) for i in range(15, 25)])
    cols = ["amount", "order_status", "payment_status"]
    small = sorted(map(tuple, merge_upsert(target, source, ["order_id"], cols).collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = sorted(map(tuple, merge_upsert(target, source, ["order_id"], cols).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(small) == 25 and small == large


def test_merge_rejects_duplicate_source_keys(spark):
    target = fact_rows(spark, [(1, 7, 20250304, None, None, "PLACED", None)])
    source = fact_rows(spark, [(1, 7, 20250304, None, None, "PLACED", None)] * 2)
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, source, ["order_id"], ["amount"])


def test_lookback_bound_is_inclusive(spark):
    as_of = T("2025-02-01 00:00:00")
    orders = bronze(
        spark,
        "orders",
        [order(1, "PLACED", "2025-01-31 00:00:00"), order(2, "PLACED", "2025-01-30 23:59:59.999999")],
    )
    payments = bronze(spark, "payments", [])
    staged = star.stage_fact_changes(silver.silver_orders(orders), silver.silver_payments(payments), as_of)
    from_bronze = star.stage_changes_from_bronze(orders, payments, as_of)
    assert [r.order_id for r in staged.collect()] == [1]
    assert [r.order_id for r in from_bronze.collect()] == [1]


def test_extract_interval_is_half_open_and_tiles(spark):
    stamps = ["2025-01-01 00:00:00", "2025-01-01 00:00:01", "2025-01-05 00:00:00", "2025-01-10 00:00:00", "2025-01-10 00:00:01"]
    orders = bronze(spark, "orders", [order(i, "PLACED", s) for i, s in enumerate(stamps)])
    lo, mid, hi = "2025-01-01 00:00:00", "2025-01-05 00:00:00", "2025-01-10 00:00:00"
    whole = sorted(r.order_id for r in extract_incremental(orders, "updated_at", lo, hi).collect())
    parts = sorted(
        r.order_id
        for r in extract_incremental(orders, "updated_at", lo, mid)
        .unionByName(extract_incremental(orders, "updated_at", mid, hi))
        .collect()
    )
    assert whole == [1, 2, 3] == parts


def test_revenue_ignores_payment_status_but_paid_revenue_does_not(spark):
    fact = fact_rows(spark, [(1, 1, 20250101, D("10.00"), "AED", "COMPLETED", "FAILED")])
    row = evaluate_measures(fact, MEASURES).first()
    assert row.total_revenue == D("10.00") and row.paid_revenue is None


def test_status_breakdown_replaces_or_keeps_the_row_filter(spark):
    fact = fact_rows(
        spark,
        [(i, 1, 20250101, D("1.00"), "AED", s, "PAID") for i, s in enumerate(["COMPLETED", "COMPLETED", "PLACED", "CANCELLED"])],
    )
    literal = {r.order_status: r.order_count for r in reports.order_status_breakdown(fact).collect()}
    kept = {r.order_status: r.order_count for r in reports.order_status_breakdown(fact, keep_filters=True).collect()}
    assert literal == {"COMPLETED": 3, "PLACED": 3, "CANCELLED": 3}
    assert kept == {"COMPLETED": 2, "PLACED": 1, "CANCELLED": 0}


def test_empty_fact_measures(spark):
    row = evaluate_measures(fact_rows(spark, []), MEASURES).first()
    assert (row.order_count, row.cancelled_orders) == (0, 0)
    assert row.total_revenue is None and row.cancellation_rate is None


def test_rate_is_zero_without_cancellations(spark):
    fact = fact_rows(spark, [(1, 1, 20250101, None, None, None, None)])
    row = evaluate_measures(fact, MEASURES).first()
    assert row.cancellation_rate == 0.0 and row.order_count == 1


def test_default_calendar(spark):
    cal = star.dim_date(spark)
    assert cal.count() == 730
    first = cal.orderBy("date_key").first()
    last = cal.orderBy(F.desc("date_key")).first()
    assert (first.date_key, first.month_name, first.day_of_week, first.quarter) == (20250101, "January", "Wednesday", 1)
    assert last.date_key == 20261231


def test_row_policy_and_mask(spark):
    # made-up customers for the test
    dim = spark.createDataFrame(
        [(1, "Bob", "bob@example.com", "AE", "Business"), (2, "Ann", "ann@example.com", "GB", "Leisure"), (3, "Cy", "", "ae ", "Leisure"), (4, "Di", None, None, "Leisure")],
        "customer_id long, full_name string, email string, country string, segment string",
    )
    analyst = {r.customer_id: r.email for r in security.customer_view(dim, "analyst").collect()}
    assert analyst == {1: "bXXX@XXXX.com", 3: "XXX@XXXX.com"}
    assert "email" not in security.customer_view(dim, "reporting").columns
    assert security.customer_view(dim, "owner").count() == 4
    masked = dim.select(mask_email("email").alias("m")).where(F.col("m").isNull()).count()
    assert masked == 1


def test_renamed_column_and_emptied_input_fail_by_name(spark, scratch):
    renamed = bronze(spark, "orders", [order(1, "PLACED", "2025-01-02 00:00:00")]).withColumnRenamed("status", "state")
    renamed.write.parquet(f"{scratch}/orders")
    with pytest.raises(SchemaMismatchError, match="status"):
        read_declared(spark, f"{scratch}/orders", SOURCE_SCHEMAS["orders"], "orders")
    bronze(spark, "products", []).write.parquet(f"{scratch}/products")
    with pytest.raises(EmptyInputError, match="products"):
        require_input(spark, f"{scratch}/products")
    with pytest.raises(MissingInputError, match="nowhere"):
        require_input(spark, f"{scratch}/nowhere")


def test_status_with_trailing_space_counts_as_cancelled(spark):
    orders = bronze(spark, "orders", [order(1, "cancelled ", "2025-01-02 00:00:00")])
    silver_orders = silver.silver_orders(orders)
    assert silver_orders.first().status == "CANCELLED "
    fact = star.fact_sales(silver_orders, silver.silver_payments(bronze(spark, "payments", [])))
    assert evaluate_measures(fact, ["cancelled_orders"]).first().cancelled_orders == 1


def test_silver_rebuild_is_identical(spark, data_root):
    from orderlake.plans.warehouse import Warehouse

    first = Warehouse(spark, f"{data_root}/sf0.001").silver["customers"].collect()
    second = Warehouse(spark, f"{data_root}/sf0.001").silver["customers"].collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_failed_copy_is_audited_and_keeps_the_mark(spark, scratch):
    control = ControlTables(spark, scratch)
    control.seed_watermarks(
        spark.createDataFrame([("orders", T("1900-01-01 00:00:00"), "SEEDED", "initial-seed")], "object_name string, last_watermark timestamp_ntz, last_run_status string, last_run_id string")
    )

    def broken(_obj):
        raise OSError("source went away")  # made-up failure for the test

    ingestion = Ingestion(spark, scratch, broken, control)
    obj = SourceObject("orders", "shop.orders", "bronze/orders", "INCREMENTAL", "updated_at")
    with pytest.raises(OSError):
        ingestion.ingest_object(obj, "2025-02-01 00:00:00", "run-1")
    audit = control.audit_log().collect()
    assert [(a.status, a.object_name) for a in audit] == [("FAILED", "orders")]
    assert "source went away" in audit[0].error_message
    assert control.watermark_row("orders").last_watermark == T("1900-01-01 00:00:00")


def test_schema_validation_reports_missing_and_mistyped_columns(spark, data_root, scratch):
    import shutil

    from orderlake.plans.governance import validate_source_schema
    from orderlake.sources.schemas import ENTITIES

    for entity in ENTITIES:
        if entity != "orders":
            shutil.copy(f"{data_root}/sf0.001/bronze_{entity}.parquet", f"{scratch}/bronze_{entity}.parquet")
    broken = spark.read.parquet(f"{data_root}/sf0.001/bronze_orders.parquet")
    broken = broken.withColumnRenamed("status", "Status").withColumn("customer_id", F.col("customer_id").cast("string"))
    broken.write.parquet(f"{scratch}/bronze_orders.parquet")
    rows = {r.table_name: r for r in validate_source_schema(spark, scratch).collect()}
    assert rows["bronze_orders"].missing == ["status"]
    assert rows["bronze_orders"].mistyped == ["customer_id"]
    assert rows["bronze_orders"].ok is False
    assert all(rows[f"bronze_{e}"].ok for e in ENTITIES if e != "orders")
    with pytest.raises(SchemaMismatchError, match="status"):
        validate_source_schema(spark, scratch, fail=True)
