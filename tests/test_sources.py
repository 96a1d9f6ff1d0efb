"""Writers, readers, control logs and small row operators."""

from __future__ import annotations

import contextlib
import datetime as _dt
import io

import pytest
from pyspark.sql import functions as F

from orderlake.operators.maintenance import changed_since, top_n, union_all, update_where
from orderlake.operators.synth import expand_rows
from orderlake.sources import (
    ControlTables,
    create_table_as,
    insert_rows,
    materialize,
    read_source,
    register_external,
    write_counted,
    write_version,
)
from orderlake.sources.schemas import AUDIT_SCHEMA, SOURCE_SCHEMAS

T = _dt.datetime.fromisoformat


def test_insert_rows_fills_defaults(spark, scratch):
    rows = [("customers", "shop.customers", "bronze/customers", "INCREMENTAL", "updated_at", None)]
    schema = "object_name string, source_table string, target_path string, load_type string, watermark_column string, enabled boolean"
    assert insert_rows(spark, rows, schema, f"{scratch}/config", defaults={"enabled": True}) == 1
    assert spark.read.parquet(f"{scratch}/config").first().enabled is True


def test_materialize_and_register(spark, scratch):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    out = materialize(df, f"{scratch}/m", name="doubled")
    assert out.count() == 5 and spark.sql("SELECT sum(x) FROM doubled").first()[0] == 20
    register_external(spark, "doubled_again", f"{scratch}/m")
    assert spark.table("doubled_again").count() == 5


def test_bucketed_table_build(spark, scratch):
    df = spark.range(100).withColumn("customer_id", F.col("id") % 7)
    table = create_table_as(df, "bucketed_sales", f"{scratch}/b", hash_by="customer_id", buckets=4)
    assert table.count() == 100
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        table.groupBy("customer_id").count().explain()
    assert "Exchange hashpartitioning" not in out.getvalue()


def test_write_version_never_overwrites(spark, scratch):
    first = write_version(spark.range(3), f"{scratch}/t")
    second = write_version(spark.range(4), f"{scratch}/t")
    assert first != second
    assert spark.read.parquet(first).count() == 3 and spark.read.parquet(second).count() == 4


def test_write_counted_counts_in_the_same_pass(spark, scratch):
    assert write_counted(spark.range(42), f"{scratch}/c") == 42


def test_read_source_accepts_a_dataframe(spark):
    df = spark.range(2)
    assert read_source(spark, df) is df
    with pytest.raises(ValueError):
        read_source(spark, "shop.orders")


def test_control_logs_keep_latest_commit_and_number_audits(spark, scratch):
    control = ControlTables(spark, scratch)
    marks = spark.createDataFrame(
        [("orders", T("1900-01-01 00:00:00"), "SEEDED", "initial-seed")],
        "object_name string, last_watermark timestamp_ntz, last_run_status string, last_run_id string",
    )
    control.seed_watermarks(marks)
    control.commit_watermark("orders", T("2026-07-01 00:00:00"))
    row = control.watermark_row("orders")
    assert (row.last_watermark, row.last_run_status, row.last_run_id) == (T("2026-07-01 00:00:00"), "SUCCESS", "initial-seed")
    ids = [control.append_audit(pipeline_run_id="r", object_name="orders", load_type="FULL", start_time=T("2026-07-01 00:00:00"), status="SUCCESS") for _ in range(3)]
    assert ids == [1, 2, 3]
    assert control.audit_log().schema == AUDIT_SCHEMA


def test_row_operators(spark):
    df = spark.createDataFrame([(1, 2), (2, 0), (3, None), (4, -1)], "id long, n int")
    expanded = expand_rows(df, "n").groupBy("id").count().collect()
    assert {r.id: r["count"] for r in expanded} == {1: 2}
    updated = update_where(df, F.col("n") == 0, {"n": F.lit(9)}).collect()
    assert {r.id: r.n for r in updated} == {1: 2, 2: 9, 3: None, 4: -1}
    assert [r.id for r in top_n(df, 2, [F.col("id").desc()]).collect()] == [4, 3]
    assert union_all(df, df).count() == 8


def test_capped_update_takes_the_smallest_matching_keys(spark):
    df = spark.range(20).withColumn("status", F.when(F.col("id") % 2 == 0, "PENDING").otherwise("PAID"))
    pending = F.col("status") == "PENDING"
    updated = update_where(df, pending, {"status": F.lit("FAILED")}, limit=3, key="id")
    assert updated.columns == df.columns and updated.count() == 20
    assert sorted(r.id for r in updated.where("status = 'FAILED'").collect()) == [0, 2, 4]
    assert update_where(df, pending, {"status": F.lit("FAILED")}, limit=30, key="id").where("status = 'FAILED'").count() == 10


def test_opening_tables_writes_nothing(spark, scratch):
    import os

    from orderlake.plans.refresh import FACT_BY_MONTH
    from orderlake.sources.sinks import read_or_empty

    assert read_or_empty(spark, f"{scratch}/fact", FACT_BY_MONTH).count() == 0
    control = ControlTables(spark, scratch)
    assert control.watermarks().count() == 0 and control.audit_log().count() == 0
    assert os.listdir(scratch) == []


def test_changed_since_is_inclusive_over_any_column(spark):
    rows = [
        (1, 1, T("2025-01-01 00:00:00"), "PLACED", T("2026-06-30 00:00:00"), T("2026-06-29 00:00:00")),
        (2, 1, T("2025-01-01 00:00:00"), "PLACED", T("2026-06-29 00:00:00"), T("2026-06-29 23:59:59")),
    ]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["orders"])
    got = changed_since(df, ["created_at", "updated_at"], "2026-07-01 00:00:00", _dt.timedelta(days=1))
    assert [r.order_id for r in got.collect()] == [1]


def test_fact_merge_rewrites_only_touched_months(spark, scratch):
    from decimal import Decimal

    from orderlake.plans.refresh import create_fact, merge_into_fact
    from orderlake.sources.schemas import FACT_SALES_SCHEMA

    path = f"{scratch}/fact"

    def files_by_month():
        files = spark.read.parquet(path).inputFiles()
        return {m: sorted(f for f in files if f"order_month={m}/" in f) for m in (202501, 202502, 202503)}

    rows = [(i, i, 20250100 + 1 + i % 3 + (i // 3) * 100, Decimal("1.00"), "AED", "PLACED", "PENDING") for i in range(9)]
    assert create_fact(spark.createDataFrame(rows, FACT_SALES_SCHEMA), path).count() == 9
    before = files_by_month()
    assert all(before.values())
    # order 4 lives in February and order 20 is new in March; January is untouched
    staged = spark.createDataFrame(
        [(4, 4, 20250202, Decimal("9.00"), "USD", "COMPLETED", "PAID"), (20, 7, 20250315, None, None, "PLACED", None)],
        FACT_SALES_SCHEMA,
    )
    merged = {r.order_id: r for r in merge_into_fact(spark, path, staged).collect()}
    assert len(merged) == 10 and merged[4].amount == Decimal("9.00") and merged[4].currency == "AED"
    assert "fact_sales" in [t.name for t in spark.catalog.listTables() if not t.isTemporary]
    after = files_by_month()
    assert after[202501] == before[202501]
    assert after[202502] != before[202502] and after[202503] != before[202503]


def test_column_renamed_in_a_later_batch_fails_by_name(spark, scratch):
    from orderlake.sources.layers import SchemaMismatchError, read_bronze

    order = (1, 1, T("2026-01-01 00:00:00"), "PLACED", T("2026-01-01 00:00:00"), T("2026-01-01 00:00:00"))
    orders = spark.createDataFrame([order], SOURCE_SCHEMAS["orders"])
    table = f"{scratch}/bronze_orders.parquet"
    orders.write.parquet(f"{table}/batch=1")
    assert read_bronze(spark, scratch, "orders").count() == 1
    orders.withColumnRenamed("status", "state").write.parquet(f"{table}/batch=2")
    with pytest.raises(SchemaMismatchError, match="status"):
        read_bronze(spark, scratch, "orders")


def test_column_renamed_in_a_second_write_to_a_folder_fails_by_name(spark, scratch):
    from orderlake.sources.layers import SchemaMismatchError, read_bronze

    order = (1, 1, T("2026-01-01 00:00:00"), "PLACED", T("2026-01-01 00:00:00"), T("2026-01-01 00:00:00"))
    orders = spark.createDataFrame([order], SOURCE_SCHEMAS["orders"])
    for attempt in range(4):
        table = f"{scratch}/{attempt}/bronze_orders.parquet"
        orders.write.parquet(table)
        orders.withColumnRenamed("status", "state").write.mode("append").parquet(table)
        for _ in range(2):
            with pytest.raises(SchemaMismatchError, match="status"):
                read_bronze(spark, f"{scratch}/{attempt}", "orders")


def test_a_file_replaced_under_its_name_is_looked_at_again(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from orderlake.sources.schema_log import landed_schemas

    def names():
        return sorted(s.fieldNames() for s in landed_schemas(spark.read.parquet(scratch), scratch))

    pq.write_table(pa.table({"a": [1]}), os.path.join(scratch, "one.parquet"))
    pq.write_table(pa.table({"a": [2]}), os.path.join(scratch, "two.parquet"))
    assert names() == [["a"]]
    pq.write_table(pa.table({"renamed": [2]}), os.path.join(scratch, "two.parquet"))
    assert names() == [["a"], ["renamed"]]


def test_logged_batches_are_not_opened_again(spark, scratch, monkeypatch):
    from orderlake.sources import schema_log

    for batch in range(3):
        path = f"{scratch}/batch={batch}"
        spark.range(2).write.parquet(path)
        schema_log.log_batch(spark, scratch, path)
    table = spark.read.parquet(scratch)
    assert table.count() == 6
    monkeypatch.setattr(schema_log, "ThreadPoolExecutor", None)
    assert [s.fieldNames() for s in schema_log.landed_schemas(table, scratch)] == [["id", "batch"]]
