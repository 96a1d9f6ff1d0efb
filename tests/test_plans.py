"""Physical-plan checks: pushdown, top-one dedup, broadcasts, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import shutil

from orderlake.plans import governance, maintenance, reports
from orderlake.plans.warehouse import Warehouse


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_watermark_filter_reaches_the_scan(spark, data_root):
    text = plan(governance.extract_incremental_window(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in text


def test_dedup_limits_rows_on_both_sides_of_the_shuffle(spark, data_root):
    text = plan(Warehouse(spark, f"{data_root}/sf0.001").silver["orders"])
    assert text.count("WindowGroupLimit (") == 2
    assert "Partial" in text and "Final" in text


def test_reports_stay_on_the_jvm(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (reports.revenue_by_segment, reports.measures_by_country_month, reports.sales_by_product):
        text = plan(job(spark, folder))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_calendar_is_broadcast_and_fact_is_preaggregated(spark, data_root):
    text = plan(reports.sales_by_month(spark, f"{data_root}/sf0.001"))
    assert "BroadcastExchange" in text
    assert text.count("HashAggregate (") >= 4


def test_column_pruning_reaches_the_scan(spark, data_root):
    text = plan(maintenance.sample_orders(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<order_id:bigint>" in text


def test_staging_changes_does_not_shuffle_whole_histories(spark, data_root):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        text = plan(reports.stage_fact_changes(spark, f"{data_root}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.count("BroadcastHashJoin LeftSemi BuildRight (") == 2
    assert "SortMergeJoin LeftSemi" not in text


def test_a_report_needs_only_the_tables_it_reads(spark, data_root, scratch):
    shutil.copy(f"{data_root}/sf0.001/bronze_customers.parquet", scratch)
    assert reports.dim_customer(spark, scratch).count() > 0
