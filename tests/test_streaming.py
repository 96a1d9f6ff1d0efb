"""Streaming upsert and landing over small made-up change files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from orderlake.operators.silver import silver_orders
from orderlake.sources.schemas import SOURCE_SCHEMAS
from orderlake.streaming import orders as S

T = _dt.datetime.fromisoformat


def _rows(start: int, count: int, hour: int, status: str):
    # made-up order versions for the test
    return [
        (oid, oid % 4, T("2026-06-01 10:00:00"), status, T("2026-06-01 10:00:00"), T(f"2026-06-01 {hour:02d}:00:00"))
        for oid in range(start, start + count)
    ]


def _write(spark, landing, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS["orders"]).coalesce(1).write.mode("append").parquet(landing)


def test_upsert_keeps_newest_across_batches_buckets_and_restarts(spark, scratch):
    landing, state, counts, cp = (f"{scratch}/{n}" for n in ("landing", "state", "counts", "cp"))
    files = [
        _rows(0, 40, 12, "placed"),
        _rows(10, 20, 14, "COMPLETED "),
        _rows(0, 15, 11, "CANCELLED"),
        _rows(35, 10, 15, "confirmed"),
        [(7, 3, T("2026-06-01 10:00:00"), None, T("2026-06-01 10:00:00"), T("2026-06-01 16:00:00"))],
    ]
    everything = []
    for i, rows in enumerate(files):
        _write(spark, landing, rows)
        everything += rows
        if i in (1, 3, 4):
            query = S.upsert_silver_orders(
                S.read_order_changes(spark, landing, max_files_per_trigger=1), state, cp, counts_root=counts, bucket_width=7
            )
            query.awaitTermination()
    expected = silver_orders(spark.createDataFrame(everything, SOURCE_SCHEMAS["orders"]))
    got = S.current_silver_orders(spark, state)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    expected_counts = expected.groupBy(F.upper(F.rtrim("status")).alias("status")).count().collect()
    got_counts = S.current_status_counts(spark, counts).collect()
    assert sorted(((r[0], r[1]) for r in got_counts), key=repr) == sorted(((r[0], r[1]) for r in expected_counts), key=repr)


def test_a_batch_is_merged_in_one_shuffle(spark):
    state = spark.createDataFrame(_rows(0, 2, 12, "PLACED"), SOURCE_SCHEMAS["orders"])
    batch = spark.createDataFrame(_rows(1, 2, 13, "PAID") + _rows(0, 1, 11, "PAID"), SOURCE_SCHEMAS["orders"])
    merged = S.merge_latest(state, batch)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.order_id, r.status, r.was and r.was.status) for r in merged.collect()) == [
        (0, "PLACED", "PLACED"),
        (1, "PAID", "PLACED"),
        (2, "PAID", None),
    ]


def test_landing_is_exactly_once_across_restarts(spark, scratch):
    landing, bronze, cp = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/cp"
    everything = []
    for i, rows in enumerate([_rows(0, 5, 12, "PLACED"), _rows(0, 5, 12, "PLACED"), _rows(3, 4, 13, "PAID")]):
        _write(spark, landing, rows)
        everything += rows
        S.land_orders(S.read_order_changes(spark, landing), bronze, cp).awaitTermination()
    landed = spark.read.option("recursiveFileLookup", "true").schema(SOURCE_SCHEMAS["orders"]).parquet(bronze)
    assert sorted(map(tuple, landed.collect())) == sorted(everything)
