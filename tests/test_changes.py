"""Changes in the source and the load that follows, over small made-up tables."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from orderlake.operators.audit import watermark_interval_gaps
from orderlake.plans.changes import change_round_trip
from orderlake.sources.control import ControlTables
from orderlake.sources.schemas import AUDIT_SCHEMA, SOURCE_SCHEMAS

T = _dt.datetime.fromisoformat
OLD, NEW = T("2026-01-01 00:00:00"), T("2026-02-01 00:00:00")


def _write(spark, root, **tables):
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{root}/bronze_{name}.parquet")


def test_only_changed_rows_land_each_once_in_its_last_state(spark, scratch):
    segments = ["Business" if i % 2 else "Leisure" for i in range(12)]
    statuses = ["COMPLETED", "placed  ", "Confirmed", "CANCELLED"]
    _write(
        spark,
        scratch,
        # Customer 3 has an older version in the other segment.
        customers=[(i, "Name", "a@example.com", "AE", segments[i], OLD, OLD) for i in range(12)]
        + [(3, "Name", "a@example.com", "AE", "Leisure", OLD, OLD - _dt.timedelta(days=1))],
        products=[(1, "Tea", "Grocery", Decimal("2.50"), OLD, OLD)],
        orders=[(i, i % 12, OLD, statuses[i % 4], OLD, NEW) for i in range(8)],
        order_items=[(1, 1, 1, 2, Decimal("2.50"), OLD, OLD)],
        payments=[(i, i, Decimal("5.00"), "AED", "pending " if i != 2 else "PAID", OLD, OLD, OLD) for i in range(6)],
    )
    landed = [tuple(row) for row in change_round_trip(spark, scratch, f"{scratch}/lake").collect()]
    assert len(landed) == len(set(landed))
    got = {name: {i: state for n, i, state in landed if n == name} for name in ("customers", "orders", "payments")}
    assert got["customers"] == {i: "Leisure" if segments[i] == "Business" else "Business" for i in range(10)}
    # Twelve customers order. Open were 1, 2, 5 and 6, so one new order is cancelled too.
    cancelled = {1, 2, 5, 6, 8}
    assert got["orders"] == {i: "CANCELLED" if i in cancelled else "PLACED" for i in cancelled | set(range(8, 20))}
    pending = [i for i in range(18) if i != 2]
    assert got["payments"] == {i: "PAID" if n < 15 else "FAILED" for n, i in enumerate(pending)}

    control = ControlTables(spark, f"{scratch}/lake")
    after = NEW + _dt.timedelta(hours=1)
    assert {(r.object_name, r.last_watermark) for r in control.watermarks().collect()} == {(n, after) for n in got}
    assert control.audit_log().where("status = 'SUCCESS'").count() == 6
    batches = {f.split("/")[-2] for f in spark.read.parquet(f"{scratch}/lake/raw/orders").inputFiles()}
    assert batches == {"batch_from=19000101T000000", "batch_from=20260201T000000"}


def test_an_empty_source_has_nothing_to_change(spark, scratch):
    _write(spark, scratch)
    assert change_round_trip(spark, scratch).count() == 0


@pytest.mark.parametrize("first_end", [None, NEW])
def test_a_load_after_one_without_an_upper_bound_is_reported(spark, first_end):
    def load(audit_id, lo, hi):
        start = OLD + _dt.timedelta(days=audit_id)
        return (audit_id, "run", "orders", "INCREMENTAL", start, start, 1, 1, "SUCCESS", None, lo, hi)

    audit = spark.createDataFrame([load(1, T("1900-01-01 00:00:00"), first_end), load(2, NEW, NEW)], AUDIT_SCHEMA)
    found = [(r.audit_id, r.expected_from, r.kind) for r in watermark_interval_gaps(audit).collect()]
    assert found == ([(2, None, None)] if first_end is None else [])
