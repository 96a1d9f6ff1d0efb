"""Checks of jobs with no single fixed answer: against brute force, laws and accuracy."""

from __future__ import annotations

import datetime as _dt
import random

from pyspark.sql import functions as F

from orderlake.operators import reports, synth
from orderlake.operators.maintenance import assign_keys, sample_n
from orderlake.plans import loading, maintenance
from orderlake.plans.warehouse import Warehouse


def test_assign_keys_matches_sorted_enumeration(spark):
    rng = random.Random(5)
    base = _dt.datetime(2026, 6, 1)
    # made-up arrivals for the test, with many ties on the timestamp
    rows = [(i, base + _dt.timedelta(minutes=rng.randrange(30))) for i in rng.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "customer_id long, first_created_at timestamp_ntz").repartition(7)
    got = {r.customer_id: r.new_key for r in assign_keys(df, 1000, ["first_created_at", "customer_id"], partitions=5).collect()}
    expected = {cid: 1000 + k for k, (cid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert got == expected


def test_assign_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "customer_id long, first_created_at timestamp_ntz")
    assert assign_keys(df, 10, ["first_created_at", "customer_id"]).count() == 0


def test_sample_is_distinct_sized_and_reproducible(spark, data_root):
    folder = f"{data_root}/sf0.001"
    a = [r.order_id for r in maintenance.sample_orders(spark, folder, 25, seed=3).collect()]
    b = [r.order_id for r in maintenance.sample_orders(spark, folder, 25, seed=3).collect()]
    c = [r.order_id for r in maintenance.sample_orders(spark, folder, 25, seed=4).collect()]
    ids = {r.order_id for r in Warehouse(spark, folder).silver["orders"].select("order_id").collect()}
    assert len(a) == 25 == len(set(a)) and set(a) <= ids
    assert sorted(a) == sorted(b) and sorted(a) != sorted(c)
    small = spark.createDataFrame([(1,), (2,)], "order_id long")
    assert sorted(r.order_id for r in sample_n(small, 25, "order_id", 1).collect()) == [1, 2]


def test_replay_batches_tile_the_source(spark, data_root):
    folder = f"{data_root}/sf0.001"
    runs = loading.replay_incremental_loads(spark, folder).collect()
    assert len(runs) == 546
    ordered = sorted(runs, key=lambda r: r.run_as_of)
    for prev, cur in zip(ordered, ordered[1:]):
        assert cur.watermark_from == prev.run_as_of
    orders = Warehouse(spark, folder).bronze["orders"]
    stamped = orders.where(F.col("updated_at") <= F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")).count()
    assert sum(r.rows_landed for r in runs) == stamped


def test_approximate_distinct_customers_within_five_percent(spark, data_root):
    orders = Warehouse(spark, f"{data_root}/sf0.01").silver["orders"]
    approx = {(r.year, r.month): r.active_customers for r in reports.approx_active_customers_by_month(orders).collect()}
    live = orders.where(~F.coalesce(F.rtrim("status") == "CANCELLED", F.lit(False)))
    exact = {
        (r.y, r.m): r.n
        for r in live.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approximate_quantiles_within_one_percent(spark, data_root):
    w = Warehouse(spark, f"{data_root}/sf0.01")
    got = {r.segment: r for r in reports.approx_order_amount_quantiles(w.fact, w.dim_customer).collect()}
    live = (
        w.fact.where(~F.coalesce(F.rtrim("order_status") == "CANCELLED", F.lit(False)) & F.col("amount").isNotNull())
        .join(w.dim_customer, "customer_id")
        .select("segment", "amount")
        .collect()
    )
    by_segment: dict[str, list[float]] = {}
    for r in live:
        by_segment.setdefault(r.segment, []).append(float(r.amount))
    assert got.keys() == by_segment.keys()
    for segment, values in by_segment.items():
        values.sort()
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = next(v for i, v in enumerate(values, start=1) if i >= q * len(values))
            assert abs(getattr(got[segment], field) - exact) <= 0.01 * abs(exact)


def test_generated_source_has_valid_references(spark):
    tables = synth.generate_retail(spark, 1.0, seed=11)
    counts = {k: v.count() for k, v in tables.items()}
    assert (counts["customers"], counts["products"], counts["orders"]) == (200, 50, 3000)
    assert 3000 <= counts["order_items"] <= 9000
    items, orders, payments = tables["order_items"], tables["orders"], tables["payments"]
    assert items.join(orders, "order_id", "left_anti").count() == 0
    assert items.join(tables["products"], "product_id", "left_anti").count() == 0
    assert orders.join(tables["customers"], "customer_id", "left_anti").count() == 0
    assert payments.count() == orders.where("status <> 'CANCELLED'").count()
    totals = reports.order_totals(orders, items)
    off = payments.join(totals, "order_id").where(F.col("amount") != F.col("item_total")).count()
    assert off == 0
    for table in tables.values():
        assert table.where("updated_at < created_at OR updated_at > '2026-07-01'").count() == 0
    again = synth.generate_retail(spark, 1.0, seed=11)["orders"].collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, orders.collect()))


def test_random_draws_reach_beyond_32_bits(spark):
    from orderlake.functions.columns import random_below

    top = spark.range(100).select(F.max(random_below(1 << 40, 1, "id"))).first()[0]
    assert 1 << 31 < top < 1 << 40


def test_late_version_is_counted_once_it_lands_after_a_newer_one(spark):
    from orderlake.operators.audit import late_landed_versions

    day = _dt.datetime(2026, 6, 1)
    at = lambda hours: day + _dt.timedelta(hours=hours)
    # made-up landings for the test: version 1 of record 7 lands after version 2; equal stamps do not count
    rows = [("orders", 7, at(2), at(3)), ("orders", 7, at(1), at(5)), ("orders", 7, at(2), at(6)), ("orders", 8, at(1), at(5))]
    feed = spark.createDataFrame(rows, "object_name string, row_id long, updated_at timestamp_ntz, landed_at timestamp_ntz")
    assert [tuple(r)[2:] for r in late_landed_versions(feed).collect()] == [(4, 1, 4 * 3600.0)]


def test_derived_payments_follow_line_totals(spark, data_root):
    folder = f"{data_root}/sf0.001"
    w = Warehouse(spark, folder)
    payments = maintenance.derive_payments(spark, folder)
    live = w.silver["orders"].where(~F.coalesce(F.rtrim("status") == "CANCELLED", F.lit(False)))
    assert payments.count() == live.count()
    assert payments.where(F.col("currency") != "AED").count() == 0
    assert {r.payment_status for r in payments.select("payment_status").distinct().collect()} <= {"PENDING", "PAID", "FAILED"}
    totals = reports.order_totals(live, w.silver["order_items"])
    joined = payments.join(totals, "order_id")
    assert joined.where(F.col("amount") != F.col("item_total")).count() == 0
    assert payments.agg(F.sum("amount")).first()[0] == totals.agg(F.sum("item_total")).first()[0]


def test_coalesced_replay_equals_day_by_day(spark, data_root):
    from orderlake.plans import refresh

    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        args = dict(initial_until="2026-06-20 00:00:00", first_day="2026-06-21", last_day="2026-07-01")
        net = refresh.daily_refresh_replay(spark, folder, **args)
        stepwise = refresh.daily_refresh_replay(spark, folder, day_by_day=True, **args)
        assert sorted(map(tuple, net.collect())) == sorted(map(tuple, stepwise.collect()))


def test_coalesced_replay_with_short_lookback_matches_day_by_day(spark, data_root):
    from orderlake.plans import refresh

    folder = f"{data_root}/sf0.001"
    args = dict(
        initial_until="2026-06-24 00:00:00",
        first_day="2026-06-25",
        last_day="2026-07-01",
        lookback=_dt.timedelta(hours=7),
    )
    net = refresh.daily_refresh_replay(spark, folder, **args)
    stepwise = refresh.daily_refresh_replay(spark, folder, day_by_day=True, **args)
    assert sorted(map(tuple, net.collect())) == sorted(map(tuple, stepwise.collect()))


def test_reports_over_materialized_silver_match(spark, data_root, scratch):
    from orderlake.operators import reports as R
    from orderlake.plans.refresh import write_silver

    folder = f"{data_root}/sf0.001"
    write_silver(spark, Warehouse(spark, folder).bronze, scratch, register=False)
    derived = Warehouse(spark, folder)
    stored = Warehouse(spark, folder, silver_root=scratch)
    a = R.revenue_by_segment(derived.fact, derived.dim_customer).collect()
    b = R.revenue_by_segment(stored.fact, stored.dim_customer).collect()
    assert a == b


def test_latest_per_key_matches_brute_force_with_ties_and_nulls(spark):
    from orderlake.operators.dedup import latest_per_key

    rng = random.Random(17)
    base = _dt.datetime(2026, 6, 1)
    # made-up versions for the test: few timestamps so ties are common, NULLs in the tiebreak columns
    rows = [
        (
            rng.randrange(30),
            base + _dt.timedelta(hours=rng.randrange(3)),
            rng.choice([None, "a", "b", "B", " b"]),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(600)
    ]
    df = spark.createDataFrame(rows, "k long, updated_at timestamp_ntz, s string, n int").repartition(6)
    got = {r.k: tuple(r) for r in latest_per_key(df, ["k"]).collect()}

    def rank(row):
        return tuple((0,) if v is None else (1, v) for v in row[1:])

    expected = {}
    for row in rows:
        if row[0] not in expected or rank(row) > rank(expected[row[0]]):
            expected[row[0]] = row
    assert got == expected


def test_preaggregated_measures_equal_join_then_aggregate(spark, data_root):
    from orderlake.operators.measures import PARTS, Dimension, evaluate_measures

    w = Warehouse(spark, f"{data_root}/odd")
    names = ["total_revenue", "paid_revenue", "order_count", "cancelled_orders", "cancellation_rate"]
    customers = w.dim_customer.select("customer_id", F.rtrim("country").alias("country"))
    fast = evaluate_measures(w.fact, names, by=["country"], dims=[Dimension(customers, "customer_id", ("country",))])
    joined = w.fact.join(customers, "customer_id", "left")
    slow = evaluate_measures(joined, names, by=["country"])
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)
    assert set(PARTS) == {"live_amount", "paid_amount", "live_rows", "cancelled_rows"}


def test_backfill_equals_run_by_run_replay(spark, data_root):
    folder = f"{data_root}/odd"
    args = dict(first_hi="2026-06-20 00:00:00", runs=12)
    backfill = loading.replay_incremental_loads(spark, folder, **args).collect()
    stepwise = loading.replay_incremental_loads(spark, folder, backfill=False, **args).collect()
    assert sorted(map(tuple, backfill)) == sorted(map(tuple, stepwise))
    assert len(backfill) == 12
