"""As-of rates, segments of the time, exact quantiles, quarantine and the streamed fact on small rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators import history, quality, quantiles
from orderlake.sources.schemas import FACT_SALES_SCHEMA, SOURCE_SCHEMAS
from orderlake.sources.sinks import replace_partitions
from orderlake.streaming import fact

DAY = dt.datetime(2026, 1, 5)


def test_amounts_take_the_latest_rate_on_or_before_their_day(spark):
    rates = spark.createDataFrame(
        [
            (1, "USD", dt.datetime(2026, 1, 2), Decimal("3.600000")),
            (2, "usd ", dt.datetime(2026, 1, 2), Decimal("3.700000")),  # corrects the first
            (3, "USD", dt.datetime(2026, 1, 6), Decimal("4.000000")),
        ],
        "rate_id long, currency string, rate_date timestamp_ntz, rate_to_aed decimal(12,6)",
    )
    sale = lambda i, day, amount, currency, status="PLACED": (
        i, 1, day, None if amount is None else Decimal(amount), currency, status, None,
    )
    sales = [
        sale(1, 20260105, "10.00", "USD"),  # the rate of the 2nd, as corrected
        sale(2, 20260106, "10.00", "usd"),  # the rate of that day
        sale(3, 20260101, "10.00", "USD"),  # before any rate
        sale(4, 20260105, "0.33", "aed "),
        sale(5, 20260105, "10.00", None),
        sale(6, 20260105, None, "USD"),
        sale(7, 20260105, "99.00", "USD", "CANCELLED "),
        sale(8, 20260205, None, None, None),
    ]
    got = history.monthly_revenue_converted(spark.createDataFrame(sales, FACT_SALES_SCHEMA), rates).collect()
    assert {tuple(r) for r in got} == {(2026, 1, Decimal("77.33"), 3, 2), (2026, 2, None, 0, 0)}


def test_past_revenue_keeps_the_segment_of_its_time(spark):
    periods = spark.createDataFrame(
        [(1, "Leisure", DAY), (1, "Business", DAY + dt.timedelta(2)), (2, "Leisure", DAY)],
        "customer_id long, segment string, valid_from timestamp_ntz",
    )
    orders = [
        (1, 1, DAY - dt.timedelta(9), "PLACED"),  # before the first period
        (2, 1, DAY + dt.timedelta(1), None),
        (3, 1, DAY + dt.timedelta(2), "PLACED"),  # a period begins with its first moment
        (4, 2, DAY, "PLACED"),
        (5, 3, DAY, "PLACED"),  # unknown customer
        (6, 1, DAY, "CANCELLED "),
    ]
    got = history.revenue_then_and_now(
        spark.createDataFrame(orders, "order_id long, customer_id long, order_date timestamp_ntz, status string"),
        spark.createDataFrame([(i, Decimal(10**i)) for i in (1, 2, 3, 6)], "order_id long, amount decimal(10,2)"),
        periods,
    )
    assert {tuple(r) for r in got.collect()} == {
        ("Leisure", "Business", 2, Decimal(110)),
        ("Business", "Business", 1, Decimal(1000)),
        ("Leisure", "Leisure", 1, None),
        (None, None, 1, None),
    }


@pytest.mark.parametrize("digit_bits", [3, 16])
def test_quantiles_equal_those_of_sorted_lists(spark, digit_bits):
    rng = random.Random(8)
    groups = {
        "a": [rng.randrange(-(10**13), 10**13) for _ in range(201)],
        "b": [5] * 50 + [-7] * 50,
        "c": [rng.randrange(4) for _ in range(999)],
        "d": [42],
    }
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("e", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    percents = {"low": 1, "mid": 50, "high": 90, "top": 100}
    got = {r.g: r for r in quantiles.exact_quantiles(df, ["g"], "v", percents, digit_bits).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        want = {name: sorted(values)[math.ceil(len(values) * p / 100) - 1] for name, p in percents.items()}
        assert {name: got[g][name] for name in percents} == want


def test_every_row_is_accepted_or_quarantined_with_all_its_reasons(spark):
    stamp = "updated_at timestamp_ntz"
    tables = {
        "customers": spark.createDataFrame(
            [(1, "Ann", "ann@x.example", None, "Business", None), (2, "B" * 101, None, "AE", "Leisure", None)],
            f"customer_id long, full_name string, email string, country string, segment string, {stamp}",
        ),
        "orders": spark.createDataFrame(
            [(1, 1, DAY, "PLACED", None), (1, 9, DAY, "PLACED", None), (2, 2, DAY, "PLACED", None)],
            f"order_id long, customer_id long, order_date timestamp_ntz, status string, {stamp}",
        ),
    }
    rows = lambda name: quality.rows_with_reasons(name, tables)
    bad = quality.quarantine_entries("customers", rows("customers")).collect()
    assert [(r.row_id, r.reasons, r.row_text) for r in sorted(bad, key=lambda r: r.row_id)] == [
        (1, ["not_null:country"], "Ann|ann@x.example||Business"),
        (2, ["length:full_name", "not_null:email"], "B" * 101 + "||AE|Leisure"),
    ]
    assert sorted((r.order_id, r.customer_id, r.reasons) for r in rows("orders").collect()) == [
        (1, 1, ["primary_key:order_id"]),
        (1, 9, ["foreign_key:customer_id", "primary_key:order_id"]),
        (2, 2, []),
    ]


def _write(spark, entity: str, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SOURCE_SCHEMAS[entity]).coalesce(1).write.mode("append").parquet(folder)


def test_streamed_fact_does_not_depend_on_the_order_of_arrival(spark, scratch):
    at = lambda hours: DAY + dt.timedelta(hours=hours)
    order = lambda i, status, hours: (i, 7, DAY, status, DAY, at(hours))
    payment = lambda p, i, amount, hours: (p, i, Decimal(amount), "AED", "paid", None, DAY, at(hours))
    changes = [
        ("payments", payment(1, 1, "5.00", 1)),  # before its order
        ("orders", order(1, "completed", 9)),
        ("orders", order(1, "placed", 1)),  # after a newer version
        ("payments", payment(2, 250, "6.00", 1)),
        ("payments", payment(3, 250, "7.00", 2)),  # replaces the other payment of its order
        ("payments", payment(4, 99, "8.00", 1)),  # its order never comes
        ("orders", order(250, None, 2)),
    ]
    want = {(1, 7, 20260105, Decimal("5.00"), "AED", "COMPLETED", "PAID"), (250, 7, 20260105, Decimal("7.00"), "AED", None, "PAID")}
    for turn, arriving in enumerate((changes, changes[::-1])):
        root = f"{scratch}/{turn}"
        folders = {entity: f"{root}/landing/{entity}" for entity in fact.VERSIONS}
        for entity, folder in folders.items():
            spark.createDataFrame([], SOURCE_SCHEMAS[entity]).write.parquet(folder)
        for start in (0, 3):
            for entity, row in arriving[start : start + 4]:  # one change comes twice
                _write(spark, entity, folders[entity], [row])
            stream = fact.sale_changes(spark, folders["orders"], folders["payments"], max_files_per_trigger=2)
            fact.keep_fact_current(stream, f"{root}/fact", f"{root}/cp", ids_per_partition=100).awaitTermination()
        assert {tuple(r) for r in fact.current_fact(spark, f"{root}/fact").collect()} == want


def test_streamed_fact_fails_on_a_renamed_column(spark, scratch):
    payments = spark.createDataFrame([(1, 1, None, None, None, None, DAY, DAY)], SOURCE_SCHEMAS["payments"])
    payments.withColumnRenamed("currency", "code").write.parquet(f"{scratch}/payments")
    spark.createDataFrame([], SOURCE_SCHEMAS["orders"]).write.parquet(f"{scratch}/orders")
    stream = fact.sale_changes(spark, f"{scratch}/orders", f"{scratch}/payments")
    with pytest.raises(Exception, match="currency"):
        fact.keep_fact_current(stream, f"{scratch}/fact", f"{scratch}/cp").awaitTermination()


def test_replacement_cut_short_goes_on_from_the_stored_rows(spark, scratch):
    table = f"{scratch}/table"
    spark.range(10).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(table)
    replace_partitions(spark.range(3).withColumn("part", F.lit(1).cast("long")), table, "part", "one")
    stored = lambda: sorted((r.id, r.part) for r in spark.read.parquet(table).collect())
    after = stored()
    assert [i for i, part in after if part == 1] == [0, 1, 2] and len(after) == 10
    # Repeated with the rows that a half-replaced table would give, it must not use them.
    replace_partitions(spark.range(0).withColumn("part", F.lit(1).cast("long")), table, "part", "one")
    assert stored() == after
