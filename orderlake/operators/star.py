"""The star schema: customer, product and date dimensions and the order-grain fact.

The fact has one row per order with its single Silver payment's amount and statuses
(the payment amount is used, never an item sum). Both Silver inputs come out of a
dedup that is hash-partitioned by ``order_id``, so the fact's left join reuses that
partitioning and adds no shuffle of its own.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import date_key, ts_lit
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.silver import clean_customers, silver_orders, silver_payments
from orderlake.sources.sinks import stored

FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "date_key",
    "amount",
    "currency",
    "order_status",
    "payment_status",
)

DEFAULT_CALENDAR_START = "2025-01-01"
DEFAULT_CALENDAR_DAYS = 730


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Current cleaned attributes of every customer (overwrite on reload, no history)."""
    return silver_customers.select("customer_id", "full_name", "email", "country", "segment")


def customer_history(bronze_customers: DataFrame) -> DataFrame:
    """Every period in which a customer's cleaned attributes held, oldest first.

    Lets past sales be reported under the segment of their time. A version that changes no
    attribute opens no period. The last period has no end and is the current one.
    """
    attributes = ["full_name", "email", "country", "segment"]
    in_order = Window.partitionBy("customer_id").orderBy("updated_at")
    versions = clean_customers(latest_per_key(bronze_customers, ["customer_id", "updated_at"]))
    held = F.struct(*attributes)
    periods = versions.withColumn("_before", F.lag(held).over(in_order)).where(~held.eqNullSafe(F.col("_before")))
    return periods.select(
        "customer_id",
        *attributes,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"),
    )


def order_item_fact(silver_items: DataFrame, silver_orders_df: DataFrame) -> DataFrame:
    """One row per order line with its order's customer, date and status.

    Product reports need this grain. Lines of unknown orders are left out.
    """
    orders = silver_orders_df.select(
        "order_id", "customer_id", date_key("order_date").alias("date_key"), F.col("status").alias("order_status")
    )
    return silver_items.join(orders, "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "date_key",
        "quantity",
        "unit_price",
        (F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("line_amount"),
        "order_status",
    )


def dim_product(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("product_id", "product_name", "category", "unit_price")


def dim_date(
    spark: SparkSession,
    start: str = DEFAULT_CALENDAR_START,
    days: int = DEFAULT_CALENDAR_DAYS,
) -> DataFrame:
    """One row per calendar day from ``start``: key, date, parts and English names.

    The table has exactly ``days`` rows, a bound known before it is built, which is
    what makes broadcasting it to every fact join safe.
    """
    day = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return (
        spark.range(0, days, 1, numPartitions=1)
        .select(day.alias("full_date"))
        .select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            F.date_format("full_date", "MMMM").alias("month_name"),
            F.dayofmonth("full_date").alias("day"),
            F.date_format("full_date", "EEEE").alias("day_of_week"),
            F.quarter("full_date").alias("quarter"),
        )
    )


def fact_sales(silver_orders_df: DataFrame, silver_payments_df: DataFrame) -> DataFrame:
    """Each Silver order left-joined to its (at most one) Silver payment."""
    orders = silver_orders_df.select(
        "order_id", "customer_id", "order_date", F.col("status").alias("order_status")
    )
    payments = silver_payments_df.select("order_id", "amount", "currency", "payment_status")
    return orders.join(payments, "order_id", "left").select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_key"),
        "amount",
        "currency",
        "order_status",
        "payment_status",
    )


def _cutoff(as_of, lookback: _dt.timedelta):
    at = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    return at - lookback


def stage_fact_changes(
    silver_orders_df: DataFrame,
    silver_payments_df: DataFrame,
    as_of,
    lookback: _dt.timedelta = _dt.timedelta(days=1),
) -> DataFrame:
    """Fact rows whose order or payment changed at or after ``as_of - lookback``.

    The bound is inclusive with no upper limit. An order without a payment qualifies
    by its own ``updated_at`` only. The condition spans both sides of the join, so it
    is applied after it.
    """
    cutoff = ts_lit(_cutoff(as_of, lookback))
    orders = silver_orders_df.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("status").alias("order_status"),
        F.col("updated_at").alias("_order_updated_at"),
    )
    payments = silver_payments_df.select(
        "order_id",
        "amount",
        "currency",
        "payment_status",
        F.col("updated_at").alias("_payment_updated_at"),
    )
    joined = orders.join(payments, "order_id", "left")
    changed = (F.col("_order_updated_at") >= cutoff) | F.coalesce(
        F.col("_payment_updated_at") >= cutoff, F.lit(False)
    )
    return joined.where(changed).select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_key"),
        "amount",
        "currency",
        "order_status",
        "payment_status",
    )


def stage_changes_from_bronze(
    bronze_orders: DataFrame,
    bronze_payments: DataFrame,
    as_of,
    lookback: _dt.timedelta = _dt.timedelta(days=1),
    stamped_until=None,
) -> DataFrame:
    """Same rows as :func:`stage_fact_changes` over Silver built from these Bronze rows.

    An order's Silver version is its newest Bronze row, so it changed within the
    lookback exactly when some Bronze row of the order (or of its payments) is stamped
    inside it. The changed keys come from a scan whose timestamp filter reaches the
    Parquet reader. They are stored first, so Spark knows how few they are and broadcasts
    them: only the changed orders are shuffled, not the whole history.

    ``stamped_until`` restricts Bronze to rows stamped at or before it (the source as
    it stood at that time).
    """
    orders, payments = bronze_orders, bronze_payments
    if stamped_until is not None:
        upto = ts_lit(stamped_until)
        orders = orders.where(F.col("updated_at") <= upto)
        payments = payments.where(F.col("updated_at") <= upto)
    cutoff = ts_lit(_cutoff(as_of, lookback))
    changed = (
        orders.where(F.col("updated_at") >= cutoff)
        .select("order_id")
        .unionByName(payments.where(F.col("updated_at") >= cutoff).select("order_id"))
        .distinct()
    )
    changed = stored(changed, "changed-orders")
    return fact_sales(
        silver_orders(orders.join(changed, "order_id", "left_semi")),
        silver_payments(payments.join(changed, "order_id", "left_semi")),
    )


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Equi-join of a fact to a dimension on ``key``.

    ``bounded=True`` broadcasts the dimension; pass it only for a dimension whose row
    count is fixed by its parameters (the calendar). Other dimensions grow with the
    data and are left to the planner, which broadcasts them at run time only when
    adaptive execution measures them under the broadcast threshold.
    """
    return fact.join(F.broadcast(dim) if bounded else dim, key, how)


def coalesced_daily_changes(
    bronze_orders: DataFrame,
    bronze_payments: DataFrame,
    first_day: _dt.datetime,
    days: int,
    lookback: _dt.timedelta = _dt.timedelta(days=1),
    step: _dt.timedelta = _dt.timedelta(days=1),
) -> DataFrame:
    """The net merge source of ``days`` scheduled refreshes, as one set of fact rows.

    Refresh ``k`` runs at ``first_day + k * step`` over the rows stamped until then and
    stages every order whose order or payment has a version within the lookback. Merges
    compose: after all of them an order's ``amount``, ``order_status`` and
    ``payment_status`` are those staged on its *last* staged day, while the columns set
    only on insert (``customer_id``, ``date_key``, ``currency``) are those of its *first*
    staged day. This computes both days per order from the version timestamps, then the
    Silver rows as of those days, in one pass; merging the result into the fact equals
    merging every day's staging in turn, with one rewrite of the fact instead of one per
    day.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    look_us = int(lookback.total_seconds() * 1_000_000)
    start = ts_lit(first_day)
    last_day = first_day + (days - 1) * step
    upto = ts_lit(last_day)
    window_from = ts_lit(first_day - lookback)

    orders = bronze_orders.where(F.col("updated_at") <= upto)
    payments = bronze_payments.where(F.col("updated_at") <= upto)
    versions = (
        orders.where(F.col("updated_at") >= window_from)
        .select("order_id", "updated_at")
        .unionByName(payments.where(F.col("updated_at") >= window_from).select("order_id", "updated_at"))
    )
    keys = stored(versions.select("order_id").distinct(), "changed-orders")
    key_orders = orders.join(keys, "order_id", "left_semi")
    key_payments = payments.join(keys, "order_id", "left_semi")

    def offset(ts):
        return F.timestamp_diff("MICROSECOND", start, ts)

    born = key_orders.groupBy("order_id").agg(offset(F.min("updated_at")).alias("_born"))
    v = versions.select("order_id", offset(F.col("updated_at")).alias("_t")).join(born, "order_id")
    first = F.greatest(
        F.ceil(F.col("_t") / F.lit(step_us)), F.ceil(F.col("_born") / F.lit(step_us)), F.lit(0)
    ).cast("long")
    last = F.least(F.floor((F.col("_t") + F.lit(look_us)) / F.lit(step_us)), F.lit(days - 1)).cast("long")
    first_ok = (first * step_us <= F.col("_t") + look_us) & (first <= days - 1)
    last_ok = (last * step_us >= F.col("_t")) & (last * step_us >= F.col("_born")) & (last >= 0)
    staged_days = (
        v.groupBy("order_id")
        .agg(F.min(F.when(first_ok, first)).alias("_first"), F.max(F.when(last_ok, last)).alias("_last"))
        .where(F.col("_first").isNotNull())
        .select(
            "order_id",
            F.timestamp_add("MICROSECOND", F.col("_first") * step_us, start).alias("_first_at"),
            F.timestamp_add("MICROSECOND", F.col("_last") * step_us, start).alias("_last_at"),
        )
    )

    def as_of(rows: DataFrame, order_cols: list[str], wanted: dict[str, tuple[str, str]]) -> DataFrame:
        rank = F.struct(*[F.col(c) for c in order_cols])
        aggs = []
        for alias, (col, moment) in wanted.items():
            aggs.append(F.max_by(F.col(col), F.when(F.col("updated_at") <= F.col(moment), rank)).alias(alias))
        return rows.join(staged_days, "order_id").groupBy("order_id").agg(*aggs)

    order_rank = ["updated_at", "customer_id", "order_date", "status", "created_at"]
    payment_rank = ["updated_at", "payment_id", "amount", "currency", "payment_status", "payment_date", "created_at"]
    o = as_of(
        key_orders,
        order_rank,
        {"customer_id": ("customer_id", "_first_at"), "order_date": ("order_date", "_first_at"), "status": ("status", "_last_at")},
    )
    p = as_of(
        key_payments,
        payment_rank,
        {
            "currency": ("currency", "_first_at"),
            "amount": ("amount", "_last_at"),
            "payment_status": ("payment_status", "_last_at"),
            "_has_first": ("payment_id", "_first_at"),
            "_has_last": ("payment_id", "_last_at"),
        },
    )
    return o.join(p, "order_id", "left").select(
        "order_id",
        "customer_id",
        date_key("order_date").alias("date_key"),
        F.when(F.col("_has_last").isNotNull(), F.col("amount")).alias("amount"),
        F.when(F.col("_has_first").isNotNull(), F.col("currency")).alias("currency"),
        F.upper("status").alias("order_status"),
        F.when(F.col("_has_last").isNotNull(), F.upper("payment_status")).alias("payment_status"),
    )
