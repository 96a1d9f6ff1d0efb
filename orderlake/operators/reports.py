"""Reports over the star schema and the Silver layer.

Reports that cross a dimension aggregate the fact by the join key first (one row per
customer, say) and join afterwards, so the join moves partial sums rather than orders.
The calendar is the only dimension broadcast by name: its size is fixed by its
parameters. Everything else is left to the planner's run-time size checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import is_live, is_paid, rstrip_spaces
from orderlake.operators.dedup import latest_per_key
from orderlake.operators.measures import MEASURES, REVENUE, Dimension, Picks, evaluate_measures
from orderlake.operators.star import join_dimension

ITEM_TOTAL = "decimal(38,2)"


def revenue_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue of non-cancelled orders per segment, highest revenue first.

    This is the SQL form: a NULL order status is dropped (``<>`` is not null-safe),
    and facts whose customer is absent from ``customers`` drop out of the inner join.
    """
    kept = fact.where(
        F.col("order_status").isNotNull() & (rstrip_spaces("order_status") != "CANCELLED")
    )
    per_customer = kept.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")
    )
    joined = join_dimension(per_customer, customers.select("customer_id", "segment"), "customer_id")
    return (
        joined.groupBy("segment")
        .agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("segment").asc_nulls_last())
    )


def sales_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total revenue per year and month; facts outside the calendar form a NULL group."""
    out = evaluate_measures(
        fact,
        ["total_revenue"],
        by=["year", "month", "month_name"],
        dims=[Dimension(calendar, "date_key", ("year", "month", "month_name"), bounded=True)],
    )
    return out.where(F.col("total_revenue").isNotNull()).orderBy("year", "month")


def sales_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue per segment; facts of unknown customers form a NULL segment."""
    out = evaluate_measures(
        fact, ["total_revenue"], by=["segment"], dims=[Dimension(customers, "customer_id", ("segment",))]
    )
    return out.where(F.col("total_revenue").isNotNull())


def order_status_breakdown(fact: DataFrame, keep_filters: bool = False) -> DataFrame:
    """Order count per stored order status.

    The dashboard measure carries its own condition on the status column, which
    replaces the row's status filter: by default every row shows the overall live
    count, CANCELLED included. ``keep_filters=True`` keeps the row filter instead,
    giving live orders per status and zero for cancelled ones.
    """
    per_status = fact.groupBy("order_status").agg(F.count_if(is_live()).alias("order_count"))
    if keep_filters:
        return per_status
    overall = per_status.agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long")).scalar()
    return per_status.select("order_status", overall.alias("order_count"))


def measures_by_country_month(fact: DataFrame, customers: DataFrame, calendar: DataFrame) -> DataFrame:
    """All five measures per customer country (trailing spaces removed) and order month."""
    countries = customers.select("customer_id", rstrip_spaces("country").alias("country"))
    return evaluate_measures(
        fact,
        ["total_revenue", "paid_revenue", "order_count", "cancelled_orders", "cancellation_rate"],
        by=["country", "year", "month"],
        dims=[
            Dimension(countries, "customer_id", ("country",)),
            Dimension(calendar, "date_key", ("year", "month"), bounded=True),
        ],
    )


def dashboard_slice_measures(
    fact: DataFrame, customers: DataFrame, calendar: DataFrame, picks: Picks
) -> DataFrame:
    """All five measures per month and segment, as a dashboard shows them under ``picks``."""
    return evaluate_measures(
        fact,
        list(MEASURES),
        by=["year", "month", "segment"],
        dims=[
            Dimension(customers, "customer_id", ("country", "segment")),
            Dimension(calendar, "date_key", ("year", "month"), bounded=True),
        ],
        picks=picks,
    )


def monthly_cancellation_rate(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    out = evaluate_measures(
        fact,
        ["order_count", "cancelled_orders", "cancellation_rate"],
        by=["year", "month"],
        dims=[Dimension(calendar, "date_key", ("year", "month"), bounded=True)],
    )
    return out.select(
        "year",
        "month",
        F.col("order_count").alias("live_orders"),
        "cancelled_orders",
        "cancellation_rate",
    )


def revenue_by_currency(fact: DataFrame) -> DataFrame:
    """Live orders and revenue per stored currency: total revenue mixes currencies."""
    return (
        fact.where(is_live())
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(REVENUE).alias("revenue"))
    )


def payment_status_breakdown(fact: DataFrame) -> DataFrame:
    """Orders and amounts per payment status (trailing spaces removed), cancelled included."""
    return (
        fact.groupBy(rstrip_spaces("payment_status").alias("payment_status"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(REVENUE).alias("amount"))
    )


def revenue_by_customer(fact: DataFrame) -> DataFrame:
    """Live orders, revenue and paid revenue per customer with at least one live order."""
    return (
        fact.where(is_live())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").cast(REVENUE).alias("revenue"),
            F.sum(F.when(is_paid(), F.col("amount"))).cast(REVENUE).alias("paid_revenue"),
        )
    )


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the greatest live revenue, ties to the smaller id.

    The top ``n`` is taken per partition and merged (no global sort), and only then
    joined to the dimension: ``n`` rows, a bound known in advance, are broadcast.
    """
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = (
        revenue_by_customer(fact)
        .where(F.col("revenue").isNotNull())
        .select("customer_id", "revenue")
        .orderBy(*order)
        .limit(n)
    )
    attrs = customers.select("customer_id", "segment", "country").join(
        F.broadcast(top.select("customer_id")), "customer_id"
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(attrs, "customer_id", "left").select(
        "rank", "customer_id", "segment", "country", "revenue"
    ).orderBy("rank")


def customers_by_country(customers: DataFrame) -> DataFrame:
    return customers.groupBy(rstrip_spaces("country").alias("country")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def approx_active_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers with a live order per month of order date.

    HyperLogLog++ sketches are merged map-side, so a customer active in every month
    costs one register update per row and no shuffle of its orders.
    """
    return (
        orders.where(is_live("status"))
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))
    )


def approx_order_amount_quantiles(fact: DataFrame, customers: DataFrame, size: int = 30_000) -> DataFrame:
    """Approximate p50, p90 and p99 of live order amounts per segment.

    Amounts are condensed into one sketch per customer before they meet the dimension: each task
    sends a customer's sketch instead of all orders, however many a shared account has. ``size``
    bounds a sketch; amounts of up to that many orders are kept exactly.
    """
    sketches = (
        fact.where(is_live() & F.col("amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(size)).alias("amounts"))
    )
    merged = (
        sketches.join(customers.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.kll_merge_agg_double("amounts", F.lit(size)).alias("amounts"))
    )
    at = lambda share: F.kll_sketch_get_quantile_double("amounts", F.lit(share))
    return merged.select("segment", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))


def fact_dates_outside_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows per date key that has no calendar row."""
    return (
        fact.select("date_key")
        .join(F.broadcast(calendar.select("date_key")), "date_key", "left_anti")
        .groupBy("date_key")
        .agg(F.count(F.lit(1)).alias("facts"))
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's line total (quantity times line price), 0 without lines.

    Lines are summed per order before the join; both sides are then partitioned by
    ``order_id`` and the join adds no shuffle of the orders.
    """
    totals = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("item_total")
    )
    return orders.select("order_id").join(totals, "order_id", "left").select(
        "order_id", F.coalesce(F.col("item_total"), F.lit(0)).cast(ITEM_TOTAL).alias("item_total")
    )


def order_amount_mismatches(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose kept payment amount differs from their line total."""
    paid = orders.select("order_id").join(
        payments.select("order_id", F.col("amount").alias("payment_amount")), "order_id"
    )
    totals = items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("item_total")
    )
    joined = paid.join(totals, "order_id", "left").select(
        "order_id",
        "payment_amount",
        F.coalesce(F.col("item_total"), F.lit(0)).cast(ITEM_TOTAL).alias("item_total"),
    )
    return joined.where(F.col("payment_amount") != F.col("item_total")).select(
        "order_id",
        "payment_amount",
        "item_total",
        (F.col("payment_amount") - F.col("item_total")).cast(ITEM_TOTAL).alias("difference"),
    )


def sales_by_product(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and line revenue per product over lines of non-cancelled orders.

    Lines are aggregated per product right after the order join, so the hot product
    collapses map-side, and only the per-product totals meet the product dimension.
    """
    live_orders = orders.where(is_live("status")).select("order_id")
    lines = items.join(live_orders, "order_id", "left_semi")
    per_product = lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast(ITEM_TOTAL).alias("revenue"),
    )
    return per_product.join(
        products.select("product_id", "product_name", "category"), "product_id", "left"
    ).select("product_id", "product_name", "category", "units", "revenue")


def split_payment_orders(bronze_payments: DataFrame, kept: DataFrame) -> DataFrame:
    """Orders named by more than one payment id: the sum of each payment's newest amount
    against the amount Silver keeps for the order (``kept`` is Silver payments)."""
    newest = latest_per_key(bronze_payments, ["payment_id"]).select("payment_id", "amount")
    pairs = bronze_payments.select("order_id", "payment_id").distinct()
    per_order = (
        pairs.join(newest, "payment_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(REVENUE).alias("all_payments_amount"),
        )
        .where(F.col("payments") > 1)
    )
    return per_order.join(
        kept.select("order_id", F.col("amount").alias("kept_amount")), "order_id", "left"
    ).select("order_id", "payments", "all_payments_amount", "kept_amount")
