"""Report jobs: each takes ``(spark, data_dir)`` and returns an unexecuted DataFrame.

``data_dir`` holds the landed Bronze and control tables. Silver, the dimensions and
the fact are derived from them inside the same plan, so every job reads whole tables
and its work grows with them. Jobs that stand for a point in time take it as a keyword
argument; the defaults are those of the standard run at the end of the loaded span.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import history as H
from orderlake.operators import quantiles
from orderlake.operators import reports as R
from orderlake.operators.measures import evaluate_measures
from orderlake.operators.star import customer_history, stage_changes_from_bronze
from orderlake.plans.warehouse import Warehouse

REFRESH_AS_OF = "2026-07-01 00:00:00"
#: What the standard dashboard page shows: two countries, half a year, one status of each kind.
PAGE_PICKS = {
    "country": ["AE", "IN"],
    "year": [2026],
    "month": [1, 2, 3, 4, 5, 6],
    "order_status": ["COMPLETED"],
    "payment_status": ["PENDING"],
}


# -- Silver ---------------------------------------------------------------------------------
def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each customer, trimmed name and email, upper-case country."""
    return Warehouse(spark, data_dir).silver["customers"]


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each product with a trimmed name."""
    return Warehouse(spark, data_dir).silver["products"]


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each order with an upper-cased status."""
    return Warehouse(spark, data_dir).silver["orders"]


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payment per order: its newest payment version."""
    return Warehouse(spark, data_dir).silver["payments"]


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines with exact re-landed copies removed."""
    return Warehouse(spark, data_dir).silver["order_items"]


# -- star -----------------------------------------------------------------------------------
def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: current cleaned attributes of every customer."""
    return Warehouse(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension from the cleaned catalogue."""
    return Warehouse(spark, data_dir).dim_product


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-grain sales fact with each order's single Silver payment."""
    return Warehouse(spark, data_dir).fact


def stage_fact_changes(
    spark: SparkSession, data_dir: str, as_of=REFRESH_AS_OF, lookback=_dt.timedelta(days=1)
) -> DataFrame:
    """Fact rows of orders whose order or payment changed within the lookback."""
    w = Warehouse(spark, data_dir)
    return stage_changes_from_bronze(w.bronze["orders"], w.bronze["payments"], as_of, lookback)


# -- measures and reports ---------------------------------------------------------------------
def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue of non-cancelled orders per segment, highest revenue first."""
    w = Warehouse(spark, data_dir)
    return R.revenue_by_segment(w.fact, w.dim_customer)


def _measure(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return evaluate_measures(Warehouse(spark, data_dir).fact, list(names))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of amounts over non-cancelled orders, whatever the payment status."""
    return _measure(spark, data_dir, "total_revenue")


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of non-cancelled orders."""
    return _measure(spark, data_dir, "order_count")


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cancelled orders."""
    return _measure(spark, data_dir, "cancelled_orders")


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled orders over all orders."""
    return _measure(spark, data_dir, "cancellation_rate")


def paid_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of non-cancelled orders whose payment is PAID."""
    return _measure(spark, data_dir, "paid_revenue")


def revenue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline card: total revenue and cancellation rate."""
    return _measure(spark, data_dir, "total_revenue", "cancellation_rate")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per calendar year and month through the date dimension."""
    w = Warehouse(spark, data_dir)
    return R.sales_by_month(w.fact, w.calendar())


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per segment; unknown customers form a blank group."""
    w = Warehouse(spark, data_dir)
    return R.sales_by_segment(w.fact, w.dim_customer)


def order_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count per status as the dashboard computes it: the overall count on each row."""
    return R.order_status_breakdown(Warehouse(spark, data_dir).fact)


def order_status_breakdown_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders per status, the row's status filter kept (zero for cancelled)."""
    return R.order_status_breakdown(Warehouse(spark, data_dir).fact, keep_filters=True)


def measures_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five measures per customer country and order month."""
    w = Warehouse(spark, data_dir)
    return R.measures_by_country_month(w.fact, w.dim_customer, w.calendar())


def dashboard_slice_measures(spark: SparkSession, data_dir: str, picks=PAGE_PICKS) -> DataFrame:
    """All five measures per month and segment under the values a dashboard user picked."""
    w = Warehouse(spark, data_dir)
    return R.dashboard_slice_measures(w.fact, w.dim_customer, w.calendar(), picks)


def monthly_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and cancelled orders and their rate per calendar month."""
    w = Warehouse(spark, data_dir)
    return R.monthly_cancellation_rate(w.fact, w.calendar())


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders, revenue and paid revenue per customer."""
    return R.revenue_by_customer(Warehouse(spark, data_dir).fact)


def top_customers_by_revenue(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten customers with the greatest live revenue, with segment and country."""
    w = Warehouse(spark, data_dir)
    return R.top_customers_by_revenue(w.fact, w.dim_customer, n)


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders and revenue per stored payment currency."""
    return R.revenue_by_currency(Warehouse(spark, data_dir).fact)


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amounts per payment status, orders without payment included."""
    return R.payment_status_breakdown(Warehouse(spark, data_dir).fact)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per country in the customer dimension."""
    return R.customers_by_country(Warehouse(spark, data_dir).dim_customer)


def fact_dates_outside_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per order date key that the calendar lacks."""
    w = Warehouse(spark, data_dir)
    return R.fact_dates_outside_calendar(w.fact, w.calendar())


def approx_active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with a live order per order month (HyperLogLog++)."""
    return R.approx_active_customers_by_month(Warehouse(spark, data_dir).silver["orders"])


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of live order amounts per segment."""
    w = Warehouse(spark, data_dir)
    return R.approx_order_amount_quantiles(w.fact, w.dim_customer)


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and line revenue per product from non-cancelled orders (order-line grain)."""
    w = Warehouse(spark, data_dir)
    return R.sales_by_product(w.silver["orders"], w.silver["order_items"], w.dim_product)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each Silver order's line total, zero without lines."""
    w = Warehouse(spark, data_dir)
    return R.order_totals(w.silver["orders"], w.silver["order_items"])


def order_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose kept payment amount differs from their line total."""
    w = Warehouse(spark, data_dir)
    return R.order_amount_mismatches(w.silver["orders"], w.silver["payments"], w.silver["order_items"])


def split_payment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paid in several payments: the sum of all against the amount Silver keeps."""
    w = Warehouse(spark, data_dir)
    return R.split_payment_orders(w.bronze["payments"], w.silver["payments"])


# -- revenue and orders over time ---------------------------------------------------------------
def monthly_revenue_in_aed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue in one currency, each amount at the rate of its day."""
    w = Warehouse(spark, data_dir)
    return H.monthly_revenue_converted(w.fact, w.table("fx_rates"))


def revenue_moved_between_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by the segment a customer had when ordering and the one reported today."""
    w = Warehouse(spark, data_dir)
    return H.revenue_then_and_now(w.silver["orders"], w.silver["payments"], customer_history(w.bronze["customers"]))


def order_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how long orders take to complete and how many are still open."""
    return quantiles.order_completion_times(Warehouse(spark, data_dir).bronze["orders"])
