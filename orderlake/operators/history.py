"""Revenue in terms of another time: at the exchange rate of its day, under the segment of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import is_live, rstrip_spaces


def _currency(column: str):
    """Currency codes compare without letter case and trailing spaces."""
    return F.upper(rstrip_spaces(column))


def monthly_revenue_converted(fact: DataFrame, rates: DataFrame, target: str = "AED") -> DataFrame:
    """Live revenue per month in the ``target`` currency, at the latest rate on or before each day.

    ``rates`` has ``currency``, ``rate_date``, ``rate_id`` and ``rate_to_aed``; a corrected rate has a
    greater id. Rates hold for whole days, so amounts are added up per currency and day before they
    meet the rates: however many orders a currency has, it then has one row a day. Orders with an
    amount that no rate converts are counted, not dropped.
    """
    key = F.col("date_key")
    day = F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key % 100)
    daily = (
        fact.where(is_live())
        .groupBy(day.alias("day"), _currency("currency").alias("currency"))
        .agg(F.sum("amount").alias("amount"), F.count("amount").alias("orders"))
    )
    known = rates.groupBy(F.to_date("rate_date").alias("day"), _currency("currency").alias("currency")).agg(
        F.max_by("rate_to_aed", "rate_id").alias("rate")
    )
    # The rate of a day comes before the amounts of that day.
    so_far = Window.partitionBy("currency").orderBy("day", F.col("orders").isNotNull())
    rate = F.last("rate", ignorenulls=True).over(so_far)
    rated = (
        daily.unionByName(known, allowMissingColumns=True)
        .withColumn("rate", F.when(F.col("currency") == target, F.lit(1).cast("decimal(12,6)")).otherwise(rate))
        .where(F.col("orders").isNotNull())
    )
    orders_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("orders"))), F.lit(0)).cast("long")
    return rated.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.round(F.sum(F.col("amount") * F.col("rate")), 2).cast("decimal(38,2)").alias("revenue_aed"),
        orders_where(F.col("rate").isNotNull()).alias("converted_orders"),
        orders_where(F.col("rate").isNull()).alias("unconverted_orders"),
    )


def revenue_then_and_now(orders: DataFrame, payments: DataFrame, history: DataFrame) -> DataFrame:
    """Live orders and revenue by the customer's segment when ordering and the one of today.

    ``orders`` and ``payments`` are Silver tables, ``history`` the customer dimension with periods.
    Orders from before a customer's first period take the first segment. A customer has few periods,
    so they travel in one row each and an order meets exactly one row.
    """
    periods = history.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "segment"))).alias("periods")
    )
    live = (
        orders.where(is_live("status"))
        .select("order_id", "customer_id", "order_date")
        .join(payments.select("order_id", "amount"), "order_id", "left")
        .join(periods, "customer_id", "left")
    )
    begun = F.filter("periods", lambda period: period["valid_from"] <= F.col("order_date"))
    then = F.coalesce(F.get(begun, F.size(begun) - 1), F.get("periods", F.lit(0)))
    return live.groupBy(
        then["segment"].alias("segment_then"),
        F.get("periods", F.size("periods") - 1)["segment"].alias("segment_now"),
    ).agg(F.count("*").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("revenue"))
