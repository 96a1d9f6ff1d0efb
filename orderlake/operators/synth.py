"""Synthetic retail sources, and payments derived from order lines.

The generator plays a shop forward in time. Orders arrive one after the other over the selling
period, in the order of their ids, and each then moves through its life: it is confirmed within a
day, delivered within two weeks, or cancelled on the way. What a table shows is the state at one
moment, so young orders are still open and their payments still due.

Every choice is a seeded hash of the row's own ids. A task that runs again after an executor loss
makes the same rows, references are valid without looking at other tables, and no row is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import is_live, random_below, ts_lit
from orderlake.operators.reports import ITEM_TOTAL, order_totals

#: Rows at scale 1.
CUSTOMERS_PER_SCALE = 200
PRODUCTS_PER_SCALE = 50
ORDERS_PER_SCALE = 3000

#: Countries and segments of customers, each with its share in percent.
COUNTRY_SHARES = {"AE": 35, "IN": 25, "GB": 12, "US": 12, "EG": 10, "SG": 6}
SEGMENT_SHARES = {"Leisure": 70, "Business": 30}
#: Categories with the lowest and highest price of their products.
PRICE_RANGES = {"Grocery": (1, 40), "Apparel": (15, 180), "Home": (20, 600), "Electronics": (50, 3000)}
#: How payments that are due end, in percent.
PAYMENT_SHARES = {"PAID": 85, "PENDING": 8, "FAILED": 7}

DAY = 24 * 3600
MONEY = "decimal(10,2)"


def _share(shares: dict[str, int], seed: int, what: str, *ids: Column | str) -> Column:
    """A value drawn with the given shares in percent."""
    draw, chosen, upto = random_below(100, seed, F.lit(what), *ids), None, 0
    for value, share in shares.items():
        upto += share
        chosen = (F if chosen is None else chosen).when(draw < upto, value)
    return chosen


def _seconds(most: int, seed: int, what: str, *ids: Column) -> Column:
    return random_below(most, seed, F.lit(what), *ids)


def _after(moment: Column, seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, moment)


def derive_payments(orders: DataFrame, items: DataFrame, seed: int = 0) -> DataFrame:
    """One AED payment per non-cancelled order for its line total (0 without lines)."""
    live = orders.where(is_live("status")).select("order_id")
    totals = order_totals(live, items)
    return totals.select(
        "order_id",
        F.col("item_total").cast(ITEM_TOTAL).alias("amount"),
        F.lit("AED").alias("currency"),
        _share(PAYMENT_SHARES, seed, "payment", "order_id").alias("payment_status"),
    )


def expand_rows(df: DataFrame, n_col: str, index_name: str = "item_no") -> DataFrame:
    """``n`` numbered copies of each row (1..n); rows with ``n < 1`` or NULL give none."""
    n = F.col(n_col)
    seq = F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))
    return df.select("*", F.explode(seq).alias(index_name))


def _product(product_id: Column, seed: int) -> tuple[Column, Column]:
    """Category and price of a product, which depend on nothing but its id."""
    categories = list(PRICE_RANGES)
    kind = random_below(len(categories), seed, F.lit("category"), product_id)
    price = None
    for i, (low, high) in enumerate(PRICE_RANGES.values()):
        cents = 100 * low + random_below(100 * (high - low), seed, F.lit("price"), product_id)
        price = (F if price is None else price).when(kind == i, cents)
    return F.get(F.array(*map(F.lit, categories)), kind.cast("int")), (price / F.lit(100)).cast(MONEY)


def generate_retail(
    spark: SparkSession,
    scale: float,
    seed: int = 42,
    as_of: str | _dt.datetime = "2026-07-01 00:00:00",
    partitions: int | None = None,
    selling_days: int = 90,
) -> dict[str, DataFrame]:
    """Customers, products, orders, order lines and payments as they stand at ``as_of``.

    Scale 1 has 200 customers, 50 products and 3,000 orders of one to three lines, placed over the
    last ``selling_days`` days. Ids start at 1, references are valid, ``updated_at`` is never before
    ``created_at`` nor after ``as_of``. A payment is for the total of its order's lines.
    """
    n_customers, n_products, n_orders = (
        max(1, round(rows * scale)) for rows in (CUSTOMERS_PER_SCALE, PRODUCTS_PER_SCALE, ORDERS_PER_SCALE)
    )
    parts = partitions or spark.sparkContext.defaultParallelism
    now, span = ts_lit(as_of), selling_days * DAY
    ids = lambda n, name: spark.range(1, n + 1, 1, parts).withColumnRenamed("id", name)

    # A customer joined up to two years before the sales began; a third changed their details since.
    customer = F.col("customer_id")
    age = span + _seconds(730 * DAY, seed, "joined", customer)
    changed = F.when(random_below(3, seed, F.lit("changed"), customer) == 0, _seconds(span, seed, "when", customer))
    customers = ids(n_customers, "customer_id").select(
        "customer_id",
        F.format_string("Shopper %08d", customer).alias("full_name"),
        F.format_string("shopper.%d@mail.example", customer).alias("email"),
        _share(COUNTRY_SHARES, seed, "country", customer).alias("country"),
        _share(SEGMENT_SHARES, seed, "segment", customer).alias("segment"),
        _after(now, -age).alias("created_at"),
        _after(now, -F.coalesce(changed, age)).alias("updated_at"),
    )

    category, price = _product(F.col("product_id"), seed)
    listed = _after(now, F.lit(-span - 730 * DAY))
    products = ids(n_products, "product_id").select(
        "product_id",
        F.concat_ws(" ", category, F.hex("product_id")).alias("product_name"),
        category.alias("category"),
        price.alias("unit_price"),
        listed.alias("created_at"),
        listed.alias("updated_at"),
    )

    # Seconds since an order was placed decide how far it has come.
    order = F.col("order_id")
    age = ((n_orders - order) * (span / n_orders)).cast("long")
    confirmed = 600 + _seconds(DAY, seed, "confirmed", order)
    ended = confirmed + 3600 + _seconds(14 * DAY, seed, "ended", order)
    cancels = random_below(100, seed, F.lit("cancels"), order) < 8
    lines = F.transform(
        F.sequence(F.lit(1), 1 + random_below(3, seed, F.lit("lines"), order)),
        lambda line: F.struct(
            line.alias("line"),
            (1 + random_below(n_products, seed, F.lit("product"), order, line)).alias("product_id"),
            (1 + random_below(4, seed, F.lit("quantity"), order, line)).cast("int").alias("quantity"),
        ),
    )
    shop = ids(n_orders, "order_id").select(
        "order_id",
        (1 + random_below(n_customers, seed, F.lit("buyer"), order)).alias("customer_id"),
        _after(now, -age).alias("order_date"),
        F.when(age < confirmed, "PLACED")
        .when(age < ended, "CONFIRMED")
        .when(cancels, "CANCELLED")
        .otherwise("COMPLETED")
        .alias("status"),
        _after(now, F.when(age < confirmed, 0).when(age < ended, confirmed).otherwise(ended) - age).alias("updated_at"),
        lines.alias("lines"),
    )
    orders = shop.select(
        "order_id", "customer_id", "order_date", "status", F.col("order_date").alias("created_at"), "updated_at"
    )
    order_items = shop.select("order_id", "order_date", F.inline("lines")).select(
        (F.col("order_id") * 4 + F.col("line")).alias("order_item_id"),
        "order_id",
        "product_id",
        "quantity",
        _product(F.col("product_id"), seed)[1].alias("unit_price"),
        F.col("order_date").alias("created_at"),
        F.col("order_date").alias("updated_at"),
    )
    total = F.aggregate(
        "lines",
        F.lit(0).cast("decimal(20,2)"),
        lambda sum_, x: (sum_ + x["quantity"] * _product(x["product_id"], seed)[1]).cast("decimal(20,2)"),
    )
    state = F.when(F.col("status") == "PLACED", "PENDING").otherwise(
        _share(PAYMENT_SHARES, seed, "payment", "order_id")
    )
    payments = shop.where("status <> 'CANCELLED'").select(
        F.col("order_id").alias("payment_id"),
        "order_id",
        total.cast(MONEY).alias("amount"),
        F.lit("AED").alias("currency"),
        state.alias("payment_status"),
        F.when(state != "PENDING", F.col("updated_at")).alias("payment_date"),
        F.col("order_date").alias("created_at"),
        "updated_at",
    )
    return {
        "customers": customers,
        "products": products,
        "orders": orders,
        "order_items": order_items,
        "payments": payments,
    }
