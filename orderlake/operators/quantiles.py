"""Exact quantiles of large groups, and the report on order completion that uses them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import rstrip_spaces
from orderlake.sources.sinks import stored

#: Bits of a value that one pass decides: a group then has at most 65,536 counts to add up.
DIGIT_BITS = 16


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, percents: Mapping[str, int], digit_bits: int = DIGIT_BITS
) -> DataFrame:
    """Per group the smallest ``value`` that at least so many percent of its values do not exceed.

    ``percents`` names the result columns. ``value`` is a whole number; NULLs are left out, and a
    group without values has no row. Groups are never sorted or gathered in one task. Values are
    counted by their leading bits, which tells where each quantile lies, then by the next bits among
    the values that start alike, until all bits are known.
    """
    by = list(by)
    values = stored(df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("long").alias("_v")), "quantiles")
    low, high = values.agg(F.min("_v"), F.max("_v")).first()
    low, bits = low or 0, ((high or 0) - (low or 0)).bit_length()
    names = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()))
    found = (
        values.groupBy(*by)
        .agg(F.count("*").alias("_n"))
        .withColumn("_q", F.explode(names))
        .select(
            *by,
            F.col("_q.name").alias("_name"),
            F.greatest(F.ceil(F.col("_n") * F.col("_q.percent") / 100), F.lit(1)).cast("long").alias("_rank"),
            F.lit(0).cast("long").alias("_start"),
        )
    )
    above = Window.partitionBy(*by, "_name").orderBy("_digit")
    for shift in reversed(range(0, max(bits, 1), digit_bits)):
        offset = F.col("_v") - F.lit(low)
        counted = (
            values.select(
                *by,
                F.shiftright(offset, shift + digit_bits).alias("_start") if shift + digit_bits < 64 else F.lit(0).cast("long").alias("_start"),
                F.shiftright(offset, shift).bitwiseAND(F.lit((1 << digit_bits) - 1)).alias("_digit"),
            )
            .groupBy(*by, "_start", "_digit")
            .agg(F.count("*").alias("_n"))
        )
        found = (
            counted.join(found, [*by, "_start"])
            .withColumn("_before", F.sum("_n").over(above) - F.col("_n"))
            .where((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n")))
            .select(
                *by,
                "_name",
                (F.col("_rank") - F.col("_before")).alias("_rank"),
                (F.shiftleft("_start", digit_bits) + F.col("_digit")).alias("_start"),
            )
        )
    return found.groupBy(*by).pivot("_name", list(percents)).agg(F.first(F.col("_start") + F.lit(low)))


def order_completion_times(versions: DataFrame) -> DataFrame:
    """Orders per month of creation: how many are completed, cancelled or open, and the hours it took.

    ``versions`` are the landed order versions. An order was placed at its earliest ``created_at`` and
    completed at its earliest COMPLETED version. All of it comes from one aggregate per order, so
    repeated rows change nothing.
    """
    status = lambda column: F.upper(rstrip_spaces(column))
    newest = F.max(F.struct("updated_at", "customer_id", "order_date", "status", "created_at"))
    orders = (
        versions.groupBy("order_id")
        .agg(
            newest["status"].alias("status"),
            F.min("created_at").alias("placed_at"),
            F.min(F.when(status("status") == "COMPLETED", F.col("updated_at"))).alias("completed_at"),
        )
        .select(
            F.year("placed_at").alias("year"),
            F.month("placed_at").alias("month"),
            F.coalesce(status("status"), F.lit("")).alias("status"),
            F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("completed_at")).alias("took"),
        )
    )
    counts = orders.groupBy("year", "month").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled"),
        F.count_if(~F.col("status").isin("COMPLETED", "CANCELLED")).alias("open_orders"),
    )
    times = exact_quantiles(
        orders.where("status = 'COMPLETED'"), ["year", "month"], "took", {"median_hours": 50, "p90_hours": 90}
    )
    hours = lambda name: (F.col(name) / F.lit(3_600_000_000.0)).alias(name)
    return counts.join(times, ["year", "month"], "left").select(
        *counts.columns, hours("median_hours"), hours("p90_hours")
    )
