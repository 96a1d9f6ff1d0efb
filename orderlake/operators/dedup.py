"""Keeping the newest version of each key, and removing exact copies.

``latest_per_key`` is ``row_number() = 1`` over a window partitioned by the key. Spark
plans it with a ``WindowGroupLimit`` on both sides of the shuffle, so each map task
keeps only its newest row per key before anything moves: a key that holds a third of
all rows still sends at most one row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(df: DataFrame, order_by: Sequence[str], keys: Sequence[str]) -> list[Column]:
    """Sort order for "newest version wins" with a deterministic tiebreak.

    ``order_by`` columns come first, greatest first; ties are then broken by every
    remaining column in table order, greatest first with NULL lowest, so the same
    survivor is chosen however the input is split or ordered.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    return [F.col(c).desc_nulls_last() for c in [*order_by, *rest]]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at",),
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order_by``, then by the remaining columns."""
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy(*newest_first(df, list(order_by), keys))
    return df.withColumn("_version_rank", F.row_number().over(window)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Removes exact duplicates over ``cols`` (all columns by default).

    Planned as a hash aggregate with a map-side partial step, so repeated rows are
    collapsed before the shuffle.
    """
    return (df.select(*cols) if cols else df).distinct()
