"""Table maintenance on plain Parquet: upsert, bulk update, key assignment, sampling.

None of these rewrite a table in place. They return the new contents as a DataFrame;
the caller writes it to a fresh folder and publishes it (see ``orderlake.sources.sinks``).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import ts_lit
from orderlake.sources.sinks import work_root


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """``MERGE``: matched rows take ``update_cols`` from the source, NULLs included; new
    keys are inserted whole; target rows absent from the source stay; nothing is deleted.

    Duplicate source keys raise :class:`DuplicateKeyError`. Merging the same source
    twice gives the same rows.

    Pass a source that is stored: Spark then knows its size and broadcasts a small change
    set, so the target is streamed through hash joins and never shuffled.
    """
    keys = list(keys)
    if not source.groupBy(*keys).count().where("count > 1").isEmpty():
        raise DuplicateKeyError(f"merge source holds duplicate keys on {keys}")
    columns = target.columns
    src = source.select(
        *keys,
        *[F.col(c).alias(f"_src_{c}") for c in update_cols],
        F.lit(True).alias("_matched"),
    )
    kept = target.join(src, keys, "left").select(
        *[
            F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
            if c in update_cols
            else F.col(c)
            for c in columns
        ]
    )
    matched_keys = target.select(*keys).join(source.select(*keys), keys, "left_semi")
    inserted = source.join(matched_keys, keys, "left_anti").select(*columns)
    return kept.unionByName(inserted)


def update_where(
    df: DataFrame,
    predicate: Column,
    assignments: Mapping[str, Column],
    limit: int | None = None,
    key: str | None = None,
) -> DataFrame:
    """Bulk conditional update: where ``predicate`` holds, set the assigned columns.

    One projection of ``when(predicate, new).otherwise(old)`` per assigned column; the
    predicate is evaluated once per row against the old values. With ``limit``, only the
    matching rows with the ``limit`` smallest values of the unique column ``key`` change.
    """
    flag = "_update_hit"
    if limit is None:
        flagged = df.withColumn(flag, F.coalesce(predicate, F.lit(False)))
    else:
        if key is None:
            raise ValueError("a capped update needs the key that decides which rows come first")
        first = df.where(predicate).select(key).orderBy(key).limit(limit)
        # At most ``limit`` keys, so every executor can hold them.
        hits = F.broadcast(first.withColumn(flag, F.lit(True)))
        flagged = df.join(hits, key, "left")
    return flagged.select(
        *[
            F.when(F.col(flag), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )


def changed_since(df: DataFrame, cols: Sequence[str], as_of, lookback: _dt.timedelta) -> DataFrame:
    """Rows where any of ``cols`` is at or after ``as_of - lookback`` (inclusive)."""
    at = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    cutoff = ts_lit(at - lookback)
    cond = None
    for c in cols:
        hit = F.coalesce(F.col(c) >= cutoff, F.lit(False))
        cond = hit if cond is None else cond | hit
    return df.where(cond)


def assign_keys(
    new_rows: DataFrame,
    start: int,
    order_by: Sequence[str],
    key_name: str = "new_key",
    partitions: int | None = None,
) -> DataFrame:
    """Consecutive surrogate keys ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` must give a total order. Rows are range-partitioned on it (balanced by
    sampling, so no single task receives a hot value's rows) and sorted within each
    partition; each row's position in its partition plus the row count of all earlier
    partitions gives its rank. The numbered rows are checkpointed so a re-run after an
    executor loss sees the same partitions. Only one count per partition reaches the
    driver's plan, as a broadcast of at most ``partitions`` rows.
    """
    spark = new_rows.sparkSession
    work_root(spark)
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    ordered = (
        new_rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(key_name, (F.lit(start) + F.col("_offset") + position + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def sample_n(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """``n`` rows without replacement, each equally likely, reproducible for a seed.

    Rows are ranked by a seeded 64-bit hash of the key and the ``n`` smallest kept: a
    per-partition top-``n`` merged on one task, never a global sort.
    """
    return (
        df.withColumn("_draw", F.xxhash64(F.col(key), F.lit(seed)))
        .orderBy("_draw", key)
        .limit(n)
        .drop("_draw")
    )


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """``TOP (n)``: the first ``n`` rows in ``order_by`` order, or any ``n`` without one."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stacks results by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
