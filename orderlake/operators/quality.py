"""Data-quality checks over the Silver layer and row-count reconciliation.

The source database enforced NOT NULL, column lengths, primary and foreign keys; the
lake does not, so these checks count breaches instead. Every check is an aggregate:
column checks share one pass per table, and reference checks aggregate the child
column first (one row per referenced id) before the anti join with the parent, so a
hot id costs one row in the join, not all the rows that name it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.columns import ts_lit
from orderlake.operators.maintenance import union_all
from orderlake.sources.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def _orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows per referenced id that has no parent row (``missing_id, rows``)."""
    named = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    parents = parent.select(F.col(parent_key).alias("missing_id"))
    return named.join(parents, "missing_id", "left_anti")


def orphan_references(tables: Mapping[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    """Referenced ids without a parent row, per child table and column, with row counts."""
    parts = [
        _orphan_counts(tables[child], column, tables[parent], parent_key).select(
            F.lit(child).alias("child_table"),
            F.lit(column).alias("column_name"),
            F.col("missing_id").cast("long").alias("missing_id"),
            F.col("rows").cast("long").alias("rows"),
        )
        for child, column, parent, parent_key in relations
        if child in tables and parent in tables
    ]
    return union_all(*parts)


def _column_and_key_checks(table: str, df: DataFrame) -> DataFrame:
    """Not-null, length and primary-key breaches of one table in a single grouped pass.

    Rows are grouped by the primary key (partial aggregation collapses repeats before
    the shuffle); per-key row and breach counts are then summed, and keys held by more
    than one row are counted.
    """
    key = PRIMARY_KEYS[table]
    per_row = [(f"not_null|{c}", F.col(c).isNull()) for t, c in NOT_NULL_COLUMNS if t == table] + [
        (f"length|{c}", F.length(c) > limit) for t, c, limit in LENGTH_LIMITS if t == table
    ]
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(f"_{i}") for i, (_, cond) in enumerate(per_row)]
    )
    names = [name for name, _ in per_row] + [f"primary_key|{key}"]
    wide = per_key.agg(
        *[F.coalesce(F.sum(f"_{i}"), F.lit(0)).cast("long").alias(name) for i, (name, _) in enumerate(per_row)],
        F.count_if(F.col("_rows") > 1).cast("long").alias(f"primary_key|{key}"),
    )
    return wide.unpivot([], names, "check", "violations").select(
        F.lit(table).alias("table_name"),
        F.split_part("check", F.lit("|"), F.lit(1)).alias("rule"),
        F.split_part("check", F.lit("|"), F.lit(2)).alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Breaches of not-null, length, primary-key and foreign-key rules, zeros included.

    Output: ``table_name, rule, column_name, violations``; violations count rows, or
    key values for the primary-key rule. Lengths count characters, not bytes. Each
    table is read in one grouped pass for its column and key rules, and each reference
    in one anti join of per-id counts.
    """
    parts = [_column_and_key_checks(table, df) for table, df in tables.items()]
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        parts.append(
            _orphan_counts(tables[child], column, tables[parent], parent_key)
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("violations"))
            .select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(column).alias("column_name"),
                "violations",
            )
        )
    return union_all(*parts)


def rows_with_reasons(table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of one table plus ``reasons``, the rules each breaks as ``rule:column``, sorted.

    The rules are those of :func:`constraint_violations`; a key held by several rows is a breach of
    each of them. Repeated keys and missing parents are found once per value, so the rows only meet
    short lists of bad values.
    """
    df, key = tables[table], PRIMARY_KEYS[table]
    broken = {f"not_null:{c}": F.col(c).isNull() for t, c in NOT_NULL_COLUMNS if t == table}
    broken |= {f"length:{c}": F.length(c) > limit for t, c, limit in LENGTH_LIMITS if t == table}
    bad = {f"primary_key:{key}": (key, duplicate_keys(df, [key]).select(F.col(key).alias("_bad")))}
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            missing = _orphan_counts(df, column, tables[parent], parent_key)
            bad[f"foreign_key:{column}"] = (column, missing.select(F.col("missing_id").alias("_bad")))
    joined = df
    for name, (column, values) in bad.items():
        marked = values.withColumn(f"_{name}", F.lit(True))
        joined = joined.join(marked, F.col(column) == F.col("_bad"), "left").drop("_bad")
        broken[name] = F.col(f"`_{name}`")
    reasons = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in sorted(broken.items()))))
    return joined.select(*df.columns, reasons.alias("reasons"))


def quarantine_entries(table: str, rows: DataFrame) -> DataFrame:
    """Rows with reasons in one form for all tables: the id, the reasons and all text columns."""
    texts = [F.coalesce(F.col(f.name), F.lit("")) for f in rows.schema if f.dataType.typeName() == "string"]
    return rows.select(
        F.lit(table).alias("table_name"),
        F.col(PRIMARY_KEYS[table]).cast("long").alias("row_id"),
        "reasons",
        F.concat_ws("|", *texts).alias("row_text"),
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, repeated rows included.

    A plain Parquet count is answered from file footers, without reading rows.
    """
    return union_all(
        *[
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
            for name, df in tables.items()
        ]
    )


def change_counts(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, str],
    as_of,
    lookback: _dt.timedelta = _dt.timedelta(minutes=5),
    column: str = "updated_at",
) -> DataFrame:
    """Keys changed at or after ``as_of - lookback`` per table (no upper bound), zeros included.

    ``tables`` hold landed versions. The newest version of a key is as recent exactly if any of its
    versions is, so only recent rows are read and the tables need not be deduplicated.
    """
    at = as_of if isinstance(as_of, _dt.datetime) else _dt.datetime.fromisoformat(str(as_of))
    cutoff = ts_lit(at - lookback)
    return union_all(
        *[
            df.where(F.col(column) >= cutoff)
            .select(keys[name])
            .distinct()
            .agg(F.count(F.lit(1)).alias("changed_rows"))
            .select(F.lit(name).alias("table_name"), "changed_rows")
            for name, df in tables.items()
        ]
    )


def layer_reconciliation(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Rows and distinct keys per Bronze table against the rows of its Silver table."""
    parts = []
    for entity, df in bronze.items():
        key = PRIMARY_KEYS[entity]
        b = df.agg(
            F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct(F.col(key)).alias("bronze_keys")
        )
        silver_rows = silver[entity].agg(F.count(F.lit(1))).scalar()
        parts.append(
            b.select(
                F.lit(entity).alias("entity"),
                F.col("bronze_rows").cast("long"),
                F.col("bronze_keys").cast("long"),
                silver_rows.cast("long").alias("silver_rows"),
            )
        )
    return union_all(*parts)
