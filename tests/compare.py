"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "bronze_customers",
    "bronze_products",
    "bronze_orders",
    "bronze_order_items",
    "bronze_payments",
    "source_config",
    "watermark_control",
    "load_audit",
    "change_feed",
    "fx_rates",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every landed table as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(value):
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return f"b:{value}"
    if isinstance(value, Decimal):
        return f"n:{value.quantize(Decimal('0.000001'))}"
    if isinstance(value, float):
        if math.isnan(value):
            return "n:nan"
        return f"n:{Decimal(value).quantize(Decimal('0.000001'))}"
    if isinstance(value, int):
        return f"n:{Decimal(value).quantize(Decimal('0.000001'))}"
    if isinstance(value, _dt.datetime):
        return f"t:{value.isoformat()}"
    if isinstance(value, _dt.date):
        return f"d:{value.isoformat()}"
    if isinstance(value, (list, tuple)):
        return "l:" + "|".join(canon(v) for v in value)
    return f"s:{value}"


def canon_rows(rows) -> list[tuple]:
    return sorted(tuple(canon(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, canon_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), canon_rows(rel.fetchall())


def diff(expected: list[tuple], actual: list[tuple], limit: int = 5) -> str:
    e, a = set(expected), set(actual)
    return f"missing {sorted(e - a)[:limit]}; unexpected {sorted(a - e)[:limit]}"
