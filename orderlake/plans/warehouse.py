"""Lazy access to every layer over one folder of landed tables.

``Warehouse(spark, data_dir)`` reads the Bronze and control tables found in
``data_dir`` (one Parquet file or folder per table, named ``<table>.parquet``) and
derives Silver, the dimensions and the fact from them as unexecuted DataFrames. Jobs
compose these; Catalyst then prunes every scan to the columns the job needs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import silver as _silver
from orderlake.operators import star as _star
from orderlake.sources.layers import read_bronze, read_declared, read_table, table_path
from orderlake.sources.schemas import (
    AUDIT_SCHEMA,
    ENTITIES,
    SOURCE_CONFIG_SCHEMA,
    WATERMARK_SCHEMA,
)
from orderlake.sources.sinks import read_snapshot


class Tables(Mapping):
    """One table per source entity, opened on first use: a job needs only the inputs it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, entity: str) -> DataFrame:
        if entity not in ENTITIES:
            raise KeyError(entity)
        if entity not in self._opened:
            self._opened[entity] = self._open(entity)
        return self._opened[entity]

    def __iter__(self) -> Iterator[str]:
        return iter(ENTITIES)

    def __len__(self) -> int:
        return len(ENTITIES)


class Warehouse:
    """Bronze, Silver and star DataFrames over the tables landed in ``data_dir``.

    ``stamped_until`` restricts every Bronze table to rows whose ``updated_at`` is at
    or before it: the source as it stood at that time.

    ``silver_root`` points at Silver already written by
    :func:`orderlake.plans.refresh.write_silver` (``<root>/silver/<entity>``); the Silver
    tables, dimensions and fact are then read from it instead of being derived from
    Bronze again, which is how reports should run once Silver is materialized.
    """

    def __init__(self, spark: SparkSession, data_dir: str, stamped_until=None, silver_root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.stamped_until = stamped_until
        self.silver_root = silver_root.rstrip("/") if silver_root else None

    def path(self, table: str) -> str:
        return table_path(self.data_dir, table)

    # -- Bronze and control ---------------------------------------------------------------
    @cached_property
    def bronze(self) -> Tables:
        def read(entity: str) -> DataFrame:
            table = read_bronze(self.spark, self.data_dir, entity)
            return table if self.stamped_until is None else _silver.stamped_until(table, self.stamped_until)

        return Tables(read)

    def control(self, name: str) -> DataFrame:
        schemas = {
            "source_config": SOURCE_CONFIG_SCHEMA,
            "watermark_control": WATERMARK_SCHEMA,
            "load_audit": AUDIT_SCHEMA,
        }
        return read_declared(self.spark, self.path(name), schemas[name], name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- Silver -----------------------------------------------------------------------------
    @cached_property
    def silver(self) -> Tables:
        if self.silver_root is not None:
            return Tables(lambda entity: read_snapshot(self.spark, f"{self.silver_root}/silver/{entity}"))
        return Tables(lambda entity: _silver.SILVER_BUILDERS[entity](self.bronze[entity]))

    # -- star -------------------------------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return _star.fact_sales(self.silver["orders"], self.silver["payments"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return _star.dim_customer(self.silver["customers"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return _star.dim_product(self.silver["products"])

    def calendar(self, start=_star.DEFAULT_CALENDAR_START, days=_star.DEFAULT_CALENDAR_DAYS) -> DataFrame:
        return _star.dim_date(self.spark, start, days)

    def staged_changes(self, as_of, lookback: _dt.timedelta = _dt.timedelta(days=1)) -> DataFrame:
        return _star.stage_changes_from_bronze(
            self.bronze["orders"], self.bronze["payments"], as_of, lookback
        )
