"""Ingestion jobs over a data folder: one run, single-object loads, and a replay.

The operational source of object ``X`` is the table ``bronze_X`` in ``data_dir``, read
with its declared schema (a renamed column fails before anything lands). Each job
lands into a fresh lake under the shared work root, whose watermarks start from the
folder's ``watermark_control`` table, and returns what it landed or audited.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import ingest as I
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.control import ControlTables
from orderlake.sources.layers import read_declared, table_path
from orderlake.sources.schemas import SOURCE_SCHEMAS
from orderlake.sources.sinks import new_run_folder

RUN_AS_OF = "2026-07-01 00:00:00"


def source_reader(spark: SparkSession, data_dir: str):
    """Reads object ``X`` from ``bronze_X`` in ``data_dir`` with its declared schema."""

    def read(obj: I.SourceObject) -> DataFrame:
        entity = obj.object_name
        return read_declared(spark, table_path(data_dir, f"bronze_{entity}"), SOURCE_SCHEMAS[entity], entity)

    return read


def new_lake(spark: SparkSession, data_dir: str, job: str, seed_marks: bool = True) -> I.Ingestion:
    """An ingestion into a fresh lake whose marks start from ``data_dir``'s table."""
    root = new_run_folder(spark, job)
    control = ControlTables(spark, root)
    if seed_marks:
        control.seed_watermarks(Warehouse(spark, data_dir).control("watermark_control"))
    return I.Ingestion(spark, root, source_reader(spark, data_dir), control)


def config_object(spark: SparkSession, data_dir: str, name: str) -> I.SourceObject:
    rows = (
        Warehouse(spark, data_dir)
        .control("source_config")
        .where(F.col("object_name") == name)
        .collect()
    )
    if not rows:
        raise KeyError(f"object {name!r} is not configured")
    return I.SourceObject.from_row(rows[0])


def ingest_all_sources(spark: SparkSession, data_dir: str, as_of=RUN_AS_OF, parallel: int = 3) -> DataFrame:
    """One ingestion run over every enabled object; returns the run's audit rows."""
    ingestion = new_lake(spark, data_dir, "ingest")
    run_id, _ = ingestion.ingest_all(Warehouse(spark, data_dir).control("source_config"), as_of, parallel)
    return ingestion.run_audit(run_id).select(
        "object_name",
        "load_type",
        "rows_read",
        "rows_written",
        "watermark_from",
        "watermark_to",
        "status",
    )


def ingest_incremental_object(
    spark: SparkSession, data_dir: str, object_name: str = "orders", as_of=RUN_AS_OF
) -> DataFrame:
    """Incremental load of one object from its stored mark to ``as_of``; returns the
    landed batch."""
    ingestion = new_lake(spark, data_dir, f"ingest-{object_name}")
    obj = config_object(spark, data_dir, object_name)
    result = ingestion.ingest_object(obj, as_of, str(uuid.uuid4()))
    return read_declared(spark, result.landed_path, SOURCE_SCHEMAS[object_name], object_name)


def ingest_full_object(
    spark: SparkSession, data_dir: str, object_name: str = "order_items"
) -> DataFrame:
    """Full load of one object; returns the landed snapshot."""
    ingestion = new_lake(spark, data_dir, f"ingest-{object_name}")
    obj = config_object(spark, data_dir, object_name)
    result = ingestion.ingest_object(obj, None, str(uuid.uuid4()))
    return read_declared(spark, result.landed_path, SOURCE_SCHEMAS[object_name], object_name)


def replay_incremental_loads(
    spark: SparkSession,
    data_dir: str,
    object_name: str = "orders",
    first_hi="2025-01-02 00:00:00",
    runs: int = 546,
    backfill: bool = True,
) -> DataFrame:
    """Daily incremental loads of one object from the seed mark over the whole history;
    returns ``run_as_of, watermark_from, rows_landed`` per run.

    By default the runs are landed as one backfill (one scan of the source, one batch
    folder per run, then one commit and audit row per run in schedule order).
    ``backfill=False`` runs them one after another, each committing its mark before
    the next starts. Both land the same rows in the same batches.
    """
    ingestion = new_lake(spark, data_dir, f"replay-{object_name}", seed_marks=False)
    obj = config_object(spark, data_dir, object_name)
    if not backfill:
        return I.replay_run_by_run(ingestion, obj, first_hi, runs, step=_dt.timedelta(days=1))
    return I.replay_incremental(ingestion, obj, first_hi, runs, step=_dt.timedelta(days=1))
