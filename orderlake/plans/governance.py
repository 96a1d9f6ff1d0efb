"""Security, data-quality, monitoring and control-table jobs over a data folder.

Each job takes ``(spark, data_dir)`` like the report jobs. Jobs that must fail on bad
input (schema checks, input checks) evaluate their small check results eagerly and
raise with the table, column or path named; the others return unexecuted DataFrames.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.operators import audit as A
from orderlake.operators import quality as Q
from orderlake.operators import reports as R
from orderlake.operators import security as S
from orderlake.plans import ingest as I
from orderlake.plans.warehouse import Tables, Warehouse
from orderlake.sources.layers import (
    EmptyInputError,
    SchemaMismatchError,
    bronze_table_name,
    open_input,
    read_table,
    schema_problems,
    table_path,
)
from orderlake.sources.schema_log import landed_schemas
from orderlake.sources.schemas import ENTITIES, SOURCE_SCHEMAS
from orderlake.sources.sinks import stored


# -- security -------------------------------------------------------------------------------
def secured_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension as a regional analyst sees it: own country, masked emails."""
    return S.customer_view(Warehouse(spark, data_dir).dim_customer, "analyst")


def masked_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's email masked, with no row filter."""
    dim = Warehouse(spark, data_dir).dim_customer
    return S.mask_columns(dim.select("customer_id", "email"), ["email"])


def reporting_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting role's customer view: own-country rows, no email column."""
    return S.customer_view(Warehouse(spark, data_dir).dim_customer, "reporting")


def revenue_by_segment_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment report run by a non-owner: hidden customers drop out of the join."""
    w = Warehouse(spark, data_dir)
    visible = S.apply_row_policy(w.dim_customer, S.country_predicate("country", is_owner=False))
    return R.revenue_by_segment(w.fact, visible)


def publish_secured_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes one customer view per role and reports rows and email form per role."""
    views = S.publish_role_views(Warehouse(spark, data_dir).dim_customer)
    return S.role_visibility(views)


# -- quality ----------------------------------------------------------------------------------
def _stored_silver(spark: SparkSession, data_dir: str) -> Tables:
    """Silver tables, each written once on first use: several checks read the same table."""
    silver = Warehouse(spark, data_dir).silver
    return Tables(lambda entity: stored(silver[entity], f"checked-{entity}"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the source's not-null, length, key and reference rules in Silver."""
    return Q.constraint_violations(_stored_silver(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referenced ids without a parent row, with how many child rows name them."""
    return Q.orphan_references(_stored_silver(spark, data_dir))


def duplicate_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-line ids with more than one distinct Silver row."""
    return Q.duplicate_keys(Warehouse(spark, data_dir).silver["order_items"], ["order_item_id"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row count per landed and control table."""
    names = [bronze_table_name(e) for e in ENTITIES] + ["source_config", "watermark_control", "load_audit"]
    return Q.table_row_counts({name: read_table(spark, data_dir, name) for name in names})


def change_counts(
    spark: SparkSession,
    data_dir: str,
    as_of="2026-06-30 00:05:00",
    lookback=_dt.timedelta(minutes=5),
) -> DataFrame:
    """Customers, orders and payments changed in the minutes before ``as_of``."""
    bronze = Warehouse(spark, data_dir).bronze
    # An order has one payment in Silver.
    keys = {"customers": "customer_id", "orders": "order_id", "payments": "order_id"}
    return Q.change_counts({name: bronze[name] for name in keys}, keys, as_of, lookback)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows and keys against Silver rows per entity."""
    w = Warehouse(spark, data_dir)
    return Q.layer_reconciliation(w.bronze, w.silver)


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("missing", T.ArrayType(T.StringType())),
        T.StructField("mistyped", T.ArrayType(T.StringType())),
        T.StructField("ok", T.BooleanType()),
    ]
)


def validate_source_schema(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """The schema of every batch of each Bronze table against its declaration: column names
    missing or mistyped in any batch. Only file footers are read. With ``fail=True`` the first table that
    is not ok raises, naming its first missing (or mistyped) column."""
    rows = []
    for entity in ENTITIES:
        name = bronze_table_name(entity)
        path = table_path(data_dir, name)
        landed = landed_schemas(spark.read.parquet(path), path)
        found = [schema_problems(schema, SOURCE_SCHEMAS[entity]) for schema in landed]
        missing, mistyped = (sorted({c for problems in found for c in problems[k]}) for k in (0, 1))
        rows.append((name, missing, mistyped, not missing and not mistyped))
        if fail and (missing or mistyped):
            column = (missing or mistyped)[0]
            raise SchemaMismatchError(f"{name}: column '{column}' is missing or mistyped")
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def require_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every Bronze input; fails naming the path of a missing or empty one.

    A missing input is never treated as empty. All counts come from file footers in
    one job.
    """
    paths = {bronze_table_name(e): table_path(data_dir, bronze_table_name(e)) for e in ENTITIES}
    inputs = {name: open_input(spark, path) for name, path in paths.items()}
    rows = Q.table_row_counts(inputs).collect()
    for row in rows:
        if row["rows"] == 0:
            raise EmptyInputError(f"input holds no rows: {paths[row['table_name']]}")
    return spark.createDataFrame(rows, "table_name string, rows bigint")


# -- monitoring -------------------------------------------------------------------------------
def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source object: did data arrive, rows read against written, watermark reached."""
    return A.audit_report(Warehouse(spark, data_dir).control("load_audit"))


def watermark_interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful incremental loads that do not continue where the previous one stopped."""
    return A.watermark_interval_gaps(Warehouse(spark, data_dir).control("load_audit"))


def failed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed load attempts with the first line of their error message."""
    return A.failed_load_report(Warehouse(spark, data_dir).control("load_audit"))


def rows_missed_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows an incremental load from the stored mark will never copy."""
    w = Warehouse(spark, data_dir)
    marks = w.control("watermark_control").select("object_name", "last_watermark").collect()
    return A.rows_missed_by_watermark(marks, w.bronze)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each incremental object's next load will copy, and how far its mark lags."""
    w = Warehouse(spark, data_dir)
    marks = w.control("watermark_control").select("object_name", "last_watermark").collect()
    return A.load_backlog(marks, w.bronze)


def late_landed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per object and day that landed after a newer version of the same record."""
    return A.late_landed_versions(Warehouse(spark, data_dir).table("change_feed"))


# -- control tables ---------------------------------------------------------------------------
def enabled_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects an ingestion run must load, with the normalised load type."""
    return I.enabled_sources(Warehouse(spark, data_dir).control("source_config"))


def seed_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial watermark rows that make the first incremental loads copy all history."""
    return I.seed_watermarks(Warehouse(spark, data_dir).control("source_config"))


def commit_watermark(spark: SparkSession, data_dir: str, hi="2026-07-01 00:00:00") -> DataFrame:
    """The watermark table after a successful run up to ``hi``."""
    w = Warehouse(spark, data_dir)
    return I.committed_watermarks(w.control("watermark_control"), w.control("source_config"), hi)


def extract_incremental_window(
    spark: SparkSession,
    data_dir: str,
    lo="2026-06-20 00:00:00",
    hi="2026-06-30 00:00:00",
) -> DataFrame:
    """The payment rows one incremental copy over ``(lo, hi]`` takes."""
    return I.extract_incremental(Warehouse(spark, data_dir).bronze["payments"], "updated_at", lo, hi)
