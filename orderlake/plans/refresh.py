"""Layer builds and incremental refreshes that write tables.

* ``build_silver_layer``: validates Bronze, rebuilds the five Silver datasets as Parquet
  and registers them by name; a rebuild overwrites.
* ``build_star_schema``: first build of the dimensions and the fact as named tables.
* ``build_customer_history`` / ``build_order_item_fact``: the customer dimension with past
  attributes, and the fact at order-line grain, as named tables.
* ``quarantine_silver_rows``: Silver split into rows that keep the source's rules and others.
* ``merge_fact_sales`` / ``refresh_star``: stage the orders that changed within the
  lookback, merge them into the existing fact (three columns updated, new orders
  inserted, nothing deleted), reload the customer dimension and check keys.
* ``daily_refresh_replay``: the refresh applied every midnight over a month.
* ``end_to_end_refresh``: ingest, rebuild Silver, refresh the star, report KPIs.
* ``refresh_drift``: orders the incremental refresh leaves different from a rebuild.

Jobs write under a fresh run folder below the shared work root unless given one. The fact is the
table ``fact_sales``, partitioned by order month. A merge reads and replaces only the months it
touches, and stores their new rows before it replaces any.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators import quality as Q
from orderlake.operators import star as _star
from orderlake.operators.maintenance import merge_upsert, union_all
from orderlake.operators.measures import evaluate_measures
from orderlake.operators.quality import duplicate_keys
from orderlake.operators.silver import build_silver
from orderlake.plans.governance import require_inputs, validate_source_schema
from orderlake.plans.ingest import Ingestion, SourceObject
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.control import ControlTables, utc_now
from orderlake.sources.layers import read_declared, table_path
from orderlake.sources.schemas import FACT_SALES_SCHEMA, SOURCE_SCHEMAS
from orderlake.sources.sinks import (
    create_table_as,
    new_run_folder,
    publish,
    read_or_empty,
    read_snapshot,
    replace_partitions,
    replace_snapshot,
    stored,
)

FACT_UPDATE_COLUMNS = ("amount", "order_status", "payment_status")
REFRESH_AS_OF = "2026-07-01 00:00:00"
EARLIER_FACT_UNTIL = "2026-06-29 00:00:00"
ONE_DAY = _dt.timedelta(days=1)
FACT_BY_MONTH = T.StructType([*FACT_SALES_SCHEMA.fields, T.StructField("order_month", T.LongType())])


class DuplicateOrdersError(RuntimeError):
    """The fact holds an order more than once after a merge."""


def _counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row counts of written tables, answered from their file footers in one job."""
    return Q.table_row_counts({name: spark.read.parquet(path) for name, path in paths.items()})


def write_silver(
    spark: SparkSession, bronze: dict[str, DataFrame], root: str, register: bool = True
) -> dict[str, str]:
    """Writes the five Silver datasets under ``root`` and registers them as ``silver_<entity>``.

    Each replaces an earlier one once it is complete. The writes run concurrently; each is its own
    Spark job."""
    silver = build_silver(bronze)
    paths = {name: f"{root.rstrip('/')}/silver/{name}" for name in silver}

    def write(name: str) -> None:
        replace_snapshot(silver[name], paths[name])

    with ThreadPoolExecutor(max_workers=len(silver)) as pool:
        list(pool.map(write, silver))
    if register:
        for name, path in paths.items():
            publish(spark, f"silver_{name}", path)
    return paths


def read_silver(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: read_snapshot(spark, path) for name, path in paths.items()}


def build_silver_layer(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validates every Bronze input (schema by column name, presence and rows by path),
    rebuilds the five Silver datasets and returns their row counts."""
    validate_source_schema(spark, data_dir, fail=True)
    require_inputs(spark, data_dir)
    root = out_root or new_run_folder(spark, "silver")
    paths = write_silver(spark, Warehouse(spark, data_dir).bronze, root)
    return _counts(spark, paths)


def quarantine_silver_rows(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the Silver rows that keep all rules apart from those that break one; returns the latter.

    Silver is written once, then each table is split in one pass into the folders
    ``checked/<table>/outcome=accepted`` and ``outcome=quarantined``. Every row lands in one of them.
    """
    root = out_root or new_run_folder(spark, "quarantine")
    silver = read_silver(spark, write_silver(spark, Warehouse(spark, data_dir).bronze, root, register=False))
    entries = []
    for name in silver:
        path = f"{root}/checked/{name}"
        outcome = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
        rows = Q.rows_with_reasons(name, silver).withColumn("outcome", outcome)
        rows.write.partitionBy("outcome").parquet(path)
        bad = spark.read.schema(rows.schema).parquet(path).where("outcome = 'quarantined'").drop("outcome")
        entries.append(Q.quarantine_entries(name, bad))
    return union_all(*entries)


def order_month(date_key: str = "date_key"):
    """``yyyyMM`` of a ``yyyyMMdd`` key; -1 for a missing key."""
    return F.coalesce(F.floor(F.col(date_key) / F.lit(100)), F.lit(-1)).cast("long")


def create_fact(fact: DataFrame, path: str) -> DataFrame:
    """Creates the table ``fact_sales`` at ``path``, partitioned by order month."""
    by_month = fact.withColumn("order_month", order_month())
    return create_table_as(by_month, "fact_sales", path, partition_by="order_month").drop("order_month")


def write_star(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    root: str,
    calendar_start: str = _star.DEFAULT_CALENDAR_START,
    calendar_days: int = _star.DEFAULT_CALENDAR_DAYS,
) -> dict[str, DataFrame]:
    """Writes ``dim_customer``, ``dim_product``, ``dim_date`` and ``fact_sales`` as named tables
    under ``root``."""
    dimensions = {
        "dim_customer": _star.dim_customer(silver["customers"]),
        "dim_product": _star.dim_product(silver["products"]),
        "dim_date": _star.dim_date(spark, calendar_start, calendar_days),
    }
    folder = f"{root.rstrip('/')}/star"

    def write(name: str) -> DataFrame:
        return create_table_as(dimensions[name], name, f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        tables = dict(zip(dimensions, pool.map(write, dimensions)))
    fact = _star.fact_sales(silver["orders"], silver["payments"])
    return tables | {"fact_sales": create_fact(fact, f"{folder}/fact_sales")}


def build_star_schema(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """First build of the star from Silver over the whole input; returns row counts."""
    root = out_root or new_run_folder(spark, "star")
    silver_paths = write_silver(spark, Warehouse(spark, data_dir).bronze, root)
    return Q.table_row_counts(write_star(spark, read_silver(spark, silver_paths), root))


def build_customer_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the customer dimension with history as table ``dim_customer_history``."""
    root = out_root or new_run_folder(spark, "customer-history")
    history = _star.customer_history(Warehouse(spark, data_dir).bronze["customers"])
    return create_table_as(history, "dim_customer_history", f"{root}/star/dim_customer_history")


def build_order_item_fact(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes the sales fact at order-line grain as table ``fact_order_items``."""
    root = out_root or new_run_folder(spark, "order-item-fact")
    silver = Warehouse(spark, data_dir).silver
    lines = _star.order_item_fact(silver["order_items"], silver["orders"])
    return create_table_as(lines, "fact_order_items", f"{root}/star/fact_order_items")


def merge_into_fact(spark: SparkSession, path: str, staged: DataFrame) -> DataFrame:
    """Merges staged fact rows into the table ``fact_sales`` at ``path``; returns the merged fact.

    A staged order that is already in the fact stays in the month it was first loaded in, so matched
    orders are located with a scan of the fact's key and month only; new orders go to their own month.
    Those months are read, merged (three columns updated, new orders inserted) and replaced. Duplicate
    staged orders raise before the fact is written. The staged rows are stored first, so that Spark
    knows how few they are and does not shuffle the fact to join them.
    """
    staged = stored(staged, "staged-changes")
    fact = read_or_empty(spark, path, FACT_BY_MONTH)
    located = fact.select("order_id", "order_month").join(staged.select("order_id"), "order_id", "left_semi")
    placed = staged.join(located, "order_id", "left").select(F.coalesce("order_month", order_month()).alias("month"))
    months = [row.month for row in placed.distinct().collect()]
    if months:
        target = fact.where(F.col("order_month").isin(months)).drop("order_month")
        merged = merge_upsert(target, staged, ["order_id"], FACT_UPDATE_COLUMNS)
        replace_partitions(
            merged.withColumn("order_month", order_month()), path, "order_month", f"merge-{uuid.uuid4().hex}"
        )
        spark.catalog.recoverPartitions("fact_sales")
        spark.catalog.refreshTable("fact_sales")
    return spark.table("fact_sales").drop("order_month")


def merge_fact_sales(
    spark: SparkSession,
    data_dir: str,
    earlier_until=EARLIER_FACT_UNTIL,
    as_of=REFRESH_AS_OF,
    lookback: _dt.timedelta = ONE_DAY,
    out_root: str | None = None,
) -> DataFrame:
    """Upserts the changes staged at ``as_of`` into the fact as it was built from the
    rows stamped at or before ``earlier_until``; returns the merged fact."""
    root = out_root or new_run_folder(spark, "merge")
    path = f"{root}/star/fact_sales"
    create_fact(Warehouse(spark, data_dir, stamped_until=earlier_until).fact, path)
    return merge_into_fact(spark, path, Warehouse(spark, data_dir).staged_changes(as_of, lookback))


def fact_drift(refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Orders whose incrementally refreshed fact row differs from a full rebuild.

    ``kind`` is ``missing`` when the refreshed fact lacks the order, ``extra`` when only
    the refreshed fact has it, and ``stale`` when a value differs (NULL-safe). Both
    sides are keyed by order id, so this is one full outer join on the key.
    """
    cols = ("amount", "currency", "order_status", "payment_status", "customer_id", "date_key")
    r = refreshed.select("order_id", *[F.col(c).alias(f"refreshed_{c}") for c in cols], F.lit(True).alias("_in_r"))
    b = rebuilt.select("order_id", *[F.col(c).alias(f"rebuilt_{c}") for c in cols], F.lit(True).alias("_in_b"))
    joined = r.join(b, "order_id", "full_outer")
    differs = None
    for c in cols:
        d = ~F.col(f"refreshed_{c}").eqNullSafe(F.col(f"rebuilt_{c}"))
        differs = d if differs is None else differs | d
    kind = (
        F.when(F.col("_in_r").isNull(), "missing")
        .when(F.col("_in_b").isNull(), "extra")
        .when(differs, "stale")
    )
    return joined.select(
        "order_id",
        kind.alias("kind"),
        *[F.col(f"{side}_{c}") for c in cols[:4] for side in ("refreshed", "rebuilt")],
    ).where(F.col("kind").isNotNull())


def refresh_drift(
    spark: SparkSession,
    data_dir: str,
    earlier_until=EARLIER_FACT_UNTIL,
    as_of=REFRESH_AS_OF,
    lookback: _dt.timedelta = ONE_DAY,
) -> DataFrame:
    """Orders the one-day-lookback refresh at ``as_of`` leaves different from a rebuild of
    the fact from all rows stamped until ``as_of``: changes older than the lookback that
    were never merged, and currencies kept from the first load of a later-paid order."""
    refreshed = merge_fact_sales(spark, data_dir, earlier_until, as_of, lookback)
    rebuilt = Warehouse(spark, data_dir, stamped_until=as_of).fact
    return fact_drift(refreshed, rebuilt)


def check_star_keys(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows and duplicated keys of the fact (order_id) and customer dimension."""
    parts = []
    for name, df, key in (("fact_sales", fact, "order_id"), ("dim_customer", customers, "customer_id")):
        dups = duplicate_keys(df, [key]).agg(F.count(F.lit(1))).scalar()
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("long"),
                dups.cast("long").alias("duplicate_keys"),
            )
        )
    return parts[0].unionByName(parts[1])


def refresh_star(
    spark: SparkSession,
    data_dir: str,
    earlier_until=EARLIER_FACT_UNTIL,
    as_of=REFRESH_AS_OF,
    lookback: _dt.timedelta = ONE_DAY,
    out_root: str | None = None,
) -> DataFrame:
    """Stages and merges recent changes into the fact, reloads the customer dimension
    whole (no history) and verifies that no order appears twice; raises if one does.
    Products and dates are not refreshed. Returns rows and duplicate keys per table."""
    root = out_root or new_run_folder(spark, "refresh")
    fact = merge_fact_sales(spark, data_dir, earlier_until, as_of, lookback, root)
    dim_path = f"{root}/star/dim_customer"
    customers = stored(Warehouse(spark, data_dir).dim_customer, "dim-customer")
    create_table_as(customers, "dim_customer", dim_path)
    report = check_star_keys(fact, spark.read.parquet(dim_path))
    rows = report.collect()
    if any(r["table_name"] == "fact_sales" and r["duplicate_keys"] > 0 for r in rows):
        raise DuplicateOrdersError("fact_sales holds duplicate order ids after the merge")
    return spark.createDataFrame(rows, "table_name string, rows bigint, duplicate_keys bigint")


def daily_refresh_replay(
    spark: SparkSession,
    data_dir: str,
    initial_until="2026-06-01 00:00:00",
    first_day="2026-06-02",
    last_day="2026-07-01",
    lookback: _dt.timedelta = ONE_DAY,
    out_root: str | None = None,
    day_by_day: bool = False,
) -> DataFrame:
    """The one-day-lookback refresh applied every midnight from ``first_day`` to
    ``last_day`` on top of the fact built from rows stamped until ``initial_until``.

    Day ``d`` sees only the rows stamped at or before ``d``. By default the month's
    refreshes are merged as one net change set (see
    :func:`orderlake.operators.star.coalesced_daily_changes`), which rewrites the fact
    once instead of once per day. ``day_by_day=True`` runs every day's staging and merge
    in turn. Both give the same final fact.
    """
    root = out_root or new_run_folder(spark, "daily-refresh")
    path = f"{root}/star/fact_sales"
    current = create_fact(Warehouse(spark, data_dir, stamped_until=initial_until).fact, path)
    bronze = Warehouse(spark, data_dir).bronze
    day = _dt.date.fromisoformat(first_day)
    end = _dt.date.fromisoformat(last_day)
    if not day_by_day:
        first = _dt.datetime.combine(day, _dt.time())
        days = (end - day).days + 1
        changes = _star.coalesced_daily_changes(bronze["orders"], bronze["payments"], first, days, lookback)
        return merge_into_fact(spark, path, changes)
    while day <= end:
        at = _dt.datetime.combine(day, _dt.time())
        staged = _star.stage_changes_from_bronze(
            bronze["orders"], bronze["payments"], at, lookback, stamped_until=at
        )
        current = merge_into_fact(spark, path, staged)
        day += _dt.timedelta(days=1)
    return current


def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of=REFRESH_AS_OF,
    earlier_until=EARLIER_FACT_UNTIL,
    lookback: _dt.timedelta = ONE_DAY,
    out_root: str | None = None,
) -> DataFrame:
    """The full run order over a fresh lake: ingest, rebuild Silver, refresh the star,
    then report total revenue and cancellation rate over the refreshed fact.

    ``data_dir`` plays two parts: its ``bronze_<object>`` tables are the operational
    source, and they are also the Bronze history landed by earlier runs. The lake's
    watermarks start from ``data_dir``'s watermark table. Each stage writes its tables
    before the next starts; a failing stage is audited and stops the run.
    """
    root = out_root or new_run_folder(spark, "end-to-end")
    w = Warehouse(spark, data_dir)
    control = ControlTables(spark, root)
    control.seed_watermarks(w.control("watermark_control"))

    def read_source(obj: SourceObject) -> DataFrame:
        entity = obj.object_name
        return read_declared(spark, table_path(data_dir, f"bronze_{entity}"), SOURCE_SCHEMAS[entity], entity)

    ingestion = Ingestion(spark, root, read_source, control)

    def stage(name: str, fn):
        start = utc_now()
        try:
            return fn()
        except Exception as exc:
            control.append_audit(
                pipeline_run_id=f"end-to-end-{name}",
                object_name=name,
                load_type="PIPELINE",
                start_time=start,
                end_time=utc_now(),
                status="FAILED",
                error_message=f"{type(exc).__name__}: {exc}",
            )
            raise

    _, results = stage("ingest", lambda: ingestion.ingest_all(w.control("source_config"), as_of))
    landed = {r.object_name: r for r in results}

    def bronze_after_ingest() -> dict[str, DataFrame]:
        out = {}
        for entity in w.bronze:
            history = w.bronze[entity]
            result = landed.get(entity)
            if result is None:
                out[entity] = history
            elif result.load_type == "FULL":
                out[entity] = read_declared(spark, result.landed_path, SOURCE_SCHEMAS[entity], entity)
            else:
                batch = read_declared(spark, result.landed_path, SOURCE_SCHEMAS[entity], entity)
                out[entity] = history.unionByName(batch)
        return out

    def rebuild_silver() -> dict[str, str]:
        require_inputs(spark, data_dir)
        return write_silver(spark, bronze_after_ingest(), root)

    silver_paths = stage("silver", rebuild_silver)
    silver = read_silver(spark, silver_paths)

    def refresh() -> DataFrame:
        path = f"{root}/star/fact_sales"
        create_fact(Warehouse(spark, data_dir, stamped_until=earlier_until).fact, path)
        staged = _star.stage_fact_changes(silver["orders"], silver["payments"], as_of, lookback)
        fact = merge_into_fact(spark, path, staged)
        create_table_as(_star.dim_customer(silver["customers"]), "dim_customer", f"{root}/star/dim_customer")
        if duplicate_keys(fact, ["order_id"]).limit(1).count():
            raise DuplicateOrdersError("fact_sales holds duplicate order ids after the merge")
        return fact

    fact = stage("refresh", refresh)
    return evaluate_measures(fact, ["total_revenue", "cancellation_rate"])
