"""Structured Streaming over order changes.

Order change files arrive in a landing folder. Three jobs consume them:

* :func:`land_orders` copies each micro-batch into the Bronze orders folder, one
  folder per batch id. Progress lives in the query's checkpoint; a batch replayed after
  a crash rewrites its own folder, so every input row lands exactly once.
* :func:`upsert_silver_orders` keeps the newest version of every order. Each batch is
  reduced to its newest row per order, then merged into the current state, where an
  older row never replaces a newer one. The state is kept with raw values (the
  tiebreak compares them) and Silver is a projection of it.
* ``upsert_silver_orders(..., counts_root=...)`` also maintains the number of orders
  per current status by applying each batch's status moves as deltas.

The state is plain Parquet in ranges of order ids. A batch stores the new rows of the ranges it
touches, with each order's status before, and takes counts and state from there, so a batch that is
repeated after a crash ends with the same state.
The counts are a small table with one version per batch id (``v=<batch id>``). Every batch checks the arrived files against the declared schema first
and fails the query, naming the column, when one was renamed or retyped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderlake.functions.columns import rstrip_spaces
from orderlake.sources.layers import SchemaMismatchError, schema_problems
from orderlake.sources.schema_log import log_batch
from orderlake.sources.schemas import SOURCE_SCHEMAS
from orderlake.sources.sinks import read_or_empty, store_change, swap_partitions

ORDERS_SCHEMA = SOURCE_SCHEMAS["orders"]
STATUS_COUNTS_SCHEMA = "status string, orders bigint"


SOURCE_FILE = "_source_file"
DEFAULT_FILES_PER_TRIGGER = 100


def read_changes(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """Streaming read of change files with the declared schema, oldest first.

    Each row carries the path of the file it came from, so every micro-batch can check
    its files' own schemas; ``max_files_per_trigger`` bounds how many files that is.
    """
    return (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
        .parquet(landing_dir)
        .select("*", F.col("_metadata.file_path").alias(SOURCE_FILE))
    )


def read_order_changes(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Streaming read of order change files."""
    return read_changes(spark, landing_dir, ORDERS_SCHEMA, max_files_per_trigger)


def _file_problem(spark: SparkSession, path: str, schema: T.StructType) -> str | None:
    missing, mistyped = schema_problems(spark.read.parquet(path).schema, schema)
    if missing or mistyped:
        return f"{path}: column '{(missing or mistyped)[0]}' is missing or mistyped"
    return None


def check_batch_schema(batch: DataFrame, schema: T.StructType = ORDERS_SCHEMA) -> DataFrame:
    """Fails when an arrived file lacks a declared column or holds it with another type;
    returns the batch without the file column.

    The streaming reader applies the declared schema and would return NULLs for a
    renamed column, so each file's own footer is read instead (only footers, and at
    most one trigger's worth of files, reach the driver).
    """
    spark = batch.sparkSession
    files = [r[0] for r in batch.select(SOURCE_FILE).distinct().collect()]
    with ThreadPoolExecutor(max_workers=min(16, max(1, len(files)))) as pool:
        problems = [p for p in pool.map(lambda f: _file_problem(spark, f, schema), files) if p]
    if problems:
        raise SchemaMismatchError(f"change files: {problems[0]}")
    return batch.drop(SOURCE_FILE)


def _version(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:012d}"


def _read_version(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(_version(root, batch_id))
    except AnalysisException as exc:
        raise RuntimeError(f"state version {batch_id} is missing under {root}") from exc


def land_orders(
    changes: DataFrame, bronze_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Lands every micro-batch of order changes under ``bronze_dir/stream_batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = check_batch_schema(batch)
        path = f"{bronze_dir.rstrip('/')}/stream_batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(path)
        log_batch(batch.sparkSession, bronze_dir, path)

    writer = changes.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merge_latest(state: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Newest version per key over ``state`` and ``batch``, with ``was``, its status in ``state``.

    ``was`` is a struct, NULL for keys that ``state`` lacks. Versions are compared as in
    :func:`~orderlake.operators.dedup.latest_per_key`: by ``updated_at``, then by the remaining columns
    in table order, NULL lowest. That is a maximum, so versions are condensed before the one shuffle.
    """
    rest = [c for c in batch.columns if c not in (key, "updated_at")]
    version = F.struct("updated_at", *rest).alias("version")
    known = state.select(key, version, F.struct("status").alias("was"))
    arrived = batch.select(key, version, F.lit(None).cast(known.schema["was"].dataType).alias("was"))
    newest = known.unionByName(arrived).groupBy(key).agg(F.max("version").alias("version"), F.max("was").alias("was"))
    return newest.select(*(c if c == key else f"version.{c}" for c in batch.columns), "was")


def status_label(c: str):
    """Status as counted: upper-cased with trailing spaces removed."""
    return F.upper(rstrip_spaces(c))


def silver_projection(state: DataFrame) -> DataFrame:
    """Silver orders from the raw newest versions: upper-case status, no ``created_at``."""
    return state.select(
        "order_id", "customer_id", "order_date", F.upper("status").alias("status"), "updated_at"
    )


DEFAULT_BUCKET_WIDTH = 100_000
STATE_SCHEMA = T.StructType([*ORDERS_SCHEMA.fields, T.StructField("id_range", T.LongType())])


def upsert_silver_orders(
    changes: DataFrame,
    state_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    counts_root: str | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> StreamingQuery:
    """Upserts every micro-batch into the newest-version state under ``state_root``.

    Only the ranges of ``bucket_width`` ids that a batch touches are read and rewritten. With
    ``counts_root`` it also maintains orders per current status (upper-cased, trailing
    spaces removed, NULL a group of its own) from each batch's status moves.
    """
    # Orders without an id are kept in the range below 0.
    id_range = F.coalesce(F.floor(F.col("order_id") / F.lit(bucket_width)).cast("long"), F.lit(-1)).alias("id_range")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = check_batch_schema(batch).select(*ORDERS_SCHEMA.fieldNames())
        # Ids grow with time, so a batch has few ranges.
        ranges = [row.id_range for row in batch.select(id_range).distinct().collect()]
        state = read_or_empty(spark, state_root, STATE_SCHEMA).where(F.col("id_range").isin(ranges))
        merged = merge_latest(state.drop("id_range"), batch).select("*", id_range)
        rows = store_change(merged, state_root, "id_range", f"batch={batch_id:012d}")
        if counts_root is not None:
            counts = _read_version(spark, counts_root, batch_id - 1, STATUS_COUNTS_SCHEMA)
            before = rows.where(F.col("was").isNotNull()).select(status_label("was.status").alias("status"), F.lit(-1).alias("d"))
            after = rows.select(status_label("status").alias("status"), F.lit(1).alias("d"))
            updated = (
                counts.select("status", F.col("orders").alias("d"))
                .unionByName(before)
                .unionByName(after)
                .groupBy("status")
                .agg(F.sum("d").cast("long").alias("orders"))
                .where(F.col("orders") != 0)
            )
            updated.write.mode("overwrite").parquet(_version(counts_root, batch_id))
        if ranges:
            swap_partitions(rows.drop("was"), state_root, "id_range")

    writer = changes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_version(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest committed state version under ``root`` (greatest batch id).

    The version is picked from the folder names first, so the read of its rows is a
    literal partition filter and touches no other version's files.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_version = T.StructType(list(fields.fields) + [T.StructField("v", T.StringType())])
    versions = spark.read.schema(with_version).parquet(root)
    top = versions.select("v").distinct().agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == F.lit(top)).drop("v")


def current_silver_orders(spark: SparkSession, state_root: str) -> DataFrame:
    """Silver orders as of the last committed batch of the upsert stream."""
    return silver_projection(read_or_empty(spark, state_root, STATE_SCHEMA))


def current_status_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    return latest_version(spark, counts_root, STATUS_COUNTS_SCHEMA)
