"""Writers for the lake: snapshots, batch folders, replaceable partitions and named tables.

Plain Parquet has no transactions, and overwriting a folder that the same plan reads destroys it. What
is rebuilt from itself is therefore stored beside the table first, and a snapshot is replaced only when
the new one is complete.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the one set on
    the context). Only a local session without one gets a fresh private folder; a
    cluster session without one is a configuration error, because a machine-local
    folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark).rstrip('/')}/runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back.

    The planner then knows its real size and broadcasts it where it is small.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replaces the folder at ``path`` with a rebuilt table."""
    df.write.mode("overwrite").parquet(path)


def replace_snapshot(df: DataFrame, path: str) -> int:
    """Replaces the full load at ``path`` once the new one is complete; returns its rows.

    All rows land in one partition of the folder, which Spark swaps when the write
    commits, so a load that fails midway leaves the previous snapshot readable.
    """
    obs = Observation()
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .withColumn("snapshot", F.lit("full"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .parquet(path)
    )
    rows = int(obs.get["rows"])
    if not rows:
        # Without rows there is no partition to swap, and the old one must still go.
        df.limit(0).write.mode("overwrite").parquet(path)
    return rows


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`replace_snapshot` wrote to ``path``."""
    return spark.read.parquet(path).drop("snapshot")


def _is_stored(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def _change_folder(path: str, change: str) -> str:
    return f"{path.rstrip('/')}.changes/{change}"


def change_is_stored(spark: SparkSession, path: str, change: str) -> bool:
    """Whether :func:`store_change` has stored all rows of the named change.

    Until then the table at ``path`` is as it was before the change.
    """
    return _is_stored(spark, f"{_change_folder(path, change)}/complete")


def store_change(df: DataFrame, path: str, by: str, change: str) -> DataFrame:
    """The rows of the named change to the table at ``path``, stored beside it and read back.

    If they were stored before, those rows are returned and ``df`` is not run. Rows are gathered by
    the column ``by``, a large group in several files.
    """
    spark, folder = df.sparkSession, _change_folder(path, change)
    if not change_is_stored(spark, path, change):
        df.hint("rebalance", by).write.mode("overwrite").parquet(f"{folder}/rows")
        spark.range(1).write.mode("overwrite").parquet(f"{folder}/complete")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def swap_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Puts stored ``rows`` in place of the partitions of the table at ``path`` that they belong to."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, by: str, change: str) -> None:
    """Replaces those partitions of the table at ``path`` that ``df`` has rows for.

    The table is plain Parquet, partitioned by the column ``by``. ``df`` may read the table: its rows
    are stored beside it before any partition is swapped. ``change`` names the replacement. One that
    was cut short is repeated under the same name; it then takes the rows stored the first time, as
    the table may lack a partition by then.
    """
    swap_partitions(store_change(df, path, by, change), path, by)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def batch_folder_name(watermark_from: str | _dt.datetime) -> str:
    """Batch folder named after the interval's lower bound, so a retry replaces it."""
    text = str(watermark_from).replace("-", "").replace(":", "").replace(" ", "T")
    return f"batch_from={text.replace('.', '_')}"


def append_batch(df: DataFrame, target: str, batch_name: str) -> str:
    """Lands an incremental slice as its own folder beside the earlier ones."""
    path = f"{target.rstrip('/')}/{batch_name}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_counted(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Writes ``df`` and returns how many rows went through the write, in one pass."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_version(df: DataFrame, table_root: str) -> str:
    """Writes ``df`` as a new version folder of a table and returns its path.

    Version names sort in write order. The caller publishes the returned path once
    the write has succeeded, so readers never see a half-written version.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{table_root.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:6]}"
    df.write.mode("error").parquet(path)
    return path


def publish(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Points the session name ``name`` at the Parquet data under ``path``."""
    df = read_snapshot(spark, path)
    df.createOrReplaceTempView(name)
    return df


def materialize(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Create-table-as-select: writes the result as Parquet, registers it, reads it back."""
    overwrite_snapshot(df, path)
    out = df.sparkSession.read.parquet(path)
    if name:
        out.createOrReplaceTempView(name)
    return out


def create_table_as(
    df: DataFrame,
    name: str,
    path: str,
    hash_by: str | None = None,
    buckets: int | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Builds a named table from a query, optionally partitioned or hash-bucketed by one column.

    Bucketing by the key of later per-key aggregates lets them skip the shuffle. Partitions can be
    replaced one by one later (:func:`replace_partitions`).
    The table is external (its files live at ``path``) and is replaced on rebuild.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if hash_by and buckets:
        writer = writer.bucketBy(buckets, hash_by).sortBy(hash_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def insert_rows(
    spark: SparkSession,
    rows: list[tuple] | DataFrame,
    schema,
    path: str,
    defaults: dict | None = None,
) -> int:
    """Appends literal rows or a query result, filling declared column defaults."""
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(rows, schema)
    for column, value in (defaults or {}).items():
        if column in df.columns:
            df = df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
        else:
            df = df.withColumn(column, F.lit(value))
    return write_counted(df, path, mode="append")
