"""Metadata-driven ingestion from the source into the Bronze layer.

One run reads the enabled objects from the source configuration and loads each one:

* FULL objects are copied whole and replace their Bronze snapshot once the copy is complete.
* INCREMENTAL objects copy the rows with ``lo < watermark column <= hi``, where ``lo``
  is the stored mark and ``hi`` is captured once, before copying. The slice lands as its
  own batch folder named after ``lo``, so a retry of the same interval replaces a
  partial batch instead of adding to it. Only after a good copy is ``hi`` stored.

Every attempt appends an audit row. A failed object is audited as FAILED with its
message, keeps its mark, and fails the run. Each copy is one scan, filter and write on
the executors with no shuffle; the driver handles only configuration and control rows.
Objects are loaded a few at a time to protect the source.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.columns import ts_lit
from orderlake.sources.control import ControlTables, reserve_commit_seqs, utc_now
from orderlake.sources.schema_log import log_batch
from orderlake.sources.schemas import SEED_WATERMARK
from orderlake.sources.sinks import batch_folder_name, replace_snapshot, write_counted

FULL = "FULL"
INCREMENTAL = "INCREMENTAL"


def normalized_load_type(c="load_type"):
    """Load type compared ignoring letter case and outer spaces."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def enabled_sources(config: DataFrame) -> DataFrame:
    """Configured objects a run must load, with their load type upper-cased and trimmed."""
    return config.where(F.col("enabled")).select(
        "object_name",
        "source_table",
        "target_path",
        normalized_load_type().alias("load_type"),
        "watermark_column",
    )


def seed_watermarks(config: DataFrame) -> DataFrame:
    """Initial marks for every incremental object, enabled or not: the first load of
    each then copies its whole history."""
    return config.where(F.upper(F.rtrim("load_type")) == INCREMENTAL).select(
        "object_name",
        ts_lit(SEED_WATERMARK).alias("last_watermark"),
        F.lit("SEEDED").alias("last_run_status"),
        F.lit("initial-seed").alias("last_run_id"),
    )


def extract_incremental(source: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo < column <= hi``: a row stamped exactly ``lo`` belongs to the
    previous interval, one stamped exactly ``hi`` to this one. The bounds are literals,
    so the filter reaches the Parquet scan."""
    return source.where((F.col(column) > ts_lit(lo)) & (F.col(column) <= ts_lit(hi)))


def extract_full(source: DataFrame) -> DataFrame:
    return source


def committed_watermarks(marks: DataFrame, config: DataFrame, hi) -> DataFrame:
    """The watermark table after a successful run that loaded every enabled incremental
    object up to ``hi``: those objects store ``hi`` and SUCCESS, keeping their run id;
    all other rows are unchanged. ``config`` has one row per object, so the join cannot
    multiply marks."""
    loaded = (
        config.where(F.col("enabled") & (normalized_load_type() == INCREMENTAL))
        .select("object_name")
        .distinct()
        .withColumn("_loaded", F.lit(True))
    )
    joined = marks.join(loaded, "object_name", "left")
    hit = F.coalesce(F.col("_loaded"), F.lit(False))
    return joined.select(
        "object_name",
        F.when(hit, ts_lit(hi)).otherwise(F.col("last_watermark")).alias("last_watermark"),
        F.when(hit, F.lit("SUCCESS")).otherwise(F.col("last_run_status")).alias("last_run_status"),
        "last_run_id",
    )


@dataclass(frozen=True)
class SourceObject:
    """One configured source object."""

    object_name: str
    source_table: str
    target_path: str
    load_type: str
    watermark_column: str | None

    @classmethod
    def from_row(cls, row) -> SourceObject:
        return cls(
            row["object_name"],
            row["source_table"],
            row["target_path"],
            (row["load_type"] or "").strip().upper(),
            row["watermark_column"],
        )


@dataclass
class LoadResult:
    object_name: str
    load_type: str
    rows_read: int | None
    rows_written: int | None
    watermark_from: _dt.datetime | None
    watermark_to: _dt.datetime | None
    status: str
    landed_path: str | None = None
    error: str | None = None


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


class Ingestion:
    """Loads source objects into a lake rooted at ``lake_root``.

    ``read_source(obj)`` returns the source DataFrame of an object; it is where the
    declared schema is enforced, so a renamed column fails before anything lands.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake_root: str,
        read_source: Callable[[SourceObject], DataFrame],
        control: ControlTables | None = None,
    ):
        self.spark = spark
        self.lake_root = lake_root.rstrip("/")
        self.read_source = read_source
        self.control = control or ControlTables(spark, lake_root)

    def target(self, obj: SourceObject) -> str:
        path = obj.target_path
        if "://" in path or path.startswith("/"):
            return path.rstrip("/")
        return f"{self.lake_root}/{path.strip('/')}"

    def ingest_object(self, obj: SourceObject, as_of, run_id: str) -> LoadResult:
        """Loads one object; ``as_of`` is the upper bound captured before the run."""
        start = utc_now()
        hi = _as_datetime(as_of) if as_of is not None else None
        lo = None
        try:
            source = self.read_source(obj)
            mark = None
            if obj.load_type == INCREMENTAL:
                mark = self.control.watermark_row(obj.object_name)
                lo = mark["last_watermark"] if mark is not None else _as_datetime(SEED_WATERMARK)
                path = f"{self.target(obj)}/{batch_folder_name(lo)}"
                rows_read = write_counted(extract_incremental(source, obj.watermark_column, lo, hi), path)
                log_batch(self.spark, self.target(obj), path)
            elif obj.load_type == FULL:
                path = self.target(obj)
                rows_read = replace_snapshot(extract_full(source), path)
            else:
                raise ValueError(f"{obj.object_name}: unknown load type {obj.load_type!r}")
            rows_written = self.spark.read.parquet(path).count()
            if obj.load_type == INCREMENTAL:
                self.control.commit_watermark(obj.object_name, hi, "SUCCESS", previous=mark)
            result = LoadResult(
                obj.object_name,
                obj.load_type,
                rows_read,
                rows_written,
                lo,
                hi if obj.load_type == INCREMENTAL else None,
                "SUCCESS",
                path,
            )
        except Exception as exc:
            self.control.append_audit(
                pipeline_run_id=run_id,
                object_name=obj.object_name,
                load_type=obj.load_type,
                start_time=start,
                end_time=utc_now(),
                status="FAILED",
                error_message=f"{type(exc).__name__}: {exc}",
                watermark_from=lo,
                watermark_to=hi if obj.load_type == INCREMENTAL else None,
            )
            raise
        self.control.append_audit(
            pipeline_run_id=run_id,
            object_name=obj.object_name,
            load_type=obj.load_type,
            start_time=start,
            end_time=utc_now(),
            rows_read=result.rows_read,
            rows_written=result.rows_written,
            status="SUCCESS",
            watermark_from=result.watermark_from,
            watermark_to=result.watermark_to,
        )
        return result

    def ingest_all(
        self, config: DataFrame, as_of, parallel: int = 3, run_id: str | None = None
    ) -> tuple[str, list[LoadResult]]:
        """Loads every enabled object, ``parallel`` at a time; fails if any object fails.

        Returns the run id and the per-object results. Disabled objects get no copy and
        no audit row.
        """
        run_id = run_id or str(uuid.uuid4())
        objects = [SourceObject.from_row(r) for r in enabled_sources(config).collect()]
        results: list[LoadResult] = []
        errors: list[BaseException] = []
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {pool.submit(self.ingest_object, obj, as_of, run_id): obj for obj in objects}
            for future, obj in futures.items():
                try:
                    results.append(future.result())
                except Exception as exc:
                    errors.append(exc)
        if errors:
            raise RuntimeError(f"ingestion run {run_id} failed for {len(errors)} object(s)") from errors[0]
        return run_id, sorted(results, key=lambda r: r.object_name)

    def run_audit(self, run_id: str) -> DataFrame:
        """The audit rows of one run."""
        return self.control.audit_log().where(F.col("pipeline_run_id") == run_id)


def daily_schedule(spark: SparkSession, first_hi, runs: int, start_mark=SEED_WATERMARK, step=_dt.timedelta(days=1)) -> DataFrame:
    """``runs`` consecutive intervals: run k has ``hi_k = first_hi + (k-1) * step`` and
    ``lo_k = hi_(k-1)`` (``start_mark`` for the first). Exactly ``runs`` rows."""
    first = _as_datetime(first_hi)
    step_us = int(step.total_seconds() * 1_000_000)
    k = F.col("id") + 1
    hi = F.timestamp_add("MICROSECOND", (k - 1) * F.lit(step_us), ts_lit(first))
    lo = F.when(k == 1, ts_lit(start_mark)).otherwise(
        F.timestamp_add("MICROSECOND", (k - 2) * F.lit(step_us), ts_lit(first))
    )
    return spark.range(0, runs, 1, 1).select(k.alias("run"), lo.alias("watermark_from"), hi.alias("run_as_of"))


def replay_incremental(
    ingestion: Ingestion,
    obj: SourceObject,
    first_hi,
    runs: int,
    start_mark=SEED_WATERMARK,
    step: _dt.timedelta = _dt.timedelta(days=1),
) -> DataFrame:
    """Backfills ``runs`` scheduled incremental loads of one object in a single pass.

    Each source row belongs to exactly one run: the one whose ``(lo, hi]`` holds its
    watermark column, computed arithmetically from the schedule. The rows land with one
    partitioned write, each run's slice in its own batch folder named after its ``lo``,
    instead of ``runs`` separate scans of the source. Rows per run are counted from the
    same tagged rows in a second, column-pruned pass rather than by listing every
    landed folder. Only the batch folders written are replaced; earlier batches under
    the target stay. The control logs then record the runs in schedule order: one audit
    row per run, and one committed mark per run, each run's mark being the next run's
    lower bound. Returns ``run_as_of, watermark_from, rows_landed`` per run.
    """
    spark = ingestion.spark
    first = _as_datetime(first_hi)
    last = first + (runs - 1) * step
    lo0 = _as_datetime(start_mark)
    step_us = int(step.total_seconds() * 1_000_000)
    col = F.col(obj.watermark_column)
    source = extract_incremental(ingestion.read_source(obj), obj.watermark_column, lo0, last)
    since_first = F.timestamp_diff("MICROSECOND", ts_lit(first), col)
    run = F.when(col <= ts_lit(first), F.lit(1)).otherwise(
        F.ceil(since_first / F.lit(step_us)).cast("long") + 1
    )
    schedule = daily_schedule(spark, first, runs, start_mark, step)
    batch = F.date_format(F.col("watermark_from"), "yyyyMMdd'T'HHmmss")
    landed_root = ingestion.target(obj)
    run_id = str(uuid.uuid4())
    start = utc_now()
    tagged = source.withColumn("run", run).join(
        F.broadcast(schedule.select("run", batch.alias("batch_from"))), "run"
    )
    (
        tagged.drop("run")
        .sortWithinPartitions("batch_from")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_from")
        .parquet(landed_root)
    )
    landed = tagged.groupBy("batch_from").agg(F.count(F.lit(1)).alias("rows_landed"))
    per_run = (
        schedule.withColumn("batch_from", batch)
        .join(landed, "batch_from", "left")
        .select(
            "run",
            "run_as_of",
            "watermark_from",
            F.coalesce(F.col("rows_landed"), F.lit(0)).cast("long").alias("rows_landed"),
        )
    )
    end = utc_now()
    ingestion.control.append_audit_rows(
        per_run.select(
            F.col("run").alias("audit_seq"),
            F.lit(run_id).alias("pipeline_run_id"),
            F.lit(obj.object_name).alias("object_name"),
            F.lit(INCREMENTAL).alias("load_type"),
            ts_lit(start).alias("start_time"),
            ts_lit(end).alias("end_time"),
            F.col("rows_landed").alias("rows_read"),
            F.col("rows_landed").alias("rows_written"),
            F.lit("SUCCESS").alias("status"),
            F.lit(None).cast("string").alias("error_message"),
            "watermark_from",
            F.col("run_as_of").alias("watermark_to"),
        )
    )
    base_seq = reserve_commit_seqs(runs + 1)
    ingestion.control.append_watermark_rows(
        per_run.select(
            F.lit(obj.object_name).alias("object_name"),
            F.col("run_as_of").alias("last_watermark"),
            F.lit("SUCCESS").alias("last_run_status"),
            F.lit(run_id).alias("last_run_id"),
            (F.lit(base_seq) + F.col("run")).cast("long").alias("commit_seq"),
        )
    )
    return ingestion.control.audit_log().where(F.col("pipeline_run_id") == run_id).select(
        F.col("watermark_to").alias("run_as_of"),
        "watermark_from",
        F.col("rows_written").alias("rows_landed"),
    )


def replay_run_by_run(
    ingestion: Ingestion,
    obj: SourceObject,
    first_hi,
    runs: int,
    step: _dt.timedelta = _dt.timedelta(days=1),
) -> DataFrame:
    """Runs ``runs`` scheduled incremental loads one after another.

    Each run reads the stored mark, lands its batch, commits its upper bound and appends
    its audit row before the next run starts; a run therefore scans the source once,
    with its interval pushed into the scan. Returns ``run_as_of, watermark_from,
    rows_landed`` per run, like :func:`replay_incremental`.
    """
    first = _as_datetime(first_hi)
    run_id = str(uuid.uuid4())
    for k in range(runs):
        ingestion.ingest_object(obj, first + k * step, f"{run_id}-{k + 1}")
    return (
        ingestion.control.audit_log()
        .where(F.col("pipeline_run_id").startswith(run_id))
        .select(
            F.col("watermark_to").alias("run_as_of"),
            "watermark_from",
            F.col("rows_written").alias("rows_landed"),
        )
    )
