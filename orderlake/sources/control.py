"""Ingestion control tables: stored watermarks and the load audit.

Both are kept as append-only Parquet logs under the lake's ``control`` folder. An
append is committed atomically by Spark's file commit protocol, so a crash never
leaves a half-updated control table, and nothing is ever rewritten in place.

* The watermark log holds one row per commit; the current mark of an object is its
  row with the greatest ``commit_seq``.
* The audit log holds one row per load attempt, with consecutive ``audit_id`` values.

The tables are tiny (one row per object and per attempt); only they are collected to
the driver, never the data being loaded.
"""

from __future__ import annotations

import datetime as _dt
import threading
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlake.sources.schemas import AUDIT_SCHEMA, WATERMARK_SCHEMA

WATERMARK_LOG_SCHEMA = T.StructType(
    WATERMARK_SCHEMA.fields + [T.StructField("commit_seq", T.LongType(), False)]
)

_seq_lock = threading.Lock()
_last_seq = [0]


def reserve_commit_seqs(count: int = 1) -> int:
    """Reserves ``count`` consecutive commit sequence numbers and returns the first.

    Numbers follow the wall clock in microseconds and never repeat within a process,
    which is enough for the single writer a lake's control tables assume.
    """
    with _seq_lock:
        first = max(time.time_ns() // 1000, _last_seq[0] + 1)
        _last_seq[0] = first + count - 1
        return first


def _next_seq() -> int:
    return reserve_commit_seqs(1)


def utc_now() -> _dt.datetime:
    """Wall-clock UTC time without zone, for audit start and end times only."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


class ControlTables:
    """Watermark and audit logs of one lake rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.watermark_path = f"{self.root}/control/watermark_control"
        self.audit_path = f"{self.root}/control/load_audit"
        # Appends to one folder must not overlap: two jobs committing into the same
        # output path share its temporary folder, and one job's cleanup removes the
        # other's files. Loads run in parallel threads, so control writes take turns.
        self._lock = threading.RLock()
        self._next_audit_id: int | None = None

    # -- watermarks -------------------------------------------------------------------
    def seed_watermarks(self, marks: DataFrame) -> None:
        """Appends initial marks (``object_name, last_watermark, status, run_id``)."""
        rows = marks.select(
            *[F.col(f.name).cast(f.dataType) for f in WATERMARK_SCHEMA.fields],
            F.lit(_next_seq()).cast("long").alias("commit_seq"),
        )
        self.append_watermark_rows(rows)

    def append_watermark_rows(self, rows: DataFrame) -> None:
        """Appends commits (``WATERMARK_LOG_SCHEMA`` rows) to the watermark log."""
        with self._lock:
            rows.write.mode("append").parquet(self.watermark_path)

    def _watermark_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(WATERMARK_LOG_SCHEMA).parquet(self.watermark_path)
        except AnalysisException:
            return self.spark.createDataFrame([], WATERMARK_LOG_SCHEMA)

    def watermarks(self) -> DataFrame:
        """The current watermark table: the latest commit of each object."""
        log = self._watermark_log()
        latest = Window.partitionBy("object_name").orderBy(F.col("commit_seq").desc())
        return (
            log.withColumn("_rn", F.row_number().over(latest))
            .where("_rn = 1")
            .select(*WATERMARK_SCHEMA.fieldNames())
        )

    def watermark_row(self, object_name: str):
        rows = self.watermarks().where(F.col("object_name") == object_name).collect()
        return rows[0] if rows else None

    def commit_watermark(
        self,
        object_name: str,
        hi: _dt.datetime,
        status: str = "SUCCESS",
        run_id: str | None = None,
        keep_run_id: bool = True,
        previous=None,
    ) -> None:
        """Stores the captured upper bound ``hi`` (never a fresh clock reading).

        ``previous`` is the object's current mark row if the caller already read it.
        """
        with self._lock:
            if previous is None:
                previous = self.watermark_row(object_name)
            if keep_run_id and previous is not None:
                run_id = previous["last_run_id"]
            row = [(object_name, hi, status, run_id, _next_seq())]
            self.append_watermark_rows(self.spark.createDataFrame(row, WATERMARK_LOG_SCHEMA))

    # -- audit --------------------------------------------------------------------------
    def audit_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)

    def _take_audit_ids(self, count: int) -> int:
        """Reserves ``count`` consecutive audit ids and returns the first.

        The largest stored id is read once; later ids continue from it, which is exact
        for the single writer a lake's control tables assume.
        """
        if self._next_audit_id is None:
            top = self.audit_log().agg(F.max("audit_id")).first()[0]
            self._next_audit_id = int(top or 0) + 1
        first = self._next_audit_id
        self._next_audit_id += count
        return first

    def append_audit(self, **values) -> int:
        """Appends one audit row and returns its ``audit_id`` (next after the largest)."""
        with self._lock:
            audit_id = self._take_audit_ids(1)
            row = {f.name: values.get(f.name) for f in AUDIT_SCHEMA.fields}
            row["audit_id"] = audit_id
            self.spark.createDataFrame(
                [tuple(row[f.name] for f in AUDIT_SCHEMA.fields)], AUDIT_SCHEMA
            ).write.mode("append").parquet(self.audit_path)
            return audit_id

    def append_audit_rows(self, rows: DataFrame) -> None:
        """Appends many audit rows at once, numbering them after the largest id.

        ``rows`` must carry an ``audit_seq`` column numbering them 1, 2, ... in order; it
        is dropped.
        """
        with self._lock:
            rows = rows.persist()
            count = rows.count()
            first = self._take_audit_ids(count)
            numbered = rows.withColumn(
                "audit_id", (F.lit(first - 1) + F.col("audit_seq")).cast("long")
            ).select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields])
            numbered.write.mode("append").parquet(self.audit_path)
            rows.unpersist()
