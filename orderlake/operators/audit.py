"""Monitoring over the ingestion control tables: did data arrive, and did it tile?

The audit log has one row per load attempt; it grows with the number of runs, not
with the data, so per-object windows over it stay small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.columns import ts_lit
from orderlake.operators.maintenance import union_all
from orderlake.sources.schemas import SEED_WATERMARK


def audit_report(audit: DataFrame) -> DataFrame:
    """Per object: attempt outcomes, latest attempt, watermark reached, rows read and written."""
    success = F.col("status") == "SUCCESS"
    recency = F.struct("start_time", "audit_id")
    return audit.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(success).alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.max_by("status", recency).alias("last_status"),
        F.max_by("start_time", recency).alias("last_start"),
        F.max_by(F.col("watermark_to"), F.when(success, recency)).alias("last_success_watermark"),
        F.sum(F.when(success, F.col("rows_read"))).cast("long").alias("rows_read"),
        F.sum(F.when(success, F.col("rows_written"))).cast("long").alias("rows_written"),
        F.count_if(success & ~F.col("rows_written").eqNullSafe(F.col("rows_read"))).alias(
            "count_mismatches"
        ),
    )


def watermark_interval_gaps(audit: DataFrame) -> DataFrame:
    """Successful incremental loads whose lower bound does not continue the previous one.

    ``expected_from`` is the previous successful load's upper bound (the seed mark for
    the first); ``kind`` is ``overlap`` when the load started earlier, ``gap`` later, and
    NULL where the previous load noted no upper bound.
    """
    loads = audit.where(
        (F.col("status") == "SUCCESS") & (F.upper(F.trim("load_type")) == "INCREMENTAL")
    )
    previous = Window.partitionBy("object_name").orderBy("start_time", "audit_id")
    with_expected = loads.withColumn(
        "expected_from",
        F.when(F.row_number().over(previous) == 1, ts_lit(SEED_WATERMARK)).otherwise(
            F.lag("watermark_to").over(previous)
        ),
    )
    return with_expected.where(~F.col("watermark_from").eqNullSafe(F.col("expected_from"))).select(
        "object_name",
        "audit_id",
        "watermark_from",
        "expected_from",
        F.when(F.col("watermark_from") < F.col("expected_from"), "overlap")
        .when(F.col("watermark_from") > F.col("expected_from"), "gap")
        .alias("kind"),
    )


def failed_load_report(audit: DataFrame) -> DataFrame:
    """Failed attempts with the first line of their error message, outer white space removed."""
    first_line = F.regexp_extract(F.col("error_message"), r"^([^\r\n]*)", 1)
    head = F.regexp_replace(first_line, r"^\s+|\s+$", "")
    return audit.where(F.col("status") == "FAILED").select(
        "audit_id",
        "object_name",
        "pipeline_run_id",
        "start_time",
        F.when(F.col("error_message").isNull(), F.lit(None).cast("string")).otherwise(head).alias(
            "error_head"
        ),
    )


def rows_missed_by_watermark(marks: list, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows stamped at or before the stored mark although created after it.

    ``marks`` are the collected watermark rows (one per object, a control table); each
    becomes a literal filter that reaches the Parquet scan of that object's table.
    Objects without a table get no row.
    """
    parts = []
    for mark in marks:
        name = mark["object_name"]
        if name not in tables:
            continue
        wm = ts_lit(mark["last_watermark"])
        parts.append(
            tables[name]
            .where((F.col("created_at") > wm) & (F.col("updated_at") <= wm))
            .agg(F.count("*").alias("missed_rows"))
            .select(F.lit(name).alias("object_name"), F.col("missed_rows").cast("long"))
        )
    return union_all(*parts)


def load_backlog(marks: list, tables: Mapping[str, DataFrame]) -> DataFrame:
    """What the next incremental load of each object will copy from its stored mark.

    Per collected watermark row whose object has a table: ``pending_rows`` stamped after
    the mark (no upper bound), the newest such stamp, and how many hours the mark lags
    behind it (NULL when nothing is pending). Each mark is a literal filter that reaches
    the Parquet scan, so only row groups newer than the mark are read.
    """
    parts = []
    for mark in marks:
        name = mark["object_name"]
        if name not in tables:
            continue
        wm = ts_lit(mark["last_watermark"])
        pending = tables[name].where(F.col("updated_at") > wm)
        parts.append(
            pending.agg(F.count(F.lit(1)).alias("pending_rows"), F.max("updated_at").alias("newest_update")).select(
                F.lit(name).alias("object_name"),
                wm.alias("last_watermark"),
                F.col("pending_rows").cast("long"),
                "newest_update",
                (F.timestamp_diff("MICROSECOND", wm, F.col("newest_update")) / F.lit(3_600_000_000.0)).alias(
                    "lag_hours"
                ),
            )
        )
    return union_all(*parts)


def late_landed_versions(feed: DataFrame) -> DataFrame:
    """How many versions landed after a newer one of the same record, per object and day.

    A watermark on ``updated_at`` misses such rows. ``late_rows`` counts them among the day's
    ``landed_rows``; ``max_delay_seconds`` is the longest time one took from its update to landing.
    """
    earlier = (
        "max(updated_at) OVER (PARTITION BY object_name, row_id ORDER BY landed_at "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    late = F.coalesce(F.col("updated_at") < F.col("newest_before"), F.lit(False))
    micros = lambda c: F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), F.col(c))
    return (
        feed.withColumn("newest_before", F.expr(earlier))
        .groupBy("object_name", F.to_date("landed_at").alias("landed_day"))
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(late).alias("late_rows"),
            F.max(F.when(late, (micros("landed_at") - micros("updated_at")) / 1e6)).alias("max_delay_seconds"),
        )
    )
