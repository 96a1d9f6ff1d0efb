"""The sales fact kept current from the streams of order and payment changes.

Changes arrive in any order: repeated, after newer versions, a payment before its order. So the stored
table keeps, for each order id, the newest version of the order and of its payment as they landed,
either of which may still be missing. A micro-batch adds its rows and keeps the greatest of each. That
gives the same table whatever the batches are and however often one is repeated. The fact is a
projection of the table.

The table is plain Parquet in ranges of order ids. A batch reads and replaces the ranges it has changes
for; ids grow with time, so these are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import date_key
from orderlake.sources.schemas import SOURCE_SCHEMAS
from orderlake.sources.sinks import read_or_empty, replace_partitions
from orderlake.streaming.orders import DEFAULT_FILES_PER_TRIGGER, SOURCE_FILE, check_batch_schema, read_changes

#: What decides which version is the newest, the most important column first, and the rest of the row.
#: Structs compare in this order, with NULL lowest.
VERSIONS = {
    "orders": ("updated_at", "customer_id", "order_date", "status", "created_at"),
    "payments": (
        "updated_at", "payment_id", "amount", "currency", "payment_status", "payment_date", "created_at",
    ),
}
ORDER_IDS_PER_PARTITION = 100_000


def sale_changes(
    spark: SparkSession, orders_dir: str, payments_dir: str, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Both streams of change files as one: each row has a version in ``orders`` or in ``payments``."""
    streams = [
        read_changes(spark, folder, SOURCE_SCHEMAS[entity], max_files_per_trigger).select(
            SOURCE_FILE, "order_id", F.struct(*VERSIONS[entity]).alias(entity)
        )
        for entity, folder in (("orders", orders_dir), ("payments", payments_dir))
    ]
    return streams[0].unionByName(streams[1], allowMissingColumns=True)


def keep_fact_current(
    changes: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    ids_per_partition: int = ORDER_IDS_PER_PARTITION,
) -> StreamingQuery:
    """Merges every micro-batch of ``changes`` into the table at ``table_dir``.

    A change file that lacks a declared column, or has it with another type, stops the query.
    """
    newest = [F.max(entity).alias(entity) for entity in VERSIONS]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        for entity in VERSIONS:
            check_batch_schema(batch.where(F.col(entity).isNotNull()), SOURCE_SCHEMAS[entity])
        part = F.floor(F.col("order_id") / ids_per_partition).cast("long")
        arrived = batch.groupBy(part.alias("part"), "order_id").agg(*newest)
        parts = [row.part for row in arrived.select("part").distinct().collect()]
        if parts:
            before = read_or_empty(spark, table_dir, arrived.schema).where(F.col("part").isin(parts))
            merged = before.unionByName(arrived).groupBy("part", "order_id").agg(*newest)
            replace_partitions(merged, table_dir, "part", f"batch={batch_id:012d}")
        batch.unpersist()

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sales fact as of the last merged batch. Payments of unknown orders are not in it yet."""
    return spark.read.parquet(table_dir).where("orders is not null").select(
        "order_id",
        "orders.customer_id",
        date_key("orders.order_date").alias("date_key"),
        "payments.amount",
        "payments.currency",
        F.upper("orders.status").alias("order_status"),
        F.upper("payments.payment_status").alias("payment_status"),
    )
