"""Reading the operational source database.

A relational source is read with Spark's JDBC reader, split on a numeric column so
that several executors read in parallel while ``num_partitions`` caps how many
connections hit the source at once. Any DataFrame (for instance a Bronze table that
stands in for the source) is accepted unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(
    spark: SparkSession,
    table: str | DataFrame,
    url: str | None = None,
    split: tuple[str, int, int] | None = None,
    num_partitions: int = 4,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Reads source ``table`` over JDBC, or returns it if it already is a DataFrame.

    ``split`` is ``(column, lower_bound, upper_bound)`` of a numeric column; without
    it the table is read through a single connection.
    """
    if isinstance(table, DataFrame):
        return table
    if url is None:
        raise ValueError("a JDBC url is required to read a source table by name")
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split is not None:
        column, lower, upper = split
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
