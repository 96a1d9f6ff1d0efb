"""The schema of every write that landed in a table.

Spark reads a folder with one schema and gives NULLs where a file lacks a column, so a column that was
renamed in one batch is lost without notice. Looking into the files each time a table is opened would
take longer with every batch. Each batch therefore notes its schema in ``_schemas`` inside the table's
folder, which Spark skips when it reads the table. Files that came another way are looked at once, and
what was found is kept in the shared work folder, as a reader may not be allowed to write to the table.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlake.sources.sinks import work_root

LOG_SCHEMA = "write_id string, file_schema string"

# Spark puts the id of the write into the name of each of its files.
WRITE_ID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def writes_of(df: DataFrame) -> dict[str, str]:
    """One file of each write that a Parquet table consists of, by the id of the write.

    A file without such an id counts as a write of its own. Its id names its time and size, so a file
    that was replaced under the same name is looked at again.
    """
    writes, others = {}, []
    for file in map(unquote, df.inputFiles()):
        found = WRITE_ID.findall(file.rpartition("/")[2])
        if found:
            writes.setdefault(found[-1], file)
        else:
            others.append(file)
    if others:
        listed = df.sparkSession.read.format("binaryFile").load(others)
        for row in listed.select("path", "modificationTime", "length").collect():
            writes[f"{row['path']} {row['modificationTime']} {row['length']}"] = row["path"]
    return writes


def _reader_log(spark: SparkSession, table: str) -> str:
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir") or work_root(spark)
    return f"{shared.rstrip('/')}/schema-log/{hashlib.sha256(table.encode()).hexdigest()[:24]}"


def _table_log(table: str) -> str:
    return f"{table.rstrip('/')}/_schemas"


def _append(spark: SparkSession, log: str, schemas: dict[str, str]) -> None:
    spark.createDataFrame(list(schemas.items()), LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def _logged(spark: SparkSession, log: str) -> dict[str, str]:
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(log).select("write_id", "file_schema").collect()
    except AnalysisException:
        return {}
    return dict(map(tuple, rows))


def log_batch(spark: SparkSession, table: str, batch: str) -> None:
    """Notes the schema of the batch that was just written to the folder ``batch`` of ``table``.

    A table has one writer at a time, so no two of these overlap.
    """
    landed = spark.read.parquet(batch)
    schema = landed.schema.json()
    _append(spark, _table_log(table), {write: schema for write in writes_of(landed)})


def landed_schemas(df: DataFrame, table: str) -> list[T.StructType]:
    """The different schemas among all writes of the Parquet table ``df``, read from ``table``."""
    if len(df.inputFiles()) < 2:
        return [df.schema]
    spark, writes = df.sparkSession, writes_of(df)
    if len(writes) < 2:
        return [df.schema]
    known = _logged(spark, _table_log(table))
    if writes.keys() - known.keys():
        known |= _logged(spark, _reader_log(spark, table))
    new = sorted(writes.keys() - known.keys())
    if new:
        with ThreadPoolExecutor(8) as pool:
            found = pool.map(lambda write: spark.read.parquet(writes[write]).schema.json(), new)
            checked = dict(zip(new, found))
        # A folder for each reader: two jobs that append to one folder remove each other's files.
        _append(spark, f"{_reader_log(spark, table)}/reader={uuid.uuid4().hex}", checked)
        known |= checked
    schemas = [T.StructType.fromJson(json.loads(text)) for text in sorted({known[write] for write in writes})]
    # Columns taken from folder names are not in the files.
    own = {f.name for schema in schemas for f in schema.fields}
    folders = [f for f in df.schema.fields if f.name not in own]
    return [T.StructType([*schema.fields, *folders]) for schema in schemas]
