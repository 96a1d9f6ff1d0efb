"""Typed reads of landed tables, with the input checks that must run before them.

Given a schema, Spark returns NULLs for a missing column and zero rows for an empty
folder. Both must fail a load instead, so readers here check the file schema and the
presence of rows first and raise an error that names the column or the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlake.sources.schema_log import landed_schemas
from orderlake.sources.schemas import SOURCE_SCHEMAS, same_type


class MissingInputError(FileNotFoundError):
    """An input folder or file does not exist."""


class EmptyInputError(ValueError):
    """An input exists but holds no rows."""


class SchemaMismatchError(ValueError):
    """A landed table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of a landed table: one Parquet file or folder per table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def bronze_table_name(entity: str) -> str:
    return f"bronze_{entity}"


def schema_problems(actual: T.StructType, declared: T.StructType) -> tuple[list[str], list[str]]:
    """Declared names absent from ``actual`` and present names with another type, sorted.

    Names match exactly and case-sensitively; extra columns are allowed.
    """
    present = {f.name: f.dataType for f in actual.fields}
    missing = sorted(f.name for f in declared.fields if f.name not in present)
    mistyped = sorted(
        f.name
        for f in declared.fields
        if f.name in present and not same_type(present[f.name], f.dataType)
    )
    return missing, mistyped


def require_schema(actual: T.StructType, declared: T.StructType, what: str = "input") -> None:
    """Fails naming the first missing (then mistyped) declared column."""
    missing, mistyped = schema_problems(actual, declared)
    if missing:
        raise SchemaMismatchError(f"{what}: missing column '{missing[0]}' (all missing: {missing})")
    if mistyped:
        raise SchemaMismatchError(f"{what}: column '{mistyped[0]}' has the wrong type")


def _open(spark: SparkSession, path: str, **options: str) -> DataFrame:
    try:
        return spark.read.options(**options).parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
            raise MissingInputError(f"input does not exist: {path}") from exc
        if "UNABLE_TO_INFER_SCHEMA" in text:
            raise EmptyInputError(f"input holds no files: {path}") from exc
        raise


def open_input(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Opens a Parquet input, failing by path when it is absent or holds no files."""
    return _open(spark, path, **options)


def require_input(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Opens a Parquet input, failing by path when it is absent or holds no rows."""
    df = _open(spark, path, **options)
    if df.isEmpty():
        raise EmptyInputError(f"input holds no rows: {path}")
    return df


def read_declared(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    what: str | None = None,
    require_rows: bool = False,
    **options: str,
) -> DataFrame:
    """Reads ``path`` after checking the schema of everything that landed there against ``declared``.

    The result has exactly the declared columns in declared order, so downstream code
    never sees extra columns. Projection and filters still reach the Parquet scan.
    """
    df = require_input(spark, path, **options) if require_rows else _open(spark, path, **options)
    for schema in landed_schemas(df, path):
        require_schema(schema, declared, what or path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_bronze(
    spark: SparkSession, root: str, entity: str, require_rows: bool = False
) -> DataFrame:
    """Typed scan of one Bronze table (``bronze_<entity>``) under ``root``."""
    name = bronze_table_name(entity)
    return read_declared(
        spark, table_path(root, name), SOURCE_SCHEMAS[entity], name, require_rows=require_rows
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Untyped read of any landed table under ``root`` by name."""
    return _open(spark, table_path(root, name))


def register_external(spark: SparkSession, name: str, path: str, schema=None) -> DataFrame:
    """Exposes a Parquet folder to SQL by name, optionally with a declared schema."""
    df = read_declared(spark, path, schema, name) if schema is not None else _open(spark, path)
    df.createOrReplaceTempView(name)
    return df
