"""Declared schemas, typed readers, input checks, writers and control tables."""

from orderlake.sources.control import ControlTables
from orderlake.sources.jdbc import read_source
from orderlake.sources.layers import (
    EmptyInputError,
    MissingInputError,
    SchemaMismatchError,
    open_input,
    read_bronze,
    read_declared,
    read_table,
    register_external,
    require_input,
    require_schema,
    schema_problems,
    table_path,
)
from orderlake.sources.schemas import ENTITIES, PRIMARY_KEYS, SOURCE_SCHEMAS
from orderlake.sources.sinks import (
    append_batch,
    create_table_as,
    insert_rows,
    materialize,
    new_run_folder,
    overwrite_snapshot,
    publish,
    work_root,
    write_counted,
    write_version,
)

__all__ = [
    "ControlTables",
    "ENTITIES",
    "EmptyInputError",
    "MissingInputError",
    "PRIMARY_KEYS",
    "SOURCE_SCHEMAS",
    "SchemaMismatchError",
    "append_batch",
    "create_table_as",
    "insert_rows",
    "materialize",
    "open_input",
    "new_run_folder",
    "overwrite_snapshot",
    "publish",
    "read_bronze",
    "read_declared",
    "read_source",
    "read_table",
    "register_external",
    "require_input",
    "require_schema",
    "schema_problems",
    "table_path",
    "work_root",
    "write_counted",
    "write_version",
]
