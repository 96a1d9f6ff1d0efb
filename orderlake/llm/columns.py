"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def add_struct_fields(df: DataFrame, value: Column, schema: StructType) -> DataFrame:
    """``df`` plus one column per field of the struct ``value``.

    A column of ``df`` with the name of a new one is replaced, whatever its letter case.
    """
    names = schema.fieldNames()
    new = {name.lower() for name in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    inner = df.select(*kept, value.alias("__fields"))
    return inner.select(*kept, *(F.col("__fields")[name].alias(name) for name in names))


def without(columns: Iterable[str], results: Iterable[str]) -> list[str]:
    """``columns`` but for those that ``results`` will replace, whatever their letter case."""
    new = {name.lower() for name in results}
    return [c for c in columns if c.lower() not in new]


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased, so that no other character changes."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def computed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus ``columns``, kept from being folded into later expressions.

    Spark would otherwise compute a column anew in each place that reads it.
    """
    value = F.explode(F.array(F.struct(*(c.alias(name) for name, c in columns.items()))))
    return df.select("*", value.alias("__computed")).select(
        *(F.col(f"`{c}`") for c in df.columns), "__computed.*"
    )
