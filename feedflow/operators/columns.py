"""Column helpers for cases that ``withColumn`` and ``drop`` do not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it.
    Wrapping the expression in a generator that yields exactly one row prevents this.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def drop_fields(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Drop columns and nested fields, such as ``source`` or ``body.source``.

    Dotted paths also traverse arrays. Null elements stay null, and missing paths are ignored.
    """
    for path in paths:
        name, *subpath = path.split(".")
        if not subpath:
            df = df.drop(name)
        elif name in df.columns:
            df = df.withColumn(
                name, _drop_nested_field(F.col(name), df.schema[name].dataType, subpath)
            )
    return df


def _drop_nested_field(
    column: Column, data_type: DataType, path: Sequence[str]
) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            column, lambda item: _drop_nested_field(item, data_type.elementType, path)
        )
    name, *subpath = path
    if not isinstance(data_type, StructType) or name not in data_type.names:
        return column
    if not subpath:
        return column.dropFields(name)
    return column.withField(
        name, _drop_nested_field(column[name], data_type[name].dataType, subpath)
    )
