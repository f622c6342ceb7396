"""Flatten nested values into text.

A list or record becomes its non-null leaves, depth first in list and field
order, joined with ', '.  Field names are dropped.  The expression is built
from the schema, so it stays a native Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF_SEPARATOR = ", "


def scalar_text(c: Column, dtype: T.DataType) -> Column:
    """Text form of a scalar: decimal integers, shortest doubles, UTC timestamps."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(dtype, T.TimestampType):
            c = F.to_utc_timestamp(c, F.current_timezone())
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def leaves(c: Column, dtype: T.DataType) -> Column:
    """array<string> of the leaves of ``c``; nulls inside are kept, a null value gives []."""
    empty = F.array().cast("array<string>")
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return empty
        parts = [leaves(c[f.name], f.dataType) for f in dtype.fields]
        return F.when(c.isNull(), empty).otherwise(F.concat(*parts))
    if isinstance(dtype, T.ArrayType):
        inner = dtype.elementType
        return F.when(c.isNull(), empty).otherwise(
            F.flatten(F.transform(c, lambda x: leaves(x, inner))))
    if isinstance(dtype, T.MapType):
        return leaves(F.map_values(c), T.ArrayType(dtype.valueType))
    return F.array(scalar_text(c, dtype))


def flatten_to_text(c: Column, dtype: T.DataType) -> Column:
    """Non-null leaves joined with ', '; null when there is no non-null leaf."""
    kept = F.filter(leaves(c, dtype), lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, LEAF_SEPARATOR))


def to_text(c: Column, dtype: T.DataType) -> Column:
    """Any value as text: nested values flattened, scalars cast, nulls kept."""
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return flatten_to_text(c, dtype)
    return scalar_text(c, dtype)
