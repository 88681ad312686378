"""Logical value sizes, for comparing tables independently of file compression.

A value weighs 8 bytes per non-null number, date or timestamp, 1 per
boolean, 2 plus its UTF-8 byte length per non-null string or binary, and 0
when null.  Arrays, maps and structs weigh the sum of their elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)


def value_size(col: Column, dtype: T.DataType) -> Column:
    """Logical size of one value as a BIGINT expression."""
    if isinstance(dtype, FIXED_WIDTH):
        size = F.lit(8)
    elif isinstance(dtype, T.BooleanType):
        size = F.lit(1)
    elif isinstance(dtype, (T.StringType, T.BinaryType)):
        size = F.lit(2) + F.octet_length(col)
    elif isinstance(dtype, T.ArrayType):
        size = F.aggregate(col, F.lit(0).cast("long"), lambda acc, x: acc + value_size(x, dtype.elementType))
    elif isinstance(dtype, T.MapType):
        keys = F.aggregate(F.map_keys(col), F.lit(0).cast("long"), lambda acc, x: acc + value_size(x, dtype.keyType))
        values = F.aggregate(F.map_values(col), F.lit(0).cast("long"), lambda acc, x: acc + value_size(x, dtype.valueType))
        size = keys + values
    elif isinstance(dtype, T.StructType):
        size = F.lit(0).cast("long")
        for f in dtype.fields:
            size = size + value_size(col.getField(f.name), f.dataType)
    else:
        size = F.lit(8)
    return F.when(col.isNull(), F.lit(0)).otherwise(size).cast("long")


def row_size(schema: T.StructType) -> Column:
    """Logical size of a whole row."""
    total = F.lit(0).cast("long")
    for f in schema.fields:
        total = total + value_size(F.col(f"`{f.name}`"), f.dataType)
    return total
