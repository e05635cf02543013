"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension that is broadcast to every task, in rows and in estimated
# bytes of its values.  Beyond either the join shuffles both sides and adaptive
# execution handles skewed keys.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Bytes per value of fixed-width types; text and lists are measured.
_FIXED_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}
# Bookkeeping bytes per value on top of its data (null bits, offsets).
_VALUE_OVERHEAD = 8


def _value_bytes(name: str, data_type: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    for kind, width in _FIXED_BYTES.items():
        if isinstance(data_type, kind):
            return F.lit(width + _VALUE_OVERHEAD)
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(_VALUE_OVERHEAD)
    if isinstance(data_type, T.ArrayType):
        element = _FIXED_BYTES.get(type(data_type.elementType), 16)
        return F.coalesce(F.size(c), F.lit(0)) * F.lit(element + _VALUE_OVERHEAD) + F.lit(_VALUE_OVERHEAD)
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0)) + F.lit(_VALUE_OVERHEAD)


def _fixed_row_bytes(df: DataFrame) -> int | None:
    """Bytes per row when every column has a fixed width, else None."""
    total = 0
    for field in df.schema.fields:
        width = _FIXED_BYTES.get(type(field.dataType))
        if width is None:
            return None
        total += width + _VALUE_OVERHEAD
    return total


# Sizes already measured, per DataFrame object, so a table joined several times is measured once.
_measured: "weakref.WeakKeyDictionary[DataFrame, tuple[int, int]]" = weakref.WeakKeyDictionary()


def size_estimate(df: DataFrame) -> tuple[int, int]:
    """Rows and estimated in-memory bytes of ``df``.

    Fixed-width tables need only the row count (answered from Parquet footers
    for stored tables); others are measured in one aggregation pass.
    """
    if df in _measured:
        return _measured[df]
    fixed = _fixed_row_bytes(df)
    if fixed is not None:
        rows = df.count()
        result = (rows, rows * fixed)
    else:
        row_bytes = F.lit(0).cast("long")
        for field in df.schema.fields:
            row_bytes = row_bytes + _value_bytes(field.name, field.dataType).cast("long")
        r = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")).first()
        result = (int(r["rows"]), int(r["bytes"]))
    _measured[df] = result
    return result


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Meant for stored dimension tables; the size is measured once, before the
    join is planned, so the decision rests on the data, not on a guess.
    """
    rows, size = size_estimate(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
