"""Broadcast a join side only when its size is checked to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_MAX_BYTES = 256 * 1024 * 1024
# Assumed width of variable-length values (strings, binaries, nested types).
VARIABLE_WIDTH = 64


def estimated_row_bytes(schema: T.StructType) -> int:
    """Rough in-memory width of one row: fixed widths as Spark stores them,
    a generous constant for variable-length values."""
    total = 8  # row header
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
            total += VARIABLE_WIDTH
        elif isinstance(dtype, T.DecimalType):
            total += 8 if dtype.precision <= 18 else 16
        else:
            total += 8
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS,
                      max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows and an estimated
    size of at most ``max_bytes``; otherwise leave it to a shuffle join.

    The count is one extra (cheap) job over a side that is meant to be a
    small reference table; when it grows past either bound, the plan falls
    back to a sort-merge or shuffled hash join chosen by Spark.
    """
    limit = min(max_rows, max_bytes // estimated_row_bytes(df.schema))
    n = df.count()
    return F.broadcast(df) if n <= limit else df
