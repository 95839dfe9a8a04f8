"""Size checks for data that is collected or broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from riskloom.functions.columns import quoted


class TooLargeError(ValueError):
    """Raised when data that must be small, such as a list of category levels, exceeds its size limit."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise `TooLargeError` rather than truncate if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"Found more than {limit} {description}.")
    return rows


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in a single pass over its rows."""
    variable_sizes = [
        f"coalesce({size_sql}, 0)"
        for size_sql in map(_variable_size_sql, df.schema)
        if size_sql
    ]
    row_size_sql = " + ".join([f"{16 + 8 * len(df.columns)}L", *variable_sizes])
    return df.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def _variable_size_sql(field: StructField) -> str | None:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"array_size({name}) * 8L"
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return f"octet_length(to_json({name}))"
    return None
