"""Helpers for column references, literals and missing values.

Expressions applied to many columns are built as SQL strings. Each Column API call is a round trip to the JVM,
which adds up to seconds on wide tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

FLOATING_TYPES = (FloatType, DoubleType)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Reference a column by exact name, even if it contains dots or backticks. A Column is returned unchanged."""
    return name if isinstance(name, Column) else F.expr(quoted(name))


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def typed_literal(value: Sequence[Any] | dict[str, Any], data_type: str) -> Column:
    """Convert an arbitrarily nested list or dict to a literal of the given array, map or struct type."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func`, evaluating `value` once per row. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]


def group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns, if any, into a struct. Joins on it are null-safe, consistent with `groupBy`."""
    return F.struct(F.lit(0).alias("_all"), *group_cols)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def is_finite_sql(name: str) -> str:
    """Build a SQL finiteness check (null for null). Spark orders NaN above infinity, so one comparison covers both."""
    return f"abs(try_cast({quoted(name)} AS double)) < double('inf')"


def finite_sql(name: str) -> str:
    """Build SQL that casts the column to double and replaces non-finite values with null."""
    return f"if({is_finite_sql(name)}, try_cast({quoted(name)} AS double), NULL)"


def nan_to_null_sql(field: StructField) -> str:
    """Build SQL that replaces NaN with null, so missing values have a single representation."""
    name = quoted(field.name)
    return (
        f"nanvl({name}, NULL)" if isinstance(field.dataType, FLOATING_TYPES) else name
    )


def is_finite(*names: str) -> Column:
    """Return true where all the given columns are finite."""
    return F.expr(" AND ".join(map(is_finite_sql, names)))


def finite(name: str) -> Column:
    """Return `finite_sql` as a Column."""
    return F.expr(finite_sql(name))


def finite_array(names: Sequence[str]) -> Column:
    """Combine the columns into an array of doubles, replacing non-finite values with null."""
    return F.expr(f"CAST(array({', '.join(map(finite_sql, names))}) AS array<double>)")


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true for each row."""
    terms = [f"if({condition}, 1, 0)" for condition in conditions] or ["0"]
    # Sum pairwise to keep the expression tree shallow on wide tables.
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return F.expr(terms[0])
