"""Helpers for reshaping and combining DataFrames that need more than a single DataFrame call."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from riskloom.functions.columns import column, columns_of_type, nan_to_null_sql, quoted
from riskloom.functions.strings import clean_text
from riskloom.operators.ordering import top_k
from riskloom.operators.ranges import Keys
from riskloom.workspace import materialize


def map_columns(
    df: DataFrame, data_type: type[DataType], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each column of `data_type` with `transform(name)`, preserving column names and order."""
    return df.withColumns(
        {name: transform(name) for name in columns_of_type(df, data_type)}
    )


def cast_by_type(
    df: DataFrame, source_type: type[DataType], target_type: str
) -> DataFrame:
    """Cast all columns of `source_type` to `target_type`, e.g. integers to doubles."""
    return map_columns(df, source_type, lambda name: column(name).cast(target_type))


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim whitespace and remove commas in all string columns."""
    return map_columns(df, StringType, clean_text)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as non-null and greater than any other number."""
    return df.selectExpr(
        *[f"{nan_to_null_sql(field)} AS {quoted(field.name)}" for field in df.schema]
    )


def rename_columns(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rename all columns using a regex substitution."""
    return df.toDF(*[re.sub(pattern, replacement, name) for name in df.columns])


def with_row_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a unique bigint surrogate key. The result is checkpointed so keys stay stable across reads."""
    return materialize(df.withColumn(key_col, F.monotonically_increasing_id()))


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of `columns` is null or NaN."""
    return F.expr(
        " AND ".join(
            f"{nan_to_null_sql(df.schema[name])} IS NOT NULL" for name in columns
        )
        or "true"
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, int]:
    """Drop rows with null or NaN in `columns`, returning the remaining rows and the dropped row count."""
    complete = is_complete(df, columns)
    return df.filter(complete), df.filter(~complete).count()


def stack_columns(
    df: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot `value_cols` to long format, with the source column in `column_name`. Null values are retained."""
    return df.unpivot(
        list(map(column, id_cols)),
        list(map(column, value_cols)),
        "column_name",
        value_name,
    )


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, recording each row's source table in `origin`."""
    tagged_dfs = [
        df.select(F.lit(name).alias("origin"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def join_tables(
    tables: Mapping[str, DataFrame], key: str, how: str = "full"
) -> DataFrame:
    """Join tables that are unique on `key`, adding an `in_<name>` presence flag for each."""
    flagged_dfs = [
        df.withColumn(f"in_{name}", F.lit(True)) for name, df in tables.items()
    ]
    joined = reduce(lambda left, right: left.join(right, key, how), flagged_dfs)
    return joined.fillna(False, [f"in_{name}" for name in tables])


def preview(df: DataFrame, order_by: Keys, n: int = 5) -> DataFrame:
    """Return the first `n` rows, with the row number in `row_no` and the total row count in `match_ct`."""
    top_rows = top_k(df, order_by, n).withColumnRenamed("rank_no", "row_no")
    return top_rows.withColumn("match_ct", df.agg(F.count("*")).scalar())
