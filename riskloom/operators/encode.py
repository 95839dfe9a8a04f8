"""One-hot and label encoding of categorical columns. Levels are fitted once and can be applied to any DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column
from riskloom.operators.joins import lookup_join
from riskloom.operators.limits import collect_at_most
from riskloom.operators.ordering import with_rank
from riskloom.operators.profile import value_counts
from riskloom.workspace import materialize

MAX_LEVELS = 20_000

Levels = Mapping[str, Sequence[Any]]


def fit_levels(
    df: DataFrame, columns: Sequence[str], limit: int = MAX_LEVELS
) -> dict[str, list[Any]]:
    """Return the sorted distinct non-missing values of each column. Raise if their total count exceeds `limit`."""
    if not columns:
        return {}
    distinct_df = value_counts(df.select(*map(column, columns))).drop("cell_ct")
    levels: dict[str, list[Any]] = {name: [] for name in columns}
    for column_no, *typed_values in collect_at_most(
        distinct_df.dropna(thresh=2), limit, "category levels"
    ):
        levels[columns[column_no - 1]] += [
            value for value in typed_values if value is not None
        ]
    return {name: sorted(values) for name, values in levels.items()}


def indicator_columns(levels: Levels, drop_first: bool = False) -> dict[str, Column]:
    """Build one 0/1 column per level, named `<column>_<level>`. Missing or unseen values encode as all zeros."""
    return {
        f"{name}_{level}": column(name).eqNullSafe(level).cast("int")
        for name, values in levels.items()
        for level in values[int(drop_first) :]
    }


def indicator_array(levels: Levels) -> Column:
    """Return all indicators as one array, for high-cardinality columns or levels that differ only in case."""

    def one_hot_encode(name: str) -> Column:
        return F.transform(
            F.lit(list(levels[name])),
            lambda level: column(name).eqNullSafe(level).cast("int"),
        )

    return F.concat(
        F.array().cast("array<int>"),
        *[one_hot_encode(name) for name, values in levels.items() if values],
    )


def active_indicator_names(levels: Levels) -> Column:
    """Return the names of the indicators that are 1 in each row."""
    names = [
        F.when(
            column(name).isin(list(values)),
            F.concat(F.lit(f"{name}_"), column(name).cast("string")),
        )
        for name, values in levels.items()
    ]
    return F.array_compact(F.array(*names))


def fit_codes(df: DataFrame, column_name: str) -> DataFrame:
    """Build a lookup table mapping the column's sorted levels to a zero-based `code`, with no cardinality limit."""
    ranked_df = with_rank(
        materialize(df.select(column_name).dropna().distinct()), [column_name]
    )
    return ranked_df.select(column_name, (F.col("rank_no") - 1).alias("code"))


def label_encode(df: DataFrame, column_name: str, codes_df: DataFrame) -> DataFrame:
    """Replace a column with its codes from `fit_codes`. Missing or unseen values become null."""
    joined_df = lookup_join(
        df, codes_df.withColumnRenamed("code", "_code"), [column_name], "left"
    )
    return joined_df.withColumn(column_name, F.col("_code")).select(
        *map(column, df.columns)
    )
