"""Missing value imputation. Fill values are fitted on one DataFrame and can be applied to another."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import (
    column,
    typed_literal,
    count_true,
    finite,
    finite_array,
    nan_to_null_sql,
)
from riskloom.operators.neighbours import NeighbourSearch
from riskloom.operators.profile import typed_modes
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.scale import Scaler


def fill_missing(
    df: DataFrame, values: Mapping[str, Any], count_col: str | None = None
) -> DataFrame:
    """Replace null and NaN with a value per column. If given, `count_col` holds the number of values filled per row."""
    sql_exprs = {name: nan_to_null_sql(df.schema[name]) for name in values}
    filled = {
        name: F.coalesce(F.expr(sql), F.lit(values[name]))
        for name, sql in sql_exprs.items()
    }
    if count_col:
        filled[count_col] = count_true(
            f"{sql} IS NULL"
            for name, sql in sql_exprs.items()
            if values[name] is not None
        )
    return df.withColumns(filled)


def fit_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, breaking ties by the smallest value, or None if all its values are missing."""
    modes = dict.fromkeys(columns)
    for row in typed_modes(df.select(*map(column, columns))).collect():
        modes[columns[row.column_no - 1]] = next(
            value for value in row.mode if value is not None
        )
    return modes


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact, interpolated median of each column's finite values, or None if it has none."""
    long_df = df.select(F.posexplode(finite_array(columns)).alias("place", "value"))
    medians = exact_quantiles(long_df, "value", {"median": 0.5}, by=["place"]).collect()
    return dict.fromkeys(columns) | {
        columns[row.place]: row["median"] for row in medians
    }


def number_array(values: Iterable[Column]) -> Column:
    """Combine the values into an array of doubles, replacing null with NaN."""
    return F.array(*[F.coalesce(value, F.lit(float("nan"))) for value in values])


def compute_knn_fills(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    targets: Sequence[str] | None = None,
    k: int = 3,
    slack: float = 1.0,
    max_donors: int | None = None,
) -> DataFrame:
    """Compute a fill for each missing value in `targets` from the `k` nearest rows where that column is observed.

    Rows are compared on the standardised `columns` observed in both (following Troyanskaya et al. 2001), and imputed
    values are never used as input. The result has the key, `column_name`, `donor_ids` ordered nearest first, and
    `filled_value` in original units. See `NeighbourSearch` for `slack` and `max_donors`.
    """
    targets = list(targets or columns)
    scaler = Scaler.standard(df, columns)
    missing_indices = [
        F.when(finite(name).isNull(), i) for i, name in enumerate(targets)
    ]
    input_df = df.select(
        F.col(key).cast("bigint").alias("key"),
        number_array(map(finite, columns)).alias("point"),
        number_array(map(finite, targets)).alias("offers"),
        F.array_compact(F.array(*missing_indices)).alias("needs"),
    )
    means, scales = (
        [stats[name] or 0.0 for name in columns]
        for stats in (scaler.centres, scaler.widths)
    )
    return (
        NeighbourSearch(len(columns), len(targets), k, slack, max_donors, means, scales)
        .run(input_df)
        .select(
            F.col("key").alias(key),
            typed_literal(targets, "array<string>")[F.col("pool")].alias("column_name"),
            F.col("donors.donor").alias("donor_ids"),
            "filled_value",
        )
    )


def apply_fills(
    df: DataFrame, fills_df: DataFrame, key: str, targets: Sequence[str]
) -> DataFrame:
    """Impute missing values from the output of `compute_knn_fills`. The target columns become doubles."""
    fills_by_key = fills_df.groupBy(key).agg(
        F.expr(
            "map_from_entries(collect_list(struct(column_name, filled_value))) AS _fills"
        )
    )
    filled = {name: F.coalesce(finite(name), F.col("_fills")[name]) for name in targets}
    return df.join(fills_by_key, key, "left").withColumns(filled).select(*df.columns)
