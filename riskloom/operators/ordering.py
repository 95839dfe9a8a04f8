"""Distributed ranks and running sums that split large groups across tasks.

A plain window sorts each group on a single core. Here rows are range-partitioned into slices of similar size, each
slice is windowed independently, and the totals of preceding slices are added as offsets. Ties can be split too if
the sort order ends in a unique key. Rows are shuffled once but scanned several times, so materialize expensive inputs.

A sort order is a list of ascending keys, nulls first. Use `descending_key` and `nulls_last` for other orders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column, quoted
from riskloom.operators.ranges import Keys, RangeBounds
from riskloom.settings import SHUFFLE_PARTITIONS, SLICE_ROWS

SLICES_PER_TASK = 7


def descending_key(numeric_col: str | Column) -> Column:
    """Return a key that sorts a numeric column in descending order."""
    return -column(numeric_col)


def nulls_last(key: str | Column) -> list[Column]:
    """Return sort keys that order nulls last."""
    return [column(key).isNull(), column(key)]


def running_totals(
    df: DataFrame, order_by: Keys, measures: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each measure's running sum, including the current row, and its group total `total_<name>`.

    `measures` maps output column names to SQL expressions, which must never be null.
    """
    return _compute_running_totals(
        df, _sample_range_bounds(df, by, order_by), by, order_by, measures
    )


def cumulative_sums_by_value(
    df: DataFrame,
    value_col: str,
    measures: Mapping[str, str],
    by: Sequence[str] = (),
    from_top: bool = False,
) -> DataFrame:
    """Return one row per group and distinct value, with each measure's subtotal (`own_<name>`) and running totals.

    Equal values are aggregated map-side before any shuffle, so even a heavily skewed value reduces to one row.
    """
    order_by = [descending_key(value_col) if from_top else value_col]
    subtotals = df.groupBy(*by, value_col).agg(
        *[F.expr(f"sum({expr}) AS own_{name}") for name, expr in measures.items()]
    )
    return _compute_running_totals(
        subtotals,
        _sample_range_bounds(df, by, order_by),
        by,
        order_by,
        {name: f"own_{name}" for name in measures},
    )


def with_rank(df: DataFrame, order_by: Keys, by: Sequence[str] = ()) -> DataFrame:
    """Add `rank_no`, the 1-based row number within each group, and the group size `row_ct`."""
    return running_totals(df, order_by, {"rank_no": "1"}, by).withColumnRenamed(
        "total_rank_no", "row_ct"
    )


def top_k(df: DataFrame, order_by: Keys, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first `k` rows of each group, with their `rank_no`."""
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_rank(df, order_by, by).filter(f"rank_no <= {int(k)}")
        return ranked.withColumn("rank_no", F.expr("int(rank_no)")).drop("row_ct")
    # For a small k, Spark keeps only k rows per group and task before the shuffle.
    keyed_df, sort_keys = _with_sort_keys(df, order_by)
    rank = F.expr(
        f"row_number() OVER ({_partition_by_clause(by)} ORDER BY {', '.join(sort_keys)})"
    )
    return (
        keyed_df.withColumn("rank_no", rank)
        .filter(f"rank_no <= {int(k)}")
        .drop(*sort_keys)
    )


def _sample_range_bounds(
    df: DataFrame, by: Sequence[str], order_by: Keys
) -> RangeBounds:
    spark = df.sparkSession
    return RangeBounds.sample(
        df,
        [*by, *order_by],
        SLICE_ROWS.get(spark),
        SLICES_PER_TASK * SHUFFLE_PARTITIONS.get(spark),
    )


def _with_sort_keys(df: DataFrame, order_by: Keys) -> tuple[DataFrame, list[str]]:
    sort_keys = {f"_order_{index}": column(key) for index, key in enumerate(order_by)}
    return df.withColumns(sort_keys), list(sort_keys)


def _partition_by_clause(columns: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, columns))}" if columns else ""


def _compute_running_totals(
    df: DataFrame,
    slices: RangeBounds,
    by: Sequence[str],
    order_by: Keys,
    measures: Mapping[str, str],
) -> DataFrame:
    keyed_df, sort_keys = _with_sort_keys(df, order_by)
    sliced_df = slices.number(keyed_df, [*by, *sort_keys], "_slice")
    window_prefix = f"{_partition_by_clause(['_slice', *by])} ORDER BY {', '.join(sort_keys)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sums = {}
    for name, expr in measures.items():
        sums[name] = F.expr(f"sum({expr}) OVER ({window_prefix} CURRENT ROW)")
        sums[f"total_{name}"] = F.expr(
            f"sum({expr}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        )
    partial_totals = sliced_df.withColumns(sums)
    if not slices.bounds:
        return partial_totals.drop("_slice", *sort_keys)

    offsets = _compute_slice_offsets(sliced_df, by, measures)
    joined = partial_totals.join(
        F.broadcast(offsets), F.struct("_slice", *by) == F.col("_part"), "left"
    )
    totals = joined.withColumns(
        {name: F.expr(f"{name} + coalesce(_other_{name}, 0)") for name in sums}
    )
    return totals.drop("_slice", *sort_keys, *offsets.columns)


def _compute_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Compute offsets per slice and group: the sums over the group's preceding slices and over all its other slices.

    Only the first and last group in a slice can cross its boundaries, so there are at most two rows per slice.
    """
    window_prefix = f"{_partition_by_clause(by)} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND"
    preceding_window = f"{window_prefix} 1 PRECEDING"
    full_window = f"{window_prefix} UNBOUNDED FOLLOWING"
    return (
        sliced_df.groupBy("_slice", *by)
        .agg(*[F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()])
        .selectExpr(
            f"struct({', '.join(map(quoted, ['_slice', *by]))}) AS _part",
            f"count(*) OVER ({full_window}) AS slice_ct",
            *[
                f"sum({name}) OVER ({preceding_window}) AS _other_{name}"
                for name in measures
            ],
            *[
                f"sum({name}) OVER ({full_window}) - {name} AS _other_total_{name}"
                for name in measures
            ],
        )
        .filter("slice_ct > 1")
        .drop("slice_ct")
    )
