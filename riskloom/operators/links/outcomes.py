"""Outcome labels for probes, based on the entity's subsequent statuses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import balanced_join


def with_outcome_label(
    probes: DataFrame,
    history: DataFrame,
    statuses: Sequence[str],
    window_days: int,
    label_col: str,
) -> DataFrame:
    """Add a 0/1 label for whether any of `statuses` started between `as_of` and `window_days` later, inclusive.

    Time is bucketed into periods of the same length as the window. Each window covers the end of the probe's period
    and the beginning of the next, so only the last start in the former and the first start in the latter need
    checking. Each probe joins to at most one summary row, regardless of the length of its entity's history.
    """

    def to_period(time_col: str) -> Column:
        return F.floor(F.unix_date(F.to_date(time_col)) / window_days)

    status_starts = history.filter(
        F.col("status").isin(*statuses) & F.col("start_ts").isNotNull()
    )
    summaries = (
        status_starts.select(
            "entity_id",
            "start_ts",
            F.explode(F.array(F.lit(0), F.lit(1))).alias("ahead"),
        )
        .groupBy("entity_id", (to_period("start_ts") - F.col("ahead")).alias("_period"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("start_ts"))).alias("_last_here"),
            F.min(F.when(F.col("ahead") == 1, F.col("start_ts"))).alias("_first_next"),
        )
    )
    window_end = F.col("as_of") + F.make_dt_interval(F.lit(window_days))
    in_window = (F.col("_last_here") >= F.col("as_of")) | (
        F.col("_first_next") <= window_end
    )
    joined = balanced_join(
        probes.withColumn("_period", to_period("as_of")),
        summaries,
        ["entity_id", "_period"],
        "left",
    )
    return joined.select(
        *probes.columns, F.when(in_window, 1).otherwise(0).alias(label_col)
    )
