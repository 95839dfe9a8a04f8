"""AUC and mean precision estimated from a histogram, for score tables that are too large to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import typed_literal, group_key, quoted
from riskloom.functions.numbers import clamp, safe_ratio
from riskloom.operators.joins import lookup_join

EULER_GAMMA = 0.5772156649015329


def estimate_ranking_metrics(
    df: DataFrame,
    label: str,
    score: str,
    key: str,
    by: Sequence[str] = (),
    score_bits: int = 11,
    key_bits: int = 7,
) -> DataFrame:
    """Compute exact class counts and approximate `auc` and `ap` in two scans, without shuffling the input rows.

    Scores are binned by 2**score_bits approximate quantiles of their group, which keeps the AUC error near
    2**-score_bits. A score equal to a bin edge gets its own bin, so frequent ties are counted exactly. Such a bin is
    subdivided by the numeric `key`, which breaks ties. Labels are assumed to be uniformly distributed within a bin.
    """
    scores_df = df.select(group_key(by).alias("_group"), label, score, key)
    edges_df = scores_df.groupBy("_group").agg(
        _quantile_cuts(score, score_bits).alias("_score_cuts"),
        _quantile_cuts(key, key_bits).alias("_key_cuts"),
    )
    binned_df = _count_cuts_below(
        lookup_join(scores_df, edges_df, ["_group"]),
        score,
        "_score_cuts",
        score_bits,
        "_score_bin",
    )
    binned_df = _count_cuts_below(binned_df, key, "_key_cuts", key_bits, "_key_bin")
    is_tie = (
        F.get("_score_cuts", F.col("_score_bin")).eqNullSafe(F.col(score)).cast("int")
    )
    histogram_df = binned_df.groupBy(
        "_group",
        (2 * F.col("_score_bin") + is_tie).alias("step"),
        (is_tie * F.col("_key_bin")).alias("part"),
    ).agg(F.count("*").alias("rows"), F.sum(label).alias("positives"))

    # The number of bins per group is bounded, so these window partitions stay small.
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy(F.desc("step"), "part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    tie_window = group_window.orderBy(F.desc("step")).rangeBetween(0, 0)
    histogram_df = histogram_df.withColumns(
        {
            "rows_before": F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)),
            "positives_before": F.coalesce(
                F.sum("positives").over(preceding_window), F.lit(0)
            ),
            "positives_ahead": F.sum("positives").over(
                group_window.orderBy(F.desc("step"))
            )
            - F.sum("positives").over(tie_window) / 2,
        }
    )
    rows_before = F.col("rows_before")
    negatives = F.col("rows") - F.col("positives")
    excess_positives = (
        F.col("positives_before") - F.col("positives") / F.col("rows") * rows_before
    )
    precision_sum = F.col("positives") + excess_positives * (
        _harmonic_number(rows_before + F.col("rows")) - _harmonic_number(rows_before)
    )
    pair_ct = F.sum("positives").cast("double") * F.sum(negatives)
    metrics_df = histogram_df.groupBy("_group").agg(
        F.sum("positives").alias("positive_ct"),
        F.sum(negatives).alias("negative_ct"),
        safe_ratio(F.sum(negatives * F.col("positives_ahead")), pair_ct).alias("auc"),
        clamp(F.sum(precision_sum) / F.sum("rows"), 0.0, 1.0).alias("ap"),
    )
    return metrics_df.select(
        *[F.col("_group")[name].alias(name) for name in by], *metrics_df.columns[1:]
    )


def _quantile_cuts(name: str, bits: int) -> Column:
    probabilities = typed_literal(
        [i / 2**bits for i in range(1, 2**bits)], "array<double>"
    )
    return F.percentile_approx(name, probabilities, 8 * 2**bits)


def _count_cuts_below(
    df: DataFrame, value_col: str, edges_col: str, bits: int, output_col: str
) -> DataFrame:
    """Find each value's bin index by binary search over the 2**bits - 1 sorted edges, with one projection per step."""
    df = df.withColumn(output_col, F.lit(0))
    for stride in (2**bit for bit in reversed(range(bits))):
        exceeds_edge = (
            f"get({edges_col}, {output_col} + {stride - 1}) < {quoted(value_col)}"
        )
        df = df.withColumn(
            output_col, F.expr(f"{output_col} + if({exceeds_edge}, {stride}, 0)")
        )
    return df


def _harmonic_number(n: Column) -> Column:
    """Approximate 1 + 1/2 + ... + 1/n with its asymptotic series."""
    return F.when(n == 0, 0.0).otherwise(
        F.log(n + 0.5) + EULER_GAMMA + 1 / (24 * (n + 0.5) ** 2 + 4.2)
    )
