"""Exact evaluation metrics. Each accepts grouping columns in `by`, so all models and folds are evaluated in one job.

Binary metrics take a 0/1 `label` column, where 1 is positive, and a non-missing `score` that is higher for
positives. Where order matters, ties are broken by ascending `key`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import column, typed_literal, group_key, quoted
from riskloom.functions.numbers import safe_ratio
from riskloom.operators.joins import Lookup
from riskloom.operators.ordering import (
    cumulative_sums_by_value,
    descending_key,
    running_totals,
    top_k,
    with_rank,
)

# Precision at a given rank: actual, best case (all positives first) and worst case (all positives last).
PRECISIONS = {
    "ap": "positive_ct / rank_no",
    "ap_best": "least(rank_no, total_positive_ct) / rank_no",
    "ap_worst": "greatest(rank_no - (total_rank_no - total_positive_ct), 0) / rank_no",
}
AP_SCORE = """
    CASE WHEN positive_ct IN (0, row_ct) THEN NULL
         WHEN ap < ap_random THEN 50 * ap / ap_random
         ELSE 50 + 50 * try_divide(ap - ap_random, ap_best - ap_random) END"""

# The Mann-Whitney statistic over one row per distinct score. Pair counts use doubles as they can overflow a long.
AUC_AGGREGATES = (
    "sum(own_positives) AS positive_ct",
    "sum(own_negatives) AS negative_ct",
    """try_divide(sum(own_negatives * (positives - own_positives / 2)),
                  double(sum(own_positives)) * sum(own_negatives)) AS auc""",
)


def precision_at_rank(
    df: DataFrame, label: str, score: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `rank_no` by descending score, the running `positive_ct`, their group totals, and `precision`."""
    ranked = running_totals(
        df,
        [descending_key(score), key],
        {"rank_no": "1", "positive_ct": quoted(label)},
        by,
    )
    return ranked.withColumn("precision", F.expr(PRECISIONS["ap"]))


def roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute sensitivity and specificity at each distinct score `threshold`. A rate is null if its class is empty."""
    return cumulative_sums_by_value(
        df, score, _class_count_exprs(label), by, from_top=True
    ).selectExpr(
        *map(quoted, by),
        f"{quoted(score)} AS threshold",
        "positives AS true_positive_ct",
        "negatives AS false_positive_ct",
        "try_divide(positives, total_positives) AS sensitivity",
        "try_divide(total_negatives - negatives, total_negatives) AS specificity",
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Compute class counts and `auc`, the fraction of concordant positive-negative pairs, counting ties as half.

    `frequency` names an optional column of frequency weights (the number of observations per row).
    """
    counts_by_score = cumulative_sums_by_value(
        df, score, _class_count_exprs(label, frequency), by, from_top=True
    )
    return counts_by_score.groupBy(*by).agg(*map(F.expr, AUC_AGGREGATES))


def two_class_summary(
    df: DataFrame, label: str, score: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `roc_auc`, plus sensitivity, specificity and accuracy over the rows that have a 0/1 prediction."""
    is_correct = f"int({quoted(predicted)} = {quoted(label)})"
    rates = df.groupBy(*by).agg(
        F.expr(f"avg({is_correct}) FILTER (WHERE {quoted(label)} = 1) AS sensitivity"),
        F.expr(f"avg({is_correct}) FILTER (WHERE {quoted(label)} = 0) AS specificity"),
        F.expr(f"avg({is_correct}) AS accuracy"),
    )
    aucs, rates = (
        metrics_df.withColumn("_group", group_key(by))
        for metrics_df in (roc_auc(df, label, score, by), rates)
    )
    return aucs.join(rates.drop(*by), "_group").drop("_group")


def mean_precision(
    df: DataFrame, label: str, score: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_ct`, `positive_ct` and the mean precision over all ranks.

    `ap` averages precision over every rank, not just the ranks of positives, so it rewards high precision at the
    top. `ap_best` and `ap_worst` are its bounds, and `ap_random` is the random baseline. `ap_score` rescales it so
    that the baseline is 50 and a perfect ranking is 100, and is null for single-class groups.
    """
    sums = (
        precision_at_rank(df.select(*by, label, score, key), label, score, key, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_ct"),
            F.sum(label).alias("positive_ct"),
            *_sum_exprs(PRECISIONS),
        )
    )
    return _with_ap_score(sums)


def ranking_metrics(
    df: DataFrame, label: str, score: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `roc_auc` and `mean_precision` metrics with a single sort."""
    ranked = precision_at_rank(df.select(*by, label, score, key), label, score, key, by)
    return _summarise_ranks(ranked, label, score, by)


def accuracy(
    df: DataFrame, label: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `accuracy` and the majority-class baseline `majority_share` for any number of classes."""
    class_counts = df.groupBy(*by, label).agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col(predicted) == F.col(label)).alias("_right"),
    )
    return class_counts.groupBy(*by).agg(
        F.expr("sum(_right) / sum(_rows) AS accuracy"),
        F.expr("max(_rows) / sum(_rows) AS majority_share"),
    )


def regression_metrics(
    df: DataFrame, label: str, predicted: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_ct`, `rmse`, `mae` and `r2`. R-squared is null when the label is constant."""
    error = F.col(label) - column(predicted)
    mse = F.avg(error * error)
    return df.groupBy(*by).agg(
        F.count("*").alias("row_ct"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min(label) < F.max(label), 1 - safe_ratio(mse, F.var_pop(label))
        ).alias("r2"),
    )


def label_sensitivity(
    df: DataFrame,
    label: str,
    score: str,
    key: str,
    scenarios: Mapping[str, Sequence[int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `ranking_metrics` and `flipped_ct` per `scenario`, after setting the labels at its ranks to 0.

    Rows are ranked once. Each scenario then subtracts its flipped positives from the running counts.
    """
    scored = df.select(*by, label, score, key)
    max_rank = max((rank for ranks in scenarios.values() for rank in ranks), default=1)
    top_by_group = top_k(scored, [descending_key(score), key], max_rank, by).groupBy(
        group_key(by).alias("_group")
    )
    top_positives = top_by_group.agg(
        F.collect_list(F.when(F.col(label) == 1, F.col("rank_no"))).alias(
            "positive_ranks"
        )
    )
    scenario_map = typed_literal(
        {name: list(ranks) for name, ranks in scenarios.items()},
        "map<string, array<int>>",
    )
    flips = top_positives.select(
        "*", F.explode(scenario_map).alias("scenario", "ranks")
    ).selectExpr(
        "_group", "scenario", "array_intersect(ranks, positive_ranks) AS flipped"
    )

    flip_indices = range(max(map(len, scenarios.values())))
    running_flips_sql = " + ".join(
        [
            "0",
            *[f"if(get(flipped, {index}) <= rank_no, 1, 0)" for index in flip_indices],
        ]
    )
    ranked = precision_at_rank(scored, label, score, key, by).withColumn(
        "_group", group_key(by)
    )
    relabelled = (
        Lookup.of(flips)
        .join(ranked, ["_group"])
        .withColumns(
            {
                label: F.expr(
                    f"if(array_contains(flipped, rank_no), 0, {quoted(label)})"
                ),
                "positive_ct": F.expr(f"positive_ct - ({running_flips_sql})"),
                "total_positive_ct": F.expr("total_positive_ct - size(flipped)"),
                "flipped_ct": F.size("flipped"),
            }
        )
    )
    return _summarise_ranks(relabelled, label, score, [*by, "scenario", "flipped_ct"])


def side_by_side(
    rankings: Mapping[str, DataFrame], score: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """Full outer join the rankings on `rank_no`, prefixing the selected `columns` with each ranking's name."""
    ranked_dfs = [
        with_rank(df, [descending_key(score), key]).select(
            "rank_no",
            *[F.col(col_name).alias(f"{name}_{col_name}") for col_name in columns],
        )
        for name, df in rankings.items()
    ]
    return reduce(lambda left, right: left.join(right, "rank_no", "full"), ranked_dfs)


def _class_count_exprs(label: str, frequency: str | None = None) -> dict[str, str]:
    weight = quoted(frequency) if frequency else "1"
    return {
        "positives": f"{weight} * {quoted(label)}",
        "negatives": f"{weight} * (1 - {quoted(label)})",
    }


def _sum_exprs(measures: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items()]


def _summarise_ranks(
    ranked: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    class_exprs = {
        f"own_{name}": expr for name, expr in _class_count_exprs(label).items()
    }
    sums_by_score = ranked.groupBy(*by, score).agg(
        F.max("positive_ct").alias("positives"), *_sum_exprs(class_exprs | PRECISIONS)
    )
    total_exprs = {"row_ct": "own_positives + own_negatives"} | {
        name: name for name in PRECISIONS
    }
    return _with_ap_score(
        sums_by_score.groupBy(*by).agg(
            *map(F.expr, AUC_AGGREGATES), *_sum_exprs(total_exprs)
        )
    )


def _with_ap_score(sums: DataFrame) -> DataFrame:
    means = {name: F.expr(f"{name} / row_ct") for name in PRECISIONS} | {
        "ap_random": F.expr("positive_ct / row_ct")
    }
    return sums.withColumns(means).withColumn("ap_score", F.expr(AP_SCORE))
