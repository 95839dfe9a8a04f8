"""Train/test splits, cross-validation folds and resampling.

Random values are derived from row keys, so results for a given seed are deterministic regardless of partitioning.
`key` must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import DEFAULT_SEED, random_bits, uniform
from riskloom.functions.numbers import ceil_percent, recode
from riskloom.operators.ordering import with_rank
from riskloom.workspace import materialize


def with_random_rank(
    df: DataFrame, key: str, seed: int, salt: str, by: Sequence[str] = ()
) -> DataFrame:
    """Apply `with_rank` in a pseudorandom order determined only by the seed, salt, group and key."""
    return with_rank(df, [random_bits(seed, salt, *by, key), key], by)


def bernoulli_split(
    df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an `is_train` flag, set independently for each row with probability `train_fraction`."""
    return df.withColumn(
        "is_train", uniform(seed, "bernoulli split", key) < train_fraction
    )


def exact_split(
    df: DataFrame, key: str, test_pct: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly `test_pct` percent of rows (rounded up) as `is_test`, and add `row_ct` and `test_ct`."""
    return (
        with_random_rank(df, key, seed, "exact split")
        .withColumn("test_ct", ceil_percent(F.col("row_ct"), test_pct))
        .withColumn("is_test", F.col("rank_no") <= F.col("test_ct"))
        .drop("rank_no")
    )


def stratified_split(
    df: DataFrame, key: str, label: str, train_pct: int = 70, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag exactly `train_pct` percent of each class (rounded up) as `is_train`, and add `class_ct` and `train_ct`."""
    return (
        with_random_rank(
            df.filter(F.col(label).isNotNull()),
            key,
            seed,
            "stratified split",
            by=[label],
        )
        .withColumnRenamed("row_ct", "class_ct")
        .withColumn("train_ct", ceil_percent(F.col("class_ct"), train_pct))
        .withColumn("is_train", F.col("rank_no") <= F.col("train_ct"))
        .drop("rank_no")
    )


def downsample(
    df: DataFrame,
    key: str,
    label: str,
    fractions: Mapping[Any, float],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample rows with the per-label probabilities in `fractions`. Rows with unlisted labels are dropped."""
    return df.filter(uniform(seed, "downsample", key) < recode(label, fractions, 0.0))


def inject_random_nulls(
    df: DataFrame,
    key: str,
    col_name: str,
    rate: float,
    condition: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set `col_name` to null completely at random in rows matching `condition`, and add an `is_blanked` flag."""
    is_sampled = uniform(seed, f"blank {col_name}", key) < rate
    flagged = df.withColumn(
        "is_blanked", is_sampled if condition is None else condition & is_sampled
    )
    return flagged.withColumn(col_name, F.when(~F.col("is_blanked"), F.col(col_name)))


def repeated_folds(
    df: DataFrame,
    key: str,
    fold_ct: int,
    repeat_ct: int = 1,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per input row and `repeat_no`, with its assigned `fold_no`. Both are 1-based.

    Fold sizes differ by at most one, within each class if `label` is given. Round-robin assignment starts at a random
    offset for each class, so remainder rows do not always end up in the first folds.
    """
    strata = ["repeat_no", *([label] if label else [])]
    repeated = df.withColumn(
        "repeat_no", F.explode(F.sequence(F.lit(1), F.lit(repeat_ct)))
    )
    fold_offset = F.pmod(random_bits(seed, "first fold", *strata), F.lit(fold_ct))
    return (
        with_random_rank(repeated, key, seed, "folds", by=strata)
        .withColumn(
            "fold_no", ((F.col("rank_no") + fold_offset) % fold_ct + 1).cast("int")
        )
        .drop("rank_no", "row_ct")
    )


def with_folds(
    df: DataFrame,
    key: str,
    fold_ct: int,
    repeat_ct: int = 1,
    label: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `folds` array with the row's fold in each repeat. Only keys are replicated and ranked, not full rows."""
    assignments = repeated_folds(
        df.select(key, *([label] if label else [])),
        key,
        fold_ct,
        repeat_ct,
        label,
        seed,
    )
    fold_exprs = [
        F.max(F.when(F.col("repeat_no") == i, F.col("fold_no")))
        for i in range(1, repeat_ct + 1)
    ]
    return df.join(
        assignments.groupBy(key).agg(F.array(*fold_exprs).alias("folds")), key
    )


def bootstrap_weights(
    df: DataFrame, key: str, trial_ct: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a `weight` per key and 1-based `trial`: the row's frequency in n draws with replacement.

    Each of the n rows samples one row number per trial, so the weights in a trial sum to exactly n.
    """
    ranked_keys = materialize(with_rank(df.select(key), [key]))
    draws = ranked_keys.withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(trial_ct)))
    )
    sampled_rank = (
        F.pmod(random_bits(seed, "bootstrap", "trial", "rank_no"), F.col("row_ct")) + 1
    )
    # Sampling is uniform, so there is no skew: each row is drawn about once per trial regardless of the data.
    grouped_draws = (
        draws.select(sampled_rank.alias("rank_no"), "trial")
        .repartition("rank_no")
        .groupBy("rank_no")
    )
    weights = F.expr(
        f"array({', '.join(f'count_if(trial = {trial})' for trial in range(1, trial_ct + 1))}) AS weights"
    )
    return (
        ranked_keys.join(grouped_draws.agg(weights), "rank_no", "left")
        .select(
            key, F.expr(f"posexplode(coalesce(weights, array_repeat(0L, {trial_ct})))")
        )
        .select(
            (F.col("pos") + 1).alias("trial"),
            key,
            F.col("col").cast("int").alias("weight"),
        )
    )
