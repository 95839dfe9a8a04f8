"""Jobs that evaluate and compare binary classifiers using their scored cases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import is_finite
from riskloom.functions.numbers import recode
from riskloom.operators import metrics
from riskloom.operators.binned_metrics import estimate_ranking_metrics
from riskloom.operators.ordering import descending_key, top_k
from riskloom.operators.summaries import score_summary
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize

CLASS_CODES = {"c1": 1, "c2": 0}
RESAMPLE_KEY = ["model", "resample"]
SCORE_ARGS = {"label": "is_positive", "score": "c1"}
RANKING_ARGS = {**SCORE_ARGS, "key": "score_id"}

# Pairs of top ranks whose labels are flipped to negative. Pairs with equal rank sums have the same effect on AUC,
# but not on the AP score.
FLIPPED_RANKS = ((1, 20), (4, 17), (5, 6), (7, 14), (8, 13))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows with a known class and a finite score, and add a 0/1 `is_positive` label."""
    valid_scores = scores.filter(F.col("obs").isin(*CLASS_CODES) & is_finite("c1"))
    return valid_scores.withColumn("is_positive", recode("obs", CLASS_CODES))


def is_fold() -> Column:
    """Return a predicate that matches rows from cross-validation folds."""
    return F.col("resample").startswith("fold")


def precision_at_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cases within each model and resample, and compute the precision at each rank."""
    scores = _read_scores(spark, data_dir).select(
        "score_id", *RESAMPLE_KEY, "is_positive", "c1"
    )
    ranked = metrics.precision_at_rank(scores, **RANKING_ARGS, by=RESAMPLE_KEY)
    return ranked.select(
        "score_id", *RESAMPLE_KEY, "rank_no", "positive_ct", "precision"
    )


def ap_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision over all ranks per model and resample, rescaled so random is 50 and perfect is 100."""
    return metrics.mean_precision(
        _read_scores(spark, data_dir), **RANKING_ARGS, by=RESAMPLE_KEY
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensitivity and specificity at each distinct score threshold, per model and resample."""
    return metrics.roc_curve(
        _read_scores(spark, data_dir), **SCORE_ARGS, by=RESAMPLE_KEY
    )


def two_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, sensitivity, specificity and accuracy per model and resample."""
    scores = _read_scores(spark, data_dir).withColumn(
        "predicted", recode("pred", CLASS_CODES)
    )
    return metrics.two_class_summary(
        scores, **SCORE_ARGS, predicted="predicted", by=RESAMPLE_KEY
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC and mean precision over all its rows without sorting them."""
    return estimate_ranking_metrics(
        _read_scores(spark, data_dir), **RANKING_ARGS, by=["model"]
    )


def resample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's AUC and AP score across folds, and flag the best model for each metric."""
    fold_metrics = metrics.ranking_metrics(
        _read_scores(spark, data_dir).filter(is_fold()), **RANKING_ARGS, by=RESAMPLE_KEY
    )
    metric_values = fold_metrics.unpivot(
        "model", ["auc", "ap_score"], "metric", "value"
    )
    summary = score_summary(metric_values, "value", ["model", "metric"])
    model_rank = F.row_number().over(
        Window.partitionBy("metric").orderBy(F.bround("mean", 12).desc(), "model")
    )
    return summary.withColumn("is_best", model_rank == 1).withColumnsRenamed(
        {
            "value_ct": "fold_ct",
            "mean": "mean_score",
            "median": "median_score",
            "sd": "sd_score",
        }
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC and AP score on the deduplicated holdout cases scored by all models."""
    holdout = _read_holdout_scores(spark, data_dir)
    first_scores = holdout.groupBy("model", "case_id").agg(
        F.min("score_id").alias("score_id"),
        *[F.min_by(name, "score_id").alias(name) for name in SCORE_ARGS.values()],
    )
    # After deduplication, each case has at most one row per model, which bounds the window partition size.
    with_model_ct = first_scores.withColumn(
        "model_ct", F.count("*").over(Window.partitionBy("case_id"))
    )
    common_cases = with_model_ct.filter(
        F.col("model_ct") == holdout.agg(F.count_distinct("model")).scalar()
    )
    model_metrics = metrics.ranking_metrics(
        materialize(common_cases), **RANKING_ARGS, by=["model"]
    )
    return model_metrics.select(
        "model", F.col("row_ct").alias("case_ct"), "positive_ct", "auc", "ap_score"
    )


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout case and label at each rank between the AP-tuned and ROC-tuned models."""
    holdout = _read_holdout_scores(spark, data_dir)
    rankings = {
        metric: holdout.filter(F.col("model") == f"{metric}_tuned")
        for metric in ("ap", "roc")
    }
    comparison = metrics.side_by_side(rankings, "c1", "score_id", ["case_id", "obs"])
    return comparison.withColumn("same_obs", F.col("ap_obs") == F.col("roc_obs"))


def top_scored_cases(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` highest-scoring holdout cases per model, including unlabelled cases."""
    scores = read_table(spark, data_dir, "model_scores").filter(
        (F.col("resample") == "holdout") & is_finite("c1")
    )
    top_cases = top_k(scores, [descending_key("c1"), "score_id"], k, by=["model"])
    return top_cases.select("model", "rank_no", "score_id", "case_id", "obs", "c1")


def label_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how holdout AUC and AP score change when the labels at two top ranks are flipped to negative."""
    scenarios = {
        "none": (),
        **{f"{first}_{second}": (first, second) for first, second in FLIPPED_RANKS},
    }
    results = metrics.label_sensitivity(
        _read_holdout_scores(spark, data_dir),
        **RANKING_ARGS,
        scenarios=scenarios,
        by=["model"],
    )
    return results.select(
        "model",
        "scenario",
        F.col("flipped_ct").cast("int"),
        "positive_ct",
        "auc",
        "ap_score",
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_scores(spark, data_dir).filter(F.col("resample") == "holdout")
