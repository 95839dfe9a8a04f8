"""Streaming fraud scoring for card payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import finite, is_finite
from riskloom.models.trees import boosted_classifier, fit_model, predict
from riskloom.plans.resampling import on_first_day
from riskloom.sources.schemas import PAYMENT_FEATURES
from riskloom.sources.sinks import read_or_empty
from riskloom.sources.stores import SavedModel, load_model, save_model
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.drain import run_available_now
from riskloom.workspace import resolve_output_dir


def stream_fraud_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append a fraud score for each incoming payment, using a model that is trained and saved on the first run."""
    output_dir = resolve_output_dir(spark, "stream_fraud_scoring", out_dir)
    try:
        saved_model = load_model(spark, f"{output_dir}/model")
    except FileNotFoundError:
        train_fraud_model(
            read_table(spark, data_dir, "card_payments"), f"{output_dir}/model"
        )
        saved_model = load_model(spark, f"{output_dir}/model")
    scores = score_payments(stream_table(spark, data_dir, "card_payments"), saved_model)
    run_available_now(
        scores.writeStream.format("parquet").option("path", f"{output_dir}/scores"),
        output_dir,
    )
    return read_or_empty(spark, f"{output_dir}/scores", scores.schema)


def train_fraud_model(payments: DataFrame, path: str) -> None:
    """Fit and save a boosted tree classifier on the first day's labelled payments that have no missing features."""
    train_df = (
        _with_train_flag(payments)
        .filter("is_train")
        .select(
            F.col("payment_id").alias("key"),
            F.col("is_fraud").alias("label"),
            F.array(*PAYMENT_FEATURES).alias("features"),
        )
    )
    save_model(
        payments.sparkSession,
        fit_model(boosted_classifier(), train_df),
        PAYMENT_FEATURES,
        path,
    )


def score_payments(payments: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Score a batch or streaming DataFrame of payments. Rows with missing features are kept with a null score."""
    # Fill missing values with a placeholder only so that every row can go through the model; those scores are dropped.
    features = F.array(
        *[F.coalesce(finite(name), F.lit(0.0)) for name in saved_model.feature_names]
    )
    scored = predict(
        saved_model.model, _with_train_flag(payments).withColumn("features", features)
    )
    score = F.when(F.col("is_complete"), F.col("probabilities")[1])
    return scored.select(
        "payment_id",
        "is_train",
        score.alias("score"),
        (score > 0.5).cast("int").alias("predicted"),
    )


def _with_train_flag(payments: DataFrame) -> DataFrame:
    flagged_df = payments.withColumn("is_complete", is_finite(*PAYMENT_FEATURES))
    is_train = F.col("is_complete") & F.col("is_fraud").isin(0, 1) & on_first_day()
    return flagged_df.withColumn("is_train", F.coalesce(is_train, F.lit(False)))
