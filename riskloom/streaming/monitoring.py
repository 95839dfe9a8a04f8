"""Streaming jobs that monitor data quality and model performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.grids import PERCENT_GRID
from riskloom.operators.curves import accumulate_cells, tally_cells
from riskloom.operators.manifest import MAX_MISSING_RATE
from riskloom.operators.profile import missing_by_column
from riskloom.plans.evaluation import filter_valid_scores
from riskloom.sources.tables import stream_table
from riskloom.streaming.drain import write_aggregate_snapshots
from riskloom.workspace import resolve_output_dir


def stream_missing_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the running missing rate of each loan column and flag columns that are too sparse for modelling."""
    missing_rates = missing_by_column(stream_table(spark, data_dir, "loan_book"))
    too_sparse = F.col("missing_rate") >= MAX_MISSING_RATE
    output_dir = resolve_output_dir(spark, "stream_missing_profile", out_dir)
    return write_aggregate_snapshots(
        missing_rates, output_dir, lambda df: df.withColumn("too_sparse", too_sparse)
    )


def stream_threshold_precision(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute running precision, recall and queue rate by model and threshold. The state is two sums per threshold."""

    def compute_metrics(cells: DataFrame) -> DataFrame:
        return accumulate_cells(cells, PERCENT_GRID, ["model"]).withColumnsRenamed(
            {
                "grid_no": "threshold_pct",
                "outcome_sum": "positive_ct",
                "mean_outcome": "precision",
                "outcome_share": "recall",
            }
        )

    scores = filter_valid_scores(stream_table(spark, data_dir, "model_scores"))
    cells = tally_cells(scores, "is_positive", "c1", PERCENT_GRID, ["model"])
    return write_aggregate_snapshots(
        cells,
        resolve_output_dir(spark, "stream_threshold_precision", out_dir),
        compute_metrics,
    )
