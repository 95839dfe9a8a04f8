"""Two-stage feature screening for any table: confirm its manifest, then rank its columns by importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.screening import Screening, ScreeningSettings, screen_columns
from riskloom.operators import manifest as mf
from riskloom.operators.features import FeatureSettings, FeatureTable
from riskloom.operators.relational import with_row_key
from riskloom.sources.delimited import check_key, read_any
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.sinks import write_snapshot
from riskloom.sources.stores import (
    load_manifests,
    save_findings,
    save_manifests,
    save_model,
)
from riskloom.sources.tables import as_struct, literal_table
from riskloom.workspace import materialize, resolve_output_dir

ROW_KEY = "_row_key"


def confirm_manifests(df: DataFrame, edits: DataFrame, output_dir: str) -> DataFrame:
    """Infer, edit, validate and save each project's manifest.

    Writes `manifests` and `findings` under `output_dir` and returns all saved manifests.
    """
    manifests = materialize(
        mf.apply_edits(mf.infer_manifest(df, count_text=False), edits)
    )
    findings = materialize(mf.validate_manifests(df, manifests))
    save_findings(manifests, findings, f"{output_dir}/findings")
    save_manifests(mf.with_validity(manifests, findings), f"{output_dir}/manifests")
    return load_manifests(df.sparkSession, f"{output_dir}/manifests")


def screen_and_save(
    df: DataFrame,
    key: str,
    stage_one_dir: str,
    project: str,
    settings: ScreeningSettings,
    out_dir: str | None,
) -> Screening:
    """Screen columns using a project's saved manifest.

    Saves a new version of the model, encoder and enriched manifest in the project's output directory.
    """
    spark = df.sparkSession
    project_dir = f"{resolve_output_dir(spark, 'screening', out_dir)}/{project}"
    result = screen_columns(
        df, load_manifests(spark, f"{stage_one_dir}/manifests", project), key, settings
    )
    write_snapshot(dropped_count(result.features), f"{project_dir}/dropped_rows")
    save_model(spark, result.model, result.features.encoder, f"{project_dir}/model")
    return Screening(
        result.features,
        result.model,
        result.fit_ct,
        write_snapshot(result.report, f"{project_dir}/manifest"),
    )


def dropped_count(features: FeatureTable) -> DataFrame:
    """Return a single-row DataFrame with the number of rows dropped for missing values."""
    return literal_table(
        features.inputs.sparkSession, [(features.dropped_ct,)], "dropped_ct bigint"
    )


def confirm_file(
    spark: SparkSession,
    path: str,
    edits_path: str,
    out_dir: str,
    file_format: str | None = None,
) -> DataFrame:
    """Run stage one on a user-supplied file or table: infer, edit, validate and save each project's manifest.

    `edits_path` must point to a file with the `manifest_edits` schema.
    """
    edits = read_any(spark, edits_path).to(as_struct(TABLE_SCHEMAS["manifest_edits"]))
    return confirm_manifests(
        read_any(spark, path, file_format), edits, out_dir.rstrip("/")
    )


def screen_file(
    spark: SparkSession,
    path: str,
    stage_one_dir: str,
    project: str,
    out_dir: str | None = None,
    file_format: str | None = None,
    key: str | None = None,
    max_missing: float = mf.MAX_MISSING_RATE,
    min_variance: float = 0.0,
    classifier_tree_ct: int = 70,
    test_pct: int = 25,
) -> DataFrame:
    """Run stage two on a user-supplied file or table: fit a random forest using the saved manifest and rank columns.

    `score` is the model's AUC, accuracy or holdout RMSE, depending on the label's role. Without a `key` column, each
    row gets a surrogate key, and the train/test split depends on how the file is read.
    """
    df = read_any(spark, path, file_format)
    if key:
        check_key(df, key)
    settings = ScreeningSettings(
        FeatureSettings(max_missing, min_variance), classifier_tree_ct, test_pct
    )
    keyed_df = df if key else with_row_key(df, ROW_KEY)
    result = screen_and_save(
        keyed_df, key or ROW_KEY, stage_one_dir, project, settings, out_dir
    )
    report_columns = result.report.columns[
        : result.report.columns.index("importance") + 1
    ]
    (score_column,) = {"auc_score", "accuracy", "rmse"} & set(result.report.columns)
    fit_ct = F.lit(result.fit_ct).cast("bigint").alias("fit_ct")
    return result.report.select(
        F.lit(project).alias("project"),
        *report_columns,
        fit_ct,
        F.col(score_column).alias("score"),
    )
