"""Jobs that prepare the loan book for modelling and build features from per-project manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskloom.functions.columns import finite
from riskloom.functions.dates import years_since
from riskloom.functions.numbers import IncomeTier, monthly_cash_flow, recode, safe_ratio
from riskloom.operators import manifest as mf
from riskloom.operators.features import FeatureTable, build_features
from riskloom.operators.impute import fill_missing
from riskloom.operators.relational import map_columns
from riskloom.operators.text import fit_vocabularies, frequent_grams, tfidf
from riskloom.plans.projects import confirm_manifests, dropped_count
from riskloom.sources.sinks import write_snapshot, write_table
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize, resolve_output_dir

KEY = "loan_id"
TEXT_COLUMNS = ["description", "emp_title"]
MODELLED_TERM = " 36 months"
ISSUE_YEAR = 2014
RETURNS_PROJECT = "returns"

# Ordinal encodings for grade and employment length, with a fallback code for unrecognised values.
GRADE_CODES = {grade: code for code, grade in enumerate("ABCDEFG", start=1)}
TENURE_CODES = {
    "< 1 year": 0,
    "1 year": 1,
    **{f"{years} years": years for years in range(2, 10)},
    "10+ years": 15,
}
UNKNOWN_CODE = -10

# Sentinels for missing credit data. They lie outside each column's range so that tree models can split on them.
SENTINELS = {
    "bc_util": -1000.0,
    "bc_open_to_buy": -1000.0,
    "num_tl_120dpd_2m": 0.0,
    "percent_bc_gt_75": -100.0,
    "revol_util": -100.0,
}
NO_EVENT_MONTHS = 3000.0
UNKNOWN_CASH_FLOW = -10000.0

# After-tax fraction of annual income, by income tier.
INCOME_TIERS = (
    IncomeTier(25_000, 0.97, inclusive=True),
    IncomeTier(50_000, 0.92),
    IncomeTier(100_000, 0.88),
    IncomeTier(200_000, 0.82),
    IncomeTier(500_000, 0.72),
    IncomeTier(float("inf"), 0.69),
)


def prepare_loans(book: DataFrame) -> DataFrame:
    """Filter to 36-month loans, encode ordinal columns, impute sentinel values and add derived features.

    The derived features are free cash flow, the ratio of installment to free cash flow, and credit age.
    """
    loans = map_columns(book.filter(F.col("term") == MODELLED_TERM), DoubleType, finite)
    no_event_fills = {
        name: NO_EVENT_MONTHS for name in book.columns if name.startswith("mths_since_")
    }
    cash_flow = F.when(F.col("annual_inc").isNull(), UNKNOWN_CASH_FLOW).otherwise(
        monthly_cash_flow("annual_inc", "dti", INCOME_TIERS)
    )
    return fill_missing(loans, SENTINELS | no_event_fills).withColumns(
        {
            "grade": recode("grade", GRADE_CODES, UNKNOWN_CODE),
            "emp_length": recode("emp_length", TENURE_CODES, UNKNOWN_CODE),
            "free_cash_flow": cash_flow,
            "installment_to_fcf": safe_ratio("installment", cash_flow),
            "credit_age": years_since("earliest_cr_line", ISSUE_YEAR),
        }
    )


def loan_book_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book and prepare it for modelling."""
    return prepare_loans(read_table(spark, data_dir, "loan_book"))


def manifest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a treatment and role for each column of the prepared loans."""
    return mf.infer_manifest(loan_book_prepared(spark, data_dir))


def manifest_confirmed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run screening stage one: prepare the loans, then infer, edit, validate and save each project's manifest.

    Writes `prepared`, `findings` and `manifests` to the output directory as input for stage two. Rerunning with the
    same directory overwrites the prepared loans, and the manifest and findings of each project that has edits.
    """
    output_dir = resolve_output_dir(spark, "manifest_confirmed", out_dir)
    loans = write_snapshot(
        loan_book_prepared(spark, data_dir), f"{output_dir}/prepared"
    )
    return confirm_manifests(
        loans, read_table(spark, data_dir, "manifest_edits"), output_dir
    ).drop("encoding")


def manifest_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each project's edited manifest and return all errors and notices."""
    loans = loan_book_prepared(spark, data_dir)
    return mf.validate_manifests(loans, _build_edited_manifests(spark, data_dir, loans))


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's manifest with missing rates, cardinalities and a recommended categorical encoding."""
    loans = loan_book_prepared(spark, data_dir)
    return mf.report_manifests(loans, _build_edited_manifests(spark, data_dir, loans))


def predictor_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each project's usable predictors and count the loans dropped for missing values."""
    loans = loan_book_prepared(spark, data_dir)
    return mf.with_complete_counts(
        loans,
        mf.select_predictors(loans, _build_edited_manifests(spark, data_dir, loans)),
    )


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's 100 most frequent unigrams and bigrams within the document frequency bounds."""
    return frequent_grams(loan_book_prepared(spark, data_dir), TEXT_COLUMNS).drop("idf")


def text_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF features for each text column."""
    loans = loan_book_prepared(spark, data_dir)
    return tfidf(loans, KEY, fit_vocabularies(loans, TEXT_COLUMNS))


def build_project_features(
    spark: SparkSession, data_dir: str, project: str = RETURNS_PROJECT
) -> FeatureTable:
    """Encode the prepared loans using the given project's manifest."""
    loans = loan_book_prepared(spark, data_dir)
    return build_features(
        loans,
        _build_edited_manifests(spark, data_dir, loans).filter(
            F.col("project") == project
        ),
        KEY,
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    project: str = RETURNS_PROJECT,
) -> DataFrame:
    """Write and return a project's feature matrix in sparse long format. Only the written table includes the label."""
    output_dir = resolve_output_dir(spark, "feature_matrix", out_dir)
    features = build_project_features(spark, data_dir, project)
    dropped_count(features).write.parquet(f"{output_dir}/dropped_rows")
    return write_table(features.entries(), f"{output_dir}/features").drop("label")


def _build_edited_manifests(
    spark: SparkSession, data_dir: str, loans: DataFrame
) -> DataFrame:
    inferred_manifest = mf.infer_manifest(loans, count_text=False)
    return materialize(
        mf.apply_edits(inferred_manifest, read_table(spark, data_dir, "manifest_edits"))
    )
