"""Column manifests, which define each column's treatment and its role in a model.

A manifest is inferred from the data, edited per project, validated, and then used to build features. It is a
small DataFrame with one row per project and column, and all projects are processed together. The rules only need
scalar statistics per column, so these are collected to the driver and embedded in the query plan as literals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.columns import column, columns_of_type, typed_literal
from riskloom.operators.limits import collect_at_most
from riskloom.operators.profile import (
    column_profile,
    describe_schema,
    distinct_lower_bounds,
    missing_by_column,
)
from riskloom.operators.relational import is_complete

# Treatment and role values as entered by users.
TEXT = "text"
NUMERIC = "numeric"
CATEGORICAL = "categorical"
IGNORE = "Ignore"
PREDICTOR = "Predictor"
IDENTIFIER = "IDColumnIgnore"
REGRESSION_LABEL = "LabelRegress"
BINARY_LABEL = "LabelBinary"
MULTICLASS_LABEL = "LabelMultiClass"
LABEL_ROLES = (REGRESSION_LABEL, BINARY_LABEL, MULTICLASS_LABEL)

# Recommended encodings for high- and low-cardinality categorical predictors, and for all other columns.
MANY_LEVELS_ENCODING = "group by risk/size"
FEW_LEVELS_ENCODING = "binarize"
NO_ENCODING = "ignore treatment"

MAX_CATEGORY_LEVELS = 1000
MAX_INDICATOR_LEVELS = 10
MAX_USUAL_CLASSES = 100
MAX_MISSING_RATE = 0.2
MAX_COLUMNS = 100_000
MAX_PREDICTOR_SETS = 10_000


class ManifestError(ValueError):
    """Raised when a manifest cannot be used to build a model."""


def infer_manifest(
    df: DataFrame,
    id_suffix: str = "_id",
    max_levels: int = MAX_CATEGORY_LEVELS,
    count_text: bool = True,
) -> DataFrame:
    """Infer a treatment and role for every column. Labels are never inferred, and free text is ignored by default.

    An exact distinct count of free text shuffles all of it. If `count_text` is false, a column whose cardinality
    lower bound exceeds `max_levels` reports that bound as its `distinct_ct`; treatment and role are unaffected.
    """
    string_columns = columns_of_type(df, StringType)
    lower_bounds = (
        {}
        if count_text
        else _collect_column_stats(
            distinct_lower_bounds, "distinct_ct", df, string_columns
        )
    )
    columns_to_count = [
        name for name in string_columns if lower_bounds.get(name, 0) <= max_levels
    ]
    level_ct = _lookup_by_column_name(
        lower_bounds
        | _collect_column_stats(column_profile, "distinct_ct", df, columns_to_count),
        "bigint",
    )

    name = F.col("column_name")
    treatment = (
        F.when(name.isin(columns_of_type(df, NumericType)), NUMERIC)
        .when(level_ct > max_levels, TEXT)
        .when(level_ct != 1, CATEGORICAL)
        .otherwise(IGNORE)
    )
    role = (
        F.when((F.col("data_type") == "timestamp") | (treatment == TEXT), IGNORE)
        .when(name.endswith(id_suffix), IDENTIFIER)
        .otherwise(PREDICTOR)
    )
    return describe_schema(df).select(
        name,
        "data_type",
        level_ct.alias("distinct_ct"),
        treatment.alias("treatment"),
        role.alias("role"),
    )


def apply_edits(inferred: DataFrame, edits: DataFrame) -> DataFrame:
    """Build one manifest per project in `edits`, adding the user's `encoding` and an `is_edited` flag.

    Treatment, role and encoding each take the non-null edit with the highest `edit_id`. Edits to unknown columns
    are ignored.
    """
    inferred_rows = [
        row.asDict() for row in collect_at_most(inferred, MAX_COLUMNS, "columns")
    ]
    fields = ("treatment", "role", "encoding")
    latest_edit_exprs = [
        f"max_by({field}, edit_id) FILTER (WHERE {field} IS NOT NULL) AS {field}"
        for field in fields
    ]
    is_known_column = F.col("column_name").isin(
        [row["column_name"] for row in inferred_rows]
    )
    return (
        edits.groupBy("project", "column_name")
        .agg(F.expr(f"struct({', '.join(latest_edit_exprs)}) AS edit"))
        .groupBy("project")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(is_known_column, F.struct("column_name", "edit")))
            ).alias("edits")
        )
        .select(
            "*",
            F.inline(
                typed_literal(inferred_rows, f"array<{inferred.schema.simpleString()}>")
            ),
        )
        .withColumn("edit", F.expr("edits[column_name]"))
        .selectExpr(
            "project",
            "column_name",
            "data_type",
            "coalesce(edit.treatment, treatment) AS treatment",
            "coalesce(edit.role, role) AS role",
            "edit.encoding",
            "coalesce(edit.treatment != treatment OR edit.role != role, false) AS is_edited",
        )
    )


def validate_manifests(df: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each project's `finding` rows with `severity` and `found_ct`. Projects that pass every check have none."""
    is_label = F.col("role").isin(*LABEL_ROLES)
    is_continuous_label = (F.col("role") == REGRESSION_LABEL) & F.col(
        "column_name"
    ).isin(columns_of_type(df, NumericType))
    project_stats = (
        _with_distinct_counts(df, manifests, is_label & ~is_continuous_label)
        .groupBy("project")
        .agg(
            F.expr(f"count_if(role = '{PREDICTOR}') AS predictor_ct"),
            F.expr("count_if(treatment = '' OR role = '') AS blank_ct"),
            F.count_if(is_label).alias("label_ct"),
            F.when(
                F.count_if(is_label) == 1, F.max(F.when(is_label, F.col("role")))
            ).alias("sole_label"),
            F.bool_or(is_continuous_label).alias("is_measure"),
            F.max("distinct_ct").alias("class_ct"),
        )
    )
    rules = [
        "'no_predictor', 'error', predictor_ct, predictor_ct = 0",
        "'blank_cell', 'error', blank_ct, blank_ct > 0",
        "'no_label', 'error', label_ct, label_ct = 0",
        "'several_labels', 'error', label_ct, label_ct > 1",
        f"'label_not_numeric', 'error', class_ct, sole_label = '{REGRESSION_LABEL}' AND NOT is_measure",
        f"'label_not_binary', 'error', class_ct, sole_label = '{BINARY_LABEL}' AND class_ct != 2",
        f"'many_classes', 'notice', class_ct, sole_label = '{MULTICLASS_LABEL}' AND class_ct > {MAX_USUAL_CLASSES}",
    ]
    checks = f"stack({len(rules)}, {', '.join(rules)}) AS (finding, severity, found_ct, holds)"
    return project_stats.selectExpr("project", checks).filter("holds").drop("holds")


def with_validity(manifests: DataFrame, findings: DataFrame) -> DataFrame:
    """Add `is_valid`, which is true for projects without errors."""
    invalid_projects = (
        findings.filter("severity = 'error'")
        .selectExpr("project", "false AS is_valid")
        .distinct()
    )
    return manifests.join(invalid_projects, "project", "left").fillna(
        True, ["is_valid"]
    )


def require_valid(df: DataFrame, manifest: DataFrame) -> None:
    """Validate a single project's manifest against `df` and raise `ManifestError` if it has errors."""
    errors = validate_manifests(df, manifest).filter("severity = 'error'")
    if error_codes := sorted(row.finding for row in errors.collect()):
        raise ManifestError(f"The manifest has errors: {', '.join(error_codes)}.")


def report_manifests(df: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add missing rates, distinct counts and a `recommended` encoding, which is the default for `encoding`."""
    is_categorical = (F.col("role") == PREDICTOR) & (F.col("treatment") == CATEGORICAL)
    recommended = (
        F.when(~is_categorical, NO_ENCODING)
        .when(F.col("distinct_ct") > MAX_INDICATOR_LEVELS, MANY_LEVELS_ENCODING)
        .otherwise(FEW_LEVELS_ENCODING)
    )
    return _with_distinct_counts(df, manifests, is_categorical).select(
        "project",
        "column_name",
        "treatment",
        "role",
        F.when(F.col("role").isin(PREDICTOR, *LABEL_ROLES), _missing_rate(df)).alias(
            "missing_rate"
        ),
        "distinct_ct",
        recommended.alias("recommended"),
        F.coalesce("encoding", recommended).alias("encoding"),
    )


def select_predictors(
    df: DataFrame, manifests: DataFrame, max_missing_rate: float = MAX_MISSING_RATE
) -> DataFrame:
    """Return numeric and categorical predictors, with `is_kept` true if the rounded missing rate is below the limit."""
    predictors = manifests.filter(
        (F.col("role") == PREDICTOR) & F.col("treatment").isin(NUMERIC, CATEGORICAL)
    )
    missing_rates = predictors.select(
        "project", "column_name", _missing_rate(df).alias("missing_rate")
    )
    return missing_rates.withColumn("is_kept", F.col("missing_rate") < max_missing_rate)


def with_complete_counts(df: DataFrame, selection: DataFrame) -> DataFrame:
    """Add complete and incomplete row counts for each project's selected predictors, using a single scan."""
    selected_columns = F.expr(
        "sort_array(collect_list(if(is_kept, column_name, NULL)) OVER (PARTITION BY project))"
    )
    projects = selection.withColumn("kept", selected_columns)
    predictor_sets = [
        row.kept
        for row in collect_at_most(
            projects.select("kept").distinct(), MAX_PREDICTOR_SETS, "selections"
        )
    ]
    row_ct, *complete_cts = df.agg(
        F.count("*"), *[F.count_if(is_complete(df, names)) for names in predictor_sets]
    ).first()
    set_index = (
        F.array_position(
            typed_literal(predictor_sets, "array<array<string>>"), F.col("kept")
        )
        - 1
    )
    complete_ct = typed_literal(complete_cts, "array<bigint>")[set_index]
    return projects.withColumns(
        {"complete_ct": complete_ct, "dropped_ct": row_ct - complete_ct}
    ).drop("kept")


def _collect_column_stats(
    profile_fn: Callable[[DataFrame], DataFrame],
    statistic: str,
    df: DataFrame,
    columns: Sequence[str],
) -> dict[str, Any]:
    return (
        dict(
            profile_fn(df.select(*map(column, columns)))
            .select("column_name", statistic)
            .collect()
        )
        if columns
        else {}
    )


def _lookup_by_column_name(values: dict[str, Any], value_type: str) -> Column:
    return typed_literal(values, f"map<string, {value_type}>")[F.col("column_name")]


def _missing_rate(df: DataFrame) -> Column:
    return _lookup_by_column_name(
        _collect_column_stats(missing_by_column, "missing_rate", df, df.columns),
        "double",
    )


def _with_distinct_counts(
    df: DataFrame, manifests: DataFrame, condition: Column
) -> DataFrame:
    """Add `distinct_ct` only for manifest rows matching `condition`, since exact counts require a shuffle."""
    columns = (
        manifests.filter(condition & F.col("column_name").isin(df.columns))
        .agg(F.collect_set("column_name"))
        .first()[0]
    )
    counts = _collect_column_stats(column_profile, "distinct_ct", df, sorted(columns))
    return manifests.withColumn(
        "distinct_ct", F.when(condition, _lookup_by_column_name(counts, "bigint"))
    )
