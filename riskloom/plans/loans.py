"""Jobs that load, clean and explore loan tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, NumericType

from riskloom.functions.columns import columns_of_type, is_finite
from riskloom.functions.numbers import bin_values
from riskloom.functions.strings import clean_text, is_malformed_number, to_number
from riskloom.models.trees import feature_importances, forest_regressor, training_set
from riskloom.operators import encode, metrics, profile, relational, summaries
from riskloom.operators.impute import fill_missing, fit_modes
from riskloom.operators.ordering import descending_key, nulls_last, with_rank
from riskloom.operators.scale import Scaler, drop_low_variance, scaled_variances
from riskloom.sources.delimited import check_key, read_csv
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.sinks import write_reports
from riskloom.sources.tables import literal_table, read_table
from riskloom.workspace import materialize, resolve_output_dir

logger = logging.getLogger(__name__)

CATEGORIES = ["grade", "blade"]
AMOUNTS = ["loan_amount", "annual_inc"]
MEASURES = [*AMOUNTS, "int_rate", "installment", "total_rev_hi_lim", "tot_hi_cred_lim"]

# Bin edges and labels for the revolving credit limit, and the blade-to-rate lookup.
LIMIT_EDGES = (3000, 20000)
LIMIT_LABELS = ("low", "medium", "high")
BLADE_RATES = {"e": 1000, "w": 5000, "r": 12000}

STRICT_VARIANCE = 0.001


def parse_extract(raw_df: DataFrame) -> DataFrame:
    """Clean a loan extract's string columns and parse its amounts. Malformed amounts become null."""
    return relational.clean_strings(raw_df).withColumns(
        {name: to_number(name) for name in AMOUNTS}
    )


def clean_extract(raw_df: DataFrame) -> DataFrame:
    """Parse a loan extract, impute the installment and revolving limit with their modes, and bin that limit."""
    loans = relational.nan_to_null(parse_extract(raw_df.drop("tot_cur_bal")))
    loans = fill_missing(loans, fit_modes(loans, ["installment", "total_rev_hi_lim"]))
    return loans.withColumns(
        {
            "tot_hi_cred_lim": F.col("tot_hi_cred_lim").cast("double"),
            "rev_limit_bin": bin_values("total_rev_hi_lim", LIMIT_EDGES, LIMIT_LABELS),
        }
    )


def write_clean_extract(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the cleaned table and the counts of malformed amounts, then return the stored table."""
    unparsed_counts = raw_df.agg(
        *[
            F.count_if(is_malformed_number(clean_text(name))).alias(name)
            for name in AMOUNTS
        ]
    )
    reports = {
        "cleaned": lambda: clean_extract(raw_df),
        "unparsed_amounts": lambda: unparsed_counts,
    }
    write_reports(raw_df.sparkSession, output_dir, reports)
    reader = raw_df.sparkSession.read
    logger.info(
        "Unparsed amounts: %s",
        reader.parquet(f"{output_dir}/unparsed_amounts").first().asDict(),
    )
    return reader.parquet(f"{output_dir}/cleaned")


def loan_extract_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw loan extract and write it."""
    return write_clean_extract(
        _read_extract(spark, data_dir),
        resolve_output_dir(spark, "loan_extract_clean", out_dir),
    )


def loan_explore(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Clean a loan extract, write profiling reports, and rank its features by importance for predicting net return.

    If `csv_path` is set, the extract is read from CSV files, in which rows sharing a loan ID must be exact duplicates.
    """
    raw_df = (
        _read_extract(spark, data_dir)
        if csv_path is None
        else read_csv(spark, csv_path, TABLE_SCHEMAS["loan_extract"])
    )
    if csv_path is not None:
        check_key(raw_df.distinct(), "loan_id")
    output_dir = resolve_output_dir(spark, "loan_explore", out_dir)
    loans = write_clean_extract(raw_df, output_dir)
    parsed_df = parse_extract(raw_df)
    reports = {
        "importances": lambda: _net_return_importances(loans),
        "columns": lambda: profile.column_profile(parsed_df),
        "modes": lambda: profile.column_modes(parsed_df, parsed_df.columns),
        "grade_means": lambda: _grade_means(loans),
        "grade_blade_crosstab": lambda: summaries.crosstab(loans, *CATEGORIES),
        "amount_box_stats": lambda: summaries.box_stats(
            loans, "loan_amount", ["grade"]
        ),
        "amount_histogram": lambda: summaries.histogram(
            loans, "loan_amount", ["grade"]
        ),
        "correlations": lambda: profile.correlation_matrix(
            loans, [*MEASURES, "net_return"]
        ),
    }
    write_reports(spark, output_dir, reports)
    return spark.read.parquet(f"{output_dir}/importances")


def loan_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount values in the extract that would fail a strict numeric cast."""
    long_df = relational.stack_columns(
        _read_extract(spark, data_dir),
        ["loan_id"],
        [*AMOUNTS, "tot_cur_bal"],
        "raw_value",
    )
    malformed_df = long_df.filter(is_malformed_number(clean_text("raw_value")))
    return malformed_df.groupBy(*long_df.columns).agg(F.count("*").alias("row_ct"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and exact distinct count of each loan book column."""
    return profile.column_profile(_read_loan_book(spark, data_dir))


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for the loan book without shuffling its values."""
    return profile.sketch_profile(_read_loan_book(spark, data_dir))


def missing_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values for each loan."""
    book = _read_loan_book(spark, data_dir)
    missing_counts = book.select(
        "loan_id", profile.count_missing_in_row(book).alias("missing_ct")
    )
    return missing_counts.withColumn("is_complete", F.col("missing_ct") == 0)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each numeric measure in the extract."""
    loans = relational.cast_by_type(
        _read_extract(spark, data_dir).drop("loan_id"), NumericType, "double"
    )
    return profile.column_modes(loans, columns_of_type(loans, DoubleType))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between the loan book's measures."""
    book = _read_loan_book(spark, data_dir)
    return profile.correlation_matrix(book, columns_of_type(book, DoubleType))


def variance_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the numeric loan book columns whose min-max scaled variance exceeds the feature selection thresholds."""
    book = _read_loan_book(spark, data_dir)
    variance = F.coalesce("scaled_variance", F.lit(0.0))
    return scaled_variances(
        book, columns_of_type(book, IntegerType, DoubleType)
    ).withColumns(
        {"is_kept": variance > 0, "is_kept_strict": variance > STRICT_VARIANCE}
    )


def filter_preview(
    spark: SparkSession, data_dir: str, grade: str = "B", min_rate: float = 0.1
) -> DataFrame:
    """Return the first five raw loans of `grade` with a rate of at least `min_rate`, plus the total match count."""
    predicate = (
        (F.col("grade") == grade)
        & (F.col("int_rate") >= min_rate)
        & ~F.isnan("int_rate")
    )
    output_columns = ["loan_id", "grade", "int_rate", "tot_hi_cred_lim", "loan_amount"]
    matches = _read_extract(spark, data_dir).filter(predicate).select(*output_columns)
    return relational.preview(matches, ["loan_id"]).select(
        "row_no", *output_columns, "match_ct"
    )


def grade_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean interest rate and mean net return per grade."""
    return _grade_means(_read_parsed_extract(spark, data_dir))


def grade_blade_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate loans by grade and blade, with counts, marginal totals and proportions within each grade."""
    return summaries.crosstab(
        _read_parsed_extract(spark, data_dir), *CATEGORIES
    ).withColumnRenamed("cell_ct", "loan_ct")


def blade_rate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans for each blade in the rate lookup."""
    rates = literal_table(spark, BLADE_RATES.items(), "blade string, blade_rate bigint")
    joined_df = _read_parsed_extract(spark, data_dir).join(F.broadcast(rates), "blade")
    return joined_df.groupBy("blade", "blade_rate").agg(F.count("*").alias("loan_ct"))


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier count) of the loan amount per grade."""
    stats = summaries.box_stats(
        _read_parsed_extract(spark, data_dir), "loan_amount", ["grade"]
    )
    return stats.withColumnRenamed("value_ct", "loan_ct")


def amount_histogram(spark: SparkSession, data_dir: str, bin_ct: int = 10) -> DataFrame:
    """Compute a loan amount histogram per grade, with bins spanning that grade's range."""
    bins = summaries.histogram(
        _read_parsed_extract(spark, data_dir), "loan_amount", ["grade"], bin_ct
    )
    return bins.withColumnRenamed("value_ct", "loan_ct")


def loans_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all loans, ordered by grade ascending and amount descending, nulls last."""
    loans = materialize(
        _read_parsed_extract(spark, data_dir).select("loan_id", "grade", "loan_amount")
    )
    ranked_df = with_rank(
        loans,
        [*nulls_last("grade"), *nulls_last(descending_key("loan_amount")), "loan_id"],
    )
    return ranked_df.select(F.col("rank_no").alias("sort_no"), *loans.columns)


def one_hot_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each loan's grade and blade, and list the names of the active indicators."""
    loans = _read_parsed_extract(spark, data_dir)
    levels = encode.fit_levels(loans, CATEGORIES)
    return loans.select(
        "loan_id",
        encode.indicator_array(levels).alias("indicators"),
        encode.active_indicator_names(levels).alias("hot_names"),
    )


def stack_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot grade and blade into long format."""
    return relational.stack_columns(
        _read_parsed_extract(spark, data_dir), ["loan_id"], CATEGORIES, "category"
    )


def align_loan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the deduplicated extract and the loan book, flagging which tables contain each loan."""
    extract = (
        _read_extract(spark, data_dir)
        .select("loan_id", "blade", "total_rev_hi_lim")
        .dropDuplicates(["loan_id"])
    )
    book = _read_loan_book(spark, data_dir).select("loan_id", "term", "dti")
    joined_df = relational.nan_to_null(
        relational.join_tables({"extract": extract, "book": book}, "loan_id")
    )
    return joined_df.select(
        "loan_id", "in_extract", "in_book", "blade", "total_rev_hi_lim", "term", "dti"
    )


def append_loan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extract and the loan book by column name."""
    output_columns = [
        "loan_id",
        "grade",
        "blade",
        "term",
        "int_rate",
        "installment",
        "total_rev_hi_lim",
        "dti",
        "net_return",
    ]
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("loan_extract", "loan_book")
    }
    projections = {
        name: df.select(*[column for column in output_columns if column in df.columns])
        for name, df in tables.items()
    }
    return relational.nan_to_null(
        relational.union_tables(projections).select("origin", *output_columns)
    )


def scaled_loan_measures(
    spark: SparkSession, data_dir: str, min_variance: float = STRICT_VARIANCE
) -> DataFrame:
    """Drop low-variance loan measures and min-max scale the rest for use in distance-based methods."""
    book = _read_loan_book(spark, data_dir).drop("net_return")
    measure_columns = columns_of_type(book, DoubleType)
    selected_df = drop_low_variance(
        book.select("loan_id", *measure_columns), measure_columns, min_variance
    )
    scaled_df = Scaler.min_max(selected_df, selected_df.columns[1:]).transform(
        selected_df
    )
    return relational.rename_columns(scaled_df, "^(?!loan_id$)", "scaled_")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regression metrics per grade, treating the interest rate as a prediction of net return."""
    valid_df = _read_loan_book(spark, data_dir).filter(
        is_finite("int_rate", "net_return") & F.col("grade").isNotNull()
    )
    grade_metrics = metrics.regression_metrics(
        valid_df, "net_return", "int_rate", ["grade"]
    )
    return grade_metrics.withColumnRenamed("row_ct", "loan_ct")


def _read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_extract")


def _read_parsed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_extract(_read_extract(spark, data_dir))


def _read_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_book")


def _grade_means(loans: DataFrame) -> DataFrame:
    return summaries.group_means(
        loans, ["grade"], ["int_rate", "net_return"]
    ).withColumnRenamed("row_ct", "loan_ct")


def _net_return_importances(loans: DataFrame) -> DataFrame:
    levels = encode.fit_levels(loans, [*CATEGORIES, "rev_limit_bin"])
    feature_names = [(name, name) for name in MEASURES]
    feature_names += [
        (name, f"{name}_{level}") for name, values in levels.items() for level in values
    ]
    complete_df = loans.filter(is_finite(*MEASURES, "net_return"))
    features = F.concat(
        F.array(*MEASURES), encode.indicator_array(levels).cast("array<double>")
    )
    labelled_df = complete_df.select(
        F.col("net_return").alias("label"), features.alias("features")
    )
    # Use a surrogate key: duplicate rows share a loan ID, so partitioning by it would send them all to one task.
    train_df = training_set(relational.with_row_key(labelled_df, "key"))
    model = forest_regressor(tree_ct=100, max_depth=2).fit(train_df)
    return feature_importances(loans.sparkSession, model, feature_names).select(
        "feature",
        F.lit(train_df.count()).cast("bigint").alias("train_ct"),
        "importance",
        "importance_rank",
    )
