"""Column-level data profiling. Each profile takes a single scan, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampNTZType

from riskloom.functions.columns import (
    FLOATING_TYPES,
    column,
    typed_literal,
    count_true,
    finite_array,
    finite_sql,
    nan_to_null_sql,
)
from riskloom.functions.numbers import rounded_rate
from riskloom.operators.quantiles import QUARTILES
from riskloom.sources.tables import literal_table

BITMAP_BITS = 32_768


def type_name(data_type: DataType) -> str:
    """Return the SQL name of a data type, using "timestamp" with or without a time zone."""
    return (
        "timestamp"
        if isinstance(data_type, TimestampNTZType)
        else data_type.simpleString()
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based position and data type."""
    rows = [
        (field.name, position, type_name(field.dataType))
        for position, field in enumerate(df.schema, start=1)
    ]
    return literal_table(
        df.sparkSession, rows, "column_name string, column_no int, data_type string"
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Compute the row count, null or NaN count and rounded missing rate per column. Supports streaming input."""
    count_exprs = (
        f"count(*) AS row_ct, count(*) - count({nan_to_null_sql(field)}) AS missing_ct"
        for field in df.schema
    )
    return _aggregate_per_column(df, count_exprs).withColumn(
        "missing_rate", rounded_rate("missing_ct", "row_ct")
    )


def count_missing_in_row(df: DataFrame) -> Column:
    """Return an expression that counts the null or NaN values in each row."""
    return count_true(f"{nan_to_null_sql(field)} IS NULL" for field in df.schema)


def value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences (`cell_ct`) of each value, including null, per 1-based `column_no`.

    Data types are preserved by using one `value_<n>` column for each distinct type in the schema.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    output_columns = [
        "column_no",
        *[f"value_{index}" for index in range(len(data_types))],
    ]
    stack_rows = [
        ", ".join(
            [
                str(position),
                *[
                    nan_to_null_sql(field) if data_type == field.dataType else "NULL"
                    for data_type in data_types
                ],
            ]
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    unpivoted = df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(output_columns)})"
    )
    return unpivoted.groupBy(*output_columns).agg(F.count("*").alias("cell_ct"))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, missing count and rate, and exact distinct count."""
    counts = value_counts(df)
    schema_df = describe_schema(df)
    is_missing = " AND ".join(
        f"{value_col} IS NULL" for value_col in counts.columns[1:-1]
    )
    totals = counts.groupBy("column_no").agg(
        F.expr("sum(cell_ct) AS row_ct"),
        F.expr(f"sum(cell_ct) FILTER (WHERE {is_missing}) AS missing_ct"),
        F.expr(f"count_if(NOT ({is_missing})) AS distinct_ct"),
    )
    column_stats = schema_df.join(totals, "column_no", "left").fillna(0)
    missing_rate = rounded_rate("missing_ct", "row_ct").alias("missing_rate")
    return column_stats.select(
        *schema_df.columns, "row_ct", "missing_ct", missing_rate, "distinct_ct"
    )


def distinct_lower_bounds(df: DataFrame) -> DataFrame:
    """Compute a lower bound on each column's cardinality (`distinct_ct`) by counting the set bits in a hash bitmap."""
    bit_positions = (f"pmod({_hash_sql(field)}, {BITMAP_BITS})" for field in df.schema)
    return _aggregate_per_column(
        df,
        (
            f"bitmap_count(bitmap_construct_agg({bit})) AS distinct_ct"
            for bit in bit_positions
        ),
    )


def sketch_profile(
    df: DataFrame, sketch_bits: int = 14, accuracy: int = 1000
) -> DataFrame:
    """Compute exact non-missing counts, approximate distinct counts, and approximate floating-point quartiles.

    Only fixed-size sketches are shuffled. The defaults give about 1% error in distinct counts and 0.1% rank error.
    """

    def build_sketch_sql(field: StructField) -> str:
        quartiles = "CAST(NULL AS array<double>)"
        if isinstance(field.dataType, FLOATING_TYPES):
            quartiles = f"percentile_approx({finite_sql(field.name)}, array{(*QUARTILES.values(),)}, {accuracy})"
        approx_distinct = (
            f"hll_sketch_estimate(hll_sketch_agg({_hash_sql(field)}, {sketch_bits}))"
        )
        return f"count({nan_to_null_sql(field)}) AS value_ct, {approx_distinct} AS estimate, {quartiles} AS quartiles"

    return _aggregate_per_column(df, map(build_sketch_sql, df.schema)).selectExpr(
        "column_name",
        "value_ct",
        "least(estimate, value_ct) AS distinct_ct",
        *[f"get(quartiles, {index}) AS {name}" for index, name in enumerate(QUARTILES)],
    )


def typed_modes(df: DataFrame) -> DataFrame:
    """Return `mode`, `mode_ct` and `value_ct` for each `column_no` with non-missing values.

    `mode` is a struct of the typed `value_<n>` columns from `value_counts`.
    """
    counts = value_counts(df)
    value_columns = counts.columns[1:-1]
    return (
        counts.dropna(how="all", subset=value_columns)
        .groupBy("column_no")
        .agg(
            F.expr(
                f"min(struct(-cell_ct AS rarity, struct({', '.join(value_columns)}) AS mode)).mode AS mode"
            ),
            F.expr("max(cell_ct) AS mode_ct"),
            F.expr("sum(cell_ct) AS value_ct"),
        )
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode, breaking ties by smallest value. Modes are cast to string if column types differ."""
    selected_df = df.select(*map(column, columns))
    modes = typed_modes(selected_df)
    mode_fields = [F.col("mode")[name] for name in modes.schema["mode"].dataType.names]
    mode_value = (
        mode_fields[0]
        if len(mode_fields) == 1
        else F.coalesce(*[field.cast("string") for field in mode_fields])
    )
    column_stats = (
        describe_schema(selected_df)
        .join(modes, "column_no", "left")
        .fillna(0, ["mode_ct", "value_ct"])
    )
    return column_stats.select(
        "column_name", mode_value.alias("mode_value"), "mode_ct", "value_ct"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, over the rows where both are finite.

    The correlation is null if either column is constant on those rows. Only the upper triangle is aggregated,
    map-side, and then mirrored.
    """
    value_pairs = (
        df.select(finite_array(columns).alias("numbers"))
        .selectExpr("numbers", "posexplode(numbers) AS (b, y)")
        .filter("y IS NOT NULL")
        .selectExpr("b", "y", "posexplode(numbers) AS (a, x)")
        .filter("a <= b AND x IS NOT NULL")
    )
    pair_no = F.expr(f"a * {len(columns)} + b AS pair_no")
    upper_triangle = value_pairs.groupBy(pair_no).agg(
        F.expr("count(*) AS pair_ct"),
        F.expr("min(x) < max(x) AND min(y) < max(y) AS both_vary"),
        F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"),
    )
    indexed_columns = list(enumerate(columns))
    column_pairs = literal_table(
        df.sparkSession,
        [
            (column_a, column_b, min(a, b) * len(columns) + max(a, b))
            for a, column_a in indexed_columns
            for b, column_b in indexed_columns
        ],
        "column_a string, column_b string, pair_no int",
    )
    return column_pairs.join(upper_triangle, "pair_no", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(pair_ct, 0) AS pair_ct",
        "if(both_vary, if(abs(ratio) > 1, sign(ratio), ratio), NULL) AS correlation",
    )


def _hash_sql(field: StructField) -> str:
    return f"if({nan_to_null_sql(field)} IS NULL, NULL, xxhash64({nan_to_null_sql(field)}))"


def _aggregate_per_column(df: DataFrame, aggregates: Iterable[str]) -> DataFrame:
    """Return one row per `column_name`, given a comma-separated list of aliased SQL aggregates for each column."""
    summaries = df.selectExpr(
        f"array({', '.join(f'struct({agg_sql})' for agg_sql in aggregates)}) AS summaries"
    )
    name = typed_literal(df.columns, "array<string>")[F.col("pos")]
    return summaries.select(F.posexplode("summaries")).select(
        name.alias("column_name"), "col.*"
    )
