"""Test profiling, summaries, encoding and scaling on small tables with edge-case values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.types import IntegralType

from riskloom.operators import encode, profile, relational
from riskloom.operators.impute import fill_missing, fit_medians, fit_modes
from riskloom.operators.limits import TooLargeError
from riskloom.plans import loans
from riskloom.sources.tables import read_table
from tests.support import create_df, collect_sorted_rows

NAN, INF = float("nan"), float("inf")


def test_profile_respects_column_types_and_bigint_precision(spark):
    rows = [
        (2**60, 0.0, "", Decimal("1.5"), date(2020, 1, 1), [1]),
        (2**60 + 1, -0.0, " ", Decimal("1.5"), None, [1]),
        (None, NAN, None, None, None, [2]),
    ]
    df = create_df(
        spark,
        "id bigint, `a.b` double, text string, money decimal(4, 1), day date, list array<int>",
        rows,
    )
    actual = collect_sorted_rows(
        profile.column_profile(df), "column_no", "missing_ct", "distinct_ct"
    )
    assert actual == [(1, 1, 2), (2, 1, 1), (3, 1, 2), (4, 1, 1), (5, 2, 1), (6, 0, 2)]
    assert (
        collect_sorted_rows(
            profile.column_profile(df.limit(0)), "row_ct", "missing_rate", "distinct_ct"
        )
        == [(0, None, 0)] * 6
    )


def test_approximate_profile_is_close_to_exact(spark, rough_dir):
    loan_book_df = read_table(spark, rough_dir, "loan_book")
    exact = {
        row.column_name: row for row in profile.column_profile(loan_book_df).collect()
    }
    arrow_table = loan_book_df.toArrow()
    for row in loans.column_profile_approx(spark, rough_dir).collect():
        expected = exact[row.column_name]
        assert row.value_ct == expected.row_ct - expected.missing_ct
        assert row.distinct_ct == pytest.approx(expected.distinct_ct, rel=0.05)
        assert (row.median is not None) == (expected.data_type == "double")
        if expected.data_type == "double":
            values = arrow_table[row.column_name].to_numpy()
            assert row.median == np.quantile(
                values[np.isfinite(values)], 0.5, method="inverted_cdf"
            )
    bounds = profile.distinct_lower_bounds(loan_book_df).collect()
    assert all(
        0.95 * exact[name].distinct_ct <= bound <= exact[name].distinct_ct
        for name, bound in bounds
    )


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1e9 + 1, 6.0, 0.1),
        (1e9 + 2, 4.0, 0.1),
        (1e9 + 3, 2.0, None),
        (INF, 7.0, 0.3),
        (NAN, None, 0.1),
    ]
    correlations_df = profile.correlation_matrix(
        create_df(spark, "a double, b double, c double", rows), ["a", "b", "c"]
    )
    assert collect_sorted_rows(
        correlations_df.filter("column_a = 'a'"), "column_b", "pair_ct", "correlation"
    ) == [
        ("a", 3, pytest.approx(1)),
        ("b", 3, pytest.approx(-1)),
        ("c", 2, None),
    ]


def test_fitted_fill_values_apply_to_new_data(spark):
    schema = "x double, word string, empty double"
    train_df = create_df(
        spark,
        schema,
        [
            (1, "b", None),
            (2, "a", None),
            (3, None, NAN),
            (4, None, None),
            (NAN, None, None),
        ],
    )
    assert fit_medians(train_df, ["x", "empty"]) == {"x": 2.5, "empty": None}
    modes = fit_modes(train_df, ["x", "word", "empty"])
    assert collect_sorted_rows(
        fill_missing(create_df(spark, schema, [(NAN, None, None)]), modes, "filled_ct")
    ) == [(1.0, "a", None, 2)]


def test_encoding_handles_unseen_and_missing_levels(spark):
    train_df, test_df = (
        create_df(spark, "c string", zip(values))
        for values in (["b", "B", "", None], ["b", "new", None])
    )
    levels = encode.fit_levels(train_df, ["c"])
    assert levels == {"c": ["", "B", "b"]}
    assert [
        row[0] for row in test_df.select(encode.indicator_array(levels)).collect()
    ] == [[0, 0, 1], [0] * 3, [0] * 3]
    assert list(encode.indicator_columns(levels, drop_first=True)) == ["c_B", "c_b"]
    assert collect_sorted_rows(
        encode.label_encode(test_df, "c", encode.fit_codes(train_df, "c"))
    ) == [(2,), (None,), (None,)]
    with pytest.raises(TooLargeError):
        encode.fit_levels(train_df, ["c"], limit=2)


def test_duplicate_rows_get_unique_keys(spark):
    keyed_df = relational.with_row_key(create_df(spark, "x int", [(1,)] * 30), "key")
    assert keyed_df.select("key").distinct().count() == 30


def test_rename_columns_cast_by_type_and_drop_incomplete(spark):
    df = create_df(
        spark,
        "a_flag int, b_flag bigint, x double",
        [(1, 2, NAN), (3, 4, 0.5), (None, 6, 0.5)],
    )
    assert relational.rename_columns(df, "_flag$", "_ct").columns == [
        "a_ct",
        "b_ct",
        "x",
    ]
    assert {
        dtype for _, dtype in relational.cast_by_type(df, IntegralType, "double").dtypes
    } == {"double"}
    complete_df, dropped_ct = relational.drop_incomplete(df, df.columns)
    assert (collect_sorted_rows(complete_df), dropped_ct) == ([(3, 4, 0.5)], 2)
