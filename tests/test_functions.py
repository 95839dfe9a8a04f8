"""Edge case tests for column expressions."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom.functions.columns import column, typed_literal, count_true, finite
from riskloom.functions.dates import abs_days_between, years_since
from riskloom.functions.numbers import (
    bin_values,
    ceil_percent,
    monthly_cash_flow,
    recode,
    rounded_rate,
    safe_ratio,
)
from riskloom.functions.strings import (
    clean_text,
    is_malformed_number,
    to_number,
    tokenize,
    unigrams_and_bigrams,
)
from riskloom.plans.loan_book import INCOME_TIERS, TENURE_CODES
from tests.support import create_df

NAN, INF = float("nan"), float("inf")


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


def test_clean_text_trims_whitespace_before_removing_commas(spark):
    texts = ["\t 1,200\xa0", "\N{IDEOGRAPHIC SPACE}a b\n", ", 5", " ", "", None]
    assert evaluate_expression(spark, "string", texts, clean_text("x")) == [
        "1200",
        "a b",
        " 5",
        "",
        "",
        None,
    ]


def test_only_plain_decimals_parse_as_numbers(spark):
    valid = {"12": 12.0, "-0.5": -0.5, "+3": 3.0, "": None, None: None}
    malformed = [
        "1e3",
        ".5",
        "5.",
        "$9",
        "1 2",
        "NaN",
        "Infinity",
        "12\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    assert evaluate_expression(
        spark, "string", [*valid, *malformed], to_number("x")
    ) == [*valid.values(), *[None] * len(malformed)]
    assert evaluate_expression(
        spark, "string", [*valid, *malformed], is_malformed_number("x")
    ) == [False] * len(valid) + [True] * len(malformed)


def test_strict_parsing_error_includes_malformed_value(spark):
    assert evaluate_expression(
        spark, "string", ["7", "", None], to_number("x", strict=True)
    ) == [7.0, None, None]
    with pytest.raises(PySparkException, match="Not a number: n/a"):
        evaluate_expression(spark, "string", ["n/a"], to_number("x", strict=True))


def test_tokenize_ignores_digits_and_case_and_splits_on_accents(spark):
    texts = ["A1b", "Café-Bar x 22", "the loan", "", None]
    expected = [["ab"], ["caf", "bar"], ["loan"], [], ["specialtextmissingvalue"]]
    assert (
        evaluate_expression(spark, "string", texts, tokenize("x", ["the"])) == expected
    )


def test_bigrams_are_built_after_stop_word_removal(spark):
    ngrams = evaluate_expression(
        spark,
        "string",
        ["pay the card off", "pay", ""],
        unigrams_and_bigrams(tokenize("x", ["the"])),
    )
    assert ngrams == [["pay", "card", "off", "pay card", "card off"], ["pay"], []]


def test_bins_include_their_lower_edge(spark):
    binned = bin_values("x", [3000, 20000], ["low", "medium", "high"])
    assert evaluate_expression(
        spark, "double", [2999, 3000, 20000, None, NAN], binned
    ) == ["low", "medium", "high", None, None]
    with pytest.raises(ValueError, match="one more label"):
        bin_values("x", [1], ["only"])


def test_monthly_cash_flow_applies_income_tiers(spark):
    cash_flows = evaluate_expression(
        spark,
        "double",
        [0, 25_000, 50_000, 500_000],
        monthly_cash_flow("x", F.lit(12), INCOME_TIERS),
    )
    assert cash_flows == pytest.approx([0, 1770.833333, 3166.666667, 23750])


def test_recode_uses_default_for_unmapped_values(spark):
    values = ["< 1 year", "9 years", "10+ years", "1 years", None]
    assert evaluate_expression(
        spark, "string", values, recode("x", TENURE_CODES, -10)
    ) == [0, 9, 15, -10, -10]


def test_ratios(spark):
    assert evaluate_expression(
        spark, "double", [4, 0, None], safe_ratio(F.lit(1), "x")
    ) == [0.25, None, None]
    assert evaluate_expression(
        spark, "int", [1, 3, 399], rounded_rate("x", F.lit(2000))
    ) == [0.0, 0.002, 0.2]
    assert evaluate_expression(
        spark, "bigint", [0, 10, 11, 10**15 + 1], ceil_percent(F.col("x"), 70)
    ) == [0, 7, 8, 7 * 10**14 + 1]


def test_years_since_returns_null_for_invalid_dates(spark):
    texts = ["Mar-1999", "2000-02-29", "1999-02-29", "Mrz-1999", "1999", None]
    assert evaluate_expression(spark, "string", texts, years_since("x", 2014)) == [
        15,
        14,
        None,
        None,
        None,
        None,
    ]


def test_abs_days_between_counts_calendar_days(spark):
    timestamps = [
        datetime(2021, 1, 2, 0, 1),
        datetime(2021, 1, 1),
        datetime(2020, 12, 30),
    ]
    assert evaluate_expression(
        spark,
        "timestamp_ntz",
        timestamps,
        abs_days_between("x", F.lit("2021-01-01 23:59:00")),
    ) == [1, 0, 2]


def test_finite(spark):
    assert evaluate_expression(
        spark, "double", [1.5, NAN, INF, -INF, None], finite("x")
    ) == [1.5, None, None, None, None]


def test_special_characters_in_column_names_and_literals_need_no_escaping(spark):
    df = create_df(spark, "x int", [(3,)]).toDF("a.`b")
    texts = ["it's", 'a "b"', "\\", "é"]
    result = df.select(
        column("a.`b"),
        finite("a.`b"),
        typed_literal(texts, "array<string>"),
        count_true(["true"] * 999),
    )
    assert tuple(result.first()) == (3, 3.0, texts, 999)
