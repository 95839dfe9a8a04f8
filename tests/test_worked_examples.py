"""End-to-end job tests on small tables with hand-computed expected results."""

from __future__ import annotations

import math

import pytest
from riskloom.plans import evaluation, links, loan_book, loans
from tests.support import add_rows, collect_sorted_rows
from tests.test_links import day, make_edge

# Maps (model, resample) to a list of (case ID, observed class, score).
SCORES = {
    ("ap_tuned", "holdout"): [
        (1, "c1", 0.9),
        (2, "c2", 0.6),
        (3, "c1", 0.6),
        (4, "c2", 0.1),
        (1, "c1", 0.0),
    ],
    ("roc_tuned", "holdout"): [
        (2, "c2", 0.8),
        (1, "c1", 0.7),
        (3, "c1", 0.2),
        (4, "c2", math.nan),
    ],
    ("ap_tuned", "fold1"): [(1, "c1", 0.9), (2, "c2", 0.1)],
    ("ap_tuned", "fold2"): [(1, "c1", 0.9), (2, "c2", 0.1)],
    ("ap_tuned", "fold3"): [(1, "c1", 0.1), (2, "c2", 0.9)],
    ("roc_tuned", "fold1"): [(1, "c1", 0.5), (2, "c2", 0.5)],
    ("roc_tuned", "fold2"): [(1, "c1", 0.5)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    score_rows = [
        (*key, case_id, obs, obs, score)
        for key, cases in SCORES.items()
        for case_id, obs, score in cases
    ]
    add_rows(
        data_dir,
        "model_scores",
        [(row_id, *row) for row_id, row in enumerate(score_rows)],
    )

    edges = [
        make_edge(1, "ip", "a", 3),
        make_edge(1, "ip", "a", 1, feed="audit"),
        make_edge(1, "ip", "a", 5, source=2),
    ]
    edges += [
        make_edge(2, "ip", "a", 40),
        make_edge(1, "url", "a"),
        make_edge(2, "url", "a", 90),
        make_edge(3, "url", "b"),
    ]
    add_rows(data_dir, "attribute_edges", edges)
    add_rows(data_dir, "attribute_blocklist", [])
    add_rows(
        data_dir,
        "link_probes",
        [(1, day(50)), (1, day(100)), (2, day(100)), (3, day(100))],
    )
    add_rows(
        data_dir, "status_history", [(1, "merchant", "fraud_application", day(260))]
    )

    loan_rows = [
        (1, 0.1, 0.02, "car", 0),
        (2, 0.1, 0.04, "Car", 5),
        (3, 0.2, -0.3, None, 20),
        (4, None, 0.5, "car", None),
    ]
    columns = ("loan_id", "int_rate", "net_return", "purpose", "dti")
    add_rows(
        data_dir,
        "loan_book",
        [dict(zip(columns, row), term=" 36 months", il_util=7.0) for row in loan_rows],
    )
    add_rows(
        data_dir,
        "loan_extract",
        [{"loan_id": n, "blade": "e", "total_rev_hi_lim": math.nan} for n in (3, 3, 9)],
    )
    add_rows(
        data_dir,
        "manifest_edits",
        [(1, "p", "dti", None, None, "old"), (2, "p", "dti", None, "Ignore", "mine")],
    )
    add_rows(
        data_dir,
        "patient_screenings",
        [(1, 0, None), (2, 1, 100), (3, 2, 150), (4, 2, 130), (5, 9, 900)],
    )
    return str(data_dir)


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_roc_curve_groups_tied_scores(spark, folder):
    roc_df = evaluation.roc_curve(spark, folder).filter(
        "model = 'ap_tuned' AND resample = 'holdout'"
    )
    expected = [
        (0.0, 3, 2, 1, 0),
        (0.1, 2, 2, 2 / 3, 0),
        (0.6, 2, 1, 2 / 3, 0.5),
        (0.9, 1, 0, 1 / 3, 1),
    ]
    assert collect_sorted_rows(roc_df.drop("model", "resample")) == approx_rows(
        expected
    )


def test_compare_models_uses_only_common_cases(spark, folder):
    # Mean precisions are 13/18 and 7/18, versus a random baseline of 12/18 and a maximum of 16/18.
    expected = [("ap_tuned", 3, 2, 0.75, 62.5), ("roc_tuned", 3, 2, 0.0, 50 * 7 / 12)]
    assert collect_sorted_rows(evaluation.compare_models(spark, folder)) == approx_rows(
        expected
    )


def test_compare_rankings_aligns_models_by_rank(spark, folder):
    assert collect_sorted_rows(evaluation.compare_rankings(spark, folder)) == [
        (1, 1, "c1", 2, "c2", False),
        (2, 2, "c2", 1, "c1", False),
        (3, 3, "c1", 3, "c1", True),
        (4, 4, "c2", None, None, None),
        (5, 1, "c1", None, None, None),
    ]


def test_resample_summary_aggregates_ap_and_auc_across_folds(spark, folder):
    assert collect_sorted_rows(
        evaluation.resample_summary(spark, folder)
    ) == approx_rows(
        [
            ("ap_tuned", "ap_score", 3, 75, 100, 75 / math.sqrt(3), False),
            ("ap_tuned", "auc", 3, 2 / 3, 1, 1 / math.sqrt(3), True),
            ("roc_tuned", "ap_score", 1, 100, 100, None, True),
            ("roc_tuned", "auc", 1, 0.5, 0.5, None, False),
        ]
    )


def test_attribute_degrees_deduplicates_records_across_feeds(spark, folder):
    expected = [("ip", "a", 2, 3, day(1), False), ("url", "a", 2, 2, day(0), False)]
    assert collect_sorted_rows(links.attribute_degrees(spark, folder)) == expected


def test_link_pairs_counts_matches_per_attribute_type(spark, folder):
    actual = collect_sorted_rows(
        links.link_pairs(spark, folder),
        "entity_id",
        "as_of",
        "ip",
        "url",
        "velocity_15",
        "velocity_60",
    )
    assert actual == [
        (1, day(50), 2, 0, 0, 1),
        (1, day(100), 2, 1, 0, 1),
        (2, day(100), 2, 1, 0, 1),
    ]


def test_link_count_auc_gives_half_credit_for_ties(spark, folder):
    auc_df = links.link_count_auc(spark, folder).filter(
        "feature IN ('link_ct', 'url_ct', 'bad_ct')"
    )
    expected = [
        ("bad_ct", 1, 3, 0, 0.5),
        ("link_ct", 1, 3, 3, 2 / 3),
        ("url_ct", 1, 3, 2, 5 / 6),
    ]
    assert collect_sorted_rows(auc_df) == approx_rows(expected)


def test_manifest_report_uses_latest_edit(spark, folder):
    report_df = (
        loan_book.manifest_report(spark, folder)
        .filter("column_name IN ('dti', 'purpose')")
        .drop("project")
    )
    assert collect_sorted_rows(report_df) == [
        ("dti", "numeric", "Ignore", None, None, "ignore treatment", "mine"),
        ("purpose", "categorical", "Predictor", 0.25, 2, "binarize", "binarize"),
    ]


def test_align_loan_tables_flags_presence_in_each_source(spark, folder):
    assert collect_sorted_rows(
        loans.align_loan_tables(spark, folder).filter("loan_id > 2")
    ) == [
        (3, True, True, "e", None, " 36 months", 20.0),
        (4, False, True, None, None, " 36 months", None),
        (9, True, False, "e", None, None, None),
    ]


def test_scaled_loan_measures_excludes_constant_columns(spark, folder):
    scaled_df = loans.scaled_loan_measures(spark, folder)
    assert scaled_df.columns == ["loan_id", "scaled_int_rate", "scaled_dti"]
    assert collect_sorted_rows(scaled_df) == [
        (1, 0, 0),
        (2, 0, 0.25),
        (3, 1, 1),
        (4, None, None),
    ]
