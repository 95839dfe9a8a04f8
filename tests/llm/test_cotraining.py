"""Tests for the co-trained quality classifier, evaluated by accuracy on held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.cotraining import CoTrainingConfig, fit_cotrained
from riskloom.llm.jobs import quality_scores, read_corpus_table
from tests.llm.support import create_documents_df, edge_case_documents, make_random_text
from tests.support import data_dir, create_df, collect_sorted_rows

DOCUMENTS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_scores_are_accurate_and_calibrated(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    classifier = fit_cotrained(
        docs,
        labels.filter("doc_id % 3 > 0"),
        ("quality", "toxic"),
        bounds=CoTrainingConfig(rounds=1),
    )
    scored = classifier.score(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    ).toArrow()
    for name in ("quality", "toxic"):
        y_true = scored[name].to_numpy()
        scores = scored[f"{name}_score"].to_numpy()
        assert np.mean(
            (scores >= 0.5) == y_true
        ) > 0.97 and scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
    assert min(classifier.pairs["quality"].pseudo_label_cts.values()) > 0


def test_cotraining_learns_features_absent_from_labelled_data(spark):
    # Each quality class has two marker words and two sources. Only the first of each appears in the labelled data.
    markers = (("dull", "drab"), ("fine", "neat"))
    rows = []
    for n in range(1600):
        quality = n % 2
        marker = n // 2 % 2
        source = n // 4 % 2
        rows.append(
            (
                n,
                f"{make_random_text(n, 40)} {markers[quality][marker]}",
                f"source {quality}{source}",
            )
        )
    docs = create_documents_df(spark, rows, DOCUMENTS_WITH_SOURCE_SCHEMA)
    labels = create_df(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1600) if n % 8 < 2]
    )

    def compute_held_out_accuracy(rounds):
        classifier = fit_cotrained(
            docs, labels, fields=["source"], bounds=CoTrainingConfig(rounds=rounds)
        )
        is_correct = (F.col("quality_score") >= 0.5) == (F.col("doc_id") % 2 == 1)
        return (
            classifier.score(docs.filter("doc_id % 8 >= 6"))
            .agg(F.avg(is_correct.cast("int")))
            .first()[0]
        )

    assert compute_held_out_accuracy(0) < 0.7 and compute_held_out_accuracy(2) > 0.98


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs = create_documents_df(
        spark,
        [(*row, None) for row in edge_case_documents()],
        DOCUMENTS_WITH_SOURCE_SCHEMA,
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (1, 1),
            (1, 0),
            (2, None),
            (3, 1),
            (3, 1),
            (4, 7),
            (5, 1),
            (None, 0),
            (10**9, 0),
        ],
    )
    classifier = fit_cotrained(
        docs, labels, fields=["source"], bounds=CoTrainingConfig(rounds=1)
    )
    scores = np.array(collect_sorted_rows(classifier.score(docs), "quality_score"))
    assert (
        len(scores) == len(edge_case_documents())
        and ((scores >= 0) & (scores <= 1)).all()
        and np.median(scores) > 0.5
    )


def test_scores_default_to_half_with_empty_training_data(spark):
    empty_df = create_documents_df(spark, [], DOCUMENTS_WITH_SOURCE_SCHEMA)
    classifier = fit_cotrained(
        empty_df,
        create_df(spark, LABELS_SCHEMA, []),
        fields=["source"],
        bounds=CoTrainingConfig(rounds=1),
    )
    assert classifier.score(empty_df).collect() == []
    assert collect_sorted_rows(
        classifier.score(
            create_documents_df(spark, [(1, "text", "a")], DOCUMENTS_WITH_SOURCE_SCHEMA)
        ),
        "quality_score",
    ) == [(0.5,)]


def test_quality_scores_job_classifies_every_document(spark):
    predictions = collect_sorted_rows(
        quality_scores(spark, data_dir("sf0.001")), "doc_id", "kept"
    )
    assert [doc_id for doc_id, _ in predictions] == list(range(200)) and 120 < sum(
        kept for _, kept in predictions
    ) < 190
