"""Tests that results are unchanged when shuffle outputs are lost and some tasks are recomputed."""

from __future__ import annotations

import pytest

from riskloom.llm import jobs
from tests.support import assert_same_rows, data_dir
from tests.test_lost_executors import drop_half_of_shuffle_outputs


@pytest.mark.parametrize(
    "job", [jobs.repeated_span_report, jobs.language_model_scores, jobs.packed_pieces]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, job):
    jvm_context = spark.sparkContext._jsc.sc()
    result = job(spark, data_dir("sf0.001"))
    first_shuffle_id = jvm_context.newShuffleId()
    baseline = result.toArrow()
    assert drop_half_of_shuffle_outputs(jvm_context, first_shuffle_id) > 0
    assert_same_rows(result, baseline)
