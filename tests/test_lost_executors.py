"""Test that results are unchanged when lost shuffle outputs or cached blocks are recomputed."""

from __future__ import annotations

import numpy as np
import pytest
from tests.support import assert_same_rows
from tests.test_boosting import scores
from tests.test_sql_agreement import JOBS


def drop_half_of_shuffle_outputs(jvm_sc, first_shuffle_id):
    spark_env, dropped_ct = jvm_sc.env(), 0
    tracker = spark_env.mapOutputTracker()
    for shuffle_id in range(first_shuffle_id, jvm_sc.newShuffleId()):
        output_ct = tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, output_ct, 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, spark_env.blockManager().blockManagerId()
            )
        dropped_ct += output_ct - tracker.getNumAvailableOutputs(shuffle_id)
    return dropped_ct


@pytest.mark.parametrize("name", ["link_pairs", "status_as_of", "precision_at_rank"])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, rough_dir, tiny_sizes, name
):
    jvm_sc = spark.sparkContext._jsc.sc()
    result_df = JOBS[name](spark, rough_dir)
    first_shuffle_id = jvm_sc.newShuffleId()
    baseline = result_df.toArrow()
    assert drop_half_of_shuffle_outputs(jvm_sc, first_shuffle_id) > 0
    assert_same_rows(result_df, baseline)
