"""Streaming jobs match batch results for any input order and restart without losing or duplicating rows."""

from __future__ import annotations

import shutil

import numpy as np
import pytest

from riskloom.plans import links_sql, loans_sql, thresholds_sql
from riskloom.sources.tables import read_table
from riskloom.streaming import links, monitoring
from tests.support import add_rows, assert_same_rows, load_test_table, run_sql

STREAMING_JOBS = {
    links.stream_link_features: ("link_probes", links_sql.STREAM_LINK_FEATURES),
    links.stream_edge_upsert: ("attribute_edges", links_sql.STREAM_EDGE_UPSERT),
    monitoring.stream_missing_profile: ("loan_book", loans_sql.STREAM_MISSING_PROFILE),
    monitoring.stream_threshold_precision: (
        "model_scores",
        thresholds_sql.STREAM_THRESHOLD_PRECISION,
    ),
}


def load_shuffled_halves(scale, table_name):
    table = load_test_table(scale, table_name)
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(9).permutation(len(table)), 2
        )
    ]


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_result_after_replay_and_restart(spark, tmp_path, job):
    source_table, batch_sql = STREAMING_JOBS[job]
    for table_name in {"attribute_edges", "attribute_blocklist", "status_history"} - {
        source_table
    }:
        add_rows(tmp_path, table_name, load_test_table("sf0.001", table_name))
    first_batch, second_batch = load_shuffled_halves("sf0.001", source_table)

    add_rows(tmp_path, source_table, first_batch)
    job(spark, str(tmp_path), f"{tmp_path}/out")
    # Omit the commit log to simulate a run that stopped after writing its first batch but before committing it.
    shutil.copytree(
        tmp_path / "out", tmp_path / "stopped", ignore=shutil.ignore_patterns("commits")
    )
    add_rows(tmp_path, source_table, second_batch)
    expected = run_sql(batch_sql, tmp_path)
    assert_same_rows(job(spark, str(tmp_path), f"{tmp_path}/stopped"), expected)
    assert_same_rows(job(spark, str(tmp_path), f"{tmp_path}/stopped"), expected)
