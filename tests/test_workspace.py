"""Tests for temporary Spark configuration overrides."""

from __future__ import annotations

from contextlib import ExitStack

from riskloom.workspace import SHUFFLE_CLEANUP_SETTING, eager_shuffle_cleanup


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_job_exits(spark):
    session = spark.newSession()
    first_job = ExitStack()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    first_job.enter_context(eager_shuffle_cleanup(session))
    with eager_shuffle_cleanup(session):
        first_job.close()
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
