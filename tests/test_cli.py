"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from riskloom.cli import find_jobs, main
from tests.support import data_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in find_jobs())
    assert "read_link_tables" not in help_text


def test_passes_options_to_job_and_saves_result(spark, tmp_path):
    main(
        [
            "top_scored_cases",
            data_dir("sf0.001"),
            "--k",
            "2",
            "--save-to",
            f"{tmp_path}/top",
        ]
    )
    assert {row.rank_no for row in spark.read.parquet(f"{tmp_path}/top").collect()} == {
        1,
        2,
    }
