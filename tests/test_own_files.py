"""Test both screening stages and the imputation study on user files with no schema or primary key."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskloom.cli import main
from riskloom.operators.manifest import ManifestError
from riskloom.plans.projects import screen_file
from riskloom.sources.sinks import read_snapshot

EDITS_CSV = """edit_id,project,column_name,treatment,role,encoding
1,late,Paid Late,,LabelBinary,
2,debt,Debt.Share,,LabelRegress,
3,draft,Noise,,Ignore,
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory containing a CSV of 200 rows, each written twice, and the stage one output."""
    base_dir = tmp_path_factory.mktemp("own")
    rng = np.random.default_rng(1)
    debt, noise = rng.random((2, 200))
    lines = [
        f"{debt[n]},{noise[n] if n % 20 else ''},{'ab'[n % 2]},{int(debt[n] > 0.6)}"
        for n in range(200)
    ]
    (base_dir / "clients.csv").write_text(
        "\n".join(["Debt.Share,Noise,Branch,Paid Late", *lines * 2])
    )
    (base_dir / "edits.csv").write_text(EDITS_CSV)
    main(
        [
            "confirm_file",
            f"{base_dir}/clients.csv",
            "--edits-path",
            f"{base_dir}/edits.csv",
            "--out-dir",
            f"{base_dir}/one",
        ]
    )
    return base_dir


def run_screening(spark, base_dir, project, **options):
    report_df = screen_file(
        spark,
        f"{base_dir}/clients.csv",
        f"{base_dir}/one",
        project,
        f"{base_dir}/two",
        **options,
    )
    return report_df.toArrow().to_pandas().set_index("column_name")


def test_min_variance_and_test_pct_are_configurable(spark, folder):
    report = run_screening(spark, folder, "debt", min_variance=0.15, test_pct=33)
    assert report.feature_ct.to_dict() == {
        "Debt.Share": 0,
        "Noise": 0,
        "Branch": 2,
        "Paid Late": 1,
    }
    assert (report.fit_ct == 380 - math.ceil(380 * 0.33)).all() and (
        report.score < 0.2
    ).all()


def test_invalid_manifest_is_rejected(spark, folder):
    with pytest.raises(ManifestError, match="no_label"):
        run_screening(spark, folder, "draft")
