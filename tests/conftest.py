"""Shared fixtures for the SparkSession and test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from riskloom import settings as sizes
from riskloom.session import build_session
from riskloom.sources.schemas import TABLE_SCHEMAS
from tests.support import add_rows, load_test_table, settings

# These overrides let a few thousand rows exercise the same code paths as tables far above the default thresholds.
TINY_SIZE_OVERRIDES = {
    sizes.BROADCAST_BYTES: 0,
    sizes.SHARD_ROWS: 40,
    sizes.FAN_OUT_SHARD_ROWS: 40,
    sizes.SLICE_ROWS: 10,
    sizes.PERIOD_INTERVALS: 6,
    sizes.HOT_KEY_PROBES: 3,
    sizes.CELL_ROWS: 8,
    sizes.TILE_KNOTS: 16,
}
NON_NULLABLE_COLUMNS = {
    "entity_id",
    "feed",
    "loan_id",
    "edit_id",
    "project",
    "column_name",
    "payment_id",
    "patient_id",
    "line_no",
    "seq",
    "score_id",
    "case_id",
    "model",
    "resample",
}
TABLES_ALLOWING_DUPLICATES = {
    "attribute_edges",
    "attribute_blocklist",
    "status_history",
    "link_probes",
    "loan_extract",
}
SKEWED_VALUES = {"entity_id": 7, "grade": "B", "c1": 0.5}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_sizes(spark):
    with settings(spark, TINY_SIZE_OVERRIDES):
        yield


@pytest.fixture(params=["default sizes", "tiny sizes"])
def any_sizes(request, spark):
    with settings(spark, TINY_SIZE_OVERRIDES if request.param == "tiny sizes" else {}):
        yield


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Return a directory of the smallest tables with injected key skew, nulls, non-finite values and duplicates."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(5)
    for name in TABLE_SCHEMAS:
        table = load_test_table("sf0.001", name)
        if name == "loan_extract":
            # Rows with the same loan_id must stay identical, so deduplicate first and add duplicates after corruption.
            table = table.take(np.unique(table["loan_id"], return_index=True)[1])
        for col_idx, field in enumerate(table.schema):
            corruptions = (
                [(SKEWED_VALUES[field.name], 1 / 3)]
                if field.name in SKEWED_VALUES
                else []
            )
            if pa.types.is_floating(field.type):
                corruptions += [
                    (float("nan"), 0.003),
                    (float("inf"), 0.003),
                    (-0.0, 0.003),
                ]
            if field.name not in NON_NULLABLE_COLUMNS and name != "manifest_edits":
                corruptions.append((None, 0.02))
            for value, fraction in corruptions:
                corrupted = pc.if_else(
                    rng.random(len(table)) < fraction,
                    pa.scalar(value, field.type),
                    table[col_idx],
                )
                table = table.set_column(col_idx, field.name, corrupted)
        add_rows(output_dir, name, table)
        if name in TABLES_ALLOWING_DUPLICATES:
            add_rows(output_dir, name, table.filter(rng.random(len(table)) < 0.1))
    return str(output_dir)
