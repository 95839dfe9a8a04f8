"""Test delimited files, table storage and the shared checkpoint directory. Malformed input is synthetic."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom.sources import keyed_table, sinks
from riskloom.sources.tables import as_struct
from riskloom.workspace import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    resolve_output_dir,
    get_checkpoint_dir,
)
from tests.support import create_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "k int, v int"


def keep_largest(rows, key):
    return rows.groupBy(*key).max("v").toDF("k", "v")


def test_write_table_does_not_overwrite_existing_directory(spark, tmp_path):
    Path(tmp_path, "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        sinks.write_table(spark.range(1), str(tmp_path))
    assert Path(tmp_path, "keep.txt").read_text() == "mine"


def test_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    for rows in ([(1, 10), (2, 20), (2, 21)], [(2, 22)], []):
        sinks.overwrite_partitions(
            create_df(spark, KEY_VALUE_SCHEMA, rows), str(tmp_path), ["k"]
        )
    assert collect_sorted_rows(
        sinks.read_or_empty(spark, str(tmp_path), as_struct(KEY_VALUE_SCHEMA))
    ) == [(1, 10), (2, 22)]


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 20) AS k", "id"
    )
    sinks.write_table(skewed_df, f"{tmp_path}/t", ["k"])
    assert len(list(tmp_path.glob("t/k=0/*.parquet"))) >= 3


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    for value in (1, 2):
        sinks.write_snapshot(
            create_df(spark, KEY_VALUE_SCHEMA, [(0, value)]), str(tmp_path)
        )
    Path(tmp_path, "snapshot-00000003").mkdir()
    assert collect_sorted_rows(sinks.read_snapshot(spark, str(tmp_path))) == [(0, 2)]


def test_upsert_is_incremental_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = keyed_table.KeyedTable(
        spark,
        str(tmp_path),
        as_struct(KEY_VALUE_SCHEMA),
        ["k"],
        keep_largest,
        max_deltas=2,
    )
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(k, 0) for k in range(4000)]), 0)
    base_files = set(tmp_path.glob("*/*.parquet"))
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(k, 9) for k in range(200)]), 1)
    files = set(tmp_path.glob("*/*.parquet"))
    assert (
        base_files < files
        and spark.read.parquet(*map(str, files - base_files)).count() == 200
    )

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "touch", interrupt_commit)
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(200, 9)]), 2)
    assert table.read().filter("v = 9").count() == 200
    for key, version in [(200, 2), (3000, 2), (201, 3)]:
        table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(key, 9), (0, 1)]), version)
    assert collect_sorted_rows(table.read()) == [
        (k, 9 if k < 202 else 0) for k in range(4000)
    ]
    assert all("3-base" in path for path in table.read().inputFiles())


def test_checkpoints_and_outputs_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1
        and materialized_df.count() == 3
    )
    assert resolve_output_dir(spark, "job").startswith(f"{checkpoint_dir}/job-")


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)
