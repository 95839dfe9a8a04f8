"""Helpers shared by the tests."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.settings import Setting
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import as_struct, literal_table


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(statement: str, input_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table_name} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(statement))


def add_rows(
    input_dir: str | Path,
    table_name: str,
    rows: pa.Table | Iterable[Sequence[Any] | Mapping[str, Any]],
) -> None:
    """Append a Parquet file to an input table. Rows are tuples in column order, or mappings; omitted columns are null."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(as_struct(TABLE_SCHEMAS[table_name]))
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        rows = pa.Table.from_pylist(records, schema)
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from the given rows."""
    return literal_table(spark, rows, schema)


@contextmanager
def settings(spark: SparkSession, values: Mapping[Setting, int]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {setting: setting.get(spark) for setting in values}
    try:
        for setting, value in values.items():
            spark.conf.set(setting.key, value)
        yield
    finally:
        for setting, value in original_values.items():
            spark.conf.set(setting.key, value)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute the AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def load_test_table(scale: str, table_name: str) -> pa.Table:
    """Read a test table at the given scale factor as an Arrow table."""
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            pa.array(map(str, values.to_pylist()), pa.string())
            if pa.types.is_list(values.type)
            else values
        )
        for values in table.columns
    ]
    exact_keys = [values for values in columns if not pa.types.is_floating(values.type)]
    float32_keys = [
        values.cast(pa.float32(), safe=False)
        for values in columns
        if pa.types.is_floating(values.type)
    ]
    sort_keys = pa.table(
        {f"key{i}": values for i, values in enumerate(exact_keys + float32_keys)}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, names=table.column_names).take(order)
