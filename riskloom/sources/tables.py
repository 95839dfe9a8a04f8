"""Parquet, catalog and literal tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.sources.schemas import TABLE_SCHEMAS


def as_struct(schema: str | StructType) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a streaming file source, with its declared schema."""
    # The file source treats a plain path as a directory. A glob pattern can also match a single file.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)) + f"/{{{name}.parquet}}"
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. It is embedded in the query plan, so Spark knows its exact size."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
