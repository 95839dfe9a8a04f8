"""Writers for result tables.

None of these writers clears the output directory. A plain write fails if the path exists, and a dynamic partition
overwrite replaces only the partitions present in the input.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.dates import DATE_PARTS
from riskloom.settings import SHUFFLE_PARTITIONS
from riskloom.sources.tables import literal_table
from riskloom.workspace import list_directory, path_exists


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in the column order of `schema`, or return an empty DataFrame if the path is missing."""
    if not path_exists(spark, path):
        return literal_table(spark, [], schema)
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return (
        spark.read.schema(nullable_schema)
        .parquet(path)
        .select(*[f"`{name}`" for name in schema.names])
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back."""
    _repartition_for_write(df, partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return read_or_empty(df.sparkSession, path, df.schema)


def write_by_date(df: DataFrame, path: str) -> DataFrame:
    """Write a new table partitioned by its year, month and day columns, and read it back."""
    return write_table(df, path, DATE_PARTS)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write the next snapshot version of a table and read it back. Earlier versions remain readable."""
    return write_table(
        df,
        f"{path}/snapshot-{max(_list_snapshot_versions(df.sparkSession, path), default=0) + 1:08d}",
    )


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest complete snapshot, as indicated by its `_SUCCESS` marker."""
    for version in sorted(_list_snapshot_versions(spark, path), reverse=True):
        if path_exists(spark, f"{path}/snapshot-{version:08d}/_SUCCESS"):
            return spark.read.parquet(f"{path}/snapshot-{version:08d}")
    raise FileNotFoundError(f"There is no complete snapshot in {path}.")


def write_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build independent reports concurrently and write each to `<output_dir>/<name>`."""

    def write_report(name: str) -> None:
        reports[name]().write.parquet(f"{output_dir}/{name}")

    run_concurrently(spark, [partial(write_report, name) for name in reports])


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in `df`. The write is idempotent."""
    if not partition_by:
        raise ValueError("Name at least one partition column.")
    writer = _repartition_for_write(df, partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").format(
        file_format
    ).save(path)


def _list_snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name.removeprefix("snapshot-"))
        for name in list_directory(spark, path)
        if name.startswith("snapshot-")
    ]


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition by range to balance write tasks: a small partition gets one file, a large one spans many tasks."""
    if not partition_by:
        return df
    tagged = df.withColumn("_source", F.spark_partition_id())
    return tagged.repartitionByRange(
        SHUFFLE_PARTITIONS.get(df.sparkSession), *partition_by, "_source"
    ).drop("_source")
