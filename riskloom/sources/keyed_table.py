"""Upserts into a plain Parquet table, with cost proportional to the batch size rather than the table size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.operators.ordering import descending_key, top_k
from riskloom.sources.sinks import read_or_empty
from riskloom.sources.tables import literal_table
from riskloom.workspace import list_directory, touch

BASE, DELTA = "base", "delta"


class Part(NamedTuple):
    """A data directory: either a base (the full table as of a version) or a delta (one version's changes)."""

    version: int
    kind: str
    name: str


def latest_wins(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version."""
    return top_k(rows, [descending_key("_version")], 1, by=key)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base plus subsequent deltas.

    Each upsert appends a delta, and reads merge the deltas with the base. After `max_deltas` deltas, the next upsert
    compacts the table into a new base. A part is visible only once it has a marker in `committed`, so a job can safely
    be interrupted at any time. Parts are immutable and never cleaned up automatically: those older than the latest
    base may be deleted once no reader uses them.

    `merge(rows, key)` reduces rows, which include a `_version` column, to one per key. It must give the same result
    if any subset of the rows is merged first.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame] = latest_wins
    max_deltas: int = 32

    def exists(self) -> bool:
        """Return whether the table has any committed parts."""
        return bool(self._parts())

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        part_dfs = [self._read(part) for part in self._parts()] or [
            literal_table(self.spark, [], self.schema)
        ]
        return (
            self._merged(part_dfs)
            if len(part_dfs) > 1
            else part_dfs[0].drop("_version")
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows as the next version. A no-op if `version` is given and the table is already at or past it."""
        parts = self._parts()
        current_version = parts[-1].version if parts else -1
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        kind = DELTA if 0 < len(parts) <= self.max_deltas else BASE
        to_compact = [self._read(part) for part in parts if kind == BASE]
        name = f"{version:012d}-{kind}-{uuid.uuid4().hex}"
        self._merged(
            [*to_compact, rows.withColumn("_version", F.lit(version))]
        ).write.parquet(f"{self.folder}/{name}")
        touch(self.spark, f"{self.folder}/committed/{name}")

    def _parts(self) -> list[Part]:
        """List the latest committed base and all subsequent deltas, in version order."""
        parts = []
        for name in sorted(list_directory(self.spark, f"{self.folder}/committed")):
            version, kind, _ = name.split("-")
            parts = [*(parts if kind == DELTA else []), Part(int(version), kind, name)]
        return parts

    def _read(self, part: Part) -> DataFrame:
        df = read_or_empty(self.spark, f"{self.folder}/{part.name}", self.schema)
        return df.withColumn("_version", F.lit(part.version))

    def _merged(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return self.merge(reduce(DataFrame.unionByName, dfs), self.key).select(
            *self.schema.names
        )
