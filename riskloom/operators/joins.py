"""Equi-joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from riskloom.concurrency import core_count
from riskloom.functions.columns import all_of, column, columns_of_type
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.operators.limits import size_in_bytes
from riskloom.settings import BROADCAST_BYTES, FAN_OUT_SHARD_ROWS, SHARD_ROWS
from riskloom.workspace import materialize

MAX_HOT_KEYS = 10_000
MAX_SHARDS = 4096
SAMPLES_PER_SHARD = 50
SHARD_COLUMNS = ("_left_shard", "_right_shard")


@dataclass(frozen=True)
class Lookup:
    """A lookup table that is materialized and sized once. Joins broadcast it if small, and salt hot keys otherwise."""

    table: DataFrame
    byte_ct: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        table = materialize(df)
        return cls(table, size_in_bytes(table))

    @property
    def is_small(self) -> bool:
        return self.byte_ct <= BROADCAST_BYTES.get(self.table.sparkSession)

    def select(self, *expressions: str) -> Lookup:
        """Project the table. The size estimate is reused, so the resulting rows must not be much wider."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        where: Column | None = None,
        reread: bool = True,
    ) -> DataFrame:
        """Equi-join the table to `df`, with `where` as an optional extra join condition.

        Detecting hot keys takes an extra pass over `df`. If `df` is expensive to recompute, pass `reread=False` to
        checkpoint it first.
        """
        if self.is_small:
            return _join(df, F.broadcast(self.table), on, how, where)
        return balanced_join(
            df if reread else materialize(df), self.table, on, how, where
        )

    def fan_out(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner-join the table to `df`. The join multiplies rows, so even a small `df` is spread across all cores."""
        spark = df.sparkSession
        if self.is_small:
            return self.join(
                df.repartition(core_count(spark), *map(column, df.columns)), on
            )
        return balanced_join(
            df, self.table, on, shard_rows=FAN_OUT_SHARD_ROWS.get(spark)
        )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a typically small lookup table, broadcasting it if its size allows and salting hot keys otherwise."""
    return Lookup.of(lookup_df).join(df, on, how)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    shard_rows: int | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join that limits each task to roughly `shard_rows` rows per key.

    The left input is read twice. For inner joins, so is the right input.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Cannot balance a {how} join.")
    shard_rows = shard_rows or SHARD_ROWS.get(left.sparkSession)
    left, right, join_keys = salt_skewed_keys(
        left, right, on, shard_rows, split_right=how == "inner"
    )
    return _join(left, right, join_keys, how, where).drop(*SHARD_COLUMNS)


def salt_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    shard_rows: int,
    split_right: bool = True,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both salted DataFrames and their join keys. Rows that match on `on` still match exactly once.

    A hot key's rows are split into shards, and the other side's rows for that key are replicated to each shard.
    Only the most skewed keys are salted, and they are identified by hash, which bounds the size of the broadcast
    key list. All other keys hold a negligible share of the rows and are not split.
    """
    key_hash = F.xxhash64(
        *[column(name).try_cast(left.schema[name].dataType) for name in on]
    ).alias("_token")
    left_keys = left.select(key_hash, F.lit(True).alias("is_left"))
    hot_keys = _find_skewed_keys(
        (
            left_keys.union(right.select(key_hash, F.lit(False)))
            if split_right
            else left_keys
        ),
        shard_rows,
    )
    hot_keys_arrow = hot_keys.toArrow()
    if hot_keys_arrow.num_rows == 0:
        return left, right, list(on)
    shard_counts = F.broadcast(
        left.sparkSession.createDataFrame(hot_keys_arrow, hot_keys.schema)
    )
    left, right = (
        df.select("*", key_hash).join(shard_counts, "_token", "left").drop("_token")
        for df in (left, right)
    )
    return (
        _add_salt(left, own="_left", other="_right"),
        _add_salt(right, own="_right", other="_left"),
        [*on, *SHARD_COLUMNS],
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, where: Column | None
) -> DataFrame:
    if where is None:
        return left.join(right, list(on), how)
    key_aliases = {name: f"_other_{name}" for name in on}
    keys_match = all_of(
        column(name) == column(alias) for name, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), keys_match & where, how
    ).drop(*key_aliases.values())


def _find_skewed_keys(key_hashes: DataFrame, shard_rows: int) -> DataFrame:
    """Estimate each side's shard count per hot key. Sampling is accurate enough and keeps the shuffle small."""
    samples_per_shard = min(shard_rows, SAMPLES_PER_SHARD)
    shard_count_exprs = [
        F.expr(
            f"int(least(greatest(ceil(count_if({predicate}) / {samples_per_shard}), 1), {MAX_SHARDS})) AS _{side}_shards"
        )
        for side, predicate in (("left", "is_left"), ("right", "NOT is_left"))
    ]
    shard_counts = (
        key_hashes.sample(samples_per_shard / shard_rows, DEFAULT_SEED)
        .groupBy("_token")
        .agg(*shard_count_exprs)
    )
    num_shard_pairs = F.col("_left_shards") * F.col("_right_shards")
    return (
        shard_counts.filter(num_shard_pairs > 1)
        .orderBy(num_shard_pairs.desc())
        .limit(MAX_HOT_KEYS)
    )


def _add_salt(df: DataFrame, own: str, other: str) -> DataFrame:
    """Assign each row to one shard on its own side of the join, and replicate it to every shard on the other side.

    The salt hashes in the partition ID, so duplicate rows from different input partitions are not forced into the
    same shard. Unlike a random salt, it is deterministic across task retries.
    """
    num_own_shards, num_other_shards = (
        F.coalesce(f"{prefix}_shards", F.lit(1)) for prefix in (own, other)
    )
    salt = F.xxhash64(
        F.spark_partition_id(), *map(column, columns_of_type(df, AtomicType))
    )
    return (
        df.withColumn(f"{own}_shard", F.pmod(salt, num_own_shards).cast("int"))
        .withColumn(
            f"{other}_shard", F.explode(F.sequence(F.lit(0), num_other_shards - 1))
        )
        .drop("_left_shards", "_right_shards")
    )
