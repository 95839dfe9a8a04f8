"""Assign rows to contiguous key ranges without sorting or shuffling the full table."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.columns import column, typed_literal
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.settings import SLICE_ROWS

Keys = Sequence[str | Column]

MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 16
FINE_SLICE_ROWS = 2048
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangeBounds:
    """JSON-encoded lower bounds of every range except the first. Keys are composite and sort ascending, nulls first.

    The bounds are embedded in the query plan as literals, so range assignment is deterministic across consumers and
    task retries. `repartitionByRange` resamples its bounds on each execution and gives no such guarantee.
    """

    key_type: StructType
    bounds: Sequence[str]

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        keys: Keys,
        rows_per_range: int,
        max_ranges: int = MAX_RANGES,
    ) -> RangeBounds:
        """Sample bounds for ranges of about `rows_per_range` rows, or larger ones if that would exceed `max_ranges`."""
        keys_df = df.select(_key_struct(keys).alias("key"))
        key_type = keys_df.schema["key"].dataType.toNullable()
        row_ct = keys_df.count()
        range_ct = min(math.ceil(row_ct / rows_per_range), max_ranges, MAX_RANGES)
        if range_ct < 2:
            return cls(key_type, [])
        step = min(SAMPLES_PER_RANGE, row_ct // range_ct)
        bounds = keys_df.sample(step * range_ct / row_ct, DEFAULT_SEED).select(
            F.explode(
                F.expr(
                    f"filter(sort_array(collect_list(key)), (key, place) -> (place + 1) % {step} = 0)"
                )
            )
        )
        return cls(
            key_type,
            [
                row[0]
                for row in bounds.select(
                    F.to_json("col", LOSSLESS_JSON_OPTIONS)
                ).collect()
            ],
        )

    @classmethod
    def equal(cls, df: DataFrame, keys: Keys, range_ct: int) -> RangeBounds:
        """Compute equal-frequency bounds: row i of n (0-based, in key order) falls in range floor(range_ct * i / n).

        Keys must be unique. Rows are counted in small sampled slices, and only slices containing a bound are sorted.
        """
        slices = cls.sample(
            df, keys, min(SLICE_ROWS.get(df.sparkSession), FINE_SLICE_ROWS)
        )
        sliced_df = slices.number(df, keys, "slice").select(
            "slice", _key_struct(keys).alias("key")
        )
        slice_sizes = dict(sliced_df.groupBy("slice").count().collect())
        *slice_starts, row_ct = accumulate(
            (
                slice_sizes.get(slice_id, 0)
                for slice_id in range(len(slices.bounds) + 1)
            ),
            initial=0,
        )

        bound_positions = [
            position
            for range_id in range(1, range_ct)
            if (position := -(-range_id * row_ct // range_ct)) < row_ct
        ]
        offsets_by_slice: list[list[int]] = [[] for _ in slice_starts]
        for position in bound_positions:
            slice_id = bisect_right(slice_starts, position) - 1
            offsets_by_slice[slice_id].append(position - slice_starts[slice_id])
        bound_offsets = typed_literal(offsets_by_slice, "array<array<bigint>>")[
            F.col("slice")
        ]
        bounds_df = (
            sliced_df.filter(F.size(bound_offsets) > 0)
            .withColumn(
                "place",
                F.expr("row_number() OVER (PARTITION BY slice ORDER BY key) - 1L"),
            )
            .filter(F.array_contains(bound_offsets, F.col("place")))
            .select("slice", "place", F.to_json("key", LOSSLESS_JSON_OPTIONS))
        )
        key_by_position = {
            slice_starts[slice_id] + offset: key
            for slice_id, offset, key in bounds_df.collect()
        }
        return cls(
            slices.key_type, [key_by_position[position] for position in bound_positions]
        )

    def number(self, df: DataFrame, keys: Keys, output_col: str) -> DataFrame:
        """Add each row's 0-based range index as `output_col`, using a binary search over the bounds."""
        tree_levels = {}
        for stride in (
            2**bit for bit in reversed(range(len(self.bounds).bit_length()))
        ):
            bounds_json = F.lit(f"[{', '.join(self.bounds[stride - 1 :: 2 * stride])}]")
            tree_levels[f"_every_{stride}"] = F.from_json(
                bounds_json,
                f"array<{self.key_type.simpleString()}>",
                LOSSLESS_JSON_OPTIONS,
            )
        df = df.withColumns(
            {
                "_key": _key_struct(keys).cast(self.key_type),
                "_node": F.lit(0),
                **tree_levels,
            }
        )
        for level in tree_levels:
            df = df.withColumn(
                "_node", F.expr(f"2 * _node + if(get({level}, _node) <= _key, 1, 0)")
            )
        # The explode blocks predicate pushdown. A pushed-down filter expression would double in size at each search step.
        return df.withColumn(output_col, F.expr("explode(array(_node))")).drop(
            "_key", "_node", *tree_levels
        )


def _key_struct(keys: Keys) -> Column:
    return F.struct(*[column(key).alias(f"k{index}") for index, key in enumerate(keys)])
