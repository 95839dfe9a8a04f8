"""Exact top-k inner product search over a forest of M-trees, stored as a table with one row per page."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.mtree import NO_SCORE, Page, build_tree, search_tree
from riskloom.llm.parcels import MAX_PARTITIONS, choose_partition_count
from riskloom.llm.ragged import as_lists, parent_indices, concat_ranges
from riskloom.settings import Setting
from riskloom.workspace import materialize, materialize_as_parquet

# Target number of vectors per tree and of queries per search block.
TREE_VECTORS = Setting("spark.riskloom.llm.treeVectors", 32_768)
BLOCK_QUERIES = Setting("spark.riskloom.llm.blockQueries", 4096)

PAGE_SCHEMA = (
    "tree long, page long, vec_ids array<long>, vectors array<long>, parent_distances array<double>, "
    "radii array<double>, children array<long>"
)


def quantise(vector: Column | str, scale: float) -> Column:
    """Compute `floor(scale * x)` for each component. Values that are null, non-finite or overflow int64 become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantise_component)


@dataclass(frozen=True)
class VectorIndex:
    """An index that partitions all valid vectors across M-trees of bounded size.

    Both the indexed rows and the queries have an integer `vec_id` and an integer array `vector`. A row is dropped if
    either is null, if the vector contains a null, or if its norm is large enough that an inner product could overflow
    int64. Shorter vectors are zero-padded. Other columns are ignored.
    """

    pages: DataFrame
    tree_ct: int

    @classmethod
    def build(cls, vectors: DataFrame, page_entries: int = 64) -> VectorIndex:
        """Build the index, hash-partitioning rows into trees by id so that duplicate vectors do not cause skew."""
        if page_entries < 2:
            raise ValueError("A page must hold at least two entries.")

        def build_pages(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            pages = build_tree(
                rows["vec_id"].to_numpy(),
                _to_padded_matrix(rows["vector"]),
                page_entries,
            )
            columns = {
                name: as_lists(
                    np.concatenate(values, axis=None),
                    np.array([array.size for array in values]),
                )
                for name, values in zip(Page._fields, zip(*pages))
            }
            return pa.table(
                {
                    "tree": pa.repeat(rows["tree"][0], len(pages)),
                    "page": np.arange(len(pages)),
                    **columns,
                }
            )

        spark = vectors.sparkSession
        num_trees = choose_partition_count(
            spark, vectors.count(), TREE_VECTORS.get(spark)
        )
        partitioned = (
            _filter_valid_vectors(vectors)
            .withColumn("tree", _hash_partition_id(num_trees))
            .repartition(min(num_trees, MAX_PARTITIONS), "tree")
        )
        return cls(
            materialize_as_parquet(
                partitioned.groupBy("tree").applyInArrow(build_pages, PAGE_SCHEMA),
                "vector-pages",
            ),
            num_trees,
        )

    def top_k(self, queries: DataFrame, k: int, exclude_self: bool = True) -> DataFrame:
        """Return each query's k highest inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

        Ties are broken by ascending id, and a query with fewer than k candidates returns them all. Duplicate indexed
        rows are separate candidates; queries are deduplicated by id, keeping the lexicographically smallest vector.
        The result is empty if there are no indexed vectors or no queries.

        Each task searches one tree for one block of queries and emits at most k rows per query.
        """
        if k < 1:
            raise ValueError("k must be positive.")

        def search_block(page_rows: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(page_rows) or not len(query_block):
                return pa.table(
                    {
                        name: np.empty(0, np.int64)
                        for name in ("query_id", "vec_id", "score")
                    }
                )
            pages = _read_pages(page_rows)
            query_ids = query_block["vec_id"].to_numpy()
            vectors = _to_padded_matrix(
                query_block["vector"], pages[0].vectors.shape[1]
            )
            matches = search_tree(
                pages, query_ids if exclude_self else None, vectors, k
            )
            indices = np.nonzero(matches.scores != NO_SCORE)
            return pa.table(
                {
                    "query_id": query_ids[indices[0]],
                    "vec_id": matches.vec_ids[indices],
                    "score": matches.scores[indices],
                }
            )

        unique_queries = materialize(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        num_blocks = max(
            1,
            math.ceil(unique_queries.count() / BLOCK_QUERIES.get(queries.sparkSession)),
        )
        pages = self.pages.withColumn("block", _explode_range(num_blocks))
        query_blocks = unique_queries.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("tree", _explode_range(self.tree_ct))
        num_partitions = min(num_blocks * self.tree_ct, MAX_PARTITIONS)
        group_keys = ("tree", "block")
        pages, query_blocks = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in (pages, query_blocks)
        )
        candidates = pages.cogroup(query_blocks).applyInArrow(
            search_block, "query_id long, vec_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).toDF("vec_id", "vector")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest, or padded or truncated to `width` if given."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _read_pages(rows: pa.Table) -> list[Page]:
    rows = rows.sort_by("page").select(Page._fields)
    pages = (
        Page(*(cell.values.to_numpy() for cell in cells))
        for cells in zip(*rows.columns)
    )
    return [
        page._replace(vectors=page.vectors.reshape(len(page.vec_ids), -1))
        for page in pages
    ]
