"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that gives all vectors the same norm,
and queries are padded with a zero (Bachrach et al., 2014). The largest inner products then correspond to the smallest
Euclidean distances.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NO_CHILD = -1
NO_SCORE = np.iinfo(np.int64).min
# Upper bound on distance rounding error, relative to the vector norms. Entries within this margin are never pruned.
ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """The entries of one node. In an internal node, each entry points to a child and stores its covering radius."""

    vec_ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class Matches(NamedTuple):
    """Top-k scores (padded with `NO_SCORE`) and vector ids per query, plus the number of inner products computed."""

    scores: np.ndarray
    vec_ids: np.ndarray
    product_ct: int


def build_tree(
    vec_ids: np.ndarray, vectors: np.ndarray, page_capacity: int
) -> list[Page]:
    """Bulk-load a balanced tree top-down. The root is the first page."""
    sq_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages = []
    queue = [(np.arange(len(vectors)), None)]
    for members, parent in queue:
        if len(members) <= page_capacity:
            entries, radii, children = (
                members,
                np.zeros(len(members)),
                np.full(len(members), NO_CHILD),
            )
        else:
            subtree_size = page_capacity
            while subtree_size * page_capacity < len(members):
                subtree_size *= page_capacity
            clusters = _split(points, members, -(-len(members) // subtree_size))
            entries = np.array(
                [cluster[_nearest_to_centroid(points[cluster])] for cluster in clusters]
            )
            radii = np.array(
                [
                    _distances(points[cluster], points[entry]).max()
                    for cluster, entry in zip(clusters, entries)
                ]
            )
            children = len(queue) + np.arange(len(clusters))
            queue.extend(zip(clusters, entries))
        parent_dists = (
            np.zeros(len(entries))
            if parent is None
            else _distances(points[entries], points[parent])
        )
        pages.append(
            Page(vec_ids[entries], vectors[entries], parent_dists, radii, children)
        )
    return pages


def search_tree(
    pages: Sequence[Page], exclude_ids: np.ndarray | None, queries: np.ndarray, k: int
) -> Matches:
    """Return the exact top-k inner products for each query, breaking ties by smallest id.

    `exclude_ids` optionally gives one id per query to skip, to avoid self-matches.

    Queries traverse the tree as a batch, so each page is read once and scored with a single matrix multiplication.
    Pages are visited best-first, by their smallest lower bound for any query, and are evaluated only for the queries
    whose results they can still improve.
    """
    max_sq_norm = max(
        np.square(page.vectors, dtype=float).sum(axis=1).max() for page in pages
    )
    sq_norm_sums = np.square(queries, dtype=float).sum(axis=1) + max_sq_norm
    # Below 2 ** 53, floating-point products of integers are exact, and much faster.
    queries = queries.astype(float if sq_norm_sums.max() < 2**53 else np.int64)
    scores = np.full((len(queries), k), NO_SCORE)
    vec_ids = np.zeros((len(queries), k), np.int64)
    search_radii = np.full(len(queries), np.inf)
    product_ct = 0

    def to_distances(rows: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(sq_norm_sums[rows, None] - 2.0 * products, 0))

    queue = [(0.0, 0, np.arange(len(queries)), np.zeros(len(queries)), 0.0)]
    while queue:
        _, page_id, rows, routing_dists, radius = heapq.heappop(queue)
        page, can_improve = pages[page_id], routing_dists - radius <= search_radii[rows]
        rows, routing_dists = rows[can_improve], routing_dists[can_improve]
        # Use the triangle inequality to prune out-of-range entries from the stored distances alone.
        in_range = (
            np.abs(routing_dists[:, None] - page.parent_distances) - page.radii
            <= search_radii[rows, None]
        )
        rows, entries = rows[in_range.any(axis=1)], np.flatnonzero(in_range.any(axis=0))
        products = (
            queries[rows] @ page.vectors[entries].astype(queries.dtype).T
        ).astype(np.int64)
        product_ct += products.size

        if page.children[0] == NO_CHILD:
            if exclude_ids is not None:
                products[exclude_ids[rows, None] == page.vec_ids[entries]] = NO_SCORE
            has_candidate = (products >= scores[rows, -1:]).any(axis=1)
            rows, products = rows[has_candidate], products[has_candidate]
            scores[rows], vec_ids[rows] = _merge_top_k(
                scores[rows], vec_ids[rows], products, page.vec_ids[entries]
            )
            rows = rows[scores[rows, -1] != NO_SCORE]
            search_radii[rows] = to_distances(rows, scores[rows, -1:])[
                :, 0
            ] + ROUNDING_TOLERANCE * np.sqrt(sq_norm_sums[rows])
            continue
        for entry, entry_dists in zip(entries, to_distances(rows, products).T):
            lower_bounds = entry_dists - page.radii[entry]
            if (should_visit := lower_bounds <= search_radii[rows]).any():
                child_state = (
                    rows[should_visit],
                    entry_dists[should_visit],
                    page.radii[entry],
                )
                heapq.heappush(
                    queue,
                    (
                        lower_bounds[should_visit].min(),
                        page.children[entry],
                        *child_state,
                    ),
                )
    return Matches(scores, vec_ids, product_ct)


def _merge_top_k(
    scores: np.ndarray, vec_ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    all_scores = np.hstack([scores, new_scores])
    all_ids = np.hstack([vec_ids, np.broadcast_to(new_ids, new_scores.shape)])
    top_k = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
    return np.take_along_axis(all_scores, top_k, axis=1), np.take_along_axis(
        all_ids, top_k, axis=1
    )


def _split(
    points: np.ndarray, members: np.ndarray, cluster_ct: int
) -> list[np.ndarray]:
    """Recursively bisect members into equal-sized clusters along the axis between two distant pivots.

    Duplicate vectors are split like any others.
    """
    if cluster_ct == 1:
        return [members]
    member_points = points[members]
    pivot_a = member_points[_distances(member_points, member_points[0]).argmax()]
    pivot_b = member_points[_distances(member_points, pivot_a).argmax()]
    members = members[np.argsort(member_points @ (pivot_b - pivot_a), kind="stable")]
    split_idx = len(members) * (cluster_ct // 2) // cluster_ct
    return _split(points, members[:split_idx], cluster_ct // 2) + _split(
        points, members[split_idx:], cluster_ct - cluster_ct // 2
    )


def _nearest_to_centroid(points: np.ndarray) -> int:
    return int(_distances(points, points.mean(axis=0)).argmin())


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)
