"""Exact near-duplicate clustering: a Jaccard self-join on word shingles, with prefix filtering on token combinations.

Documents that share a signature form a *bucket*. Near duplicates can fill entire buckets, so their pairs are never
enumerated. Identical sets are deduplicated first. Each document is then compared with the leader of each of its
buckets, which connects nearly every cluster. Remaining pairs are verified only if they are still in different
components and pass the size, prefix and bitmap filters. No edge that could change a component is missed.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.blocks import Blocks
from riskloom.llm.components import connected_components, skew_aware_left_join
from riskloom.llm.prefixes import BITMAP_WORDS, SHINGLE_SET_SCHEMA, PrefixScheme
from riskloom.llm.texts import chunked_udf, unique_column_name
from riskloom.operators.joins import balanced_join
from riskloom.workspace import (
    materialize,
    eager_shuffle_cleanup,
    materialize_as_parquet,
)

# A group of at least this many same-size sets in a bucket gets its own leader, in case the bucket's is dissimilar.
LARGE_BUCKET_SIZE = 16
WORD_BYTES = 6


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    class_limits: tuple[int, ...] = (32, 1024),
) -> DataFrame:
    """Group documents that are transitively connected by a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the group. Shingles are n-grams of
    whitespace-delimited words, ASCII-lowercased and identified by a 64-bit hash. A text shorter than `shingle_words`
    is a single shingle. Shingles with a document frequency above the first of `class_limits` are indexed in pairs,
    above the second in triples, and so on; this only affects performance.

    Null texts and texts with no words match nothing. Rows with the same id are merged into one document with the union
    of their shingles, and yield one output row. Rows with a null id are dropped. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Need at least one word per shingle, and a threshold above 0 and up to 1."
        )
    scheme = PrefixScheme(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        tuple(sorted(class_limits)),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks = Blocks.of(docs)
        doc_freqs = blocks.count_documents(scheme.tally, bytes_apart=WORD_BYTES)
        sets = materialize_as_parquet(
            blocks.receive(doc_freqs, scheme.index, SHINGLE_SET_SCHEMA), "shingle-sets"
        )
        doc_ct = sets.count()
        indexed = sets.filter(F.size("signatures.reach") > 0)

        canonical_ids = materialize(
            indexed.groupBy("digest").agg(F.min("doc_id").alias("original"))
        )
        duplicates = skew_aware_left_join(
            indexed.select("doc_id", "digest"), doc_ct, canonical_ids, ["digest"]
        )
        duplicates = materialize(
            duplicates.filter("doc_id != original").select("doc_id", "original")
        )
        distinct_sets = indexed.join(duplicates, "doc_id", "left_anti")
        postings = materialize_as_parquet(
            distinct_sets.select("doc_id", "size", F.inline("signatures")), "signatures"
        )
        roots = _find_components(postings, distinct_sets, doc_ct, scheme.threshold)

    nodes = sets.join(duplicates, "doc_id", "left").select(
        "doc_id", "size", F.coalesce("original", "doc_id").alias("node")
    )
    return skew_aware_left_join(nodes, doc_ct, roots, ["node"]).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "node").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per group from `near_duplicate_groups`, plus all rows with a null id."""
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    join_key = unique_column_name(docs, "first_id")
    root_ids = groups.filter("doc_id = component_id").select(
        F.col("doc_id").alias(join_key)
    )
    deduplicated = docs.join(
        root_ids, F.col("doc_id") == F.col(join_key), "left_semi"
    ).dropDuplicates(["doc_id"])
    return deduplicated.unionByName(docs.filter(F.isnull("doc_id")))


def _find_components(
    postings: DataFrame, sets: DataFrame, doc_ct: int, threshold: Fraction
) -> DataFrame:
    """Find the components of the distinct sets from their `postings`: `doc_id`, `size`, `signature` and `reach`."""
    bucket_pairs = _leader_pairs(postings, doc_ct, ["signature"], 2)
    same_size_pairs = _leader_pairs(
        postings.filter("reach >= size"),
        doc_ct,
        ["signature", "size"],
        LARGE_BUCKET_SIZE,
    )
    leader_pairs = materialize(bucket_pairs.union(same_size_pairs).distinct())
    roots = connected_components(_verify(leader_pairs, sets, doc_ct, threshold))

    checked_pairs = leader_pairs.union(leader_pairs.select("other_id", "doc_id"))
    cross_pairs = _cross_component_pairs(postings, sets, roots, doc_ct, threshold)
    unchecked_pairs = materialize(
        cross_pairs.join(checked_pairs, ["doc_id", "other_id"], "left_anti")
    )
    new_edges = materialize(_verify(unchecked_pairs, sets, doc_ct, threshold))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _leader_pairs(
    postings: DataFrame, doc_ct: int, bucket_keys: list[str], min_bucket_size: int
) -> DataFrame:
    """Pair each bucket member with the leader, which has the fewest rarer tokens and so is closest to the others."""
    leader_rank = F.struct(
        (F.col("size") - F.col("reach")).alias("lack"),
        *_alias_as_other("doc_id", "size", "reach"),
    )
    leaders = postings.groupBy(*bucket_keys).agg(
        F.min(leader_rank).alias("leader"), F.count("*").alias("member_ct")
    )
    leaders = materialize(
        leaders.filter(F.col("member_ct") >= min_bucket_size).select(
            *bucket_keys, "leader.*"
        )
    )
    pairs = skew_aware_left_join(postings, doc_ct, leaders, bucket_keys).filter(
        "doc_id != other_id"
    )
    return pairs.filter("size <= other_reach AND other_size <= reach").select(
        "doc_id", "other_id"
    )


def _cross_component_pairs(
    postings: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    doc_ct: int,
    threshold: Fraction,
) -> DataFrame:
    """Return cross-component candidate pairs that share a signature, with each `size` at most the other's `reach`.

    The smaller set of a pair always has `reach >= size`. Those postings are grouped by size and component, and each
    set is filtered against group summaries before being joined to the members of matching groups. The Hamming distance
    of two bitmaps is a lower bound on the number of differing tokens (Sandes, Teodoro and Melo, 2020), which prunes
    most false positives.
    """
    labelled = postings.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "doc_id"))
    is_mixed = (F.min("root") < F.max("root")) & F.bool_or(
        F.col("reach") >= F.col("size")
    )
    buckets = labelled.groupBy("signature").agg(
        F.when(is_mixed, F.bit_xor(F.xxhash64("doc_id"))).alias("members")
    )
    # Sets with a common passage share many signatures, so deduplicate buckets that have identical members.
    probes = skew_aware_left_join(
        labelled, doc_ct, materialize(buckets.dropna()), ["signature"]
    ).dropna()
    probes = probes.groupBy("members", "doc_id", "size", "root").agg(
        F.max("reach").alias("reach")
    )
    probes = materialize(probes.join(sets.select("doc_id", "bitmap"), "doc_id"))

    group_keys = ["members", "other_size", "other_root"]
    indexed = probes.filter("reach >= size").select(
        "members", *_alias_as_other("doc_id", "size", "reach", "root", "bitmap")
    )
    numerator, denominator = threshold.as_integer_ratio()

    def format_per_word(template: str) -> list[str]:
        return [template.format(word_index) for word_index in range(BITMAP_WORDS)]

    def passes_bitmap_filter(differing_bits: str) -> Column:
        distance = F.expr(
            " + ".join(format_per_word(f"bit_count({differing_bits})"))
        ).cast("long")
        return distance * (denominator + numerator) <= (denominator - numerator) * (
            F.col("size") + F.col("other_size")
        )

    and_bits = F.array(
        *map(F.expr, format_per_word("bit_and(other_bitmap[{0}])"))
    ).alias("and_bits")
    or_bits = F.array(*map(F.expr, format_per_word("bit_or(other_bitmap[{0}])"))).alias(
        "or_bits"
    )
    groups = indexed.groupBy(*group_keys).agg(
        F.max("other_reach").alias("shelf_reach"), and_bits, or_bits
    )
    group_filter = F.expr(
        "root != other_root AND other_size <= least(size, reach) AND size <= shelf_reach"
    )
    group_filter &= passes_bitmap_filter(
        "(bitmap[{0}] & ~or_bits[{0}]) | (and_bits[{0}] & ~bitmap[{0}])"
    )
    matches = materialize(
        balanced_join(probes, groups, ["members"], where=group_filter).drop(
            "and_bits", "or_bits"
        )
    )

    pair_filter = F.expr(
        "size <= other_reach AND (other_size < size OR other_id < doc_id)"
    )
    pair_filter &= passes_bitmap_filter("bitmap[{0}] ^ other_bitmap[{0}]")
    return (
        balanced_join(matches, indexed, group_keys, where=pair_filter)
        .select("doc_id", "other_id")
        .distinct()
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, doc_ct: int, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least `threshold`."""
    joined = skew_aware_left_join(
        pairs, doc_ct, sets.select("doc_id", "size", "tokens"), ["doc_id"]
    )
    joined = skew_aware_left_join(
        joined,
        doc_ct,
        sets.select(*_alias_as_other("doc_id", "size", "tokens")),
        ["other_id"],
    )
    overlap, (numerator, denominator) = (
        chunked_udf(_intersection_sizes, "long")("tokens", "other_tokens"),
        threshold.as_integer_ratio(),
    )
    is_similar = overlap * (numerator + denominator) >= numerator * (
        F.col("size") + F.col("other_size")
    )
    return joined.filter(is_similar).select("doc_id", "other_id")


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name.removeprefix('doc_')}") for name in names]


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = (
        (np.frombuffer(blob.as_py(), np.uint64) for blob in pair)
        for pair in zip(left, right)
    )
    return pa.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs], pa.int64()
    )
