"""Build linkable entity-to-attribute-value edges from raw attribute feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import typed_literal
from riskloom.operators.joins import lookup_join
from riskloom.operators.links.spec import LinkSpec
from riskloom.operators.ordering import top_k
from riskloom.workspace import materialize

VALUE_KEY = ["attr_value", "kind"]


def filter_trusted_edges(feed_rows: DataFrame, spec: LinkSpec) -> DataFrame:
    """Filter feed rows to the spec's entity type, feeds and kinds, and add the `kind` name.

    Rows with a null value or start time are dropped.
    """
    kind_names: dict[str, dict[str, str]] = {}
    for name, (attr_type, subtype) in spec.kinds.items():
        kind_names.setdefault(attr_type, {})[subtype] = name
    kind = typed_literal(kind_names, "map<string, map<string, string>>")[
        F.col("attr_type")
    ][F.col("attr_subtype")]
    return (
        feed_rows.filter(
            (F.col("entity_type") == spec.entity_type) & F.col("feed").isin(*spec.feeds)
        )
        .select(
            "entity_id",
            kind.alias("kind"),
            "attr_value",
            "source_row",
            "start_ts",
            "end_ts",
            "modified_ts",
        )
        .filter("kind IS NOT NULL AND attr_value IS NOT NULL AND start_ts IS NOT NULL")
    )


def max_timestamp(df: DataFrame, time_col: str) -> Column:
    """Return the column's maximum timestamp as a literal, so that filters on it can be pushed down to the scan."""
    return F.lit(df.agg(F.max(time_col).cast("string")).first()[0]).cast(
        df.schema[time_col].dataType
    )


def filter_to_latest_probe(edges: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep edges that start at or before the latest probe time."""
    return edges.filter(F.col("start_ts") <= max_timestamp(probes, "as_of"))


def get_blocked_values(blocklist: DataFrame, spec: LinkSpec) -> DataFrame:
    """Return the distinct (attr_value, kind) pairs excluded by the blocklist."""
    kinds = [
        {
            "kind": name,
            "type": attr_type,
            "subtype": subtype if attr_type in spec.blocked_by_subtype else None,
        }
        for name, (attr_type, subtype) in spec.kinds.items()
    ]
    return (
        blocklist.select(
            "*",
            F.inline(
                typed_literal(
                    kinds, "array<struct<kind: string, type: string, subtype: string>>"
                )
            ),
        )
        .filter(
            "attr_value IS NOT NULL AND attr_type = type AND (subtype IS NULL OR attr_subtype = subtype)"
        )
        .select(*VALUE_KEY)
        .distinct()
    )


def remove_blocked(edges: DataFrame, blocklist: DataFrame, spec: LinkSpec) -> DataFrame:
    """Drop edges whose value is on the blocklist."""
    return lookup_join(
        edges, get_blocked_values(blocklist, spec), VALUE_KEY, "left_anti"
    ).select(*edges.columns)


def merge_sightings(edges: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate to one row per key, with the earliest start and the latest end and modification times. Idempotent."""
    return edges.groupBy(*key).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.max("modified_ts").alias("modified_ts"),
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Merge duplicates of a source record that arrived through multiple feeds."""
    return merge_sightings(edges, ["entity_id", "kind", "attr_value", "source_row"])


def drop_unshared_values(edges: DataFrame) -> DataFrame:
    """Drop values that belong to a single entity (the majority) before the more expensive steps.

    Values are compared by hash. A collision can retain an unshared value, which the exact counts remove later.
    """
    hashed = edges.withColumn("_hash", F.xxhash64(*VALUE_KEY))
    shared_flags = hashed.groupBy("_hash").agg(
        F.expr("min(entity_id) != max(entity_id) AS is_shared")
    )
    return lookup_join(
        hashed, shared_flags.filter("is_shared").select("_hash"), ["_hash"], "left_semi"
    ).drop("_hash")


def shared_value_degrees(
    edges: DataFrame, blocklist: DataFrame, spec: LinkSpec
) -> DataFrame:
    """Return the entity count, deduplicated edge count, `first_seen` and `is_hub` per shared, unblocked value."""
    deduped_edges = deduplicate_edges(drop_unshared_values(edges))
    degrees = (
        _aggregate_by_value_and_entity(deduped_edges)
        .groupBy("kind", "attr_value")
        .agg(
            F.count("*").alias("entity_ct"),
            F.sum("edge_ct").alias("edge_ct"),
            F.min("first_seen").alias("first_seen"),
        )
    )
    is_hub = F.col("entity_ct") >= spec.hub_degree
    return _filter_shared_unblocked(degrees, blocklist, spec).select(
        *degrees.columns, is_hub.alias("is_hub")
    )


def build_linkable_edges(
    edges: DataFrame,
    blocklist: DataFrame,
    spec: LinkSpec,
    links_until: Column | None = None,
) -> DataFrame:
    """Return the deduplicated edges whose value is shared, not blocklisted and not a hub.

    `links_until` is an optional cutoff time up to which a hub still produces links for probes. It is an expression
    over `hub_since`, the time the value became a hub, and must not be later than that. Hub edges that start before
    the cutoff are kept, with the cutoff in the `links_until` column, which is null for non-hub values. With or
    without a cutoff, fewer than `hub_degree` entities remain per value.
    """
    deduped_edges = materialize(
        deduplicate_edges(drop_unshared_values(edges)).select(
            "entity_id", *VALUE_KEY, "start_ts"
        )
    )
    # Whether and when a value becomes a hub depends only on its earliest entities, so each task shuffles only those.
    earliest_entities = top_k(
        _aggregate_by_value_and_entity(deduped_edges),
        ["first_seen"],
        spec.hub_degree,
        by=VALUE_KEY,
    )
    degrees = earliest_entities.groupBy(*VALUE_KEY).agg(
        F.count("*").alias("entity_ct"),
        F.when(F.count("*") == spec.hub_degree, F.max("first_seen")).alias("hub_since"),
    )
    cutoff = F.lit(None) if links_until is None else links_until
    linkable_values = (
        _filter_shared_unblocked(degrees, blocklist, spec)
        .withColumn("links_until", cutoff.cast(edges.schema["start_ts"].dataType))
        .filter("hub_since IS NULL OR links_until IS NOT NULL")
    )
    edges_with_cutoff = lookup_join(
        deduped_edges, linkable_values.select(*VALUE_KEY, "links_until"), VALUE_KEY
    )
    return edges_with_cutoff.filter("links_until IS NULL OR start_ts < links_until")


def _aggregate_by_value_and_entity(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*VALUE_KEY, "entity_id").agg(
        F.count("*").alias("edge_ct"), F.min("start_ts").alias("first_seen")
    )


def _filter_shared_unblocked(
    degrees: DataFrame, blocklist: DataFrame, spec: LinkSpec
) -> DataFrame:
    return degrees.filter("entity_ct > 1").join(
        get_blocked_values(blocklist, spec), VALUE_KEY, "left_anti"
    )
