"""Point-in-time links between entities and the shared attributes behind them.

`points` are distinct (entity_id, as_of) rows, and `edges` are linkable edges. A linkable value is shared by fewer
entities than the hub degree, which bounds the fan-out of the self-join on attribute value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import abs_days_between
from riskloom.operators.joins import Lookup, lookup_join
from riskloom.operators.links.edges import VALUE_KEY
from riskloom.operators.links.flags import LinkRules

PROBE_KEY = ["entity_id", "as_of"]
PAIR_KEY = [*PROBE_KEY, "link_id"]
ENTITY_VALUE_KEY = ["entity_id", *VALUE_KEY]
DEFAULT_PERIOD_DAYS = 16


def distinct_probes(probes: DataFrame) -> DataFrame:
    """Return the distinct (entity_id, as_of) pairs, dropping rows where either is null."""
    return probes.select(*PROBE_KEY).dropna().distinct()


def edges_as_of(points: DataFrame, edges: Lookup) -> DataFrame:
    """Join each point to its entity's edges that started strictly before `as_of`, including edges that have ended."""
    return edges.fan_out(points, ["entity_id"]).filter(
        "start_ts < as_of AND coalesce(as_of <= links_until, true)"
    )


def build_attribute_history(
    edges: DataFrame, period_days: int = DEFAULT_PERIOD_DAYS
) -> DataFrame:
    """Build a history per entity and value, with non-overlapping validity intervals (`start_ts`, `next_ts`].

    `source_ct` is the running edge count. `marks` holds the first and last start time in each period of
    `period_days`, which is enough to compute exactly any velocity flag whose window covers a period. Running sums
    are computed within periods and then across them, so no task sorts all edges of a skewed key.
    """
    within_period_window = Window.partitionBy(*ENTITY_VALUE_KEY, "period").orderBy(
        "start_ts"
    )
    starts = (
        edges.groupBy(*ENTITY_VALUE_KEY, "links_until", "start_ts")
        .count()
        .withColumn("period", period_index(period_days))
    )
    running_count = F.sum("count").over(within_period_window)
    next_start = F.lead("start_ts").over(within_period_window)
    starts = starts.withColumns({"count": running_count, "next_ts": next_start})

    cross_period_window = Window.partitionBy(*ENTITY_VALUE_KEY).orderBy("period")
    endpoints = F.array_distinct(F.array(F.min("start_ts"), F.max("start_ts")))
    periods = starts.groupBy(*ENTITY_VALUE_KEY, "period").agg(
        F.max("count").alias("period_ct"), endpoints.alias("ends")
    )
    periods = periods.select(
        *ENTITY_VALUE_KEY,
        "period",
        (F.sum("period_ct").over(cross_period_window) - F.col("period_ct")).alias(
            "earlier_ct"
        ),
        F.lead(F.col("ends")[0]).over(cross_period_window).alias("next_period_ts"),
        F.flatten(F.collect_list("ends").over(cross_period_window)).alias("marks"),
    )
    history_exprs = [
        "earlier_ct + count AS source_ct",
        "coalesce(next_ts, next_period_ts) AS next_ts",
    ]
    return starts.join(periods, [*ENTITY_VALUE_KEY, "period"]).selectExpr(
        *ENTITY_VALUE_KEY, "links_until", "start_ts", "marks", *history_exprs
    )


def period_index(period_days: int) -> Column:
    """Return the index of the period containing an edge's `start_ts`."""
    return F.floor(F.unix_date(F.to_date("start_ts")) / period_days)


def velocity_period_days(rules: LinkRules) -> int:
    """Return the longest period, in days, within which any two start times set every velocity flag."""
    return min(rules.spec.velocities.values(), default=DEFAULT_PERIOD_DAYS) + 1


def attributes_at(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per point and attribute value seen for its entity before `as_of`."""
    attributes = edges_as_of(points, Lookup.of(build_attribute_history(edges))).filter(
        "coalesce(as_of <= next_ts, true)"
    )
    return attributes.selectExpr(
        *PROBE_KEY,
        "kind",
        "attr_value",
        "marks[0] AS first_seen",
        "start_ts AS last_seen",
        "source_ct",
    )


def index_edges(edges: DataFrame, rules: LinkRules) -> Lookup:
    """Index edges for matching: encode `kind` as a fact bit and add a `signature` that must overlap for a match.

    Secondary values, such as last names, are the most widely shared but only matter for entities that also share a
    primary value. In a large graph their signature is therefore a 64-bit Bloom filter of the entity's primary
    values, which prunes most irrelevant matches before the shuffle with no false negatives.
    """
    encoded_edges = Lookup.of(
        edges.withColumns({"kind": rules.kind_fact("kind"), "signature": F.expr("~0L")})
    )
    if encoded_edges.is_small:
        return encoded_edges
    is_primary = F.col("kind").isin(
        [rules.bits[kind] for kind in rules.spec.primary_kinds]
    )
    primary = encoded_edges.table.filter(is_primary)
    secondary = encoded_edges.table.filter(~is_primary).drop("signature")
    signatures = primary.groupBy("entity_id").agg(
        F.expr("bit_or(shiftleft(1L, hash(attr_value) & 63)) AS signature")
    )
    return Lookup.of(
        primary.unionByName(lookup_join(secondary, signatures, ["entity_id"]))
    )


def find_matches(source_edges: DataFrame, edges: Lookup) -> DataFrame:
    """Join indexed edges to other entities' edges on attribute value, adding `link_id`, `link_start_ts`, etc."""
    link_exprs = [
        f"{name} AS link_{name}"
        for name in edges.table.columns
        if name not in (*ENTITY_VALUE_KEY, "links_until")
    ]
    candidate_edges = edges.select(*VALUE_KEY, "entity_id AS link_id", *link_exprs)
    return candidate_edges.fan_out(source_edges, VALUE_KEY).filter(
        "link_id != entity_id AND (signature & link_signature) != 0"
    )


def matches_as_of(points: DataFrame, edges: Lookup) -> DataFrame:
    """Return each point's matches where both edges started strictly before `as_of`."""
    return find_matches(edges_as_of(points, edges).drop("links_until"), edges).filter(
        "link_start_ts < as_of"
    )


def match_facts(rules: LinkRules) -> Column:
    """Return the bitmask encoding a match's attribute kind and velocity flags."""
    return F.col("kind") + rules.velocity_facts(
        abs_days_between("start_ts", "link_start_ts")
    )


def count_matches(points: DataFrame, edges: DataFrame, rules: LinkRules) -> DataFrame:
    """Return one row per point and linked entity, with match counts by kind and 0/1 velocity flags."""
    indexed_history = index_edges(
        build_attribute_history(edges, velocity_period_days(rules)), rules
    )
    matches = matches_as_of(points, indexed_history).filter(
        "coalesce(as_of <= next_ts, true)"
    )
    matches = matches.filter("coalesce(as_of <= link_next_ts, true)")

    def min_distance(
        timestamps_col: str, distance_fn: Callable[[Column], Column]
    ) -> Column:
        return F.array_min(
            F.transform(
                timestamps_col, lambda ts: F.when(ts < F.col("as_of"), distance_fn(ts))
            )
        )

    min_gap_days = min_distance(
        "marks",
        lambda entity_ts: min_distance(
            "link_marks", lambda link_ts: abs_days_between(entity_ts, link_ts)
        ),
    )
    matches = matches.select(
        *PAIR_KEY,
        "kind",
        min_gap_days.alias("days"),
        F.expr("source_ct * link_source_ct AS match_ct"),
    )
    fact_mask = F.bit_or(F.col("kind") + rules.velocity_facts(F.col("days"))).alias(
        "facts"
    )
    counts = [
        F.expr(f"sum(if(kind = {rules.bits[kind]}, match_ct, 0)) AS {kind}")
        for kind in rules.spec.kinds
    ]
    pairs = matches.groupBy(*PAIR_KEY).agg(fact_mask, *counts)
    velocity_flags = [
        f"int({rules.has(name)}) AS {name}" for name in rules.spec.velocities
    ]
    return pairs.filter(rules.is_link()).selectExpr(
        *PAIR_KEY, *rules.spec.kinds, *velocity_flags
    )
