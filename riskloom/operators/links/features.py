"""Point-in-time link features: per-flag counts of the entities linked to each probe."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from riskloom.concurrency import run_concurrently
from riskloom.functions.dates import DATE_PARTS, date_parts
from riskloom.operators.intervals import StatusTimeline
from riskloom.operators.joins import Lookup, balanced_join
from riskloom.operators.links.edges import (
    build_linkable_edges,
    filter_trusted_edges,
    filter_to_latest_probe,
)
from riskloom.operators.links.flags import LinkRules
from riskloom.operators.links.pairs import (
    ENTITY_VALUE_KEY,
    PAIR_KEY,
    PROBE_KEY,
    find_matches,
    index_edges,
    match_facts,
    matches_as_of,
    period_index,
    distinct_probes,
    velocity_period_days,
)
from riskloom.operators.links.spec import DEFAULT_SPEC, LinkSpec
from riskloom.operators.ordering import running_totals
from riskloom.settings import HOT_KEY_PROBES
from riskloom.workspace import materialize


@dataclass(frozen=True)
class LinkTables:
    """The three source tables that links are derived from."""

    feed_rows: DataFrame
    blocklist: DataFrame
    history: DataFrame

    def statuses(self, spec: LinkSpec) -> DataFrame:
        """Return the status history for the spec's entity type."""
        return self.history.filter(F.col("entity_type") == spec.entity_type)

    def linkable(
        self,
        spec: LinkSpec,
        up_to: DataFrame | None = None,
        links_until: Column | None = None,
    ) -> DataFrame:
        """Return the linkable edges (see `build_linkable_edges`).

        If a probe table is passed as `up_to`, edges that start after its latest probe are excluded.
        """
        edges = filter_trusted_edges(self.feed_rows, spec)
        if up_to is not None:
            edges = filter_to_latest_probe(edges, up_to)
        return build_linkable_edges(edges, self.blocklist, spec, links_until)


@dataclass(frozen=True)
class LinkGraph:
    """Linkable edges and statuses, materialized once and reused across queries."""

    edges: Lookup
    timeline: StatusTimeline
    rules: LinkRules

    @classmethod
    def build(
        cls,
        tables: LinkTables,
        spec: LinkSpec = DEFAULT_SPEC,
        up_to: DataFrame | None = None,
        links_until: Column | None = None,
        all_statuses: bool = False,
    ) -> LinkGraph:
        """Build the graph from `LinkTables.linkable`. Unclassified statuses are kept only if `all_statuses` is set."""
        rules = LinkRules(spec)

        def prepare_edges() -> Lookup:
            edges = tables.linkable(spec, up_to, links_until)
            # Keep only the first and last edge in each period; the edges in between cannot affect any flag.
            by_period = edges.groupBy(
                *ENTITY_VALUE_KEY,
                "links_until",
                period_index(velocity_period_days(rules)).alias("period"),
            )
            endpoints = by_period.agg(
                F.array_distinct(F.array(F.min("start_ts"), F.max("start_ts"))).alias(
                    "ends"
                )
            )
            return index_edges(
                endpoints.select(
                    *ENTITY_VALUE_KEY,
                    "links_until",
                    F.explode("ends").alias("start_ts"),
                ),
                rules,
            )

        def prepare_timeline() -> StatusTimeline:
            return StatusTimeline.build(
                tables.statuses(spec), None if all_statuses else spec.classed_statuses
            )

        return cls(
            *run_concurrently(
                tables.feed_rows.sparkSession, [prepare_edges, prepare_timeline]
            ),
            rules,
        )

    def features(self, probes: DataFrame) -> DataFrame:
        """Return one row per (entity_id, as_of) row of `probes`, with all link counts and the date parts of `as_of`."""
        probes, unique_probes = probes.select(*PROBE_KEY), distinct_probes(probes)
        hot_entities = (
            probes.groupBy("entity_id")
            .count()
            .filter(F.col("count") > HOT_KEY_PROBES.get(probes.sparkSession))
        )
        if hot_entities.isEmpty():
            spine = probes.join(self._count_at_probes(unique_probes), PROBE_KEY, "left")
        else:
            hot_lookup, unique_probes = Lookup.of(
                hot_entities.select("entity_id")
            ), materialize(unique_probes)
            regular_probes, hot_probes = (
                hot_lookup.join(unique_probes, ["entity_id"], how)
                for how in ("left_anti", "left_semi")
            )
            counts = self._count_at_probes(regular_probes).union(
                self._carry_counts_forward(hot_probes, hot_lookup)
            )
            spine = balanced_join(probes, counts, PROBE_KEY, "left")
        zero_filled = [
            f"coalesce({name}, 0) AS {name}" for name in self.rules.counted_flags()
        ]
        return spine.selectExpr(*PROBE_KEY, *zero_filled).withColumns(
            date_parts("as_of")
        )

    def flagged_links(self, probes: DataFrame, flags: Mapping[str, str]) -> DataFrame:
        """Return one row per distinct probe and linked entity, with its `status` and the given flags as 0/1 columns."""
        links = self._with_status(self._pairs(distinct_probes(probes)))
        return links.selectExpr(
            *PAIR_KEY,
            "status",
            *[f"int({predicate}) AS {name}" for name, predicate in flags.items()],
        )

    def _count_at_probes(self, probes: DataFrame) -> DataFrame:
        """Count links independently for each probe. Costs O(probes * links) per entity."""
        return self._count_flags(
            self._pairs(probes).withColumn("weight", F.lit(1)), PROBE_KEY
        )

    def _carry_counts_forward(self, probes: DataFrame, entities: Lookup) -> DataFrame:
        """Compute counts as running totals of their deltas. Costs O(probes + link changes) per entity.

        A change takes effect just after its timestamp, so a probe with the same timestamp sorts before it.
        """
        count_exprs = {
            name: f"coalesce({name}, 0)" for name in self.rules.counted_flags()
        }
        change_events = self._count_changes(entities).withColumn(
            "is_change", F.lit(True)
        )
        probe_events = probes.selectExpr(
            "entity_id", "as_of AS moment", "false AS is_change"
        )
        events = materialize(
            change_events.unionByName(probe_events, allowMissingColumns=True)
        )
        totals = running_totals(
            events, ["moment", "is_change"], count_exprs, by=["entity_id"]
        )
        return totals.filter("NOT is_change").selectExpr(
            "entity_id", "moment AS as_of", *count_exprs
        )

    def _count_changes(self, entities: Lookup) -> DataFrame:
        """Compute count deltas per entity and `moment` by retracting each link's old state and adding its new one."""
        link_key = ["entity_id", "link_id"]
        matches = find_matches(
            entities.join(self.edges.table, ["entity_id"], "left_semi"), self.edges
        )
        spans = materialize(
            matches.groupBy(
                *link_key, "links_until", match_facts(self.rules).alias("facts")
            ).agg(F.expr("min(greatest(start_ts, link_start_ts)) AS since"))
        )
        match_times = spans.selectExpr(
            *link_key, "explode(array(since, links_until)) AS moment"
        ).dropna()
        status_changes = Lookup.of(
            self.timeline.changes().toDF("link_id", "moment").distinct()
        )
        status_times = status_changes.fan_out(
            spans.select(*link_key).distinct(), ["link_id"]
        )
        before_after_sql = "stack(2, moment, -1, moment + INTERVAL 1 MICROSECOND, 1) AS (as_of, weight)"
        change_points = materialize(
            match_times.unionByName(status_times).distinct()
        ).selectExpr("*", before_after_sql)
        pairs = (
            balanced_join(change_points, spans, link_key)
            .filter("since < as_of AND coalesce(as_of <= links_until, true)")
            .groupBy(*change_points.columns)
            .agg(F.bit_or("facts").alias("facts"))
        )
        return self._count_flags(pairs, ["entity_id", "moment"])

    def _pairs(self, probes: DataFrame) -> DataFrame:
        return (
            matches_as_of(probes, self.edges)
            .groupBy(*PAIR_KEY)
            .agg(F.bit_or(match_facts(self.rules)).alias("facts"))
        )

    def _with_status(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs to links, add the `status` of `link_id` at `as_of`, and set its status class bits in `facts`."""
        links = self.timeline.lookup(
            pairs.filter(self.rules.is_link()), "link_id", reread=False
        )
        return links.withColumn(
            "facts", F.col("facts") + self.rules.status_facts("status")
        )

    def _count_flags(self, pairs: DataFrame, group_cols: list[str]) -> DataFrame:
        """Sum link weights by `facts` bitmask, expanding to one column per flag only after the last shuffle."""
        weights_by_facts = (
            self._with_status(pairs)
            .groupBy(*group_cols, "facts")
            .agg(F.sum("weight").alias("weight"))
        )
        count_exprs = [
            f"sum(if({predicate}, weight, 0)) AS {name}"
            for name, predicate in self.rules.counted_flags().items()
        ]
        return (
            weights_by_facts.repartition(*group_cols)
            .groupBy(*group_cols)
            .agg(*map(F.expr, count_exprs))
        )


def feature_schema(probes: DataFrame, spec: LinkSpec = DEFAULT_SPEC) -> StructType:
    """Return the feature schema for `probes` without computing the features."""
    count_fields = [
        StructField(name, LongType()) for name in LinkRules(spec).counted_flags()
    ]
    date_fields = [StructField(name, IntegerType()) for name in DATE_PARTS]
    return StructType(
        [*[probes.schema[name] for name in PROBE_KEY], *count_fields, *date_fields]
    )


def count_columns(features: DataFrame) -> list[str]:
    """Return the names of the count columns in a link feature table."""
    return [name for name in features.columns if name.endswith("_ct")]


def add_link_features(
    probes: DataFrame,
    tables: LinkTables,
    entity_col: str = "entity_id",
    time_col: str = "as_of",
    spec: LinkSpec = DEFAULT_SPEC,
    leak_free: bool = False,
) -> DataFrame:
    """Return link features for any probe table: its entity and time columns, the counts, and year, month and day.

    By default a value's degree is computed as of the latest probe, so a value that becomes a hub later is also
    excluded for earlier probes. With `leak_free`, only entities seen before each probe count towards the degree, so
    a row depends neither on future edges nor on the other probes.
    """
    probe_keys = probes.select(
        F.col(entity_col).alias("entity_id"), F.col(time_col).alias("as_of")
    )
    graph = LinkGraph.build(
        tables,
        spec,
        up_to=probe_keys,
        links_until=F.col("hub_since") if leak_free else None,
    )
    features = graph.features(probe_keys)
    return features.toDF(entity_col, time_col, *features.columns[2:])
