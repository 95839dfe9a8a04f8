"""Point-in-time status lookups against a history of validity intervals that may overlap."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import Lookup, lookup_join
from riskloom.operators.ranges import RangeBounds
from riskloom.settings import PERIOD_INTERVALS
from riskloom.workspace import materialize

STATUS_COLUMNS = ("status", "status_since")

# Encodes an interval as a struct that sorts by precedence, highest first.
RANKED_SPAN_SQL = """
    struct(TIMESTAMP_NTZ '1970-01-01' - start_ts AS age, isnull(status) AS unnamed, status, start_ts, end_ts) AS span"""


@dataclass(frozen=True)
class StatusTimeline:
    """A status history resolved into non-overlapping segments, so that a lookup matches at most one.

    Intervals are start-exclusive and end-inclusive; a null end means open-ended. Overlaps are resolved by latest
    start, then by smallest status, nulls last.

    Joining on the entity alone would compare every lookup for a hot entity against its entire history. Hot entities
    are therefore bucketed by time into `periods` of a few dozen changes each, and the period is added to the join key.
    """

    periods: RangeBounds | None
    segments: Lookup

    @classmethod
    def build(
        cls, history: DataFrame, wanted: Collection[str] | None = None
    ) -> StatusTimeline:
        """Build a timeline from (entity_id, status, start_ts, end_ts) rows.

        If `wanted` is given, any other status is treated as no status once overlaps have been resolved.
        """
        intervals = history.select("entity_id", "status", "start_ts", "end_ts").filter(
            "start_ts IS NOT NULL AND (end_ts IS NULL OR end_ts > start_ts)"
        )
        periods = _split_hot_entities(intervals)
        if periods is None:
            spans = intervals.selectExpr("entity_id", "0 AS _period", RANKED_SPAN_SQL)
        else:
            spans = _spans_by_period(intervals, periods)
        segments = _resolve_overlaps(spans)
        return cls(
            periods,
            Lookup.of(
                segments
                if wanted is None
                else segments.filter(F.col("status").isin(*wanted))
            ),
        )

    def changes(self) -> DataFrame:
        """Return each (`entity_id`, `moment`) after which the status may change. May contain duplicates."""
        return self.segments.table.selectExpr(
            "entity_id", "explode(array(_after, _through)) AS moment"
        ).dropna()

    def lookup(self, df: DataFrame, entity_col: str, reread: bool = True) -> DataFrame:
        """Add the entity's `status` and `status_since` at `as_of`, without adding or dropping rows.

        See `Lookup.join` for `reread`.
        """
        keyed_df, join_keys = df, [entity_col]
        if self.periods is not None:
            keyed_df = self.periods.number(df, [entity_col, "as_of"], "_period")
            join_keys = [entity_col, "_period"]
        segments = self.segments.select(
            f"entity_id AS {entity_col}",
            *join_keys[1:],
            "_after",
            "_through",
            *STATUS_COLUMNS,
        )
        in_segment = F.expr(
            "_after < as_of AND (_through IS NULL OR as_of <= _through)"
        )
        return segments.join(keyed_df, join_keys, "left", in_segment, reread).select(
            *df.columns, *STATUS_COLUMNS
        )


def with_status(probes: DataFrame, history: DataFrame) -> DataFrame:
    """Add `status` and `status_since` to each (entity_id, as_of) row. Both are null if no interval matches."""
    return StatusTimeline.build(history).lookup(probes, "entity_id")


def _split_hot_entities(intervals: DataFrame) -> RangeBounds | None:
    """Sample (entity, time) range bounds from hot entities only, so that all other entities have a single period."""
    max_intervals = PERIOD_INTERVALS.get(intervals.sparkSession)
    hot_entities = (
        intervals.groupBy("entity_id")
        .count()
        .filter(F.col("count") > max_intervals)
        .select("entity_id")
    )
    if hot_entities.isEmpty():
        return None
    endpoints = lookup_join(
        intervals, hot_entities, ["entity_id"], "left_semi"
    ).selectExpr("entity_id", "explode(array(start_ts, end_ts)) AS moment")
    return RangeBounds.sample(
        materialize(endpoints.dropna().distinct()), endpoints.columns, max_intervals
    )


def _spans_by_period(intervals: DataFrame, periods: RangeBounds) -> DataFrame:
    """Return the intervals that can take precedence in each period: a few per interval endpoint in that period."""
    longest = intervals.groupBy("entity_id", "start_ts", "status").agg(
        F.expr("if(every(end_ts IS NOT NULL), max(end_ts), NULL) AS end_ts")
    )
    # An open-ended interval extends into its entity's last period.
    end_bound = F.expr("coalesce(end_ts, TIMESTAMP_NTZ '+99999-12-31 00:00:00')")
    bucketed = periods.number(
        periods.number(longest, ["entity_id", "start_ts"], "first"),
        ["entity_id", end_bound],
        "last",
    )
    bucketed = materialize(
        bucketed.selectExpr("entity_id", "first", "last", RANKED_SPAN_SQL)
    )
    starting = bucketed.selectExpr("entity_id", "first AS _period", "span")
    ending = bucketed.filter("last > first").selectExpr(
        "entity_id", "last AS _period", "span"
    )
    carried_over = ending.union(
        _best_spanning_intervals(bucketed, len(periods.bounds).bit_length())
    )
    best_per_end = carried_over.groupBy("entity_id", "_period", "span.end_ts").agg(
        F.min("span").alias("span")
    )
    return starting.union(best_per_end.drop("end_ts"))


def _best_spanning_intervals(bucketed_spans: DataFrame, num_levels: int) -> DataFrame:
    """For each period, return the highest-precedence intervals among those that start before it and end after it.

    To avoid replicating every interval to every period it spans, each is assigned to the outermost aligned blocks of
    1, 2, 4, ... periods that fit inside it, which together cover it. Only the highest-precedence interval in each
    block is then exploded to that block's periods.
    """
    return (
        bucketed_spans.selectExpr("*", f"explode(sequence(0, {num_levels})) AS level")
        .selectExpr(
            "*",
            "shiftright(first, level) + 1 AS low",
            "shiftright(last, level) - 1 AS high",
        )
        .filter("low <= high")
        .selectExpr("entity_id", "level", "explode(array(low, high)) AS block", "span")
        .groupBy("entity_id", "level", "block")
        .agg(F.min("span").alias("span"))
        .selectExpr(
            "entity_id",
            "explode(sequence(shiftleft(block, level), shiftleft(block + 1, level) - 1))",
            "span",
        )
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Split each period into segments at interval endpoints and select the highest-precedence interval for each."""
    endpoints_sql = "sort_array(array_distinct(array_compact(concat(spans.start_ts, spans.end_ts))))"
    segment_sql = """
        struct(moment AS _after, get(moments, place + 1) AS _through,
               get(filter(spans, s -> s.start_ts <= moment AND coalesce(moment < s.end_ts, true)), 0) AS won)"""
    return (
        spans.groupBy("entity_id", "_period")
        .agg(F.expr("sort_array(collect_set(span)) AS spans"))
        .selectExpr("*", f"{endpoints_sql} AS moments")
        .selectExpr(
            "entity_id",
            "_period",
            f"inline(transform(moments, (moment, place) -> {segment_sql}))",
        )
        .filter("won IS NOT NULL")
        .selectExpr(
            "entity_id",
            "_period",
            "_after",
            "_through",
            "won.status",
            "won.start_ts AS status_since",
        )
    )
