"""Test point-in-time status lookups against a brute-force search of the history."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskloom.operators.intervals import StatusTimeline, with_status
from tests.support import create_df, collect_sorted_rows

HISTORY_SCHEMA = (
    "entity_id bigint, status string, start_ts timestamp_ntz, end_ts timestamp_ntz"
)
PROBES_SCHEMA = "entity_id bigint, as_of timestamp_ntz"


def day(offset):
    return None if offset is None else datetime(2021, 1, 1) + timedelta(days=offset)


def expected_status_as_of(history, entity_id, as_of):
    active_intervals = [
        (as_of - start, status is None, status, start)
        for row_entity_id, status, start, end in history
        if row_entity_id == entity_id
        and as_of
        and start
        and start < as_of
        and (end is None or as_of <= end)
    ]
    return min(active_intervals)[2:] if active_intervals else (None, None)


def make_overlapping_history():
    """Generate overlapping short and long intervals, many with the same end timestamp."""
    rng, history = random.Random(2), []
    for _ in range(300):
        start = rng.randrange(400)
        end = rng.choice(
            [start + rng.randrange(-1, 3)] * 12 + [start + rng.randrange(200), 380]
        )
        history.append(
            (
                rng.choice([1, 1, 1, 2]),
                rng.choice(["good", "bad", None]),
                day(start),
                day(end),
            )
        )
    return [
        *history,
        (1, "open", day(30), None),
        (3, "good", day(5), None),
        (3, "undated", None, None),
    ]


def test_lookup_at_transition_time_returns_previous_status(spark):
    history_df = create_df(
        spark, HISTORY_SCHEMA, [(1, "good", day(0), day(10)), (1, "bad", day(10), None)]
    )
    result_df = with_status(
        create_df(
            spark, PROBES_SCHEMA, [(1, day(offset)) for offset in (0, 10, 10, 11, None)]
        ),
        history_df,
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        None,
        "good",
        "good",
        "bad",
        None,
    ]


def test_skewed_overlapping_intervals_match_brute_force(spark, any_sizes):
    history = make_overlapping_history()
    probes = [
        (entity_id, day(half_days / 2))
        for entity_id in (0, 1, 2, 3)
        for half_days in range(-2, 1300)
    ]
    result_df = with_status(
        create_df(spark, PROBES_SCHEMA, probes),
        create_df(spark, HISTORY_SCHEMA, history),
    )
    assert collect_sorted_rows(result_df) == [
        (*probe, *expected_status_as_of(history, *probe)) for probe in probes
    ]


def test_segments_per_period_are_bounded_for_skewed_history(spark, tiny_sizes):
    segments_df = StatusTimeline.build(
        create_df(spark, HISTORY_SCHEMA, make_overlapping_history())
    ).segments.table
    assert (
        segments_df.groupBy("entity_id", "_period")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 30
    )


def test_excluded_status_still_overrides_selected_status(spark):
    history_df = create_df(
        spark, HISTORY_SCHEMA, [(1, "bad", day(0), None), (1, "good", day(5), day(8))]
    )
    probes_df = create_df(
        spark, PROBES_SCHEMA, [(1, day(offset)) for offset in (3, 6, 9)]
    )
    result_df = StatusTimeline.build(history_df, wanted=["bad"]).lookup(
        probes_df, "entity_id"
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == ["bad", None, "bad"]
