"""Test link features on small graphs that can be verified by hand. All attribute values are synthetic."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskloom.operators.links import pairs
from riskloom.operators.links.features import LinkGraph, LinkTables, add_link_features
from riskloom.operators.links.maintenance import FeatureStore, backfill
from riskloom.operators.links.outcomes import with_outcome_label
from riskloom.operators.links.spec import KINDS, LinkSpec
from riskloom.plans import links, links_sql
from riskloom.settings import BROADCAST_BYTES, HOT_KEY_PROBES, SHARD_ROWS
from riskloom.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    add_rows,
    assert_same_rows,
    data_dir,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

LOW_HUB_DEGREE_SPEC = LinkSpec(hub_degree=4)


def day(offset):
    return None if offset is None else datetime(2021, 1, 1) + timedelta(days=offset)


def make_edge(
    entity_id,
    kind,
    value,
    start=0,
    end=None,
    source=1,
    feed="profile",
    entity_type="merchant",
):
    return (
        entity_id,
        entity_type,
        feed,
        source,
        *KINDS[kind],
        value,
        day(start),
        day(end),
        day(start),
    )


def make_shared_attribute_edges(first_id, second_id, *kinds):
    return [
        make_edge(entity_id, kind, f"{kind} of {first_id}")
        for entity_id in (first_id, second_id)
        for kind in kinds
    ]


def create_link_tables(spark, edges, blocklist=(), statuses=()):
    history = [
        (entity_id, "merchant", status, day(start), day(end))
        for entity_id, status, start, end in statuses
    ]
    rows_by_table = {
        "attribute_edges": edges,
        "attribute_blocklist": blocklist,
        "status_history": history,
    }
    return LinkTables(
        *[
            create_df(spark, TABLE_SCHEMAS[name], rows)
            for name, rows in rows_by_table.items()
        ]
    )


def create_probes_df(spark, probes):
    return create_df(
        spark,
        TABLE_SCHEMAS["link_probes"],
        [(entity_id, day(offset)) for entity_id, offset in probes],
    )


def growing_hub(spark):
    """Build link tables where a second, third and fourth entity start sharing an address on days 10, 40 and 70."""
    edges = [
        make_edge(entity_id, "address_mail", "box", start)
        for entity_id, start in enumerate([0, 10, 40, 70], start=1)
    ]
    edges += [
        make_edge(1, "device", "tablet"),
        make_edge(3, "device", "tablet", 60),
        *make_shared_attribute_edges(1, 2, "owner_lastname"),
    ]
    return create_link_tables(
        spark,
        edges,
        statuses=[(2, "credit_closure", 20, 50), (3, "fraud_application", 30, None)],
    )


# Each case is (entity ID, edges, subset of expected counts), with the entity probed as of day 100.
CASES = {
    "no links": (10, [make_edge(10, "ip", "alone")], {"link": 0, "ip": 0}),
    "own edge starts at the probe": (
        20,
        [make_edge(20, "ip", "a", 100), make_edge(21, "ip", "a")],
        {"link": 0},
    ),
    "other edge starts at the probe": (
        30,
        [make_edge(30, "ip", "b"), make_edge(31, "ip", "b", 100)],
        {"link": 0},
    ),
    "ended edges still link": (
        40,
        [make_edge(40, "ip", "c", end=5), make_edge(41, "ip", "c", end=5)],
        {"ip_only": 1},
    ),
    "velocity windows": (
        50,
        [
            make_edge(50 + i, "url", "d", start)
            for i, start in enumerate([0.9, 15.95, 16, 60.95, 61])
        ],
        {"link": 4, "velocity_15": 1, "velocity_60": 3},
    ),
    "a later copy of a record is no new sighting": (
        60,
        [
            make_edge(60, "ip", "e"),
            make_edge(60, "ip", "e", 90, feed="audit"),
            make_edge(61, "ip", "e", 91),
        ],
        {"link": 1, "velocity_60": 0},
    ),
    "a later record is a new sighting": (
        70,
        [
            make_edge(70, "ip", "f"),
            make_edge(70, "ip", "f", 90, source=2),
            make_edge(71, "ip", "f", 91),
        ],
        {"link": 1, "velocity_15": 1},
    ),
    "a last name alone": (
        80,
        make_shared_attribute_edges(80, 81, "owner_lastname"),
        {"link": 0, "owner_lastname": 0},
    ),
    "a last name beside an ip": (
        90,
        make_shared_attribute_edges(90, 91, "owner_lastname", "ip"),
        {"owner_lastname": 1, "ip_only": 0},
    ),
    "kinds do not mix": (
        100,
        [make_edge(100, "phone_home", "g"), make_edge(101, "phone_business", "g")],
        {"link": 0},
    ),
    "a phone is blocked under any subtype": (
        110,
        make_shared_attribute_edges(110, 111, "phone_business"),
        {"link": 0},
    ),
    "a tax id is blocked under its own subtype": (
        120,
        make_shared_attribute_edges(120, 121, "taxid_business"),
        {"business": 1},
    ),
    "untrusted rows": (
        130,
        [
            make_edge(130, "ip", "h"),
            make_edge(131, "ip", "h", feed="legacy"),
            make_edge(132, "ip", "h", entity_type="employer"),
        ],
        {"link": 0},
    ),
    "a fraudster's bank account": (
        140,
        make_shared_attribute_edges(140, 141, "bank_account", "device"),
        {
            "link": 1,
            "fraud": 1,
            "fraud_weak": 0,
            "suspicious_2": 1,
            "household_bad": 1,
            "velocity_15_fraud": 1,
        },
    ),
    "a shared identity is not suspicious": (
        150,
        make_shared_attribute_edges(150, 151, "bank_account", "name_dba"),
        {"suspicious_1": 0, "credit_strong": 1, "decline": 1, "name": 1, "business": 0},
    ),
    "999 holders link": (
        1000,
        [make_edge(1000 + n, "address_home", "i") for n in range(999)],
        {"address_only": 998},
    ),
    "1000 holders do not": (
        3000,
        [make_edge(3000 + n, "address_home", "j") for n in range(1000)],
        {"link": 0},
    ),
}


@pytest.fixture(scope="module")
def case_features(spark):
    tables = create_link_tables(
        spark,
        [row for _, edges, _ in CASES.values() for row in edges],
        [
            ("phone", "home", "phone_business of 110"),
            ("taxid", "person", "taxid_business of 120"),
            ("ip", "ip", None),
        ],
        [(141, "fraud_third_party", 50, None), (151, "credit_decline", 50, 100)],
    )
    probes_df = create_probes_df(
        spark, [(entity_id, 100) for entity_id, _, _ in CASES.values()]
    ).toDF("merchant", "applied_at")
    return {
        row.merchant: row
        for row in add_link_features(
            probes_df, tables, "merchant", "applied_at"
        ).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_link_rules_produce_expected_counts(case_features, case):
    entity_id, _, expected = CASES[case]
    assert {
        name: case_features[entity_id][f"{name}_ct"] for name in expected
    } == expected


@pytest.mark.parametrize("busy_probes", [100, 1])
def test_leak_free_features_link_on_value_until_it_becomes_a_hub(spark, busy_probes):
    probes_df = create_probes_df(
        spark,
        [(1, offset) for offset in (10, 11, 20, 21, 41, 50, 51, 70, 70, 71, None)],
    )
    with settings(spark, {HOT_KEY_PROBES: busy_probes}):
        features_df = add_link_features(
            probes_df, growing_hub(spark), spec=LOW_HUB_DEGREE_SPEC, leak_free=True
        )
    counts = [
        row[1:]
        for row in collect_sorted_rows(features_df, "as_of", "link_ct", "bad_ct")
    ]
    assert counts == [
        (0, 0),
        (1, 0),
        (1, 0),
        (1, 1),
        (2, 2),
        (2, 2),
        (2, 1),
        (2, 1),
        (2, 1),
        (1, 1),
        (0, 0),
    ]


def test_backfill_resumes_and_overwrites_only_requested_partitions(spark, tmp_path):
    probes_df = create_probes_df(
        spark, [(1, 15), (1, 15), (2, 45), (2, 65), (2, 75), (2, None)]
    )
    tables = growing_hub(spark)

    def run_backfill(**options):
        stored_df = backfill(
            probes_df, tables, str(tmp_path), LOW_HUB_DEGREE_SPEC, **options
        )
        return collect_sorted_rows(stored_df, "month", "link_ct"), set(
            tmp_path.glob("features/*/*/*/*.parquet")
        )

    partial_rows, partial_files = run_backfill(stop_after=1)
    rows, files = run_backfill()
    assert partial_rows == [(1, 1), (1, 1)]
    assert rows == [(1, 1), (1, 1), (2, 2), (3, 0), (3, 0)]
    assert partial_files < files
    assert run_backfill() == (rows, files)

    rerun_rows, rerun_files = run_backfill(redo=["2021-02"])
    assert rerun_rows == rows
    assert {path.parts[-3] for path in files ^ rerun_files} == {"month=2"}


def test_late_edge_can_remove_links_and_refresh_is_idempotent(spark, tmp_path):
    tables = growing_hub(spark)
    probes_df = create_probes_df(spark, [(1, 100), (2, 5), (2, 100), (9, None)])
    is_late = F.col("entity_id") == 4
    initial_tables = LinkTables(
        tables.feed_rows.filter(~is_late), tables.blocklist, tables.history
    )
    initial_graph = LinkGraph.build(initial_tables, LOW_HUB_DEGREE_SPEC)
    updated_graph = LinkGraph.build(tables, LOW_HUB_DEGREE_SPEC)
    store = FeatureStore(f"{tmp_path}/features", probes_df)
    store.create(initial_graph, probes_df)

    assert collect_sorted_rows(
        store.refresh(updated_graph, probes_df), "entity_id", "old.link_ct", "link_ct"
    ) == [(1, 2, 1), (2, 2, 0)]
    files = set(tmp_path.rglob("*"))
    assert (
        store.refresh(updated_graph, probes_df).isEmpty()
        and set(tmp_path.rglob("*")) == files
    )
    assert_same_rows(store.read(), updated_graph.features(probes_df))


def test_incremental_refresh_picks_up_new_edges_statuses_and_probes(spark, tmp_path):
    add_rows(
        tmp_path,
        "attribute_edges",
        [
            *make_shared_attribute_edges(1, 2, "ip"),
            *make_shared_attribute_edges(5, 6, "url"),
            *make_shared_attribute_edges(7, 8, "device"),
        ],
    )
    add_rows(tmp_path, "attribute_blocklist", [])
    add_rows(tmp_path, "status_history", [])
    add_rows(tmp_path, "link_probes", [(1, day(50)), (5, day(50)), (7, day(50))])
    links.link_features_late_refresh(spark, str(tmp_path), f"{tmp_path}/out")

    add_rows(
        tmp_path,
        "attribute_edges",
        [make_edge(3, "ip", "ip of 1", 10), make_edge(4, "ip", "ip of 1", 200)],
    )
    add_rows(
        tmp_path, "status_history", [(6, "merchant", "fraud_application", day(1), None)]
    )
    add_rows(tmp_path, "link_probes", [(2, day(300))])
    changes_df = links.link_features_late_refresh(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    changed_rows = collect_sorted_rows(
        changes_df, "entity_id", "old_link_ct", "new_link_ct", "new_bad_ct"
    )
    assert changed_rows == [(1, 1, 2, 0), (2, None, 3, 0), (5, 1, 1, 1)]
    expected_df = links.link_features(spark, str(tmp_path))
    assert_same_rows(
        FeatureStore(f"{tmp_path}/out/features", expected_df).read(), expected_df
    )


def test_match_counts_multiply_source_row_counts_instead_of_joining_rows(spark):
    edges = [make_edge(1, "ip", "a", n / 100, source=n) for n in range(3000)]
    edges += [make_edge(2, "ip", "a", 45 + n / 100, source=n) for n in range(4000)] + [
        make_edge(1, "ip", "a", 99, source=-1)
    ]
    linkable = create_link_tables(spark, edges).linkable(LOW_HUB_DEGREE_SPEC)
    probes_df = create_probes_df(spark, [(1, n) for n in (10, 55, 99, 100)])
    match_counts = collect_sorted_rows(
        pairs.count_matches(probes_df, linkable, links.RULES),
        "ip",
        "velocity_15",
        "velocity_60",
    )
    assert match_counts == [
        (3000 * 1000, 0, 1),
        (3000 * 4000, 0, 1),
        (3001 * 4000, 1, 1),
    ]
    attributes = collect_sorted_rows(
        pairs.attributes_at(probes_df, linkable), "source_ct", "first_seen", "last_seen"
    )
    assert attributes == [
        (1000, day(0), day(9.99)),
        *[(3000, day(0), day(29.99))] * 2,
        (3001, day(0), day(99)),
    ]


def test_outcome_window_bounds_are_inclusive(spark):
    starts = [99.9, 100, 280, 280.1]
    history_df = create_link_tables(
        spark, [], statuses=[(n, "bad", start, None) for n, start in enumerate(starts)]
    ).history
    labelled_df = with_outcome_label(
        create_probes_df(spark, [(n, 100) for n in range(5)]),
        history_df,
        ["bad"],
        180,
        "went_bad",
    )
    assert [row[-1] for row in collect_sorted_rows(labelled_df)] == [0, 1, 1, 0, 0]


def test_feature_table_is_partitioned_by_date(spark, tmp_path):
    add_rows(tmp_path, "attribute_edges", make_shared_attribute_edges(1, 2, "ip"))
    add_rows(tmp_path, "attribute_blocklist", [])
    add_rows(tmp_path, "status_history", [])
    add_rows(tmp_path, "link_probes", [(1, day(40)), (1, None)])
    stored_df = links.link_features(spark, str(tmp_path), f"{tmp_path}/out")
    assert collect_sorted_rows(stored_df, "year", "month", "day", "link_ct") == [
        (2021, 2, 10, 1),
        (None, None, None, 0),
    ]
    assert Path(tmp_path, "out/features/year=2021/month=2/day=10").is_dir()


def test_approximate_hubs_are_close_to_exact(spark):
    input_dir = data_dir("sf0.01")
    degrees = run_sql(links_sql.RAW_VALUE_DEGREES, input_dir).to_pylist()
    exact = {(row["attr_type"], row["attr_value"]): row["entity_ct"] for row in degrees}
    estimates = {
        (row.attr_type, row.attr_value): row.entity_ct
        for row in links.hub_values_approx(spark, input_dir).collect()
    }
    assert len(estimates) == 100
    assert all(
        abs(estimate - exact[value]) <= 0.05 * exact[value]
        for value, estimate in estimates.items()
    )
    assert max(exact[value] for value in exact.keys() - estimates.keys()) <= 1.1 * min(
        exact[value] for value in estimates
    )


def test_status_lookup_is_salted_for_high_degree_merchant(spark, capsys):
    edges = [
        make_edge(entity_id, "ip", f"shared with {n}")
        for n in range(1, 400)
        for entity_id in (0, n)
    ]
    tables = create_link_tables(spark, edges, statuses=[(0, "review", 0, None)])
    with settings(spark, {BROADCAST_BYTES: 0, SHARD_ROWS: 50}):
        graph = LinkGraph.build(tables, all_statuses=True)
        flagged_df = graph.flagged_links(
            create_probes_df(spark, [(n, 9) for n in range(1, 400)]), {}
        )
    flagged_df.explain()
    assert re.search(
        r"hashpartitioning\(link_id#\w+, _left_shard", capsys.readouterr().out
    )
    assert collect_sorted_rows(flagged_df, "link_id", "status") == [(0, "review")] * 399
