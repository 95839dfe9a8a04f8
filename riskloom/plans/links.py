"""Merchant link jobs: find merchants with shared attributes at a point in time and derive risk features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.trees import boosted_classifier, fit_model, predict
from riskloom.operators.intervals import with_status
from riskloom.operators.joins import lookup_join
from riskloom.operators.links import edges as link_edge_ops
from riskloom.operators.links.features import (
    LinkGraph,
    LinkTables,
    add_link_features,
    count_columns,
)
from riskloom.operators.links.flags import LinkRules
from riskloom.operators.links.maintenance import FeatureStore, backfill
from riskloom.operators.links.outcomes import with_outcome_label
from riskloom.operators.links.pairs import (
    PROBE_KEY,
    attributes_at,
    count_matches,
    distinct_probes,
)
from riskloom.operators.links.spec import DEFAULT_SPEC
from riskloom.operators.metrics import roc_auc
from riskloom.operators.sampling import exact_split
from riskloom.sources.sinks import write_by_date
from riskloom.sources.stores import save_model
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize, resolve_output_dir

RULES = LinkRules(DEFAULT_SPEC)
RISK_WINDOW_DAYS = 180
LATE_WINDOW_DAYS = 90


def read_link_tables(spark: SparkSession, data_dir: str) -> LinkTables:
    """Read the attribute feed, blocklist and status history tables."""
    table_names = ("attribute_edges", "attribute_blocklist", "status_history")
    return LinkTables(*[read_table(spark, data_dir, name) for name in table_names])


def link_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute 55 point-in-time counts of linked merchants per probe and write them to a date-partitioned table."""
    features = add_link_features(
        read_table(spark, data_dir, "link_probes"), read_link_tables(spark, data_dir)
    )
    return write_by_date(
        features, f"{resolve_output_dir(spark, 'link_features', out_dir)}/features"
    )


def link_features_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link features for training, using attribute degrees as of each probe to avoid leaking future data."""
    probes = read_table(spark, data_dir, "link_probes")
    return add_link_features(probes, read_link_tables(spark, data_dir), leak_free=True)


def link_features_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the date-partitioned feature table month by month. Rerun with the same output directory to resume."""
    output_path = resolve_output_dir(spark, "link_features_backfill", out_dir)
    return backfill(
        read_table(spark, data_dir, "link_probes"),
        read_link_tables(spark, data_dir),
        output_path,
    )


def link_features_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_days: int = LATE_WINDOW_DAYS,
) -> DataFrame:
    """Refresh the feature table with late-arriving and updated rows, and return the probes whose features changed.

    If the table does not exist, it is first initialised without the edges modified in the last `late_days` days.
    """
    output_path = resolve_output_dir(spark, "link_features_late_refresh", out_dir)
    tables = read_link_tables(spark, data_dir)
    probes = read_table(spark, data_dir, "link_probes")
    store = FeatureStore(f"{output_path}/features", probes)
    if not store.table.exists():
        cutoff = link_edge_ops.max_timestamp(
            tables.feed_rows, "modified_ts"
        ) - F.make_dt_interval(F.lit(late_days))
        initial_rows = tables.feed_rows.filter(
            F.isnull("modified_ts") | (F.col("modified_ts") < cutoff)
        )
        store.create(
            LinkGraph.build(replace(tables, feed_rows=initial_rows), up_to=probes),
            probes,
        )
    return store.refresh(LinkGraph.build(tables, up_to=probes), probes).selectExpr(
        *PROBE_KEY,
        "old.link_ct AS old_link_ct",
        "link_ct AS new_link_ct",
        "old.bad_ct AS old_bad_ct",
        "bad_ct AS new_bad_ct",
        "changed_ct",
    )


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated edges from trusted feeds and kinds up to the latest probe, excluding blocklisted values."""
    blocklist = read_table(spark, data_dir, "attribute_blocklist")
    return link_edge_ops.deduplicate_edges(
        link_edge_ops.remove_blocked(
            _read_trusted_edges(spark, data_dir), blocklist, DEFAULT_SPEC
        )
    )


def attribute_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchants per shared attribute value, flagging values too common for linking as hubs."""
    blocklist = read_table(spark, data_dir, "attribute_blocklist")
    return link_edge_ops.shared_value_degrees(
        _read_trusted_edges(spark, data_dir), blocklist, DEFAULT_SPEC
    )


def hub_values_approx(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the raw attribute values shared by the most merchants, as blocklist candidates.

    HyperLogLog sketches estimate the distinct counts in a single shuffle.
    """
    edges = read_table(spark, data_dir, "attribute_edges").filter(
        F.col("entity_type") == DEFAULT_SPEC.entity_type
    )
    return (
        edges.dropna(subset=["attr_type", "attr_value"])
        .groupBy("attr_type", "attr_value")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", 13)).alias("entity_ct")
        )
        .orderBy(F.desc("entity_ct"), "attr_type", "attr_value")
        .limit(top)
    )


def attributes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probed merchant's linkable attribute values as of the probe time."""
    return attributes_at(
        _read_distinct_probes(spark, data_dir), _read_linkable_edges(spark, data_dir)
    )


def link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked merchants as of each probe, with match counts per attribute kind and velocity flags."""
    return count_matches(
        _read_distinct_probes(spark, data_dir),
        _read_linkable_edges(spark, data_dir),
        RULES,
    )


def link_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked merchant's status at the probe time, with flags combining status class and link strength."""
    return _build_flagged_pairs(spark, data_dir, RULES.status_flags())


def link_relationship_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each link as the same individual, household or business, or as suspicious shared infrastructure."""
    return _build_flagged_pairs(spark, data_dir, RULES.relationship_flags()).drop(
        "status"
    )


def status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probed merchant's status as of the probe time."""
    history = read_link_tables(spark, data_dir).statuses(DEFAULT_SPEC)
    return with_status(read_table(spark, data_dir, "link_probes"), history)


def link_count_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link count's univariate AUC for predicting a bad merchant status within the risk window."""
    labelled = _build_labelled_features(spark, data_dir)
    unpivoted = labelled.unpivot(
        "went_bad", count_columns(labelled), "feature", "count"
    )
    frequencies = materialize(
        unpivoted.groupBy("feature", "count", "went_bad").agg(
            F.count("*").alias("probe_ct")
        )
    )
    nonzero_ct = F.sum(F.when(F.col("count") > 0, F.col("probe_ct")).otherwise(0))
    nonzero_counts = frequencies.groupBy("feature").agg(nonzero_ct.alias("nonzero_ct"))
    aucs = roc_auc(frequencies, "went_bad", "count", ["feature"], frequency="probe_ct")
    return aucs.join(nonzero_counts, "feature").select(
        "feature", "positive_ct", "negative_ct", "nonzero_ct", "auc"
    )


def link_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train boosted trees to predict `went_bad` from link counts, save the model and score each probe.

    The split holds out 25% of merchants with all their probes, so no merchant is in both the train and test sets.
    """
    labelled = _build_labelled_features(spark, data_dir)
    feature_cols = count_columns(labelled)
    merchants = materialize(labelled.select("entity_id").distinct())
    splits = exact_split(merchants, "entity_id").select("entity_id", "is_test")
    features = F.array(*feature_cols).cast("array<double>").alias("features")
    dataset = lookup_join(labelled, splits, ["entity_id"]).select(
        *PROBE_KEY, "went_bad", "is_test", features
    )
    # Most probes share a few feature vectors, so train on distinct rows weighted by frequency.
    train = (
        dataset.filter("NOT is_test")
        .groupBy("features", F.col("went_bad").alias("label"))
        .count()
    )
    model = fit_model(
        boosted_classifier().setWeightCol("count"),
        train.withColumn("key", F.xxhash64(*train.columns)),
    )
    save_model(
        spark,
        model,
        feature_cols,
        f"{resolve_output_dir(spark, 'link_risk_model', out_dir)}/model",
    )
    return predict(model, dataset).select(
        *PROBE_KEY, "went_bad", "is_test", F.col("probabilities")[1].alias("score")
    )


def _read_trusted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = link_edge_ops.filter_trusted_edges(
        read_table(spark, data_dir, "attribute_edges"), DEFAULT_SPEC
    )
    return link_edge_ops.filter_to_latest_probe(
        edges, read_table(spark, data_dir, "link_probes")
    )


def _read_linkable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_link_tables(spark, data_dir).linkable(
        DEFAULT_SPEC, up_to=read_table(spark, data_dir, "link_probes")
    )


def _read_distinct_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_probes(read_table(spark, data_dir, "link_probes"))


def _build_flagged_pairs(
    spark: SparkSession, data_dir: str, flags: Mapping[str, str]
) -> DataFrame:
    probes = read_table(spark, data_dir, "link_probes")
    graph = LinkGraph.build(
        read_link_tables(spark, data_dir), up_to=probes, all_statuses=True
    )
    return graph.flagged_links(probes, flags)


def _build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build link features and the `went_bad` label for each distinct probe with a non-null timestamp."""
    tables = read_link_tables(spark, data_dir)
    probes = materialize(_read_distinct_probes(spark, data_dir))
    bad_statuses = DEFAULT_SPEC.status_classes["bad"]
    outcomes = with_outcome_label(
        probes,
        tables.statuses(DEFAULT_SPEC),
        bad_statuses,
        RISK_WINDOW_DAYS,
        "went_bad",
    )
    return materialize(add_link_features(probes, tables).join(outcomes, PROBE_KEY))
