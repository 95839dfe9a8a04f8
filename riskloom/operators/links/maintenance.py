"""Backfill and incremental refresh of stored link feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from riskloom.functions.columns import typed_literal, count_true
from riskloom.functions.dates import DATE_PARTS
from riskloom.operators.joins import lookup_join
from riskloom.operators.limits import collect_at_most
from riskloom.operators.links.edges import VALUE_KEY
from riskloom.operators.links.features import (
    LinkGraph,
    LinkTables,
    count_columns,
    feature_schema,
)
from riskloom.operators.links.pairs import PROBE_KEY
from riskloom.operators.links.spec import DEFAULT_SPEC, LinkSpec
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.sinks import read_or_empty, overwrite_partitions
from riskloom.sources.tables import as_struct, literal_table
from riskloom.workspace import materialize

MAX_MONTHS = 120_000
LEDGER_SCHEMA = "batch string"


def backfill(
    probes: DataFrame,
    tables: LinkTables,
    base_path: str,
    spec: LinkSpec = DEFAULT_SPEC,
    batches_per_pass: int = 12,
    stop_after: int | None = None,
    redo: Sequence[str] = (),
) -> DataFrame:
    """Backfill the date-partitioned table `<base_path>/features` in monthly batches and return the stored table.

    Each batch has its own cutoff: value degrees are computed as of its latest probe. A hub therefore produces links
    up to the last cutoff before it became a hub, so one graph serves all batches and several can run in one pass.

    A batch is recorded in the ledger `<base_path>/finished` only after its daily partitions are written, and a
    restart skips recorded batches. `stop_after` limits the number of batches processed in this call, and `redo`
    lists completed batches to reprocess, e.g. '2021-03'.
    """
    spark = probes.sparkSession
    table_path = f"{base_path}/features"
    ledger_path = f"{base_path}/finished"
    batched_probes = probes.filter("as_of IS NOT NULL").withColumn(
        "batch", F.date_format(F.to_date("as_of"), "yyyy-MM")
    )
    cutoffs = dict(
        collect_at_most(
            batched_probes.groupBy("batch").agg(F.max("as_of").cast("string")),
            MAX_MONTHS,
            "months",
        )
    )
    ledger = read_or_empty(spark, ledger_path, as_struct(LEDGER_SCHEMA)).distinct()
    completed = {
        row.batch for row in collect_at_most(ledger, MAX_MONTHS, "months")
    } - set(redo)

    if pending := sorted(cutoffs.keys() - completed)[:stop_after]:
        cutoff_array = typed_literal(
            [cutoffs[batch] for batch in pending], "array<string>"
        )
        pre_hub_cutoffs = F.filter(
            cutoff_array.cast(ArrayType(probes.schema["as_of"].dataType)),
            lambda ts: ts < F.col("hub_since"),
        )
        graph = LinkGraph.build(
            tables,
            spec,
            batched_probes.filter(F.col("batch").isin(pending)),
            F.array_max(pre_hub_cutoffs),
        )
        for start in range(0, len(pending), batches_per_pass):
            batches = pending[start : start + batches_per_pass]
            overwrite_partitions(
                graph.features(batched_probes.filter(F.col("batch").isin(batches))),
                table_path,
                DATE_PARTS,
            )
            literal_table(spark, zip(batches), LEDGER_SCHEMA).coalesce(1).write.mode(
                "append"
            ).parquet(ledger_path)
    return read_or_empty(spark, table_path, feature_schema(probes, spec))


class FeatureStore:
    """An incrementally refreshed table of link features, with one row per entity and timestamp.

    Each row is stored with a digest of all its inputs. Comparing digests identifies the rows to recompute, whatever
    the cause: arbitrarily late-arriving edges, a later cutoff, a new hub, a status correction or new blocklist
    entries. A row whose probe no longer exists is soft-deleted: its digest is set to null and reads exclude it.
    """

    def __init__(
        self, path: str, probes: DataFrame, spec: LinkSpec = DEFAULT_SPEC
    ) -> None:
        schema = feature_schema(probes, spec).add("digest", LongType())
        self.table = KeyedTable(probes.sparkSession, path, schema, PROBE_KEY)

    def read(self) -> DataFrame:
        """Return the current features, excluding soft-deleted rows."""
        return self.table.read().filter("digest IS NOT NULL").drop("digest")

    def create(self, graph: LinkGraph, probes: DataFrame) -> None:
        """Compute and upsert the features for all probes."""
        self.table.upsert(
            _features_with_digests(graph, materialize(_with_digests(probes, graph)))
        )

    def refresh(self, graph: LinkGraph, probes: DataFrame) -> DataFrame:
        """Sync the table with the features of `probes` on `graph`, recomputing only stale rows. Idempotent.

        Returns the rows whose counts changed, with `changed_ct` and the `old` counts, which are null for a new probe.
        """
        key_struct = F.struct(*PROBE_KEY).alias("point")
        stored = self.table.read().filter("digest IS NOT NULL")
        new_digests = _with_digests(probes, graph).select(key_struct, "digest")
        digest_pairs = new_digests.join(
            stored.select(key_struct, F.col("digest").alias("old_digest")),
            "point",
            "full",
        )
        stale_probes = materialize(
            digest_pairs.filter("NOT digest <=> old_digest").select("point.*", "digest")
        )

        count_cols = count_columns(stored)
        updates = _features_with_digests(graph, stale_probes).select("*", key_struct)
        updates = materialize(
            updates.join(
                stored.select(key_struct, F.struct(*count_cols).alias("old")),
                "point",
                "left",
            )
        )
        if not updates.isEmpty():
            self.table.upsert(updates.select(*stored.columns))
        changed_ct = count_true(f"NOT {name} <=> old.{name}" for name in count_cols)
        changes = (
            updates.filter("digest IS NOT NULL")
            .drop("point", "digest")
            .withColumn("changed_ct", changed_ct)
        )
        return changes.filter("changed_ct > 0")


def _with_digests(probes: DataFrame, graph: LinkGraph) -> DataFrame:
    """Return the distinct probes, each with a digest of its inputs.

    The digest covers the entity's attribute values, all entities that share them, and those entities' statuses.
    """

    def compute_digests(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            F.bit_xor(F.xxhash64(*df.columns)).alias("digest")
        )

    edges = graph.edges.table.drop("signature")
    status_digests = compute_digests(
        graph.timeline.segments.table.drop("_period").distinct(), ["entity_id"]
    )
    value_digests = compute_digests(
        lookup_join(edges, status_digests, ["entity_id"], "left"), VALUE_KEY
    )
    entity_digests = compute_digests(
        lookup_join(edges, value_digests, VALUE_KEY), ["entity_id"]
    )
    return lookup_join(
        probes.select(*PROBE_KEY).distinct(), entity_digests, ["entity_id"], "left"
    ).fillna(0, ["digest"])


def _features_with_digests(graph: LinkGraph, probes: DataFrame) -> DataFrame:
    key_struct = F.struct(*PROBE_KEY).alias("point")
    return (
        graph.features(probes)
        .select("*", key_struct)
        .join(probes.select(key_struct, "digest"), "point")
        .drop("point")
    )
