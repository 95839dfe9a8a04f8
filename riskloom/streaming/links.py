"""Streaming jobs that incrementally update link features and the edge table from incoming probes and feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import DATE_PARTS
from riskloom.operators.links.edges import merge_sightings
from riskloom.operators.links.features import LinkGraph, feature_schema
from riskloom.operators.links.spec import DEFAULT_SPEC
from riskloom.plans.links import read_link_tables
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.sinks import read_or_empty, overwrite_partitions
from riskloom.sources.tables import stream_table
from riskloom.streaming.drain import run_available_now
from riskloom.workspace import resolve_output_dir

EDGE_KEY = ["entity_id", "attr_type", "attr_subtype", "attr_value", "source_row"]


def stream_link_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append link features for incoming probes to a date-partitioned table, using the static edges and statuses.

    Hubs are detected from all edges, so results do not depend on batch boundaries. Each micro-batch writes its own
    partition within a day, which is overwritten on replay.
    """
    output_dir = resolve_output_dir(spark, "stream_link_features", out_dir)
    probes = stream_table(spark, data_dir, "link_probes")
    graph = LinkGraph.build(read_link_tables(spark, data_dir))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        features = graph.features(batch_df).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(
            features, f"{output_dir}/features", [*DATE_PARTS, "batch_id"]
        )

    run_available_now(probes.writeStream.foreachBatch(write_batch), output_dir)
    return read_or_empty(spark, f"{output_dir}/features", feature_schema(probes))


def stream_edge_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_deltas: int = 32
) -> DataFrame:
    """Upsert new, duplicate and late-arriving feed rows into a table with one row per source record and value.

    The table itself holds the state, so late rows are never dropped and nothing is kept in memory between batches.
    Each micro-batch writes only its own rows as a delta, and the table is compacted after every `max_deltas` deltas.
    """
    output_dir = resolve_output_dir(spark, "stream_edge_upsert", out_dir)
    edges = (
        stream_table(spark, data_dir, "attribute_edges")
        .filter(
            (F.col("entity_type") == DEFAULT_SPEC.entity_type)
            & F.col("attr_value").isNotNull()
        )
        .select(*EDGE_KEY, "start_ts", "end_ts", "modified_ts")
    )
    table = KeyedTable(
        spark,
        f"{output_dir}/edges",
        edges.schema,
        EDGE_KEY,
        merge_sightings,
        max_deltas,
    )
    run_available_now(edges.writeStream.foreachBatch(table.upsert), output_dir)
    return table.read()
