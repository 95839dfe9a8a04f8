"""Train hundreds of gradient-boosted models (Friedman 2001) in shared passes and return out-of-fold predictions.

MLlib runs a Spark job per tree level and model, which adds up to a million jobs for a tuning grid or a study. Here
the rows are binned once and partitioned into blocks, regardless of table size, and all models share each pass:

* Each task aggregates the histograms of its blocks by model, node, feature and bin.
* Spark shuffles them by node to tasks that merge them and select the best split. Only those splits are collected.

Each pass adds one level to every model's current tree, so every split is fitted to the residuals of all earlier trees.

Executors hold no state between passes. To persist and deploy the best model, fit it with `riskloom.models.trees`.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.arrays import row_chunks, sigmoid, to_matrix
from riskloom.concurrency import core_count, tune_worker_memory
from riskloom.functions.columns import typed_literal
from riskloom.functions.draws import DEFAULT_SEED, random_bits
from riskloom.models.boosting_splits import PARTIAL_SUMS, best_splits, partial_sums
from riskloom.models.boosting_steps import (
    ABSENT,
    BIN_CT,
    Block,
    Booster,
    Design,
    Group,
    Tree,
    add_level,
    passing_sums,
)
from riskloom.operators.limits import collect_at_most
from riskloom.workspace import (
    RollingCheckpoint,
    materialize,
    eager_shuffle_cleanup,
    session_settings,
)

MAX_DEPTH = 8
MAX_FOLDS = 100_000
MIN_BLOCKS = 2
# Target block size, measured as rows * (models + features).
BLOCK_CELLS = 1 << 23
# Within a block, counts and Hessians are packed into one number, so its training row count must be bounded too.
BLOCK_ROWS = 30_000
GROUP_MODELS = 16
CHECKPOINT_EVERY = 12
# Small batches let the JVM and Python reuse their buffers; large ones require new allocations for every task.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

BLOCK_ARRAYS = {"key": "i8", "label": "f8", "bits": "i8", "folds": "i4", "bins": "u1"}
GROUP_ARRAYS = {"margins": "f4", "variants": "u1"}
# A block is stored as consecutive records, one per group. Only the first holds the arrays that all groups share.
BLOCK_SCHEMA = ", ".join(
    ["group_no long", *(f"{name} binary" for name in BLOCK_ARRAYS | GROUP_ARRAYS)]
)
PREDICTION_SCHEMA = "booster_no int, key bigint, label double, prediction double"

Batches = Iterator[pa.RecordBatch]
Fold = tuple[int, int]
Forest = list[list[Tree]]


def score_boosters(
    df: DataFrame, boosters: Sequence[Booster], classify: bool, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit each booster and score its held-out fold, returning `booster_no`, `key`, `label` and `prediction`.

    With `classify`, the label is 0 or 1 and the prediction is a probability; otherwise squared error is minimised.
    `df` has a unique bigint `key`, a `label`, an array of finite `features`, and `folds`, the row's fold in each
    repeat. It may also have `variants`, alternative versions of one extra feature, of which each booster uses one.
    Rows whose variant is NaN are excluded from training and scoring. Boosters that differ only in tree count share
    one fit.
    """
    has_variants = "variants" in df.columns
    if not all(
        1 <= spec.max_depth <= MAX_DEPTH and min(spec.tree_ct, spec.min_leaf) >= 1
        for spec in boosters
    ):
        raise ValueError(
            f"Boosters need a depth from 1 to {MAX_DEPTH}, at least one tree and a positive leaf size."
        )
    if any((spec.variant is None) == has_variants for spec in boosters):
        raise ValueError(
            "Boosters must name a variant exactly if the rows have variants."
        )

    values = F.concat("features", "variants") if has_variants else F.col("features")
    input_df = df.select(
        F.col("key").cast("bigint"),
        F.col("label").cast("double"),
        random_bits(seed, "boosting", "key").alias("bits"),
        F.col("folds").cast("array<int>"),
        values.cast("array<double>").alias("values"),
    )
    train_ct, feature_ct, base_margins = _compute_base_margins(df, boosters, classify)
    bin_edges, (models, groups) = _bin_edges(
        input_df, boosters, feature_ct
    ), _group_models(boosters)
    cell_ct = train_ct * (len(models) + feature_ct)
    block_ct, shard_ct, task_ct = _plan_partitions(
        train_ct, cell_ct, len(groups), core_count(df.sparkSession)
    )
    edge_cts = [
        *(len(bin_edges.get(i, [])) for i in range(feature_ct)),
        (BIN_CT - 1) * has_variants,
    ]
    design = Design.of(classify, seed, block_ct, shard_ct, edge_cts)

    margins = np.float32(
        [base_margins[model.repeat, model.held_out_fold] for model in models]
    )
    tile_id = F.pmod(
        random_bits(seed, "blocks", "key"), F.lit(block_ct)
    ) * shard_ct + F.col("share")
    tiled_df = input_df.withColumn(
        "share", F.explode(F.lit(list(range(shard_ct))))
    ).withColumn("tile", tile_id.cast("int"))
    tiles = tiled_df.repartitionById(task_ct, "tile").groupBy("tile")

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bin_rows(design, groups, bin_edges, margins, batches)

    with eager_shuffle_cleanup(df.sparkSession), session_settings(
        df.sparkSession, ARROW_BATCH_CONFIG
    ):
        blocks = RollingCheckpoint(tiles.applyInArrow(bin_rows, BLOCK_SCHEMA))

    model_indices = {model: i for i, model in enumerate(models)}
    scoring_schedule = [defaultdict(list) for _ in groups]
    group_by_model = [
        group_no for group_no, group in enumerate(groups) for _ in range(group.size)
    ]
    for booster_no, booster in enumerate(boosters):
        model_no = model_indices[_model_key(booster)]
        scoring_schedule[group_by_model[model_no]][booster.tree_ct].append(
            (model_no, booster_no)
        )
    with session_settings(df.sparkSession, ARROW_BATCH_CONFIG):
        return reduce(
            DataFrame.union, _grow_trees(blocks, design, groups, scoring_schedule)
        )


def _compute_base_margins(
    df: DataFrame, boosters: Sequence[Booster], classify: bool
) -> tuple[int, int, dict[Fold, float]]:
    """Return the largest training set size, the feature count, and the base margin of each fold's training set."""
    by_fold = df.selectExpr(
        "label", "size(features) AS width", "posexplode(folds)"
    ).groupBy("pos", "col")
    fold_stats = collect_at_most(
        by_fold.agg(F.count("*"), F.sum("label"), F.max("width")), MAX_FOLDS, "folds"
    )
    if not fold_stats or not fold_stats[0][-1]:
        raise ValueError("There are no rows or no features to fit a model on.")
    fold_sums = {
        (repeat, fold): np.array([count, label_sum], float)
        for repeat, fold, count, label_sum, _ in fold_stats
    }
    totals = sum(sums for (repeat, _), sums in fold_sums.items() if repeat == 0)
    base_margins, train_ct = {}, 0
    for fold in {(booster.repeat, booster.held_out_fold) for booster in boosters}:
        count, label_sum = totals - fold_sums.get(fold, 0)
        base_margins[fold] = (
            math.log((label_sum + 0.5) / (count - label_sum + 0.5))
            if classify
            else label_sum / max(count, 1)
        )
        train_ct = max(train_ct, int(count))
    return train_ct, fold_stats[0][-1], base_margins


def _bin_edges(
    df: DataFrame, boosters: Sequence[Booster], feature_ct: int
) -> dict[int, np.ndarray]:
    """Compute approximate quantile bin edges for each feature and variant, over all rows its models train on.

    The exact minimum is always an edge, so even very sparse features can be split. Variants are binned by the
    quantiles of their distinct values, since a single fill value may dominate.
    """
    folds_by_variant = defaultdict(set)
    for booster in boosters:
        for variant in {-1, booster.variant} - {None}:
            folds_by_variant[variant].add((booster.repeat, booster.held_out_fold))
    variant_folds = [
        tuple(sorted(folds_by_variant[variant]))
        for variant in range(-1, max(folds_by_variant) + 1)
    ]
    fold_sets = list(dict.fromkeys(variant_folds))
    fold_set_nos = typed_literal(
        [fold_sets.index(folds) for folds in variant_folds], "array<int>"
    )

    def explode_values(source_df: DataFrame, offset: int, length_sql: str) -> DataFrame:
        return source_df.selectExpr(
            "trains", f"posexplode(slice(values, {offset + 1}, {length_sql}))"
        ).filter("NOT isnan(col)")

    def is_training_row(folds: Column) -> Column:
        return F.exists(folds, lambda fold: F.col("folds")[fold[0]] != fold[1])

    # Many variants have the same folds, so check each row once per fold set rather than once per value.
    df = df.withColumn(
        "trains",
        F.transform(
            typed_literal(fold_sets, "array<array<array<int>>>"), is_training_row
        ),
    )
    features = explode_values(df.filter("trains[0]"), 0, str(feature_ct)).drop("trains")
    variants = explode_values(df, feature_ct, "size(values)").filter(
        F.get("trains", F.get(fold_set_nos, F.col("pos") + 1))
    )
    quantiles = F.percentile_approx(
        "col", [i / (BIN_CT - 1) for i in range(1, BIN_CT - 1)]
    )
    by_feature = features.union(
        variants.selectExpr(f"pos + {feature_ct}", "col").distinct()
    ).groupBy("pos")
    feature_stats = by_feature.agg(F.min("col"), F.max("col"), quantiles).collect()
    return {
        feature_no: np.setdiff1d([low, *edges], [high])
        for feature_no, low, high, edges in feature_stats
    }


def _model_key(booster: Booster) -> Booster:
    return booster._replace(tree_ct=0, variant=booster.variant or 0)


def _group_models(boosters: Sequence[Booster]) -> tuple[list[Booster], list[Group]]:
    """Deduplicate the models and group them by depth, keeping models with the same training rows together."""

    def grouping_key(model: Booster) -> tuple:
        return model.max_depth, model.repeat, model.held_out_fold, model.row_share

    models = sorted(sorted(set(map(_model_key, boosters))), key=grouping_key)
    offsets = [0]
    for model_no, (previous, model) in enumerate(itertools.pairwise(models), start=1):
        is_full = model_no - offsets[-1] >= GROUP_MODELS and grouping_key(
            model
        ) != grouping_key(previous)
        if is_full or model.max_depth != previous.max_depth:
            offsets.append(model_no)
    spans = itertools.starmap(slice, itertools.pairwise([*offsets, len(models)]))
    return models, [
        Group(span, Booster(*map(np.array, zip(*models[span])))) for span in spans
    ]


def _bin_rows(
    design: Design,
    groups: list[Group],
    bin_edges: dict[int, np.ndarray],
    margins: np.ndarray,
    batches: Batches,
) -> Batches:
    """Bin one block's rows batch by batch, then yield a record for each model group in its shard."""
    chunks_by_name = defaultdict(list)
    for batch in batches:
        shard_no, values = batch["share"][0].as_py(), to_matrix(batch["values"], -1).T
        bins = np.array(
            [
                np.searchsorted(bin_edges.get(i, []), feature)
                for i, feature in enumerate(values)
            ],
            np.uint8,
        )
        bins[np.isnan(values)] = ABSENT
        arrays = {name: batch[name].to_numpy() for name in ("key", "label", "bits")}
        for name, array in (
            arrays | {"folds": to_matrix(batch["folds"], -1).T, "bins": bins}
        ).items():
            chunks_by_name[name].append(array.copy())
    # Sort by fold so that each model's training rows form long contiguous runs.
    order = np.lexsort(
        [
            np.concatenate(chunks_by_name["key"]),
            *np.concatenate(chunks_by_name["folds"], axis=-1),
        ]
    )
    shared = {
        name: np.concatenate(chunks, axis=-1).take(order, axis=-1)
        for name, chunks in chunks_by_name.items()
    }
    shared["bins"], variants = np.split(shared["bins"], [design.feature_ct])
    for group_no in range(shard_no, len(groups), design.share_ct):
        group = groups[group_no]
        record = {
            name: shared[name].tobytes() if group_no == shard_no else None
            for name in BLOCK_ARRAYS
        }
        record["margins"] = margins[group.lines].repeat(len(order)).tobytes()
        record["variants"] = (
            variants[group.models.variant].tobytes() if len(variants) else b""
        )
        columns = {
            name: pa.array([payload], pa.binary()) for name, payload in record.items()
        }
        yield pa.record_batch({"group_no": [group_no], **columns})


def _plan_partitions(
    row_ct: int, cell_ct: int, group_ct: int, core_ct: int
) -> tuple[int, int, int]:
    """Choose the block, model shard and task counts so that each pass runs as one wave of balanced tasks."""
    min_block_ct = max(
        MIN_BLOCKS, math.ceil(row_ct / BLOCK_ROWS), math.ceil(cell_ct / BLOCK_CELLS)
    )
    # Use spare cores by replicating the blocks and sharding the models across the replicas.
    shard_ct = max(1, min(group_ct, core_ct // min_block_ct))
    tasks_per_shard = min(core_ct // shard_ct, 2 * min_block_ct)
    return (
        tasks_per_shard * math.ceil(min_block_ct / tasks_per_shard),
        shard_ct,
        tasks_per_shard * shard_ct,
    )


def _grow_trees(
    blocks: RollingCheckpoint,
    design: Design,
    groups: list[Group],
    scoring_schedule: list[dict[int, list[tuple[int, int]]]],
) -> Iterator[DataFrame]:
    """Grow all trees, yielding predictions as boosters reach their tree counts.

    `scoring_schedule` lists the (model index, booster index) pairs to score, by group and tree count.
    """
    growing = {group_no: Tree(0) for group_no in range(len(groups))}
    unsaved: Forest = [[] for _ in groups]
    for pass_no in itertools.count(1):
        if not growing:
            return
        splits = _collect_splits(blocks.current, design, groups, unsaved, growing)
        updated_trees = _add_tree_level(groups, growing, splits)
        growing = {}
        due = {}
        for group_no, tree in updated_trees.items():
            if tree.leaves is not None:
                unsaved[group_no].append(tree)
                tree = Tree(tree.number + 1)
                if tree.number in scoring_schedule[group_no]:
                    due[group_no] = scoring_schedule[group_no][tree.number]
            if tree.number < max(scoring_schedule[group_no]):
                growing[group_no] = tree
        if due or pass_no % CHECKPOINT_EVERY == 0:
            blocks.advance(
                blocks.current.mapInArrow(
                    partial(_save_margins, design, groups, unsaved), BLOCK_SCHEMA
                )
            )
            unsaved = [[] for _ in groups]
        if due:
            yield materialize(
                blocks.current.mapInArrow(
                    partial(_predict, design, groups, due), PREDICTION_SCHEMA
                )
            )


def _collect_splits(
    blocks: DataFrame,
    design: Design,
    groups: list[Group],
    unsaved: Forest,
    growing: dict[int, Tree],
) -> pa.Table:
    """Find the best splits in one pass, collecting one row per active node regardless of block or candidate count."""
    with eager_shuffle_cleanup(blocks.sparkSession):
        sum_partition = partial(_sum_blocks, design, groups, unsaved, growing)
        splits = best_splits(
            blocks.mapInArrow(sum_partition, PARTIAL_SUMS), design.classify
        )
        return splits.toArrow().sort_by([("model", "ascending"), ("node", "ascending")])


def _sum_blocks(
    design: Design,
    groups: list[Group],
    unsaved: Forest,
    growing: dict[int, Tree],
    batches: Batches,
) -> Batches:
    """Pre-aggregate histograms across a partition's blocks, so that shuffle size does not grow with row count."""
    tune_worker_memory()
    histograms = defaultdict(float)
    for _, group_no, block in _read_blocks(design, groups, unsaved, batches):
        if group_no in growing:
            histograms[group_no] += block.histogram(groups[group_no], growing[group_no])
    for group_no, histogram in histograms.items():
        sums = passing_sums(design, groups[group_no], growing[group_no], histogram)
        yield from partial_sums(groups[group_no], sums, design.classify)


def _add_tree_level(
    groups: list[Group], growing: dict[int, Tree], splits: pa.Table
) -> dict[int, Tree]:
    """Add one level to each group's trees. `splits` must be sorted by model and node."""
    model_nos = splits["model"].to_numpy()
    split_ids = splits["test"].to_numpy()
    steps = to_matrix(splits["steps"], 2)
    updated_trees = {}
    for group_no, tree in growing.items():
        group = groups[group_no]
        group_slice = slice(
            *np.searchsorted(model_nos, [group.lines.start, group.lines.stop])
        )
        updated_trees[group_no] = add_level(
            group, tree, split_ids[group_slice], steps[group_slice]
        )
    return updated_trees


def _read_blocks(
    design: Design, groups: Sequence[Group], unsaved: Forest, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, int, Block]]:
    """Yield each record with its group index and decoded block, applying trees completed since the last checkpoint."""

    def decode_arrays(
        record: pa.RecordBatch, dtypes: dict[str, str]
    ) -> dict[str, np.ndarray]:
        return {
            name: np.frombuffer(record[name][0].as_buffer(), dtype)
            for name, dtype in dtypes.items()
        }

    for record in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        if record["key"][0].is_valid:
            arrays = decode_arrays(record, BLOCK_ARRAYS)
            block = Block(
                design,
                {
                    name: array.reshape(-1, len(arrays["key"]))
                    for name, array in arrays.items()
                },
            )
        group_no = record["group_no"][0].as_py()
        block.serve(**decode_arrays(record, GROUP_ARRAYS))
        block.add_trees(groups[group_no], unsaved[group_no])
        yield record, group_no, block


def _save_margins(
    design: Design, groups: list[Group], unsaved: Forest, batches: Batches
) -> Batches:
    for record, _, block in _read_blocks(design, groups, unsaved, batches):
        columns = dict(zip(record.schema.names, record.columns))
        yield pa.record_batch(
            columns | {"margins": pa.array([block.margins.tobytes()], pa.binary())}
        )


def _predict(
    design: Design,
    groups: list[Group],
    due: dict[int, list[tuple[int, int]]],
    batches: Batches,
) -> Batches:
    for _, group_no, block in _read_blocks(
        design, groups, [[] for _ in groups], batches
    ):
        if group_no in due:
            model_nos, booster_nos = np.array(due[group_no], np.int32).T
            model_nos = model_nos - groups[group_no].lines.start
            due_indices, row_indices = np.nonzero(
                block.sides(groups[group_no])[1][model_nos]
            )
            margins = block.margins[model_nos[due_indices], row_indices].astype(float)
            predictions = sigmoid(margins) if design.classify else margins
            columns = [
                booster_nos[due_indices],
                block.keys[row_indices],
                block.labels[row_indices],
                predictions,
            ]
            yield pa.record_batch(
                columns, names=["booster_no", "key", "label", "prediction"]
            )
