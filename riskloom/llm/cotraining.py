"""A quality classifier learned from few labels and many documents, by co-training (Blum and Mitchell, 1998).

One classifier sees a document's content and another its metadata. Each round, both score the whole corpus, and each
hands the unlabelled documents that it is surest of, with its verdicts, to the other's training set. A fifth of the
labelled rows is never trained on: it calibrates each view before it teaches, and weighs the two in the end.

Texts are read once. Each label's models are fitted by one task, on a bounded sample, and only they are gathered.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.arrays import sigmoid
from riskloom.functions.columns import column
from riskloom.llm.parcels import apply_per_target
from riskloom.llm.ragged import as_struct
from riskloom.llm.texts import with_struct_fields
from riskloom.llm.views import VIEWS, View, ViewModel, document_views, fit_logistic
from riskloom.workspace import materialize, materialize_as_parquet

CALIBRATION_FOLDS = 5
# The teacher of a given label. That of a pseudo-label is a view.
HUMAN_LABEL_SOURCE = "human"
FITTED_MODEL_SCHEMA = (
    "target long, view string, terms array<long>, means array<double>, deviations array<double>, "
    "weights array<double>, pseudo_label_ct long, combination array<double>"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoTrainingConfig:
    """The bounds of a fit. A label's models see `max_labelled_rows + 4 * rounds * picks_per_round` rows at most."""

    max_labelled_rows: int = 20_000
    rounds: int = 3
    # How many more documents of each class a view may hand over each round, and how sure it must be of them.
    picks_per_round: int = 250
    confidence: float = 0.95
    max_terms: int = 256


@dataclass(frozen=True)
class ViewModelPair:
    """For one label: a calibrated model per view, the weights that combine them, and their pseudo-labels' numbers."""

    models: Mapping[str, ViewModel]
    weights: np.ndarray
    pseudo_label_cts: Mapping[str, int]

    def scores(self, views: Mapping[str, View]) -> list[np.ndarray]:
        """The combined probability, and then that of each view."""
        margins = np.stack([self.models[name].margins(views[name]) for name in VIEWS])
        return [
            sigmoid(self.weights[0] + self.weights[1:] @ margins),
            *sigmoid(margins),
        ]


@dataclass(frozen=True)
class CoTrainedClassifier:
    """A pair of views for each label, and the metadata columns that they were fitted with."""

    pairs: Mapping[str, ViewModelPair]
    fields: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `<label>_score`, the probability that the label is 1, and `<label>_by_content` and `<label>_by_metadata`.

        Every row is scored on its own and in full, whatever its id or length. A null text is empty.
        """
        return with_struct_fields(docs, self.scores(document_views(self.fields)))

    def scores(self, views: Column) -> Column:
        """The same as a struct, from the result of `document_views`."""
        names = [
            f"{label}_{part}"
            for label in self.pairs
            for part in ("score", *(f"by_{view}" for view in VIEWS))
        ]

        def apply(described: pa.Array) -> pa.Array:
            parts = {name: View.of(described.field(name)) for name in VIEWS}
            return as_struct(
                **dict(
                    zip(
                        names,
                        (s for pair in self.pairs.values() for s in pair.scores(parts)),
                    )
                )
            )

        return F.arrow_udf(apply, ", ".join(f"`{name}` double" for name in names))(
            views
        )


def fit_cotrained(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    fields: Sequence[str] = ("source", "lang"),
    bounds: CoTrainingConfig = CoTrainingConfig(),
) -> CoTrainedClassifier:
    """Learn each of the `targets`, which are 0/1 columns of `labels` beside `doc_id`. `fields` are metadata columns.

    A label that is null, not 0 or 1, or contradicted by another row is unknown, and labels of absent documents are
    ignored. Of rows with the same id one is trained on, and rows without an id are not. With one class only, all
    scores lean to it; without any labels or documents, all are one half.
    """
    described = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        document_views(fields).alias("views"),
    )
    described = materialize_as_parquet(
        described.filter(F.col("doc_id").isNotNull()), "document-views"
    )
    known = materialize(
        _clean_labels(labels, targets).join(described, "doc_id", "left_semi")
    )
    drawn = _join_views(
        known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bounds.max_labelled_rows),
        described,
    )
    per_target = F.posexplode(F.array(*known.columns[1:])).alias("target", "label")
    sample = (
        materialize(drawn)
        .select(
            "doc_id", per_target, F.lit(HUMAN_LABEL_SOURCE).alias("teacher"), "views"
        )
        .dropna()
    )

    classifier = _fit_classifier(sample, targets, fields, bounds.max_terms)
    for number in range(1, bounds.rounds + 1):
        scored = described.select(
            "doc_id", classifier.scores(F.col("views")).alias("scores")
        )
        scored = materialize(scored.join(known, "doc_id", "left"))
        picks = _join_views(
            _select_most_confident(
                scored, targets, number * bounds.picks_per_round, bounds.confidence
            ),
            described,
        )
        classifier = _fit_classifier(
            sample.unionByName(picks), targets, fields, bounds.max_terms
        )
        for name, pair in classifier.pairs.items():
            logger.info(
                "Round %d, pseudo-labels for %s: %s",
                number,
                name,
                pair.pseudo_label_cts,
            )
    return classifier


def _clean_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """One row per labelled id, with `label_<n>` for the n-th target."""
    values = [column(name).try_cast("double") for name in targets]
    values = [F.when(value.isin(0, 1), value == 1) for value in values]
    agreed = [
        F.when(F.min(value) == F.max(value), F.min(value)).alias(f"label_{n}")
        for n, value in enumerate(values)
    ]
    per_id = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*agreed)
    return per_id.dropna(how="all", subset=per_id.columns[1:])


def _select_most_confident(
    scored: DataFrame, targets: Sequence[str], pick_ct: int, confidence: float
) -> DataFrame:
    """For each label, view and class, the unlabelled documents of the whole corpus that the view is surest of."""
    picks = []
    for (place, name), teacher, label in product(
        enumerate(targets), VIEWS, (False, True)
    ):
        chance = F.col("scores")[f"{name}_by_{teacher}"]
        doubt = 1 - chance if label else chance
        sure = scored.filter(
            F.isnull(f"label_{place}") & (doubt <= 1 - confidence)
        ).orderBy(doubt, "doc_id")
        lesson = [
            F.lit(place).alias("target"),
            F.lit(teacher).alias("teacher"),
            F.lit(label).alias("label"),
        ]
        picks.append(sure.limit(pick_ct).select("doc_id", *lesson))
    return reduce(DataFrame.union, picks)


def _join_views(chosen: DataFrame, described: DataFrame) -> DataFrame:
    """A limited number of distinct rows, each with the views of its document."""
    found = described.join(F.broadcast(materialize(chosen)), "doc_id")
    return found.groupBy(*chosen.columns).agg(F.min("views").alias("views"))


def _fit_classifier(
    lessons: DataFrame, targets: Sequence[str], fields: Sequence[str], max_terms: int
) -> CoTrainedClassifier:
    fitted = apply_per_target(
        lessons, len(targets), partial(_fit_view_pair, max_terms), FITTED_MODEL_SCHEMA
    ).collect()
    pairs = {}
    for place, name in enumerate(targets):
        rows = [row for row in fitted if row.target == place]
        models = {
            row.view: ViewModel(np.array(row.terms, int), *map(np.array, row[3:6]))
            for row in rows
        }
        pairs[name] = ViewModelPair(
            models,
            np.array(rows[0].combination),
            {row.view: row.pseudo_label_ct for row in rows},
        )
    return CoTrainedClassifier(pairs, fields)


def _fit_view_pair(max_terms: int, target: int, lessons: pa.Table) -> pa.Table:
    """Fit each view to the given labels and the other's pseudo-labels, and calibrate on the rest of the given ones."""
    order = pc.sort_indices(
        lessons, [("doc_id", "ascending"), ("teacher", "ascending")]
    ).to_numpy()
    teachers = lessons["teacher"].to_numpy()[order]
    labels = lessons["label"].to_numpy().astype(bool)
    given = np.random.default_rng(0).permutation(order[teachers == HUMAN_LABEL_SOURCE])
    held_out, training = np.split(given, [len(given) // CALIBRATION_FOLDS])
    rows, margins = [], []
    for name in VIEWS:
        views = pc.struct_field(lessons["views"], name)
        taught = order[(teachers != HUMAN_LABEL_SOURCE) & (teachers != name)]
        seen = np.concatenate([training, taught])
        unseen = View.of(views.take(held_out))
        model = ViewModel.fit(
            View.of(views.take(seen)), labels[seen], max_terms
        ).calibrated(unseen, labels[held_out])
        rows.append(
            {
                "target": target,
                "view": name,
                **asdict(model),
                "pseudo_label_ct": len(taught),
            }
        )
        margins.append(model.margins(unseen))
    combination = fit_logistic(
        np.column_stack(margins), labels[held_out], prior=np.array([0, 0.5, 0.5])
    )
    return pa.Table.from_pylist([row | {"combination": combination} for row in rows])
