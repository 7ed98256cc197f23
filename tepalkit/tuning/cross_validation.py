"""Resumable grid search with k-fold cross-validation that fits each model only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.models.learner import Learner, Predictor, Settings
from tepalkit.operators.examples import Examples
from tepalkit.operators.metrics import METRICS, TIE_DECIMALS
from tepalkit.operators.validation import fingerprint
from tepalkit.runtime import map_concurrently, digest, local_frame
from tepalkit.sources.files import list_names, read_document, write_document
from tepalkit.tuning.held_out import Scores, judge_parts

Grid = Mapping[str, Sequence]

# Per-fold scores for one candidate.
FoldScores = list[Scores]

_SQL_TYPES = {int: "int", float: "double", str: "string"}


def expand_grid(grid: Grid) -> list[dict[str, Any]]:
    """Return the Cartesian product of the grid's values; the last hyperparameter varies fastest."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


@dataclass(frozen=True)
class ScoreStore:
    """Cache of completed scores, stored as small JSON files under a hash of the training data."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, path: str, learner: Learner, train: Examples) -> ScoreStore:
        train_df = train.rows.select(
            *train.task.features, "label", "fold", train.copies.alias("_weight")
        )
        # Round before hashing: the last digits of pooled statistics depend on summation order.
        scaler = train.scaler(learner.scaling)
        scaler_stats = [f"{value:.9g}" for value in (*scaler.offsets, *scaler.spreads)]
        data_hash = digest(
            [fingerprint(train_df), train.classes, asdict(train.split), scaler_stats]
        )
        return cls(train.spark, f"{path}/{learner.name}-{data_hash}")

    def load(self) -> dict[str, FoldScores]:
        scores = {}
        for filename in list_names(self.spark, self.folder):
            scores.update(read_document(self.spark, f"{self.folder}/{filename}") or {})
        return scores

    def add(self, scores: dict[str, FoldScores]) -> None:
        write_document(
            self.spark, f"{self.folder}/{digest(sorted(scores))}.json", scores
        )


@dataclass(frozen=True)
class SearchResult:
    candidates: list[dict[str, Any]]
    scores: list[FoldScores]
    metric: str

    def mean(self, index: int) -> float:
        return fmean(fold[self.metric] for fold in self.scores[index])

    @property
    def best(self) -> int:
        """The index of the candidate with the highest mean score; ties resolve to the lowest index."""
        return max(
            range(len(self.candidates)),
            key=lambda index: round(self.mean(index), TIE_DECIMALS),
        )

    @property
    def best_settings(self) -> dict[str, Any]:
        return self.candidates[self.best]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and fold. List-valued settings become comma-separated strings."""
        settings = {
            name: _coerce_numeric_types(
                [candidate[name] for candidate in self.candidates]
            )
            for name in self.candidates[0]
        }
        best_index = self.best
        rows = [
            (
                index,
                *(values[index] for values in settings.values()),
                fold,
                score["row_count"],
                score[self.metric],
                self.mean(index),
                index == best_index,
            )
            for index, fold_scores in enumerate(self.scores)
            for fold, score in enumerate(fold_scores)
        ]
        schema_fields = [
            "candidate int",
            *(
                f"{name} {_SQL_TYPES[type(values[0])]}"
                for name, values in settings.items()
            ),
            f"fold int, held_out_rows bigint, {self.metric} double, mean_{self.metric} double, is_best boolean",
        ]
        return local_frame(spark, rows, ", ".join(schema_fields))


def _coerce_numeric_types(values: list) -> list:
    if isinstance(values[0], (list, tuple)):
        return [",".join(map(str, value)) for value in values]
    return (
        [float(value) for value in values]
        if any(isinstance(value, float) for value in values)
        else values
    )


def cross_validate(
    learner: Learner,
    train: Examples,
    grid: Grid | None = None,
    metric: str = "f1",
    store_path: str | None = None,
) -> SearchResult:
    """Score every candidate in ``grid`` (default: the learner's grid) on every fold of ``train``.

    Candidates in the same family, such as forests that differ only in size and depth, share one fit per
    fold and are evaluated on all folds in a single pass over ``train``. With ``store_path``,
    each family's scores are cached on completion, and a later call on the same data computes only
    the missing scores. ``train`` should come from ``learner.prepared_for_search``.
    """
    if metric not in METRICS:
        raise InputError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    train.require_folds()
    candidates = expand_grid(learner.grid if grid is None else grid)
    if not candidates:
        raise InputError("the grid has a setting without values")
    settings = [learner.complete(candidate) for candidate in candidates]
    store = ScoreStore.open(store_path, learner, train) if store_path else None
    scores = store.load() if store else {}

    pending_families = defaultdict(list)
    for candidate in settings:
        if digest(candidate) not in scores:
            pending_families[digest(learner.family(candidate))].append(candidate)

    def score_and_store(family: list[Settings]) -> dict[str, FoldScores]:
        new_scores = _score_family(learner, train, family)
        if store:
            store.add(new_scores)
        return new_scores

    parallelism = max(1, train.fits_at_once // train.split.folds)
    for new_scores in map_concurrently(
        train.spark, score_and_store, pending_families.values(), parallelism
    ):
        scores.update(new_scores)
    return SearchResult(
        candidates, [scores[digest(candidate)] for candidate in settings], metric
    )


def _score_family(
    learner: Learner, train: Examples, family: list[Settings]
) -> dict[str, FoldScores]:
    def fit_excluding_fold(fold: int) -> Predictor:
        return learner.fit_family(train.other_folds(fold), family)

    predictors = map_concurrently(
        train.spark, fit_excluding_fold, range(train.split.folds), train.fits_at_once
    )
    scores_by_fold = judge_parts(train.train, F.col("fold"), predictors)
    return {
        digest(candidate): list(scores)
        for candidate, scores in zip(family, zip(*scores_by_fold), strict=True)
    }
