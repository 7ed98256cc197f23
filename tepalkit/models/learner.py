"""Base learner interface: settings, a tuning grid, and methods for fitting one or more candidates."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.models.classifier import Classifier
from tepalkit.models.softmax import SoftmaxModel
from tepalkit.models.tree_model import Forest, MllibTrees
from tepalkit.operators.examples import Examples

SEED = 42

Settings = Mapping[str, Any]

# Takes a batch of unscaled feature rows and returns the predicted labels for each candidate.
Predictor = Callable[[np.ndarray], Sequence[np.ndarray]]


@dataclass(frozen=True)
class Setting:
    default: Any
    is_valid: Callable[[Any], bool]


def number(default: float, low: float, high: float = math.inf) -> Setting:
    """Define a finite numeric setting in ``[low, high]``. Values must be integers if the default is an int."""
    types = (int, type(default))
    return Setting(
        default,
        lambda value: isinstance(value, types)
        and math.isfinite(value)
        and low <= value <= high,
    )


def one_of(*choices: str) -> Setting:
    """Define a categorical setting that defaults to the first of ``choices``."""
    return Setting(choices[0], lambda value: value in choices)


class Learner(ABC):
    name: ClassVar[str]
    scaling: ClassVar[str]
    settings: ClassVar[dict[str, Setting]]
    grid: ClassVar[dict[str, tuple]]
    # Whether ``fit_family`` accepts arbitrary candidates and produces the same models as fitting each separately.
    shares_passes: ClassVar[bool] = False

    def complete(self, overrides: Settings) -> dict[str, Any]:
        """Merge ``overrides`` with the defaults, raising ``InputError`` for unknown or invalid settings."""
        if invalid := {
            name: overrides[name]
            for name in overrides
            if name not in self.applicable(overrides)
        }:
            raise InputError(
                f"invalid {self.name} settings {invalid}; it takes {', '.join(self.settings)}"
            )
        return {
            name: overrides.get(name, setting.default)
            for name, setting in self.settings.items()
        }

    def applicable(self, overrides: Settings) -> dict[str, Any]:
        """Filter ``overrides`` to supported settings with valid values."""
        specs = self.settings
        return {
            name: value
            for name, value in overrides.items()
            if name in specs and specs[name].is_valid(value)
        }

    def prepared(self, examples: Examples) -> AbstractContextManager[Examples]:
        """Return a context manager that prepares ``examples`` for this learner's training passes."""
        return examples.cached()

    def prepared_for_search(
        self, examples: Examples
    ) -> AbstractContextManager[Examples]:
        """Prepare ``examples`` for a hyperparameter search, where many fits can amortise costlier preparation."""
        return self.prepared(examples)

    def fit(self, examples: Examples, **overrides: Any) -> Classifier:
        """Fit on all of ``examples`` without further preparation. They should come from ``prepared``."""
        settings = self.complete(overrides)
        examples.require_rows("usable training")
        return self.classifier(examples, settings, self.fit_model(examples, settings))

    def classifier(
        self,
        examples: Examples,
        settings: dict,
        model: SoftmaxModel | MllibTrees | Forest,
    ) -> Classifier:
        task = examples.task
        scaler = examples.scaler(self.scaling)
        return Classifier(
            self.name,
            settings,
            task.features,
            task.target,
            examples.classes,
            scaler,
            model,
        )

    def train(self, examples: Examples, **overrides: Any) -> Classifier:
        """Prepare ``examples`` and fit a single classifier."""
        with self.prepared(examples) as prepared_examples:
            return self.fit(prepared_examples, **overrides)

    @abstractmethod
    def fit_model(
        self, examples: Examples, settings: Settings
    ) -> SoftmaxModel | MllibTrees | Forest: ...

    def family(self, settings: Settings) -> dict[str, Any]:
        """Return the settings that require a separate fit. Candidates that match on these share one fit."""
        return dict(settings)

    def fit_family(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> Predictor:
        """Fit candidates from one family. By default, they all share a single model."""
        predict = make_predictor([self.fit(examples, **candidates[0])])
        return lambda values: predict(values) * len(candidates)

    def mllib_input(
        self, examples: Examples, class_count: int, label: Column | None = None
    ) -> DataFrame:
        """Select ``label``, ``_features`` and ``weight``, with metadata that lets MLlib skip two scans."""
        scaled_features = examples.scaler(self.scaling).array(examples.task.features)
        label = F.col("label") if label is None else label.cast("double")
        return examples.rows.select(
            label.alias(
                "label",
                metadata={"ml_attr": {"type": "nominal", "num_vals": class_count}},
            ),
            array_to_vector(scaled_features).alias(
                "_features",
                metadata={"ml_attr": {"num_attrs": len(examples.task.features)}},
            ),
            examples.copies.cast("double").alias("weight"),
        )


def make_predictor(classifiers: Sequence[Classifier]) -> Predictor:
    """Build a batch predictor for softmax classifiers that share the same features and scaling."""

    def predict(values: np.ndarray) -> list[np.ndarray]:
        inputs = classifiers[0].inputs(values)
        return [
            classifier.model.scores(inputs).argmax(axis=1) for classifier in classifiers
        ]

    return predict


def omit_settings(settings: Settings, *names: str) -> dict[str, Any]:
    return {name: value for name, value in settings.items() if name not in names}
