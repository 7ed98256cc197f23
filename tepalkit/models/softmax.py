"""Models that compute probabilities as the softmax of class logits, with parameters stored as plain numbers."""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tepalkit.operators.scaling import Scaler

# Logit for a class with no training rows, giving a probability of exactly 0.
MIN_LOGIT = -1e300
# Overflowing logits are clamped to [MIN_LOGIT, MAX_LOGIT]; undefined logits become MIN_LOGIT.
MAX_LOGIT = sys.float_info.max

# Models with up to this many parameters are inlined as SQL expressions. Beyond that, the generated Java
# methods exceed the JVM's JIT size limit, and matrix multiplication on Arrow batches is faster.
MAX_INLINE_PARAMETERS = 128


def _clamp_logit_sql(score: str) -> str:
    return f"least(greatest(nanvl({score}, {MIN_LOGIT!r}D), {MIN_LOGIT!r}D), {MAX_LOGIT!r}D)"


class SoftmaxModel(ABC):
    @property
    @abstractmethod
    def parameter_count(self) -> int: ...

    @abstractmethod
    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return class logits for a batch of scaled inputs, one row per example."""

    @abstractmethod
    def stages(self, inputs: Sequence[str]) -> list[dict[str, str]]:
        """Return successive SQL projections that compute the logits. The last has one column per class."""

    def with_probability(self, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
        """Add a ``probability`` column computed from the scaled feature columns named in ``inputs``."""
        if self.parameter_count > MAX_INLINE_PARAMETERS:
            return rows.withColumn("probability", self.probability_of(F.array(*inputs)))
        stages = self.stages(inputs)
        stages[-1] = {name: _clamp_logit_sql(sql) for name, sql in stages[-1].items()}
        logits = list(stages[-1])
        exp_logits = {
            f"{logit}_odds": f"coalesce(exp({logit} - _top), 0D)" for logit in logits
        }
        stages += [
            {"_top": f"greatest({', '.join(logits)}, {MIN_LOGIT!r}D)"},
            exp_logits,
            {"_total": " + ".join(exp_logits)},
        ]
        for stage in stages:
            rows = rows.selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in stage.items())
            )
        # The single-element explode blocks predicate pushdown on the result. A filter pushed below the
        # projections would inline each expression once per reference and grow exponentially.
        probs_sql = ", ".join(f"{name} / _total" for name in exp_logits)
        scored_df = rows.selectExpr(
            "*", f"explode(array(array({probs_sql}))) AS probability"
        )
        return scored_df.drop(*(name for stage in stages for name in stage))

    def probability_of(self, inputs: Column, scaler: Scaler | None = None) -> Column:
        """Compute class probabilities for an array column with an Arrow UDF, applying ``scaler`` first if given."""

        @F.arrow_udf("array<double>")
        def probability(arrays: pa.Array) -> pa.Array:
            values = arrays.flatten().to_numpy().reshape(len(arrays), -1)
            logits = self.scores(scaler.apply(values) if scaler else values)
            logits = np.fmax(logits, MIN_LOGIT).clip(max=MAX_LOGIT)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(0, probs.size + 1, probs.shape[1]), probs.ravel()
            )

        return probability(inputs)


@dataclass(frozen=True)
class Network(SoftmaxModel):
    """Affine layers with sigmoid activations between them, indexed as ``weights[layer][unit][input]``.

    A single-layer network is a linear model, such as logistic regression or multinomial naive
    Bayes.
    """

    weights: list[list[list[float]]]
    biases: list[list[float]]

    @classmethod
    def linear(
        cls,
        class_count: int,
        labels: Sequence[int],
        weights: np.ndarray,
        biases: np.ndarray,
    ) -> Network:
        """Build a linear model from one row of parameters per entry in ``labels``. Other labels are never predicted."""
        all_weights = np.zeros((class_count, weights.shape[1]))
        all_biases = np.full(class_count, MIN_LOGIT)
        all_weights[list(labels)] = weights
        all_biases[list(labels)] = biases
        return cls([all_weights.tolist()], [all_biases.tolist()])

    @property
    def parameter_count(self) -> int:
        return sum(len(layer) * (len(layer[0]) + 1) for layer in self.weights)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        values = inputs
        for layer, (weights, biases) in enumerate(zip(self.weights, self.biases)):
            if layer:
                values = 0.5 + 0.5 * np.tanh(values / 2)
            # Unlike BLAS, einsum evaluates every class the same way, so classes with equal parameters tie exactly.
            values = np.einsum("ns,us->nu", values, weights) + biases
        return values

    def stages(self, inputs: Sequence[str]) -> list[dict[str, str]]:
        stages = []
        for layer, (weights, biases) in enumerate(
            zip(self.weights, self.biases), start=1
        ):
            unit_exprs = [
                " + ".join(
                    [
                        *(f"{name} * {weight!r}D" for name, weight in zip(inputs, row)),
                        f"{bias!r}D",
                    ]
                )
                for row, bias in zip(weights, biases)
            ]
            if layer < len(self.weights):
                unit_exprs = [
                    f"coalesce(1D / (1D + exp(-({expr}))), 0D)" for expr in unit_exprs
                ]
            inputs = [f"_unit{layer}_{unit}" for unit in range(len(unit_exprs))]
            stages.append(dict(zip(inputs, unit_exprs)))
        return stages


@dataclass(frozen=True)
class Gaussians(SoftmaxModel):
    """Scores each class as its offset minus the feature-weighted squared distance from its means."""

    offsets: list[float]
    means: list[list[float]]
    weights: list[list[float]]

    @property
    def parameter_count(self) -> int:
        return len(self.offsets) * (2 * len(self.means[0]) + 1)

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        class_params = zip(self.offsets, self.means, self.weights)
        return np.column_stack(
            [
                offset - ((inputs - means) ** 2 * weights).sum(axis=1)
                for offset, means, weights in class_params
            ]
        )

    def stages(self, inputs: Sequence[str]) -> list[dict[str, str]]:
        logit_exprs = {}
        for label, (offset, means, weights) in enumerate(
            zip(self.offsets, self.means, self.weights)
        ):
            distance_sql = " + ".join(
                f"({name} - {mean!r}D) * ({name} - {mean!r}D) * {weight!r}D"
                for name, mean, weight in zip(inputs, means, weights)
            )
            logit_exprs[f"_score{label}"] = f"{offset!r}D - ({distance_sql})"
        return [logit_exprs]
