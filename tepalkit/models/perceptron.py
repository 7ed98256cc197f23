"""A multilayer perceptron with sigmoid hidden layers and a softmax output, matching MLlib's training algorithm."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tepalkit.models.descent import Optimizer, run_optimizers, gradient_descent, l_bfgs
from tepalkit.models.learner import (
    SEED,
    Learner,
    Predictor,
    Setting,
    Settings,
    number,
    one_of,
    make_predictor,
    omit_settings,
)
from tepalkit.models.network_loss import network_losses, split_layers
from tepalkit.models.softmax import Network
from tepalkit.operators.examples import Examples
from tepalkit.operators.scaling import STANDARD
from tepalkit.runtime import digest

# A logit this far below another class's logit gives a probability that underflows to 0.
UNSEEN_CLASS_LOGIT_GAP = 1000.0


def _are_layer_sizes(value: Any) -> bool:
    return isinstance(value, (list, tuple)) and all(
        isinstance(size, int) and size > 0 for size in value
    )


class Perceptron(Learner):
    """Minimises the log loss, averaged within blocks of ``block_size`` rows and then over the blocks."""

    name = "perceptron"
    scaling = STANDARD
    shares_passes = True
    settings = {
        "hidden_layers": Setting((8,), _are_layer_sizes),
        "step_size": number(0.03, 1e-12),
        "solver": one_of("l-bfgs", "gd"),
        "max_iterations": number(200, 1),
        "block_size": number(128, 1),
        "seed": number(SEED, 0),
    }
    # Default hyperparameter grid.
    grid = {"hidden_layers": ((5, 4), (8,)), "step_size": (0.05, 0.1)}

    def family(self, settings: Settings) -> dict[str, Any]:
        """Return the family settings. Networks with different layer or block sizes can share training passes."""
        return omit_settings(
            _effective_settings(settings), "hidden_layers", "block_size"
        )

    def fit_model(self, examples: Examples, settings: Settings) -> Network:
        return self.fit_networks(examples, [settings])[0]

    def fit_family(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> Predictor:
        candidates = [self.complete(settings) for settings in candidates]
        examples.require_rows("usable training")
        keys = [digest(_effective_settings(settings)) for settings in candidates]
        settings_by_key = dict(zip(keys, candidates))
        networks = self.fit_networks(examples, list(settings_by_key.values()))
        predict = make_predictor(
            [
                self.classifier(examples, *fit)
                for fit in zip(settings_by_key.values(), networks)
            ]
        )

        def predict_all(values: np.ndarray) -> list[np.ndarray]:
            predictions = dict(zip(settings_by_key, predict(values)))
            return [predictions[key] for key in keys]

        return predict_all

    def fit_networks(
        self, examples: Examples, candidates: Sequence[Settings]
    ) -> list[Network]:
        """Fit each candidate from its own initial weights, sharing passes over the data."""
        sizes = [
            [
                len(examples.task.features),
                *config["hidden_layers"],
                len(examples.classes),
            ]
            for config in candidates
        ]
        optimizers = [
            _create_optimizer(examples.spark, layers, config)
            for layers, config in zip(sizes, candidates)
        ]
        block_sizes = [config["block_size"] for config in candidates]
        with network_losses(
            examples, examples.scaler(self.scaling), sizes, block_sizes
        ) as compute_losses:
            networks = list(
                map(unpack_network, run_optimizers(compute_losses, optimizers), sizes)
            )
        observed = examples.by_label()
        for network in networks:
            weights = network.weights[-1]
            biases = network.biases[-1]
            # Suppress unseen classes, which could otherwise be predicted for inputs far from the training data.
            for label in set(range(len(examples.classes))) - set(observed):
                weights[label], biases[label] = (
                    weights[min(observed)],
                    biases[min(observed)] - UNSEEN_CLASS_LOGIT_GAP,
                )
        return networks


def _effective_settings(settings: Settings) -> dict[str, Any]:
    """Drop ``step_size`` for L-BFGS, which chooses its own step lengths and ignores the setting."""
    return (
        omit_settings(settings, "step_size")
        if settings["solver"] == "l-bfgs"
        else dict(settings)
    )


def _create_optimizer(
    spark: SparkSession, sizes: list[int], settings: Settings
) -> Optimizer:
    initial_params = _initial_parameters(spark, sizes, settings["seed"])
    if settings["solver"] == "l-bfgs":
        return l_bfgs(initial_params, settings["max_iterations"])
    return gradient_descent(
        initial_params, settings["max_iterations"], settings["step_size"]
    )


def unpack_network(flat: np.ndarray, sizes: list[int]) -> Network:
    """Build a network from a flat vector of weights and biases in MLlib's order."""
    layers = split_layers(flat, sizes)
    return Network(
        [weights.tolist() for weights, _ in layers],
        [biases.tolist() for _, biases in layers],
    )


def _initial_parameters(spark: SparkSession, sizes: list[int], seed: int) -> np.ndarray:
    """Return MLlib's initial weights and biases for ``seed``. They are data-independent, so a dummy row suffices."""
    dummy_df = spark.range(1, numPartitions=1).select(
        F.lit(0.0).alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), sizes[0])).alias("features"),
    )
    return (
        MultilayerPerceptronClassifier(layers=sizes, maxIter=0, seed=seed)
        .fit(dummy_df)
        .weights.toArray()
    )
