"""A fitted model bundled with the features, scaler and class names needed for inference."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tepalkit.errors import InputError
from tepalkit.functions.numeric import argmax, constant_array, all_finite
from tepalkit.models.softmax import Gaussians, Network
from tepalkit.models.tree_model import Forest, MllibTrees
from tepalkit.operators.scaling import MINMAX, Scaler
from tepalkit.operators.validation import require_columns
from tepalkit.sources.files import read_document, write_document

METADATA_FILE = "classifier.json"

_PLAIN_MODELS = {"Network": Network, "Gaussians": Gaussians, "Forest": Forest}


@dataclass(frozen=True)
class Classifier:
    learner: str
    settings: dict
    features: Sequence[str]
    target: str
    classes: Sequence[str]
    scaler: Scaler
    model: Network | Gaussians | MllibTrees | Forest

    @property
    def predicted_column(self) -> str:
        return f"predicted_{self.target}"

    @property
    def clips_inputs(self) -> bool:
        """Min-max scaled inputs are clipped to [0, 1] because multinomial naive Bayes treats them as counts."""
        return self.scaler.method == MINMAX

    def inputs(self, values: np.ndarray) -> np.ndarray:
        """Scale a local batch of feature values into model inputs, clipping if required."""
        scaled = self.scaler.apply(values)
        return scaled.clip(0, 1) if self.clips_inputs else scaled

    def input_expressions(self) -> list[str]:
        """Return SQL expressions equivalent to ``inputs``, with nulls replaced by 0."""
        scaled = [
            f"coalesce({expr}, 0D)" for expr in self.scaler.expressions(self.features)
        ]
        return (
            [f"least(greatest({expr}, 0D), 1D)" for expr in scaled]
            if self.clips_inputs
            else scaled
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (one entry per label) and ``prediction`` (the most probable label, lowest on ties).

        Both are null if any feature is not finite. Rows are scored independently, so no shuffle is needed.
        """
        require_columns(df, self.features)
        input_cols = {
            f"_input{index}": F.expr(expr)
            for index, expr in enumerate(self.input_expressions())
        }
        scored_df = self.model.with_probability(
            df.drop("probability").withColumns(input_cols), list(input_cols)
        )
        return (
            scored_df.drop(*input_cols)
            .withColumn(
                "probability", F.when(all_finite(*self.features), F.col("probability"))
            )
            .withColumn("prediction", argmax("probability").cast("double"))
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the predicted class name as ``predicted_<target>`` and its probability as ``confidence``."""
        output_cols = {
            self.predicted_column: F.get(
                constant_array(self.classes), F.col("prediction").cast("int")
            ),
            "confidence": F.array_max("probability"),
        }
        return self.score(df).withColumns(output_cols).drop("probability", "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to the directory ``path``. The JSON metadata file is written last."""
        if isinstance(self.model, MllibTrees):
            self.model.save(f"{path}/trees")
            parameters = {}
        else:
            parameters = asdict(self.model)
        metadata = {
            **vars(self),
            "scaler": asdict(self.scaler),
            "model": {"kind": type(self.model).__name__, "parameters": parameters},
        }
        write_document(spark, f"{path}/{METADATA_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        metadata = read_document(spark, f"{path}/{METADATA_FILE}")
        if metadata is None:
            raise InputError(f"no saved classifier in {path}")
        model_type = metadata["model"]["kind"]
        if model_type in _PLAIN_MODELS:
            model = _PLAIN_MODELS[model_type](**metadata["model"]["parameters"])
        else:
            model = MllibTrees.load(f"{path}/trees", len(metadata["classes"]))
        return cls(
            **{**metadata, "scaler": Scaler(**metadata["scaler"]), "model": model}
        )
