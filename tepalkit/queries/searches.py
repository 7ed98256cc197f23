"""Hyperparameter searches on ``flowers``, with per-trial scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tepalkit.models import BAYES, FOREST, LOGREG, PERCEPTRON, TREE, Learner
from tepalkit.operators.splitting import Split
from tepalkit.plans.preparation import FROM_PARQUET
from tepalkit.plans.sensitivity import sensitivity_job
from tepalkit.plans.step_search import validated_bayes_search, validated_logistic_search
from tepalkit.queries.inputs import flower_examples
from tepalkit.runtime import new_work_dir
from tepalkit.sources.tables import table_path
from tepalkit.task import MEASUREMENTS, PLANES
from tepalkit.tuning.cross_validation import cross_validate
from tepalkit.tuning.logistic_studies import (
    compare_feature_sets,
    growing_fits,
    regularisation_path,
)
from tepalkit.tuning.step_search import (
    ACCEPTED,
    REG_START,
    REG_STEP,
    REG_STEPS,
    SKIPPED,
    steps,
)


def _fold_scores(
    spark: SparkSession, tables: str, learner: Learner, store_path: str | None = None
) -> DataFrame:
    with learner.prepared_for_search(flower_examples(spark, tables).train) as train:
        return cross_validate(learner, train, store_path=store_path).table(spark)


def logreg_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-fold validation F1 for each logistic regression candidate, flagging the best."""
    return _fold_scores(spark, tables, LOGREG)


def tree_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-fold validation F1 for each decision tree candidate, flagging the best."""
    return _fold_scores(spark, tables, TREE)


def forest_cv_scores(
    spark: SparkSession, tables: str, store_path: str | None = None
) -> DataFrame:
    """Return per-fold validation F1 for all 27 random forest candidates; reuse ``store_path`` to resume a search."""
    return _fold_scores(
        spark, tables, FOREST, store_path or new_work_dir(spark, "forest-scores")
    )


def bayes_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-fold validation F1 for each naive Bayes smoothing value, flagging the best."""
    return _fold_scores(spark, tables, BAYES)


def perceptron_cv_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-fold validation F1 for each neural network candidate, flagging the best."""
    return _fold_scores(spark, tables, PERCEPTRON)


def logreg_line_search_validated(spark: SparkSession, tables: str) -> DataFrame:
    """Return the hyperparameters selected by a line search on a validation fold and their unbiased TEST accuracy."""
    return validated_logistic_search(
        flower_examples(spark, tables), new_work_dir(spark, "logreg-search")
    )


def bayes_line_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return the trials of a line search that increases naive Bayes smoothing until validation accuracy drops."""
    trials = validated_bayes_search(
        flower_examples(spark, tables), new_work_dir(spark, "bayes-search")
    )
    evaluated_trials = trials.filter(f"outcome != '{SKIPPED}'")
    return evaluated_trials.selectExpr(
        "step", "smoothing", "accuracy", f"outcome = '{ACCEPTED}' AS accepted"
    )


def logreg_regularisation_path(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the objective and TEST accuracy over the line search's full penalty range, without early stopping."""
    return regularisation_path(
        flower_examples(spark, tables), steps(REG_START, REG_STEP, REG_STEPS)
    )


def feature_pair_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare logistic regression trained on sepal features, petal features and all four measurements."""
    return compare_feature_sets(
        flower_examples(spark, tables), {**PLANES, "all": MEASUREMENTS}
    )


def learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the logistic regression learning curve, doubling the training set from 1/16 of TRAIN to all of it."""
    examples = flower_examples(spark, tables, Split(folds=16))
    return growing_fits(examples, (1, 2, 4, 8, 16)).withColumnRenamed(
        "folds", "sixteenths"
    )


def setting_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Measure F1 sensitivity to the iteration limit, leaf size and block size, which are fixed during tuning."""
    trials = sensitivity_job(
        spark,
        table_path(tables, "flowers"),
        new_work_dir(spark, "sensitivity"),
        FROM_PARQUET,
    )
    return trials.drop("settings")
