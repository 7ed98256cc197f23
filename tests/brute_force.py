"""NumPy and pandas reference implementations for job results that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tepalkit import MEASUREMENTS
from tests.support import draw

FEATURES = list(MEASUREMENTS)


def read(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def complete(df: pd.DataFrame) -> pd.DataFrame:
    return df[np.isfinite(df[FEATURES]).all(axis=1)]


def examples(tables_dir: str) -> pd.DataFrame:
    """Return usable flowers indexed by id, with ``label``, ``is_train`` and ``fold`` (-1 for TEST rows)."""
    flowers = (
        complete(read(tables_dir, "flowers"))
        .dropna(subset="species")
        .set_index("flower_id")
        .sort_index()
    )
    counts = flowers["species"].value_counts()
    classes = sorted(counts.index, key=lambda name: (-counts[name], name))
    split_hashes = np.array([draw(flower_id) for flower_id in flowers.index])
    return flowers.assign(
        label=flowers["species"].map(classes.index),
        is_train=split_hashes % 10 < 7,
        fold=np.where(split_hashes % 10 < 7, split_hashes // 10 % 3, -1),
    )


def standardise(
    df: pd.DataFrame, reference_df: pd.DataFrame, features: list[str] = FEATURES
) -> np.ndarray:
    return (
        (df[features] - reference_df[features].mean()) / reference_df[features].std()
    ).to_numpy()


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def add_intercept(inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(inputs)), inputs])


def objective(
    coefs: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
    reg_param: float,
    l1_ratio: float = 0.0,
) -> float:
    """Return the penalised mean log loss; ``coefs`` has one column per class, with intercepts in the first row."""
    loss = -np.log(
        softmax(add_intercept(inputs) @ coefs)[np.arange(len(labels)), labels]
    ).mean()
    return loss + reg_param * (
        l1_ratio * np.abs(coefs[1:]).sum() + (1 - l1_ratio) / 2 * (coefs[1:] ** 2).sum()
    )


def fit_ridge_logistic(
    inputs: np.ndarray, labels: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve for the optimal coefficients using Newton's method with step halving."""
    design = add_intercept(inputs)
    targets = np.eye(labels.max() + 1)[labels]
    coefs = np.zeros((design.shape[1], targets.shape[1]))
    penalty = np.full(coefs.shape, reg_param)
    penalty[0] = 0
    for _ in range(40):
        probs = softmax(design @ coefs)
        gradient = design.T @ (probs - targets) / len(design) + penalty * coefs
        if np.abs(gradient).max() < 1e-10:
            break
        curvature = probs[:, :, None] * (np.eye(probs.shape[1]) - probs[:, None, :])
        hessian = np.einsum(
            "ni,nj,nab->iajb", design, design, curvature, optimize=True
        ) / len(design)
        hessian = hessian.reshape(coefs.size, coefs.size) + np.diag(penalty.ravel())
        step = np.linalg.lstsq(hessian, gradient.ravel(), rcond=1e-12)[0].reshape(
            coefs.shape
        )
        candidates = [coefs - step / 2**halvings for halvings in range(8)]
        coefs = min(
            candidates,
            key=lambda candidate: objective(candidate, inputs, labels, reg_param),
        )
    return coefs


def fit_and_evaluate_ridge(
    flowers: pd.DataFrame, reg_param: float, features: list[str] = FEATURES
) -> dict[str, float]:
    """Fit on the classes present in TRAIN; return the minimised ``objective`` and the TEST metrics."""
    train = flowers[flowers["is_train"]]
    test = flowers[~flowers["is_train"]]
    inputs, (train_classes, labels) = standardise(train, flowers, features), np.unique(
        train["label"], return_inverse=True
    )
    coefs = fit_ridge_logistic(inputs, labels, reg_param)
    predictions = train_classes[
        (add_intercept(standardise(test, flowers, features)) @ coefs).argmax(axis=1)
    ]
    return {
        "objective": objective(coefs, inputs, labels, reg_param),
        **metrics(test["label"], predictions),
    }


def metrics(labels: np.ndarray, predictions: np.ndarray) -> dict[str, float]:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    f1 = precision = recall = 0.0
    for label in set(labels):
        label_mask = labels == label
        prediction_mask = predictions == label
        true_positives = (label_mask & prediction_mask).sum()
        weight = label_mask.mean()
        f1 += weight * 2 * true_positives / (label_mask.sum() + prediction_mask.sum())
        precision += weight * true_positives / max(prediction_mask.sum(), 1)
        recall += weight * true_positives / label_mask.sum()
    accuracy = (labels == predictions).mean()
    return {
        "accuracy": accuracy,
        "f1": f1,
        "weighted_precision": precision,
        "weighted_recall": recall,
    }


def gini(species: pd.Series) -> float:
    return 1 - (species.value_counts(normalize=True) ** 2).sum()


def rows_at_nodes(rules: pd.DataFrame, df: pd.DataFrame) -> dict[int, pd.DataFrame]:
    """Apply one decision tree's split rules to ``df`` and return the rows at each node, keyed by node id."""
    rows_by_node = {1: df}
    for rule in rules.dropna(subset="feature").sort_values("node_id").itertuples():
        node_df = rows_by_node[rule.node_id]
        left_mask = node_df[rule.feature] <= rule.threshold
        rows_by_node[2 * rule.node_id], rows_by_node[2 * rule.node_id + 1] = (
            node_df[left_mask],
            node_df[~left_mask],
        )
    return rows_by_node


def roc_area(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Return ROC AUC: the fraction of positive-negative pairs where the positive scores higher, with ties counting half."""
    negatives = np.sort(negatives)
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def best_tpr(
    positives: np.ndarray, negatives: np.ndarray, fpr_limits: np.ndarray
) -> np.ndarray:
    """Return the highest true positive rate achievable within each false positive rate limit."""
    thresholds = np.unique(positives)
    tpr = 1 - np.searchsorted(np.sort(positives), thresholds) / len(positives)
    fpr = 1 - np.searchsorted(np.sort(negatives), thresholds) / len(negatives)
    return np.array([tpr[fpr <= max_fpr].max(initial=0) for max_fpr in fpr_limits])
