"""DuckDB reference SQL for the naive Bayes hyperparameter searches."""

from tepalkit.queries.inputs_sql import (
    EXAMPLES,
    bayes_predictions,
    bayes_models,
    weighted_metrics,
)


def _validation_metrics(trials_sql: str) -> str:
    """Build the ``metrics`` CTE from a query of trials with ``model``, smoothing ``s`` and the ``held_out`` fold."""
    return f"""{EXAMPLES},
trials AS ({trials_sql}),
{bayes_models("models", "FROM trials JOIN example_values ON fold <> held_out")},
{bayes_predictions("answers", "models", "SELECT *, flower_id AS item FROM trials JOIN example_values ON fold = held_out")},
judged AS (SELECT model, label, prediction FROM answers JOIN examples ON item = flower_id),
{weighted_metrics("metrics", "judged", "model")}"""


_FOLD_TRIALS = """
    SELECT range AS model, (range // 3)::INTEGER AS candidate, [0.1, 1, 5][candidate + 1]::DOUBLE AS s,
           (range % 3)::INTEGER AS held_out
    FROM range(9)"""

BAYES_FOLD_SCORES = f"""
WITH {_validation_metrics(_FOLD_TRIALS)},
scores AS (
    SELECT candidate, s AS smoothing, held_out AS fold, row_count AS held_out_rows, f1,
           avg(f1) OVER (PARTITION BY candidate) AS mean_f1
    FROM trials JOIN metrics USING (model)
)
SELECT *, dense_rank() OVER (ORDER BY round(mean_f1, 9) DESC, candidate) = 1 AS is_best FROM scores
"""

BAYES_STEPS = f"""
WITH {_validation_metrics("SELECT range::INTEGER AS model, (range + 1) / 10 AS s, 0 AS held_out FROM range(50)")},
steps AS (
    SELECT model AS step, s AS smoothing, accuracy, accuracy = max(accuracy) OVER (ORDER BY model) AS accepted
    FROM trials JOIN metrics USING (model)
)
SELECT * FROM steps WHERE step <= (SELECT coalesce(min(step), 49) FROM steps WHERE NOT accepted)
"""
