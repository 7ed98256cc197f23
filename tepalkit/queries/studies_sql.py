"""DuckDB SQL for the tuned naive Bayes jobs."""

from tepalkit.queries.fitted_sql import GAUSSIAN_PREDICTIONS
from tepalkit.queries.inputs_sql import (
    COLUMNS,
    EXAMPLES,
    bayes_predictions,
    bayes_models,
)
from tepalkit.queries.searches_sql import BAYES_FOLD_SCORES

_TRAINING_VALUES = "SELECT 0 AS model, (FROM winner) AS s, * FROM example_values WHERE dataset_type = 'TRAIN'"

TUNED_BAYES_RESULTS = f"""
WITH winner AS (SELECT DISTINCT smoothing FROM ({BAYES_FOLD_SCORES}) WHERE is_best),
{EXAMPLES},
{bayes_models("refitted", _TRAINING_VALUES)},
{bayes_predictions("answers", "refitted", "SELECT 0 AS model, flower_id AS item, * FROM example_values")},
slots AS (SELECT item, unnest((SELECT list(label) FROM labels)) AS label FROM answers),
arrays AS (
    SELECT item, list(coalesce(share, 0) ORDER BY label) AS probability
    FROM slots LEFT JOIN answers_shares USING (item, label) GROUP BY item
)
SELECT flower_id, {COLUMNS}, label, prediction, probability, dataset_type
FROM answers JOIN arrays USING (item) JOIN examples ON item = flower_id
"""

BAYES_VARIANT_CONFUSION = f"""
WITH gaussian AS ({GAUSSIAN_PREDICTIONS}), multinomial AS ({TUNED_BAYES_RESULTS}), {EXAMPLES},
tested AS (
    SELECT 'gaussian_bayes' AS model, flower_id, species, predicted_species FROM gaussian
    UNION ALL
    SELECT 'bayes', flower_id, usable.species, labels.species
    FROM multinomial JOIN usable USING (flower_id) JOIN labels ON labels.label = prediction
    WHERE dataset_type = 'TEST'
),
cells AS (
    SELECT unnest(['bayes', 'gaussian_bayes']) AS model, *
    FROM (SELECT species, unnest((SELECT list(species) FROM labels)) AS predicted_species FROM labels)
)
SELECT model, species, predicted_species, count(flower_id) AS row_count,
       row_count / nullif(sum(row_count) OVER (PARTITION BY model, species), 0) AS label_share
FROM cells LEFT JOIN tested USING (model, species, predicted_species) GROUP BY 1, 2, 3
"""
