"""DuckDB reference SQL for model fits that have a closed-form solution."""

from tepalkit.queries.inputs_sql import (
    EXAMPLES,
    bayes_predictions,
    bayes_models,
    deployed_predictions,
    split_hash_sql,
)
from tepalkit.task import MEASUREMENTS

_TRAIN_VALUES = "example_values WHERE dataset_type = 'TRAIN'"
_TEST_VALUES = "example_values WHERE dataset_type = 'TEST'"

BEST_SPLITS = f"""
WITH {EXAMPLES},
cells AS (SELECT feature, feature_no, value, species, count(*) AS n FROM {_TRAIN_VALUES} GROUP BY ALL),
cuts AS (
    SELECT feature, value AS below, (value + lead(value) OVER (PARTITION BY feature ORDER BY value)) / 2 AS threshold
    FROM (SELECT DISTINCT feature, value FROM cells) QUALIFY threshold IS NOT NULL
),
parts AS (
    SELECT feature, feature_no, threshold, part, species, sum(n) AS n
    FROM (SELECT *, unnest(['whole', if(value <= below, 'left', 'right')]) AS part FROM cuts JOIN cells USING (feature))
    GROUP BY ALL
),
impurities AS (
    SELECT feature, feature_no, threshold, part, size, unnest(['gini', 'entropy']) AS impurity,
           unnest([1 - sum((n / size) ** 2), -sum(n / size * log2(n / size))]) AS amount
    FROM (SELECT *, sum(n) OVER (PARTITION BY feature, threshold, part) AS size FROM parts) GROUP BY 1, 2, 3, 4, 5
),
winners AS (
    SELECT impurity, feature, feature_no, threshold,
           sum(if(part = 'whole', 1, -1) * size * amount ORDER BY part) / max(size) AS gain,
           max(size) FILTER (part = 'left')::BIGINT AS left_rows,
           max(size) FILTER (part = 'right')::BIGINT AS right_rows
    FROM impurities GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY impurity, feature ORDER BY round(gain, 12) DESC, threshold) = 1
)
SELECT * EXCLUDE (feature_no),
       row_number() OVER (PARTITION BY impurity ORDER BY round(gain, 12) DESC, feature_no) = 1 AS is_best
FROM winners
"""

BAYES_PARAMETERS = f"""
WITH {EXAMPLES}, {bayes_models("models", f"SELECT 0 AS model, 1 AS s, * FROM {_TRAIN_VALUES}")}
SELECT species, feature, n AS train_rows, log_prior, log_weight FROM models
"""

GAUSSIAN_PREDICTIONS = f"""
WITH {EXAMPLES},
raised AS (SELECT 1e-9 * max(v) AS amount FROM (SELECT var_pop(value) AS v FROM {_TRAIN_VALUES} GROUP BY feature)),
normals AS (
    SELECT species, label, feature, count(*) AS n, avg(value) AS mean,
           var_pop(value) + (SELECT amount FROM raised) AS variance
    FROM {_TRAIN_VALUES} GROUP BY 1, 2, 3
),
scores AS (
    SELECT flower_id, t.species, normals.species AS predicted_species, normals.label,
           ln(n) - sum(if(variance = 0, 0, ln(2 * pi() * variance) + (value - mean) ** 2 / variance)
                       ORDER BY feature) / 2 AS score
    FROM (FROM {_TEST_VALUES}) AS t JOIN normals USING (feature) GROUP BY 1, 2, 3, 4, n
)
SELECT flower_id, species, predicted_species, odds / sum(odds) OVER (PARTITION BY flower_id) AS confidence
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY flower_id)) AS odds FROM scores)
QUALIFY row_number() OVER (PARTITION BY flower_id ORDER BY score DESC, label) = 1
"""

EMBEDDING_PREDICTIONS = f"""
WITH width AS (SELECT len(embedding) AS d FROM embeddings WHERE d > 0 GROUP BY d ORDER BY count(*) DESC, d LIMIT 1),
vectors AS (
    SELECT *, if({split_hash_sql("vec_id")} % 10 < 7, 'TRAIN', 'TEST') AS dataset_type FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = (FROM width)
      AND len([e FOR e IN embedding IF isfinite(e)]) = len(embedding)
),
entries AS (
    SELECT vec_id, label, dataset_type, generate_subscripts(embedding, 1) AS feature, unnest(embedding)::DOUBLE AS v
    FROM vectors
),
scaled AS (
    SELECT 0 AS model, 1 AS s, vec_id AS item, label AS species, *,
           coalesce((v - min(v) OVER w) / nullif(max(v) OVER w - min(v) OVER w, 0), 0.5) AS x
    FROM entries WINDOW w AS (PARTITION BY feature)
),
{bayes_models("models", "FROM scaled WHERE dataset_type = 'TRAIN'")},
{bayes_predictions("answers", "models", "FROM scaled")}
SELECT vec_id, label, dataset_type, prediction AS predicted_label, confidence
FROM vectors LEFT JOIN answers ON item = vec_id
"""

_BOTH_MODELS = (
    "unnest(['global', 'site ' || coalesce(site_id::VARCHAR, 'unknown')]) AS model"
)

SITE_COMPARISON = f"""
WITH {EXAMPLES},
{bayes_models("models", f"SELECT {_BOTH_MODELS}, 1 AS s, * FROM {_TRAIN_VALUES}")},
{bayes_predictions("answers", "models", f"SELECT {_BOTH_MODELS}, flower_id AS item, * FROM {_TEST_VALUES}")},
hits AS (
    SELECT flower_id, bool_or(model <> 'global') AS by_site, bool_or(model = 'global') AS by_all
    FROM examples JOIN answers ON item = flower_id AND prediction = label GROUP BY 1
)
SELECT site_id, count(*) FILTER (dataset_type = 'TRAIN') AS train_rows,
       count(*) FILTER (dataset_type = 'TEST') AS test_rows,
       count(*) FILTER (by_site) AS site_correct, count(*) FILTER (by_all) AS global_correct
FROM examples LEFT JOIN hits USING (flower_id) GROUP BY site_id
"""

_GRID_COLUMNS = ", ".join(
    f"max(cm) FILTER (feature = '{name}') AS {name}" for name in MEASUREMENTS
)

BAYES_REGIONS = f"""
WITH {EXAMPLES},
coordinates AS (
    SELECT *, if(item < 10000, 'sepal', 'petal') AS plane, (item // 100 % 100)::INTEGER AS length_step,
           (item % 100)::INTEGER AS width_step,
           CASE feature WHEN plane || '_length' THEN low + (high - low) * length_step / 99
                        WHEN plane || '_width' THEN low + (high - low) * width_step / 99
                        ELSE mean END AS cm
    FROM (SELECT *, unnest(range(20000)) AS item FROM stats)
),
grid AS (SELECT item, plane, length_step, width_step, {_GRID_COLUMNS} FROM coordinates GROUP BY ALL),
{deployed_predictions("grid")}
SELECT plane, length_step, width_step, if(plane = 'sepal', sepal_length, petal_length) AS length_cm,
       if(plane = 'sepal', sepal_width, petal_width) AS width_cm, predicted_species, confidence
FROM grid JOIN answers USING (item)
"""
