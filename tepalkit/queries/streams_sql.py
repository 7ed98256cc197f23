"""DuckDB SQL for the results of the streaming queries after all input has been processed."""

from tepalkit.queries.deployed_sql import PREDICTIONS
from tepalkit.queries.inputs_sql import (
    EXAMPLES,
    bayes_models,
    unpivot_sql,
    weighted_metrics,
)
from tepalkit.queries.uploads_sql import TYPED_ROWS
from tepalkit.task import MEASUREMENTS

COMPLETE_READINGS_CLASSIFIED = f"""
WITH {PREDICTIONS} SELECT reading_id, flower_id, predicted_species, confidence FROM predictions
"""

LOADED_ROWS_PER_SPECIES = f"""
SELECT species, count(*) AS row_count, count({" + ".join(MEASUREMENTS)}) AS complete_rows
FROM ({TYPED_ROWS}) GROUP BY species
"""

METRICS_PER_SPLIT = f"""
WITH judged AS (FROM run_results WHERE isfinite(label) AND isfinite(prediction)),
{weighted_metrics("metrics", "judged", "run_id, dataset_type")}
SELECT * FROM metrics
"""

BAYES_OF_ALL_FLOWERS = f"""
WITH {EXAMPLES}, {bayes_models("models", "SELECT 0 AS model, 1 AS s, * FROM example_values")}
SELECT species, feature, label, n AS flower_count, log_prior, log_weight FROM models
"""

DAILY_RANGES = f"""
WITH {EXAMPLES},
measured AS (
    SELECT DISTINCT reading_id, measured_at::DATE AS measured_on, feature, if(isfinite(value), value, NULL) AS v
    FROM ({unpivot_sql("readings")}) WHERE measured_at IS NOT NULL
)
SELECT measured_on, feature, count(v) AS finite_count, count(*) - count(v) AS missing_count, avg(v) AS mean,
       count(*) FILTER (v < low) AS below_range, count(*) FILTER (v > high) AS above_range
FROM measured LEFT JOIN stats USING (feature) GROUP BY 1, 2
"""

CURRENT_CONFUSION = f"""
WITH {PREDICTIONS}
SELECT species, predicted_species, count(*) AS flower_count
FROM latest JOIN truth USING (flower_id) WHERE species IS NOT NULL GROUP BY 1, 2
"""
