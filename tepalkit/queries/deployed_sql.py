"""DuckDB reference SQL for the queries that use the deployed naive Bayes model."""

from tepalkit.queries.inputs_sql import COMPLETE, EXAMPLES, deployed_predictions

# Defines the CTEs predictions (per complete reading), latest (per flower) and truth (latest determination).
PREDICTIONS = f"""{EXAMPLES},
complete AS (SELECT DISTINCT reading_id AS item, * FROM readings WHERE {COMPLETE}),
{deployed_predictions("complete")},
predictions AS (FROM complete JOIN answers USING (item)),
latest AS (
    FROM predictions QUALIFY row_number() OVER (PARTITION BY flower_id ORDER BY received_at DESC, reading_id DESC) = 1
),
truth AS (
    SELECT flower_id, species FROM determinations
    QUALIFY row_number() OVER (PARTITION BY flower_id ORDER BY determined_at DESC, determination_id DESC) = 1
)"""

ALL_READINGS_CLASSIFIED = f"""
WITH {PREDICTIONS}
SELECT DISTINCT reading_id, flower_id, predicted_species, confidence
FROM readings LEFT JOIN answers ON item = reading_id
"""

CURRENT_PREDICTIONS = f"WITH {PREDICTIONS} SELECT flower_id, reading_id, predicted_species, confidence FROM latest"

SITE_ACCURACY = f"""
WITH {PREDICTIONS}
SELECT site_id, count(*) AS scored, count(species) AS judged, count(*) FILTER (species = predicted_species) AS correct,
       correct / nullif(judged, 0) AS accuracy
FROM latest LEFT JOIN truth USING (flower_id) GROUP BY site_id
"""
