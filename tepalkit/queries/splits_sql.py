"""DuckDB SQL for the ID-based train/test splits and cross-validation folds."""

from tepalkit.queries.inputs_sql import COLUMNS, EXAMPLES, split_hash_sql

SPLIT_ASSIGNMENTS = f"""
SELECT flower_id, {COLUMNS}, species, if({split_hash_sql("flower_id")} % 10 < 7, 'TRAIN', 'TEST') AS dataset_type FROM flowers
"""

FOLDS = (
    f"WITH {EXAMPLES} SELECT flower_id, fold FROM examples WHERE dataset_type = 'TRAIN'"
)

CLASS_BALANCE = f"""
WITH {EXAMPLES},
counts AS (
    SELECT species, subset, count(*) FILTER (subset IN (dataset_type, 'FOLD' || fold)) AS flower_count
    FROM (SELECT *, unnest(['TRAIN', 'TEST', 'FOLD0', 'FOLD1', 'FOLD2']) AS subset FROM examples) GROUP BY 1, 2
)
SELECT *, flower_count / nullif(sum(flower_count) OVER (PARTITION BY subset), 0) AS share, flower_count = 0 AS missing
FROM counts
"""
