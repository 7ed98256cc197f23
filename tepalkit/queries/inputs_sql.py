"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries apply the mathematical definitions row by row to long-format data, so they share
neither code nor optimisations with the Spark jobs they verify.
"""

from tepalkit.task import MEASUREMENTS

COLUMNS = ", ".join(MEASUREMENTS)
COMPLETE = " AND ".join(f"isfinite({name})" for name in MEASUREMENTS)


def split_hash_sql(key_col: str) -> str:
    return f"('0x' || substr(md5({key_col}::VARCHAR), 1, 7))::BIGINT"


def unpivot_sql(table: str) -> str:
    """Build SQL that unpivots the measurements of ``table`` into ``feature``, ``feature_no`` and ``value``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS feature, {index} AS feature_no, {name} AS value FROM {table}"
        for index, name in enumerate(MEASUREMENTS)
    )


# Defines the CTEs usable, labels, examples, raw_values, stats and example_values (x is min-max scaled).
EXAMPLES = f"""
usable AS (
    SELECT flower_id, {COLUMNS}, species, site_id, {split_hash_sql("flower_id")} AS h
    FROM flowers WHERE species IS NOT NULL AND {COMPLETE}
),
labels AS (
    SELECT species, (row_number() OVER (ORDER BY count(*) DESC, species) - 1)::DOUBLE AS label,
           count(*) AS flower_count
    FROM usable GROUP BY species
),
examples AS (
    SELECT usable.*, label, if(h % 10 < 7, 'TRAIN', 'TEST') AS dataset_type,
           if(h % 10 < 7, (h // 10) % 3, NULL)::INTEGER AS fold
    FROM usable JOIN labels USING (species)
),
raw_values AS ({unpivot_sql("examples")}),
stats AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation, min(value) AS low, max(value) AS high
    FROM raw_values GROUP BY feature
),
example_values AS (
    SELECT raw_values.*, if(low = high, 0.5, (value - low) / (high - low)) AS x,
           if(low = high, 0, (value - mean) / deviation) AS z
    FROM raw_values JOIN stats USING (feature)
)"""


def bayes_models(cte_name: str, training_sql: str) -> str:
    """Build a CTE that fits multinomial naive Bayes to example values with ``model`` and smoothing ``s`` columns."""
    return f"""
{cte_name} AS (
    SELECT model, species, label, feature, count(*) AS n,
           ln((count(*) + s) / sum(count(*) + s) OVER (PARTITION BY model, feature)) AS log_prior,
           ln((sum(x) + s) / sum(sum(x) + s) OVER (PARTITION BY model, label)) AS log_weight
    FROM ({training_sql}) GROUP BY model, s, species, label, feature
)"""


def bayes_predictions(cte_name: str, models_table: str, features_sql: str) -> str:
    """Build CTEs that predict a class per ``model`` and ``item`` of a query that also has ``feature`` and ``x``."""
    return f"""
{cte_name}_scores AS (
    SELECT model, item, m.species, m.label, min(log_prior) + sum(x * log_weight ORDER BY feature) AS score
    FROM ({features_sql}) JOIN {models_table} AS m USING (model, feature)
    GROUP BY model, item, m.species, m.label
),
{cte_name}_shares AS (
    SELECT *, odds / sum(odds) OVER (PARTITION BY model, item) AS share
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY model, item)) AS odds FROM {cte_name}_scores)
),
{cte_name} AS (
    SELECT model, item, species AS predicted_species, label AS prediction, share AS confidence
    FROM {cte_name}_shares QUALIFY row_number() OVER (PARTITION BY model, item ORDER BY score DESC, label) = 1
)"""


def deployed_predictions(input_table: str) -> str:
    """Build the ``answers`` CTE with predictions from the model trained on all usable flowers.

    ``input_table`` must have an ``item`` column and the measurement columns.
    """
    features_sql = f"""
        SELECT 0 AS model, item, feature, if(low = high, 0.5, least(greatest((value - low) / (high - low), 0), 1)) AS x
        FROM ({unpivot_sql(input_table)}) JOIN stats USING (feature)"""
    models_cte = bayes_models(
        "deployed", "SELECT 0 AS model, 1 AS s, * FROM example_values"
    )
    return f"{models_cte}, {bayes_predictions('answers', 'deployed', features_sql)}"


def class_counts(cte_name: str, predictions_table: str, group_cols: str) -> str:
    """Build a CTE that counts labelled, predicted and correct rows per group and class.

    ``predictions_table`` must have ``label`` and ``prediction`` columns.
    """
    return f"""
{cte_name} AS (
    SELECT {group_cols}, class_label, count(*) FILTER (label = class_label) AS labelled,
           count(*) FILTER (prediction = class_label) AS predicted,
           count(*) FILTER (label = prediction) AS correct
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_label FROM {predictions_table})
    GROUP BY ALL
)"""


def weighted_metrics(cte_name: str, predictions_table: str, group_cols: str) -> str:
    return f"""{class_counts(f"{cte_name}_classes", predictions_table, group_cols)},
{cte_name} AS (
    SELECT {group_cols}, sum(labelled)::BIGINT AS row_count, sum(correct) / sum(labelled) AS accuracy,
           sum(labelled * 2 * correct / (labelled + predicted)) / sum(labelled) AS f1,
           sum(if(predicted = 0, 0, labelled * correct / predicted)) / sum(labelled) AS weighted_precision,
           sum(if(labelled = 0, 0, labelled * correct / labelled)) / sum(labelled) AS weighted_recall
    FROM {cte_name}_classes GROUP BY ALL
)"""
