"""DuckDB reference SQL for the queries on saved results."""

from tepalkit.queries.inputs_sql import class_counts, weighted_metrics

_EVALUABLE_CTE = "judged AS (FROM run_results WHERE dataset_type = 'TEST' AND isfinite(label) AND isfinite(prediction))"
_METRICS = f"{_EVALUABLE_CTE}, {weighted_metrics('metrics', 'judged', 'run_id')}"
_LATEST = "row_number() OVER (PARTITION BY study_id, model ORDER BY finished_at DESC, run_id DESC) = 1"


def _is_valid_index(index: str, size: str) -> str:
    return f"coalesce({index} = floor({index}) AND {index} >= 0 AND {index} < {size}, false)"


def _element_at(array: str, index: str) -> str:
    return f"if({_is_valid_index(index, f'len({array})')}, {array}[{index}::BIGINT + 1], NULL)"


RUN_METRICS = f"""
WITH {_METRICS}
SELECT run_id, model, coalesce(row_count, 0) AS test_rows, accuracy, f1, weighted_precision, weighted_recall
FROM runs LEFT JOIN metrics USING (run_id)
"""

LATEST_RESULTS = f"""
SELECT study_id, model, run_results.*
FROM run_results JOIN (FROM runs WHERE finished_at IS NOT NULL QUALIFY {_LATEST}) USING (run_id)
"""

NAMED_RESULTS = f"""
SELECT DISTINCT run_id, sample_id, dataset_type, {_element_at("classes", "label")} AS species,
       {_element_at("classes", "prediction")} AS predicted_species, if(isfinite(entry), entry, NULL) AS confidence
FROM (SELECT *, {_element_at("probability", "prediction")} AS entry FROM run_results) JOIN runs USING (run_id)
"""

FIRST_ROWS = """
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY dataset_type <> 'TRAIN', sample_id)::INTEGER AS row_no,
       * EXCLUDE (run_id)
FROM run_results QUALIFY row_no <= 20
"""

INTEGRITY = f"""
WITH checked AS (
    SELECT run_results.*, {_is_valid_index("label", "len(classes)")} AS good_label,
           {_is_valid_index("prediction", "len(classes)")} AS good_prediction,
           coalesce(len(probability) = len(classes)
                    AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = len(classes)
                    AND abs(list_sum(probability) - 1) <= 1e-6, false) AS good_probability
    FROM run_results JOIN runs USING (run_id)
)
SELECT run_id, count(sample_id) AS result_rows, count(sample_id) - count(DISTINCT sample_id) AS repeated_rows,
       count(*) FILTER (dataset_type = 'TEST') AS test_rows,
       count(*) FILTER (NOT good_label) AS bad_label,
       count(*) FILTER (NOT good_prediction) AS bad_prediction,
       count(*) FILTER (NOT good_probability) AS bad_probability,
       count(*) FILTER (good_prediction AND good_probability
                        AND list_max(probability) > {_element_at("probability", "prediction")}) AS not_likeliest
FROM runs LEFT JOIN checked USING (run_id) GROUP BY run_id
"""

COMPARABILITY = """
WITH samples AS (SELECT DISTINCT run_id, sample_id, dataset_type, label FROM run_results),
sizes AS (SELECT run_id, count(sample_id) AS size FROM runs LEFT JOIN samples USING (run_id) GROUP BY 1),
pairs AS (
    SELECT run_id, first(run_id) OVER study AS base_run_id, size, first(size) OVER study AS base_size,
           classes IS NOT DISTINCT FROM first(classes) OVER study AS same_classes
    FROM runs JOIN sizes USING (run_id) WINDOW study AS (PARTITION BY study_id ORDER BY run_id)
),
shared AS (
    SELECT pairs.run_id, here.dataset_type <> base.dataset_type AS other_side,
           isfinite(here.label) AND isfinite(base.label) AND here.label <> base.label AS other_label
    FROM pairs JOIN samples AS here USING (run_id)
    JOIN samples AS base ON base.run_id = base_run_id AND base.sample_id = here.sample_id
)
SELECT run_id, base_run_id, count(other_side) AS shared_samples, size - count(other_side) AS only_here,
       base_size - count(other_side) AS only_base, count(*) FILTER (other_side) AS split_differs,
       count(*) FILTER (other_label) AS label_differs, same_classes
FROM pairs LEFT JOIN shared USING (run_id) WHERE run_id <> base_run_id
GROUP BY run_id, base_run_id, size, base_size, same_classes
"""

DISAGREEMENT = f"""
WITH {_EVALUABLE_CTE},
verdicts AS (
    SELECT DISTINCT study_id, run_id, sample_id, label = prediction AS hit FROM judged JOIN runs USING (run_id)
)
SELECT study_id, a.run_id AS run_a, b.run_id AS run_b, count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right, count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM verdicts AS a JOIN verdicts AS b USING (study_id, sample_id) WHERE a.run_id < b.run_id GROUP BY 1, 2, 3
"""

CLASS_METRICS = f"""
WITH {_EVALUABLE_CTE}, {class_counts("counts", "judged", "run_id")}
SELECT *, if(predicted = 0, 0, correct / predicted) AS class_precision,
       if(labelled = 0, 0, correct / labelled) AS class_recall, 2 * correct / (labelled + predicted) AS f1
FROM counts
"""

CONFUSION_CELLS = f"""
WITH {_EVALUABLE_CTE},
cells AS (
    SELECT run_id, (cell // k)::DOUBLE AS label, (cell % k)::DOUBLE AS prediction,
           classes[cell // k + 1] AS species, classes[cell % k + 1] AS predicted_species
    FROM (SELECT *, len(classes) AS k, unnest(range(k * k)) AS cell FROM runs)
),
counted AS (
    SELECT cells.*, count(sample_id) AS row_count FROM cells LEFT JOIN judged USING (run_id, label, prediction)
    GROUP BY ALL
)
SELECT *, row_count / nullif(sum(row_count) OVER (PARTITION BY run_id, label), 0) AS label_share FROM counted
"""

LEADERBOARD = f"""
WITH {_METRICS},
latest AS (FROM runs JOIN metrics USING (run_id) WHERE finished_at IS NOT NULL QUALIFY {_LATEST})
SELECT study_id, model, run_id, row_count AS test_rows, accuracy, f1,
       row_number() OVER (PARTITION BY study_id ORDER BY round(accuracy, 9) DESC, round(f1, 9) DESC, model)::INTEGER
           AS place
FROM latest
"""

ACCURACY_GAPS = """
SELECT run_id, count(hit) FILTER (dataset_type = 'TRAIN') AS train_rows,
       count(hit) FILTER (dataset_type = 'TEST') AS test_rows,
       avg(hit) FILTER (dataset_type = 'TRAIN') AS train_accuracy,
       avg(hit) FILTER (dataset_type = 'TEST') AS test_accuracy, train_accuracy - test_accuracy AS gap
FROM (SELECT *, if(isfinite(label) AND isfinite(prediction), (label = prediction)::INTEGER, NULL) AS hit
      FROM run_results)
GROUP BY run_id
"""

CONFIDENT_ERRORS = f"""
WITH mistakes AS (
    SELECT DISTINCT run_id, sample_id, label, prediction, {_element_at("probability", "prediction")} AS confidence
    FROM run_results WHERE dataset_type = 'TEST' AND isfinite(label) AND label <> prediction
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, sample_id)::INTEGER AS place,
       * EXCLUDE (run_id)
FROM mistakes WHERE isfinite(confidence) QUALIFY place <= 20
"""

UNANIMOUS_ERRORS = f"""
WITH answers AS (FROM ({NAMED_RESULTS}) AS named JOIN runs USING (run_id) WHERE dataset_type = 'TEST'),
labelled AS (
    SELECT study_id, sample_id, arg_min(species, run_id) AS species FROM answers WHERE species IS NOT NULL GROUP BY 1, 2
),
votes AS (
    SELECT study_id, sample_id, any_value(predicted_species) AS vote, count(*) AS run_count,
           avg(confidence) AS mean_confidence
    FROM answers WHERE predicted_species IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1 AND count(DISTINCT predicted_species) = 1
)
SELECT study_id, sample_id, species, vote AS predicted_species, run_count, mean_confidence
FROM votes JOIN labelled USING (study_id, sample_id) WHERE vote <> species
"""

PROBABILITY_SCORES = f"""
WITH rated AS (
    SELECT run_id, {_element_at("probability", "label")} AS own,
           list_transform(probability, lambda p, place: (p - (place = label + 1)::INTEGER) ** 2) AS errors
    FROM run_results
    WHERE dataset_type = 'TEST' AND len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) = len(probability)
      AND abs(list_sum(probability) - 1) <= 1e-6
)
SELECT run_id, count(*) AS rated_rows, avg(-ln(greatest(own, 1e-15))) AS log_loss, avg(list_sum(errors)) AS brier_score
FROM rated WHERE own IS NOT NULL GROUP BY run_id
"""

CALIBRATION = f"""
WITH {_EVALUABLE_CTE}, answers AS (SELECT *, {_element_at("probability", "prediction")} AS confidence FROM judged)
SELECT run_id, least(floor(confidence * 10), 9)::INTEGER AS confidence_bin, count(*) AS row_count,
       avg(confidence) AS mean_confidence, count(*) FILTER (label = prediction) / count(*) AS accuracy
FROM answers WHERE confidence BETWEEN 0 AND 1 GROUP BY 1, 2
"""

_CASES = """
cases AS (
    SELECT run_id, class_index, score, label = class_index AS positive
    FROM (SELECT *, (generate_subscripts(probability, 1) - 1)::INTEGER AS class_index, unnest(probability) AS score
          FROM run_results WHERE dataset_type = 'TEST' AND isfinite(label))
    WHERE isfinite(score)
)"""

ROC_POINTS = f"""
WITH {_CASES},
scores AS (
    SELECT run_id, class_index, score, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
    FROM cases GROUP BY ALL
)
SELECT run_id, class_index, row_number() OVER falling AS point_no, score AS threshold,
       sum(p) OVER falling::BIGINT AS true_positives, sum(n) OVER falling::BIGINT AS false_positives,
       true_positives / nullif(sum(p) OVER curve, 0) AS tpr, false_positives / nullif(sum(n) OVER curve, 0) AS fpr
FROM scores
WINDOW curve AS (PARTITION BY run_id, class_index),
       falling AS (PARTITION BY run_id, class_index ORDER BY score DESC)
"""

# Compute AUC with the Mann-Whitney rank-sum formula.
ROC_AREAS = f"""
WITH {_CASES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, class_index ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, class_index, score) - 1) / 2 AS middle_rank
    FROM cases
)
SELECT run_id, class_index, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
       (sum(middle_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY 1, 2
"""
