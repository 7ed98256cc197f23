"""DuckDB reference SQL for the validation, label indexing, scaling and profiling queries."""

from tepalkit.queries.inputs_sql import COLUMNS, COMPLETE, EXAMPLES, unpivot_sql
from tepalkit.task import MEASUREMENTS

FAULTY_VALUES = f"""
SELECT flower_id, feature AS column_name,
       CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' ELSE 'infinite' END AS problem
FROM ({unpivot_sql("flowers")}) WHERE isfinite(value) IS NOT TRUE
UNION ALL
SELECT flower_id, 'species', 'null' FROM flowers WHERE species IS NULL
"""

SPECIES_LABELS = f"WITH {EXAMPLES} SELECT * FROM labels"

LABELLED_DETERMINATIONS = f"""
WITH {EXAMPLES}
SELECT DISTINCT determination_id, species, coalesce(labels.label, (SELECT count(*) FROM labels)) AS label,
       labels.label IS NOT NULL AS known
FROM determinations LEFT JOIN labels USING (species)
"""

FEATURE_VECTORS = (
    f"SELECT flower_id, [{COLUMNS}] AS features FROM flowers WHERE {COMPLETE}"
)


def _pivot_features_sql(value_col: str) -> str:
    columns = ", ".join(
        f"max({value_col}) FILTER (feature = '{name}') AS {name}"
        for name in MEASUREMENTS
    )
    return f"WITH {EXAMPLES} SELECT flower_id, {columns} FROM example_values GROUP BY flower_id"


STANDARDISED = _pivot_features_sql("z")

MINMAX_SCALED = _pivot_features_sql("x")

SCALED_READINGS = f"""
WITH {EXAMPLES},
fitted AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation, min(value) AS low, max(value) AS high
    FROM raw_values WHERE dataset_type = 'TRAIN' GROUP BY feature
)
SELECT DISTINCT reading_id, feature, if(low = high, 0, (value - mean) / deviation) AS standardised,
       if(low = high, 0.5, (value - low) / (high - low)) AS minmax, value < low OR value > high AS out_of_range
FROM ({unpivot_sql("readings")}) JOIN fitted USING (feature) WHERE isfinite(value)
"""

MODEL_INPUT = f"""
WITH {EXAMPLES}
SELECT flower_id, label, dataset_type, fold, list(value ORDER BY feature_no) AS raw_features,
       list(z ORDER BY feature_no) AS standard_features, list(x ORDER BY feature_no) AS minmax_features
FROM example_values GROUP BY 1, 2, 3, 4
"""

SPECIES_PROFILE = f"""
SELECT species, feature, count(*) AS flower_count, count(v) AS finite_count, avg(v) AS mean,
       stddev_samp(v) AS stddev, min(v) AS minimum, max(v) AS maximum
FROM (SELECT *, if(isfinite(value), value, NULL) AS v FROM ({unpivot_sql("flowers")})) GROUP BY 1, 2
"""

CORRELATIONS = f"""
WITH {EXAMPLES}
SELECT if(a.species IS NULL, 'all', 'species') AS scope, a.species, a.feature AS feature_a, b.feature AS feature_b,
       count(*) AS flower_count,
       if(count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1, corr(a.value, b.value), NULL) AS correlation
FROM raw_values AS a JOIN raw_values AS b ON a.flower_id = b.flower_id AND a.feature_no < b.feature_no
GROUP BY GROUPING SETS ((a.feature, b.feature), (a.feature, b.feature, a.species))
"""

SEPARABILITY = f"""
WITH {EXAMPLES},
summary AS (
    SELECT species, feature, avg(value) AS mean, var_pop(value) AS variance, min(value) AS low, max(value) AS high
    FROM raw_values GROUP BY 1, 2
)
SELECT a.species AS species_a, b.species AS species_b, feature,
       if(a.low = a.high AND b.low = b.high, NULL, (a.mean - b.mean) ** 2 / (a.variance + b.variance)) AS separation,
       a.high < b.low OR b.high < a.low AS ranges_apart
FROM summary AS a JOIN summary AS b USING (feature) WHERE a.species < b.species
"""
