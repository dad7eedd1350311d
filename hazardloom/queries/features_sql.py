"""DuckDB SQL equivalents of the ``features`` queries. See ``patients_sql`` for the cohort's top genes and model matrix."""

from hazardloom.queries.common_sql import MARKERS, feature_profile, finite_or_null
from hazardloom.queries.patients_sql import COHORT_CELLS

_N_PROFILES = "(SELECT count(DISTINCT profile_id) FROM gene_expression) AS n_rows"

_MATRIX_CELLS = f"""
SELECT 0 AS grp, gene_id AS feature, {finite_or_null("expr_value")} AS value, {_N_PROFILES} FROM gene_expression"""

RANKED_GENE_PROFILE = f"SELECT * EXCLUDE (grp) RENAME (feature AS gene_id) FROM ({feature_profile(_MATRIX_CELLS)})"

GENE_PROFILE = f"SELECT * EXCLUDE (feature_rank) FROM ({RANKED_GENE_PROFILE})"

LOG_EXPRESSION = f"""
WITH flagged AS (
    SELECT *, coalesce(min({finite_or_null("expr_value")}) OVER (PARTITION BY gene_id) >= 0, true) AS log_applied
    FROM gene_expression)
SELECT profile_id, gene_id, sample_barcode, log_applied,
       CASE WHEN NOT isfinite(expr_value) THEN NULL WHEN log_applied THEN log2(expr_value + 1) ELSE expr_value END
           AS log_value
FROM flagged"""

_LOG_CELLS = f"SELECT 0 AS grp, gene_id AS feature, log_value AS value, {_N_PROFILES} FROM ({LOG_EXPRESSION})"

TOP_LOG_GENES = f"""
SELECT feature AS gene_id, feature_rank AS gene_rank, min_value >= 0 AS log_applied, sample_variance, positive_rate
FROM ({feature_profile(_LOG_CELLS, 0.05)}) WHERE feature_rank <= 120"""

_PROJECT_CELLS = f"""
SELECT project_id AS grp, gene_id AS feature, value, count(*) OVER (PARTITION BY project_id, gene_id) AS n_rows
FROM ({COHORT_CELLS}) WHERE project_id IS NOT NULL"""

TOP_PROJECT_GENES = f"""
SELECT grp AS project_id, feature AS gene_id, feature_rank AS gene_rank, n_values, sample_variance
FROM ({feature_profile(_PROJECT_CELLS)}) WHERE feature_rank <= 200"""

_MARKER_CELLS = f"""
SELECT 0 AS grp, subject_id, cohort, coalesce(diagnosis_year < 2018, false) AS is_train, feature,
       {finite_or_null("raw")} AS value, (SELECT count(*) FROM subjects) AS n_rows
FROM subjects UNPIVOT INCLUDE NULLS (raw FOR feature IN ({", ".join(MARKERS)}))"""

MARKER_PROFILE = f"""
SELECT feature, n_values, sample_variance, positive_rate, verdict, feature_rank
FROM ({feature_profile(_MARKER_CELLS)})"""

IMPUTED_MARKERS = f"""
SELECT subject_id, cohort, list(coalesce(value, middle) ORDER BY feature) AS features,
       (count(*) FILTER (value IS NULL AND middle IS NOT NULL))::INT AS n_imputed
FROM (SELECT *, median(value) OVER (PARTITION BY cohort, feature) AS middle FROM ({_MARKER_CELLS}))
GROUP BY subject_id, cohort"""

STANDARDIZED_MARKERS = f"""
WITH cells AS ({_MARKER_CELLS}),
learned AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) AS low, max(value) AS high
    FROM cells WHERE is_train GROUP BY feature)
SELECT subject_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS subset,
       list(CASE WHEN low = high THEN value - low ELSE (value - mean) / deviation END ORDER BY feature) AS features
FROM cells LEFT JOIN learned USING (feature) GROUP BY subject_id, is_train"""
