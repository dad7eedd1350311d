"""DuckDB SQL equivalents of the queries in ``scores``."""

from hazardloom.queries.common_sql import (
    HAS_OUTCOME,
    MARKERS,
    chi_square_tail,
    concordance,
    curves,
    finite_or_null,
    logrank,
)
from hazardloom.queries.patients_sql import COHORT_CELLS

DISTINCT_CASES = f"SELECT DISTINCT * REPLACE ({finite_or_null('risk_score')} AS risk_score) FROM scored_cases"

MODEL_CONCORDANCE = f"""
SELECT * RENAME (grp AS model) FROM ({concordance(f"SELECT model AS grp, risk_score AS score, * FROM ({DISTINCT_CASES})")})"""

_SHARED_CASES = f"""
WITH usable AS (SELECT * FROM ({DISTINCT_CASES}) WHERE {HAS_OUTCOME} AND risk_score IS NOT NULL AND cohort IS NOT NULL)
SELECT [cohort, model] AS grp, risk_score AS score, * FROM usable
QUALIFY count(*) OVER (PARTITION BY case_id) = (SELECT count(DISTINCT model) FROM usable)"""

COHORT_CONCORDANCE = f"""
WITH measured AS (
    SELECT grp[1] AS cohort, grp[2] AS model, n_cases, n_pairs, c_index FROM ({concordance(_SHARED_CASES)}))
SELECT *, CASE WHEN c_index IS NOT NULL THEN
    (SELECT 1 + count(*) FROM measured other WHERE other.cohort = own.cohort AND other.c_index > own.c_index)::INT
    END AS model_rank
FROM measured own"""

GENE_CONCORDANCE = f"""
SELECT * RENAME (grp AS gene_id, n_cases AS n_patients)
FROM ({concordance(f"SELECT gene_id AS grp, value AS score, * FROM ({COHORT_CELLS})")})"""

_MARKER_SCORES = f"FROM subjects UNPIVOT (score FOR grp IN ({', '.join(MARKERS)}))"

MARKER_CONCORDANCE = f"""
SELECT grp AS feature, coalesce(COLUMNS('n_pairs|n_concordant|n_tied'), 0), c_index
FROM unnest({MARKERS}) markers(grp) LEFT JOIN ({concordance(_MARKER_SCORES)}) USING (grp)"""


def _median_split_sql(condition: str) -> str:
    return f"""
    SELECT *, CASE WHEN risk_score >= threshold THEN 'high' ELSE 'low' END AS risk_group
    FROM (SELECT *, median(risk_score) OVER (PARTITION BY model) AS threshold FROM ({DISTINCT_CASES}) WHERE {condition})"""


MEDIAN_GROUPS = f"SELECT case_id, model, risk_score, threshold, risk_group FROM ({_median_split_sql('true')})"

CUTOFF_GROUPS = f"""
SELECT case_id, model, risk_score, (model != 'deep')::DOUBLE AS cutoff,
       CASE WHEN risk_score >= cutoff THEN 'high' ELSE 'low' END AS risk_group
FROM ({DISTINCT_CASES})"""

_QUARTILES = """quantile_cont(risk_score, 0.25) AS score_q1, quantile_cont(risk_score, 0.5) AS score_median,
                quantile_cont(risk_score, 0.75) AS score_q3"""

SCORE_BOXES = f"""
WITH scores AS ({_median_split_sql("risk_score IS NOT NULL")}),
fenced AS (
    SELECT *, risk_score BETWEEN score_q1 - 1.5 * (score_q3 - score_q1) - 1e-9
                             AND score_q3 + 1.5 * (score_q3 - score_q1) + 1e-9 AS inside
    FROM scores JOIN (SELECT model, risk_group, {_QUARTILES} FROM scores GROUP BY ALL) USING (model, risk_group))
SELECT model, risk_group, count(*) AS n_scores, score_q1, score_median, score_q3,
       least(min(risk_score) FILTER (inside), score_q1) AS whisker_low,
       greatest(max(risk_score) FILTER (inside), score_q3) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY model, risk_group, score_q1, score_median, score_q3"""

_GROUPED_CASES = _median_split_sql(HAS_OUTCOME)
_GROUP_LOGRANK_TESTS = logrank(
    f"SELECT model AS grp, risk_group = 'low' AS in_a, * FROM ({_GROUPED_CASES})"
)

RISK_GROUP_CURVES = f"""
SELECT c.grp[1] AS model, c.grp[2] AS risk_group, c.* EXCLUDE (grp, n_censored), p_value
FROM ({curves(f"SELECT [model, risk_group] AS grp, * FROM ({_GROUPED_CASES})")}) c
JOIN ({_GROUP_LOGRANK_TESTS}) t ON t.grp = c.grp[1]"""

TOP_EFFECTS = f"""
WITH tested AS (SELECT *, CASE WHEN isfinite(coef_se) AND coef_se > 0 THEN coef_se END AS se FROM saved_models)
SELECT model, gene_id,
       row_number() OVER (PARTITION BY model ORDER BY abs(coef / se) DESC NULLS LAST, abs(coef) DESC, gene_id)::INT
           AS effect_rank,
       exp(coef) AS hazard_ratio, exp(coef - 1.959964 * se) AS ci_lower, exp(coef + 1.959964 * se) AS ci_upper,
       {chi_square_tail("pow(coef / se, 2)")} AS p_value
FROM tested QUALIFY effect_rank <= 12"""

MODEL_COMPARISON = f"""
WITH sizes AS (
    SELECT model, risk_group, count(*) AS n_cases, sum(event)::BIGINT AS n_events, {_QUARTILES}
    FROM ({_GROUPED_CASES}) GROUP BY ALL),
halves AS (
    SELECT model, risk_group, coalesce(min(duration) FILTER (survival_prob <= 0.5 + 1e-9), 'inf') AS median_survival
    FROM ({RISK_GROUP_CURVES}) GROUP BY ALL),
genes AS (SELECT model, list(gene_id ORDER BY effect_rank) AS listed FROM ({TOP_EFFECTS}) GROUP BY model)
SELECT model, risk_group, n_cases, n_events, median_survival, score_q1, score_median, score_q3, chi2, p_value,
       coalesce(listed, []) AS top_genes
FROM sizes JOIN halves USING (model, risk_group) LEFT JOIN genes USING (model) JOIN ({_GROUP_LOGRANK_TESTS}) ON grp = model"""

SIGNATURE_SCORES = """
WITH cells AS (SELECT * FROM gene_expression WHERE isfinite(expr_value)),
terms AS (
    SELECT * FROM saved_models
    LEFT JOIN (SELECT gene_id, median(expr_value) AS middle FROM cells GROUP BY gene_id) USING (gene_id)
    QUALIFY bool_and(middle IS NOT NULL) OVER (PARTITION BY model))
SELECT model, profile_id, exp(sum(coef * (coalesce(expr_value, middle) - train_mean))) AS risk_score,
       (count(*) - count(expr_value))::INT AS n_imputed
FROM (SELECT *, unnest((SELECT list(DISTINCT profile_id) FROM gene_expression)) AS profile_id FROM terms)
LEFT JOIN cells USING (profile_id, gene_id) GROUP BY model, profile_id"""

_PROJECT_SCORES = f"""
WITH filled AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY project_id, gene_id)) AS x
    FROM ({COHORT_CELLS}) WHERE project_id IS NOT NULL)
SELECT [model, project_id] AS grp, duration, event, list_sum(list(coef * (x - train_mean) ORDER BY gene_id)) AS score
FROM filled JOIN (SELECT *, count(*) OVER (PARTITION BY model) AS n_genes FROM saved_models) USING (gene_id)
GROUP BY model, project_id, patient, duration, event, n_genes HAVING count(x) = n_genes"""

SIGNATURE_CONCORDANCE = f"""
SELECT grp[1] AS model, grp[2] AS project_id, n_cases AS n_patients, n_pairs, c_index
FROM ({concordance(_PROJECT_SCORES)})"""
