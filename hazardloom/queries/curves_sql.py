"""DuckDB reference SQL for the queries in ``curves``."""

from hazardloom.queries.common_sql import HAS_OUTCOME, curves, logrank
from hazardloom.queries.patients_sql import COHORT_CELLS

_OVERALL_CURVE = curves("SELECT 0 AS grp, * FROM subjects")

EVENT_TABLE = f"SELECT duration, n_events, n_censored, n_events + n_censored AS n_removed, at_risk FROM ({_OVERALL_CURVE})"

POPULATION_CURVE = f"SELECT * EXCLUDE (grp, n_censored) FROM ({_OVERALL_CURVE})"

COHORT_CURVES = f"""
SELECT * RENAME (grp AS cohort) FROM ({curves("SELECT cohort AS grp, * FROM subjects WHERE cohort IS NOT NULL")})"""

SITE_MEDIANS = f"""
SELECT grp AS site_id, sum(n_events + n_censored)::BIGINT AS n_subjects, sum(n_events)::BIGINT AS n_events,
       coalesce(min(duration) FILTER (survival_prob <= 0.5 + 1e-9), 'inf') AS median_survival,
       arg_max(survival_prob, duration) AS final_survival
FROM ({curves("SELECT site_id AS grp, * FROM subjects WHERE site_id IS NOT NULL")}) GROUP BY grp"""

_BY_STAGE = """
SELECT struct_pack(cohort, stage_num) AS grp, * FROM subjects WHERE cohort IS NOT NULL AND stage_num IS NOT NULL"""

HORIZON_SURVIVAL = f"""
SELECT grp.cohort, grp.stage_num, horizon_days, sum(n_events + n_censored)::BIGINT AS n_subjects,
       coalesce(sum(n_events + n_censored) FILTER (duration >= horizon_days), 0)::BIGINT AS at_risk,
       coalesce(arg_max(survival_prob, duration) FILTER (duration <= horizon_days), 1) AS survival_prob,
       coalesce(arg_max(ci_lower, duration) FILTER (duration <= horizon_days), 1) AS ci_lower,
       coalesce(arg_max(ci_upper, duration) FILTER (duration <= horizon_days), 1) AS ci_upper
FROM (SELECT *, unnest([365, 1095, 1825]) AS horizon_days FROM ({curves(_BY_STAGE)})) GROUP BY grp, horizon_days"""

_TWO_ARMS = "arm = 'A' AS in_a, * FROM subjects WHERE arm IN ('A', 'B')"

ARM_TEST = f"SELECT * EXCLUDE (grp) FROM ({logrank(f'SELECT 0 AS grp, {_TWO_ARMS}')})"

SITE_TESTS = f"""
SELECT * EXCLUDE (observed_b) RENAME (grp AS site_id) FROM ({logrank(f"SELECT site_id AS grp, {_TWO_ARMS}")})
WHERE grp IS NOT NULL AND n_a > 0 AND n_b > 0"""

_COHORT_PAIRS = f"""
SELECT [least(cohort, other), greatest(cohort, other)] AS grp, cohort < other AS in_a, duration, event
FROM (SELECT *, unnest((SELECT list(DISTINCT cohort) FROM subjects WHERE {HAS_OUTCOME})) AS other FROM subjects)
WHERE cohort != other"""

COHORT_PAIR_TESTS = f"""
SELECT grp[1] AS cohort_a, grp[2] AS cohort_b, * EXCLUDE (grp, observed_b) FROM ({logrank(_COHORT_PAIRS)})"""

_GENE_MEDIAN_SPLIT = f"""
SELECT struct_pack(gene_id, median_value) AS grp, value >= median_value AS in_a, duration, event
FROM (SELECT *, median(value) OVER (PARTITION BY gene_id) AS median_value FROM ({COHORT_CELLS}))
WHERE value IS NOT NULL"""

GENE_TESTS = f"SELECT grp.gene_id, grp.median_value, * EXCLUDE (grp, observed_b) FROM ({logrank(_GENE_MEDIAN_SPLIT)})"
