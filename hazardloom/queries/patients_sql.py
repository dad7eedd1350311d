"""DuckDB SQL equivalents of the ``patients`` queries."""

from hazardloom.queries.common_sql import (
    event_code,
    feature_profile,
    finite_or_null,
    gender_code,
    number,
    stage_code,
    trim_whitespace,
)

_FOLLOW_UP_COLUMNS = (
    "days_to_last_follow_up",
    "days_to_last_known_disease_status",
    "days_to_lost_to_followup",
    "days_to_consent",
)
_MISSING_PLACEHOLDERS = "('', '''--', '--')"
_FIELD_COLUMNS = "COLUMNS(* EXCLUDE (row_no, submitter_id, updated_at))"

PATIENT_RECORDS = f"""
SELECT submitter_id, count(*) AS n_records, min(row_no) AS first_row_no,
       arg_min(CASE WHEN {_FIELD_COLUMNS} NOT IN {_MISSING_PLACEHOLDERS} THEN {_FIELD_COLUMNS} END, row_no)
FROM clinical WHERE submitter_id NOT IN {_MISSING_PLACEHOLDERS} GROUP BY submitter_id"""

MISSING_RATES = f"""
SELECT project_id, column_name, count(*) AS n_patients, count(*) - count(cell) AS n_missing,
       n_missing / n_patients AS missing_rate
FROM (SELECT * EXCLUDE (submitter_id, n_records, first_row_no) FROM ({PATIENT_RECORDS}))
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (project_id))))
GROUP BY project_id, column_name"""

CLINICAL_OUTCOMES = f"""
WITH coded AS (
    SELECT *, coalesce({event_code("vital_status")}, (days_to_death IS NOT NULL)::INT) AS event,
           {number("days_to_death")} AS death, coalesce({", ".join(map(number, _FOLLOW_UP_COLUMNS))}) AS follow_up
    FROM ({PATIENT_RECORDS}))
SELECT submitter_id AS patient, project_id,
       CASE event WHEN 1 THEN coalesce(death, follow_up) ELSE coalesce(follow_up, death) END AS duration, event,
       {number("age_at_index")} AS age, {gender_code("gender")} AS gender_num,
       {stage_code("ajcc_pathologic_stage")} AS stage_num
FROM coded WHERE coalesce(death, follow_up) IS NOT NULL"""

PARSED_SURVIVAL = f"""
SELECT row_no, sample_barcode, patient_barcode, {number("os_time")} AS duration, {event_code("os")} AS event
FROM survival"""

SURVIVAL_OUTCOMES = f"SELECT * FROM ({PARSED_SURVIVAL}) WHERE duration IS NOT NULL AND event IS NOT NULL"

FIRST_SURVIVAL_OUTCOMES = f"""
SELECT patient_barcode AS patient, arg_min(duration, row_no) AS duration, arg_min(event, row_no) AS event
FROM ({SURVIVAL_OUTCOMES}) WHERE patient_barcode IS NOT NULL GROUP BY patient_barcode"""

RECONCILED_OUTCOMES = f"""
SELECT patient, c.duration AS clinical_duration, c.event AS clinical_event,
       s.duration AS survival_duration, s.event AS survival_event,
       CASE WHEN s.duration IS NULL THEN 'clinical_only' WHEN c.duration IS NULL THEN 'survival_only'
            WHEN c.event != s.event THEN 'event_differs' WHEN c.duration != s.duration THEN 'duration_differs'
            ELSE 'agree' END AS verdict
FROM ({CLINICAL_OUTCOMES}) c FULL JOIN ({FIRST_SURVIVAL_OUTCOMES}) s USING (patient)"""

ENHANCED_SAMPLES = f"""
WITH cleaned AS (SELECT row_no, nullif(nullif(COLUMNS(* EXCLUDE (row_no, updated_at)), ''), '''--') FROM clinical),
firsts AS (SELECT * FROM cleaned QUALIFY row_number() OVER (PARTITION BY submitter_id ORDER BY row_no) = 1)
SELECT s.*, submitter_id AS patient_id, {number("age_at_index")} AS age, gender, ajcc_pathologic_stage AS stage,
       tumor_grade, ajcc_pathologic_t AS t_stage, ajcc_pathologic_n AS n_stage, ajcc_pathologic_m AS m_stage,
       CASE WHEN regexp_full_match({trim_whitespace("stage")}, 'Stage (I[AB]?|III?[ABC]?|IV[AB]?)')
            THEN {stage_code("stage")} END AS stage_num,
       {gender_code("gender")} AS gender_num,
       nullif(regexp_extract({trim_whitespace("tumor_grade")}, '^G([1-4])$', 1), '')::INT AS grade_num
FROM survival s JOIN firsts ON submitter_id = regexp_replace(sample_barcode, '-[0-9]+[A-Z]+$', '')"""

FIRST_RECORDS = f"""
SELECT submitter_id, row_no, project_id, vital_status, age_at_index, gender, ajcc_pathologic_stage, tumor_grade,
       n_records, n_deliveries
FROM clinical JOIN (
    SELECT min(row_no) AS row_no, count(*) AS n_records, count(DISTINCT [year(updated_at)])::INT AS n_deliveries
    FROM clinical WHERE submitter_id NOT IN {_MISSING_PLACEHOLDERS} GROUP BY submitter_id) USING (row_no)"""

PRIMARY_PROFILES = """
WITH profiles AS (
    SELECT profile_id, sample_barcode, regexp_replace(sample_barcode, '-[0-9]+[A-Z]?$', '') AS patient,
           regexp_matches(sample_barcode, '-01[A-Z]?$') AS is_primary,
           count(*) FILTER (isfinite(expr_value)) AS n_values
    FROM gene_expression GROUP BY profile_id, sample_barcode)
SELECT patient, profile_id, sample_barcode, count(*) OVER (PARTITION BY patient) AS n_candidates, n_values
FROM profiles WHERE is_primary OR NOT (SELECT bool_or(is_primary) FROM profiles)
QUALIFY row_number() OVER (PARTITION BY patient ORDER BY profile_id, sample_barcode) = 1"""

COHORT = f"""
SELECT o.*, profile_id, sample_barcode FROM ({CLINICAL_OUTCOMES}) o JOIN ({PRIMARY_PROFILES}) USING (patient)"""

# Cross join of patients and genes; the value is null where the measurement is missing or non-finite.
COHORT_CELLS = f"""
SELECT p.*, {finite_or_null("expr_value")} AS value
FROM (SELECT *, unnest((SELECT list(DISTINCT gene_id) FROM gene_expression)) AS gene_id FROM ({COHORT})) p
LEFT JOIN gene_expression USING (profile_id, sample_barcode, gene_id)"""

ANALYSIS_TABLE = f"""
SELECT * EXCLUDE (gene_id, value), list(value ORDER BY gene_id) AS expr_values FROM ({COHORT_CELLS}) GROUP BY ALL"""

_GENE_CELLS = f"""
SELECT 0 AS grp, gene_id AS feature, value, count(*) OVER (PARTITION BY gene_id) AS n_rows FROM ({COHORT_CELLS})"""

TOP_GENES = f"""
SELECT feature AS gene_id, feature_rank AS gene_rank, sample_variance, positive_rate
FROM ({feature_profile(_GENE_CELLS)}) WHERE feature_rank <= 200"""

MODEL_MATRIX = f"""
SELECT patient, duration, event, list(value ORDER BY gene_rank) AS features
FROM ({COHORT_CELLS}) JOIN ({TOP_GENES}) USING (gene_id)
GROUP BY patient, duration, event HAVING count(value) = count(*)"""

ATTRITION = f"""
SELECT r.project_id, sum(n_records)::BIGINT AS n_records, count(*) AS n_patients, count(o.patient) AS n_with_outcome,
       count(p.patient) AS n_with_profile, count(m.patient) AS n_complete, count(*) FILTER (m.event = 1) AS n_events
FROM ({PATIENT_RECORDS}) r
LEFT JOIN ({CLINICAL_OUTCOMES}) o ON o.patient = r.submitter_id
LEFT JOIN ({PRIMARY_PROFILES}) p ON p.patient = o.patient
LEFT JOIN ({MODEL_MATRIX}) m ON m.patient = p.patient
GROUP BY r.project_id"""
