"""DuckDB SQL equivalents of the ``files`` queries."""

from hazardloom.queries.common_sql import (
    event_code,
    gender_code,
    number,
    stage_code,
    trim_whitespace,
)

_FILE_KEYS = "study_id, file_name"
# Matches a single field; ~ is a placeholder for the file's delimiter.
_FIELD_REGEX = '(?:"(?:[^"]|"")*")?(?:[^"~#][^~#]*)?'
_PRIMARY_SAMPLE_REGEX = "'-01[A-Z]?$'"
_STRIP_SAMPLE_SUFFIX_ARGS = "'-[0-9]+[A-Z]?$', ''"

_LINES = rf"""
WITH stripped AS (
    SELECT *, regexp_replace(line_text, '^\x{{FEFF}}|\r$', '', 'g') AS text,
           CASE WHEN regexp_matches(lower(file_name), '\.(tsv|txt)$') THEN chr(9) ELSE ',' END AS sep
    FROM study_files),
matched AS (
    SELECT *, regexp_extract(text, replace('(?s)^({_FIELD_REGEX}(?:~{_FIELD_REGEX})*)(?:#.*)?$', '~', sep), 1) AS body
    FROM stripped WHERE text != '' AND text NOT LIKE '#%')
SELECT {_FILE_KEYS}, line_no, body = '' AS is_unclosed,
       list_transform(regexp_extract_all(sep || body, replace('~({_FIELD_REGEX})', '~', sep), 1),
           lambda f: CASE WHEN f LIKE '"%'
               THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(f, '^"(?:[^"]|"")*"', '')
               ELSE f END) AS fields
FROM matched"""

_FILES = f"""
SELECT {_FILE_KEYS}, arg_min(fields, line_no) AS header, min(line_no) AS header_line, count(*) - 1 AS n_lines,
       CASE WHEN bool_or(is_unclosed) THEN 'unclosed_quote'
            WHEN max(len(fields)) > len(header) THEN 'too_many_fields' END AS reason
FROM ({_LINES}) GROUP BY {_FILE_KEYS}"""

REJECTED_FILES = f"SELECT {_FILE_KEYS}, reason FROM ({_FILES}) WHERE reason IS NOT NULL"

CELLS = f"""
SELECT {_FILE_KEYS}, line_no, position::INT AS column_pos, header[position] AS column_name,
       CASE WHEN fields[position] NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>')
            THEN fields[position] END AS cell
FROM (SELECT *, generate_subscripts(header, 1) AS position FROM ({_LINES}) JOIN ({_FILES}) USING ({_FILE_KEYS})
      WHERE reason IS NULL AND line_no > header_line)"""


def _starts_with_pattern(column: str, pattern: str) -> str:
    return f"coalesce(regexp_matches({trim_whitespace(column)}, '^({pattern})'), false)"


ORIENTATIONS = f"""
SELECT {_FILE_KEYS}, count(DISTINCT line_no) AS n_lines, max(column_pos) AS n_columns,
       (count(DISTINCT column_pos) FILTER (column_pos > 1 AND {_starts_with_pattern("column_name", "TCGA-[A-Z0-9-]")}))::INT
           AS sample_headers,
       avg({_starts_with_pattern("cell", "ENSG|ENST|gene|Gene|A_")}::INT) FILTER (column_pos = 1) AS gene_share,
       avg({_starts_with_pattern("cell", "TCGA-[A-Z0-9-]")}::INT) FILTER (column_pos = 1) AS sample_share,
       CASE WHEN sample_headers > 0 AND gene_share >= 0.3::DOUBLE THEN 'gene_rows'
            WHEN sample_share >= 0.5 THEN 'sample_rows' ELSE 'gene_rows' END AS orientation
FROM ({CELLS}) WHERE file_name LIKE 'expression.%' GROUP BY {_FILE_KEYS}"""

MATRIX_VALUES = f"""
WITH placed AS (
    SELECT *, orientation = 'gene_rows' AS genes_down,
           dense_rank() OVER (PARTITION BY {_FILE_KEYS} ORDER BY line_no)::INT AS line_pos,
           first_value(cell) OVER (PARTITION BY {_FILE_KEYS}, line_no ORDER BY column_pos) AS first_cell
    FROM ({CELLS}) JOIN ({ORIENTATIONS}) USING ({_FILE_KEYS}))
SELECT {_FILE_KEYS}, if(genes_down, column_pos - 1, line_pos) AS sample_pos,
       if(genes_down, line_pos, column_pos - 1) AS gene_pos, if(genes_down, column_name, first_cell) AS sample_barcode,
       regexp_replace(sample_barcode, {_STRIP_SAMPLE_SUFFIX_ARGS}) AS patient, if(genes_down, first_cell, column_name) AS gene_id,
       {number("cell")} AS expr_value
FROM placed WHERE column_pos > 1"""


def _first_present_column(column_names: str) -> str:
    return f"list_filter({column_names.split()}, lambda name: list_contains(header, name))[1]"


_STATUS_COLUMN = _first_present_column(
    "vital_status.demographic demographic.vital_status vital_status"
)
_WIDE_DAYS_COLUMN = _first_present_column(
    """days_to_death.demographic demographic.days_to_death
    days_to_last_follow_up.diagnoses diagnoses.days_to_last_follow_up"""
)
_WIDE_PATIENT_COLUMN = _first_present_column(
    """submitter_id cases.submitter_id case_submitter_id.annotations demographic.submitter_id
    sample"""
)
_SURVIVAL_PATIENT_COLUMN = _first_present_column(
    """_PATIENT submitter_id cases.submitter_id demographic.submitter_id PATIENT_ID
    patient_id sample Sample"""
)
_AGE_COLUMN = _first_present_column(
    "age_at_index.demographic demographic.age_at_index age_at_index age_at_diagnosis.diagnoses"
)
_GENDER_COLUMN = _first_present_column(
    "gender.demographic demographic.gender demographic.sex_at_birth gender"
)
_STAGE_COLUMN = _first_present_column(
    """ajcc_pathologic_stage.diagnoses ajcc_clinical_stage.diagnoses uicc_pathologic_stage.diagnoses
    uicc_clinical_stage.diagnoses diagnoses.ajcc_pathologic_stage diagnoses.ajcc_clinical_stage
    diagnoses.uicc_pathologic_stage diagnoses.uicc_clinical_stage"""
)
_DEATH_INDICATOR_COLUMN = _first_present_column(
    "days_to_death.demographic demographic.days_to_death year_of_death.demographic"
)

_LAYOUTS_WITH_HEADER = f"""
SELECT {_FILE_KEYS}, header,
       CASE WHEN {_first_present_column("submitter_id cases.submitter_id sample")} || {_STATUS_COLUMN} || {_WIDE_DAYS_COLUMN} IS NOT NULL
            THEN 'wide'
            WHEN list_has_all(header, ['OS', 'OS.time']) AND {_SURVIVAL_PATIENT_COLUMN} IS NOT NULL THEN 'survival'
            ELSE 'unknown' END AS layout,
       CASE layout WHEN 'wide' THEN {_WIDE_PATIENT_COLUMN} WHEN 'survival' THEN {_SURVIVAL_PATIENT_COLUMN} END AS patient_column,
       CASE layout WHEN 'wide' THEN {_STATUS_COLUMN} WHEN 'survival' THEN 'OS' END AS status_column,
       CASE layout WHEN 'wide' THEN {_AGE_COLUMN} END AS age_column,
       CASE layout WHEN 'wide' THEN {_GENDER_COLUMN} END AS gender_column,
       CASE layout WHEN 'wide' THEN {_STAGE_COLUMN} END AS stage_column
FROM ({_FILES}) WHERE file_name LIKE 'clinical.%' AND reason IS NULL AND n_lines > 0"""

CLINICAL_LAYOUTS = f"SELECT * EXCLUDE (header) FROM ({_LAYOUTS_WITH_HEADER})"


def _coalesce_numeric_fields(field_names: str) -> str:
    return (
        "coalesce("
        + ", ".join(number(f"record['{name}']") for name in field_names.split())
        + ")"
    )


_DEATH_DAYS = _coalesce_numeric_fields(
    """days_to_death.demographic demographic.days_to_death days_to_diagnosis.diagnoses
    diagnoses.days_to_last_follow_up diagnoses.days_to_last_known_disease_status cases.days_to_lost_to_followup"""
)
_FOLLOW_UP_DAYS = _coalesce_numeric_fields(
    """days_to_last_follow_up.diagnoses days_to_last_follow_up.demographic
    diagnoses.days_to_last_follow_up diagnoses.days_to_last_known_disease_status days_to_last_follow_up
    cases.days_to_lost_to_followup cases.days_to_consent"""
)

FILE_OUTCOMES = f"""
WITH layouts AS ({_LAYOUTS_WITH_HEADER}),
cells AS (
    SELECT {_FILE_KEYS}, line_no, layout, patient_column, column_name,
           CASE WHEN layout != 'wide' OR cell NOT IN ('''--', '--') THEN cell END AS known
    FROM ({CELLS}) JOIN layouts USING ({_FILE_KEYS}) WHERE column_pos = list_position(header, column_name)),
owned AS (
    SELECT *, max(known) FILTER (column_name = patient_column) OVER (PARTITION BY {_FILE_KEYS}, line_no) AS owner
    FROM cells QUALIFY owner IS NOT NULL),
narrow AS (
    SELECT {_FILE_KEYS}, owner AS patient, line_no, max({number("known")}) FILTER (column_name = 'OS.time') AS duration,
           max({event_code("known")}) FILTER (column_name = 'OS') AS event
    FROM owned WHERE layout = 'survival' GROUP BY ALL),
wide_cells AS (
    SELECT *, if(patient_column = 'sample', regexp_replace(owner, {_STRIP_SAMPLE_SUFFIX_ARGS}), owner) AS patient
    FROM owned WHERE layout = 'wide'
    QUALIFY patient_column != 'sample' OR regexp_matches(owner, {_PRIMARY_SAMPLE_REGEX})
        OR NOT bool_or(regexp_matches(owner, {_PRIMARY_SAMPLE_REGEX})) OVER (PARTITION BY {_FILE_KEYS})),
records AS (
    SELECT {_FILE_KEYS}, patient, map(list(column_name), list(earliest)) AS record
    FROM (SELECT {_FILE_KEYS}, patient, column_name, arg_min(known, line_no) AS earliest FROM wide_cells GROUP BY ALL)
    GROUP BY ALL),
wide AS (
    SELECT {_FILE_KEYS}, patient,
           coalesce({event_code("record[status_column]")},
                    CASE WHEN {_DEATH_INDICATOR_COLUMN} IS NOT NULL THEN (record[{_DEATH_INDICATOR_COLUMN}] IS NOT NULL)::INT END) AS event,
           {_DEATH_DAYS} AS death, {_FOLLOW_UP_DAYS} AS follow_up, {number("record[age_column]")} AS age,
           {gender_code("record[gender_column]")} AS gender_num, {stage_code("record[stage_column]")} AS stage_num
    FROM records JOIN layouts USING ({_FILE_KEYS}))
SELECT {_FILE_KEYS}, patient, if(event = 1, coalesce(death, follow_up), coalesce(follow_up, death)) AS duration, event,
       age, gender_num, stage_num
FROM wide WHERE event IS NOT NULL AND coalesce(death, follow_up) IS NOT NULL
QUALIFY count(DISTINCT event) OVER (PARTITION BY {_FILE_KEYS}) = 2
UNION ALL
SELECT {_FILE_KEYS}, patient, arg_min(duration, line_no), arg_min(event, line_no), NULL, NULL, NULL
FROM narrow WHERE duration IS NOT NULL AND event IS NOT NULL GROUP BY {_FILE_KEYS}, patient"""

STUDY_SUMMARIES = f"""
WITH files AS (
    SELECT study_id, min(file_name) AS file_name FROM study_files
    WHERE regexp_matches(file_name, '^(clinical|expression)[.]') GROUP BY study_id, left(file_name, 1)),
outcomes AS (SELECT * FROM ({FILE_OUTCOMES}) SEMI JOIN files USING ({_FILE_KEYS})),
measured AS (SELECT * FROM ({MATRIX_VALUES}) SEMI JOIN files USING ({_FILE_KEYS})),
tumours AS (
    SELECT * FROM measured WHERE patient IS NOT NULL
    QUALIFY regexp_matches(sample_barcode, {_PRIMARY_SAMPLE_REGEX})
        OR NOT bool_or(regexp_matches(sample_barcode, {_PRIMARY_SAMPLE_REGEX})) OVER (PARTITION BY study_id)),
sizes AS (
    SELECT study_id, count(DISTINCT patient) AS n_patients, count(DISTINCT patient) FILTER (event = 1) AS n_events,
           count(DISTINCT gene_pos) AS n_genes, count(expr_value) AS n_values, avg(expr_value) AS mean_value
    FROM (SELECT * FROM tumours QUALIFY sample_pos = min(sample_pos) OVER (PARTITION BY study_id, patient))
    JOIN outcomes USING (study_id, patient) GROUP BY study_id),
judged AS (
    SELECT study_id, CASE
        WHEN study_id NOT IN (SELECT study_id FROM files GROUP BY study_id HAVING count(*) = 2) THEN 'missing_file'
        WHEN study_id IN (SELECT study_id FROM ({REJECTED_FILES}) JOIN files USING ({_FILE_KEYS})) THEN 'unreadable'
        WHEN study_id NOT IN (SELECT study_id FROM outcomes) THEN 'bad_clinical'
        WHEN study_id IN (SELECT study_id FROM measured WHERE gene_id IS NOT NULL
                          GROUP BY study_id, gene_id HAVING count(DISTINCT gene_pos) > 1) THEN 'repeated_gene'
        WHEN study_id NOT IN (SELECT study_id FROM sizes) THEN 'no_overlap' ELSE 'ok' END AS status
    FROM (SELECT DISTINCT study_id FROM study_files))
SELECT judged.*, sizes.* EXCLUDE (study_id)
FROM judged LEFT JOIN sizes ON sizes.study_id = judged.study_id AND status = 'ok'"""
