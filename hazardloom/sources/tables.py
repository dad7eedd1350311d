"""Schemas and readers for the Parquet tables in a study data directory, plus writers shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazardloom.errors import DataValidationError
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.sources import storage

MARKERS = tuple(f"m{number:02d}" for number in range(1, 21))

# Patient-level string columns of the wide clinical export.
CLINICAL_FIELDS = (
    "vital_status",
    "days_to_death",
    "days_to_last_follow_up",
    "days_to_last_known_disease_status",
    "days_to_lost_to_followup",
    "days_to_consent",
    "age_at_index",
    "gender",
    "ajcc_pathologic_stage",
    "ajcc_clinical_stage",
    "tumor_grade",
    "ajcc_pathologic_t",
    "ajcc_pathologic_n",
    "ajcc_pathologic_m",
    "treatment_type",
    "remarks",
)

SCHEMAS = {
    "clinical": "row_no bigint, project_id string, submitter_id string, "
    + ", ".join(f"{name} string" for name in CLINICAL_FIELDS)
    + ", updated_at timestamp_ntz",
    "survival": "row_no bigint, sample_barcode string, patient_barcode string, os string, os_time string",
    "gene_expression": "profile_id bigint, sample_barcode string, gene_id string, expr_value double",
    "study_files": "study_id bigint, file_name string, line_no bigint, line_text string",
    "subjects": "subject_id bigint, cohort string, site_id bigint, arm string, diagnosis_year int, duration double, "
    "event int, age double, gender_num int, stage_num int, "
    + ", ".join(f"{name} double" for name in MARKERS),
    "scored_cases": "case_id bigint, model string, cohort string, duration double, event int, risk_score double",
    "penalizer_folds": "run_id bigint, model string, stage string, penalizer double, repeat_no int, fold_no int, "
    "c_index double, status string, n_selected_features int, selected_features string",
    "neural_folds": "run_id bigint, hidden_dim1 int, hidden_dim2 int, dropout double, learning_rate double, "
    "batch_size int, batch_norm boolean, repeat_no int, fold_no int, c_index double, status string",
    "saved_models": "model string, gene_id string, coef double, coef_se double, train_mean double",
}

# Use standard CSV quoting and preserve whitespace, because identifiers are compared as exact strings.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, *schemas: str) -> DataFrame:
    """Read a Parquet table and cast the columns listed in ``schemas`` to their declared types.

    Missing columns are not added, so operators can reject the input. An explicit read schema would null-fill them.
    """
    try:
        df = spark.read.parquet(str(path))
    except AnalysisException as error:
        raise DataValidationError(
            f"Cannot read a table from {path}: {error}"
        ) from error
    declared_types = dict(
        field.split() for schema in schemas for field in schema.split(", ")
    )
    cols_to_cast = [
        name for name, dtype in df.dtypes if declared_types.get(name, dtype) != dtype
    ]
    return (
        df.withColumns(
            {name: col(name).cast(declared_types[name]) for name in cols_to_cast}
        )
        if cols_to_cast
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a study data directory."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def write_delimited(frame: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite ``path`` with a directory of delimited files, each with a header."""
    frame.write.mode("overwrite").options(**CSV_OPTIONS, sep=separator).csv(str(path))


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the Parquet tables at ``folder/<name>`` in parallel and return DataFrames that read them back."""

    def write_and_reload(name: str) -> DataFrame:
        path = storage.join(folder, name)
        tables[name].write.mode("overwrite").parquet(path)
        return spark.read.schema(tables[name].schema).parquet(path)

    return dict(
        zip(
            tables,
            run_in_parallel(
                spark, [partial(write_and_reload, name) for name in tables]
            ),
            strict=True,
        )
    )


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique by adding ``.1``, ``.2``, etc. to empty names and case-insensitive duplicates."""
    seen, unique_names = set(), []
    for name in names:
        candidate, suffix = name, 0
        while not candidate or candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}.{suffix}"
        seen.add(candidate.lower())
        unique_names.append(candidate)
    return unique_names
