"""Enrichment of the survival export's samples with encoded clinical covariates."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazardloom.errors import require_columns
from hazardloom.functions.barcodes import patient_from_barcode
from hazardloom.functions.codes import encode_gender, encode_grade, encode_stage
from hazardloom.functions.sql import aliased_exprs, quoted
from hazardloom.functions.text import to_number
from hazardloom.operators.layouts import first_present_column
from hazardloom.operators.records import (
    first_row_per_key,
    missing_rates,
    nullify_unknown,
)
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.plans.joins import join_lookup
from hazardloom.sources import storage
from hazardloom.sources.inputs import load_clinical
from hazardloom.sources.tables import write_delimited, write_tables

# Candidate source columns per covariate: (warehouse table name, portal download name).
_SOURCE_COLUMNS = {
    "patient_id": ("submitter_id", "cases.submitter_id"),
    "age": ("age_at_index", "demographic.age_at_index"),
    "gender": ("gender", "demographic.gender"),
    "stage": ("ajcc_pathologic_stage", "diagnoses.ajcc_pathologic_stage"),
    "tumor_grade": ("tumor_grade", "diagnoses.tumor_grade"),
    "t_stage": ("ajcc_pathologic_t", "diagnoses.ajcc_pathologic_t"),
    "n_stage": ("ajcc_pathologic_n", "diagnoses.ajcc_pathologic_n"),
    "m_stage": ("ajcc_pathologic_m", "diagnoses.ajcc_pathologic_m"),
}
_COVARIATE_ENCODERS = {
    "age": ("age", to_number),
    "stage_num": ("stage", partial(encode_stage, strict=True)),
    "gender_num": ("gender", encode_gender),
    "grade_num": ("tumor_grade", encode_grade),
}


@dataclass(frozen=True)
class EnhancedExport:
    """The enriched ``samples``, with the sample count and missing rate for each encoded covariate."""

    samples: DataFrame
    missing_rates: DataFrame


def enhance_samples(clinical: DataFrame, survival: DataFrame) -> DataFrame:
    """Join survival rows to the covariates in each patient's first clinical record, dropping unmatched rows."""
    sources = {
        name: first_present_column(clinical.columns, candidates)
        for name, candidates in _SOURCE_COLUMNS.items()
    }
    sample_col = (
        first_present_column(survival.columns, ("sample_barcode", "sample"))
        or "sample_barcode"
    )
    require_columns(clinical, "row_no", sources["patient_id"] or "submitter_id")
    require_columns(survival, sample_col)
    covariates = clinical.select(
        "row_no",
        *aliased_exprs(
            **{name: quoted(source) for name, source in sources.items() if source}
        ),
    )
    patients = first_row_per_key(
        nullify_unknown(covariates, ("", "'--")).where("patient_id IS NOT NULL"),
        ["patient_id"],
    )
    encoded_cols = {
        name: encode(source)
        for name, (source, encode) in _COVARIATE_ENCODERS.items()
        if sources[source]
    }
    samples = survival.withColumn(
        "patient_id", patient_from_barcode(sample_col, require_vial=True)
    )
    return join_lookup(
        samples, patients.drop("row_no").withColumns(encoded_cols), ["patient_id"]
    )


def enhance_export(
    spark: SparkSession, clinical_path: str, survival_path: str, output_dir: str
) -> EnhancedExport:
    """Write the tab-separated ``enhanced`` table and its ``missing_rates`` to ``output_dir``."""
    samples = enhance_samples(
        load_clinical(spark, clinical_path), load_clinical(spark, survival_path)
    )
    rates = missing_rates(
        samples, [name for name in _COVARIATE_ENCODERS if name in samples.columns]
    )
    write_samples = partial(
        write_delimited, samples, storage.join(output_dir, "enhanced"), "\t"
    )
    _, tables = run_in_parallel(
        spark,
        [
            write_samples,
            partial(write_tables, spark, output_dir, {"missing_rates": rates}),
        ],
    )
    return EnhancedExport(samples, tables["missing_rates"])
