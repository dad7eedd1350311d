"""Normalize raw clinical exports to one outcome per patient: a duration, an event flag and encoded covariates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.barcodes import is_primary_tumor, patient_from_barcode
from hazardloom.functions.codes import encode_event, encode_gender, encode_stage
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import aliased_exprs, quoted
from hazardloom.functions.text import to_number
from hazardloom.operators import layouts
from hazardloom.operators.features import RESERVED_COLUMN_PREFIX
from hazardloom.operators.records import (
    first_non_null_values,
    first_row_per_key,
    nullify_unknown,
)
from hazardloom.plans.scratch import materialize

# Columns the pipeline generates between reading an export and building the split tables.
COHORT_COLUMNS = (
    *("row_no", "patient", "duration", "event", "subset", "features"),
    *("profile_id", "sample_barcode", "n_candidates", "is_primary"),
)


def filter_valid_outcomes(
    df: DataFrame, duration: str = "duration", event: str = "event"
) -> DataFrame:
    """Keep rows with a finite duration and an event of 0 or 1, cast into the ``duration`` and ``event`` columns."""
    require_columns(df, duration, event)
    duration_sql = finite_or_null_sql(quoted(duration))
    # Compare integer columns without a cast to allow predicate pushdown.
    is_integer = dict(df.dtypes)[event] in ("int", "bigint")
    event_sql = quoted(event) if is_integer else f"try_cast({quoted(event)} AS double)"
    valid_df = df.where(
        f"{quoted(duration)} IS NOT NULL AND {duration_sql} IS NOT NULL AND {event_sql} IN (0, 1)"
    )
    return valid_df.withColumns(
        {"duration": expr(duration_sql), "event": expr(f"int({event_sql})")}
    )


def require_both_classes(n_rows: int, n_events: int, dataset_name: str) -> None:
    """Raise ``DataValidationError`` unless the data contains both events and censored rows."""
    if not n_rows:
        raise DataValidationError(f"No usable rows remain in {dataset_name}.")
    if n_events in (0, n_rows):
        raise DataValidationError(f"Only one event class remains in {dataset_name}.")


def extract_outcome_fields(
    clinical: DataFrame, order: str = "row_no", **extra_aggs: str
) -> DataFrame:
    """Return the first known value of each outcome field per ``patient`` in a wide export.

    ``extra_aggs`` adds SQL aggregates over each patient's rows.
    """
    layout = layouts.detect_wide_layout(clinical.columns)
    candidates = {
        "patient": layout.patient,
        "project_id": layout.project_id,
        **layout.roles(),
    }
    sources = {
        role: layouts.first_present_column(clinical.columns, names)
        for role, names in candidates.items()
    }
    require_columns(
        clinical,
        order,
        sources["patient"] or layout.patient[0],
        sources["status"] or layout.status[0],
    )
    field_exprs = {
        role: f"string({quoted(name)})" for role, name in sources.items() if name
    }
    df = nullify_unknown(clinical.select(order, *aliased_exprs(**field_exprs))).where(
        "patient IS NOT NULL"
    )
    if sources["patient"] == "sample":
        primary_df = df.where(is_primary_tumor("patient"))
        df = (df if primary_df.isEmpty() else primary_df).withColumn(
            "patient", patient_from_barcode("patient")
        )
    fields = first_non_null_values(df, ["patient"], order, **extra_aggs)
    return fields.withColumn("marks_death", lit("death_marker" in field_exprs))


def derive_outcomes(fields: DataFrame, layout: layouts.WideLayout) -> DataFrame:
    """Convert ``extract_outcome_fields`` output to duration, event, age, gender_num and stage_num, null if unknown."""
    missing_columns = {
        role: lit(None).cast("string")
        for role in layout.roles()
        if role not in fields.columns
    }
    day_columns = {
        name: to_number(name) for name in (*layout.death_days, *layout.follow_up_days)
    }
    event = coalesce(
        encode_event("status"),
        expr("if(marks_death, int(death_marker IS NOT NULL), NULL)"),
    )
    death, follow_up = (
        ", ".join(map(quoted, names))
        for names in (layout.death_days, layout.follow_up_days)
    )
    duration = f"CASE event WHEN 1 THEN coalesce({death}, {follow_up}) WHEN 0 THEN coalesce({follow_up}, {death}) END"
    passthrough_columns = [
        quoted(name)
        for name in fields.columns
        if name not in (*layout.roles(), "marks_death")
    ]
    return (
        fields.withColumns(missing_columns)
        .withColumns({**day_columns, "event": event})
        .select(
            *passthrough_columns,
            expr(duration).alias("duration"),
            "event",
            to_number("age").alias("age"),
            encode_gender("gender").alias("gender_num"),
            encode_stage("stage").alias("stage_num"),
        )
    )


def clinical_outcomes(clinical: DataFrame, order: str = "row_no") -> DataFrame:
    """Return one outcome per patient from a wide export, dropping patients with no duration or event flag."""
    outcomes_df = derive_outcomes(
        extract_outcome_fields(clinical, order),
        layouts.detect_wide_layout(clinical.columns),
    )
    return outcomes_df.where("duration IS NOT NULL")


def normalize_clinical(clinical: DataFrame, order: str = "row_no") -> DataFrame:
    """Materialize ``clinical_outcomes`` and validate that both deaths and censored patients remain."""
    materialized = materialize(
        clinical_outcomes(clinical, order), n_events="sum(event)"
    )
    require_both_classes(
        materialized.n_rows, materialized.measures["n_events"], "the clinical export"
    )
    return materialized.frame


def parse_survival(
    survival: DataFrame, time: str = "os_time", status: str = "os"
) -> DataFrame:
    """Parse the string columns ``time`` and ``status`` into ``duration`` and ``event``, with nulls for bad values."""
    require_columns(survival, time, status)
    passthrough_columns = [
        quoted(name)
        for name in survival.columns
        if name not in (time, status, "duration", "event")
    ]
    return survival.select(
        *passthrough_columns,
        to_number(time).alias("duration"),
        encode_event(status).alias("event"),
    )


def normalize_survival(
    survival: DataFrame, time: str = "os_time", status: str = "os"
) -> DataFrame:
    """Return the rows of a narrow survival export with both a duration and a known status. Raise if there are none."""
    valid_df = parse_survival(survival, time, status).where(
        "duration IS NOT NULL AND event IS NOT NULL"
    )
    if valid_df.isEmpty():
        raise DataValidationError(
            "No row of the survival export has both a time and a known status."
        )
    return valid_df


def first_valid_outcomes(
    parsed_df: DataFrame, patient: str, order: str = "row_no", keep: Sequence[str] = ()
) -> DataFrame:
    """Return the duration, event and ``keep`` columns of the first valid row per patient in a parsed survival export."""
    require_columns(parsed_df, patient, order)
    df = parsed_df.selectExpr(
        f"{quoted(patient)} AS patient",
        quoted(order),
        "duration",
        "event",
        *map(quoted, keep),
    )
    return first_row_per_key(
        df.dropna(subset=["patient", "duration", "event"]), ["patient"], order
    ).drop(order)


def patient_outcomes(
    export: DataFrame,
    *,
    patient: str | None = None,
    time: str | None = None,
    status: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one outcome per patient from a clinical or survival export, detecting the format from its columns.

    ``patient``, ``time`` and ``status`` name the columns of a custom endpoint. For tables with time and status columns,
    any ``keep`` columns present are also returned, prefixed if they collide with a reserved cohort column.
    """
    columns = export.columns
    has_custom_endpoint = bool(time or status)
    time_candidates, status_candidates = zip(
        layouts.PORTAL_SURVIVAL_COLUMNS, layouts.PLAIN_SURVIVAL_COLUMNS, strict=True
    )
    time = time or layouts.first_present_column(columns, time_candidates)
    status = status or layouts.first_present_column(columns, status_candidates)
    if (
        layouts.detect_wide_layout(columns) is layouts.PORTAL_LAYOUT
        and not has_custom_endpoint
    ) or not (time or status):
        return clinical_outcomes(export)
    patient = patient or layouts.first_present_column(
        columns, ("patient_barcode", *layouts.SURVIVAL_PATIENT_COLUMNS)
    )
    valid_df = normalize_survival(
        export, time or time_candidates[0], status or status_candidates[0]
    )
    extra_columns = [
        name
        for name in valid_df.columns
        if name in keep and name not in (patient, "row_no", "duration", "event")
    ]
    renames = {
        name: RESERVED_COLUMN_PREFIX + name
        for name in extra_columns
        if name.lower() in COHORT_COLUMNS
    }
    keep_columns = [renames.get(name, name) for name in extra_columns]
    return first_valid_outcomes(
        valid_df.withColumnsRenamed(renames),
        patient or "patient_barcode",
        keep=keep_columns,
    )


def reconcile_outcomes(clinical: DataFrame, survival: DataFrame) -> DataFrame:
    """Full outer join the two exports' outcomes on ``patient`` and classify any mismatch in a ``verdict`` column."""

    def prefix_columns(outcomes_df: DataFrame, source: str) -> DataFrame:
        return outcomes_df.selectExpr(
            "patient", f"duration AS {source}_duration", f"event AS {source}_event"
        )

    verdict = """CASE WHEN survival_event IS NULL THEN 'clinical_only'
                      WHEN clinical_event IS NULL THEN 'survival_only'
                      WHEN clinical_event != survival_event THEN 'event_differs'
                      WHEN clinical_duration != survival_duration THEN 'duration_differs'
                      ELSE 'agree' END"""
    joined_df = prefix_columns(clinical, "clinical").join(
        prefix_columns(survival, "survival"), "patient", "full"
    )
    return joined_df.withColumn("verdict", expr(verdict))
