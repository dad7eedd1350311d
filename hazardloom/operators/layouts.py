"""Column names used to detect the schema of a clinical export. Candidates are listed in priority order."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class WideLayout:
    """Candidate column names for a wide export, which has multiple rows per patient and one column per clinical field.

    A populated ``death_marker`` indicates a death when the status is unknown. The duration comes from the first
    column in ``death_days`` or ``follow_up_days`` with a numeric value.
    """

    patient: Sequence[str]
    project_id: Sequence[str]
    status: Sequence[str]
    death_marker: Sequence[str]
    death_days: Sequence[str]
    follow_up_days: Sequence[str]
    age: Sequence[str]
    gender: Sequence[str]
    stage: Sequence[str]

    def roles(self) -> dict[str, Sequence[str]]:
        """Map each field used to derive outcomes to its candidate columns. Each day-count column is its own field."""
        fields = {
            "status": self.status,
            "death_marker": self.death_marker,
            "age": self.age,
            "gender": self.gender,
            "stage": self.stage,
        }
        return fields | {
            name: (name,) for name in (*self.death_days, *self.follow_up_days)
        }


# Data portal downloads, whose column names have the entity as a prefix or suffix.
PORTAL_LAYOUT = WideLayout(
    patient=(
        "submitter_id",
        "cases.submitter_id",
        "case_submitter_id.annotations",
        "demographic.submitter_id",
        "sample",
    ),
    project_id=("project_id", "project.project_id", "project_id.project"),
    status=("vital_status.demographic", "demographic.vital_status", "vital_status"),
    death_marker=(
        "days_to_death.demographic",
        "demographic.days_to_death",
        "year_of_death.demographic",
    ),
    death_days=(
        "days_to_death.demographic",
        "demographic.days_to_death",
        "days_to_diagnosis.diagnoses",
        "diagnoses.days_to_last_follow_up",
        "diagnoses.days_to_last_known_disease_status",
        "cases.days_to_lost_to_followup",
    ),
    follow_up_days=(
        "days_to_last_follow_up.diagnoses",
        "days_to_last_follow_up.demographic",
        "diagnoses.days_to_last_follow_up",
        "diagnoses.days_to_last_known_disease_status",
        "days_to_last_follow_up",
        "cases.days_to_lost_to_followup",
        "cases.days_to_consent",
    ),
    # The last candidate is in days, not years.
    age=(
        "age_at_index.demographic",
        "demographic.age_at_index",
        "age_at_index",
        "age_at_diagnosis.diagnoses",
    ),
    gender=(
        "gender.demographic",
        "demographic.gender",
        "demographic.sex_at_birth",
        "gender",
    ),
    stage=(
        "ajcc_pathologic_stage.diagnoses",
        "ajcc_clinical_stage.diagnoses",
        "uicc_pathologic_stage.diagnoses",
        "uicc_clinical_stage.diagnoses",
        "diagnoses.ajcc_pathologic_stage",
        "diagnoses.ajcc_clinical_stage",
        "diagnoses.uicc_pathologic_stage",
        "diagnoses.uicc_clinical_stage",
    ),
)

# A header with at least one column from each of these lists identifies a portal download.
PORTAL_SIGNATURE = (
    ("submitter_id", "cases.submitter_id", "sample"),
    PORTAL_LAYOUT.status,
    (
        "days_to_death.demographic",
        "demographic.days_to_death",
        "days_to_last_follow_up.diagnoses",
        "diagnoses.days_to_last_follow_up",
    ),
)

# Warehouse tables, whose column names are unqualified field names.
PLAIN_LAYOUT = WideLayout(
    patient=("submitter_id",),
    project_id=("project_id",),
    status=("vital_status",),
    death_marker=("days_to_death",),
    death_days=("days_to_death",),
    follow_up_days=(
        "days_to_last_follow_up",
        "days_to_last_known_disease_status",
        "days_to_lost_to_followup",
        "days_to_consent",
    ),
    age=("age_at_index",),
    gender=("gender",),
    stage=("ajcc_pathologic_stage",),
)

# The narrow survival export: (time, status) column pairs and candidate patient ID columns.
PORTAL_SURVIVAL_COLUMNS = ("OS.time", "OS")
PLAIN_SURVIVAL_COLUMNS = ("os_time", "os")
SURVIVAL_PATIENT_COLUMNS = (
    "_PATIENT",
    "submitter_id",
    "cases.submitter_id",
    "demographic.submitter_id",
    "PATIENT_ID",
    "patient_id",
    "sample",
    "Sample",
)


def first_present_column(
    columns: Collection[str], candidates: Sequence[str]
) -> str | None:
    return next((name for name in candidates if name in columns), None)


def detect_wide_layout(columns: Collection[str]) -> WideLayout:
    """Detect the layout of a wide export from its column names."""
    return (
        PORTAL_LAYOUT
        if all(
            first_present_column(columns, candidates) for candidates in PORTAL_SIGNATURE
        )
        else PLAIN_LAYOUT
    )
