"""One-to-one join of patient outcomes with expression profiles.

A cohort is a narrow patient table kept alongside the expression table. Individual cells are never shuffled or joined
to patients. Instead, a compressed set of profile IDs filters the cells at scan time, where they are aggregated per
gene. Only the genes selected from those aggregates are assembled into per-profile vectors, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.barcodes import is_primary_tumor, patient_from_barcode
from hazardloom.functions.sql import aliased_exprs, quoted, quote_identifiers
from hazardloom.operators.clinical import require_both_classes
from hazardloom.operators.expression import PROFILE_KEYS, Expression, as_expression
from hazardloom.operators.features import FeatureTable, collect_ranked_names
from hazardloom.operators.screening import (
    LINEAR_RULE,
    FeatureRule,
    profile_from_moments,
    part_moments,
    pool_moments,
    select_features,
)
from hazardloom.plans.id_sets import IdSet
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import materialize


def _first_profiles_by_sample_type(
    profiles: DataFrame, by: Sequence[str], is_primary: Column
) -> DataFrame:
    """Return each patient's first primary-tumour profile and first other profile, with a candidate count for each."""
    other_columns = [
        name for name in profiles.columns if name not in (*by, *PROFILE_KEYS)
    ]
    # With a nullable join key, a later join would push its null check, and with it the barcode regex, down to every cell.
    patient = coalesce(patient_from_barcode("sample_barcode"), lit(""))
    return (
        profiles.where("sample_barcode IS NOT NULL")
        .groupBy(*by, patient.alias("patient"), is_primary.alias("is_primary"))
        .agg(
            *aliased_exprs(
                first=f"min(struct({quote_identifiers([*PROFILE_KEYS, *other_columns])}))",
                n_candidates="count(1)",
            )
        )
        .select(*by, "patient", "first.*", "n_candidates", "is_primary")
    )


def select_patient_profiles(profiles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the first of each patient's distinct ``profiles``, with the candidate count in ``n_candidates``.

    Only primary tumours are candidates, unless the table (or the ``by`` group) has none at all.
    """
    first_profiles = _first_profiles_by_sample_type(
        profiles, by, is_primary_tumor("sample_barcode")
    )
    materialized = materialize(first_profiles, any_primary="bool_or(is_primary)")
    if not by:
        return materialized.frame.where(
            f"is_primary = {bool(materialized.measures['any_primary'])}"
        ).drop("is_primary")
    preferred_types = materialized.frame.groupBy(*by).agg(
        *aliased_exprs(is_primary="bool_or(is_primary)")
    )
    return join_lookup(materialized.frame, preferred_types, [*by, "is_primary"]).drop(
        "is_primary"
    )


@dataclass(frozen=True)
class Cohort:
    """Patients matched to expression data. ``patients`` has one row per patient, with the outcome and selected profile.

    ``profile_id`` uniquely identifies a profile, except for ``shared_ids``, which appear under multiple barcodes.
    """

    patients: DataFrame
    n_patients: int
    expression: DataFrame | Expression
    shared_ids: DataFrame | None = None

    @classmethod
    def match(
        cls,
        outcomes: DataFrame,
        expression: DataFrame | Expression,
        *,
        primary_tumor_only: bool = True,
    ) -> Cohort:
        """Inner-join outcomes to profiles on the exact patient ID string. The result may be empty.

        Profiles are selected as in ``select_patient_profiles``, or from all sample types if ``primary_tumor_only``
        is false.
        """
        require_columns(outcomes, "patient", "duration", "event")
        profiles = as_expression(expression).profiles()
        is_primary = (
            is_primary_tumor("sample_barcode") if primary_tumor_only else lit(False)
        )
        flagged = profiles.withColumn(
            "_is_shared", expr("count(1) OVER (PARTITION BY profile_id) > 1")
        )
        matched = outcomes.join(
            _first_profiles_by_sample_type(flagged, (), is_primary).drop(
                "n_candidates"
            ),
            "patient",
        )
        materialized = materialize(
            matched, n_primary="count_if(is_primary)", n_shared="count_if(_is_shared)"
        )
        patients = materialized.frame
        n_patients = materialized.n_rows
        if (
            materialized.measures["n_primary"]
            or not profiles.where(is_primary).isEmpty()
        ):
            patients = patients.where("is_primary")
            n_patients = materialized.measures["n_primary"]
        shared_ids = (
            patients.where("_is_shared").select("profile_id")
            if materialized.measures["n_shared"]
            else None
        )
        return cls(
            patients.drop("is_primary", "_is_shared"),
            n_patients,
            expression,
            shared_ids,
        )

    def where(self, condition: Column | str) -> Cohort:
        patients = self.patients.where(condition)
        return replace(self, patients=patients, n_patients=patients.count())

    @cached_property
    def genes(self) -> tuple[str, ...]:
        """All genes in the expression table, sorted by code point."""
        return as_expression(self.expression).genes()

    @cached_property
    def matrix(self) -> FeatureTable:
        """The materialized patient-by-gene matrix, for screening methods that need individual values."""
        return self.feature_table(self.genes).stored()

    def cells(self, *columns: str) -> DataFrame:
        """Return one row per patient and gene, including the given patient ``columns``."""
        return self.matrix.cells(*columns).drop("position")

    def profile_genes(
        self, rule: FeatureRule = LINEAR_RULE, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the moments and screening result of each gene with a cell in this cohort, optionally per group."""
        expression = as_expression(self.expression)
        compute_moments = partial(part_moments, rule=rule, by=by)
        patients, partial_moments = self.patients, []
        if self.shared_ids is not None:
            ambiguous_profiles = patients.join(
                self.shared_ids, "profile_id", "left_semi"
            ).select(*PROFILE_KEYS, *by)
            candidate_cells = IdSet.of(ambiguous_profiles, "profile_id").thin_out(
                expression.cells(), "profile_id"
            )
            partial_moments.append(
                compute_moments(candidate_cells.join(ambiguous_profiles, PROFILE_KEYS))
            )
            patients = patients.join(self.shared_ids, "profile_id", "left_anti")
        profile_ids = IdSet.of(patients, "profile_id", by, self.n_patients)
        partial_moments += profile_ids.summarize_each(
            expression.cell_parts(), "profile_id", compute_moments
        )
        n_rows = (
            self.patients.groupBy(*by).agg(*aliased_exprs(n_rows="count(1)"))
            if by
            else self.n_patients
        )
        return profile_from_moments(pool_moments(partial_moments, by), n_rows, rule, by)

    def select_genes(self, rule: FeatureRule = LINEAR_RULE) -> DataFrame:
        """Return the genes that ``rule`` selects for this cohort, with their ``feature_rank``."""
        return select_features(self.profile_genes(rule), rule)

    def feature_table(self, genes: Sequence[str] | DataFrame) -> FeatureTable:
        """Build a feature vector for every patient from ``genes``, a list of names or a ranked feature table."""
        names = (
            collect_ranked_names(genes)
            if isinstance(genes, DataFrame)
            else tuple(genes)
        )
        profile_ids = IdSet.of(
            self.patients, "profile_id", most_members=self.n_patients
        )
        joined = self.patients.join(
            as_expression(self.expression).vectors(names, profile_ids),
            PROFILE_KEYS,
            "left",
        )
        features = aliased_exprs(
            features=f"coalesce(features, array_repeat(double(NULL), {len(names)}))"
        )
        return FeatureTable(
            joined.select(*map(quoted, self.patients.columns), *features),
            names,
            "patient",
        )

    def model_matrix(self, rule: FeatureRule = LINEAR_RULE) -> FeatureTable:
        """Return the complete cases for the selected genes. Raises unless both event classes are present."""
        table = self.feature_table(self.select_genes(rule)).complete_cases()
        materialized = materialize(
            table.frame.select("patient", "duration", "event", "features"),
            n_events="sum(event)",
        )
        require_both_classes(
            materialized.n_rows, materialized.measures["n_events"], "the model matrix"
        )
        return table.with_frame(materialized.frame)


def build_cohort(
    outcomes: DataFrame,
    expression: DataFrame | Expression,
    *,
    primary_tumor_only: bool = True,
) -> Cohort:
    """Join per-patient ``outcomes`` with expression data. Raises ``DataValidationError`` if no patient is in both."""
    cohort = Cohort.match(outcomes, expression, primary_tumor_only=primary_tumor_only)
    if not cohort.n_patients:
        raise DataValidationError(
            "No patient is in both the clinical and the expression input."
        )
    return cohort
