"""Report patient attrition at each stage between the clinical export and the model matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazardloom.functions.sql import aliased_exprs
from hazardloom.operators.clinical import derive_outcomes, extract_outcome_fields
from hazardloom.operators.cohort import Cohort
from hazardloom.operators.layouts import detect_wide_layout
from hazardloom.operators.screening import LINEAR_RULE, FeatureRule, top_features
from hazardloom.plans.scratch import materialize


def cohort_attrition(
    clinical: DataFrame, expression: DataFrame, rule: FeatureRule = LINEAR_RULE
) -> DataFrame:
    """Count patients per project after each successive filter: has an outcome, a profile, all selected genes, an event.

    An empty cohort does not raise an error, since the report must show when a project or export loses every patient.
    """
    fields_df = extract_outcome_fields(clinical, n_records="count(1)")
    patients_df = materialize(
        derive_outcomes(fields_df, detect_wide_layout(clinical.columns))
    ).frame
    cohort = Cohort.match(patients_df.where("duration IS NOT NULL"), expression)
    table = cohort.feature_table(top_features(cohort.profile_genes(rule), rule))
    is_complete = "size(features) > 0 AND forall(features, value -> value IS NOT NULL) AS is_complete"
    return (
        patients_df.join(
            table.frame.selectExpr("patient", "profile_id", is_complete),
            "patient",
            "left",
        )
        .groupBy("project_id")
        .agg(
            *aliased_exprs(
                n_records="sum(n_records)",
                n_patients="count(1)",
                n_with_outcome="count(duration)",
                n_with_profile="count(profile_id)",
                n_complete="count_if(is_complete)",
                n_events="count_if(is_complete AND event = 1)",
            )
        )
    )
