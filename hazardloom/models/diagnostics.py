"""Test the proportional-hazards assumption with scaled Schoenfeld residuals (Grambsch and Therneau, 1994)."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazardloom.functions.numbers import chi_square_tail_sql
from hazardloom.functions.sql import double_literal, aliased_exprs
from hazardloom.models.cox import CoxModel
from hazardloom.models.cox_fitting import EvaluationRequest, evaluate_likelihood
from hazardloom.operators.clinical import filter_valid_outcomes
from hazardloom.operators.features import FeatureTable
from hazardloom.operators.kaplan_meier import kaplan_meier
from hazardloom.plans.blocks import Blocks, select_block_columns
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.ordered import OrderedRows
from hazardloom.plans.scratch import materialize, create_small_table

# "rank" is an event's average rank among all events; "km" is the Kaplan-Meier cumulative event probability.
_TIME_TRANSFORMS = {"rank": "_events - (n_events - 1) / 2", "km": "1 - survival_prob"}


def proportional_hazards_test(
    model: CoxModel, table: FeatureTable, alpha: float = 0.05
) -> DataFrame:
    """Test for a time-varying effect per feature and ``time_transform``. ``table`` must be the training table.

    The test needs only the sum of residuals weighted by centred time. This equals the event-weighted gradient of the
    log-likelihood, so one extra evaluation computes it without materializing any residuals.
    """
    fit = model.result
    training_table = table.select(model.required_features).complete_cases()
    valid_df = filter_valid_outcomes(training_table.frame).select(
        table.key, "duration", "event", "features"
    )
    km_df = (
        OrderedRows.of(kaplan_meier(valid_df).where("n_events > 0"), (), "duration")
        .accumulate(_events="n_events")
        .frame
    )
    power_sums = {
        f"{name}_{k}": f"sum(n_events * pow({name}, {k}))"
        for name in _TIME_TRANSFORMS
        for k in (1, 2)
    }
    times = materialize(
        km_df.select("duration", "n_events", *aliased_exprs(**_TIME_TRANSFORMS)),
        **power_sums,
    )
    n_events = fit.design.n_events
    means = {name: times.measures[f"{name}_1"] / n_events for name in _TIME_TRANSFORMS}

    centred_sql = ", ".join(
        f"{name} - {double_literal(mean)}" for name, mean in means.items()
    )
    weighted_df = select_block_columns(
        join_lookup(valid_df, times, ["duration"], "left"),
        table.key,
        f"array({centred_sql})",
    )
    design = replace(fit.design, screened=np.arange(len(training_table.names)))
    with Blocks.by_time(weighted_df, len(training_table.names)) as blocks:
        points = np.tile(fit.standardized, (len(means), 1))
        (sums,) = evaluate_likelihood(
            blocks,
            [EvaluationRequest(design, points, with_information=False, weighted=True)],
        )

    results = []
    for (name, mean), residuals in zip(means.items(), sums.gradient, strict=True):
        sum_of_squares = times.measures[f"{name}_2"] - n_events * mean**2
        numerators = np.zeros(len(residuals))
        with np.errstate(invalid="ignore"):
            scaled_residuals = fit.covariance @ residuals[fit.estimated]
            numerators[fit.estimated] = (
                n_events * scaled_residuals**2 / fit.covariance.diagonal()
            )
        for feature, numerator, std_error in zip(
            model.features, numerators.tolist(), fit.standard_errors, strict=True
        ):
            results.append(
                (
                    feature,
                    name,
                    (
                        numerator / sum_of_squares
                        if std_error and times.n_rows > 1
                        else None
                    ),
                )
            )
    results_df = create_small_table(
        valid_df.sparkSession,
        results,
        "feature string, time_transform string, chi2 double",
    )
    return results_df.withColumn(
        "p_value", expr(chi_square_tail_sql("chi2"))
    ).withColumn(
        "is_violated", expr(f"coalesce(p_value < {double_literal(alpha)}, false)")
    )
