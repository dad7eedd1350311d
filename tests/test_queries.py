"""Check analyses with no SQL equivalent against brute-force references, error bounds, or holdout accuracy."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from hazardloom.queries import (
    curves,
    features,
    files,
    files_sql,
    models,
    patients_sql,
    scores,
    splits,
)
from hazardloom.sources.tables import MARKERS
from tests import brute_force
from tests.brute_force import (
    CompleteCases,
    c_index,
    load,
    select_usable_features,
    filter_valid_outcomes,
)
from tests.compare import run_sql


def run(query, spark, data_dir: str) -> pd.DataFrame:
    return query(spark, data_dir).toArrow().to_pandas()


def load_subjects(data_dir: str) -> pd.DataFrame:
    return load(data_dir, "subjects").set_index("subject_id")


def load_patient_genes(data_dir: str) -> tuple[pd.DataFrame, list[str]]:
    cells = run_sql(data_dir, patients_sql.COHORT_CELLS).to_pandas()
    genes = cells.assign(gene_id="g " + cells.gene_id).pivot(
        index="patient", columns="gene_id", values="value"
    )
    return genes.join(cells.groupby("patient")[["duration", "event"]].first()), list(
        genes.columns
    )


def split_by_diagnosis_year(
    subjects: pd.DataFrame,
) -> tuple[CompleteCases, pd.DataFrame, pd.DataFrame]:
    is_early = subjects.diagnosis_year < 2018
    train = subjects[is_early]
    return (
        CompleteCases(train, select_usable_features(train, MARKERS)),
        train,
        subjects[~is_early],
    )


def assert_split_at_median(df: pd.DataFrame, score_col: str) -> None:
    assert (
        df.risk_group.tolist()
        == np.where(df[score_col] >= df[score_col].median(), "high", "low").tolist()
    )


def assert_test_fraction(df: pd.DataFrame, strata_cols: list[str]) -> None:
    for _, stratum in df.groupby(strata_cols, dropna=False):
        assert (stratum.subset == "test").sum() == max(
            1, min(len(stratum) - 1, round(0.3 * len(stratum)))
        )


def test_baseline_concordance_matches_reference_refit(spark, medium_dir):
    result = run(models.train_baseline_models, spark, medium_dir)
    subjects = load_subjects(medium_dir)
    metrics, (cases, train, test) = result.set_index("model"), split_by_diagnosis_year(
        filter_valid_outcomes(subjects)
    )
    coefs, _ = cases.ridge(metrics.selected_penalizer["cox"])
    expected = [
        len(train),
        len(test),
        *(c_index(subset, cases.log_risk(coefs, subset)) for subset in (train, test)),
    ]
    assert metrics.drop(columns="selected_penalizer").loc[
        "cox"
    ].tolist() == pytest.approx(expected)
    assert metrics.test_c_index.min() > metrics.test_c_index["cox"] - 0.02


@pytest.mark.parametrize(
    "query", [models.neural_cox_scores, models.synchronous_neural_scores]
)
def test_neural_model_is_no_worse_than_ridge_on_temporal_holdout(
    spark, medium_dir, query
):
    result = run(query, spark, medium_dir)
    subjects = load_subjects(medium_dir)
    cases, _, test = split_by_diagnosis_year(subjects)
    ridge_risk = cases.log_risk(cases.ridge(0.1)[0], test)
    scored = result.set_index("subject_id")
    valid = filter_valid_outcomes(test)
    assert sorted(scored.index) == sorted(test.index)
    assert (
        c_index(valid, scored.deep_risk_score[valid.index])
        > c_index(valid, ridge_risk[valid.index]) - 0.02
    )
    assert_split_at_median(scored, "deep_risk_score")


def test_holdout_scores_match_reference(spark, odd_dir):
    result = run(models.cox_holdout_scores, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    cases, _, test = split_by_diagnosis_year(subjects)
    scored = result.set_index("subject_id").loc[test.index]
    np.testing.assert_allclose(
        np.log(scored.risk_score), cases.log_risk(cases.ridge(0.1)[0], test), atol=1e-9
    )
    assert scored.n_imputed.tolist() == test[cases.names].isna().sum(axis=1).tolist()
    assert_split_at_median(scored, "risk_score")


def test_unpenalized_coefficients_match_reference(spark, odd_dir):
    result = run(models.cox_summary, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    cases = CompleteCases(subjects, select_usable_features(subjects, MARKERS))
    assert result.feature.tolist() == cases.names and set(result.n_subjects) == {
        len(cases.rows)
    }
    np.testing.assert_allclose(
        result[["coef", "coef_se"]].T, cases.ridge(0.0), rtol=1e-6
    )


def test_top_gene_ridge_coefficients_match_reference(spark, small_dir):
    result = run(models.ridge_cox_genes, spark, small_dir)
    patients, genes = load_patient_genes(small_dir)
    cases = CompleteCases(patients, select_usable_features(patients, genes)[:200])
    assert ("g " + result.gene_id).tolist() == cases.names
    np.testing.assert_allclose(
        result[["coef", "coef_se"]].T, cases.ridge(3.0), rtol=1e-6
    )


@pytest.mark.parametrize("query", [models.elastic_net_cox, models.lasso_cox_path])
def test_sparse_coefficients_are_optimal(spark, small_dir, query):
    result = run(query, spark, small_dir)
    subjects = load_subjects(small_dir)
    cases = CompleteCases(subjects, select_usable_features(subjects, MARKERS))
    l1_ratio = 1.0 if "penalizer" in result else 0.5
    for penalizer, group in result.groupby(
        result.get("penalizer", np.full(len(result), 0.1))
    ):
        cases.assert_optimal(group.set_index("feature").coef, penalizer, l1_ratio)
    assert 0 < result.is_selected.sum() < len(result)


def test_gene_interaction_lasso_is_optimal(spark, medium_dir):
    result = run(models.gene_interaction_lasso, spark, medium_dir).set_index("term")
    patients, genes = load_patient_genes(medium_dir)
    cases = CompleteCases(
        patients, select_usable_features(patients, genes)[: models.N_INTERACTION_GENES]
    )
    z = (
        (cases.rows[cases.names] - cases.mean) / cases.rows[cases.names].std(ddof=0)
    ).rename(columns=lambda n: n[2:])
    terms = z.join(
        pd.DataFrame(
            {
                f"{left} * {right}": z[left] * z[right]
                for left, right in combinations(z, 2)
            }
        )
    )
    assert sorted(result.index) == sorted(terms) and len(result) == 5050
    brute_force.assert_lasso_optimum(terms, cases.rows, result.coef, 0.05)


def test_per_cohort_fits_match_reference(spark, odd_dir):
    result = run(models.cox_by_cohort, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    for cohort, group in subjects.groupby("cohort"):
        cases = CompleteCases(group, select_usable_features(group, MARKERS))
        actual = result[result.cohort == cohort].set_index("feature")
        if cases.rows.event.nunique() < 2:
            assert actual.empty
        else:
            np.testing.assert_allclose(
                actual.loc[cases.names, ["coef", "coef_se"]].T,
                cases.ridge(0.1),
                rtol=1e-6,
            )


def test_leave_one_cohort_out_matches_reference(spark, odd_dir):
    result = run(models.leave_one_cohort_out, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    valid = filter_valid_outcomes(subjects).dropna(subset="cohort")
    assert sorted(result.cohort) == sorted(set(valid.cohort))
    for row in result.itertuples():
        train = valid[valid.cohort != row.cohort]
        holdout = valid[valid.cohort == row.cohort]
        cases = CompleteCases(train, select_usable_features(train, MARKERS))
        expected = c_index(holdout, cases.log_risk(cases.ridge(0.1)[0], holdout))
        assert (row.n_held_out, row.n_fitted) == (len(holdout), len(cases.rows))
        assert (
            row.status == "failed"
            if expected is None
            else row.c_index == pytest.approx(expected)
        )


def test_univariate_gene_fits_match_reference(spark, odd_dir):
    result = run(models.gene_cox_screen, spark, odd_dir)
    patients, genes = load_patient_genes(odd_dir)
    assert sorted("g " + result.gene_id) == sorted(
        select_usable_features(patients, genes)
    )
    for row in result.itertuples():
        cases = CompleteCases(patients, [f"g {row.gene_id}"])
        assert row.n_patients == len(cases.rows)
        np.testing.assert_allclose(
            [[row.coef], [row.coef_se]], cases.ridge(0.0), rtol=1e-6
        )


def test_only_a_few_markers_violate_proportional_hazards(spark, medium_dir):
    result = run(models.proportional_hazards_test, spark, medium_dir)
    subjects = load_subjects(medium_dir)
    assert len(result) == 2 * len(select_usable_features(subjects, MARKERS))
    assert result.p_value.min() < 1e-4 < result.p_value.median()
    assert result.is_violated.tolist() == (result.p_value < 0.05).tolist()


@pytest.mark.parametrize(
    "query", [models.cox_penalizer_search, models.neural_cross_validation]
)
def test_cross_validation_scores_all_subjects_per_candidate_and_repeat(
    spark, small_dir, query
):
    result = run(query, spark, small_dir)
    subjects = load_subjects(small_dir)
    candidate_cols = list(result.columns[: result.columns.get_loc("fold_no")])
    assert set(result.groupby(candidate_cols).n_held_out.sum()) == {
        len(filter_valid_outcomes(subjects))
    }
    assert set(result.status) == {"ok"} and result.c_index.mean() > 0.6


def test_stronger_penalty_selects_fewer_genes(spark, medium_dir):
    result = run(models.lasso_gene_stability, spark, medium_dir)
    assert result.groupby("penalizer").frequency.sum().is_monotonic_decreasing
    assert (result.selection_rate == result.frequency / 15).all()
    assert 0 < result.is_stable.sum() < len(result)


def test_train_test_split_covers_all_subjects(spark, odd_dir):
    result = run(splits.stratified_train_test_split, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    assert sorted(result.subject_id) == sorted(subjects.index)
    assert_test_fraction(result, ["event"])


def test_sites_are_split_independently(spark, odd_dir):
    result = run(splits.split_within_sites, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    assert sorted(result.subject_id) == sorted(
        subjects.groupby("site_id").filter(lambda group: len(group) > 1).index
    )
    for _, group in result.groupby("site_id"):
        assert set(group.stratified) == {
            group.event.value_counts(dropna=False).min() > 1
        }
        assert_test_fraction(
            group, ["event"] if group.stratified.all() else ["site_id"]
        )


def test_holdout_is_split_evenly_into_val_and_test(spark, odd_dir):
    result = run(splits.train_val_test_split, spark, odd_dir)
    for _, stratum in result.groupby("event", dropna=False):
        n_holdout = round(0.3 * len(stratum))
        assert [(stratum.subset == name).sum() for name in ("train", "test")] == [
            len(stratum) - n_holdout,
            round(n_holdout / 2),
        ]


@pytest.mark.parametrize(
    "query", [splits.repeated_stratified_folds, splits.unstratified_folds]
)
def test_folds_have_exact_sizes(spark, odd_dir, query):
    result = run(query, spark, odd_dir)
    subjects = load_subjects(odd_dir)
    assert set(result.subject_id) == set(subjects.index)
    strata_cols = ["repeat_no", "event"]
    for _, stratum in result.reindex(columns=[*strata_cols, "fold_no"]).groupby(
        strata_cols, dropna=False
    ):
        assert np.bincount(stratum.fold_no, minlength=5).tolist() == list(
            map(len, np.array_split(range(len(stratum)), 5))
        )


def test_approx_km_curves_are_within_tolerance(spark, medium_dir):
    result = run(curves.approx_km_curve, spark, medium_dir)
    subjects = load_subjects(medium_dir)
    for cohort, group in filter_valid_outcomes(subjects).groupby("cohort"):
        exact = brute_force.survival_curve(group)
        points = result[result.cohort == cohort].sort_values("duration")
        approx = (
            points.set_index("duration")
            .survival_prob.reindex(exact.index, method="ffill")
            .fillna(1)
        )
        assert (
            len(points) <= 200
            and set(points.n_subjects) == {len(group)}
            and (approx - exact).abs().max() <= 0.01
        )
        assert (
            points.survival_prob.is_monotonic_decreasing
            and points.duration.max() == group.duration.max()
        )


def test_approx_quartiles_have_bounded_rank_error(spark, odd_dir):
    result = run(features.approx_gene_quartiles, spark, odd_dir)
    cells = load(odd_dir, "gene_expression")
    for row in result.itertuples():
        values = cells.expr_value[cells.gene_id == row.gene_id].dropna()
        assert row.n_values == len(values)
        for quantile, estimate in (
            (0.25, row.value_q1),
            (0.5, row.value_median),
            (0.75, row.value_q3),
        ):
            assert estimate in values.to_numpy() if len(values) else np.isnan(estimate)
            assert (values < estimate).sum() <= quantile * len(values) + 1
            assert (values > estimate).sum() <= (1 - quantile) * len(values) + 1


def test_approx_median_has_bounded_rank_error(spark, medium_dir):
    result = run(scores.approx_median_risk_groups, spark, medium_dir)
    for _, group in result.groupby("model"):
        (threshold,) = set(group.threshold)
        max_side_count = max(
            (group.risk_score < threshold).sum(), (group.risk_score > threshold).sum()
        )
        assert max_side_count <= 0.501 * group.risk_score.count() + 1
        assert (group.risk_group == "high").tolist() == (
            group.risk_score >= threshold
        ).tolist()


def test_approx_concordance_is_within_tolerance(spark, medium_dir):
    result = run(scores.approx_concordance, spark, medium_dir)
    cases = filter_valid_outcomes(
        load(medium_dir, "scored_cases").drop_duplicates()
    ).dropna(subset="risk_score")
    expected = [
        [
            model,
            len(group),
            group.event.sum(),
            pytest.approx(c_index(group, group.risk_score), abs=0.005),
        ]
        for model, group in cases.groupby("model")
    ]
    assert result.sort_values("model").to_numpy().tolist() == expected


def test_each_clinical_file_yields_outcomes_or_is_rejected(spark, odd_dir):
    result = run(files.refused_clinical_files, spark, odd_dir)
    clinical_sql = (
        "SELECT study_id, file_name FROM study_files WHERE file_name LIKE 'clinical.%'"
    )
    expected = run_sql(
        odd_dir,
        f"{clinical_sql} EXCEPT SELECT study_id, file_name FROM ({files_sql.FILE_OUTCOMES})",
    )
    assert sorted(result.iloc[:, :2].to_numpy().tolist()) == sorted(
        expected.to_pandas().to_numpy().tolist()
    )
