"""Tests for building cohorts and feature vectors from clinical and gene expression data."""

from __future__ import annotations

import math

import numpy as np
import pytest

import hazardloom as hl
from hazardloom.kernels.block import RowFilter
from hazardloom.models.base import screen_features
from hazardloom.operators import screening
from hazardloom.operators.features import (
    assemble_vectors,
    feature_medians,
    impute_medians,
    collect_ranked_names,
)
from hazardloom.plans import sizing
from hazardloom.plans.blocks import Blocks, select_block_columns
from hazardloom.plans.scratch import create_small_table
from hazardloom.queries.inputs import load_subject_markers
from hazardloom.sources.tables import SCHEMAS


def make_clinical_export(spark, header: str, *rows: tuple):
    schema = "row_no int, " + ", ".join(f"`{name}` string" for name in header.split())
    return create_small_table(
        spark, [(row_no, *row) for row_no, row in enumerate(rows)], schema
    )


def expression(spark, *barcodes: str):
    rows = [
        (profile_id, barcode, "gene1", float(profile_id))
        for profile_id, barcode in enumerate(barcodes, 1)
    ]
    return create_small_table(spark, rows, SCHEMAS["gene_expression"])


def outcomes(spark):
    rows = [
        ("TCGA-A", "junk", "0"),
        ("TCGA-A", "10", "1"),
        ("TCGA-A", "99", "0"),
        ("TCGA-B", "20", "0"),
    ]
    return hl.patient_outcomes(
        make_clinical_export(spark, "_PATIENT OS.time OS", *rows)
    )


def test_normalize_survival_preserves_other_columns(spark):
    export_df = make_clinical_export(
        spark,
        "sample time status gene1",
        ("A", "10", "Dead", "1.2"),
        ("B", "20", "?", "3.4"),
    )
    normalized_df = hl.normalize_survival(export_df, "time", "status")
    assert [row.asDict() for row in normalized_df.collect()] == [
        {"row_no": 0, "sample": "A", "gene1": "1.2", "duration": 10, "event": 1}
    ]


def test_sample_level_portal_export_uses_primary_tumor_rows(spark):
    header = "sample vital_status.demographic days_to_death.demographic days_to_last_follow_up.diagnoses"
    rows = [
        ("P-11A", "Alive", "", "1"),
        ("P-01A", "'--", "7", "5"),
        ("Q-01", "?", "--", "9"),
        ("R-11", "1", "3", ""),
    ]
    outcomes_df = hl.patient_outcomes(
        make_clinical_export(spark, header, *rows)
    ).select("patient", "duration", "event")
    assert sorted(outcomes_df.collect()) == [("P", 7, 1), ("Q", 9, 0)]


@pytest.mark.parametrize(
    ("operator", "header", "row", "message"),
    [
        (
            hl.normalize_clinical,
            "vital_status",
            ("Dead",),
            "Missing column: submitter_id",
        ),
        (hl.normalize_clinical, "submitter_id", ("A",), "Missing column: vital_status"),
        (
            hl.normalize_clinical,
            "submitter_id vital_status",
            ("A", "Dead"),
            "No usable rows",
        ),
        (
            hl.normalize_clinical,
            "submitter_id vital_status days_to_death",
            ("A", "Dead", "5"),
            "one event class",
        ),
        (hl.patient_outcomes, "patient_barcode os", ("A", "1"), "Missing column"),
        (
            hl.patient_outcomes,
            "patient_barcode os os_time",
            ("A", "1.0", "5"),
            "No row",
        ),
    ],
)
def test_rejects_invalid_exports(spark, operator, header, row, message):
    with pytest.raises(hl.DataValidationError, match=message):
        operator(make_clinical_export(spark, header, row))


@pytest.mark.parametrize(
    ("barcodes", "options", "expected"),
    [
        (
            ("TCGA-A-11A", "TCGA-A-01B", "TCGA-A-01A", "TCGA-B-11A"),
            {},
            [("TCGA-A", 10, [2])],
        ),
        (
            ("TCGA-A-11A", "TCGA-A-01B"),
            {"primary_tumor_only": False},
            [("TCGA-A", 10, [1])],
        ),
        (("TCGA-A-11A", "TCGA-B"), {}, [("TCGA-A", 10, [1]), ("TCGA-B", 20, [2])]),
    ],
    ids=["first primary tumour", "all sample types", "no primary tumour at all"],
)
def test_selects_one_profile_per_patient(spark, barcodes, options, expected):
    cohort = hl.build_cohort(outcomes(spark), expression(spark, *barcodes), **options)
    assert cohort.n_patients == len(expected)
    assert (
        sorted(
            cohort.feature_table(["gene1"])
            .frame.select("patient", "duration", "features")
            .collect()
        )
        == expected
    )


def test_rejects_cohorts_without_patients_or_usable_genes(spark):
    with pytest.raises(hl.DataValidationError, match="No patient is in both"):
        hl.build_cohort(outcomes(spark), expression(spark, "TCGA-A-11A", "TCGA-Z-01A"))
    with pytest.raises(hl.DataValidationError, match="No usable feature"):
        hl.build_cohort(outcomes(spark), expression(spark, "TCGA-A-01A")).model_matrix()


def test_assemble_vectors_fills_missing_positions_with_nulls(spark):
    cells_df = create_small_table(
        spark,
        [(1, 39, 2.0), (1, 0, 1.0), (2, 20, 3.0)],
        "id int, position int, value double",
    )
    vectors = dict(assemble_vectors(cells_df, ["id"], 40).collect())
    assert vectors == {
        1: [1.0, *[None] * 38, 2.0],
        2: [*[None] * 20, 3.0, *[None] * 19],
    }


def test_identifiers_covariates_and_excluded_columns_are_not_features(spark):
    schema = "id int, time int, died int, age int, `g.1` string, g2 double, site int"
    wide_df = create_small_table(spark, [(1, 5, 1, 60, "1.5", math.nan, 3)], schema)
    table = hl.FeatureTable.from_columns(
        wide_df, "id", exclude=["site"], duration="time", event="died"
    )
    assert table.names == ("g.1", "g2")
    expected = {
        "id": 1,
        "duration": 5,
        "event": 1,
        "age": 60,
        "site": 3,
        "g.1": 1.5,
        "g2": None,
    }
    assert table.to_columns().first().asDict() == expected


def test_imputes_missing_values_with_training_medians(spark):
    wide_df = create_small_table(
        spark, [(1, 1.0), (2, 2.0), (3, 100.0), (4, None)], "id int, x double"
    )
    table = hl.FeatureTable.from_columns(wide_df, "id")
    imputed = impute_medians(
        table.where("id > 2"), medians=feature_medians(table.where("id <= 2"))
    )
    assert sorted(imputed.frame.collect()) == [(3, [100], 0), (4, [1.5], 1)]


@pytest.mark.parametrize(
    "rule",
    [
        hl.FeatureRule(),
        screening.NEURAL_RULE,
        hl.FeatureRule(4, 0.0, 0.55, log_transform=True, pseudo_count=0.25),
    ],
    ids=["linear", "neural", "unusual"],
)
def test_block_feature_screening_matches_dataframe_screening(spark, odd_dir, rule):
    table = load_subject_markers(spark, odd_dir)
    profile = screening.profile_features(table.cells(), table.frame.count(), rule)
    with Blocks.by_time(
        select_block_columns(table.frame, table.key), len(table.names)
    ) as blocks:
        [(columns, _)] = screen_features(blocks, [RowFilter()], table.names, rule)
    assert tuple(np.array(table.names)[columns]) == collect_ranked_names(
        screening.top_features(profile, rule)
    )


def get_first_stage_plan(df) -> str:
    """Return the part of the physical plan between the gene expression scan and the first shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("gene_id:string") == 1
    return plan[: plan.index("gene_id:string")].rpartition("Exchange hashpartitioning")[
        2
    ]


@pytest.mark.parametrize(
    "limit", [1 << 20, 2000, 0], ids=["one pass", "passes over ranges", "shuffle"]
)
def test_gene_moments_include_only_cohort_profiles(spark, limit):
    session = spark.newSession()
    rng = np.random.default_rng(0)
    session.conf.set(sizing.MAX_FILTER_BYTES, str(limit))
    profile_ids = [-(2**63), -65, -1, *range(0, 4000, 41), 2**63 - 1]
    values = rng.exponential(size=(len(profile_ids), 2))
    values[5, 1] = -1
    expression_rows = [
        (profile_id, f"TCGA-P{i}-01A", f"g{gene}", values[i, gene])
        for i, profile_id in enumerate(profile_ids)
        for gene in (0, 1)
    ]
    # Reuse two profile IDs for a sample outside the cohort.
    expression_rows += [
        (profile_ids[i], "TCGA-OTHER-01A", gene, 99.0)
        for i in (1, 4)
        for gene in ("g0", "g2")
    ]
    cohort_indices = [i for i in range(len(profile_ids)) if i % 3]
    outcome_rows = [
        (f"TCGA-P{i}", 1.0, 1, "a" if i % 2 else None) for i in cohort_indices
    ]
    cohort = hl.build_cohort(
        create_small_table(
            session,
            outcome_rows,
            "patient string, duration double, event int, ward string",
        ),
        create_small_table(
            session,
            expression_rows,
            "profile_id bigint, sample_barcode string, gene_id string, expr_value double",
        ),
    )
    gene_stats = cohort.profile_genes(screening.NEURAL_RULE, ["ward"]).collect()
    assert len(gene_stats) == 4
    for row in gene_stats:
        group_values = values[
            [i for i in cohort_indices if i % 2 == (row.ward == "a")],
            int(row.feature[1]),
        ]
        variance = np.var(
            group_values if group_values.min() < 0 else np.log2(group_values + 1),
            ddof=1,
        )
        assert (row.n_values, row.n_missing) == (len(group_values), 0)
        assert (row.mean_value, row.sample_variance) == pytest.approx(
            (group_values.mean(), variance)
        )
