"""Check that streaming jobs match their batch equivalents after a restart and a replayed micro-batch."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

import hazardloom as hl
from hazardloom.operators.signatures import Signature
from hazardloom.queries import curves_sql, features_sql, patients_sql
from hazardloom.sources.tables import CLINICAL_FIELDS, table_path
from hazardloom.streaming.expression import GeneProfile, ProfileScores
from hazardloom.streaming.monitors import CurveMonitor
from hazardloom.streaming.outcomes import ClinicalUpsert, SurvivalIntake
from tests.brute_force import load, filter_valid_outcomes
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import write_table


def run_with_crash_recovery(
    spark, data_dir: str, work_dir: Path, job_cls: type, *job_args
):
    """Stream a table in two micro-batches, crashing after the first is written so Spark replays it on restart."""
    table = pq.read_table(table_path(data_dir, job_cls.source_table))
    (work_dir / "landing").mkdir()
    for file_idx in range(2):
        pq.write_table(table[file_idx::2], work_dir / "landing" / f"{file_idx}.parquet")

    class CrashingJob(job_cls):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(spark, work_dir / "job", *job_args).catch_up(
            work_dir / "landing", 1
        )
    job = job_cls(spark, work_dir / "job", *job_args)
    assert not job.result().isEmpty()
    job.catch_up(work_dir / "landing", 1)
    return job


def test_clinical_upsert_matches_batch(spark, odd_dir, tmp_path):
    job = run_with_crash_recovery(spark, odd_dir, tmp_path, ClinicalUpsert)
    assert_same_rows(
        job.result().toArrow(), run_sql(odd_dir, patients_sql.CLINICAL_OUTCOMES)
    )


def test_survival_intake_matches_batch(spark, odd_dir, tmp_path):
    job = run_with_crash_recovery(spark, odd_dir, tmp_path, SurvivalIntake)
    accepted = (
        job.accepted()
        .selectExpr("patient_barcode AS patient", "duration", "event")
        .toArrow()
    )
    assert_same_rows(accepted, run_sql(odd_dir, patients_sql.FIRST_SURVIVAL_OUTCOMES))
    result = job.result().toPandas()
    assert sorted(result.row_no) == sorted(load(odd_dir, "survival").row_no)
    assert (result.verdict == "accepted").sum() == len(accepted)
    conditions = [
        result.patient_barcode.isna(),
        result.duration.isna(),
        result.event.isna(),
        result.verdict == "accepted",
    ]
    expected_verdicts = np.select(
        conditions, ["no_patient", "bad_time", "bad_status", "accepted"], "superseded"
    )
    assert result.verdict.tolist() == expected_verdicts.tolist()
    assert job.quarantine().count() == result.isna().any(axis=1).sum()


def test_gene_profile_matches_batch(spark, odd_dir, tmp_path):
    projection = "*, coalesce(feature_rank <= 3, false) AS is_selected"
    expected = run_sql(
        odd_dir, f"SELECT {projection} FROM ({features_sql.RANKED_GENE_PROFILE})"
    )
    job = run_with_crash_recovery(
        spark, odd_dir, tmp_path, GeneProfile, hl.FeatureRule(max_features=3)
    )
    genes = job.result().withColumnRenamed("feature", "gene_id")
    assert_same_rows(genes.select(*expected.column_names).toArrow(), expected)


def test_profile_scores_match_batch(spark, odd_dir, tmp_path):
    term = "CASE gene_id WHEN 'ENSG0.1' THEN 0.5 * (expr_value - 1) WHEN 'A_signed' THEN 0.25 - expr_value END"
    statement = f"""
        SELECT profile_id, sample_barcode, count(*) FILTER (isfinite({term}))::INT AS n_genes,
               exp(coalesce(sum({term}) FILTER (isfinite({term})), 0)) AS risk_score
        FROM gene_expression WHERE regexp_matches(sample_barcode, '-01[A-Z]?$') GROUP BY ALL"""
    signature = Signature(
        ("ENSG0.1", "A_signed", "nope"), (0.5, -1.0, 9.0), (1.0, 0.25, 9.0)
    )
    scores = run_with_crash_recovery(
        spark, odd_dir, tmp_path, ProfileScores, signature
    ).result()
    assert_same_rows(scores.drop("risk_group").toArrow(), run_sql(odd_dir, statement))
    assert scores.where("(risk_group = 'high') != (risk_score >= 1)").isEmpty()


def test_curve_monitor_matches_batch(spark, odd_dir, tmp_path):
    job = run_with_crash_recovery(spark, odd_dir, tmp_path, CurveMonitor)
    assert_same_rows(job.result().toArrow(), run_sql(odd_dir, curves_sql.COHORT_CURVES))


def test_late_rows_can_update_insert_and_delete_patients(spark, tmp_path):
    def ingest(name: str, *rows: tuple) -> dict:
        null_fields = [None] * (len(CLINICAL_FIELDS) - 1)
        padded_rows = [
            (row_no, "P", patient, "Dead", days, *null_fields)
            for row_no, patient, days in rows
        ]
        write_table(tmp_path / "landing", "clinical", padded_rows, name)
        outcomes_df = ClinicalUpsert(spark, tmp_path / "job").catch_up(
            tmp_path / "landing"
        )
        return dict(outcomes_df.select("patient", "duration").collect())

    assert ingest("first", (11, "A", "10"), (12, "B", "20"), (13, "C", "--")) == {
        "A": 10,
        "B": 20,
    }
    assert ingest("late", (1, "A", "15"), (2, "B", "unreadable"), (30, "C", "5")) == {
        "A": 15,
        "C": 5,
    }


def test_small_batch_writes_only_changed_rows_and_uses_rocksdb_state(
    spark, odd_dir, tmp_path
):
    subjects = filter_valid_outcomes(load(odd_dir, "subjects")).dropna(subset="cohort")
    job = CurveMonitor(spark, tmp_path / "job")
    (tmp_path / "landing").mkdir()
    for name, indices in (
        ("history", subjects.index[1:]),
        ("news", subjects.index[:1]),
    ):
        pq.write_table(
            pq.read_table(table_path(odd_dir, "subjects")).take(list(indices)),
            tmp_path / "landing" / f"{name}.parquet",
        )
        job.catch_up(tmp_path / "landing")
    assert [
        len(pq.read_table(version_dir))
        for version_dir in (tmp_path / "job").glob("*/version=1")
    ] == [1]
    assert any((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


def test_dedup_state_receives_one_row_per_profile(spark, tmp_path):
    key_exprs = (
        "id % 20 AS profile_id",
        "'sample' AS sample_barcode",
        "string(id div 20) AS gene_id",
    )
    cells = spark.range(4000, numPartitions=1).selectExpr(
        *key_exprs, "double(id % 2) AS expr_value"
    )
    cells.write.parquet(str(tmp_path / "landing"))
    job = GeneProfile(spark, tmp_path / "job")
    query = job.start(job.read_stream(tmp_path / "landing"), availableNow=True)
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        20,
        0,
    )
    assert {(row.n_values, row.positive_rate) for row in job.result().collect()} == {
        (20, 0.5)
    }
