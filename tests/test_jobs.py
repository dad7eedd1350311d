"""Tests for job outputs and rerun behavior. All patient data is synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest

import hazardloom as hl
from hazardloom import cli
from hazardloom.jobs.deliveries import FirstRecordTable
from hazardloom.operators.signatures import score_profiles
from hazardloom.plans.scratch import create_small_table
from hazardloom.sources.tables import read_table
from hazardloom.sources.versioned import VersionedTable, merge_latest_by_key
from tests.compare import assert_same_rows


def read_csv(folder: Path, **options) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file, **options) for part_file in folder.glob("*.csv")
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [("summary", "no model summary"), ("report", "no scored table")],
)
def test_commands_report_missing_inputs(spark, tmp_path, capsys, command, message):
    assert cli.main([command, "--output", str(tmp_path)]) == 1
    assert message in capsys.readouterr().err


def test_enhance_omits_covariates_missing_from_portal_export(spark, tmp_path):
    clinical_path = tmp_path / "clinical.tsv"
    survival_path = tmp_path / "survival.tsv"
    clinical_path.write_text(
        "cases.submitter_id\tdemographic.gender\nP\tmale\nP\tfemale\nQ\t'--\n"
    )
    survival_path.write_text("sample\tOS\nP-01A\t1\nQ-01A\t0\nQ-01\t0\n")
    assert (
        cli.main(
            [
                "enhance",
                f"--clinical={clinical_path}",
                f"--survival={survival_path}",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    samples_pdf = read_csv(tmp_path / "enhanced", sep="\t")
    assert list(samples_pdf) == [
        "row_no",
        "sample",
        "OS",
        "patient_id",
        "gender",
        "gender_num",
    ]
    assert pd.read_parquet(tmp_path / "missing_rates").to_numpy().tolist() == [
        ["gender_num", 2, 1, 0.5]
    ]


def test_delivery_merge_is_atomic_and_idempotent(spark, odd_dir, tmp_path):
    clinical_df = read_table(spark, odd_dir, "clinical")
    table = FirstRecordTable(spark, str(tmp_path))
    early_df = clinical_df.where("row_no > 400")
    late_df = clinical_df.where("row_no <= 400")
    assert table.merge("2022/first-half", early_df)
    snapshot = table.read().toArrow()
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            "late",
            late_df.selectExpr(
                "* EXCEPT (gender)", "string(raise_error('disk full')) AS gender"
            ),
        )
    assert not FirstRecordTable(spark, str(tmp_path)).merge("2022/first-half", early_df)
    assert_same_rows(table.read().toArrow(), snapshot)
    assert table.merge("late", late_df) and table.read().count() > len(snapshot)


def test_compaction_preserves_rows_and_marks_old_versions_obsolete(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), merge_latest_by_key(["key"]), compact_every=2
    )
    for version in range(4):
        assert table.commit(
            create_small_table(
                spark, [(None, version), (version, version)], "key int, value int"
            ),
            version,
        )
    assert not table.commit(
        create_small_table(spark, [(0, 99)], "key int, value int"), 3
    )
    assert dict(table.read().collect()) == {None: 3, 0: 0, 1: 1, 2: 2, 3: 3}
    assert [Path(folder).name for folder in table.obsolete_folders()] == [
        "version=0",
        "version=1",
    ]
