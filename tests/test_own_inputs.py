"""Tests for jobs on user-supplied files, checked against brute-force results. All patient data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import hazardloom as hl
from hazardloom import cli
from hazardloom.operators.splits import split_within_groups
from tests.brute_force import CompleteCases, c_index, simulate_survival_data


def patients(n_rows: int, seed: int = 0) -> pd.DataFrame:
    pdf = simulate_survival_data(n_rows, [1.0, -0.5, 0.0], seed).rename(
        columns=lambda name: name.replace("x", "gene")
    )
    return pdf.set_index(("TCGA-AA-P" + pdf.pop("id").astype(str)).rename("_PATIENT"))


def write_matrix(pdf: pd.DataFrame, path: Path) -> str:
    pdf.filter(like="gene").rename(index="{}-01A".format).T.rename_axis(
        "symbol"
    ).to_csv(path)
    return str(path)


def assert_ridge_scores(
    pdf: pd.DataFrame, actual: pd.DataFrame, feature_names: list[str], penalizer: float
) -> None:
    train_pdf, test_pdf = (
        pdf.loc[actual.index[actual.subset == name]] for name in ("train", "test")
    )
    cases = CompleteCases(train_pdf, feature_names)
    for subset_pdf in (train_pdf, test_pdf):
        expected = cases.log_risk(cases.ridge(penalizer)[0], subset_pdf)
        np.testing.assert_allclose(
            np.log(actual.risk_score[subset_pdf.index]), expected, atol=1e-7
        )
    assert (
        actual.risk_group.dropna().eq("high").to_dict()
        == (expected >= expected.median()).to_dict()
    )


def write_train_test_files(
    folder: Path,
) -> tuple[pd.DataFrame, pd.DataFrame, list[str]]:
    train_pdf = pd.concat([patients(60), patients(60)[:10]])
    test_pdf = patients(30, seed=1)
    test_pdf = test_pdf.assign(
        gene1=test_pdf.gene1.mask(test_pdf.gene1 > 1), note='no # comment,\n"quoted" '
    )
    train_pdf.assign(age=train_pdf.duration, ward="A").to_csv(
        folder / "train.csv", index=False
    )
    test_pdf.fillna("30d").to_csv(folder / "test.csv")
    return (
        train_pdf,
        test_pdf,
        [str(folder / name) for name in ("train.csv", "test.csv", "out")],
    )


def test_cli_fits_lasso_model_from_user_files(spark, tmp_path):
    *_, (train_path, test_path, output_dir) = write_train_test_files(tmp_path)
    grid_args = ["--penalizers", "0.1", "--fine-penalizers", "0.05"]
    assert (
        cli.main(
            [
                "fit",
                "lasso",
                "--train",
                train_path,
                "--test",
                test_path,
                "--output",
                output_dir,
                *grid_args,
            ]
        )
        == 0
    )
    assert sorted(
        pd.read_parquet(f"{output_dir}/final/lasso_penalizer_search").penalizer
    ) == [0.05, 0.1]


INTERNAL_COLUMNS = (
    "threshold",
    "model",
    "features",
    "log_risk",
    "n_imputed",
    "medians",
)
