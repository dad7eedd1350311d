"""Tests for splittable CSV, very wide tables, and user-defined columns. All sample data is synthetic."""

from __future__ import annotations

import csv
import io
import random
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import hazardloom as hl
from hazardloom import cli
from hazardloom.plans import sizing
from hazardloom.sources.records import read_records
from hazardloom.sources.wide import ROW_ID_COLUMN, TextTable, open_table
from tests.brute_force import assert_lasso_optimum, simulate_survival_data
from tests.spark_jobs import recorded_jobs

COLLIDING_COLUMNS = [
    "model",
    "features",
    "threshold",
    "log_risk",
    "n_imputed",
    "subset",
    "fields",
]


def read_text_table(table_dir: str) -> pd.DataFrame:
    texts = (part.read_bytes().decode() for part in Path(table_dir).glob("part-*"))
    parts = [
        list(csv.reader(io.StringIO(text, newline=""), delimiter="\t"))
        for text in texts
    ]
    assert len({tuple(header) for header, *_ in parts}) == 1
    return pd.DataFrame(
        [row for _, *rows in parts for row in rows], columns=parts[0][0]
    )


def samples(n_rows: int, n_genes: int) -> pd.DataFrame:
    """Generate samples with three informative, high-variance genes; the rest are noise with a few missing values."""
    df = simulate_survival_data(n_rows, [1.0, -0.5, 0.3])
    noise = np.random.default_rng(1).normal(0, 0.1, (n_rows, n_genes - 3)).round(4)
    noise[::7, ::50] = np.nan
    df.loc[::11, "x1"] = np.nan
    text_columns = {
        name: [f'{name}, "{i}"\n' for i in range(n_rows)] for name in COLLIDING_COLUMNS
    }
    return pd.concat(
        [df.assign(**text_columns), pd.DataFrame(noise).add_prefix("g.")], axis=1
    )


def test_csv_with_quoted_newlines_is_read_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    tokens = ["a", "é", ",", '"', "\n", "\r\n", '""', "\n\n", "1,2,3\n"]
    rows = [
        [str(i), *("".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2))]
        for i in range(300)
    ]
    rows[150][1] = "spans,many,splits\n" * 100
    with open(tmp_path / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["a\nb", "b", "c"], *rows])
        file.write('300,5" tall,"x\ny"\n301,short')
    with recorded_jobs(session) as jobs:
        table = TextTable.read(session, [tmp_path / "a.csv"])
    assert table.names == ("a\nb", "b", "c") and jobs.most_tasks > 20
    expected = [*rows, ["300", '5" tall', "x\ny"], ["301", "short", ""]]
    assert [row.fields for row in sorted(table.rows.collect())] == expected


def test_rejects_unclosed_quotes_and_mismatched_headers(spark, tmp_path):
    for name, text in (
        ("a", 'x,y\n1,"open\n2,3\n'),
        ("b", "x,y\n1,2\n"),
        ("c", "x,z\n1,2\n"),
    ):
        (tmp_path / f"{name}.csv").write_text(text)
    with pytest.raises(hl.DataValidationError, match="a.csv: unclosed_quote"):
        read_records(spark, [str(tmp_path)])
    with pytest.raises(hl.DataValidationError, match="same header"):
        TextTable.read(spark, [tmp_path / "b.csv", tmp_path / "c.csv"])


@pytest.mark.parametrize("form", ["table.tsv", "table.parquet", "frame"])
def test_all_input_formats_yield_same_cells_vectors_and_rows(spark, tmp_path, form):
    df = pd.DataFrame(
        {
            "id": [7, 8],
            "a": [0.1, np.inf],
            "b.c": ["1e3", "30d"],
            "d": [1, 2],
            "e": [None, 2.5],
        }
    )
    session = spark.newSession()
    session.conf.set(sizing.MAX_PANEL_COLUMNS, "2")
    df.to_csv(tmp_path / "table.tsv", sep="\t", index=False)
    df.to_parquet(tmp_path / "table.parquet")
    table = open_table(
        session,
        session.createDataFrame(df) if form == "frame" else str(tmp_path / form),
    )
    names = ["e", "b.c", "a", "d"]
    expected = [[None, 1000, 0.1, 1], [2.5, None, None, 2]]
    assert [
        (int(row.key), row.features)
        for row in table.select(names, key="id").orderBy(ROW_ID_COLUMN).collect()
    ] == [
        (7, expected[0]),
        (8, expected[1]),
    ]
    cells = {
        (int(row.key), row.feature): row.value
        for row in table.cells(names, key="id").collect()
    }
    assert cells == {
        (7 + i, name): values[j]
        for i, values in enumerate(expected)
        for j, name in enumerate(names)
    }
    table.as_text().write(str(tmp_path / "copy"))
    assert sorted(read_text_table(tmp_path / "copy")["b.c"]) == ["1e3", "30d"]


def test_compact_file_reads_match_column_panel_scans(spark, tmp_path):
    arrays = {
        "double": pa.array([1e-7, np.nan, None, -np.inf, 1e21]),
        "float": pa.array([0.1, None, 3, np.inf, -0.0], pa.float32()),
        "count": pa.array([0, 1, None, 2**32 - 1, 7], pa.uint32()),
        "flag": pa.array([True, None, False, True, True]),
        "text": pa.array([" 1e3 ", "30d", None, "", "é"]).dictionary_encode(),
        "exact": pa.array([Decimal("1.50")] * 5),
    }
    full_table = pa.table(
        {
            f"{name}.{i}": array[:: 1 - 2 * i]
            for name, array in arrays.items()
            for i in range(2)
        }
    )
    partial_table = full_table.drop_columns(
        ["double.0", "flag.0", "flag.1"]
    ).rename_columns({"count.1": "COUNT.1"})
    for batch_id, batch_table in enumerate([full_table, full_table[:0], partial_table]):
        (partition_dir := tmp_path / "a table" / f"batch={batch_id}").mkdir(
            parents=True
        )
        pq.write_table(batch_table, partition_dir / "rows.parquet", row_group_size=2)

    def collect_outputs(max_compact_bytes: int) -> list[list]:
        session = spark.newSession()
        session.conf.set(sizing.MAX_PANEL_COLUMNS, "2")
        session.conf.set(sizing.MAX_COMPACT_FILE_BYTES, str(max_compact_bytes))
        table = open_table(session, str(tmp_path / "a table"))
        assert (table.compact is not None) == (max_compact_bytes > 0)
        vectors = [
            table.select(table.names, **kwargs)
            for kwargs in ({}, {"key": "text.0"}, {"key": "batch"})
        ]
        cells = [
            row for part in table.cell_parts(table.names) for row in part.collect()
        ]
        return [
            sorted(cells),
            *(
                df.orderBy(ROW_ID_COLUMN).collect()
                for df in (*vectors, table.as_text().rows)
            ),
        ]

    actual = collect_outputs(1 << 20)
    assert actual == collect_outputs(0) and [len(rows) for rows in actual] == [
        130,
        10,
        10,
        10,
        10,
    ]


@pytest.mark.parametrize(("n_rows", "panel_columns"), [(3, 2), (3, 100), (0, 2)])
def test_handles_empty_dataframes_and_internal_column_name_collisions(
    spark, n_rows, panel_columns
):
    session = spark.newSession()
    names = ("_metadata", "_row", "_file", "_first", "_packed", "content")
    session.conf.set(sizing.MAX_PANEL_COLUMNS, str(panel_columns))
    df = session.range(n_rows).selectExpr(
        *(f"id + {i} AS {name}" for i, name in enumerate(names))
    )
    table = open_table(session, df).as_text()
    expected = [[str(row + i) for i in range(len(names))] for row in range(n_rows)]
    assert (
        table.names == names
        and [row.fields for row in table.rows.orderBy(ROW_ID_COLUMN).collect()]
        == expected
    )


def test_dataframe_input_preserves_row_order_and_is_packed_in_parallel(spark):
    session = spark.newSession()
    session.conf.set(sizing.MAX_PANEL_COLUMNS, "2")
    df = session.range(600, numPartitions=12).selectExpr(
        *(f"id + {i} AS g{i}" for i in range(5))
    )
    table = open_table(session, df)
    with recorded_jobs(session) as jobs:
        cells = sorted(table.cells(table.names).collect())
    assert [row.value for row in cells] == [
        row + i for row in range(600) for i in range(5)
    ] and jobs.most_tasks > 1


def test_lasso_selects_from_all_genes_in_wide_table(spark, tmp_path):
    df = simulate_survival_data(150, [1.5, -1.0, *[0.0] * 2998]).round(4)
    df.to_csv(tmp_path / "table.csv", index=False)
    path_args = ["--table", str(tmp_path / "table.csv"), "--output", str(tmp_path)]
    assert (
        cli.main(
            [
                "wide",
                *path_args,
                "--penalizer",
                "0.2",
                "--l1-ratio",
                "1",
                "--max-features",
                "0",
            ]
        )
        == 0
    )
    coefs = (
        pd.read_parquet(tmp_path / "final" / "cox_hazard_ratios")
        .set_index("feature")
        .coef
    )
    train = df.loc[read_text_table(tmp_path / "process" / "train").id.astype(int)]
    assert_lasso_optimum(train.filter(like="x"), train, coefs, 0.2)
    assert len(coefs) == 3000 and coefs.idxmax() == "x0"
    scored = read_text_table(tmp_path / "final" / "cox_test_scored")
    expected = (
        df.loc[scored.id.astype(int), coefs.index] - train[coefs.index].mean()
    ) @ coefs
    np.testing.assert_allclose(
        np.log(scored.risk_score.astype(float)), expected, atol=1e-7
    )
