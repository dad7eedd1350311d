"""Tests for reading raw files by path. File contents are synthetic and deliberately malformed in places."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

import hazardloom as hl
from hazardloom.plans import sizing
from hazardloom.sources.delimited import read_lines
from hazardloom.sources.matrices import read_matrices
from hazardloom.sources.tables import deduplicate_column_names

SURVIVAL_CSV = "_PATIENT,OS,OS.time\nTCGA-A,1,10\nTCGA-B,0,20\n"
GENE_ROWS_CSV = "id,TCGA-A-11A,TCGA-A-01A,TCGA-B-01A\ngene1,2,1,3\ngene2,5,junk,6\n"
SAMPLE_ROWS_CSV = "id,gene1,gene2\nTCGA-A-11A,2,5\nTCGA-A-01A,1,junk\nTCGA-B-01A,3,6\n"


def write(folder: Path, name: str, text: str) -> str:
    path = folder / "a study (1)" / name
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    return str(path)


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = read_lines(
        session,
        write(
            tmp_path, "numbers.txt", "".join(f"{number}\n" for number in range(1, 2001))
        ),
    )
    assert sorted(lines_df.selectExpr("line_no", "int(line_text)").collect()) == [
        (n, n) for n in range(1, 2001)
    ]


def test_matrix_and_transpose_yield_same_cells(spark, tmp_path):
    paths = [
        write(tmp_path, "down.csv", GENE_ROWS_CSV),
        write(tmp_path, "across.csv", SAMPLE_ROWS_CSV),
    ]
    cells = read_matrices(spark, paths).values().collect()
    gene_major, sample_major = (
        sorted(row[1:] for row in cells if row.file_path.endswith(Path(path).name))
        for path in paths
    )
    assert gene_major == sample_major
    assert gene_major[2:4] == [
        (2, 1, "TCGA-A-01A", "gene1", 1.0, "TCGA-A"),
        (2, 2, "TCGA-A-01A", "gene2", None, "TCGA-A"),
    ]


def test_line_numbering_skips_comments_and_blank_lines_without_shuffle(
    any_spark, tmp_path
):
    lines = [
        f"gene{number},{number}\n"
        + "# note\n" * (number % 7 == 0)
        + "\n\r\n" * (number % 5 == 0)
        for number in range(1, 200)
    ]
    cells_df = read_matrices(
        any_spark,
        write(tmp_path, "gaps.csv", "# first\nid,TCGA-A-01A\n\n" + "".join(lines)),
    ).values()
    assert (
        "Exchange hash" not in cells_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(cells_df.select("gene_pos", "expr_value").collect()) == [
        (number, number) for number in range(1, 200)
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [-1, 1 << 20], ids=["shuffled", "broadcast"]
)
def test_line_numbering_is_independent_of_blank_line_spacing(
    spark, tmp_path, broadcast_bytes
):
    session = spark.newSession()
    session.conf.set(sizing.MAX_BROADCAST_BYTES, broadcast_bytes)
    lines = ["id,TCGA-A-01A", *(f"gene{number},{number}" for number in range(1, 131))]
    paths = [
        write(tmp_path, f"every{gap}.csv", ("\n" * gap).join(lines))
        for gap in (1, 2, 63, 64, 200)
    ]
    cells = (
        read_matrices(session, paths)
        .values()
        .select("gene_pos", "expr_value")
        .collect()
    )
    assert sorted(cells) == [
        (number, number) for number in range(1, 131) for _ in paths
    ]


def test_deduplicate_column_names_is_case_insensitive():
    assert deduplicate_column_names(["a", "A", "a.1", ""]) == [
        "a",
        "A.1",
        "a.1.1",
        ".1",
    ]
