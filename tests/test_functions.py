"""Tests for column expressions. The malformed values are synthetic."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.sql.functions import expr

from hazardloom.functions import barcodes, codes
from hazardloom.functions.numbers import chi_square_tail_sql, finite_or_null
from hazardloom.functions.sql import array_literal, double_literal, text_literal
from hazardloom.functions.text import to_number
from hazardloom.plans.scratch import create_small_table

TEXT_CASES = {
    "number": (
        to_number,
        {"412.0": 412, "\u00a0-1.2e+03\t": -1200, ".5": 0.5}
        | dict.fromkeys(
            ["30d", "1,204", "NaN", "Infinity", "1e999", "0x10", "١٢", "", None]
        ),
    ),
    "event": (
        codes.encode_event,
        {" Dead ": 1, "0:LIVING": 0, "DEAD": None, "1.0": None, None: None},
    ),
    "stage": (
        codes.encode_stage,
        {"Stage 0": 0, "stage ic": 1, " STAGE IVB": 4, "Stage IVC": None},
    ),
    "strict stage": (
        partial(codes.encode_stage, strict=True),
        {"Stage IIC ": 2, "Stage IC": None, "stage i": None},
    ),
    "gender": (codes.encode_gender, {"MALE": 0, " female": 1, "unknown": None}),
    "grade": (codes.encode_grade, {"G3": 3, "g3": None, "GX": None}),
    "patient": (
        barcodes.patient_from_barcode,
        {"T-A-B-01A": "T-A-B", "T-A-6452": "T-A", "T-01A\n": "T-01A\n"},
    ),
    "strict": (
        partial(barcodes.patient_from_barcode, strict=True),
        {"T-A-64-01": "T-A-64", "T-A-64": "T-A-64"},
    ),
    "vial": (
        partial(barcodes.patient_from_barcode, require_vial=True),
        {"T-01AB": "T", "T-01": "T-01"},
    ),
    "primary": (
        barcodes.is_primary_tumor,
        {"T-01": True, "T-01Z": True, "T-01AB": False, "T-101": False, None: False},
    ),
    "sample": (
        barcodes.is_sample_id,
        {" TCGA-A": True, "TCGA-a": False, "TCGA-": False, None: False},
    ),
    "gene": (
        barcodes.is_gene_id,
        {"ENSG1": True, " A_23": True, "GENE": False, None: False},
    ),
}


@pytest.mark.parametrize(("function", "expected"), TEXT_CASES.values(), ids=TEXT_CASES)
def test_text_functions(spark, function, expected):
    df = create_small_table(spark, [(value,) for value in expected], "`OS.cell` string")
    assert dict(df.select("*", function("OS.cell")).collect()) == expected


def test_finite_or_null_keeps_only_finite_doubles(spark):
    values = [0.1, -5e-324, 1.7976931348623157e308, math.inf, -math.inf, math.nan, None]
    actual = (
        create_small_table(spark, [(value,) for value in values], "x double")
        .select(finite_or_null("x"))
        .collect()
    )
    assert [row[0] for row in actual] == values[:3] + [None] * 4


def test_chi_square_tail_is_accurate_for_extreme_statistics(spark):
    statistics = [0.0, 1e-12, 0.3, 3.841459, 5.999, 6.0, 10.0, 100.0, 1300.0]
    df = create_small_table(
        spark, [(q,) for q in (*statistics, 1400.0, math.inf, None)], "q double"
    )
    actual = [row[0] for row in df.selectExpr(chi_square_tail_sql("q")).collect()]
    assert actual[:-3] == pytest.approx(
        [math.erfc(math.sqrt(q / 2)) for q in statistics], rel=1e-12, abs=0
    )
    assert actual[-3:] == [0, 0, None]


def test_sql_literals_round_trip(spark):
    text = "it's a \\ `name` ${env:HOME}\n"
    doubles = [0.1, None, -1e-300, math.inf]
    longs = [-(2**63), 2**63 - 1]
    literals = [
        text_literal(text),
        double_literal(0.3),
        array_literal(doubles),
        array_literal(longs, "bigint"),
    ]
    actual = spark.range(1).select(*map(expr, [*literals, array_literal([])])).first()
    assert list(actual) == [text, 0.3, doubles, longs, []]
