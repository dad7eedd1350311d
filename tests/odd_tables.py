"""Generators for small edge-case test tables. All values, including the deliberately corrupted text, are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from hazardloom.sources.tables import SCHEMAS

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

_ARROW_TYPES = {
    "bigint": "int64",
    "int": "int32",
    "boolean": "bool",
    "timestamp_ntz": "timestamp[us]",
}
_MISSING_PLACEHOLDERS = [None, "", "'--", "--"]
_INVALID_NUMBERS = [
    "30d",
    "1,204",
    "NaN",
    "Infinity",
    "0x10",
    "1e999",
    "١٢",
    "1 2",
    " -- ",
    "5f",
]
_VALID_NUMBERS = [
    "0",
    "-0",
    "-5",
    "+7",
    "412.0",
    "1.2e+03",
    " 90\t",
    "\u00a0365\u3000",
    "12.",
    ".5",
    "365\n",
]
_STATUSES = [
    "Alive",
    "Dead",
    " Dead\u00a0",
    "alive",
    "0",
    "1",
    "1:DECEASED",
    "LWT",
    "DEAD",
    "1.0",
    "Unknown",
]
_STAGES = [
    "Stage 0",
    "Stage I",
    "Stage IC",
    "stage iia",
    " STAGE IIIB ",
    "Stage IV",
    "Stage IVC",
    "Stage X",
]
_PATIENTS = [f"TCGA-OD-P{number}" for number in range(60)]
_PATIENTS += ["tcga-od-p1", " TCGA-OD-P2", "TCGA-OD", 'a,"b"\nc', "😀", "￮"]
_GENES = [f"ENSG{number}.1" for number in range(6)] + [
    "ensg0.1",
    "duration",
    "it's `odd`",
    "A_signed",
    "twin",
]


def write_table(
    directory: Path, name: str, rows: list, file_name: str | None = None
) -> None:
    """Write rows to a single Parquet file. Each row's values must follow the column order of the table's schema."""
    fields = (field_ddl.split() for field_ddl in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [
            (column, pa.type_for_alias(_ARROW_TYPES.get(dtype, dtype)))
            for column, dtype in fields
        ]
    )
    directory.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        directory / f"{file_name or name}.parquet",
    )


def _maybe_replace(
    random: Random, value: object, replacements: list | tuple, rate: float = 0.1
) -> object:
    return random.choice(replacements) if random.random() < rate else value


def _random_days(random: Random) -> str | None:
    return random.choice(
        [
            str(random.randrange(2000)),
            random.choice(_VALID_NUMBERS),
            random.choice(_INVALID_NUMBERS + _MISSING_PLACEHOLDERS * 3),
        ]
    )


def _clinical(random: Random) -> Iterator[tuple]:
    patients = _PATIENTS * 2 + [_PATIENTS[0]] * 70 + _MISSING_PLACEHOLDERS
    for row_no, patient in zip(
        random.sample(range(-5, 900), len(patients)), patients, strict=True
    ):
        pools = (
            ["male", "FEMALE", " Male ", "other"],
            _STAGES,
            _STAGES,
            ["G1", " G4", "g2", "GX"],
            *[["x", "y"]] * 4,
        )
        yield (
            row_no,
            _maybe_replace(
                random, random.choice("PPQ"), [*_MISSING_PLACEHOLDERS, "p", "R"], 0.3
            ),
            patient,
            _maybe_replace(random, random.choice(_STATUSES), _MISSING_PLACEHOLDERS),
            *(_random_days(random) for _ in range(6)),
            *(
                _maybe_replace(random, random.choice(pool), _MISSING_PLACEHOLDERS, 0.3)
                for pool in pools
            ),
            random.choice([None, 'said "no"\ttwice\nnaïve']),
            _maybe_replace(
                random, datetime(random.choice([2022, 2023]), 12, 31, 23, 59), [None]
            ),
        )


def _survival(random: Random) -> Iterator[tuple]:
    for row_no in random.sample(range(500), 200):
        patient = _maybe_replace(
            random, random.choice(_PATIENTS), [_PATIENTS[0]] * 9 + ["--", ""], 0.3
        )
        sample = patient + random.choice(
            ["-01A", "-11A", "-01", "-01AB", "", "-01a", "-01A\n"]
        )
        status = _maybe_replace(random, random.choice(_STATUSES), _MISSING_PLACEHOLDERS)
        yield row_no, _maybe_replace(random, sample, [None]), _maybe_replace(
            random, patient, [None]
        ), status, _random_days(random)


def _gene_expression(random: Random) -> Iterator[tuple]:
    suffixes = ["-01A"] * 4 + ["-01", "-01B", "-11A", "-01AB", "-101", "-01A\n", ""]
    samples = [patient + random.choice(suffixes) for patient in _PATIENTS * 2] + [
        _PATIENTS[0] + "-01A"
    ] * 60
    for profile_id, sample in zip(
        random.sample(range(999), len(samples)), samples, strict=True
    ):
        values = {
            gene: round(random.uniform(0, 2 + i), 1) for i, gene in enumerate(_GENES)
        }
        values |= {
            "A_signed": round(random.gauss(0, 1), 2),
            "twin": values["ENSG1.1"],
            "flat": 0.1,
            "void": None,
        }
        values |= {
            "rare": float(profile_id % 40 == 0),
            "steady": 1 + 1e-6 * (profile_id % 2),
        }
        for gene, value in values.items():
            if random.random() > 0.01:
                barcode = _maybe_replace(random, sample, [_PATIENTS[5] + "-01Z"], 0.002)
                yield profile_id, barcode, gene, _maybe_replace(
                    random, value, NON_FINITE_VALUES, 0.01
                )


def _saved_models(random: Random) -> Iterator[tuple]:
    genes_by_model = {
        "cox": [*_GENES, "flat", "rare"],
        "lasso": _GENES[:3],
        "it's": ["flat"],
        "lost": ["twin", "void", "nope"],
    }
    for model, genes in genes_by_model.items():
        for gene in genes:
            yield model, gene, random.gauss(0, 0.3), _maybe_replace(
                random, 0.05, [*NON_FINITE_VALUES, 0.0, -1.0, 1e-9], 0.5
            ), 1.5


def _random_outcome(random: Random) -> tuple:
    duration = random.choice(
        [1825.0, float(random.randrange(-2, 30) * 73), random.uniform(0, 3000)]
    )
    return _maybe_replace(random, duration, [*NON_FINITE_VALUES, -0.0]), _maybe_replace(
        random, random.randrange(2), [None, 9], 0.05
    )


def _subjects(random: Random) -> Iterator[tuple]:
    for subject_id in random.sample(range(-50, 5000), 400):
        usable_markers = [random.gauss(0, 10.0**power) for power in (-2, 0, 0, 3)] + [
            random.expovariate(1),
            subject_id % 2,
        ]
        markers = [
            *usable_markers,
            float(subject_id % 25 == 0),
            0.1,
            None,
            1 + 1e-6 * (subject_id % 2),
            *[5.0] * 10,
        ]
        yield (
            subject_id,
            _maybe_replace(
                random,
                random.choice(["big", "big", "mid", "Mid"]),
                [None, "", "😀", "￮", f"c{subject_id % 9}"],
            ),
            _maybe_replace(random, random.choice([0, random.randrange(80)]), [None]),
            _maybe_replace(random, random.choice("AB"), ["C", "a", " B", None]),
            _maybe_replace(random, random.randrange(2005, 2023), [None]),
            *_random_outcome(random),
            60.0,
            subject_id % 2,
            _maybe_replace(random, random.randrange(3), [None]),
            *(
                _maybe_replace(random, marker, NON_FINITE_VALUES, 0.02)
                for marker in markers
            ),
        )


def _scored_cases(random: Random) -> Iterator[tuple]:
    for case_id in range(200):
        cohort = _maybe_replace(random, random.choice("XXY"), [None, f"c{case_id % 4}"])
        outcome = _random_outcome(random)
        scores = {
            "cox": math.exp(random.gauss(0, 3)),
            "lasso": random.choice([0.5, 1.0, 1.0, 2.0]),
            "flat": 1.0,
        }
        for model, score in (
            scores | {"deep": random.choice([0.0, -0.0, random.gauss(0, 1)])}
        ).items():
            row = (
                case_id,
                model,
                cohort,
                *outcome,
                _maybe_replace(random, score, NON_FINITE_VALUES, 0.05),
            )
            yield from [row] * _maybe_replace(random, 1, [0, 2, 3])


def _random_fit_result(random: Random, force_failure: bool) -> tuple:
    score = _maybe_replace(
        random, random.choice([0.6, 0.7, 0.7, 0.71]), NON_FINITE_VALUES
    )
    return score, (
        "failed" if force_failure else _maybe_replace(random, "ok", ["failed", "OK"])
    )


def _penalizer_folds(random: Random) -> Iterator[tuple]:
    penalizers = (0.01, 0.05, 0.1, 0.5, 1.0, 0.03, 0.3000000001)
    models = ("cox", "lasso", "other")
    for run_id, model, penalizer, repeat, fold in product(
        range(4), models, penalizers, range(3), range(5)
    ):
        if run_id == 3 and random.random() < 0.8:
            continue
        feature_names = _maybe_replace(
            random,
            ";".join(random.choices(["a", "b", " b", "", "😀", "￮"], k=3)),
            [None, ""],
        )
        n_selected = _maybe_replace(random, random.randrange(2), [None])
        row = (
            run_id,
            model,
            "coarse",
            penalizer,
            repeat,
            fold,
            *_random_fit_result(random, run_id == 2 or penalizer == 0.5),
            n_selected,
            feature_names,
        )
        yield from [row] * _maybe_replace(random, 1, [2])


def _neural_folds(random: Random) -> Iterator[tuple]:
    for fit_key in product(
        range(3),
        (8, 16),
        (4, 8),
        (0.0, 0.1),
        (1e-3,),
        (16, 32),
        (False, True),
        range(1),
        range(3),
    ):
        yield from [
            (*fit_key, *_random_fit_result(random, fit_key[0] == 2))
        ] * _maybe_replace(random, 1, [0, 2])


def _render_file_lines(
    random: Random, separator: str, table: list[list[str]]
) -> list[str]:
    def format_field(text: str) -> str:
        is_quoted = (
            any(char in text for char in (separator, '"', "#"))
            or random.random() < 0.05
        )
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    lines = [_maybe_replace(random, "\ufeff# made up", ["", "\ufeff", "\r"], 0.5)]
    for row_index, row in enumerate(table):
        line = separator.join(
            map(format_field, row[:-1] if row_index and random.random() < 0.05 else row)
        )
        line += _maybe_replace(
            random, "", ["\r", '# a "note', "#"], 0.2
        ) or _maybe_replace(random, "", [separator * 2], 0.005)
        lines += [
            line,
            *_maybe_replace(random, [], [[""], ["#"], [" "], ['a"b'], ['"a"b']], 0.1),
        ]
    return lines + _maybe_replace(random, [], [['"never closed'], ['"almost""']], 0.06)


def _generate_clinical_file(random: Random) -> list[list[str]]:
    header = random.choice(
        [
            "sample OS _PATIENT OS.time OS",
            "Sample OS.time OS",
            "sample vital_status days_to_last_follow_up.diagnoses gender",
            "sample vital_status.demographic year_of_death.demographic days_to_last_follow_up.diagnoses",
            "sample submitter_id vital_status.demographic days_to_death.demographic days_to_diagnosis.diagnoses "
            "days_to_last_follow_up age_at_diagnosis.diagnoses age_at_index ajcc_clinical_stage.diagnoses",
            "cases.submitter_id demographic.vital_status demographic.days_to_death cases.days_to_consent",
            "patient OS OS.time",
        ]
    ).split()

    def generate_value(column: str, patient: str) -> str:
        pools = {"status": _STATUSES, "stage": _STAGES, "gender": ["male", "Female"]}
        if column.lower() == "sample":
            return patient + random.choice(suffixes)
        if column.lower().endswith(("_id", "patient")):
            return patient
        pool = (
            _STATUSES
            if column == "OS"
            else next(
                (values for keyword, values in pools.items() if keyword in column), None
            )
        )
        return (random.choice(pool) if pool else _random_days(random) or "").replace(
            "\n", ""
        )

    suffixes = random.choice([["-01A", "-11A", "-01"], ["-11A", "-02"], [""]])
    patients = random.choices(_PATIENTS[:6], k=random.choice([0, 2, 12, 12, 12, 12]))
    rows = [
        [
            _maybe_replace(random, generate_value(column, patient), ["NA", "'--", "--"])
            for column in header
        ]
        for patient in patients
    ]
    return [header, *rows]


def _generate_matrix_file(random: Random, n_genes: int) -> list[list[str]]:
    suffixes = random.choice([["-01A", "-11A", "-01"], ["-01A"], ["-11A"], ["x"]])
    samples = [
        _maybe_replace(random, patient + random.choice(suffixes), ["NA", " TCGA-"])
        for patient in _PATIENTS[:6] * 2
    ]
    prefix = random.choice(["ENSG", "ENSG", " gene", "probe"])
    genes = [
        _maybe_replace(random, f"{prefix}{i}", [f"{prefix}0", "NA", 'g,"#'], 0.05)
        for i in range(n_genes)
    ]
    rows = [
        [gene, *((_random_days(random) or "None").replace("\n", "") for _ in samples)]
        for gene in genes
    ]
    table = [["id", *samples], *rows]
    return (
        table
        if n_genes > 50 or random.random() < 0.5
        else list(map(list, zip(*table, strict=True)))
    )


def _study_files(random: Random) -> Iterator[tuple]:
    for study_id, file_type in product(range(40), ("clinical", "expression")):
        for extension in random.sample(
            ["csv", "tsv", "TXT"], _maybe_replace(random, 1, [0, 2], 0.15)
        ):
            n_genes = 150 if study_id == 0 else random.randrange(6)
            table = (
                _generate_clinical_file(random)
                if file_type == "clinical"
                else _generate_matrix_file(random, n_genes)
            )
            for line_no, line in enumerate(
                _render_file_lines(random, "," if extension == "csv" else "\t", table),
                1,
            ):
                yield study_id, f"{file_type}.{extension}", 2 * line_no, line
    yield 99, "notes.txt", 1, "nothing but a header"


def write_edge_case_tables(directory: Path, seed: int = 1) -> None:
    """Write all nine tables, each with its rows in random order."""
    random = Random(seed)
    generators = (
        _clinical,
        _survival,
        _gene_expression,
        _saved_models,
        _subjects,
        _scored_cases,
        _penalizer_folds,
        _neural_folds,
        _study_files,
    )
    for generator in generators:
        rows = list(generator(random))
        random.shuffle(rows)
        write_table(directory, generator.__name__.lstrip("_"), rows)
