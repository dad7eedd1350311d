"""Numeric encodings for vital status, stage, gender and grade. Unrecognized labels map to null."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate, try_element_at

from hazardloom.functions.sql import text_literal
from hazardloom.functions.text import trim_whitespace

# Case-sensitive vital status labels: 0 is censored and 1 is an event.
EVENT_LABELS = {
    0: ("Alive", "alive", "Censored", "censored", "0", "LWT", "0:LIVING", "LIVING"),
    1: ("Dead", "dead", "Event", "event", "1", "1:DECEASED", "DECEASED"),
}
# AJCC stage groups by main stage.
STAGE_LABELS = {
    0: ("Stage 0",),
    1: ("Stage I", "Stage IA", "Stage IB", "Stage IC"),
    2: ("Stage II", "Stage IIA", "Stage IIB", "Stage IIC"),
    3: ("Stage III", "Stage IIIA", "Stage IIIB", "Stage IIIC"),
    4: ("Stage IV", "Stage IVA", "Stage IVB"),
}
# The strict encoding excludes stage 0 and stage IC.
STRICT_STAGE_LABELS = {**STAGE_LABELS, 0: (), 1: ("Stage I", "Stage IA", "Stage IB")}
GENDER_LABELS = {0: ("male",), 1: ("female",)}
GRADE_LABELS = {1: ("G1",), 2: ("G2",), 3: ("G3",), 4: ("G4",)}


def _encode(
    column: Column | str,
    labels_by_code: Mapping[int, Sequence[str]],
    *,
    any_case: bool = False,
) -> Column:
    entries = ", ".join(
        f"{text_literal(label.upper() if any_case else label)}, {code}"
        for code, labels in labels_by_code.items()
        for label in labels
    )
    lookup_key = trim_whitespace(column)
    if any_case:
        lookup_key = translate(
            lookup_key, string.ascii_lowercase, string.ascii_uppercase
        )
    return try_element_at(expr(f"map({entries})"), lookup_key)


def encode_event(status: Column | str) -> Column:
    """Encode vital status as 0 for alive or censored and 1 for deceased."""
    return _encode(status, EVENT_LABELS)


def encode_stage(stage: Column | str, *, strict: bool = False) -> Column:
    """Encode the main stage as 0 to 4. ``strict`` matches case-sensitively and excludes stages 0 and IC."""
    return _encode(
        stage, STRICT_STAGE_LABELS if strict else STAGE_LABELS, any_case=not strict
    )


def encode_gender(gender: Column | str) -> Column:
    """Encode gender as 0 for male and 1 for female, ignoring case."""
    return _encode(gender, GENDER_LABELS, any_case=True)


def encode_grade(grade: Column | str) -> Column:
    """Encode the tumour grade as 1 to 4."""
    return _encode(grade, GRADE_LABELS)
