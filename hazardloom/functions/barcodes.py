"""Parsing of sample barcodes such as ``TCGA-AB-1234-01A``: patient ID, sample type and optional vial letter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

from hazardloom.functions.sql import literal_col
from hazardloom.functions.text import WHITESPACE

# Barcode suffixes, and the prefixes that distinguish sample IDs from gene IDs.
SAMPLE_SUFFIX_PATTERN = r"-[0-9]+[A-Z]?\z"
VIAL_SUFFIX_PATTERN = r"-[0-9]+[A-Z]+\z"
PRIMARY_TUMOR_SUFFIX_PATTERN = r"-01[A-Z]?\z"
SAMPLE_PREFIX_PATTERN = r"TCGA-[A-Z0-9-]"
GENE_PREFIX_PATTERN = r"(?:ENSG|ENST|gene|Gene|A_)"


def _matches(text: Column | str, pattern: str) -> Column:
    return coalesce(literal_col(text).rlike(pattern), lit(False))


def patient_from_barcode(
    barcode: Column | str, *, require_vial: bool = False, strict: bool = False
) -> Column:
    """Extract the patient ID by stripping the barcode's sample suffix, if present.

    A patient-only barcode that ends in digits also matches the suffix, so ``TCGA-BR-6452`` becomes ``TCGA-BR``.
    Either flag prevents this: ``require_vial`` strips only suffixes with a vial letter, and ``strict``
    strips only suffixes that follow three other segments.
    """
    suffix_pattern = VIAL_SUFFIX_PATTERN if require_vial else SAMPLE_SUFFIX_PATTERN
    if strict:
        return regexp_replace(
            literal_col(barcode), rf"^([^-]*-[^-]*-[^-]*){suffix_pattern}", "$1"
        )
    return regexp_replace(literal_col(barcode), suffix_pattern, "")


def is_primary_tumor(barcode: Column | str) -> Column:
    """Return whether the barcode has sample type 01. False for null."""
    return _matches(barcode, PRIMARY_TUMOR_SUFFIX_PATTERN)


def is_sample_id(text: Column | str) -> Column:
    """Return whether the trimmed text starts with a sample barcode prefix. False for null."""
    return _matches(text, rf"^{WHITESPACE}*+{SAMPLE_PREFIX_PATTERN}")


def is_gene_id(text: Column | str) -> Column:
    """Return whether the trimmed text starts with a gene, transcript or probe ID prefix. False for null."""
    return _matches(text, rf"^{WHITESPACE}*+{GENE_PREFIX_PATTERN}")
