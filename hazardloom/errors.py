"""Errors raised by the library."""

from __future__ import annotations

from pyspark.sql import DataFrame


class HazardloomError(Exception):
    """Base class for all library-specific errors."""


class DataValidationError(HazardloomError, ValueError):
    """The input data is invalid for the requested analysis."""


class ModelNotFittedError(HazardloomError, RuntimeError):
    """A model was used before ``fit``."""


class ConvergenceError(HazardloomError, RuntimeError):
    """A fit has no unique finite optimum or failed to converge."""


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise ``DataValidationError`` if any required column is missing. Does not trigger a Spark job."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise DataValidationError(f"Missing column: {', '.join(missing)}")
