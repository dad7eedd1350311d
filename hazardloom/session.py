"""SparkSession setup for the CLI and scripts. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Gene expression values compress to about two bytes each, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the recommended settings."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("hazardloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
