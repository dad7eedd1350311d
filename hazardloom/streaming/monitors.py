"""Streaming survival curves and log-rank tests, updated after every micro-batch.

The state holds outcome counts per distinct duration, and each micro-batch upserts only the counts that changed.
Estimates are computed from these counts on demand, so previously processed subjects are never rescanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hazardloom.operators.kaplan_meier import count_outcomes, curves_from_counts
from hazardloom.operators.logrank import count_arms, logrank_from_counts
from hazardloom.operators.risk_groups import split_risk_groups
from hazardloom.sources.versioned import merge_latest_by_key
from hazardloom.streaming.base import StreamJob, upsert


class CurveMonitor(StreamJob):
    """Maintains a Kaplan-Meier curve per group of subjects, excluding rows with null grouping keys."""

    source_table = "subjects"

    def __init__(
        self, spark: SparkSession, folder: str, by: Sequence[str] = ("cohort",)
    ) -> None:
        super().__init__(spark, folder)
        self._by = list(by)
        self._counts = self._table("counts", merge_latest_by_key([*by, "duration"]))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return count_outcomes(stream_df.dropna(subset=self._by), self._by)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self._counts, batch_df, batch_id)

    def result(self) -> DataFrame:
        return curves_from_counts(self._counts.read(), self._by)


class LogRankMonitor(StreamJob):
    """Maintains a log-rank test per model, comparing cases at or above a fixed ``cutoff`` (arm a) with the rest.

    Cases are deduplicated on ``case_id`` and ``model``, no matter how late a duplicate arrives.
    """

    source_table = "scored_cases"

    def __init__(
        self, spark: SparkSession, folder: str, cutoff: float | Column
    ) -> None:
        super().__init__(spark, folder)
        self._cutoff = cutoff
        self._counts = self._table("counts", merge_latest_by_key(["model", "duration"]))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        cases_df = split_risk_groups(
            stream_df.dropDuplicates(["case_id", "model"]),
            method="cutoff",
            cutoff=self._cutoff,
        )
        return count_arms(cases_df, col("risk_group") == "high", ["model"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self._counts, batch_df, batch_id)

    def result(self) -> DataFrame:
        return logrank_from_counts(self._counts.read(), ["model"])
