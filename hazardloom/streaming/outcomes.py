"""Streaming jobs that incrementally update patient outcomes from the clinical and survival exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hazardloom.operators.clinical import (
    derive_outcomes,
    extract_outcome_fields,
    parse_survival,
)
from hazardloom.operators.layouts import PLAIN_LAYOUT
from hazardloom.operators.records import first_row_per_key
from hazardloom.plans.concurrency import run_in_parallel
from hazardloom.sources.versioned import merge_latest_by_key
from hazardloom.streaming.base import StreamJob, upsert


class ClinicalUpsert(StreamJob):
    """Maintains one outcome per patient, equivalent to running ``clinical_outcomes`` on all rows received so far.

    The state holds each field's earliest known value, so a late row can insert, update or delete a patient's outcome.
    """

    source_table = "clinical"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._outcomes = self._table("outcomes", merge_latest_by_key(["patient"]))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return derive_outcomes(extract_outcome_fields(stream_df), PLAIN_LAYOUT)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self._outcomes, batch_df, batch_id)

    def result(self) -> DataFrame:
        # A row with a null duration is a tombstone for that patient.
        return self._outcomes.read().where("duration IS NOT NULL")


class SurvivalIntake(StreamJob):
    """Validates survival rows, keeps the first valid row per patient, and quarantines invalid rows with a reason."""

    source_table = "survival"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._valid, self._quarantine = self._table("valid"), self._table("quarantine")
        self._accepted = self._table("accepted", self._first_per_patient)

    @staticmethod
    def _first_per_patient(df: DataFrame) -> DataFrame:
        return first_row_per_key(df, ["patient_barcode"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        reason = """CASE WHEN patient_barcode IS NULL THEN 'no_patient'
                         WHEN duration IS NULL THEN 'bad_time'
                         WHEN event IS NULL THEN 'bad_status' END"""
        raw_df = stream_df.withColumns(
            {"sent_time": col("os_time"), "sent_status": col("os")}
        )
        return parse_survival(raw_df).withColumn("reason", expr(reason))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where("reason IS NULL").select(
            "row_no", "patient_barcode", "duration", "event"
        )
        writes = (
            (self._quarantine, batch_df.where("reason IS NOT NULL")),
            (self._valid, valid_df),
            (self._accepted, self._first_per_patient(valid_df)),
        )
        run_in_parallel(
            self.spark, [partial(table.commit, df, batch_id) for table, df in writes]
        )

    def accepted(self) -> DataFrame:
        return self._accepted.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def result(self) -> DataFrame:
        """Return every row received with its ``verdict``: accepted, superseded, or the quarantine reason."""
        columns = ("row_no", "patient_barcode", "duration", "event")
        accepted_df = self.accepted().selectExpr("row_no", "'accepted' AS verdict")
        valid_df = (
            self._valid.read()
            .join(accepted_df, "row_no", "left")
            .fillna({"verdict": "superseded"})
        )
        return valid_df.select(*columns, "verdict").union(
            self.quarantine().select(*columns, "reason")
        )
