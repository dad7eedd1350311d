"""Incremental upserts of clinical data deliveries into a table of each patient's first record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hazardloom.errors import require_columns
from hazardloom.functions.text import MISSING_VALUE_MARKERS
from hazardloom.operators.records import first_row_per_key
from hazardloom.sources.versioned import VersionedTable

RECORD_COLUMNS = (
    "submitter_id",
    "row_no",
    "project_id",
    "vital_status",
    "age_at_index",
    "gender",
    "ajcc_pathologic_stage",
    "tumor_grade",
)


def _merge_records(records: DataFrame) -> DataFrame:
    return first_row_per_key(
        records,
        ["submitter_id"],
        n_records="sum(n_records)",
        n_deliveries="int(sum(n_deliveries))",
    )


class FirstRecordTable:
    """Versioned table of the lowest-``row_no`` record per patient, with ``n_records`` and ``n_deliveries`` counts.

    A merge reads only the incoming delivery, and the table remains readable if a merge is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, _merge_records)

    def read(self) -> DataFrame:
        return self._table.read()

    def merged_deliveries(self) -> list[str]:
        return [commit.label for commit in self._table.commits()]

    def merge(self, name: str, delivery: DataFrame) -> bool:
        """Upsert a delivery, dropping rows without a patient ID. Return False if ``name`` was already merged."""
        require_columns(delivery, *RECORD_COLUMNS)
        if name in self.merged_deliveries():
            return False
        valid_df = delivery.select(*RECORD_COLUMNS).where(
            ~col("submitter_id").isin(*MISSING_VALUE_MARKERS)
        )
        records = first_row_per_key(
            valid_df, ["submitter_id"], n_records="count(1)", n_deliveries="1"
        )
        return self._table.commit(records, label=name)

    def merge_by_year(self, clinical: DataFrame) -> list[str]:
        """Merge one delivery per calendar year of ``updated_at``, undated rows last. Return the newly merged names."""
        require_columns(clinical, "updated_at")
        years = [
            row[0] for row in clinical.select(F.year("updated_at")).distinct().collect()
        ]
        # Filter on a date range to allow predicate pushdown; a filter on year(updated_at) would not be pushed down.
        deliveries = {
            str(year): clinical.where(
                f"updated_at >= make_date({year}, 1, 1) AND updated_at < make_date({year + 1}, 1, 1)"
            )
            for year in sorted(set(years) - {None})
        }
        if None in years:
            deliveries["undated"] = clinical.where("updated_at IS NULL")
        return [
            name
            for name, df in (deliveries or {"empty": clinical}).items()
            if self.merge(name, df)
        ]
