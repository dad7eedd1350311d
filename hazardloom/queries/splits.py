"""Reproducible train/test splits and cross-validation folds of the registry subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazardloom.operators import splits
from hazardloom.plans.scratch import scratch_path
from hazardloom.sources.tables import read_table, write_tables


def _load_subjects(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects").select("subject_id", *columns)


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 30% of each event class to 'test' and the rest to 'train'."""
    return splits.split_train_test(
        _load_subjects(spark, data_dir, "event"), "subject_id"
    )


def split_within_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site independently, stratifying where class sizes allow. Writes a report of single-subject sites."""
    subjects = _load_subjects(spark, data_dir, "site_id", "event").where(
        "site_id IS NOT NULL"
    )
    split = splits.split_within_groups(subjects, "subject_id", ["site_id"])
    write_tables(
        spark, scratch_path(spark, "site-split"), {"too_small": split.too_small}
    )
    return split.rows


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each event class into 70% 'train', 15% 'val' and 15% 'test'."""
    return splits.split_train_val_test(
        _load_subjects(spark, data_dir, "event"), "subject_id"
    )


def repeated_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subjects to five folds stratified by event, with three independent repeats."""
    folds = splits.assign_folds(
        _load_subjects(spark, data_dir, "event"), "subject_id", n_repeats=3
    )
    return folds.select("subject_id", "repeat_no", "event", "fold_no")


def unstratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign subjects to five equal-sized folds without stratification."""
    return splits.assign_folds(
        _load_subjects(spark, data_dir), "subject_id", stratify=None
    ).select("subject_id", "fold_no")
