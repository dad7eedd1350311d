"""Streaming jobs that incrementally update gene statistics and signature scores from expression data."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from hazardloom.functions.barcodes import is_primary_tumor
from hazardloom.functions.sql import aliased_exprs
from hazardloom.operators.expression import PROFILE_KEYS, expression_cells
from hazardloom.operators.risk_groups import split_risk_groups
from hazardloom.operators.screening import (
    LINEAR_RULE,
    FeatureRule,
    feature_moments,
    classify_features,
    rank_features,
)
from hazardloom.operators.signatures import FIXED_POINT_SCALE, Signature
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import create_small_table
from hazardloom.plans.workers import ship_package
from hazardloom.sources.versioned import merge_latest_by_key
from hazardloom.streaming.base import StreamJob, upsert


def _merge_moments(parts: DataFrame) -> DataFrame:
    """Merge per-batch moments, computing the variance from the within-batch and between-batch sums of squares."""
    feature_window = "OVER (PARTITION BY feature)"
    sum_squares_sql = "coalesce(sample_variance * (n_values - 1), 0) + n_values * pow(mean_value - pooled_mean, 2)"
    return (
        parts.withColumn(
            "pooled_mean",
            expr(
                f"try_divide(sum(n_values * mean_value) {feature_window}, sum(n_values) {feature_window})"
            ),
        )
        .groupBy("feature")
        .agg(
            *aliased_exprs(
                n_values="sum(n_values)",
                n_positive="sum(n_positive)",
                min_value="min(min_value)",
                max_value="max(max_value)",
                mean_value="max(pooled_mean)",
                sample_variance=f"try_divide(sum({sum_squares_sql}), sum(n_values) - 1)",
            )
        )
    )


def _deduplicate_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate IDs within each Arrow batch, since streaming ``dropDuplicates`` would otherwise shuffle every row."""
    return (
        pa.record_batch([batch[0].unique()], schema=batch.schema) for batch in batches
    )


class GeneProfile(StreamJob):
    """Maintains each gene's running moments, screening verdict and ``is_selected`` flag under the given rule."""

    source_table = "gene_expression"

    def __init__(
        self, spark: SparkSession, folder: str, rule: FeatureRule = LINEAR_RULE
    ) -> None:
        super().__init__(spark, folder)
        if rule.log_transform:
            raise ValueError(
                "A stream cannot know in advance which genes will stay free of negative values."
            )
        self._rule = rule
        self._moments = self._table("moments", _merge_moments)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the expression values plus one null-feature sentinel row per new profile, used to count profiles."""
        cells_df = expression_cells(stream_df)
        ship_package(self.spark)
        ids_df = cells_df.select("profile_id")
        new_profiles_df = (
            ids_df.mapInArrow(_deduplicate_ids, ids_df.schema)
            .dropDuplicates()
            .selectExpr("string(NULL)", "1d")
        )
        return (
            cells_df.select("feature", "value")
            .dropna(subset="feature")
            .union(new_profiles_df)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self._moments, feature_moments(batch_df), batch_id)

    def result(self) -> DataFrame:
        pooled_df = self._moments.read()
        profile_count_df = pooled_df.where("feature IS NULL").selectExpr(
            "n_values AS n_rows"
        )
        moments_df = join_lookup(
            pooled_df.dropna(subset="feature"), profile_count_df, ()
        )
        is_selected_sql = f"coalesce(feature_rank <= {self._rule.max_features or 'feature_rank'}, false)"
        return rank_features(classify_features(moments_df, self._rule)).withColumn(
            "is_selected", expr(is_selected_sql)
        )


class ProfileScores(StreamJob):
    """Scores each primary-tumour profile against a signature, using the expression values received so far.

    A batch median is not available in streaming, so missing genes are imputed with their training mean.
    Scores of 1 or more are classified as high risk.
    """

    source_table = "gene_expression"

    def __init__(self, spark: SparkSession, folder: str, signature: Signature) -> None:
        super().__init__(spark, folder)
        self._signature = signature
        self._scores = self._table("scores", merge_latest_by_key(PROFILE_KEYS))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        signature_rows = zip(
            self._signature.features,
            self._signature.coefs,
            self._signature.means,
            strict=True,
        )
        signature_df = broadcast(
            create_small_table(
                self.spark, signature_rows, "feature string, coef double, mean double"
            )
        )
        term_sql = f"rint(coef * (value - mean) * {FIXED_POINT_SCALE})"
        scores_df = (
            expression_cells(stream_df)
            .join(signature_df, "feature", "left")
            .groupBy(*PROFILE_KEYS)
            .agg(
                *aliased_exprs(
                    n_genes=f"int(count({term_sql}))",
                    risk_score=f"exp(coalesce(sum({term_sql}), 0) / {FIXED_POINT_SCALE})",
                )
            )
            .where(is_primary_tumor("sample_barcode"))
        )
        return split_risk_groups(scores_df, method="cutoff", cutoff=1.0).drop(
            "threshold"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self._scores, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._scores.read()
