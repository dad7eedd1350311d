"""Stratification into high- and low-risk groups, and the score distribution within each group."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from hazardloom.errors import require_columns
from hazardloom.functions.numbers import finite_or_null, finite_or_null_sql
from hazardloom.functions.sql import literal_col, aliased_exprs, quoted
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.quantiles import quantiles

# Whiskers extend up to this many IQRs beyond the box; the tolerance keeps scores on a fence from being outliers.
_WHISKER_IQR_FACTOR = 1.5
_FENCE_TOLERANCE = 1e-9


def split_risk_groups(
    frame: DataFrame,
    score: str = "risk_score",
    by: Sequence[str] = (),
    *,
    method: str = "median",
    cutoff: float | Column | None = None,
    rank_error: float = 0.001,
    small_groups: bool = False,
    may_overflow: bool = False,
) -> DataFrame:
    """Add ``threshold`` and ``risk_group``: 'high' at or above the threshold, 'low' below it or for a null score.

    The threshold is the group's exact ``median``, an ``approximate_median`` whose rank is within ``rank_error``,
    or a fixed ``cutoff``. Non-finite scores become null. With ``may_overflow``, intended for model-generated
    scores, positive infinity is preserved and ranks highest. See ``Ordered.of`` for ``small_groups``.
    """
    require_columns(frame, score, *by)
    if may_overflow:
        is_infinite = literal_col(score) == float("inf")
        clamped_df = frame.withColumn(
            "_bounded",
            when(is_infinite, sys.float_info.max).otherwise(literal_col(score)),
        )
        options = {
            "method": method,
            "cutoff": cutoff,
            "rank_error": rank_error,
            "small_groups": small_groups,
        }
        stratified_df = split_risk_groups(clamped_df, "_bounded", by, **options)
        return stratified_df.withColumn(
            score, when(col("_bounded").isNotNull(), literal_col(score))
        ).drop("_bounded")
    scored_df = frame.withColumn(score, finite_or_null(score))
    if method == "median":
        medians = quantiles(
            scored_df, by, score, {"threshold": 0.5}, small_groups=small_groups
        )
        scored_df = join_lookup(scored_df, medians.drop("n"), by, "left")
    elif method == "approximate_median":
        approx_median_sql = (
            f"percentile_approx({quoted(score)}, 0.5, {int(2 / rank_error)})"
        )
        scored_df = join_lookup(
            scored_df,
            scored_df.groupBy(*by).agg(*aliased_exprs(threshold=approx_median_sql)),
            by,
            "left",
        )
    elif method != "cutoff":
        raise ValueError(
            f"Unknown method {method!r}: use 'median', 'approximate_median' or 'cutoff'."
        )
    elif cutoff is None:
        raise ValueError("The method 'cutoff' needs a cutoff.")
    else:
        scored_df = scored_df.withColumn("threshold", lit(cutoff).cast("double"))
    return scored_df.withColumn(
        "risk_group", expr(f"if({quoted(score)} >= threshold, 'high', 'low')")
    )


def score_distribution(
    frame: DataFrame, score: str = "risk_score", by: Sequence[str] = ("risk_group",)
) -> DataFrame:
    """Compute box plot statistics for each group's finite scores: exact quartiles, whiskers and outlier count."""
    require_columns(frame, score, *by)
    scores = frame.select(
        *by, *aliased_exprs(_score=finite_or_null_sql(quoted(score)))
    ).where("_score IS NOT NULL")
    quartiles = quantiles(
        scores, by, "_score", {"score_q1": 0.25, "score_median": 0.5, "score_q3": 0.75}
    )
    fence_offset = f"{_WHISKER_IQR_FACTOR}d * (score_q3 - score_q1)"
    within_fences = f"_score BETWEEN score_q1 - {fence_offset} - {_FENCE_TOLERANCE} AND score_q3 + {fence_offset} + {_FENCE_TOLERANCE}"
    return (
        join_lookup(scores, quartiles.withColumnRenamed("n", "n_scores"), by)
        .groupBy(*by, "n_scores", "score_q1", "score_median", "score_q3")
        .agg(
            *aliased_exprs(
                whisker_low=f"least(min(if({within_fences}, _score, NULL)), score_q1)",
                whisker_high=f"greatest(max(if({within_fences}, _score, NULL)), score_q3)",
                n_outliers=f"count_if(NOT {within_fences})",
            )
        )
    )
