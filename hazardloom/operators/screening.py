"""Feature screening: filter out empty, constant and rarely expressed features, and rank the rest by variance.

All functions use long-format cells (``feature``, ``value``), so 60,000 genes are 60,000 groups, not columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hazardloom.errors import DataValidationError, require_columns
from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import (
    double_literal,
    aliased_exprs,
    quoted,
    quote_identifiers,
)
from hazardloom.operators.features import collect_features
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.scratch import create_small_table

# Round variances to this many decimals before comparing, so that summation order cannot change a ranking.
VARIANCE_DECIMALS = 9

_POOLED_AGGREGATES = {
    "n_values": "sum(n_values)",
    "n_positive": "sum(n_positive)",
    "min_value": "min(min_value)",
    "max_value": "max(max_value)",
    "mean_value": "try_divide(sum(n_values * mean_value), sum(n_values))",
    "sample_variance": (
        "try_divide(if(min(min_value) < 0, sum(_plain_squares), sum(_other_squares)), sum(n_values) - 1)"
    ),
}


@dataclass(frozen=True)
class FeatureRule:
    """Feature selection criteria.

    A non-negative feature must be positive in at least ``min_positive_rate`` of the rows. With
    ``log_transform``, such features are transformed to ``log2(x + pseudo_count)``; the others are unchanged.
    """

    max_features: int | None = 200
    min_variance: float = 1e-8
    min_positive_rate: float = 0.1
    log_transform: bool = False
    pseudo_count: float = 1.0

    def __post_init__(self) -> None:
        if self.max_features is not None and self.max_features < 1:
            raise ValueError("max_features must be at least 1, or None for no limit.")
        if self.pseudo_count <= 0:
            raise ValueError("pseudo_count must be positive.")


LINEAR_RULE = FeatureRule()
NEURAL_RULE = FeatureRule(max_features=120, min_positive_rate=0.05, log_transform=True)


def _nullify_non_finite(cells: DataFrame) -> DataFrame:
    require_columns(cells, "feature", "value")
    return cells.withColumn("value", F.expr(finite_or_null_sql("value")))


def _log_transform_sql(rule: FeatureRule) -> str:
    return f"log2(value + {double_literal(rule.pseudo_count)})"


def feature_moments(
    cells: DataFrame,
    rule: FeatureRule = LINEAR_RULE,
    by: Sequence[str] = (),
    **extra: str,
) -> DataFrame:
    """Compute counts, range, mean and sample variance of each feature's finite values, plus ``extra``, in one pass."""
    variance_sql = "var_samp(value)"
    positive_threshold = 0.0
    if rule.log_transform:
        variance_sql = (
            f"if(min(value) < 0, {variance_sql}, var_samp({_log_transform_sql(rule)}))"
        )
        positive_threshold = 1 - rule.pseudo_count
    agg_exprs = aliased_exprs(
        n_values="count(value)",
        n_positive=f"count_if(value > {double_literal(positive_threshold)})",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        sample_variance=variance_sql,
        **extra,
    )
    return _nullify_non_finite(cells).groupBy(*by, "feature").agg(*agg_exprs)


def part_moments(
    cells: DataFrame, rule: FeatureRule = LINEAR_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute partial ``feature_moments`` on both scales, since the applicable one is only known after pooling."""
    scales = {
        "plain": "value",
        "other": _log_transform_sql(rule) if rule.log_transform else "value",
    }
    extra = {
        f"_{scale}_{agg}": f"{agg}({expr})"
        for scale, expr in scales.items()
        for agg in ("avg", "var_pop")
    }
    return feature_moments(cells, rule, by, **extra)


def pool_moments(
    partial_moments: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Merge ``part_moments`` results into overall ``feature_moments``, adding within- and between-part variance."""
    keys = [*by, "feature"]
    if len(partial_moments) == 1:
        return partial_moments[0].select(*map(quoted, keys), *_POOLED_AGGREGATES)
    feature_window = f"OVER (PARTITION BY {quote_identifiers(keys)})"

    def sum_of_squares_sql(scale: str) -> str:
        pooled_mean = f"try_divide(sum(n_values * _{scale}_avg) {feature_window}, sum(n_values) {feature_window})"
        return f"n_values * (_{scale}_var_pop + pow(_{scale}_avg - {pooled_mean}, 2)) AS _{scale}_squares"

    combined_df = reduce(DataFrame.union, partial_moments).selectExpr(
        "*", sum_of_squares_sql("plain"), sum_of_squares_sql("other")
    )
    return combined_df.groupBy(*map(quoted, keys)).agg(
        *aliased_exprs(**_POOLED_AGGREGATES)
    )


def classify_features(moments: DataFrame, rule: FeatureRule = LINEAR_RULE) -> DataFrame:
    """Add a ``verdict`` column: empty, constant, rare, low_variance or kept. ``moments`` must include ``n_rows``."""
    verdict_sql = f"""
        CASE WHEN n_values = 0 THEN 'empty'
             WHEN min_value = max_value THEN 'constant'
             WHEN min_value >= 0 AND n_positive / n_rows < {double_literal(rule.min_positive_rate)} THEN 'rare'
             WHEN sample_variance <= {double_literal(rule.min_variance)} THEN 'low_variance'
             ELSE 'kept' END"""
    column_exprs = {
        "sample_variance": "if(n_values > 1 AND min_value = max_value, 0d, sample_variance)",
        "n_missing": "n_rows - n_values",
        "positive_rate": "n_positive / n_rows",
        "log_applied": f"{rule.log_transform} AND coalesce(min_value >= 0, true)",
        "verdict": verdict_sql,
    }
    return moments.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def profile_features(
    cells: DataFrame,
    n_rows: int | DataFrame,
    rule: FeatureRule = LINEAR_RULE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each feature's moments and ``verdict``. Cells may be missing, so the row count is passed separately.

    With ``by``, each group is profiled separately, and ``n_rows`` is a DataFrame with each group's ``n_rows``.
    """
    return profile_from_moments(feature_moments(cells, rule, by), n_rows, rule, by)


def profile_from_moments(
    moments: DataFrame,
    n_rows: int | DataFrame,
    rule: FeatureRule = LINEAR_RULE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the same profile as ``profile_features`` from precomputed moments."""
    if isinstance(n_rows, DataFrame):
        return classify_features(join_lookup(moments, n_rows, by), rule)
    return classify_features(moments.withColumn("n_rows", lit(n_rows)), rule)


def _rank_sql(by: Sequence[str]) -> str:
    order_by = f"round(sample_variance, {VARIANCE_DECIMALS}) DESC, feature"
    return f"row_number() OVER (PARTITION BY {quote_identifiers([*by, 'verdict'])} ORDER BY {order_by})"


def rank_features(profile: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``feature_rank``, which ranks the kept features by descending variance and is null for the others."""
    return profile.withColumn(
        "feature_rank", F.expr(f"if(verdict = 'kept', {_rank_sql(by)}, NULL)")
    )


def top_features(
    profile: DataFrame, rule: FeatureRule = LINEAR_RULE, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's highest-variance kept features, up to ``rule.max_features``, with their ``feature_rank``."""
    ranked_df = profile.where("verdict = 'kept'").withColumn(
        "feature_rank", F.expr(_rank_sql(by))
    )
    return (
        ranked_df
        if rule.max_features is None
        else ranked_df.where(f"feature_rank <= {rule.max_features}")
    )


def materialize_top_features(
    profile: DataFrame, rule: FeatureRule = LINEAR_RULE
) -> DataFrame:
    """Eagerly compute ``top_features`` for an ungrouped profile."""
    ranked_df = top_features(profile, rule)
    return create_small_table(
        profile.sparkSession, collect_features(ranked_df), ranked_df.schema
    )


def select_features(profile: DataFrame, rule: FeatureRule = LINEAR_RULE) -> DataFrame:
    """Call ``materialize_top_features`` and raise ``DataValidationError`` if no feature is usable."""
    selected_df = materialize_top_features(profile, rule)
    if selected_df.isEmpty():
        raise DataValidationError(
            "No usable feature: all are empty, constant or too rarely expressed."
        )
    return selected_df


def log_transform(cells: DataFrame, pseudo_count: float = 1.0) -> DataFrame:
    """Add ``log_value``: ``log2(value + pseudo_count)`` where ``log_applied`` is true, otherwise the raw value.

    Only features with no negative values are transformed.
    """
    cells = _nullify_non_finite(cells)
    signed_features = (
        cells.where("value < 0")
        .select("feature")
        .distinct()
        .withColumn("_signed", lit(True))
    )
    log_sql = f"log2(value + {double_literal(pseudo_count)})"
    log_columns = aliased_exprs(
        log_applied="_signed IS NULL", log_value=f"if(_signed, value, {log_sql})"
    )
    return (
        join_lookup(cells, signed_features, ["feature"], "left")
        .select("*", *log_columns)
        .drop("_signed")
    )


def approximate_quartiles(cells: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each feature's quartiles with a mergeable sketch, as values whose rank is within ``rank_error``."""
    # Reserve half of the error budget for merging many partial sketches.
    sketch_sql = (
        f"percentile_approx(value, array(0.25, 0.5, 0.75), {int(2 / rank_error)})"
    )
    quartiles = aliased_exprs(
        value_q1=f"{sketch_sql}[0]",
        value_median=f"{sketch_sql}[1]",
        value_q3=f"{sketch_sql}[2]",
    )
    # With many sketches Spark uses sort-based aggregation; hashes compare much faster than names with a common prefix.
    grouped = _nullify_non_finite(cells).groupBy(
        *aliased_exprs(_hash="xxhash64(feature)"), "feature"
    )
    return grouped.agg(*aliased_exprs(n_values="count(value)"), *quartiles).drop(
        "_hash"
    )
