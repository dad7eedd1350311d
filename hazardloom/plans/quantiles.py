"""Exact order statistics and quantiles per group, without a full sort or shuffle of the values.

The first pass builds a fine-grained histogram to locate the bin containing each target rank. The second pass
filters the values to those bins and sorts only that subset.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazardloom.functions.numbers import finite_or_null_sql
from hazardloom.functions.sql import (
    double_literal,
    aliased_exprs,
    quoted,
    quote_identifiers,
)
from hazardloom.plans import sizing
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.ordered import OrderedRows
from hazardloom.plans.scratch import materialize

# Log-scale bins, monotonic in the value and about 2% wide, so the full double range needs fewer than 140,000 bins.
_BIN_SQL = "if(_value = 0, 0, int(sign(_value) * (floor(48 * ln(abs(double(_value)))) + 40000)))"


def _contains_rank_sql(rank: str, last_rank: str, size: str) -> str:
    """Build a SQL predicate that checks whether ``rank`` is among the ``size`` ranks ending at ``last_rank``."""
    return f"({rank}) BETWEEN {last_rank} - {size} + 1 AND {last_rank}"


def _rank_values_in_target_bins(
    values_df: DataFrame, group_cols: Sequence[str], ranks: Iterable[str]
) -> DataFrame:
    """Return the distinct values in the target bins, with their count (``_copies``) and highest rank (``_last``)."""
    binned_df = values_df.withColumn("_bin", expr(_BIN_SQL))
    partition_clause = f"PARTITION BY {quote_identifiers(group_cols)}"
    bin_keys = [*group_cols, "_bin"]
    histogram_df = binned_df.groupBy(*bin_keys).agg(
        *aliased_exprs(_size="sum(_copies)")
    )
    bin_offsets_df = histogram_df.selectExpr(
        "*",
        f"sum(_size) OVER ({partition_clause} ORDER BY _bin ROWS UNBOUNDED PRECEDING) - _size AS _below",
        f"sum(_size) OVER ({partition_clause}) AS n",
    )
    is_target_bin = " OR ".join(
        _contains_rank_sql(rank, "_below + _size", "_size") for rank in ranks
    )
    target_bins = materialize(
        bin_offsets_df.where(is_target_bin), largest="coalesce(max(_size), 0)"
    )
    bins_fit_one_task = sizing.fits_one_task(
        values_df.sparkSession, target_bins.measures["largest"]
    )
    candidates_df = join_lookup(binned_df, target_bins, bin_keys)
    if bins_fit_one_task:
        candidates_df = candidates_df.repartition(*bin_keys)
    value_counts_df = candidates_df.groupBy(*bin_keys, "_below", "n", "_value").agg(
        *aliased_exprs(_copies="sum(_copies)")
    )
    ranked = OrderedRows.of(
        value_counts_df, bin_keys, "_value", small_groups=bins_fit_one_task
    ).accumulate(_within="_copies")
    return ranked.with_columns(_last="_below + _within").frame


def order_statistics(
    frame: DataFrame,
    by: Sequence[str],
    value: str,
    ranks: Mapping[str, str],
    *,
    copies: str = "1L",
    small_groups: bool = False,
) -> DataFrame:
    """Return one row per non-empty group with the value count ``n`` and a column for each entry of ``ranks``.

    ``ranks`` maps output column names to 1-based ranks, given as SQL expressions of ``n``. ``value`` and its
    frequency weight ``copies`` are also SQL expressions. Null values are ignored. Set ``small_groups`` to sort each
    group directly; the caller is responsible for checking that the groups are small.
    """
    values_df = frame.select(*by, *aliased_exprs(_value=value, _copies=copies))
    # True for every non-null value. Serves as the window partition key below when there are no grouping columns.
    values_df = values_df.withColumn(
        "_present", expr("abs(double(_value)) >= 0")
    ).where("_present")
    group_cols = list(by) or ["_present"]
    if small_groups:
        cumulative = OrderedRows.of(
            values_df, group_cols, "_value", small_groups=True
        ).accumulate(_last="_copies")
        ranked_df = cumulative.with_columns(n="_last_total").frame
    else:
        ranked_df = _rank_values_in_target_bins(values_df, group_cols, ranks.values())
    agg_exprs = {
        name: f"max(if({_contains_rank_sql(rank, '_last', '_copies')}, _value, NULL))"
        for name, rank in ranks.items()
    }
    return (
        ranked_df.groupBy(*group_cols, "n")
        .agg(*aliased_exprs(**agg_exprs))
        .drop("_present")
    )


def quantiles(
    frame: DataFrame,
    by: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    **options,
) -> DataFrame:
    """Return the count ``n`` and linearly interpolated quantiles of the finite values in each group that has any.

    ``options`` are passed to ``order_statistics``.
    """
    ranks, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        position = f"({double_literal(probability)} * (n - 1))"
        low = f"_low_{name}"
        high = f"_high_{name}"
        weight = f"({position} - floor({position}))"
        ranks[low], ranks[high] = f"floor({position}) + 1", f"ceil({position}) + 1"
        quantile_exprs[name] = (
            f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
        )
    order_stats_df = order_statistics(
        frame, by, finite_or_null_sql(quoted(column)), ranks, **options
    )
    return order_stats_df.select(*by, "n", *aliased_exprs(**quantile_exprs))
