"""Model selection from cross-validation logs, using the one-standard-error rule.

A log has one row per fit. ``by`` lists the columns that identify a search, so many searches are evaluated in one
job. Fits are aggregated per candidate first, so a window partition is never larger than one search's grid.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from hazardloom.errors import require_columns
from hazardloom.functions.sql import aliased_exprs, quote_identifiers
from hazardloom.plans import sizing
from hazardloom.plans.joins import join_lookup, null_safe_join
from hazardloom.plans.scratch import create_small_table

# The default coarse grids.
RIDGE_PENALIZERS = (0.01, 0.05, 0.1, 0.5, 1.0)
LASSO_PENALIZERS = (0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)
PENALIZER_DECIMALS = 6

NETWORK_SETTINGS = (
    "hidden_dim1",
    "hidden_dim2",
    "dropout",
    "learning_rate",
    "batch_size",
    "batch_norm",
)

_IS_SCORED_SQL = "coalesce(status = 'ok' AND abs(c_index) < double('inf'), false)"
_SELECTED_FEATURES_SQL = "array_remove(split(coalesce(selected_features, ''), ';'), '')"
# Approximate row size of a fit including its feature list, measured in numeric values.
_FIT_WIDTH_WITH_FEATURES = 32
# Compare means to nine decimals, so that summation order cannot change the selection.
_MEAN_TOLERANCE = 1e-9
_ORDER_BY_MEAN_SQL = "round(mean_c_index, 9) DESC"


def coarse_grid(penalizers: Iterable[float]) -> list[float]:
    """Return the distinct positive penalizers in ascending order."""
    grid = sorted({float(value) for value in penalizers if value > 0})
    if not grid:
        raise ValueError("A search needs at least one positive penalizer.")
    return grid


def fine_grid(anchor: float, coarse: Iterable[float] = ()) -> list[float]:
    """Return nine log-spaced penalizers from 0.3 to 3 times ``anchor``, excluding those in the coarse grid."""
    penalizers = {
        round(anchor * 0.3 * 10 ** (step / 8), PENALIZER_DECIMALS) for step in range(9)
    }
    return sorted(penalizers - {0.0, *coarse})


def _distinct_fits(
    log: DataFrame, candidate_keys: Sequence[str], *columns: str
) -> DataFrame:
    """Deduplicate fits and add a ``score`` column. For failed fits, ``score`` and ``columns`` are null."""
    require_columns(
        log, *candidate_keys, "repeat_no", "fold_no", "status", "c_index", *columns
    )
    result_exprs = {name: f"if({_IS_SCORED_SQL}, {name}, NULL)" for name in columns}
    score_sql = f"if({_IS_SCORED_SQL}, c_index, NULL)"
    return log.select(
        *candidate_keys,
        "repeat_no",
        "fold_no",
        *aliased_exprs(score=score_sql, **result_exprs),
    ).distinct()


def _repartition_by_candidate(
    log: DataFrame, candidate_keys: Sequence[str]
) -> DataFrame:
    """Repartition by candidate to bound the fits per task before any operator buffers their feature lists.

    The lists compress so well that a partition Spark sizes by bytes can exceed a task's memory.
    """
    require_columns(log, *candidate_keys)
    spark, n_rows = log.sparkSession, log.count()
    if sizing.fits_one_task(spark, n_rows, width=_FIT_WIDTH_WITH_FEATURES):
        return log
    return log.repartition(
        sizing.task_count(spark, n_rows, _FIT_WIDTH_WITH_FEATURES), *candidate_keys
    )


def _score_candidates(
    fits: DataFrame, candidate_keys: Sequence[str], **extra: str
) -> DataFrame:
    stddev_sql = "if(min(score) < max(score), stddev_samp(score), 0d)"
    return fits.groupBy(*candidate_keys).agg(
        *aliased_exprs(
            n_scores="count(score)",
            failed_folds="count_if(score IS NULL)",
            mean_c_index="coalesce(avg(score), double('-inf'))",
            std_c_index=stddev_sql,
            sem_c_index=f"coalesce(try_divide({stddev_sql}, sqrt(count(score))), double('inf'))",
            **extra,
        )
    )


def _rank_and_select_candidates(
    candidates: DataFrame,
    by: Sequence[str],
    tiebreak_order: str,
    complexity_order: str,
    one_se: bool,
) -> DataFrame:
    """Add ``candidate_rank`` and the flags ``is_best``, ``is_eligible`` and ``is_selected``."""
    partition_clause = f"PARTITION BY {quote_identifiers(by)}"
    rank_window = (
        f"OVER ({partition_clause} ORDER BY {_ORDER_BY_MEAN_SQL}, {tiebreak_order})"
    )
    within_one_se = f"mean_c_index >= first(mean_c_index - sem_c_index) {rank_window} - {_MEAN_TOLERANCE}"
    rank_sql = f"row_number() {rank_window}"
    ranked_df = candidates.select(
        "*",
        *aliased_exprs(
            candidate_rank=rank_sql,
            is_eligible=within_one_se if one_se else f"{rank_sql} = 1",
        ),
    )
    is_selected = f"row_number() OVER ({partition_clause} ORDER BY is_eligible DESC, {complexity_order}) = 1"
    return ranked_df.select(
        "*", *aliased_exprs(is_best="candidate_rank = 1", is_selected=is_selected)
    )


def _summarize_searches(
    ranked_df: DataFrame, by: Sequence[str], one_se: bool, **outputs: tuple[str, str]
) -> DataFrame:
    """Return one row per search. Each output is a ``(flag, column)`` pair to read from the flagged candidate."""
    agg_exprs = {
        name: f"max(if({flag}, {source}, NULL))"
        for name, (flag, source) in outputs.items()
    }
    rule_sql = "'one_se'" if one_se else "'best_mean'"
    return ranked_df.groupBy(*by).agg(
        *aliased_exprs(
            selected_rule=rule_sql, n_eligible="int(count_if(is_eligible))", **agg_exprs
        )
    )


def rank_penalizers(
    log: DataFrame, by: Sequence[str], *, one_se: bool = True
) -> DataFrame:
    """Return one row per search and penalizer, with its mean concordance, rank and selection flags.

    Among candidates within one standard error of the best, select the one with the fewest features, then the
    strongest penalty. If ``one_se`` is false, select the best candidate.
    """
    candidate_keys = [*by, "penalizer"]
    fits = _distinct_fits(log, candidate_keys, "n_selected_features")
    scores = _score_candidates(
        fits, candidate_keys, mean_selected_features="avg(n_selected_features)"
    )
    complexity_order = "mean_selected_features ASC NULLS LAST, penalizer DESC"
    return _rank_and_select_candidates(
        scores, by, complexity_order, complexity_order, one_se
    )


def penalizer_search_table(
    log: DataFrame, by: Sequence[str], *, one_se: bool = True
) -> DataFrame:
    """Extend ``rank_penalizers`` with distinct and total counts of the features selected in each candidate's fits."""
    candidate_keys = [*by, "penalizer"]
    fits = _distinct_fits(
        _repartition_by_candidate(log, candidate_keys),
        candidate_keys,
        "selected_features",
    )
    exploded_df = fits.select(
        *candidate_keys, *aliased_exprs(name=f"explode_outer({_SELECTED_FEATURES_SQL})")
    )
    feature_counts = exploded_df.groupBy(*candidate_keys).agg(
        *aliased_exprs(
            unique_features="count(DISTINCT name)", total_feature_hits="count(name)"
        )
    )
    return null_safe_join(
        rank_penalizers(log, by, one_se=one_se), feature_counts, candidate_keys
    )


def choose_penalizers(
    log: DataFrame, by: Sequence[str], *, one_se: bool = True
) -> DataFrame:
    """Return one row per search summarizing the selected and best-scoring penalizers."""
    return _summarize_searches(
        rank_penalizers(log, by, one_se=one_se),
        by,
        one_se,
        selected_penalizer=("is_selected", "penalizer"),
        selected_cv_c_index=("is_selected", "mean_c_index"),
        selected_cv_sem_c_index=("is_selected", "sem_c_index"),
        selected_cv_mean_selected_features=("is_selected", "mean_selected_features"),
        best_penalizer=("is_best", "penalizer"),
        best_cv_c_index=("is_best", "mean_c_index"),
        best_cv_mean_selected_features=("is_best", "mean_selected_features"),
    )


def count_selections(log: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``frequency``, ``selection_rate`` and rank per group and ``feature``, over the scored fits."""
    fits = _distinct_fits(log, by, "selected_features").where("score IS NOT NULL")
    # Append a null sentinel to each fit's feature list so that the same aggregation also counts the fits.
    exploded_df = fits.select(
        *by,
        *aliased_exprs(
            feature=f"explode(array_append({_SELECTED_FEATURES_SQL}, string(NULL)))"
        ),
    )
    partition_clause = f"PARTITION BY {quote_identifiers(by)}"
    window_exprs = aliased_exprs(
        selection_rate=f"frequency / max(if(feature IS NULL, frequency, NULL)) OVER ({partition_clause})",
        feature_rank=f"row_number() OVER ({partition_clause} ORDER BY feature IS NULL, frequency DESC, feature)",
    )
    feature_counts = exploded_df.groupBy(*by, "feature").agg(
        *aliased_exprs(frequency="count(1)")
    )
    return feature_counts.select("*", *window_exprs).where("feature IS NOT NULL")


def feature_frequency(
    log: DataFrame, by: Sequence[str], *, one_se: bool = True
) -> DataFrame:
    """Apply ``count_selections`` to the fits at each search's ``selected_penalizer``."""
    candidate_keys = [*by, "penalizer"]
    selected_df = (
        rank_penalizers(log, by, one_se=one_se)
        .where("is_selected")
        .select(*candidate_keys)
    )
    feature_counts = count_selections(
        join_lookup(log, selected_df, candidate_keys), candidate_keys
    )
    return feature_counts.withColumnRenamed("penalizer", "selected_penalizer")


def pending_fits(
    log: DataFrame,
    by: Sequence[str],
    grids: Mapping[str, Sequence[float]],
    *,
    n_folds: int = 5,
    n_repeats: int = 3,
) -> DataFrame:
    """List the remaining fits of interrupted searches. ``grids`` maps each ``model`` (in ``by``) to its coarse grid.

    The fine grid depends on the best coarse penalizer, so its fits are listed only once the coarse stage is complete.
    """
    spark = log.sparkSession
    plan_rows = []
    for model, grid in grids.items():
        plan_rows += [
            (model, None, penalizer, "coarse", len(grid)) for penalizer in grid
        ]
        plan_rows += [
            (model, anchor, penalizer, "fine", len(grid))
            for anchor in grid
            for penalizer in fine_grid(anchor, grid)
        ]
    plan_df = create_small_table(
        spark,
        plan_rows,
        "model string, anchor double, penalizer double, stage string, grid_size int",
    )
    coarse_df = broadcast(
        plan_df.where("stage = 'coarse'").select("model", "penalizer", "grid_size")
    )
    rounded_penalizer = F.round("penalizer", PENALIZER_DECIMALS)
    fit_keys = [*by, "penalizer", "repeat_no", "fold_no"]

    completed_fits = (
        log.withColumn("penalizer", rounded_penalizer).select(*fit_keys).distinct()
    )
    is_planned = f"repeat_no BETWEEN 0 AND {n_repeats - 1} AND fold_no BETWEEN 0 AND {n_folds - 1}"
    is_coarse_done = f"count_if(grid_size IS NOT NULL AND {is_planned}) <=> max(grid_size) * {n_folds * n_repeats}"
    progress = (
        completed_fits.join(coarse_df, ["model", "penalizer"], "left")
        .groupBy(*by)
        .agg(*aliased_exprs(coarse_done=is_coarse_done))
    )
    ranked_df = (
        rank_penalizers(log, by)
        .withColumn("penalizer", rounded_penalizer)
        .join(coarse_df, ["model", "penalizer"])
    )
    anchors = ranked_df.groupBy(*by).agg(
        *aliased_exprs(best="min_by(penalizer, candidate_rank)")
    )
    searches = null_safe_join(progress, anchors, by, "left").select(
        *by, *aliased_exprs(anchor="if(coarse_done, best, NULL)")
    )
    expected_fits = (
        null_safe_join(searches, broadcast(plan_df), ["model", "anchor"])
        .withColumn("repeat_no", expr(f"explode(sequence(0, {n_repeats - 1}))"))
        .withColumn("fold_no", expr(f"explode(sequence(0, {n_folds - 1}))"))
    )
    return null_safe_join(expected_fits, completed_fits, fit_keys, "left_anti").select(
        *fit_keys, "stage"
    )


def rank_networks(
    log: DataFrame, by: Sequence[str], n_inputs: int = 120, *, one_se: bool = True
) -> DataFrame:
    """Return one row per search and network, with its mean concordance, parameter count and selection flags.

    Among networks within one standard error of the best, select the smallest, then the most strongly regularized.
    ``n_parameters`` is a nominal count for ``n_inputs`` features, with one parameter per batch-normalized unit.
    ``display_rank`` gives the display order, with the selected network first.
    """
    candidate_keys = [*by, *NETWORK_SETTINGS]
    n_parameters_sql = f"""{n_inputs + 1}L * hidden_dim1 + (hidden_dim1 + 1L) * hidden_dim2 + hidden_dim2 + 1
               + if(batch_norm, bigint(hidden_dim1) + hidden_dim2, 0)"""
    scores = _score_candidates(
        _distinct_fits(log, candidate_keys), candidate_keys
    ).withColumn("n_parameters", expr(n_parameters_sql))
    architecture_order = "hidden_dim1, hidden_dim2, batch_norm"
    tiebreak_order = (
        f"n_parameters, dropout, learning_rate, batch_size, {architecture_order}"
    )
    complexity_order = f"n_parameters, dropout DESC, learning_rate, batch_size DESC, {architecture_order}"
    display_order = f"is_selected DESC, round(mean_c_index + {_MEAN_TOLERANCE}, 4) DESC, n_parameters, candidate_rank"
    display_rank = expr(
        f"row_number() OVER (PARTITION BY {quote_identifiers(by)} ORDER BY {display_order})"
    )
    return _rank_and_select_candidates(
        scores, by, tiebreak_order, complexity_order, one_se
    ).withColumn("display_rank", display_rank)


def choose_networks(
    log: DataFrame, by: Sequence[str], n_inputs: int = 120, *, one_se: bool = True
) -> DataFrame:
    """Return one row per search summarizing the selected and best-scoring networks."""
    return _summarize_searches(
        rank_networks(log, by, n_inputs, one_se=one_se),
        by,
        one_se,
        **{f"selected_{name}": ("is_selected", name) for name in NETWORK_SETTINGS},
        selected_cv_c_index=("is_selected", "mean_c_index"),
        selected_cv_sem_c_index=("is_selected", "sem_c_index"),
        selected_cv_n_parameters=("is_selected", "n_parameters"),
        best_cv_c_index=("is_best", "mean_c_index"),
        best_cv_n_parameters=("is_best", "n_parameters"),
    )


def format_network_ranking(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Format the output of ``rank_networks`` for display: flags first, scores rounded to four decimals."""
    rounded_scores = aliased_exprs(
        mean_c_index=f"round(mean_c_index + {_MEAN_TOLERANCE}, 4)",
        sem_c_index="round(sem_c_index, 4)",
    )
    columns = ("display_rank", "is_selected", "is_best", *NETWORK_SETTINGS)
    display_df = ranked_df.select(
        *by, *columns, *rounded_scores, "n_scores", "failed_folds", "n_parameters"
    )
    return display_df.sortWithinPartitions(*by, "display_rank")
