"""Univariate survival screening of genes. Patients with a null value for a gene are excluded from its result."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazardloom.functions.numbers import with_wald_statistics
from hazardloom.models.cox_groups import fit_cox_by_group
from hazardloom.operators.cohort import Cohort
from hazardloom.operators.concordance import concordance
from hazardloom.operators.features import FeatureTable
from hazardloom.operators.logrank import count_arms, logrank_from_counts
from hazardloom.operators.screening import LINEAR_RULE, FeatureRule
from hazardloom.plans import sizing
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.quantiles import quantiles
from hazardloom.plans.scratch import materialize


def _non_null_cells(cohort: Cohort) -> DataFrame:
    return cohort.cells("profile_id", "duration", "event").where("value IS NOT NULL")


def _screen_in_gene_batches(
    cells: DataFrame, n_patients: int, n_genes: int, screen: Callable[..., DataFrame]
) -> DataFrame:
    """Apply ``screen(cells, group_bound)``, hashing genes into batches if slices would be too large for one task."""
    n_batches = min(
        n_genes, math.ceil(n_patients * n_genes / sizing.capacity(cells.sparkSession))
    )
    if n_batches <= 1:
        return screen(cells, sizing.GroupBound(n_patients, n_genes))
    partitioned_df = materialize(
        cells.withColumn("panel", expr(f"pmod(xxhash64(feature), {n_batches})")),
        ["panel"],
    ).frame
    result_dfs = (
        screen(partitioned_df.where(f"panel = {batch_id}"), None)
        for batch_id in range(n_batches)
    )
    return reduce(DataFrame.union, (materialize(df).frame for df in result_dfs))


def logrank_screen(cohort: Cohort) -> DataFrame:
    """Run a log-rank test per gene, comparing patients at or above its ``median_value`` (arm a) with the rest."""
    cells = _non_null_cells(cohort)
    medians = materialize(
        quantiles(cells, ["feature"], "value", {"median_value": 0.5}).drop("n")
    )
    counts = count_arms(
        join_lookup(cells, medians, ["feature"]),
        expr("value >= median_value"),
        ["feature"],
    )
    small_groups = sizing.fits_one_task(
        cells.sparkSession, cohort.n_patients, medians.n_rows
    )
    return join_lookup(
        logrank_from_counts(counts, ["feature"], small_groups=small_groups),
        medians,
        ["feature"],
    )


def concordance_screen(cohort: Cohort) -> DataFrame:
    """Compute the exact concordance per gene, using its values as risk scores. Protective genes score below 0.5."""

    def screen(cells: DataFrame, group_bound: sizing.GroupBound | None) -> DataFrame:
        return concordance(cells, "value", ["feature"], group_bound=group_bound)

    return _screen_in_gene_batches(
        _non_null_cells(cohort), cohort.n_patients, len(cohort.matrix.names), screen
    )


def cox_screen(cohort: Cohort, rule: FeatureRule = LINEAR_RULE) -> DataFrame:
    """Fit an unpenalised univariate Cox model per eligible gene. Results are null if there is no finite optimum."""

    def screen(cells: DataFrame, group_bound: sizing.GroupBound | None) -> DataFrame:
        features_df = cells.selectExpr(
            "feature AS gene",
            "profile_id",
            "duration",
            "event",
            "array(value) AS features",
        )
        table = FeatureTable(features_df, ("value",), "profile_id")
        fits = fit_cox_by_group(
            table, ["gene"], rule=None, needs_censored=False, group_bound=group_bound
        )
        return fits.results.drop("feature").withColumnRenamed("gene", "feature")

    eligible_genes = materialize(
        cohort.profile_genes(rule).where("verdict = 'kept'").select("feature")
    )
    cells = join_lookup(_non_null_cells(cohort), eligible_genes, ["feature"])
    return with_wald_statistics(
        _screen_in_gene_batches(cells, cohort.n_patients, eligible_genes.n_rows, screen)
    )
