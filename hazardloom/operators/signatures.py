"""Saved Cox signatures: tables of ``model``, ``gene_id``, ``coef``, ``coef_se`` and ``train_mean``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazardloom.errors import require_columns
from hazardloom.functions.numbers import with_wald_statistics
from hazardloom.functions.sql import (
    array_literal,
    aliased_exprs,
    quoted,
    quote_identifiers,
)
from hazardloom.operators.cohort import Cohort
from hazardloom.operators.concordance import concordance
from hazardloom.operators.expression import expression_cells
from hazardloom.operators.features import FeatureTable, collect_features, impute_medians
from hazardloom.plans.joins import join_lookup
from hazardloom.plans.quantiles import quantiles
from hazardloom.plans.scratch import materialize
from hazardloom.plans.sizing import GroupBound

# Sum terms as integer multiples of 2^-42, which doubles add exactly regardless of summation order.
FIXED_POINT_SCALE = "pow(2, 42)"


@dataclass(frozen=True)
class Signature:
    """A linear risk model: the log-risk is the sum of ``coef * (value - mean)`` over its features."""

    features: Sequence[str]
    coefs: Sequence[float]
    means: Sequence[float]

    def log_risk_sql(self, table: FeatureTable) -> str:
        """Build the SQL expression for the log-risk of a row of ``table``; null if any signature feature is null."""
        positions = array_literal(table.positions(self.features), "int")
        terms = f"arrays_zip({positions}, {array_literal(self.coefs)}, {array_literal(self.means)})"
        typed_terms = (
            f"cast({terms} AS array<struct<position: int, coef: double, mean: double>>)"
        )
        sum_sql = f"aggregate({typed_terms}, 0d, (total, term) -> total + term.coef * (vector[term.position] - term.mean))"
        # Bind the array to a lambda variable so that the optimizer does not re-evaluate it for every term.
        return f"transform(array(features), vector -> {sum_sql})[0]"


@dataclass(frozen=True)
class ScoredProfiles:
    """Scoring results: ``scores`` per model and profile, and ``refused`` models with their ``missing_genes``."""

    scores: DataFrame
    refused: DataFrame


def _select_signature_terms(signatures: DataFrame) -> DataFrame:
    """Select the term columns from a signature table or a trained model's ``hazard_ratios`` table."""
    signatures = signatures.withColumnRenamed("gene_id", "feature")
    require_columns(signatures, "model", "feature", "coef", "train_mean")
    return signatures.select("model", "feature", "coef", "train_mean")


def load_signature(signatures: DataFrame, model: str) -> Signature:
    """Load one model's signature with its genes in code-point order. The signature is empty if the model is absent."""
    terms = sorted(
        collect_features(
            _select_signature_terms(signatures).where(col("model") == model)
        )
    )
    return Signature(
        *([term[name] for term in terms] for name in ("feature", "coef", "train_mean"))
    )


def score_profiles(expression: DataFrame, signatures: DataFrame) -> ScoredProfiles:
    """Score every profile with every signature, imputing missing values with the gene's median over all profiles.

    A model is rejected if one of its genes has no value in any profile. Scores are summed directly from the cells,
    as offsets from a baseline profile with every gene at its median. ``signatures`` may be arbitrarily large.
    """
    terms = _select_signature_terms(signatures)
    cells = join_lookup(
        expression_cells(expression).where("value IS NOT NULL"),
        terms.select("feature").distinct(),
        ["feature"],
    )
    terms_with_medians = materialize(
        terms.join(
            quantiles(cells, ["feature"], "value", {"median": 0.5}).drop("n"),
            "feature",
            "left",
        )
    )
    model_aggs = aliased_exprs(
        n_genes="count(1)",
        at_medians="sum(coef * (median - train_mean))",
        missing_genes="sort_array(collect_list(if(median IS NULL, feature, NULL)))",
    )
    models = materialize(terms_with_medians.frame.groupBy("model").agg(*model_aggs))
    valid_models = models.narrowed(
        models.frame.where("size(missing_genes) = 0").drop("missing_genes")
    )

    # Add a null-feature sentinel row per profile and per model, so that every pair joins even with no shared genes.
    profile_ids = expression.select("profile_id").distinct()
    all_cells = cells.drop("sample_barcode").unionByName(
        profile_ids, allowMissingColumns=True
    )
    all_terms = terms_with_medians.narrowed(
        terms_with_medians.frame.unionByName(
            valid_models.frame.select("model"), allowMissingColumns=True
        )
    )
    score_aggs = aliased_exprs(
        total="coalesce(sum(coef * (value - median)), 0d)", n_found="count(value)"
    )
    totals_df = (
        join_lookup(all_cells, all_terms, ["feature"])
        .groupBy("model", "profile_id")
        .agg(*score_aggs)
    )
    scores = join_lookup(totals_df, valid_models, ["model"]).select(
        "model",
        "profile_id",
        *aliased_exprs(
            risk_score="exp(at_medians + total)", n_imputed="int(n_genes - n_found)"
        ),
    )
    return ScoredProfiles(
        scores,
        models.frame.where("size(missing_genes) > 0").select("model", "missing_genes"),
    )


def validate_signatures(
    cohort: Cohort, signatures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each signature's concordance in each patient group, imputing and scoring every group independently.

    A model produces no row for a group in which one of its genes has no values.
    """
    terms = materialize(_select_signature_terms(signatures))
    genes = sorted(
        row.feature
        for row in collect_features(terms.frame.select("feature").distinct())
    )
    patient_columns = [*by, "profile_id", "patient", "duration", "event"]
    cells = impute_medians(cohort.feature_table(genes).stored(), by).cells(
        *patient_columns
    )
    log_risk_sql = f"if(count(value) = count(1), sum(rint(coef * (value - train_mean) * {FIXED_POINT_SCALE})), NULL)"
    scored_df = (
        join_lookup(cells, terms, ["feature"])
        .groupBy("model", *patient_columns)
        .agg(*aliased_exprs(log_risk=log_risk_sql))
    )
    group_bound = GroupBound(
        cohort.n_patients, terms.frame.select("model").distinct().count()
    )
    return concordance(scored_df, "log_risk", ["model", *by], group_bound=group_bound)


def top_effects(
    coefficients: DataFrame,
    feature: str = "gene_id",
    by: Sequence[str] = ("model",),
    top_n: int = 12,
    sort_by: str = "p_value",
) -> DataFrame:
    """Return forest plot data: each model's ``top_n`` features with the lowest ``sort_by``, with ``effect_rank``.

    Nulls sort last, by descending absolute coefficient. If the column does not exist, all features use that order.
    """
    require_columns(coefficients, *by, feature, "coef", "coef_se")
    effects = with_wald_statistics(coefficients.select(*by, feature, "coef", "coef_se"))
    partition_clause = f"PARTITION BY {quote_identifiers(by)}" if by else ""
    # Very small p-values underflow to 0, but their z-scores still differ.
    sort_key = (
        "-abs(z)"
        if sort_by == "p_value"
        else quoted(sort_by) if sort_by in effects.columns else "-abs(coef)"
    )
    rank_sql = f"row_number() OVER ({partition_clause} ORDER BY {sort_key} NULLS LAST, abs(coef) DESC, {quoted(feature)})"
    return effects.withColumn("effect_rank", expr(rank_sql)).where(
        f"effect_rank <= {int(top_n)}"
    )
