"""Numeric expressions for non-finite values, tail probabilities and Wald statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl

from hazardloom.functions.sql import literal_col, aliased_exprs

# The 97.5th percentile of the standard normal distribution, used for all 95% confidence intervals.
Z_95 = 1.959964
MIN_P_VALUE = 1e-300


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinity with null. Spark would otherwise sort NaN above every number."""
    # x % inf is x for finite x and NaN otherwise, so the input expression is evaluated only once.
    return nanvl(literal_col(value).try_cast("double") % float("inf"), lit(None))


def finite_or_null_sql(expr: str) -> str:
    """Return the SQL equivalent of ``finite_or_null``. ``expr`` is repeated, so it should be cheap to evaluate."""
    double_expr = f"try_cast({expr} AS double)"
    return f"if(abs({double_expr}) < double('inf'), {double_expr}, NULL)"


def log_bin_sql(expr: str, scale: float, bins_per_log_unit: int, max_bin: int) -> str:
    """Return SQL for a monotonic bin index: roughly linear within ``scale`` of zero and logarithmic beyond it."""
    return f"int(sign({expr}) * least(ceil({bins_per_log_unit} * log1p(least(abs({expr}), 1e200) / {scale})), {max_bin}))"


def chi_square_tail_sql(statistic: str) -> str:
    """Return SQL for the chi-square upper tail probability with one degree of freedom, accurate to about 13 digits.

    Spark has no built-in ``erf``. Statistics below 6 use the power series of the lower tail; the rest
    use Laplace's continued fraction, which preserves relative accuracy in the far tail.
    """
    series = "aggregate(sequence(40, 1), 1d, (rest, k) -> 1 + rest * q / (2 * k + 1))"
    fraction = "aggregate(sequence(90, 1), sqrt(q), (rest, k) -> sqrt(q) + k / rest)"
    density = "sqrt(2 / pi()) * exp(-q / 2)"
    tail = f"CASE WHEN q < 6 THEN 1 - {density} * sqrt(q) * {series} WHEN q >= 6 THEN {density} / {fraction} END"
    flush_to_zero = f"if(p < {MIN_P_VALUE}, 0d, p)"
    return f"transform(transform(array(double({statistic})), q -> {tail}), p -> {flush_to_zero})[0]"


def with_wald_statistics(coefficients: DataFrame) -> DataFrame:
    """Add ``hazard_ratio``, its 95% confidence interval, ``z`` and ``p_value``, computed from ``coef`` and ``coef_se``.

    All added columns except the hazard ratio are null unless the standard error is finite and positive.
    """
    std_error = "if(coef_se > 0 AND coef_se < double('inf'), coef_se, NULL)"
    return coefficients.select(
        "*",
        *aliased_exprs(
            hazard_ratio="exp(coef)",
            ci_lower=f"exp(coef - {Z_95}d * {std_error})",
            ci_upper=f"exp(coef + {Z_95}d * {std_error})",
            z=f"coef / {std_error}",
            p_value=chi_square_tail_sql(f"pow(coef / {std_error}, 2)"),
        ),
    )
