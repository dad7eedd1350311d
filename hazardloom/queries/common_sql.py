"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over speed (whole-group windows, all-pairs joins) and deliberately share no code
or constants with the Spark jobs they validate.
"""

from __future__ import annotations

_WHITESPACE_REGEX = r"[\t-\r\x{85}\p{Z}]"

HAS_OUTCOME = "isfinite(duration) AND event IN (0, 1)"
MARKERS = [f"m{number:02d}" for number in range(1, 21)]


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def trim_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_REGEX}+|{_WHITESPACE_REGEX}+$', '', 'g')"


def number(cell: str) -> str:
    is_decimal = rf"regexp_full_match({trim_whitespace(cell)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return finite_or_null(
        f"CASE WHEN {is_decimal} THEN try_cast({trim_whitespace(cell)} AS DOUBLE) END"
    )


def event_code(cell: str) -> str:
    return f"""CASE
        WHEN {trim_whitespace(cell)} IN ('Alive', 'alive', 'Censored', 'censored', '0', 'LWT', '0:LIVING', 'LIVING') THEN 0
        WHEN {trim_whitespace(cell)} IN ('Dead', 'dead', 'Event', 'event', '1', '1:DECEASED', 'DECEASED') THEN 1 END"""


def gender_code(cell: str) -> str:
    return f"CASE lower({trim_whitespace(cell)}) WHEN 'male' THEN 0 WHEN 'female' THEN 1 END"


def stage_code(cell: str) -> str:
    stages = enumerate(["0", "I[ABC]?", "II[ABC]?", "III[ABC]?", "IV[AB]?"])
    when_clauses = (
        f"WHEN regexp_full_match(upper({trim_whitespace(cell)}), 'STAGE {pattern}') THEN {code}"
        for code, pattern in stages
    )
    return f"CASE {' '.join(when_clauses)} END"


def chi_square_tail(chi2: str) -> str:
    """Build SQL for the chi-square p-value (1 df), using the erf Taylor series near zero and Craig's integral elsewhere."""
    taylor = f"""list_sum(list_transform(range(25),
        lambda k: pow(-({chi2}) / 2, k) / (gamma(k + 1) * (2 * k + 1))))"""
    craig = f"list_avg(list_transform(range(400), lambda k: exp(-({chi2}) / (2 * pow(sin((k + 0.5) * pi() / 800), 2)))))"
    return f"""CASE WHEN ({chi2}) < 1 THEN 1 - sqrt(2 * ({chi2}) / pi()) * {taylor}
                    WHEN {craig} < 1e-300 THEN 0 ELSE {craig} END"""


def curves(rows: str) -> str:
    """Build a query for the Kaplan-Meier curve of each ``grp`` in ``rows``."""
    ci_margin = "1.959964 * sqrt(greenwood) / abs(ln(survival_prob))"
    return f"""
    WITH observed AS (SELECT grp, duration, event FROM ({rows}) WHERE {HAS_OUTCOME}),
    steps AS (
        SELECT grp, duration, sum(event) AS n_events, sum(1 - event) AS n_censored FROM observed GROUP BY ALL
        UNION ALL SELECT grp, 0, 0, 0 FROM observed GROUP BY grp HAVING min(duration) > 0),
    risk AS (SELECT *, sum(n_events + n_censored) OVER (PARTITION BY grp ORDER BY duration DESC) AS at_risk FROM steps),
    products AS (
        SELECT *, product(1 - n_events / at_risk) OVER earlier AS survival_prob,
               sum(n_events / nullif(at_risk * (at_risk - n_events), 0)) OVER earlier AS greenwood
        FROM risk WINDOW earlier AS (PARTITION BY grp ORDER BY duration))
    SELECT grp, duration, at_risk::BIGINT AS at_risk, n_events::BIGINT AS n_events, n_censored::BIGINT AS n_censored,
           survival_prob,
           CASE WHEN survival_prob IN (0, 1) THEN survival_prob ELSE pow(survival_prob, exp({ci_margin})) END AS ci_lower,
           CASE WHEN survival_prob IN (0, 1) THEN survival_prob ELSE pow(survival_prob, exp(-{ci_margin})) END AS ci_upper
    FROM products"""


def logrank(rows: str) -> str:
    """Build a query for the log-rank test of the ``in_a`` rows against the rest, for each ``grp`` in ``rows``."""
    return f"""
    WITH steps AS (
        SELECT grp, duration, sum(event) AS d, sum(event * in_a::INT) AS d_a,
               sum(sum(in_a::INT)) OVER later AS a, sum(sum(1 - in_a::INT)) OVER later AS b
        FROM ({rows}) WHERE {HAS_OUTCOME} GROUP BY grp, duration
        WINDOW later AS (PARTITION BY grp ORDER BY duration DESC)),
    sums AS (
        SELECT grp, max(a)::BIGINT AS n_a, max(b)::BIGINT AS n_b, sum(d_a)::BIGINT AS observed_a,
               sum(d - d_a)::BIGINT AS observed_b, sum(d * a / (a + b)) AS expected_a,
               sum(CASE WHEN a + b > 1 THEN a * b * d * (a + b - d) / (pow(a + b, 2) * (a + b - 1)) ELSE 0 END)
                   AS logrank_variance,
               pow(observed_a - expected_a, 2) / nullif(logrank_variance, 0) AS ratio
        FROM steps GROUP BY grp),
    tests AS (SELECT * EXCLUDE (ratio), CASE WHEN ratio < 1e-12 THEN 0 ELSE ratio END AS chi2 FROM sums)
    SELECT *, {chi_square_tail("chi2")} AS p_value FROM tests"""


def concordance(rows: str) -> str:
    """Build a query for Harrell's C-index of ``score`` for each ``grp`` in ``rows``, using an all-pairs self-join."""
    return f"""
    WITH cases AS (SELECT grp, duration, event, score FROM ({rows}) WHERE {HAS_OUTCOME} AND isfinite(score)),
    pairs AS (
        SELECT a.grp, count(*) AS total, count_if(a.score > b.score) AS ordered, count_if(a.score = b.score) AS even
        FROM cases a JOIN cases b ON a.grp = b.grp
        WHERE a.event = 1 AND (b.duration > a.duration OR (b.duration = a.duration AND b.event = 0))
        GROUP BY a.grp)
    SELECT grp, n_cases, coalesce(total, 0) AS n_pairs, coalesce(ordered, 0)::BIGINT AS n_concordant,
           coalesce(even, 0)::BIGINT AS n_tied, (ordered + even / 2) / total AS c_index
    FROM (SELECT grp, count(*) AS n_cases FROM cases GROUP BY grp) LEFT JOIN pairs USING (grp)"""


def feature_profile(cells: str, min_positive_rate: float = 0.1) -> str:
    """Build a query for the statistics, verdict and rank per ``grp`` and ``feature``. ``cells`` must include ``n_rows``."""
    return f"""
    WITH moments AS (
        SELECT grp, feature, count(value) AS n_values, n_rows - n_values AS n_missing,
               min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
               CASE WHEN n_values > 1 AND min_value = max_value THEN 0 ELSE var_samp(value) END AS sample_variance,
               count(*) FILTER (value > 0) / n_rows AS positive_rate
        FROM ({cells}) GROUP BY grp, feature, n_rows),
    judged AS (
        SELECT *, CASE WHEN n_values = 0 THEN 'empty'
                       WHEN min_value = max_value THEN 'constant'
                       WHEN min_value >= 0 AND positive_rate < {min_positive_rate}::DOUBLE THEN 'rare'
                       WHEN sample_variance <= 1e-8 THEN 'low_variance'
                       ELSE 'kept' END AS verdict
        FROM moments)
    SELECT *, CASE WHEN verdict = 'kept' THEN
        row_number() OVER (PARTITION BY grp, verdict ORDER BY round(sample_variance, 9) DESC, feature)::INT
        END AS feature_rank
    FROM judged"""
