"""DuckDB SQL equivalents of the queries in ``searches``."""

_IS_SUCCESSFUL_FIT = "coalesce(status = 'ok' AND isfinite(c_index), false)"
_SCORE_AGGREGATES = """
    count(score) AS n_scores, count(*) - count(score) AS failed_folds, coalesce(avg(score), '-inf') AS mean_c_index,
    CASE WHEN count(DISTINCT score) > 1 THEN stddev_samp(score) ELSE 0 END AS std_c_index,
    CASE WHEN n_scores > 0 THEN std_c_index / sqrt(n_scores) ELSE 'inf' END AS sem_c_index"""

_PENALIZER_FITS = f"""
SELECT DISTINCT *, CASE WHEN {_IS_SUCCESSFUL_FIT} THEN c_index END AS score,
       list_filter(string_split(CASE WHEN {_IS_SUCCESSFUL_FIT} THEN coalesce(selected_features, '') ELSE '' END, ';'),
                   lambda name: name != '') AS names
FROM penalizer_folds"""

PENALIZER_CANDIDATES = f"""
SELECT *, row_number() OVER (PARTITION BY run_id, model
    ORDER BY round(mean_c_index, 9) DESC, mean_selected_features NULLS LAST, penalizer DESC)::INT AS candidate_rank
FROM (
    SELECT run_id, model, penalizer, {_SCORE_AGGREGATES},
           avg(n_selected_features) FILTER (score IS NOT NULL) AS mean_selected_features,
           len(list_distinct(flatten(list(names)))) AS unique_features, sum(len(names))::BIGINT AS total_feature_hits
    FROM ({_PENALIZER_FITS}) GROUP BY run_id, model, penalizer)"""

PENALIZER_CHOICES = f"""
WITH candidates AS ({PENALIZER_CANDIDATES})
SELECT run_id, model, 'one_se' AS selected_rule, (count(*) OVER (PARTITION BY run_id, model))::INT AS n_eligible,
       best.penalizer AS best_penalizer, best.mean_c_index AS best_mean_c_index, own.penalizer AS selected_penalizer,
       own.mean_c_index AS selected_mean_c_index, own.sem_c_index AS selected_sem_c_index,
       own.mean_selected_features AS selected_mean_features
FROM candidates own JOIN candidates best USING (run_id, model)
WHERE best.candidate_rank = 1 AND (best.n_scores = 0 OR own.mean_c_index >= best.mean_c_index - best.sem_c_index - 1e-9)
QUALIFY row_number() OVER (
    PARTITION BY run_id, model ORDER BY own.mean_selected_features NULLS LAST, own.penalizer DESC) = 1"""

SELECTION_FREQUENCY = f"""
WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, model) AS n_fits
    FROM ({_PENALIZER_FITS}) JOIN ({PENALIZER_CHOICES}) USING (run_id, model)
    WHERE penalizer = selected_penalizer AND score IS NOT NULL)
SELECT run_id, model, feature, selected_penalizer, count(*) AS frequency, count(*) / n_fits AS selection_rate,
       row_number() OVER (PARTITION BY run_id, model ORDER BY count(*) DESC, feature)::INT AS feature_rank
FROM (SELECT *, unnest(names) AS feature FROM chosen) GROUP BY run_id, model, feature, selected_penalizer, n_fits"""


def _pending_fits_sql(grid_table: str) -> str:
    return f"""
    SELECT run_id, model, penalizer, (fit // 5)::INT AS repeat_no, (fit % 5)::INT AS fold_no
    FROM (SELECT *, unnest(range(15)) AS fit FROM {grid_table})
    EXCEPT SELECT run_id, model, round(penalizer, 6), repeat_no, fold_no FROM penalizer_folds"""


PENDING_FITS = f"""
WITH coarse AS (
    SELECT run_id, model, unnest(CASE model WHEN 'cox' THEN [0.01, 0.05, 0.1, 0.5, 1]
        WHEN 'lasso' THEN [0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 1] END)::DOUBLE AS penalizer
    FROM (SELECT DISTINCT run_id, model FROM penalizer_folds)),
coarse_owed AS ({_pending_fits_sql("coarse")}),
anchors AS (
    SELECT run_id, model, arg_min(coarse.penalizer, candidate_rank) AS anchor
    FROM coarse JOIN ({PENALIZER_CANDIDATES}) ranked USING (run_id, model) ANTI JOIN coarse_owed USING (run_id, model)
    WHERE coarse.penalizer = round(ranked.penalizer, 6) GROUP BY run_id, model),
fine AS (
    SELECT run_id, model, round(anchor * 0.3 * pow(10, unnest(range(9)) / 8), 6) AS penalizer FROM anchors
    EXCEPT SELECT * FROM coarse)
SELECT *, 'coarse' AS stage FROM coarse_owed UNION ALL SELECT *, 'fine' FROM ({_pending_fits_sql("fine")})"""

_HYPERPARAMETER_COLUMNS = (
    "hidden_dim1, hidden_dim2, dropout, learning_rate, batch_size, batch_norm"
)
_ARCHITECTURE_COLUMNS = "hidden_dim1, hidden_dim2, batch_norm"
_RANKING_ORDER = f"round(mean_c_index, 9) DESC, n_parameters, dropout, learning_rate, batch_size, {_ARCHITECTURE_COLUMNS}"

NETWORK_RANKING = f"""
WITH candidates AS (
    SELECT run_id, {_HYPERPARAMETER_COLUMNS}, {_SCORE_AGGREGATES},
           (121 * hidden_dim1 + (hidden_dim1 + 1) * hidden_dim2 + hidden_dim2 + 1
            + batch_norm::INT * (hidden_dim1 + hidden_dim2))::BIGINT AS n_parameters
    FROM (SELECT DISTINCT *, CASE WHEN {_IS_SUCCESSFUL_FIT} THEN c_index END AS score FROM neural_folds)
    GROUP BY run_id, {_HYPERPARAMETER_COLUMNS}),
bars AS (
    SELECT run_id, mean_c_index - sem_c_index - 1e-9 AS bar FROM candidates
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {_RANKING_ORDER}) = 1),
flagged AS (
    SELECT * EXCLUDE (bar, std_c_index), row_number() OVER (PARTITION BY run_id ORDER BY {_RANKING_ORDER}) = 1 AS is_best,
           row_number() OVER (PARTITION BY run_id ORDER BY mean_c_index < bar, n_parameters, dropout DESC,
                              learning_rate, batch_size DESC, {_ARCHITECTURE_COLUMNS}) = 1 AS is_selected
    FROM candidates JOIN bars USING (run_id))
SELECT *, row_number() OVER (PARTITION BY run_id
    ORDER BY is_selected DESC, round(mean_c_index + 1e-9, 4) DESC, n_parameters, {_RANKING_ORDER})::INT AS display_rank
FROM flagged"""

MODEL_SUMMARIES = f"""
SELECT run_id, model, selected_rule, selected_mean_c_index AS selected_cv_c_index,
       selected_sem_c_index AS selected_cv_sem_c_index, best_mean_c_index AS best_cv_c_index, selected_penalizer,
       selected_mean_features AS selected_cv_mean_selected_features
FROM ({PENALIZER_CHOICES}) WHERE model IN ('cox', 'lasso')
UNION ALL BY NAME
SELECT run_id, 'deep' AS model, 'one_se' AS selected_rule, mean_c_index AS selected_cv_c_index,
       sem_c_index AS selected_cv_sem_c_index,
       max(mean_c_index) FILTER (is_best) OVER (PARTITION BY run_id) AS best_cv_c_index,
       {", ".join(f"{name} AS selected_{name}" for name in _HYPERPARAMETER_COLUMNS.split(", "))},
       n_parameters AS selected_cv_n_parameters
FROM ({NETWORK_RANKING}) QUALIFY is_selected"""
