"""Survival analysis on Apache Spark: cohorts, estimators, risk models and their validation."""

from hazardloom.errors import (
    ConvergenceError,
    DataValidationError,
    HazardloomError,
    ModelNotFittedError,
)
from hazardloom.models.cox import CoxModel, regularization_path
from hazardloom.models.cox_groups import fit_cox_by_group
from hazardloom.models.diagnostics import proportional_hazards_test
from hazardloom.operators.clinical import (
    normalize_clinical,
    normalize_survival,
    patient_outcomes,
)
from hazardloom.operators.cohort import Cohort, build_cohort
from hazardloom.operators.concordance import concordance
from hazardloom.operators.features import FeatureTable, with_interactions
from hazardloom.operators.grid_concordance import approximate_concordance
from hazardloom.operators.pairwise import pairwise_logrank
from hazardloom.operators.risk_groups import score_distribution, split_risk_groups
from hazardloom.operators.screening import FeatureRule
from hazardloom.operators.splits import (
    assign_folds,
    split_train_test,
    split_train_val_test,
)
from hazardloom.plans.scratch import scratch_scope
from hazardloom.session import get_session

__version__ = "0.3.0"

__all__ = [
    "Cohort",
    "ConvergenceError",
    "CoxModel",
    "DataValidationError",
    "FeatureRule",
    "FeatureTable",
    "HazardloomError",
    "ModelNotFittedError",
    "approximate_concordance",
    "assign_folds",
    "build_cohort",
    "concordance",
    "fit_cox_by_group",
    "get_session",
    "normalize_clinical",
    "normalize_survival",
    "pairwise_logrank",
    "patient_outcomes",
    "proportional_hazards_test",
    "regularization_path",
    "score_distribution",
    "scratch_scope",
    "split_risk_groups",
    "split_train_test",
    "split_train_val_test",
    "with_interactions",
]
