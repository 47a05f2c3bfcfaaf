"""Claim model training."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.errors import FitError
from fleetodds.model.newton import fit_by_newton
from fleetodds.model.preparation import Cohort, fit_cohorts, fit_cohorts_by_group
from fleetodds.model.risk_model import FitSpec, RiskModel
from fleetodds.settings import DEFAULTS, Settings


def fit_models(
    labelled_df: DataFrame, specs: Sequence[FitSpec], settings: Settings = DEFAULTS
) -> list[RiskModel | None]:
    """Fit one model per spec in shared data passes, with ``None`` where a cohort lacks a class."""
    valid_specs = [
        spec for spec in dict.fromkeys(specs) if spec.cohort.has_both_classes
    ]
    cohorts = list(dict.fromkeys(spec.cohort for spec in valid_specs))
    conditions = [cohort.condition for cohort in cohorts]
    cohort_ids = F.array(
        *(F.when(cond, i).otherwise(-1) for i, cond in enumerate(conditions))
    )
    cohort_df = labelled_df.filter(reduce(or_, conditions, F.lit(False)))
    cohort_df = cohort_df.withColumn("cohorts", F.array_remove(cohort_ids, -1))
    models = fit_by_newton(cohort_df, cohorts, valid_specs, settings.max_iterations)
    models_by_spec = dict(zip(valid_specs, models, strict=True))
    return [models_by_spec.get(spec) for spec in specs]


def train_model(
    labelled_df: DataFrame,
    condition: Column | None = None,
    settings: Settings = DEFAULTS,
) -> RiskModel:
    """Fit preprocessing and one model with the standard C, filtering by ``condition`` if given."""
    (cohort,) = fit_cohorts(
        labelled_df, [F.lit(True) if condition is None else condition]
    )
    require_both_classes(cohort, "the rows to be fitted")
    return fit_models(labelled_df, [FitSpec(cohort, settings.standard_c)], settings)[0]


def train_per_condition(
    labelled_df: DataFrame, conditions: Sequence[Column], settings: Settings = DEFAULTS
) -> list[RiskModel | None]:
    """Train one model per condition, like ``train_model`` but in shared data passes.

    The result is ``None`` for any condition whose rows lack a class.
    """
    cohorts = fit_cohorts(labelled_df, conditions) if conditions else []
    return fit_models(
        labelled_df,
        [FitSpec(cohort, settings.standard_c) for cohort in cohorts],
        settings,
    )


def train_per_group(
    labelled_df: DataFrame, column: str, num_groups: int, settings: Settings = DEFAULTS
) -> list[RiskModel]:
    """Train one model per zero-based group ID in ``column``, like ``train_model``.

    Each row is processed once per pass, and the number of passes does not grow with the number of
    groups. Performance is best when the rows are clustered by group.
    """
    cohorts = fit_cohorts_by_group(labelled_df, column, num_groups)
    for group_id, cohort in enumerate(cohorts):
        require_both_classes(cohort, f"the rows of group {group_id}")
    specs = [FitSpec(cohort, settings.standard_c) for cohort in cohorts]
    cohort_df = labelled_df.withColumn("cohorts", F.array(column))
    return fit_by_newton(cohort_df, cohorts, specs, settings.max_iterations)


def require_both_classes(cohort: Cohort, description: str) -> None:
    """Raise a ``FitError`` unless the cohort has policies with and without a claim."""
    if not cohort.has_both_classes:
        claim_summary = f"{cohort.claims} of {cohort.rows} have a claim"
        raise FitError(f"{description} need both classes, but {claim_summary}")
