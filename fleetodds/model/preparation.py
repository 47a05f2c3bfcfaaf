"""Define feature preprocessing and fit its parameters on the training rows.

Numeric features are median-imputed, given a missing indicator if they have nulls, and standardized.
Categorical features are mode-imputed and one-hot encoded.
"""

import math
import sys
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetodds.errors import FitError
from fleetodds.operators.categories import category_counts
from fleetodds.operators.quantiles import exact_quantiles
from fleetodds.operators.reshape import (
    MAX_CONDITION_BITS,
    restore_feature_names,
    unpivot_numeric,
    explode_bitmask,
    explode_by_condition,
    with_condition_bitmask,
)
from fleetodds.operators.staging import run_concurrently
from fleetodds.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class ScaledInput:
    """A standardized input: either a feature imputed with ``fill`` or its 0/1 missing indicator."""

    feature: str
    fill: float | None
    mean: float
    scale: float

    @property
    def is_flag(self) -> bool:
        return self.fill is None

    @property
    def name(self) -> str:
        return f"missing:{self.feature}" if self.is_flag else self.feature

    @property
    def when_missing(self) -> float:
        """The standardized value of this input when the feature is null."""
        return ((1.0 if self.is_flag else self.fill) - self.mean) / self.scale


@dataclass(frozen=True)
class Vocabulary:
    """A feature's sorted categories, one per one-hot input, and the fill value for nulls."""

    feature: str
    categories: tuple[str, ...]
    fill: str

    @property
    def names(self) -> list[str]:
        return [f"{self.feature}={category}" for category in self.categories]

    def mapped_to(self, values: Iterable[float]) -> dict[str | None, float]:
        """Map each category to a value; ``None`` maps to the fill category's value."""
        mapping = dict(zip(self.categories, values, strict=True))
        return {**mapping, None: mapping[self.fill]}


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing in slot order: imputed numerics, missing indicators, then categories."""

    scaled: tuple[ScaledInput, ...]
    vocabularies: tuple[Vocabulary, ...] = ()

    @classmethod
    def unscaled(cls, features: Sequence[str]) -> "Preparation":
        """Create a preparation that leaves numeric features unscaled and fills nulls with 0."""
        return cls(
            tuple(ScaledInput(name, fill=0.0, mean=0.0, scale=1.0) for name in features)
        )

    @property
    def input_names(self) -> list[str]:
        names = [scaled.name for scaled in self.scaled]
        return names + [
            name for vocabulary in self.vocabularies for name in vocabulary.names
        ]

    @property
    def features(self) -> list[str]:
        return list(
            dict.fromkeys(spec.feature for spec in self.scaled + self.vocabularies)
        )

    def without(self, features: Collection[str]) -> "Preparation":
        """Return a copy that excludes all inputs derived from the given features."""
        return Preparation(
            tuple(scaled for scaled in self.scaled if scaled.feature not in features),
            tuple(
                vocab for vocab in self.vocabularies if vocab.feature not in features
            ),
        )


@dataclass(frozen=True, eq=False)
class Cohort:
    """The labelled rows matching a condition, with preprocessing fitted on those rows only."""

    condition: Column
    rows: int
    claims: int
    preparation: Preparation

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.claims < self.rows


def fit_cohorts(
    labelled_df: DataFrame,
    conditions: Sequence[Column],
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> list[Cohort]:
    """Fit preprocessing for one cohort per condition, in a few shared passes. Cohorts may overlap.

    ``labelled_df`` is scanned several times, so it should be persisted or materialized.
    """
    if 1 < len(conditions) <= MAX_CONDITION_BITS:
        cohort_df = with_condition_bitmask(labelled_df, conditions, "cohort")
        return _fit_preparations(
            cohort_df, conditions, numeric, categorical, bits="cohort"
        )
    return _fit_preparations(
        explode_by_condition(labelled_df, conditions, "cohort"),
        conditions,
        numeric,
        categorical,
    )


def fit_cohorts_by_group(
    labelled_df: DataFrame, column: str, num_groups: int
) -> list[Cohort]:
    """Fit preprocessing for one cohort per group, grouping by the zero-based ID in ``column``."""
    conditions = [F.expr(f"{column} = {group_id}") for group_id in range(num_groups)]
    cohort_df = labelled_df.withColumn("cohort", F.col(column))
    return _fit_preparations(
        cohort_df, conditions, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def _fit_preparations(
    cohort_df: DataFrame,
    conditions: Sequence[Column],
    numeric: Sequence[str],
    categorical: Sequence[str],
    bits: str | None = None,
) -> list[Cohort]:
    summaries, vocabularies = run_concurrently(
        cohort_df.sparkSession,
        lambda: _collect_numeric_summaries(cohort_df, ["target", *numeric], bits),
        lambda: _collect_vocabularies(cohort_df, categorical, bits),
    )
    cohorts = []
    for cohort_id, condition in enumerate(conditions):
        label_stats = summaries.get((cohort_id, "target"))
        if label_stats is None:
            cohorts.append(Cohort(condition, 0, 0, Preparation(())))
            continue
        feature_stats = [summaries[cohort_id, name] for name in numeric]
        imputed = [
            _imputed_input(stats) for stats in feature_stats if stats.value_count
        ]
        indicators = [
            _missing_indicator_input(stats)
            for stats in feature_stats
            if stats.value_count < stats.row_count
        ]
        cohort_vocabs = [
            vocabularies[cohort_id, name]
            for name in categorical
            if (cohort_id, name) in vocabularies
        ]
        preparation = Preparation((*imputed, *indicators), tuple(cohort_vocabs))
        claim_count = round(label_stats.mean * label_stats.row_count)
        cohorts.append(
            Cohort(condition, label_stats.row_count, claim_count, preparation)
        )
    return cohorts


def _collect_numeric_summaries(
    cohort_df: DataFrame, features: Sequence[str], bits: str | None
) -> dict[tuple[int, str], Row]:
    unpivoted_df = unpivot_numeric(cohort_df, features, ["cohort"])
    quantiles_df = exact_quantiles(unpivoted_df, ["cohort", "feature_no"], 2, bits)
    return {
        (row.cohort, row.feature): row
        for row in restore_feature_names(quantiles_df, features).collect()
    }


def _collect_vocabularies(
    cohort_df: DataFrame, features: Sequence[str], bits: str | None
) -> dict[tuple[int, str], Vocabulary]:
    """Compute vocabularies and modes in Spark. Each is part of a model, so it fits in memory."""
    if not features:
        return {}
    counts_df = category_counts(cohort_df, features, ["cohort"]).filter(
        "category IS NOT NULL"
    )
    if bits:
        exploded_df = explode_bitmask(counts_df, bits).repartition("cohort", "feature")
        counts_df = exploded_df.groupBy("cohort", "feature", "category").agg(
            F.expr("sum(policies) AS policies")
        )
    vocabularies_df = counts_df.groupBy("cohort", "feature").agg(
        F.expr("sort_array(collect_list(category))"),
        F.expr("min(struct(-policies, category)).category"),
    )
    return {
        (cohort_id, feature): Vocabulary(
            feature, tuple(map(sys.intern, categories)), fill
        )
        for cohort_id, feature, categories, fill in vocabularies_df.toLocalIterator()
    }


def _imputed_input(summary: Row) -> ScaledInput:
    """Build a median-imputed input, deriving its scaling from the summary to avoid another pass."""
    minimum, median, maximum = (quantile.value for quantile in summary.quantiles)
    if minimum == maximum:
        return ScaledInput(summary.feature, median, mean=median, scale=1.0)
    non_null_rate = summary.value_count / summary.row_count
    delta = summary.mean - median
    variance = (
        non_null_rate * summary.variance
        + non_null_rate * (1 - non_null_rate) * delta * delta
    )
    if not math.isfinite(variance):
        raise FitError(f"{summary.feature} holds values too large to be standardized")
    return ScaledInput(
        summary.feature,
        median,
        median + non_null_rate * delta,
        math.sqrt(variance) or 1.0,
    )


def _missing_indicator_input(summary: Row) -> ScaledInput:
    null_rate = (summary.row_count - summary.value_count) / summary.row_count
    return ScaledInput(
        summary.feature, None, null_rate, math.sqrt(null_rate * (1 - null_rate)) or 1.0
    )
