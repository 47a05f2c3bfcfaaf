"""Temporal and random splits of policy data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.operators.ranking import row_numbers
from fleetodds.settings import DEFAULTS, Settings

TUNING = "tuning"
VALIDATION = "validation"
TEST = "test"
PERIODS = (TUNING, VALIDATION, TEST)


def with_period(policies: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``period`` based on the snapshot date; a cutoff date belongs to the later period."""
    snapshot_date = F.col("snapshot_date")
    period = (
        F.when(snapshot_date < settings.validation_cutoff.isoformat(), TUNING)
        .when(snapshot_date < settings.test_cutoff.isoformat(), VALIDATION)
        .otherwise(TEST)
    )
    return policies.withColumn("period", period)


def in_period(*periods: str) -> Column:
    """Return a predicate that matches policies in any of the given periods."""
    return F.col("period").isin(*periods)


def with_time_prefix(policies: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Add ``time_rank``, ordered by date and id, and the smallest prefix containing each policy.

    ``first_percent`` is that prefix's percentage of all policies. Sizes are rounded to whole rows.
    """
    ranked = row_numbers(
        policies, ["snapshot_date", "policy_id"], "time_rank", size_into="_all"
    )
    cases = " ".join(
        f"WHEN time_rank <= bround(_all * {percent} / 100) THEN {percent}"
        for percent in sorted(percents)
    )
    return ranked.withColumn("first_percent", F.expr(f"CASE {cases} END")).drop("_all")


def with_random_subset(
    df: DataFrame, key: str, test_percent: int, seed: int
) -> DataFrame:
    """Add ``subset``: 'test' for exactly the given percentage of rows, rounded up, else 'fit'.

    Rows are sampled by a seeded hash of their unique key, so the split is independent of physical
    layout. Only the keys are ranked to find the cutoff; the full rows are not shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_keys = df.select(key_hash.alias("draw"), F.col(key).alias("key"))
    ranked = row_numbers(hashed_keys, ["draw", "key"], "rank", size_into="size")
    test_keys = ranked.filter(f"(rank - 1) * 100 < size * {test_percent}")
    cutoff_hash, cutoff_key = test_keys.selectExpr(
        "max_by(draw, rank)", "max_by(key, rank)"
    ).first()
    is_test = (key_hash < cutoff_hash) | (
        (key_hash == cutoff_hash) & (F.col(key) <= cutoff_key)
    )
    return df.withColumn("subset", F.when(is_test, "test").otherwise("fit"))
