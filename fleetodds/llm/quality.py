"""Quality filters with thresholds calibrated to bound the false rejection rate.

Each rule is a ratio with a conventional limit. A scale factor for the limits is calibrated per
stratum on labelled documents, following Learn then Test (Angelopoulos et al., 2021): candidate
factors are tested from lenient to strict with an exact binomial test, until one fails. This
fixed-sequence testing corrects for multiple candidates, and Bonferroni for multiple strata.
"""

from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetodds.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from fleetodds.llm.corpus import select_keyed_texts, exclude_rows_by_key
from fleetodds.llm.text_signals import compute_text_signals
from fleetodds.operators.joins import lookup_join
from fleetodds.sources.scratch import stage_table, working_tables

# Rule name -> (ratio of text signals, limit at a scale factor of 1).
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.1),
    "capitals": ("try_divide(n_capital_words, n_words)", 0.2),
    "letterless_words": ("try_divide(n_letterless_words, n_words)", 0.2),
    "top_word": ("try_divide(n_top_word, n_words)", 0.2),
    "echoed_words": ("try_divide(n_echo_words, n_words)", 0.2),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.15),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.3),
}
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# The candidate factors are 2 ** (level / 4), from 64 down to 1/4.
_LEVELS_PER_DOUBLING = 4
_LEVELS = range(24, -9, -1)

_CUTOFF_SCHEMA = """
    stratum string, n_good long, n_bad long, max_level int, limit_factor double,
    good_rejected long, bad_rejected long, false_rejection_bound double
"""


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """A maximum false rejection rate that holds for all strata jointly at the given confidence.

    Applies to documents that pass the base rule, assuming the labels are a random sample of them.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("the share and the confidence must lie between 0 and 1")


@dataclass(frozen=True)
class QualityReport:
    """Per-document results, plus the cutoff and calibration statistics of each labelled stratum."""

    verdicts: DataFrame
    cutoffs: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> QualityReport:
    """Calibrate the rules on ``labels`` (``doc_id``, ``quality`` 0 or 1) and evaluate every row.

    Each result has the row's key, id and signals, ``base_failed``, ``kept``, and the ``worst_rule``
    with its ``severity`` (the rule's ratio divided by its limit). Null and empty texts fail the
    base rule; a document exactly at a cutoff is kept. Null is treated as a separate stratum. If a
    stratum has too few good labels to certify any cutoff, only the base rule applies. Labels with
    nulls are ignored, and labelled texts are deduplicated because duplicates add no evidence. Texts
    are not truncated, other columns are ignored, and empty input produces no results.
    """
    texts = select_keyed_texts(
        docs, "doc_id", F.col(stratum).cast("string").alias("stratum")
    )
    with working_tables(docs.sparkSession) as stage:
        rule_results = _with_rule_results(stage_table(compute_text_signals(texts)))
        cutoffs = stage_table(
            _calibrate_cutoffs(stage(_count_labels(rule_results, labels)), guarantee)
        )
    joined = lookup_join(
        rule_results, cutoffs.select("stratum", "max_level"), ["stratum"]
    )
    within_cutoff = F.coalesce(F.col("level") <= F.col("max_level"), F.lit(True))
    verdicts = joined.withColumn("kept", ~F.col("base_failed") & within_cutoff)
    return QualityReport(verdicts.drop("level", "max_level"), cutoffs.drop("max_level"))


def filter_quality_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return rows that pass ``evaluate_quality``. Rows with the same id and text share a result."""
    verdicts = evaluate_quality(docs, labels, stratum, guarantee).verdicts
    return exclude_rows_by_key(docs, verdicts.filter(~F.col("kept")))


def choose_cutoff(
    levels: np.ndarray,
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    max_rate: float,
    alpha: float,
) -> dict:
    """Select the certified cutoff with the fewest misclassifications, given label counts per level.

    Ties are broken by taking the middle candidate, which maximises the margin on both sides.
    """
    n_good = int(good_counts.sum())
    label_totals = {"n_good": n_good, "n_bad": int(bad_counts.sum())}
    good_rejected = {level: int(good_counts[levels > level].sum()) for level in _LEVELS}
    bad_rejected = {level: int(bad_counts[levels > level].sum()) for level in _LEVELS}
    certified = list(
        takewhile(
            lambda level: binomial_cdf(good_rejected[level], n_good, max_rate) <= alpha,
            _LEVELS,
        )
    )
    if not certified:
        return label_totals
    best_gain = max(bad_rejected[level] - good_rejected[level] for level in certified)
    best_levels = [
        level
        for level in certified
        if bad_rejected[level] - good_rejected[level] == best_gain
    ]
    level = best_levels[(len(best_levels) - 1) // 2]
    return label_totals | {
        "max_level": level,
        "limit_factor": 2 ** (level / _LEVELS_PER_DOUBLING),
        "good_rejected": good_rejected[level],
        "bad_rejected": bad_rejected[level],
        "false_rejection_bound": clopper_pearson_upper_bound(
            good_rejected[level], n_good, alpha
        ),
    }


def _with_rule_results(signals: DataFrame) -> DataFrame:
    """Add the base rule result, the worst rule, and the strictest ``level`` the document passes."""

    def score_rule(name: str, ratio: str, limit: float) -> Column:
        severity = F.zeroifnull(F.expr(ratio) / limit)
        return F.struct(severity.alias("severity"), F.lit(name).alias("rule"))

    worst = F.greatest(*(score_rule(name, *rule) for name, rule in RULES.items()))
    level = F.ceil(F.log2(worst["severity"]) * _LEVELS_PER_DOUBLING)
    return signals.withColumns(
        {
            "base_failed": F.expr(BASE_RULE),
            "severity": worst["severity"],
            "worst_rule": F.when(worst["severity"] > 0, worst["rule"]),
            "level": F.least(
                F.greatest(level, F.lit(min(_LEVELS))), F.lit(max(_LEVELS) + 1)
            ),
        }
    )


def _count_labels(rule_results: DataFrame, labels: DataFrame) -> DataFrame:
    """Count labels by stratum and level, reducing a stratum of any size to a few dozen rows."""
    valid_labels = labels.select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("is_good")
    ).dropna()
    holdout = rule_results.filter(~F.col("base_failed")).join(valid_labels, "doc_id")
    deduplicated = holdout.select("stratum", "level", "text_hash", "is_good").distinct()
    count_exprs = F.count_if("is_good").alias("good"), F.count_if(
        ~F.col("is_good")
    ).alias("bad")
    return deduplicated.groupBy("stratum", "level").agg(*count_exprs)


def _calibrate_cutoffs(
    counts: DataFrame, guarantee: FalseRejectionGuarantee
) -> DataFrame:
    alpha = (1 - guarantee.confidence) / max(
        counts.select("stratum").distinct().count(), 1
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(_CUTOFF_SCHEMA))

    def calibrate_stratum(stratum_counts: pa.Table) -> pa.Table:
        columns = (stratum_counts[name].to_numpy() for name in ("level", "good", "bad"))
        row = choose_cutoff(*columns, guarantee.false_rejection, alpha)
        row["stratum"] = stratum_counts["stratum"][0].as_py()
        return pa.Table.from_pylist([row], arrow_schema)

    return counts.groupBy("stratum").applyInArrow(calibrate_stratum, _CUTOFF_SCHEMA)
