"""Exact binary classification metrics for a score against a 0/1 ``target``.

Rows are pre-aggregated to counts per distinct score, so ties add no cost. Running totals are then
computed over range partitions, so no group has to fit in one task. Scores are never binned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.text import fill_missing_category
from fleetodds.operators.ranking import running_totals

# A score above this probability predicts a claim.
LABEL_THRESHOLD = 0.5

METRIC_NAMES = (
    "claim_rate",
    "mean_predicted_risk",
    "roc_auc",
    "average_precision",
    "brier_score",
)

# The 97.5% standard normal quantile, and the minimum rows per class for the normal approximation.
_NORMAL_QUANTILE = 1.96
_MIN_CLASS_ROWS = 30

# Number of rows in each class ranked above the current score, counting ties as half.
_POSITIVES_ABOVE = "(running_positives - positives / 2)"
_NEGATIVES_ABOVE = "(running_negatives - negatives / 2)"

_ROW_COUNT_EXPR = "sum(positives + negatives)"
_PRECISION = "running_positives / (running_positives + running_negatives)"
_METRIC_EXPRESSIONS = {
    "policy_count": f"coalesce({_ROW_COUNT_EXPR}, 0)",
    "claim_rate": f"sum(positives) / {_ROW_COUNT_EXPR}",
    "mean_predicted_risk": f"sum(score * (positives + negatives)) / {_ROW_COUNT_EXPR}",
    "roc_auc": f"""try_divide(sum(negatives * {_POSITIVES_ABOVE}),
                              double(sum(positives)) * sum(negatives))""",
    "average_precision": f"""IF(sum(negatives) = 0, NULL,
                                try_divide(sum({_PRECISION} * positives), sum(positives)))""",
    "brier_score": f"sum(positives * pow(1 - score, 2) + negatives * pow(score, 2)) / {_ROW_COUNT_EXPR}",
    "accuracy": f"sum(IF(score > {LABEL_THRESHOLD}, positives, negatives)) / {_ROW_COUNT_EXPR}",
}


def classification_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    measures: Sequence[str] = METRIC_NAMES,
    score_col: str = "risk_score",
) -> DataFrame:
    """Compute ``policy_count`` and the requested metrics per group.

    ``measures`` may include any of ``METRIC_NAMES`` and 'accuracy'. Rows with a null target or
    score are excluded. ROC AUC and average precision are null for a group with only one class.
    """
    counts_df = _cumulative_class_counts(scored_df, by, score_col)
    return counts_df.groupBy(*by).agg(
        *(_metric_column(name) for name in ("policy_count", *measures))
    )


def with_overall_group(scored_df: DataFrame, column: str) -> DataFrame:
    """Emit each row twice: for its own group, and for an overall group where ``column`` is null."""
    return scored_df.withColumn(
        column, F.explode(F.array(fill_missing_category(column), F.lit(None)))
    )


def threshold_curve(scored_df: DataFrame, score_col: str = "risk_score") -> DataFrame:
    """Compute ROC and precision-recall curves with each distinct score as an inclusive threshold."""
    return _cumulative_class_counts(scored_df, (), score_col).selectExpr(
        "score AS threshold",
        "running_positives AS true_positives",
        "running_negatives AS false_positives",
        f"{_PRECISION} AS precision_rate",
        "try_divide(running_positives, total_positives) AS recall_rate",
        "try_divide(running_negatives, total_negatives) AS false_positive_rate",
        """(running_positives + total_negatives - running_negatives)
           / (total_positives + total_negatives) AS accuracy""",
    )


def auc_interval(
    scored_df: DataFrame, by: Sequence[str] = (), score_col: str = "risk_score"
) -> DataFrame:
    """Compute ROC AUC and its 95% confidence interval (DeLong, DeLong and Clarke-Pearson, 1988).

    The bounds are null for a group with too few rows in either class for the normal approximation.
    """

    def build_variance_term(class_col: str, other_col: str, others_above: str) -> str:
        mean = f"sum({class_col} * {others_above}) / sum({class_col})"
        class_variance = f"sum({class_col} * pow({others_above}, 2)) / sum({class_col}) - pow({mean}, 2)"
        return f"greatest({class_variance}, 0) / pow(sum({other_col}), 2) / (sum({class_col}) - 1)"

    variance = (
        f"{build_variance_term('positives', 'negatives', _NEGATIVES_ABOVE)}"
        f" + {build_variance_term('negatives', 'positives', _POSITIVES_ABOVE)}"
    )
    margin = f"""IF(least(sum(positives), sum(negatives)) >= {_MIN_CLASS_ROWS},
                    {_NORMAL_QUANTILE} * sqrt({variance}), NULL) AS margin"""
    return (
        _cumulative_class_counts(scored_df, by, score_col)
        .groupBy(*by)
        .agg(_metric_column("policy_count"), _metric_column("roc_auc"), F.expr(margin))
        .withColumn("auc_low", F.expr("IF(roc_auc < margin, 0, roc_auc - margin)"))
        .withColumn("auc_high", F.expr("IF(roc_auc + margin > 1, 1, roc_auc + margin)"))
        .drop("margin")
    )


def _metric_column(name: str) -> Column:
    return F.expr(f"{_METRIC_EXPRESSIONS[name]} AS {name}")


def _cumulative_class_counts(
    scored_df: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Count each class per distinct score, with running totals in descending score order."""
    counts_df = (
        scored_df.groupBy(*by, F.col(score_col).alias("score")).agg(
            F.expr("count_if(target = 1) AS positives"),
            F.expr("count_if(target = 0) AS negatives"),
        )
        # A single predicate prevents pushdown below the aggregate, which would compute scores twice.
        .filter("IF(score IS NULL, 0, positives + negatives) > 0")
    )
    return running_totals(counts_df, [F.desc("score")], ["positives", "negatives"], by)
