"""Evaluation and calibration of risk scores against observed claim rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.operators.profiling import claim_rates
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.staging import materialize


def calibration_groups(
    scored_df: DataFrame, num_bins: int, output_col: str
) -> DataFrame:
    """Compare predicted and observed risk in equal-frequency bins.

    Bins are numbered from 1 by ascending score. ``lift`` is the ratio of a bin's claim rate to the
    overall claim rate.
    """
    projected_df = scored_df.select("policy_id", "target", "risk_score")
    ranked_df = row_numbers(
        projected_df, ["risk_score", "policy_id"], "rank", size_into="policies"
    )
    bin_number = F.expr(
        f"int({num_bins} * (rank - 1) DIV policies) + 1 AS {output_col}"
    )
    bins_df = ranked_df.groupBy(bin_number).agg(
        F.expr("count(*) AS policy_count"),
        F.expr("avg(risk_score) AS mean_predicted_risk"),
        F.expr("sum(target) AS claiming_policies"),
        F.expr("avg(target) AS claim_rate"),
    )
    rates_df = bins_df.selectExpr(
        "sort_array(collect_list(struct(*))) AS groups",
        "sum(claiming_policies) / sum(policy_count) AS overall",
    ).selectExpr("inline(groups)", "overall")
    return rates_df.withColumn("lift", F.try_divide("claim_rate", "overall")).drop(
        "overall"
    )


def isotonic_calibration(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Return each distinct score's claim rate and its isotonic fit, ``calibrated_risk``."""
    rates_df = materialize(claim_rates(scored_df, [score_col]))
    if rates_df.isEmpty():
        return rates_df.withColumn("calibrated_risk", F.col("claim_rate"))
    regression = IsotonicRegression(
        featuresCol=score_col,
        labelCol="claim_rate",
        weightCol="policies",
        predictionCol="calibrated_risk",
    )
    return regression.fit(rates_df).transform(rates_df)
