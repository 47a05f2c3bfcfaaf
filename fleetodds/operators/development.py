"""Claims development over time by policy cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetodds.functions.dates import quarter_start
from fleetodds.functions.numbers import finite_or_zero
from fleetodds.operators.reshape import latest_per_key, union_all
from fleetodds.operators.updates import STATEMENT_ORDER, filter_valid_statements

_AMOUNTS = ("policies", "labelled_policies", "claiming_policies", "reported_loss")


def development_triangle(policies_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Aggregate policy outcomes by snapshot quarter, as of each subsequent quarter end.

    A statement is effective from the quarter in which it becomes the latest until it is superseded.
    Statements are pre-aggregated by validity interval, so only a few sums are exploded per quarter.
    """
    received_df = outcomes_df.withColumn("since", F.to_date("received_at"))
    received_df = received_df.withColumn("since", quarter_start("since"))
    # There are few calendar quarters, which also bounds the per-policy window partitions below.
    quarters = [
        quarter for (quarter,) in received_df.select("since").distinct().collect()
    ]
    loss = finite_or_zero("total_loss_amount").alias("reported_loss")
    statements_df = filter_valid_statements(received_df).select(
        "policy_id",
        "since",
        *STATEMENT_ORDER,
        F.col("target").alias("claiming_policies"),
        loss
    )
    window = Window.partitionBy("policy_id").orderBy("since")
    version = F.struct(*STATEMENT_ORDER)
    effective_df = (
        latest_per_key(statements_df, ["policy_id", "since"], STATEMENT_ORDER)
        .withColumn("wins", version == F.max(version).over(window))
        .filter("wins")
        .withColumns(
            {"until": F.lead("since").over(window), "labelled_policies": F.lit(1)}
        )
    )
    cohorts_df = policies_df.select(
        "policy_id", quarter_start("snapshot_date").alias("quarter_start")
    )
    policy_counts_df = cohorts_df.selectExpr("quarter_start", "1 AS policies")
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in _AMOUNTS]
    return (
        union_all([policy_counts_df, cohorts_df.join(effective_df, "policy_id")])
        .groupBy("quarter_start", "since", "until")
        .agg(*sum_exprs)
        .withColumn("known_quarter", F.explode(F.lit(quarters).cast("array<date>")))
        .filter("known_quarter >= greatest(quarter_start, since)")
        .filter("until IS NULL OR known_quarter < until")
        .groupBy("quarter_start", "known_quarter")
        .agg(*sum_exprs)
        .withColumn(
            "claim_rate", F.try_divide("claiming_policies", "labelled_policies")
        )
        .select(
            "quarter_start",
            "known_quarter",
            *_AMOUNTS[:-1],
            "claim_rate",
            "reported_loss"
        )
    )
