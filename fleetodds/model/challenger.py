"""A random forest challenger for nonlinearities and interactions a logistic model can't capture."""

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.model.risk_model import RiskModel
from fleetodds.model.scoring import with_contributions

# Claims are rare and noisy, so each leaf needs many policies for a reliable rate estimate.
_FOREST_SETTINGS = {"numTrees": 24, "maxDepth": 6, "minInstancesPerNode": 50, "seed": 7}

# Training caches about 300 bytes per row, several times the row's size in a Parquet split.
MAX_TASK_ROWS = 150_000


@dataclass(frozen=True)
class Challenger:
    """A random forest stacked on a logistic model.

    Its inputs are the base model's score and feature contributions, which preserve the ordering of
    numeric features and rank categories by risk at any cardinality. Regression trees are fitted to
    the 0/1 target so that each leaf holds a claim rate; MLlib's classification trees would merge
    all leaves whose majority class is "no claim".
    """

    base: RiskModel
    forest: RandomForestRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame, base: RiskModel) -> "Challenger":
        """Train the forest. To avoid leakage, ``base`` must not have been fitted on test rows."""
        estimator = RandomForestRegressor(labelCol="target", **_FOREST_SETTINGS)
        features_df = _with_features(train_df, base).select("target", "features")
        return cls(base, estimator.fit(_repartition_if_oversized(features_df)))

    def with_score(self, policies: DataFrame, output_col: str) -> DataFrame:
        """Add the forest's predicted claim probability as ``output_col``."""
        scored = self.forest.transform(_with_features(policies, self.base))
        return scored.selectExpr(*policies.columns, f"prediction AS {output_col}")


def _repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition evenly if any partition has more than ``MAX_TASK_ROWS`` rows."""
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_rows, total_rows = partition_sizes.select(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_rows <= MAX_TASK_ROWS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        math.ceil(total_rows / MAX_TASK_ROWS / parallelism) * parallelism
    )


def _with_features(policies: DataFrame, base: RiskModel) -> DataFrame:
    feature_array = F.expr("contributions || array(risk_score)")
    return with_contributions(policies, base).withColumn(
        "features", array_to_vector(feature_array)
    )
