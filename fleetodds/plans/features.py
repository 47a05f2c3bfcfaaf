"""Reports on the fitted preprocessing parameters and the resulting feature vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.model.inputs import input_entries, with_input_vector
from fleetodds.model.preparation import fit_cohorts
from fleetodds.operators.categories import category_codes, with_mode_flag
from fleetodds.operators.policies import training_policies
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.plans.inputs import read_raw_training, staged_policies, staged_training
from fleetodds.schema import CATEGORICAL_FEATURES
from fleetodds.sources.folders import child, resolve_output_dir
from fleetodds.sources.sinks import overwrite_table


def numeric_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation median, mean and scale of each numeric input and missing indicator."""
    (cohort,) = fit_cohorts(
        staged_training(spark, data_dir), [F.lit(True)], categorical=()
    )
    rows = [
        (stats.name, stats.fill, stats.mean, stats.scale)
        for stats in cohort.preparation.scaled
    ]
    schema = "input_name string, fill_value double, mean_value double, scale double"
    return create_local_dataframe(spark, rows, schema)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical feature's indexed categories and flag the mode used to impute nulls."""
    codes = category_codes(
        training_policies(read_raw_training(spark, data_dir)), CATEGORICAL_FEATURES
    )
    return with_mode_flag(codes, "is_fill").selectExpr(
        "feature", "category", "code AS category_no", "policies", "is_fill"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform the scoring policies into model inputs using only training statistics.

    Writes one vector per policy to ``feature_matrix`` and returns the vector entries by input name.
    """
    training, scoring = staged_policies(spark, data_dir)
    (cohort,) = fit_cohorts(training, [F.lit(True)])
    vectors = with_input_vector(scoring, cohort.preparation, "inputs").select(
        "policy_id", "inputs"
    )
    overwrite_table(
        vectors, child(resolve_output_dir(spark, output_dir), "feature_matrix")
    )
    return input_entries(scoring, cohort.preparation, "policy_id")
