"""The audit record of a scoring run, saved alongside the model as one nested JSON object.

Its sections are small dictionaries. Free text can make the lists of unknown business types and new
categories very long, so Spark aggregates those from their DataFrames at write time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.functions.constants import constant
from fleetodds.model.evaluation import LEARNING_CURVE_SCHEMA, METRICS_SCHEMA
from fleetodds.model.risk_model import RiskModel
from fleetodds.model.selection import SelectionResult
from fleetodds.operators.policies import ValidationResult
from fleetodds.operators.reshape import union_all
from fleetodds.operators.splits import TEST, TUNING, VALIDATION
from fleetodds.plans.drift import DriftReport
from fleetodds.schema import CATEGORICAL_FEATURES, FEATURES, LOG_FEATURES, SCORE, TRAIN
from fleetodds.settings import Settings
from fleetodds.sources.sinks import write_json

_BUSINESS_COUNTS = "array<struct<business_type string, row_count bigint>>"
RECORD_SCHEMA = f"""
    model_type string,
    model_config struct<max_iter int, C double>,
    feature_columns array<string>,
    log1p_features map<string, string>,
    model_selection_metric string,
    model_selection_results array<struct<C double, validation_roc_auc double,
        validation_average_precision double, validation_brier_score double>>,
    temporal_learning_curve array<struct<{LEARNING_CURVE_SCHEMA}>>,
    test_roc_auc double,
    test_average_precision double,
    test_brier_score double,
    test_mean_predicted_risk double,
    test_observed_claim_rate double,
    test_coverage_metrics array<struct<coverage_type string, {METRICS_SCHEMA}>>,
    validation_cutoff string,
    test_cutoff string,
    training_period string,
    model_selection_training_period string,
    validation_period string,
    test_period string,
    training_rows_before_deduplication bigint,
    deduplicated_training_rows bigint,
    invalid_training_premiums bigint,
    invalid_scoring_premiums bigint,
    unknown_training_business_types {_BUSINESS_COUNTS},
    unknown_scoring_business_types {_BUSINESS_COUNTS},
    scoring_feature_drift struct<
        numeric array<struct<feature string, population_stability_index double, alert boolean,
            training_missing_rate double, scoring_missing_rate double>>,
        categorical array<struct<feature string, total_variation_distance double,
            new_scoring_categories array<string>>>>"""


def build_model_section(selection: SelectionResult, settings: Settings) -> dict:
    """Return the model configuration, model selection results and test metrics."""
    return {
        "model_type": "logistic_regression",
        "model_config": {"max_iter": settings.max_iterations, "C": selection.model.c},
        "feature_columns": list(FEATURES),
        "log1p_features": dict(LOG_FEATURES),
        "model_selection_metric": "roc_auc",
        "model_selection_results": [
            {
                "C" if name == "c" else name: value
                for name, value in candidate._asdict().items()
            }
            for candidate in selection.candidates
        ],
        "temporal_learning_curve": [point._asdict() for point in selection.curve],
        "test_roc_auc": selection.test.roc_auc,
        "test_average_precision": selection.test.average_precision,
        "test_brier_score": selection.test.brier_score,
        "test_mean_predicted_risk": selection.test.mean_predicted_risk,
        "test_observed_claim_rate": selection.test.claim_rate,
        "test_coverage_metrics": [row.asDict() for row in selection.test_by_coverage],
    }


def build_period_section(training_df: DataFrame, settings: Settings) -> dict:
    """Return the cutoff dates and the observed year ranges, overall and per period."""

    def build_year_range_sql(condition: str) -> str:
        year_sql = f"IF({condition}, year(snapshot_date), NULL)"
        return f"transform(array(min({year_sql}), max({year_sql})), year -> lpad(year, 4, '0'))"

    period_by_field = {
        "model_selection_training_period": TUNING,
        "validation_period": VALIDATION,
        "test_period": TEST,
    }
    year_ranges_df = training_df.selectExpr(
        f"array_join({build_year_range_sql('true')}, '-') AS training_period",
        *(
            f"""array_join(array_distinct({build_year_range_sql(f"period = '{period}'")}), '-') AS {field}"""
            for field, period in period_by_field.items()
        ),
    )
    return {
        "validation_cutoff": settings.validation_cutoff.isoformat(),
        "test_cutoff": settings.test_cutoff.isoformat(),
        **year_ranges_df.first().asDict(),
    }


def build_cleaning_section(
    training: ValidationResult, scoring: ValidationResult, model: RiskModel
) -> dict:
    """Summarize cleaning of accepted rows; ``deduplicated_training_rows`` counts rows removed."""
    return {
        "training_rows_before_deduplication": training.accepted_count,
        "deduplicated_training_rows": training.accepted_count - model.training_rows,
        "invalid_training_premiums": training.negative_premiums,
        "invalid_scoring_premiums": scoring.negative_premiums,
    }


def build_drift_section(report: DriftReport) -> dict:
    """Return the numeric and categorical drift metrics, each in feature order."""
    categorical_drift = [
        {"feature": feature, "total_variation_distance": report.distances[feature]}
        for feature in CATEGORICAL_FEATURES
    ]
    numeric_drift = [row.asDict() for row in report.numeric]
    return {
        "scoring_feature_drift": {
            "numeric": numeric_drift,
            "categorical": categorical_drift,
        }
    }


def write_record(
    sections: dict, unknown_types_df: DataFrame, new_categories_df: DataFrame, path: str
) -> None:
    """Write the sections and full category lists as one line of JSON, including null fields."""

    def collect_sorted_where(
        filter_column: str, filter_value: str, element: Column
    ) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col(filter_column) == filter_value, element))
        )

    type_count = F.struct("business_type", "row_count")
    unseen_categories = (
        collect_sorted_where("feature", feature, F.col("category"))
        for feature in CATEGORICAL_FEATURES
    )
    arrays_df = union_all([unknown_types_df, new_categories_df]).agg(
        *(
            collect_sorted_where("dataset", dataset, type_count).alias(dataset)
            for dataset in (TRAIN, SCORE)
        ),
        F.array(*unseen_categories).alias("unseen"),
    )
    categorical_drift = F.transform(
        "record.scoring_feature_drift.categorical",
        lambda drift, index: drift.withField(
            "new_scoring_categories", F.col("unseen")[index]
        ),
    )
    record = (
        F.col("record")
        .withField("unknown_training_business_types", F.col(TRAIN))
        .withField("unknown_scoring_business_types", F.col(SCORE))
        .withField("scoring_feature_drift.categorical", categorical_drift)
    )
    record_df = arrays_df.withColumn("record", constant(sections, RECORD_SCHEMA))
    write_json(record_df.select(F.inline(F.array(record))), path)


def read_record(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved audit record as a nested row; a glob pattern returns one row per run."""
    return spark.read.schema(RECORD_SCHEMA).json(path)
