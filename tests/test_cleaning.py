import math

import pytest
from pyspark.sql import functions as F

from fleetodds.errors import InputError, PredictionError
from fleetodds.functions.numbers import bucketize
from fleetodds.operators import validation
from fleetodds.operators.cleaning import clean_records, with_target
from fleetodds.operators.policies import training_policies
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.plans import datasets, quality
from fleetodds.plans.inputs import read_raw_tables
from fleetodds.schema import (
    REQUIRED_COLUMNS,
    RISK_BAND_LABELS,
    RISK_BAND_LIMITS,
    SOURCE_TYPES,
)
from tests.builders import BAD_DATES, arrow_table, policy


def training_rows(spark, rows):
    return spark.createDataFrame(arrow_table("policy_train", rows))


def clean_column_values(spark, column, values):
    df = training_rows(spark, [policy(**{column: value}) for value in values])
    return clean_records(with_target(df)).toArrow().to_pydict()


def test_target_is_derived_from_claim_count(spark):
    assert clean_column_values(spark, "claim_count", [0, 1, 3, None])["target"] == [
        0,
        1,
        1,
        None,
    ]


def test_business_types_are_normalized(spark):
    result = clean_column_values(
        spark, "business_type", ["\t Retail\n", "Rideshare", " ", None]
    )
    assert result["business_type"] == ["retail", "other", "other", None]


def test_negative_premium_becomes_null_but_negative_loss_is_preserved(spark):
    premiums = clean_column_values(
        spark, "annual_premium", [-5, 0, None, math.nan, math.inf]
    )
    assert premiums["annual_premium"] == [None, 0, None, None, None]
    assert premiums["log_annual_premium"] == [None, 0, None, None, None]
    losses = clean_column_values(spark, "prior_loss_amount", [-5, math.e - 1])
    assert losses["prior_loss_amount"][0] == -5
    assert losses["log_prior_loss_amount"] == pytest.approx([0, 1])


def test_snapshot_month_is_extracted_only_from_valid_dates(spark):
    months = clean_column_values(
        spark, "snapshot_date", ["2020-02-29", "0001-11-01", *BAD_DATES]
    )
    assert months["snapshot_month"] == ["02", "11"] + [None] * len(BAD_DATES)


def test_risk_bands(spark):
    scores_df = create_local_dataframe(
        spark, zip([-1, 19.9, 20, 80, 120, None, math.nan]), "x double"
    )
    bands_df = scores_df.select(bucketize("x", RISK_BAND_LIMITS, RISK_BAND_LABELS))
    bands = [label for (label,) in bands_df.collect()]
    assert bands == ["0-19", "0-19", "20-39", "80-100", "80-100", None, None]


def test_duplicates_conflict_only_on_model_columns(spark):
    base_row = policy(
        policy_id="same", insured_id="z", claim_count=1, snapshot_date="2021-01-01"
    )
    df = training_rows(
        spark,
        [
            base_row,
            base_row
            | {"insured_id": "a", "claim_count": 2, "business_type": " RETAIL"},
            policy(policy_id="differs", annual_premium=100),
            policy(policy_id="differs", annual_premium=None),
            policy(policy_id="differs", annual_premium=100),
        ],
    )
    assert validation.conflicting_policies(df).collect() == [("differs", 2, 3)]
    valid_df = training_policies(df).select("policy_id", "insured_id", "period")
    assert valid_df.collect() == [("same", "z", "validation")]


def test_accepts_date_decimal_and_float_columns(spark):
    typed_df = training_rows(spark, [policy()]).withColumns(
        {
            "snapshot_date": F.expr("date(snapshot_date)"),
            "annual_premium": F.expr("decimal(-1)"),
            "vehicle_count": F.expr("float('nan')"),
        }
    )
    valid_df = training_policies(typed_df).select(
        "snapshot_month", "annual_premium", "log_vehicle_count"
    )
    assert valid_df.collect() == [("06", None, None)]


def test_input_validation_reports_all_failures(spark):
    train_df = training_rows(spark, [policy(claim_count=None)])
    score_df = training_rows(spark, [policy(), policy()]).drop("state", "deductible")
    assert validation.missing_columns(score_df, REQUIRED_COLUMNS["score"]) == [
        "deductible",
        "state",
    ]
    with pytest.raises(InputError) as exc_info:
        quality.enforce_input_gate(spark, train_df, score_df)
    assert str(exc_info.value).split("; ") == [
        "score fails missing_columns (2)",
        "score fails repeated_key (1)",
        "train fails no_label (1)",
    ]


def test_quarantine_keeps_all_columns_and_remaining_rows_are_valid(
    spark, awkward_dir, tmp_path
):
    rejected_df = quality.rejected_rows(spark, awkward_dir, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "rejected_rows"))
    assert {*SOURCE_TYPES, "reason"} <= set(written_df.columns)
    valid_dfs = [
        raw_df.join(rejected_df.filter(rejected_df.dataset == name), "row_no", "anti")
        for name, raw_df in read_raw_tables(spark, awkward_dir).items()
    ]
    quality.enforce_input_gate(spark, *valid_dfs)


def test_training_set_overwrites_previous_output(
    spark, awkward_dir, empty_dir, tmp_path
):
    datasets.training_set(spark, awkward_dir, str(tmp_path))
    assert len(list(tmp_path.glob("training_set/period=*"))) == 3
    assert datasets.training_set(spark, empty_dir, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "scores", [[0.5], [0.5, None], [0.5, math.nan], [0.5, 1.5], [0.5] * 3]
)
def test_predictions_must_be_one_probability_per_policy(spark, scores):
    with pytest.raises(PredictionError):
        validation.check_predictions(
            create_local_dataframe(spark, zip(scores), "risk_score double"), 2
        )
