"""End-to-end tests for the scorer and prototype jobs, from inputs to output files."""

import json
from datetime import date

import numpy as np
import pytest

from fleetodds.errors import FitError, InputError
from fleetodds.plans import prototype, run_record, scorer
from fleetodds.plans.inputs import read_raw_tables
from fleetodds.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from fleetodds.settings import Settings


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scorer")
    # Simulate stale output from an interrupted run, alongside a file the scorer does not own.
    (output_dir / "predictions").mkdir()
    (output_dir / "predictions" / "part-stale.csv").write_text(
        "policy_id,risk_score\nstale,2\n"
    )
    (output_dir / "notes.txt").write_text("keep")
    return output_dir


@pytest.fixture(scope="module")
def summary(spark, awkward_dir, output):
    (row,) = scorer.run_metadata_record(spark, awkward_dir, str(output)).collect()
    return row


@pytest.fixture(scope="module")
def record(summary, output):
    (record_path,) = output.glob("metadata/*.json")
    return json.loads(record_path.read_text())


@pytest.fixture(scope="module")
def training(defined, awkward_dir):
    return defined("training_set", awkward_dir)


def test_run_record_does_not_truncate_large_value_lists(spark, record, tmp_path):
    num_values = 100_010
    value_expr = "format_string('v%06d', id)"
    df = spark.range(num_values - 1, -1, -1)
    unknown_types_df = df.selectExpr(
        "explode(array('train', 'score')) AS dataset",
        f"{value_expr} AS business_type",
        "id AS row_count",
    )
    new_categories_df = df.selectExpr(
        f"explode(array{CATEGORICAL_FEATURES}) AS feature", f"{value_expr} AS category"
    )
    run_record.write_record(record, unknown_types_df, new_categories_df, str(tmp_path))
    (record_path,) = tmp_path.glob("*.json")
    written = json.loads(record_path.read_text())
    values = [f"v{n:06d}" for n in range(num_values)]
    expected_counts = [
        {"business_type": value, "row_count": n} for n, value in enumerate(values)
    ]
    assert written["unknown_training_business_types"] == expected_counts
    assert written["unknown_scoring_business_types"] == expected_counts
    categorical_drift = written["scoring_feature_drift"]["categorical"]
    assert [entry["new_scoring_categories"] for entry in categorical_drift] == [
        values
    ] * 5


def test_prototype_assigns_row_numbers_and_reports_missing_column(
    spark, awkward_dir, tmp_path
):
    train_df, score_df = (
        df.drop("row_no") for df in read_raw_tables(spark, awkward_dir).values()
    )
    score_df.orderBy("policy_id").write.parquet(str(tmp_path / "score"))
    labels_df = prototype.run_prototype(
        spark, train_df, str(tmp_path / "score"), str(tmp_path)
    ).labels
    policy_ids = [row.policy_id for row in score_df.orderBy("policy_id").collect()]
    assert sorted(row[:2] for row in labels_df.collect()) == list(enumerate(policy_ids))
    with pytest.raises(
        InputError, match="train fails missing_columns: late_payment_count"
    ):
        prototype.run_prototype(
            spark, train_df.drop("late_payment_count"), score_df, str(tmp_path)
        )


def test_invalid_input_fails_strict_run_before_writing(spark, awkward_dir, tmp_path):
    train_df, score_df = read_raw_tables(spark, awkward_dir).values()
    with pytest.raises(
        InputError, match="score fails repeated_key.*train fails conflict"
    ):
        scorer.run_scorer(spark, train_df, score_df, str(tmp_path))
    with pytest.raises(InputError, match="train fails missing_columns: claim_count"):
        scorer.run_scorer(spark, score_df, score_df, str(tmp_path), quarantine=True)
    assert not list(tmp_path.iterdir())


def test_empty_test_period_fails_run(spark, awkward_dir, tmp_path):
    train_df, score_df = read_raw_tables(spark, awkward_dir).values()
    settings = Settings(test_cutoff=date(2030, 1, 1))
    with pytest.raises(FitError, match="test policies need both classes"):
        scorer.run_scorer(
            spark, train_df, score_df, str(tmp_path), settings, quarantine=True
        )
    assert not list(tmp_path.iterdir())
