"""Tests for metrics, drift and profiling statistics on examples small enough to verify by hand."""

import numpy as np
import pytest

from fleetodds.operators import drift, metrics, profiling
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.plans.drift import monthly_drift_report, update_monthly_drift
from fleetodds.plans.external_score import external_score_recalibration
from fleetodds.plans.inputs import staged_scoring
from fleetodds.settings import Settings
from tests.comparison import assert_same_rows


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


def test_metrics_handle_tied_scores_and_single_class_groups(spark):
    rows = [
        *zip(
            ["both"] * 7,
            [0.1, 0.4, 0.4, 0.35, 0.8, None, 0.9],
            [0, 0, 1, 1, 1, 1, None],
        ),
        *zip(["no claims"] * 2, [0.1, 0.3], [0, 0]),
        ("only claims", 0.5, 1),
    ]
    scored_df = create_local_dataframe(
        spark, rows, "name string, risk_score double, target int"
    )
    metrics_df = metrics.classification_metrics(
        scored_df, ["name"], [*metrics.METRIC_NAMES, "accuracy"]
    )
    assert {name: values for name, *values in metrics_df.collect()} == {
        "both": approx([5, 0.6, 0.41, 0.75, 0.805556, 0.1985, 0.6]),
        "no claims": approx([2, 0, 0.2, None, None, 0.05, 1]),
        "only claims": approx([1, 1, 0.5, None, None, 0.25, 0]),
    }


def test_population_stability_index(spark):
    cases = {
        "unmoved": (range(1, 21), range(1, 21), 0),
        "two bins emptied": (range(1, 21), range(6, 26), 2.650410),
        "two values": ([0] * 10 + [1] * 10, [0] * 5 + [1] * 15, 0.274653),
        "constant in training": ([5] * 4, [99], 0),
        "nothing to compare": (range(9), [None], None),
        "new": ([], [1], None),
    }
    datasets = (
        [(name, x) for name, case in cases.items() for x in case[i]] for i in (0, 1)
    )
    train_df, score_df = (
        create_local_dataframe(spark, rows, "name string, x double")
        for rows in datasets
    )
    baseline = drift.numeric_baseline(train_df, ["x"], within=["name"])
    report = drift.numeric_stability(
        baseline, score_df, ["x"], within=["name"]
    ).collect()
    psi_by_case = {row.name: row.population_stability_index for row in report}
    assert psi_by_case == approx({name: case[2] for name, case in cases.items()})
    assert {row.name for row in report if row.alert} == {
        "two bins emptied",
        "two values",
    }


def test_drift_bins_and_alert_threshold_are_configurable(spark):
    settings = Settings(drift_bins=4, drift_alert_level=0.001)
    baseline = drift.numeric_baseline(spark.range(101), ["id"], settings=settings)
    shifted_df = spark.range(5, 106)
    report = drift.numeric_stability(
        baseline, shifted_df, ["id"], settings=settings
    ).first()
    assert report.edges == [0, 25, 50, 75, 100]
    assert (report.training_bins, report.scoring_bins) == (
        [25, 25, 25, 26],
        [20, 25, 25, 31],
    )
    assert report.alert


def test_category_drift(spark):
    baseline = drift.category_baseline(
        create_local_dataframe(spark, zip("aabb"), "x string"), ["x"]
    )
    score_df = create_local_dataframe(spark, zip(["a", "c", "c", None]), "x string")
    assert drift.category_drift(baseline, score_df, ["x"]).first() == (
        "x",
        0.75,
        ["<missing>", "c"],
    )


def test_monthly_rerun_overwrites_only_that_month(spark, awkward_dir, tmp_path):
    other_months_filter = "scoring_month != '2023-05'"
    expected = (
        monthly_drift_report(spark, awkward_dir, str(tmp_path))
        .filter(other_months_filter)
        .toArrow()
    )
    may_df = staged_scoring(spark, awkward_dir).filter(
        "trunc(snapshot_date, 'month') = '2023-05-01'"
    )
    updated_df = update_monthly_drift(may_df.union(may_df), str(tmp_path))
    assert_same_rows(updated_df.filter(other_months_filter).toArrow(), expected)
    rerun_rows = updated_df.filter(f"NOT {other_months_filter}").collect()
    assert [row.policies for row in rerun_rows] == [2 * may_df.count()] * 23


def test_correlation_skips_incomplete_pairs_and_constants(spark):
    rows = zip([1, 2, None, 4], [1, 2, 0, 4], [0.1, 0.1, 7, 0.1], [0, 0, 1, 1])
    df = create_local_dataframe(
        spark, rows, "gappy int, filled int, flat double, y int"
    )
    result_df = profiling.correlations(
        df, [("gappy", "y"), ("filled", "y"), ("flat", "gappy")]
    )
    assert {row.feature_a: row[2:] for row in result_df.collect()} == {
        "gappy": approx((3, 0.944911)),
        "filled": approx((4, 0.169031)),
        "flat": (3, None),
    }


@pytest.mark.parametrize(
    "values, expected",
    [
        ([0, 1, 2, 5, 10], [(0, 0, 5, 3, 0.12), (1, 5, 10, 2, 0.08)]),
        ([3, 3, None], [(0, 2.5, 3, 0, 0), (1, 3, 3.5, 2, 2)]),
    ],
)
def test_histogram(spark, values, expected):
    df = create_local_dataframe(spark, zip(values), "x double")
    assert sorted(profiling.density_histogram(df, "x", 2).collect()) == expected


def test_recalibration_handles_empty_input(spark, empty_dir):
    assert external_score_recalibration(spark, empty_dir).collect() == []
