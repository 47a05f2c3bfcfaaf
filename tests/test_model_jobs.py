"""Tests comparing the model training jobs with an in-memory reference implementation."""

import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from fleetodds import schema
from fleetodds.plans import experiments
from tests.brute_force import Model
from tests.builders import random_policy, write_tables
from tests.comparison import assert_same_rows

TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def data_dir(awkward_dir):
    return awkward_dir


@pytest.fixture(scope="module")
def training(defined, data_dir):
    return defined("training_set", data_dir)


@pytest.fixture(scope="module")
def periods(training):
    return dict(tuple(training.groupby("period")))


@pytest.fixture(scope="module")
def current(training):
    return Model(training)


@pytest.fixture(scope="module")
def scored(defined, data_dir, current):
    return current.score(defined("scoring_set", data_dir))


@pytest.fixture(scope="module")
def held_out(training, periods):
    return Model(training[training.period != "test"]).score(periods["test"])


def check(actual, expected):
    assert_same_rows(
        actual.toArrow(), pd.DataFrame(expected)[actual.columns], TOLERANCE
    )


def prefix_keys(prefix, mapping):
    return {f"{prefix}_{key}": value for key, value in mapping.items()}


def fill_missing(column):
    return column.fillna(schema.MISSING)


def get_quarter_starts(pdf):
    return pdf.snapshot_date.map(
        lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
    )


def group_by_coverage(pdf):
    return [(None, pdf), *pdf.groupby(fill_missing(pdf.coverage_type))]


def test_solver_passes_do_not_scale_with_segment_count(spark, tmp_path, passes):
    rng = random.Random(3)
    tracker = spark.sparkContext.statusTracker()
    job_counts = {}
    solver_passes = {}
    rows = [random_policy(rng, f"T{n}", 2020, 3) for n in range(4000)]
    for num_segments in (2, 40):
        segmented_rows = [
            row | {"coverage_type": f"line {n % num_segments}"}
            for n, row in enumerate(rows)
        ]
        input_dir = write_tables(
            tmp_path / str(num_segments), policy_train=segmented_rows
        )
        passes.clear()
        previous_job_id = max(tracker.getJobIdsForGroup(), default=-1)
        report = experiments.models_by_segment(spark, input_dir).collect()
        job_counts[num_segments] = max(tracker.getJobIdsForGroup()) - previous_job_id
        assert (
            sum(row.segment_brier_score is not None for row in report)
            == 3 * num_segments
        )
        solver_passes[num_segments] = len(passes)
    assert solver_passes[40] <= solver_passes[2] + 1
    assert job_counts[40] <= 1.25 * job_counts[2]


def get_top_percent_threshold(scores, percent):
    return np.sort(scores.dropna())[-math.ceil(scores.count() * percent / 100)]
