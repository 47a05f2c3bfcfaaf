"""Tests that approximate statistics match the exact values within their stated error bounds."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fleetodds.plans import estimates
from fleetodds.schema import NUMERIC_COLUMNS, NUMERIC_FEATURES


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_finite_values(column):
    values = column.to_numpy(float, na_value=np.nan)
    return values[np.isfinite(values)]


def assert_near_rank(estimate, quantile, values):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    tables = {
        n: pq.read_table(f"{data_dir}/policy_{n}.parquet") for n in ("train", "score")
    }
    results = estimates.approx_distinct_profile(spark, data_dir).collect()
    assert len(results) == 31 + 28
    for row in results:
        column = tables[row.dataset][row.column_name]
        assert row.distinct_estimate <= row.filled_rows == pc.count(column).as_py()
        assert row.distinct_estimate == pytest.approx(
            pc.count_distinct(column).as_py(), 0.05, 2
        )
