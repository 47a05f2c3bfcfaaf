import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetodds.operators.ranking import row_numbers, running_totals
from fleetodds.operators.splits import with_random_subset, with_time_prefix
from fleetodds.operators.staging import create_local_dataframe
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("scattered")

RNG = random.Random(5)
ROWS = [
    (
        RNG.choice(["hot", "hot", None, f"small {RNG.randrange(80)}"]),
        key,
        RNG.randrange(5),
    )
    for key in RNG.sample(range(10_000), 2000)
]
SCHEMA = "name string, key bigint, amount bigint"


def sort_desc_and_group(by):
    sorted_pdf = pd.DataFrame(ROWS, columns=["name", "key", "amount"]).sort_values(
        "key"
    )[::-1]
    return (
        sorted_pdf,
        sorted_pdf.groupby(by or [0] * len(sorted_pdf), dropna=False).amount,
    )


@pytest.mark.parametrize("by", [[], ["name"]])
def test_row_numbers_are_consecutive_across_partitions(spark, by):
    numbered_df = row_numbers(
        create_local_dataframe(spark, ROWS, SCHEMA), [F.desc("key")], "n", by, "size"
    )
    sorted_pdf, groups = sort_desc_and_group(by)
    expected = sorted_pdf.assign(n=groups.cumcount() + 1, size=groups.transform("size"))
    assert_same_rows(numbered_df.toArrow(), expected)


@pytest.mark.parametrize("by", [[], ["name"]])
def test_running_totals_accumulate_across_partitions(spark, by):
    totals_df = running_totals(
        create_local_dataframe(spark, ROWS, SCHEMA), [F.desc("key")], ["amount"], by
    )
    sorted_pdf, groups = sort_desc_and_group(by)
    expected = sorted_pdf.assign(
        running_amount=groups.cumsum(), total_amount=groups.transform("sum")
    )
    assert_same_rows(totals_df.toArrow(), expected)


def test_skewed_group_is_split_across_partitions(spark):
    totals_df = running_totals(
        create_local_dataframe(spark, ROWS, SCHEMA), ["key"], ["amount"], ["name"]
    )
    totals_pdf = totals_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert totals_pdf.task.value_counts().max() < len(ROWS) / 5


def test_time_prefixes_can_split_rows_with_same_date(spark):
    rows = [(f"2020-01-0{1 + n // 4}", f"P{n}") for n in reversed(range(7))]
    policies_df = create_local_dataframe(
        spark, rows, "snapshot_date string, policy_id string"
    )
    ranked_rows = sorted(with_time_prefix(policies_df, [20, 40, 60, 80, 100]).collect())
    assert [row.time_rank for row in ranked_rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [row.first_percent for row in ranked_rows] == [20, 40, 40, 60, 80, 80, 100]


def test_random_split_is_exact_uniform_and_deterministic(spark):
    def sample_test_ids(df, seed):
        test_df = with_random_subset(df, "id", 20, seed).filter("subset = 'test'")
        return {row.id for row in test_df.collect()}

    test_ids = sample_test_ids(spark.range(5001), seed=1)
    assert len(test_ids) == 1001
    assert test_ids == sample_test_ids(spark.range(5000, -1, -1).repartition(3), seed=1)
    assert len(test_ids & sample_test_ids(spark.range(5001), seed=2)) < 300
    for start in range(0, 5000, 500):
        assert (
            abs(len(test_ids & set(range(start, start + 500))) / 500 - 0.2)
            < 2 / 500**0.5
        )
