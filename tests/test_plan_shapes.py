"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetodds.model.scoring import score_with_models, with_risk_score
from fleetodds.operators import policies as policy_operators
from fleetodds.operators.cleaning import clean_records
from fleetodds.operators.policies import scoring_policies, training_policies
from fleetodds.operators.reshape import explode_by_condition
from fleetodds.operators.splits import TUNING, in_period
from fleetodds.plans import exploration, external_score, profile
from fleetodds.plans.inputs import (
    fit_current_model,
    read_raw_scoring,
    read_raw_training,
    staged_training,
)
from fleetodds.sources.scratch import stage_table

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield capture_plan
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_report_prunes_unused_columns(spark, sample_dir, explain):
    plan = explain(profile.claim_rate_by_coverage(spark, sample_dir))
    assert "ReadSchema: struct<coverage_type:string,claim_count:bigint>" in plan


@pytest.mark.parametrize("policies", [training_policies, scoring_policies])
def test_policies_shuffle_once_after_partial_aggregation(
    spark, sample_dir, explain, policies
):
    plan = explain(policies(read_raw_training(spark, sample_dir)), "formatted")
    assert len(re.findall(r"\d\) Exchange", plan)) == 1
    assert "partial_" in plan
    assert "PushedFilters: [IsNotNull(policy_id)]" in plan
    assert "Window" not in plan and "claim_paid_amount" not in plan


def test_staged_policy_scans_prune_partitions_and_columns(spark, awkward_dir, explain):
    valid_df = policy_operators.validate_training(
        read_raw_training(spark, awkward_dir)
    ).policies
    for staged_df in (valid_df, staged_training(spark, awkward_dir)):
        cohort_df = explode_by_condition(staged_df, [in_period(TUNING)], "cohort")
        plan = explain(cohort_df.select("target"), "formatted")
        assert re.search(r"PartitionFilters: \[.*period#\d+ = tuning", plan)
        assert "ReadSchema: struct<target:int>" in plan


def test_scoring_validation_groups_by_policy_id_once(spark, awkward_dir, monkeypatch):
    score_df = read_raw_scoring(spark, awkward_dir)
    grouping_keys = []
    original_group_by = type(score_df).groupBy

    def spy_group_by(df, *keys):
        grouping_keys.append(list(map(str, keys)))
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(score_df), "groupBy", spy_group_by)
    assert policy_operators.validate_scoring(score_df).rejections["repeated_key"] == 102
    assert sum("policy_id" in keys for keys in grouping_keys) == 1


def test_ranking_metrics_avoid_windows_over_entire_groups(spark, sample_dir, explain):
    plan = explain(external_score.external_score_threshold_curve(spark, sample_dir))
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
    score_windows = [
        line for line in plan.splitlines() if "Window" in line and "score#" in line
    ]
    assert score_windows and all(
        "windowspecdefinition(_piece" in line for line in score_windows
    )


def test_wide_expressions_avoid_python_udfs_and_huge_methods(
    spark, sample_dir, explain
):
    model = fit_current_model(spark, sample_dir)
    model_conditions = [(model, F.col("row_no") > i) for i in range(12)]
    dfs = [
        with_risk_score(
            clean_records(read_raw_training(spark, sample_dir)), model
        ).select("risk_score"),
        score_with_models(staged_training(spark, sample_dir), model_conditions).select(
            "risk_score"
        ),
        exploration.feature_correlation_matrix(spark, sample_dir),
    ]
    for df in dfs:
        assert "Python" not in explain(df)
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT


def test_staging_splits_single_partition_into_bounded_row_groups(spark):
    df = spark.range(0, 400_000, 1, 1).selectExpr("id", "int(id < 10) AS part")
    files = stage_table(df, ["part"]).inputFiles()
    footers = [pq.read_metadata(urlparse(uri).path) for uri in files]
    row_counts = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_counts) == 400_000 and max(row_counts) <= 100_000
