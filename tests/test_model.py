"""Tests for model preprocessing, training, persistence and scoring."""

from contextlib import ExitStack
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetodds.errors import DataError, FitError
from fleetodds.model import challenger, kernel, newton, preparation
from fleetodds.model.evaluation import Candidate, select_best_c
from fleetodds.model.inputs import with_input_vector
from fleetodds.model.preparation import fit_cohorts
from fleetodds.model.risk_model import FitSpec
from fleetodds.model.scoring import score_with_models, with_risk_score
from fleetodds.model.store import load_model, save_model
from fleetodds.model.training import fit_models, train_per_condition, train_model
from fleetodds.operators import joins
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.plans.features import feature_matrix
from fleetodds.plans.inputs import staged_training
from fleetodds.session import default_settings, limit_arrow_batch_bytes
from fleetodds.settings import Settings
from tests import brute_force
from tests.comparison import assert_same_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def policies(spark, awkward_dir):
    return staged_training(spark, awkward_dir)


@pytest.fixture(scope="module")
def cohort(policies):
    return fit_cohorts(policies, [F.lit(True)])[0]


@pytest.fixture(scope="module")
def model(policies, cohort):
    return fit_models(policies, [FitSpec(cohort, 0.01)])[0]


@pytest.fixture(scope="module")
def wide(policies):
    """Return policies with a high-cardinality state column, unique for nearly every row."""
    return policies.withColumn("state", F.expr("IF(row_no % 30 = 1, NULL, policy_id)"))


def test_preprocessing_matches_hand_computed_values(spark):
    rows = zip([1, 2, 3, 10, None], ["b", "a", None, None, None], [0, 1, 0, 0, 0])
    train_df = create_local_dataframe(spark, rows, "x double, kind string, target int")
    (fitted_cohort,) = fit_cohorts(train_df, [F.lit(True)], ["x"], ["kind"])
    assert (fitted_cohort.rows, fitted_cohort.claims) == (5, 1)
    assert fitted_cohort.preparation.input_names == [
        "x",
        "missing:x",
        "kind=a",
        "kind=b",
    ]
    assert astuple(fitted_cohort.preparation.scaled[0])[1:] == pytest.approx(
        (2.5, 3.7, 3.218695)
    )
    new_df = create_local_dataframe(
        spark, [(3.7, "b"), (3.7, "z"), (None, None)], "x double, kind string"
    )
    encoded_df = with_input_vector(new_df, fitted_cohort.preparation, "inputs")
    vectors = [row.inputs.toArray() for row in encoded_df.collect()]
    expected = [[0, -0.5, 0, 1], [0, -0.5, 0, 0], [-1.2 / 3.218695, 2, 1, 0]]
    np.testing.assert_allclose(vectors, expected, atol=1e-6)


def test_written_feature_vectors_match_reported_inputs(spark, awkward_dir, tmp_path):
    reported = (
        feature_matrix(spark, awkward_dir, str(tmp_path))
        .filter("input_value != 0")
        .collect()
    )
    written = {
        (row.policy_id, slot): value
        for row in spark.read.parquet(str(tmp_path / "feature_matrix")).collect()
        for slot, value in enumerate(row.inputs.toArray())
        if value
    }
    assert written == {(row.policy_id, row.slot): row.input_value for row in reported}


def test_mean_risk_equals_claim_rate(policies, model):
    mean_risk, claim_rate = (
        with_risk_score(policies, model)
        .agg(F.avg("risk_score"), F.avg("target"))
        .first()
    )
    assert mean_risk == pytest.approx(claim_rate, abs=1e-9)
    indicator_weights = (
        model.weights["missing:annual_premium"],
        model.weights["missing:log_annual_premium"],
    )
    assert indicator_weights[0] == pytest.approx(indicator_weights[1])


def test_model_save_load_round_trip(spark, model, tmp_path):
    model_df = save_model(spark, model, str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model
    model_df.filter("slot != 3").write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(DataError, match="no complete model"):
        load_model(spark, str(tmp_path / "damaged"))


def test_executor_side_aggregation_produces_same_model(
    policies, cohort, model, monkeypatch
):
    monkeypatch.setattr(newton, "MAX_COLLECTED_BYTES", 0)
    (fitted_model,) = fit_models(policies.repartition(70), [FitSpec(cohort, 0.01)])
    assert fitted_model.coefficients == pytest.approx(model.coefficients, abs=1e-10)


def test_warm_start_converges_to_same_optimum(policies, cohort, model):
    (initial_model,) = fit_models(policies, [FitSpec(cohort, 1.0, without=("state",))])
    (warm_started_model,) = fit_models(
        policies, [FitSpec(cohort, 0.01, similar=initial_model)]
    )
    assert warm_started_model.coefficients == pytest.approx(
        model.coefficients, abs=1e-7
    )
    assert fit_models(
        policies, [FitSpec(cohort, 0.01, similar=model)], Settings(max_iterations=1)
    )


@pytest.mark.parametrize("c", [0.01, 100.0])
def test_high_cardinality_model_converges_in_comparable_passes(
    policies, wide, passes, c
):
    train_model(policies, settings=Settings(standard_c=c))
    baseline_passes = len(passes)
    passes.clear()
    fitted_model = train_model(wide, settings=Settings(standard_c=c))
    assert len(fitted_model.coefficients) >= 624
    # A unique state per policy nearly separates the classes, so weak regularization slows convergence.
    assert len(passes) <= baseline_passes * (1 if c < 1 else 2)
    pdf = wide.drop("snapshot_date").toPandas()
    reference_model = brute_force.Model(pdf, c)
    assert fitted_model.weights == pytest.approx(
        dict(reference_model.coefficients), abs=1e-5
    )
    expected = reference_model.score(pdf)[["policy_id", "risk_score"]]
    assert_same_rows(
        with_risk_score(wide, fitted_model).select(*expected).toArrow(), expected, 1e-6
    )


def test_high_cardinality_cohorts_share_passes_and_match_standalone_fit(wide, passes):
    conditions = [F.col("row_no") > 10 * i for i in range(40)]
    batched_models = train_per_condition(wide, conditions)
    shared_passes = len(passes)
    passes.clear()
    standalone_model = train_model(wide, conditions[-1])
    assert shared_passes <= len(passes) + 2
    assert (
        batched_models[-1].preparation.vocabularies
        == standalone_model.preparation.vocabularies
    )
    assert batched_models[-1].coefficients == pytest.approx(
        standalone_model.coefficients, abs=1e-8
    )


def test_category_weights_are_deduplicated_and_broadcast_only_if_small(
    wide, monkeypatch
):
    fitted_model = train_model(wide)
    lookup_counts = []
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    original_salted_join = joins.salted_join

    def spy_salted_join(df, lookup_df, *args):
        lookup_counts.append(lookup_df.count())
        return original_salted_join(df, lookup_df, *args)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    scored_df = score_with_models(wide, [(fitted_model, F.lit(True))] * 3)
    mean_risk, claim_rate = scored_df.agg(F.avg("risk_score"), F.avg("target")).first()
    assert mean_risk == pytest.approx(claim_rate)
    assert lookup_counts == [wide.select("state").distinct().count()]


def test_cohorts_without_both_classes_are_skipped(policies, model):
    *skipped, fitted_model = train_per_condition(
        policies, [F.lit(False), F.expr("target = 1"), F.lit(True)]
    )
    assert skipped == [None, None]
    assert fitted_model.coefficients == pytest.approx(model.coefficients, abs=1e-10)


def test_train_model_requires_both_classes(policies):
    with pytest.raises(FitError, match="both classes"):
        train_model(policies, F.expr("target = 0"))


@pytest.mark.parametrize("table", ["policies", "wide"])
def test_non_convergence_raises_fit_error(request, table):
    with pytest.raises(FitError, match="converge"):
        train_model(request.getfixturevalue(table), settings=Settings(max_iterations=1))


def test_select_best_c_prefers_strongest_regularization_on_near_ties():
    aucs = {0.001: 0.69, 0.01: 0.7, 0.1: 0.7000009, 1.0: 0.7}
    assert select_best_c([Candidate(c, auc, 0, 0) for c, auc in aucs.items()]) == 0.01


def test_overlapping_cohorts_count_values_once_and_match_standalone_fits(
    spark, monkeypatch
):
    df = spark.range(400).selectExpr(
        "id",
        "IF(id % 9 = 0, NULL, 1000 + sqrt(id)) AS x",
        "IF(id < 150, 'b', IF(id % 7 = 0, NULL, 'a')) AS kind",
        "int(id % 5 = 0) AS target",
    )
    conditions = [F.lit(True), F.expr("id < 200"), F.expr("x > 1010")]
    standalone_cohorts = [
        fit_cohorts(df, [condition], ["x"], ["kind"])[0] for condition in conditions
    ]
    input_counts = []
    original_quantiles = preparation.exact_quantiles

    def spy_quantiles(values_df, *args):
        input_counts.append(values_df.count())
        return original_quantiles(values_df, *args)

    monkeypatch.setattr(preparation, "exact_quantiles", spy_quantiles)
    batched_cohorts = fit_cohorts(df, conditions, ["x"], ["kind"])
    assert input_counts == [2 * 400]
    for batched, standalone in zip(batched_cohorts, standalone_cohorts, strict=True):
        assert (batched.rows, batched.claims) == (standalone.rows, standalone.claims)
        assert batched.preparation.vocabularies == standalone.preparation.vocabularies
        for actual, expected in zip(
            batched.preparation.scaled, standalone.preparation.scaled, strict=True
        ):
            assert actual.name == expected.name
            assert astuple(actual)[1:] == pytest.approx(astuple(expected)[1:], abs=1e-9)


def test_random_forest_receives_all_rows_in_bounded_partitions(
    policies, model, monkeypatch
):
    partition_sizes = []
    monkeypatch.setattr(challenger, "MAX_TASK_ROWS", 40)
    monkeypatch.setattr(
        challenger.RandomForestRegressor,
        "fit",
        lambda _, df: partition_sizes.extend(df.rdd.glom().map(len).collect()),
    )
    challenger.Challenger.fit(policies.coalesce(1), model)
    assert sum(partition_sizes) == policies.count() and max(partition_sizes) <= 40


@pytest.fixture
def small_batches_only(monkeypatch):
    """Make a fit fail if a task receives an Arrow batch larger than 6 MB."""
    original_loss_derivatives = kernel.loss_derivatives

    def check_size(batch):
        if batch.nbytes > 6 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    monkeypatch.setattr(
        kernel,
        "loss_derivatives",
        lambda designs, points, batches: original_loss_derivatives(
            designs, points, map(check_size, batches)
        ),
    )


@pytest.fixture
def one_large_task(spark):
    """Return a single-partition DataFrame with about 16 MB of random features, and its cohort."""
    feature_names = [f"x{i}" for i in range(10)]
    feature_exprs = (
        f"randn({seed}) AS {name}" for seed, name in enumerate(feature_names)
    )
    df = spark.range(0, 200_000, 1, 1).selectExpr(
        "int(id % 4 = 0) AS target", *feature_exprs
    )
    unscaled = preparation.Preparation.unscaled(feature_names)
    return df, preparation.Cohort(F.lit(True), 200_000, 50_000, unscaled)


def test_large_partition_is_fitted_in_small_batches(one_large_task, small_batches_only):
    df, full_cohort = one_large_task
    (fitted_model,) = fit_models(df, [FitSpec(full_cohort, 0.01)])
    assert with_risk_score(df, fitted_model).agg(F.avg("risk_score")).first()[
        0
    ] == pytest.approx(0.25)


def test_default_setting_persists_until_last_context_exits(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with ExitStack() as stack:
        with default_settings(spark, {key: "4m"}):
            stack.enter_context(default_settings(spark, {key: "4m"}))
        assert key in spark.conf.getAll
    assert key not in spark.conf.getAll


def test_fits_with_and_without_target_leakage_share_small_batches(
    one_large_task, small_batches_only
):
    df, full_cohort = one_large_task
    fit_specs = [
        FitSpec(full_cohort, 0.01, without=("x0",)),
        FitSpec(full_cohort, 0.01),
    ]
    baseline_model, leaky_model = fit_models(
        df.withColumn("x0", F.expr("x0 + target")), fit_specs
    )
    assert "x0" not in baseline_model.weights
    assert leaky_model.weights["x0"] == pytest.approx(1, abs=0.03)


@pytest.fixture
def batch_settings(spark):
    """Yield the session config and unset the Arrow batch limits on teardown."""
    yield spark.conf
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    spark.conf.unset(MAX_BATCH_ROWS_KEY)


def test_batch_size_is_bounded_when_session_byte_limit_is_high(
    one_large_task, small_batches_only, batch_settings
):
    df, full_cohort = one_large_task
    fit_specs = [
        FitSpec(full_cohort, 0.01, without=("x0",)),
        FitSpec(full_cohort, 0.01),
    ]
    expected = fit_models(df, fit_specs)
    batch_settings.set(MAX_BATCH_BYTES_KEY, "64m")
    assert fit_models(df, fit_specs) == expected
    assert batch_settings.getAll[MAX_BATCH_BYTES_KEY] == "64m"


def test_block_size_is_bounded_when_session_row_limit_is_disabled(
    one_large_task, batch_settings, monkeypatch
):
    df, full_cohort = one_large_task
    max_block_sizes = []
    original_sum_derivatives = newton._sum_derivatives

    def spy_sum_derivatives(blocks_df, *args):
        sums = original_sum_derivatives(blocks_df, *args)
        max_block_sizes.append(blocks_df.agg(F.max(F.length("block"))).first()[0])
        return sums

    monkeypatch.setattr(newton, "_sum_derivatives", spy_sum_derivatives)
    batch_settings.set(MAX_BATCH_BYTES_KEY, "64m")
    batch_settings.set(MAX_BATCH_ROWS_KEY, "0")
    fit_models(df, [FitSpec(full_cohort, 0.01)])
    assert max(max_block_sizes) < 5 * 2**20


@pytest.mark.parametrize(
    ("own", "meanwhile"),
    [
        ("1g", "4096"),
        ("64MB", "4096"),
        ("4097b", "4096"),
        ("4k", "4k"),
        ("1000", "1000"),
    ],
)
def test_batch_limit_is_never_raised_and_is_restored_after_last_fit(
    spark, batch_settings, own, meanwhile
):
    batch_settings.set(MAX_BATCH_BYTES_KEY, own)
    with pytest.raises(FitError), ExitStack() as stack:
        with limit_arrow_batch_bytes(spark, 4096):
            stack.enter_context(limit_arrow_batch_bytes(spark, 4096))
        assert batch_settings.getAll[MAX_BATCH_BYTES_KEY] == meanwhile
        raise FitError("the second fit fails")
    assert batch_settings.getAll[MAX_BATCH_BYTES_KEY] == own


def test_batch_limit_is_unset_when_default_context_exits_first(spark, batch_settings):
    with ExitStack() as stack:
        with default_settings(spark, {MAX_BATCH_BYTES_KEY: "8m"}):
            stack.enter_context(limit_arrow_batch_bytes(spark, 4096))
        assert batch_settings.getAll[MAX_BATCH_BYTES_KEY] == "4096"
    assert MAX_BATCH_BYTES_KEY not in batch_settings.getAll
