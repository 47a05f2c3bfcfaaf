"""Tests that upserts give the same table regardless of batching, order, replays or failures."""

import pytest
from fleetodds.errors import InputError
from fleetodds.operators import sieve
from fleetodds.plans import upkeep
from fleetodds.plans.inputs import staged_policies
from fleetodds.sources import keyed_table
from fleetodds.sources.keyed_table import KeyedTable
from tests.builders import policy, write_tables
from tests.comparison import assert_same_rows


def edition(spark, version, key_range):
    return spark.range(*key_range).selectExpr(
        "id", f"{version} AS edition", "md5(string(id)) AS payload"
    )


def count_by_edition(df):
    return dict(df.groupBy("edition").count().collect())


@pytest.fixture
def table(spark, tmp_path):
    initial_df = edition(spark, 1, (0, 1000))
    new_table = KeyedTable.latest_wins(initial_df, str(tmp_path), ["id"], ["edition"])
    new_table.upsert(initial_df)
    return new_table


def test_small_batches_do_not_trigger_compaction(spark, table, tmp_path):
    table.upsert(edition(spark, 3, (995, 1005)))
    table.upsert(edition(spark, 2, (990, 1000)))
    assert len(list(tmp_path.glob("*.snapshot"))) == 1
    assert count_by_edition(table.read()) == {1: 990, 2: 5, 3: 10}
    assert count_by_edition(table.read(before=2)) == {1: 995, 3: 10}
    assert count_by_edition(table.read_keys(spark.range(989, 996))) == {
        1: 1,
        2: 5,
        3: 1,
    }
    assert count_by_edition(spark.read.parquet(table.compact())) == {
        1: 990,
        2: 5,
        3: 10,
    }


def test_large_or_many_batches_trigger_compaction(spark, table, tmp_path, monkeypatch):
    table.upsert(edition(spark, 2, (500, 3000)))
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 2)
    table.upsert(edition(spark, 3, (0, 1)))
    table.upsert(edition(spark, 3, (1, 2)))
    assert len(list(tmp_path.glob("*.snapshot"))) == 3
    assert count_by_edition(table.read()) == {1: 498, 2: 2500, 3: 2}


def test_uncommitted_write_is_ignored_and_committed_version_is_skipped(
    spark, table, tmp_path
):
    table.upsert(edition(spark, 9, (0, 10)), version=1)
    (success_marker,) = tmp_path.glob("*.changes/_SUCCESS")
    success_marker.unlink()
    assert count_by_edition(table.read()) == {1: 1000}
    table.upsert(edition(spark, 2, (0, 5)), version=1)
    table.upsert(edition(spark, 9, (0, 10)), version=1)
    assert count_by_edition(table.read()) == {1: 995, 2: 5}


@pytest.mark.parametrize("size", [0, 100])
def test_new_table_is_fingerprinted_without_table_scan(
    spark, tmp_path, monkeypatch, size
):
    df = spark.range(size).selectExpr(
        "nullif(id % 90, 7) AS id", "nullif(id, 3) AS edition"
    )
    new_table = KeyedTable.latest_wins(df, str(tmp_path), ["id"], ["edition"])
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "_scan", lambda *args: pytest.fail("the table was read back")
        )
        new_table.start_from(df)
    new_table.start_from(df)
    with pytest.raises(InputError, match="started from other rows"):
        new_table.start_from(spark.range(1).selectExpr("id", "id AS edition"))


def test_base_rows_are_validated_when_fingerprint_is_missing(spark, table):
    with pytest.raises(InputError, match="started from other rows"):
        table.start_from(edition(spark, 1, (0, 999)))
    table.start_from(edition(spark, 1, (0, 1000)))


def test_outcome_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = upkeep.training_label_merge(
        spark, awkward_dir, str(tmp_path)
    ).toArrow()
    assert set(first_result["merge_action"].to_pylist()) == {
        "kept",
        "relabelled",
        "inserted",
    }
    assert_same_rows(
        upkeep.training_label_merge(spark, awkward_dir, str(tmp_path)).toArrow(),
        first_result,
    )


@pytest.fixture
def policies(spark, tmp_path):
    """Return a training table of claim-free policies 0-999 and a scoring DataFrame of 998-1002."""
    rows = [policy(policy_id=str(n), deductible=n / 7) for n in range(1003)]
    score_rows = [row | {"state": "NY"} for row in rows[998:]]
    data_dir = write_tables(
        tmp_path / "data", policy_train=rows[:1000], policy_score=score_rows
    )
    train_df, score_df = staged_policies(spark, data_dir)
    return upkeep.open_training_table(train_df, str(tmp_path / "table")), score_df


def create_outcomes_df(spark, *rows):
    df = spark.createDataFrame(
        rows, "outcome_id long, policy_id string, claim_count long"
    )
    return df.selectExpr("*", "TIMESTAMP_NTZ '2024-01-01' AS valued_at")


def test_outcome_merge_scans_table_once(spark, awkward_dir, monkeypatch):
    table_scan_flags = []
    original_divide = sieve._divide

    def spy_divide(df, *args):
        table_scan_flags.append("original_target" in df.columns)
        return original_divide(df, *args)

    monkeypatch.setattr(sieve, "_divide", spy_divide)
    upkeep.training_label_merge(spark, awkward_dir)
    assert sum(table_scan_flags) == 1


@pytest.mark.parametrize("least_sifted", [0, sieve.MIN_SIFTED_ROWS])
def test_edge_case_outcome_merge_matches_stored_table(
    spark, policies, monkeypatch, least_sifted
):
    monkeypatch.setattr(sieve, "MIN_SIFTED_ROWS", least_sifted)
    table, score_df = policies
    invalid_rows = (1, None, 1), (2, "1", None), (3, "stranger", 1)
    first_batch_df = create_outcomes_df(
        spark, *invalid_rows, (8, "0", 1), (8, "0", 1), (5, "999", 1), (6, "1000", 0)
    )
    upkeep.merge_outcomes(table, score_df.union(score_df), first_batch_df)
    merged_df = upkeep.merge_outcomes(
        table, score_df, create_outcomes_df(spark, (4, "0", 0), (9, "1000", 2))
    )
    assert_same_rows(merged_df.toArrow(), table.read().toArrow(), 0)
    with_claims_df = merged_df.filter("target = 1").select(
        "policy_id", "state", "original_target"
    )
    assert sorted(with_claims_df.collect()) == [
        ("0", "TX", 0),
        ("1000", "NY", None),
        ("999", "TX", 0),
    ]
    assert merged_df.count() == 1001


@pytest.mark.parametrize(
    ("end", "expected"),
    [(990, {1: 1000}), (1005, {1: 990, 2: 15}), (5000, {1: 990, 2: 4010})],
)
def test_update_returns_full_table_for_any_batch_size(spark, table, end, expected):
    updates_df = edition(spark, 2, (990, end))
    assert (
        count_by_edition(table.update(updates_df, lambda existing_df: updates_df))
        == count_by_edition(table.read())
        == expected
    )


@pytest.mark.parametrize(
    "merge", [upkeep.scoring_table_merge, upkeep.training_label_merge]
)
def test_changed_base_rows_are_rejected_without_modifying_table(spark, tmp_path, merge):
    def run_merge(name, rows):
        data_dir = write_tables(tmp_path / name, policy_train=rows, policy_score=rows)
        return merge(spark, data_dir, str(tmp_path / "output")).count()

    base_rows = [policy(policy_id="A"), policy(policy_id="B", vehicle_count=None)]
    assert run_merge("first", base_rows) == 2
    moved_null_rows = [base_rows[0], policy(policy_id="B", driver_count=None)]
    for name, rows in {
        "grown": [*base_rows, policy(policy_id="C")],
        "edited": moved_null_rows,
    }.items():
        with pytest.raises(InputError, match="started from other rows"):
            run_merge(name, rows)
    assert run_merge("reordered", base_rows[::-1]) == 2
