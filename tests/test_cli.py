"""End-to-end tests for the CLI commands, from CSV inputs to outputs."""

import random

import pytest

from fleetodds import catalog
from fleetodds.cli import main
from fleetodds.schema import REQUIRED_COLUMNS, SOURCE_TYPES
from tests.builders import csv_lines, read_csv_rows, random_policy, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    rng = random.Random(2)
    train_rows = [random_policy(rng, f"T{n}", 2020, 3) for n in range(300)]
    score_rows = [random_policy(rng, f"S{n}", 2023, 1) for n in range(40)]
    input_dir = tmp_path_factory.mktemp("inbox")
    files = {
        "train.csv": csv_lines(train_rows + train_rows[:5], list(SOURCE_TYPES)),
        "score.csv": csv_lines(score_rows, REQUIRED_COLUMNS["score"]),
    }
    write_files(input_dir, files)
    return input_dir


def run(*args):
    return main([str(arg) for arg in args])


def test_check(inbox, capsys):
    assert run("check", inbox / "train.csv", inbox / "score.csv") == 0
    assert run("check", inbox / "train.csv", inbox / "train.csv") == 1
    assert "score fails repeated_key (5)" in capsys.readouterr().err


def test_saved_model_reproduces_scores_on_deliveries(inbox, tmp_path):
    score_dir = tmp_path / "first"
    rescore_dir = tmp_path / "later"
    assert (
        run(
            "score",
            inbox / "train.csv",
            inbox / "score.csv",
            score_dir,
            "--c",
            0.05,
            0.5,
        )
        == 0
    )
    assert run("score-deliveries", score_dir / "model", inbox, rescore_dir) == 0
    scores, delivery_scores = (
        {
            row["policy_id"]: row["risk_score"]
            for row in read_csv_rows(output_dir / "predictions")
        }
        for output_dir in (score_dir, rescore_dir)
    )
    assert len(scores) == 40
    assert delivery_scores == scores


def test_profile_overwrites_all_nine_reports(spark, inbox, sample_dir, tmp_path):
    assert run("profile", inbox / "train.csv", inbox / "train.csv", tmp_path) == 0
    spark.read.parquet(f"{sample_dir}/policy_score.parquet").limit(7).createTempView(
        "few_policies"
    )
    assert run("profile", inbox / "train.csv", "table:few_policies", tmp_path) == 0
    assert len(list(tmp_path.iterdir())) == 9
    overview_df = spark.read.parquet(str(tmp_path / "dataset_overview"))
    assert sorted(row[:3] for row in overview_df.collect()) == [
        ("score", 7, 28),
        ("train", 305, 32),
    ]


def test_prototype_preserves_input_row_order(inbox, tmp_path):
    assert run("prototype", inbox / "train.csv", inbox / "train.csv", tmp_path) == 0
    actual = [
        (row[""], row["policy_id"]) for row in read_csv_rows(tmp_path / "predictions")
    ]
    assert actual == [(str(n), f"T{n % 300}") for n in range(305)]


@pytest.mark.parametrize("command", ["check", "profile", "prototype"])
def test_commands_read_quoted_multiline_fields(command, tmp_path):
    rng = random.Random(2)
    rows = [
        random_policy(rng, f"T{n}", 2020, 3) | {"business_type": "a\nb"}
        for n in range(60)
    ]
    input_dir = write_files(
        tmp_path / "inbox", {"both.csv": csv_lines(rows, list(SOURCE_TYPES))}
    )
    assert (
        run(
            command, input_dir, input_dir, *[tmp_path / "output"] * (command != "check")
        )
        == 0
    )


def test_load_deliveries(inbox, tmp_path, capsys):
    assert run("load-deliveries", inbox, tmp_path) == 0
    assert "345 policy rows and 0 rejected lines" in capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    assert run("jobs") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.jobs())
    for job in ("claim_rate_by_coverage", "scoring_set"):
        assert run("run", job, sample_dir, "--output", tmp_path) == 0
        assert not spark.read.parquet(str(tmp_path / job)).isEmpty()
