"""Tests for ingesting CSV deliveries from stored lines and from directories of files."""

import gzip

import pytest
from pyspark.sql import functions as F
from fleetodds.errors import InputError
from fleetodds.operators import ranking
from fleetodds.plans import deliveries
from fleetodds.plans.profile import run_profiler
from fleetodds.plans.prototype import run_prototype
from fleetodds.plans.quality import enforce_input_gate
from fleetodds.schema import REQUIRED_COLUMNS, SOURCE_TYPES
from fleetodds.session import default_settings
from fleetodds.sources.csv_files import with_file_row_numbers
from fleetodds.sources.tables import read_input
from tests.builders import build_edge_case_deliveries, csv_lines, policy, write_files

FILES = build_edge_case_deliveries()


@pytest.fixture
def small_splits(spark):
    """Force Spark to split even small files into multiple input partitions."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_reports_first_failed_check_per_file(spark, tmp_path):
    results = deliveries.check_deliveries(spark, write_files(tmp_path, FILES)).collect()
    assert {row.file_name: row.verdict for row in results} == dict.fromkeys(
        FILES, "passed"
    ) | {
        "score_upper.csv": "missing_columns",
        "score_stray_header.csv": "missing_columns",
        "train_unlabelled.csv": "missing_columns",
        "score_malformed.csv": "unreadable",
        "score_numbers.csv": "unreadable",
        "score_bad_date.csv": "bad_date",
        "score_null_key.csv": "null_key",
        "score_repeated.csv": "repeated_key",
        "train_conflict.csv": "conflict",
    }


def test_casts_columns_by_name_and_numbers_rows_in_file_order(
    spark, small_splits, tmp_path
):
    rows = [
        policy(policy_id=f'"{n}", ', vehicle_count=f"{n}.0", state="")
        for n in range(100)
    ]
    columns = REQUIRED_COLUMNS["train"][::-1]
    files = {
        "a.csv": csv_lines(rows[:10], columns),
        "b.csv": csv_lines(rows[10:], columns),
    }
    df = read_input(spark, write_files(tmp_path, files), numbered=True)
    result = df.select(
        "row_no", "policy_id", "vehicle_count", "deductible", "state"
    ).collect()
    assert sorted(result) == [(n + 1, f'"{n}", ', n, 3.0, None) for n in range(100)]


def test_preserves_quoted_multiline_fields(spark, small_splits, tmp_path):
    values = ["plain"] * 60 + ["two\nlines", ' a "quoted",\r\n\nnote\n']
    lines = csv_lines(
        [policy(business_type=value) for value in values], REQUIRED_COLUMNS["score"]
    )
    df = read_input(spark, write_files(tmp_path, {"a.CSV": lines}), numbered=True)
    assert sorted(df.select("row_no", "business_type").collect()) == list(
        enumerate(values, 1)
    )


def test_row_numbering_reads_each_record_once(spark, small_splits, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda line: read_count.add(1) or line)
    lines = [f"line {n}" for n in range(900)]
    lines_df = spark.read.text(
        write_files(tmp_path, {"a.csv": lines[:100], "b.csv": lines[100:]})
    )
    numbered_df = with_file_row_numbers(
        lines_df.filter(count_reads_udf("value").isNotNull())
    )
    assert sorted(numbered_df.select("row_no", "value").collect()) == list(
        enumerate(lines, 1)
    )
    assert read_count.value == len(lines)


def test_numbers_edge_case_rows_in_file_name_order_within_partition(spark, tmp_path):
    header = "policy_id,state"
    files = {
        "a.csv": [header, "P,"],
        "b.csv": [header],
        "c.csv": [header, ",", "P,", "P,", ',"two\nlines"'],
        "d.csv": [],
        "e.csv": [header, ",", "A,TX"],
    }
    single_partition_conf = {"spark.sql.files.minPartitionNum": "1"}
    with default_settings(spark, single_partition_conf):
        df = read_input(spark, write_files(tmp_path / "odd", files), numbered=True)
    id_only, null_row = ("P", None), (None, None)
    rows = [
        id_only,
        null_row,
        id_only,
        id_only,
        (None, "two\nlines"),
        null_row,
        ("A", "TX"),
    ]
    assert df.orderBy("row_no").collect() == [
        (*row, n) for n, row in enumerate(rows, 1)
    ]
    empty_df = read_input(
        spark, write_files(tmp_path / "empty", {"a.csv": [header]}), numbered=True
    )
    assert empty_df.dtypes == df.dtypes and empty_df.isEmpty()


@pytest.mark.parametrize(("limit", "tasks"), [(500, 1), (499, 8)])
def test_repartitions_only_files_over_row_limit(
    spark, scattered, monkeypatch, tmp_path, limit, tasks
):
    monkeypatch.setattr(ranking, "MAX_RUN_ROWS", limit)
    lines = [f"line {n}" for n in range(500)]
    numbered_df = with_file_row_numbers(
        spark.read.text(write_files(tmp_path, {"a.csv": lines}))
    )
    assert numbered_df.rdd.getNumPartitions() == tasks
    assert sorted(numbered_df.select("row_no", "value").collect()) == list(
        enumerate(lines, 1)
    )


def test_every_delivered_file_is_validated_or_raises(spark, tmp_path):
    lines = FILES["score_plain.csv"]
    files = {
        "score_1.csv": lines,
        "score_3.CSV": lines,
        "score_4.csv": [],
        "note.txt": ["hello"],
    }
    input_dir = write_files(tmp_path, {**files, "_SUCCESS": []})
    (tmp_path / "score_2.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    assert sorted(
        deliveries.check_deliveries(spark, input_dir).drop("dataset").collect()
    ) == [
        ("note.txt", 0, "missing_columns"),
        ("score_1.csv", 12, "passed"),
        ("score_2.csv.gz", 12, "passed"),
        ("score_3.CSV", 12, "passed"),
        ("score_4.csv", 0, "missing_columns"),
    ]
    with pytest.raises(InputError, match="_score_5.csv"):
        deliveries.check_deliveries(
            spark, write_files(tmp_path, {"_score_5.csv": lines})
        )


def test_modified_file_is_named_in_error_and_no_rows_are_appended(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    header, a, b, c = csv_lines(
        [policy(policy_id=n) for n in "ABC"], REQUIRED_COLUMNS["score"]
    )

    def load_policy_ids(files):
        loaded_df = deliveries.load_deliveries(
            spark, write_files(input_dir, files), output_dir
        )
        return sorted(row.policy_id for row in loaded_df.collect())

    malformed_delivery = {"score_1.csv": [header, "junk", a, b]}
    assert load_policy_ids({**malformed_delivery, "score_2.csv": []}) == ["A", "B"]
    with pytest.raises(InputError, match="1 of the files .* score_1.csv;"):
        load_policy_ids({"score_1.csv": [header, a, b, c], "score_2.csv": [header, c]})
    assert spark.read.parquet(f"{output_dir}/delivered_policies").count() == 2
    assert load_policy_ids(malformed_delivery) == ["A", "B", "C"]


@pytest.mark.parametrize(
    "column, text, job",
    [
        ("claim_paid_amount_current_period", "1200 USD", run_profiler),
        ("claim_paid_amount_current_period", "1200 USD", run_prototype),
        ("first_claim_reported_date", "03/15/2021", run_profiler),
        ("has_safety_program", "True", run_profiler),
    ],
)
def test_unparseable_value_fails_only_jobs_that_read_its_column(
    spark, tmp_path, column, text, job
):
    # The invalid values are synthetic test data.
    lines = csv_lines([policy(**{column: text})], list(SOURCE_TYPES))
    input_dir = write_files(tmp_path / "inbox", {"a.csv": lines})
    with pytest.raises(
        InputError, match=f"{column} holds a value that is no .*: {text}"
    ):
        job(spark, input_dir, input_dir, str(tmp_path / "output"))
    enforce_input_gate(spark, input_dir, input_dir)


def test_text_in_required_numeric_column_raises(spark, tmp_path):
    # The invalid value is synthetic test data.
    lines = csv_lines([policy(deductible="500 USD")], REQUIRED_COLUMNS["score"])
    with pytest.raises(InputError, match="deductible holds a value that is no double"):
        read_input(spark, write_files(tmp_path, {"a.csv": lines}))
