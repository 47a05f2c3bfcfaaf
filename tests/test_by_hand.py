"""Tests for report, merge and streaming jobs on synthetic rows with hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from fleetodds import catalog
from fleetodds.schema import REQUIRED_COLUMNS
from tests.builders import csv_lines, policy, write_tables

JOBS = catalog.jobs()
NOON = datetime(2024, 1, 31, 12)
DAY = timedelta(days=1)


def table(columns, *rows):
    return [policy(**dict(zip(columns.split(), row, strict=True))) for row in rows]


# Five policies are valid after deduplicating A. F has an invalid date and G has no label.
TRAIN = table(
    "policy_id insured_id snapshot_date coverage_type business_type annual_premium "
    "risk_score_external days_to_first_claim_report claim_count",
    ("A", "x", "2020-12-31", "AL", "Retail", 100.0, 80.0, 5, 2),
    ("A", "x", "2020-12-31", "AL", " RETAIL", 100.0, 80.0, 5, 1),
    ("B", "x", "2021-01-01", "APD", "Retail", 200.0, 20.0, None, 0),
    ("C", "y", "2021-12-31", "AL", "Taxi", 200.0, 80.0, None, 0),
    ("D", "y", "2022-01-01", None, "Retail", 700.0, 19.5, 9, 1),
    ("E", None, "2022-06-01", "AL", "Retail", -1.0, None, None, 0),
    ("F", "z", "21", "al", "Retail", math.nan, 120.0, None, 0),
    ("G", "z", None, None, "Retail", None, 50.0, None, None),
)
SCORE = table(
    "policy_id snapshot_date coverage_type state annual_premium",
    ("S", "2023-01-05", "APD", "AK", 10.0),
    ("T", "2023-05-01", "APD", None, -2.0),
    ("U", "2023-05-01", "GL", "NV", 30.0),
    ("U", "2023-05-01", "APD", "NV", 30.0),
)
# Events 2 and 3 tie on sent_at, so the higher event_id wins. Event 4 is older but arrives late.
FEED = table(
    "event_id sent_at received_at policy_id snapshot_date coverage_type business_type "
    "annual_premium",
    (1, NOON, NOON + DAY, "S", "2023-02-01", "AL", "Retail", None),
    (
        2,
        NOON,
        NOON + DAY + timedelta(microseconds=1),
        "N",
        "2023-02-01",
        "AL",
        "Ferry",
        150.0,
    ),
    (3, NOON, NOON, "N", "2024-02-01", None, "Retail", 900.0),
    (3, NOON, NOON, "N", "2024-02-01", None, "Retail", 900.0),
    (4, NOON - DAY, NOON + 400 * DAY, "N", "2023-02-01", "AL", " ferry", -5.0),
    (5, NOON + DAY, NOON + DAY, "T", "2023-2-1", "AL", "Retail", None),
    (6, NOON + DAY, NOON + DAY, None, "2023-02-01", "AL", "Retail", None),
)
# The claim on policy S is withdrawn, and outcome 4 is ignored because its claim_count is null.
OUTCOMES = table(
    "outcome_id policy_id valued_at received_at claim_count total_loss_amount",
    (1, "S", NOON, NOON, 1, 50.0),
    (2, "S", NOON, NOON + 100 * DAY, 0, None),
    (3, "N", NOON, NOON, 2, 70.0),
    (3, "N", NOON, NOON, 2, 70.0),
    (4, "N", NOON + DAY, NOON, None, 0.0),
    (5, "B", NOON, NOON, 1, 5.0),
    (6, "B", NOON - DAY, NOON + DAY, 0, 0.0),
    (7, "A", NOON, NOON, 3, 1.0),
    (8, None, NOON, NOON, 1, 1.0),
)
HEADER, SOUND, BAD_NUMBERS = csv_lines(
    [policy(), policy(vehicle_count="1.5", deductible="1 000")],
    REQUIRED_COLUMNS["score"],
)
LINES = table(
    "line_id file_name line_text",
    *(
        (n, "score.csv", text)
        for n, text in enumerate([HEADER, SOUND, "", "a,b", BAD_NUMBERS], 1)
    ),
    (6, "train.csv", HEADER),
    (7, "train.csv", SOUND),
)

# The premiums 100, 200, 200 and 700 have the inner deciles 130, 160, 190, 200, 250, 400 and 550.
# January's events split evenly between bins 1 and 7; training has 1/4, 1/2, 1/4 in bins 0, 4, 7.
JANUARY_PSI = sum(
    (actual - expected) * math.log(actual / expected)
    for expected, actual in [(0.25, 1e-6), (1e-6, 0.5), (0.5, 1e-6), (0.25, 0.5)]
)
PREMIUM_FILTER = "feature = 'annual_premium'"

# Maps each job name to a filter on its output and the expected matching rows.
EXPECTED = {
    "claim_rate_by_year": (
        "true",
        [
            ("2020", 2, 1.0),
            ("2021", 2, 0.0),
            ("2022", 2, 0.5),
            ("21", 1, 0.0),
            (None, 1, None),
        ],
    ),
    "claim_rate_by_coverage": (
        "true",
        [("AL", 4, 0.5), ("APD", 1, 0.0), ("al", 1, 0.0), (None, 2, 1.0)],
    ),
    "claim_rate_by_segments": (
        "coalesce(coverage_type, business_type) IS NULL AND coalesce(snapshot_year = '2022', true)",
        [
            (None, None, None, None, 5, 2, 0.4),
            (None, None, None, "0-19", 1, 1, 1.0),
            (None, None, None, "20-39", 1, 0, 0.0),
            (None, None, None, "80-100", 2, 1, 0.5),
            (None, None, None, "<missing>", 1, 0, 0.0),
            ("2022", None, None, None, 2, 1, 0.5),
            ("2022", None, None, "0-19", 1, 1, 1.0),
            ("2022", None, None, "<missing>", 1, 0, 0.0),
        ],
    ),
    "claim_rate_by_feature_decile": (
        PREMIUM_FILTER,
        [
            ("annual_premium", -1, 1, 0.0, None, None),
            ("annual_premium", 0, 1, 1.0, 100.0, 100.0),
            ("annual_premium", 4, 2, 0.0, 200.0, 200.0),
            ("annual_premium", 7, 1, 1.0, 700.0, 700.0),
        ],
    ),
    "claim_rate_by_insured": (
        "true",
        [
            ("x", 2, 1, 1, 0.5, 150.0, 0.4, 1),
            ("y", 2, 1, 0, 0.5, 450.0, 0.4, 1),
            (None, 1, 1, 0, 0.0, None, 0.2, 3),
        ],
    ),
    "post_outcome_availability": (
        "column_name LIKE '%first%'",
        [
            ("first_claim_reported_date", 1.0, 1.0),
            ("days_to_first_claim_report", 0.625, 1.0),
        ],
    ),
    "missingness_report": (
        "train_null_rate < 1",
        [
            ("insured_id", 0.125, 0.0),
            ("snapshot_date", 0.125, 0.0),
            ("coverage_type", 0.25, 0.0),
            ("state", 0.0, 0.25),
            ("annual_premium", 0.125, 0.0),
            ("risk_score_external", 0.125, 0.0),
            ("days_to_first_claim_report", 0.625, 1.0),
            ("claim_count", 0.125, None),
            ("target", 0.125, None),
        ],
    ),
    "numeric_skew_profile": (
        "feature IN ('annual_premium', 'deductible')",
        [
            (
                "annual_premium",
                4,
                100.0,
                700.0,
                300.0,
                55_000**0.5,
                13_500_000 / 55_000**1.5,
            ),
            ("deductible", 5, 3.0, 3.0, 3.0, 0.0, None),
        ],
    ),
    "leakage_screen": (
        "column_name RLIKE 'external|days|safety'",
        [
            ("risk_score_external", 3 / 9, 1.0, 0.75, 1.0),
            ("days_to_first_claim_report", None, 1.0, 0.0, 0.0),
            ("has_safety_program", None, 0.0, 0.0, 0.0),
        ],
    ),
    "external_score_threshold_curve": (
        "true",
        [
            (80.0, 2, 1, 2 / 3, 2 / 3, 0.5, 0.6),
            (20.0, 2, 2, 0.5, 2 / 3, 1.0, 0.4),
            (19.5, 3, 2, 0.6, 1.0, 1.0, 0.6),
        ],
    ),
    "cleaning_audit": (
        "true",
        [("train", 8, 2, 1, 5, 1, 1, 1), ("score", 4, 2, 0, 2, 1, 0, 0)],
    ),
    "temporal_split_summary": (
        "true",
        [
            ("tuning", 1, 1.0, date(2020, 12, 31), date(2020, 12, 31), 1, 0),
            ("validation", 2, 0.0, date(2021, 1, 1), date(2021, 12, 31), 2, 1),
            ("train", 3, 1 / 3, date(2020, 12, 31), date(2021, 12, 31), 2, 1),
            ("test", 2, 0.5, date(2022, 1, 1), date(2022, 6, 1), 1, 1),
        ],
    ),
    "category_code_mismatch": (
        "feature != 'state'",
        [
            ("coverage_type", "APD", 0, 1, "AL", 3),
            ("coverage_type", "GL", 1, None, "APD", 1),
            ("business_type", "Retail", 0, 1, " RETAIL", 4),
        ],
    ),
    "unseen_scoring_categories": (
        "true",
        [("state", "AK", 1), ("state", "<missing>", 1), ("snapshot_month", "05", 1)],
    ),
    "csv_rejected_lines": (
        "true",
        [
            (4, "score.csv", "a,b", "malformed", None),
            (5, "score.csv", BAD_NUMBERS, "bad_number", "deductible"),
            (7, "train.csv", SOUND, "missing_columns", None),
        ],
    ),
    "claim_development_triangle": (
        "true",
        [
            (date(2023, 1, 1), date(2024, 1, 1), 1, 1, 1, 1.0, 50.0),
            (date(2023, 1, 1), date(2024, 4, 1), 1, 1, 0, 0.0, 0.0),
            (date(2023, 4, 1), date(2024, 1, 1), 1, 0, 0, None, 0.0),
            (date(2023, 4, 1), date(2024, 4, 1), 1, 0, 0, None, 0.0),
        ],
    ),
    "stream_feed_audit": (
        "true",
        [
            (date(2024, 1, 30), 1, 1, 0, 0, 1, 1),
            (date(2024, 1, 31), 3, 1, 0, 0, 0, 1),
            (date(2024, 2, 1), 2, 0, 1, 1, 0, 0),
        ],
    ),
    "stream_drift_monitor": (
        PREMIUM_FILTER,
        [
            ("2024-01", "annual_premium", 4, 0.5, JANUARY_PSI, True),
            ("2024-02", "annual_premium", 2, 1.0, None, False),
        ],
    ),
    "stream_new_categories": (
        "true",
        [("business_type", "ferry", 2, 4, date(2024, 1, 30))],
    ),
    "stream_latest_outcomes": (
        "true",
        [
            ("S", 2, NOON.date(), 0, None, None, 0),
            ("N", 3, NOON.date(), 2, 70.0, None, 1),
            ("B", 5, NOON.date(), 1, 5.0, None, 1),
            ("A", 7, NOON.date(), 3, 1.0, None, 1),
        ],
    ),
    "stream_outcome_claim_rates": (
        "true",
        [("2023", "AL", 1, 1, 0.0), ("2024", "<missing>", 1, 1, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        policy_train=TRAIN,
        policy_score=SCORE,
        policy_feed=FEED,
        claim_outcomes=OUTCOMES,
        policy_csv_lines=LINES,
    )


def assert_rows(df, expected):
    def normalize_rows(rows):
        rounded = (
            tuple(round(v, 9) + 0 if isinstance(v, float) else v for v in row)
            for row in rows
        )
        return sorted(rounded, key=repr)

    assert normalize_rows(df.collect()) == normalize_rows(expected)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    condition, expected = EXPECTED[name]
    assert_rows(JOBS[name](spark, data_dir).filter(condition), expected)


def test_business_types_require_50_rows_and_ties_rank_by_name(spark, tmp_path):
    rows = table(
        "business_type claim_count",
        *[("Taxi", 1)] * 49,
        *[(" Retail\t", 1), ("RETAIL", 0)] * 25,
        *[(None, 1), (None, 0)] * 25,
        *[("", None)] * 50,
        *[("Service", 0)] * 51,
    )
    assert_rows(
        JOBS["claim_rate_by_business"](
            spark, write_tables(tmp_path, policy_train=rows)
        ),
        [
            ("", 50, None, 1),
            (None, 50, 0.5, 2),
            ("retail", 50, 0.5, 3),
            ("service", 51, 0.0, 4),
        ],
    )


def test_scoring_table_merge(spark, data_dir):
    merged_df = JOBS["scoring_table_merge"](spark, data_dir)
    assert_rows(
        merged_df.select(
            "policy_id", "merge_action", "event_id", "coverage_type", "annual_premium"
        ),
        [
            ("S", "updated", 1, "AL", None),
            ("T", "kept", None, "APD", -2.0),
            ("N", "inserted", 3, None, 900.0),
        ],
    )


def test_training_label_merge(spark, data_dir):
    merged_df = JOBS["training_label_merge"](spark, data_dir)
    assert_rows(
        merged_df.select("policy_id", "merge_action", "target", "annual_premium"),
        [
            ("A", "kept", 1, 100.0),
            ("B", "relabelled", 1, 200.0),
            ("C", "kept", 0, 200.0),
            ("D", "kept", 1, 700.0),
            ("E", "kept", 0, None),
            ("S", "inserted", 0, 10.0),
        ],
    )


def test_data_dictionary_audit(spark, tmp_path):
    day = date(2020, 6, 20)
    cases = [
        (
            {"business_type": " RETAIL", "risk_score_external": 100.0, "state": None},
            None,
            None,
        ),
        ({"coverage_type": "al"}, "coverage_type", "unlisted"),
        ({"payment_frequency": ""}, "payment_frequency", "unlisted"),
        (
            {"claim_status_current_period": "open"},
            "claim_status_current_period",
            "unlisted",
        ),
        ({"deductible": -250.0}, "deductible", "unlisted"),
        ({"state": "TX\n"}, "state", "unlisted"),
        ({"business_type": "Taxi"}, "business_type", "unlisted"),
        ({"annual_premium": math.nan}, "annual_premium", "out_of_range"),
        ({"risk_score_external": 100.5}, "risk_score_external", "out_of_range"),
        ({"late_payment_count": -1}, "late_payment_count", "out_of_range"),
        ({"num_heavy_vehicles": 4}, "num_heavy_vehicles", "inconsistent"),
        (
            {"policy_expiration_date": day - DAY},
            "policy_expiration_date",
            "inconsistent",
        ),
        ({"days_to_first_claim_report": 5}, None, None),
        ({"days_to_first_claim_report": 6, "snapshot_date": "2020-6-15"}, None, None),
        (
            {"days_to_first_claim_report": 6},
            "days_to_first_claim_report",
            "inconsistent",
        ),
        ({"has_safety_program": 2}, "has_safety_program", "unlisted"),
        ({"total_loss_amount": -1.0}, "total_loss_amount", "out_of_range"),
        ({"total_loss_amount": 1.0}, "total_loss_amount", "inconsistent"),
    ]
    valid_row = policy(
        deductible=500.0, policy_effective_date=day, first_claim_reported_date=day
    )
    rows = [
        valid_row | overrides | {"row_no": n} for n, (overrides, *_) in enumerate(cases)
    ]
    folder = write_tables(tmp_path, policy_train=rows, policy_score=rows)
    violations = [(n, *case[1:]) for n, case in enumerate(cases) if case[1]]
    assert_rows(
        JOBS["data_dictionary_audit"](spark, folder, folder),
        [("train", *v) for v in violations] + [("score", *v) for v in violations[:-3]],
    )
    written_row = (
        spark.read.parquet(f"{folder}/dictionary_faults").filter("row_no = 7").first()
    )
    assert (written_row.policy_id, written_row.value) == ("P", "NaN")
    assert spark.read.parquet(f"{folder}/dictionary_fault_counts").count() == 27
