"""Builders for small policy test tables. All values, including corrupted ones, are synthetic."""

import csv
import io
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetodds import schema

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TRAIN_FIELDS = [("row_no", "bigint"), *schema.SOURCE_TYPES.items()]
_FIELDS = {
    "policy_train": _TRAIN_FIELDS,
    "policy_score": [
        f for f in _TRAIN_FIELDS if f[0] not in schema.TRAINING_ONLY_COLUMNS
    ],
    "policy_csv_lines": [
        ("line_id", "bigint"),
        ("file_name", "string"),
        ("line_text", "string"),
    ],
    "policy_feed": [field.split() for field in schema.FEED_SCHEMA.split(", ")],
    "claim_outcomes": [field.split() for field in schema.OUTCOME_SCHEMA.split(", ")],
}

BAD_DATES = (
    None,
    "",
    "2021-02-30",
    "2021-1-5",
    " 2021-01-05",
    "2021-01-05\n",
    "2021-01-05 00:00:00",
    "0000-01-01",
    "+2021-01-05",
    "\N{FULLWIDTH DIGIT TWO}021-01-05",
    "21",
)
EDGE_CASE_BUSINESS_TYPES = (
    None,
    "",
    " \t",
    "\N{NO-BREAK SPACE}RETAIL\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}retail",
    "Service\r\n",
    "CAF\N{LATIN CAPITAL LETTER E WITH ACUTE}",
    'It\'s "new", \\ maybe',
    "\N{DELIVERY TRUCK}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER R}",
    "a long  note " * 300,
)
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STATES = (
    None,
    "",
    "tx",
    "TX ",
    "<missing>",
    "a'b\\\"",
    "\N{BUS}",
    "\N{FULLWIDTH TILDE}",
)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, -5.0, 0.0, -0.0)


def policy(**overrides) -> dict:
    """Build a valid policy record, then apply any field overrides."""
    return {
        "policy_id": "P",
        "insured_id": "I",
        "snapshot_date": "2020-06-15",
        "coverage_type": "AL",
        "business_type": "Retail",
        "state": "TX",
        "payment_frequency": "Annual",
        **dict.fromkeys(schema.NUMERIC_COLUMNS, 3),
        "claim_count": 0,
        **overrides,
    }


def random_policy(
    rng: random.Random, policy_id: str, first_year: int, num_years: int
) -> dict:
    """Generate a valid policy record whose claim probability rises with rating and prior claims."""
    snapshot_date = date(first_year, 1, 1) + timedelta(rng.randrange(365 * num_years))
    vehicle_count = 1 + int(rng.lognormvariate(1.2, 1))
    rating = rng.randrange(101)
    prior_claims = rng.choice([0, 0, 0, 1, 2])
    has_claim = rng.random() < 0.03 + rating / 250 + prior_claims / 8
    return policy(
        policy_id=policy_id,
        insured_id=(
            "I-hot"
            if rng.random() < 1 / 3
            else rng.choice([None, *map(str, range(90))])
        ),
        snapshot_date=snapshot_date.isoformat(),
        policy_effective_date=snapshot_date,
        coverage_type=rng.choice(["AL", "APD"]),
        business_type=rng.choice(["Trucking", "Retail", "Service"]),
        state=rng.choice(["TX", "TX", "CA", "NY", "OH"]),
        payment_frequency=rng.choice(["Monthly", "Annual", None]),
        vehicle_count=vehicle_count,
        vehicle_avg_age=rng.choice(
            [None, *(rng.randrange(150) / 10 for _ in range(9))]
        ),
        driver_count=vehicle_count + rng.randrange(-2, 3),
        driver_avg_age=1e6 + rng.random() * 50,
        years_in_business=None,
        prior_year_mileage_000=vehicle_count * rng.uniform(5, 60),
        prior_apd_claim_count=prior_claims,
        prior_al_claim_count=int(rng.random() < 0.04),
        prior_loss_amount=prior_claims * rng.lognormvariate(8, 1),
        deductible=0.1,
        coverage_limit_000=rng.choice([250.0, 500.0, 1000.0]),
        annual_premium=round(vehicle_count * rng.uniform(500, 1500), 2),
        risk_score_external=float(rating),
        num_heavy_vehicles=rng.randrange(vehicle_count + 1),
        late_payment_count=rng.randrange(2) + has_claim,
        claim_paid_amount_current_period=has_claim
        * rng.choice([0, rng.uniform(100, 90_000)]),
        claim_status_current_period="Open" if has_claim else "No Claim",
        days_to_first_claim_report=rng.randrange(3, 300) if has_claim else None,
        claim_count=has_claim * rng.randrange(1, 4),
        total_loss_amount=has_claim * 1000.0,
    )


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build the named Arrow table, with non-consecutive row numbers and nulls for missing fields."""
    arrow_schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in _FIELDS[name]]
    )
    numbered_rows = [
        {"row_no": 3 * n + 1, "line_id": 2 * n + 5, **row} for n, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(numbered_rows, arrow_schema)


def add_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Add one Parquet part file to the named table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all five tables, each as two part files in reverse order; omitted tables are empty."""
    for name in _FIELDS:
        table = arrow_table(name, rows_by_table.get(name, []))
        midpoint = table.num_rows // 2
        add_file(data_dir, name, table.slice(midpoint))
        add_file(data_dir, name, table.slice(0, midpoint))
    return str(data_dir)


def csv_lines(rows: Iterable[dict], columns: Sequence[str], **dialect) -> list[str]:
    """Serialize rows to CSV lines, starting with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator="\n", **dialect
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().split("\n")[:-1]


def read_csv_rows(output_dir: Path) -> list[dict]:
    """Read the rows of all CSV files in a job's output directory."""
    texts = (
        file.read_text(encoding="utf-8") for file in sorted(output_dir.glob("*.csv"))
    )
    return [row for text in texts for row in csv.DictReader(io.StringIO(text))]


def write_files(output_dir: Path, files: dict[str, list[str]]) -> str:
    """Write each list of lines as a text file."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build rows for all five tables, covering every data-quality issue the jobs must handle."""
    rng = random.Random(11)
    files = build_edge_case_deliveries().items()
    return {
        "policy_train": _edge_case_training_rows(rng),
        "policy_score": _edge_case_scoring_rows(rng),
        "policy_csv_lines": [
            {"file_name": name, "line_text": line}
            for name, lines in files
            for line in lines
        ],
        "policy_feed": _edge_case_feed_rows(rng),
        "claim_outcomes": _edge_case_outcome_rows(rng),
    }


def build_edge_case_deliveries() -> dict[str, list[str]]:
    """Build CSV delivery lines keyed by file name; each name describes the case it covers."""
    rng = random.Random(12)
    train_columns = schema.REQUIRED_COLUMNS["train"]
    score_columns = schema.REQUIRED_COLUMNS["score"]
    valid_rows = [random_policy(rng, f"D{n}", 2023, 1) for n in range(12)]
    rows_with_notes = [
        {**row, "note": 'a "long", note ' * 2000, "claim_count": "n/a"}
        for row in valid_rows[:3]
    ]
    header, line = csv_lines([policy()], score_columns)
    numeric_strings = [
        "+7",
        "1.",
        ".5",
        "1e3",
        "1e999",
        " 1",
        "1,000",
        "NaN",
        "1d",
        "0x1",
        "9" * 19,
        ".",
    ]
    unusual_lines = csv_lines([policy(state=" ZZ", annual_premium=-1)], score_columns)
    malformed_lines = [f"{line},", line[2:], f'"{line}', f'"P"x{line[1:]}', " "]
    return {
        "score_plain.csv": csv_lines(valid_rows, score_columns),
        "score_reversed.csv": csv_lines(
            valid_rows, score_columns[::-1], quoting=csv.QUOTE_ALL
        ),
        "score windows+1.csv": [
            f"\N{BYTE ORDER MARK}{unusual_lines[0]}\r",
            f"{unusual_lines[1]}\r",
            "\r",
        ],
        "other_notes.csv": csv_lines(rows_with_notes, ("note", *train_columns)),
        "score_twice_named.csv": [f"{header},state", f"{line},ignored", ""],
        "score_header_only.csv": [header],
        "score_upper.csv": [header.upper(), line],
        "score_stray_header.csv": [f'{header},no"te', f"{line},x"],
        "score_malformed.csv": [header, line, *malformed_lines],
        "score_numbers.csv": csv_lines(
            [policy(deductible=text, vehicle_count=text) for text in numeric_strings],
            score_columns,
        ),
        "score_bad_date.csv": csv_lines(
            [policy(policy_id=None, snapshot_date="2023-2-1")], score_columns
        ),
        "score_null_key.csv": csv_lines(
            [policy(policy_id=""), policy(), policy()], score_columns
        ),
        "score_repeated.csv": csv_lines([policy(), policy()], score_columns),
        "train_unlabelled.csv": [header, line],
        "train_copies.csv": csv_lines(
            [policy(claim_count=1), policy(claim_count=2, business_type=" RETAIL")],
            train_columns,
        ),
        "train_conflict.csv": csv_lines(
            [policy(), policy(annual_premium=None)], train_columns
        ),
    }


def _build_edge_case_policies(
    rng: random.Random, prefix: str, first_year: int, num_years: int
) -> list[dict]:
    float_columns = ("annual_premium", "prior_loss_amount", "risk_score_external")
    edge_cases = [
        *({"snapshot_date": value} for value in BAD_DATES),
        *({"business_type": value} for value in EDGE_CASE_BUSINESS_TYPES * 2),
        *({"state": value} for value in EDGE_CASE_STATES * 2),
        *({"coverage_type": value} for value in (None, "al") * 4),
        *({name: value} for value in EDGE_CASE_NUMBERS for name in float_columns),
        *({"risk_score_external": value} for value in (19.9, 20.0, 50.0, 100.0, 120.0)),
        *({"policy_id": value} for value in (None, None, "", ' padded, "id" ')),
        {"claim_paid_amount_current_period": math.nan},
        dict.fromkeys(schema.NUMERIC_COLUMNS + schema.CATEGORY_COLUMNS),
        dict.fromkeys(schema.SOURCE_TYPES),
    ]
    return [
        random_policy(rng, f"{prefix}-odd{n}", first_year, num_years) | overrides
        for n, overrides in enumerate(edge_cases)
    ]


def _edge_case_training_rows(rng: random.Random) -> list[dict]:
    valid_rows = [random_policy(rng, f"T{n}", 2020, 3) for n in range(600)]
    boundary_dates = (
        "0001-01-01",
        "2020-02-29",
        "2020-12-31",
        "2021-01-01",
        "2022-01-01",
    )
    return [
        *valid_rows,
        *_build_edge_case_policies(rng, "T", 2020, 3),
        *(random_policy(rng, "PENDING", 2020, 3) for _ in range(340)),
        *(
            random_policy(rng, f"T-{day}", 2020, 1) | {"snapshot_date": day}
            for day in boundary_dates
        ),
        *[valid_rows[0]] * 30,
        valid_rows[1]
        | {
            "business_type": f" {valid_rows[1]['business_type'].upper()}",
            "insured_id": "!",
        },
        valid_rows[2] | {"snapshot_date": "unknown"},
        valid_rows[3] | {"claim_count": None},
        valid_rows[4] | {"annual_premium": None},
        *(
            valid_rows[5] | {"policy_id": "T-gap", "annual_premium": x}
            for x in (-1.0, None, math.nan)
        ),
        *(
            valid_rows[6] | {"policy_id": "T-zero", "prior_loss_amount": x}
            for x in (0.0, -0.0)
        ),
        *(
            valid_rows[7] | {"policy_id": "T-claims", "claim_count": count}
            for count in (2, 1)
        ),
        valid_rows[8] | {"policy_id": "T-unlabelled", "claim_count": None},
    ]


def _edge_case_scoring_rows(rng: random.Random) -> list[dict]:
    valid_rows = [random_policy(rng, f"S{n}", 2023, 2) for n in range(160)]
    for row in valid_rows:
        row["annual_premium"] *= 3
        row["deductible"] = 99.0
    return [
        *valid_rows,
        *_build_edge_case_policies(rng, "S", 2023, 2),
        *[valid_rows[0]] * 100,
        valid_rows[1] | {"snapshot_date": None},
        valid_rows[2] | {"policy_id": "T10"},
        valid_rows[3]
        | {"policy_id": "S-new", "state": "AK", "payment_frequency": "Weekly"},
        valid_rows[4]
        | {
            "policy_id": "S-aged",
            "years_in_business": 4.0,
            "snapshot_date": "9999-12-31",
        },
    ]


def _edge_case_feed_rows(rng: random.Random) -> list[dict]:
    policy_ids = [
        "S0",
        *(f"S{n}" for n in range(40)),
        *(f"F{n}" for n in range(40)),
        *["F-hot"] * 40,
    ]
    records = [random_policy(rng, rng.choice(policy_ids), 2023, 2) for _ in range(200)]
    messages = []
    for event_id, record in enumerate(
        records + _build_edge_case_policies(rng, "F", 2023, 2)
    ):
        sent_at = datetime(2023, 11, 30, 23, 30) + timedelta(
            hours=12 * rng.randrange(130)
        )
        delay = timedelta(
            hours=rng.choice([0, 24, 24, 2000]), microseconds=rng.randrange(2)
        )
        envelope = {
            "event_id": event_id,
            "sent_at": sent_at,
            "received_at": sent_at + delay,
        }
        messages.append(envelope | record)
    return [*messages, *rng.sample(messages, 20), *[messages[7]] * 150]


def _edge_case_outcome_rows(rng: random.Random) -> list[dict]:
    policy_ids = [
        None,
        "nobody",
        *(f"{prefix}{n}" for prefix in "TF" for n in range(30)),
    ]
    policy_ids += [f"S{n}" for n in range(150)] + ["F-hot"] * 100
    statements = [
        {
            "outcome_id": outcome_id,
            "policy_id": rng.choice(policy_ids),
            "valued_at": datetime(2025, rng.randrange(1, 4), 1, 23, 59),
            "received_at": datetime(2025, 6, 1) + timedelta(hours=outcome_id),
            "claim_count": rng.choice([None, 0, 0, 0, 1, 2]),
            "total_loss_amount": rng.choice([None, math.nan, 0.0, 1500.5]),
            "claim_status_current_period": rng.choice([None, "Open", "Closed"]),
        }
        for outcome_id in range(700)
    ]
    return statements + rng.sample(statements, 40)
