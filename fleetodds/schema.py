"""Column names, types and roles for the policy tables."""

TRAIN = "train"
SCORE = "score"

# Source columns of a labelled policy record and their Spark types, in source file order.
SOURCE_TYPES = {
    "policy_id": "string",
    "insured_id": "string",
    "snapshot_date": "string",
    "policy_effective_date": "date",
    "policy_expiration_date": "date",
    "coverage_type": "string",
    "vehicle_count": "bigint",
    "vehicle_avg_age": "double",
    "driver_count": "bigint",
    "driver_avg_age": "double",
    "years_in_business": "double",
    "prior_year_mileage_000": "double",
    "business_type": "string",
    "state": "string",
    "prior_apd_claim_count": "bigint",
    "prior_al_claim_count": "bigint",
    "prior_loss_amount": "double",
    "deductible": "double",
    "coverage_limit_000": "double",
    "annual_premium": "double",
    "payment_frequency": "string",
    "risk_score_external": "double",
    "has_safety_program": "int",
    "num_heavy_vehicles": "bigint",
    "late_payment_count": "bigint",
    "first_claim_reported_date": "date",
    "claim_paid_amount_current_period": "double",
    "claim_status_current_period": "string",
    "days_to_first_claim_report": "bigint",
    "claim_count": "bigint",
    "total_loss_amount": "double",
}

# Source columns known at underwriting time; no others may be used as model inputs.
CATEGORY_COLUMNS = ("coverage_type", "business_type", "state", "payment_frequency")
NUMERIC_COLUMNS = (
    "vehicle_count",
    "vehicle_avg_age",
    "driver_count",
    "driver_avg_age",
    "years_in_business",
    "prior_year_mileage_000",
    "prior_apd_claim_count",
    "prior_al_claim_count",
    "prior_loss_amount",
    "deductible",
    "coverage_limit_000",
    "annual_premium",
    "risk_score_external",
    "num_heavy_vehicles",
)

# Maps long-tailed columns to the names of their log-transformed features.
LOG_FEATURES = {
    "vehicle_count": "log_vehicle_count",
    "driver_count": "log_driver_count",
    "prior_year_mileage_000": "log_prior_year_mileage",
    "prior_loss_amount": "log_prior_loss_amount",
    "annual_premium": "log_annual_premium",
}

# The 24 features of the claim model.
CATEGORICAL_FEATURES = (
    "coverage_type",
    "business_type",
    "state",
    "snapshot_month",
    "payment_frequency",
)
NUMERIC_FEATURES = (*NUMERIC_COLUMNS, *LOG_FEATURES.values())
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

# Columns populated only after a claim has occurred.
POST_OUTCOME_COLUMNS = (
    "first_claim_reported_date",
    "claim_paid_amount_current_period",
    "claim_status_current_period",
    "days_to_first_claim_report",
)

# Prototype inputs that are unknown at underwriting time and cause target leakage.
LEAKING_COLUMNS = (
    "late_payment_count",
    "claim_paid_amount_current_period",
    "days_to_first_claim_report",
)

OUTCOME_COLUMNS = ("claim_count", "total_loss_amount")
TRAINING_ONLY_COLUMNS = ("has_safety_program", *OUTCOME_COLUMNS)

# Business types the model distinguishes; any other value is mapped to "other".
BUSINESS_TYPES = ("trucking", "retail", "construction", "service", "other")
OTHER_BUSINESS = "other"

# Allowed values for each enumerated column, per the data dictionary.
LISTED_VALUES = {
    "coverage_type": ("AL", "APD"),
    "payment_frequency": ("Monthly", "Quarterly", "Annual"),
    "claim_status_current_period": ("Open", "Closed", "Under Review", "No Claim"),
    "deductible": (250, 500, 1000, 2500, 5000),
    "has_safety_program": (0, 1),
}

# Upper bound of the external risk score; the lower bound is 0.
MAX_RATING = 100

# External risk score bands. The limits are exclusive upper bounds for all but the last band.
RISK_BAND_LIMITS = (20, 40, 60, 80)
RISK_BAND_LABELS = ("0-19", "20-39", "40-59", "60-79", "80-100")

# Placeholder for null in reports that treat it as a category.
MISSING = "<missing>"

_ALWAYS_REQUIRED = ("policy_id", "snapshot_date", *CATEGORY_COLUMNS, *NUMERIC_COLUMNS)
REQUIRED_COLUMNS = {TRAIN: (*_ALWAYS_REQUIRED, "claim_count"), SCORE: _ALWAYS_REQUIRED}

FEED_SCHEMA = (
    "event_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(
        f"{name} {data_type}"
        for name, data_type in SOURCE_TYPES.items()
        if name not in POST_OUTCOME_COLUMNS + TRAINING_ONLY_COLUMNS
    )
)
OUTCOME_SCHEMA = (
    "outcome_id bigint, policy_id string, valued_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(
        f"{name} {SOURCE_TYPES[name]}"
        for name in POST_OUTCOME_COLUMNS + OUTCOME_COLUMNS
    )
)


def with_log_features(*columns: str) -> tuple[str, ...]:
    """Return the given source columns followed by their derived log features."""
    return (*columns, *(LOG_FEATURES[name] for name in columns if name in LOG_FEATURES))
