"""Validation of raw values against the data dictionary."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.dates import parse_strict_date
from fleetodds.functions.numbers import any_non_finite
from fleetodds.operators.cleaning import has_unknown_business
from fleetodds.schema import LISTED_VALUES, SOURCE_TYPES, MAX_RATING


def dictionary_faults(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per invalid ``value``, with its ``column_name`` and first matching ``fault``.

    ``passthrough_cols`` are included in the output. Rows are validated independently, without a
    shuffle. A rule is skipped if a value it depends on is null.
    """
    missing_cols = {
        c: F.lit(None).cast(dtype)
        for c, dtype in SOURCE_TYPES.items()
        if c not in raw_df.columns
    }
    rules = list(_validation_rules())

    def build_violation(name: str) -> Column:
        faults = (
            F.when(condition, fault)
            for column, fault, condition in rules
            if column == name
        )
        fault = F.coalesce(*faults)
        value = F.col(name).cast("string")
        fields = (
            F.lit(name).alias("column_name"),
            fault.alias("fault"),
            value.alias("value"),
        )
        return F.when(fault.isNotNull(), F.struct(*fields))

    violations = F.array(
        *map(build_violation, dict.fromkeys(column for column, *_ in rules))
    )
    return raw_df.withColumns(missing_cols).select(
        *passthrough_cols, F.inline(F.array_compact(violations))
    )


def _validation_rules() -> Iterator[tuple[str, str, Column]]:
    """Yield (reported column, fault type, violation condition) tuples in order of precedence."""
    for name, allowed_values in LISTED_VALUES.items():
        yield name, "unlisted", ~F.col(name).isin(*allowed_values)
    yield "state", "unlisted", ~F.col("state").rlike(r"\A[A-Z]{2}\z")
    yield "business_type", "unlisted", has_unknown_business()
    for name, dtype in SOURCE_TYPES.items():
        if dtype not in ("string", "date"):
            yield name, "out_of_range", (F.col(name) < 0) | any_non_finite([name])
    yield "risk_score_external", "out_of_range", F.col(
        "risk_score_external"
    ) > MAX_RATING
    report_lag_days = F.datediff(
        "first_claim_reported_date", parse_strict_date("snapshot_date")
    )
    inconsistencies = {
        "policy_expiration_date": F.expr(
            "policy_expiration_date < policy_effective_date"
        ),
        "num_heavy_vehicles": F.expr("num_heavy_vehicles > vehicle_count"),
        "days_to_first_claim_report": F.col("days_to_first_claim_report")
        != report_lag_days,
        "total_loss_amount": F.expr("total_loss_amount != 0 AND claim_count = 0"),
    }
    for name, condition in inconsistencies.items():
        yield name, "inconsistent", condition
