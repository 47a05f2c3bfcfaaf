"""Validity and ordering rules for feed messages and outcome statements, in batch and streaming."""

from pyspark.sql import DataFrame

from fleetodds.functions.dates import parse_strict_date
from fleetodds.operators.cleaning import with_target
from fleetodds.operators.reshape import latest_per_key

# Sort keys for a policy's messages and statements; greater values are more recent.
MESSAGE_ORDER = ("sent_at", "event_id")
STATEMENT_ORDER = ("valued_at", "outcome_id")


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Keep feed messages with a non-null policy id and a valid snapshot date."""
    return feed.filter("policy_id IS NOT NULL").filter(
        parse_strict_date("snapshot_date").isNotNull()
    )


def filter_valid_statements(outcomes: DataFrame) -> DataFrame:
    """Keep outcome statements with a non-null policy id and claim count, and add ``target``."""
    return with_target(
        outcomes.filter("policy_id IS NOT NULL AND claim_count IS NOT NULL")
    )


def get_latest_labels(outcomes: DataFrame) -> DataFrame:
    """Return the ``target``, valuation time and id of each policy's latest valid statement."""
    labels = filter_valid_statements(outcomes).select(
        "policy_id", *STATEMENT_ORDER, "target"
    )
    return latest_per_key(labels, ["policy_id"], STATEMENT_ORDER)
