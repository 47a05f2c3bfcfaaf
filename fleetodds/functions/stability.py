"""Expressions for binned distributions and the population stability index (PSI).

``edges`` names an array column of distinct, ascending bin edges. The first and last are treated as
negative and positive infinity, and each bin includes its lower edge.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum share per bin, which keeps the PSI finite when a bin is empty.
SHARE_FLOOR = 1e-6


def bin_index(value: str, edges: str, max_bins: int) -> Column:
    """Return the zero-based bin index of a value. Nulls are preserved."""
    cases = " ".join(
        f"WHEN size({edges}) <= {index + 2} OR {value} < {edges}[{index + 1}] THEN {index}"
        for index in range(max_bins - 1)
    )
    return F.expr(
        f"CASE WHEN {value} IS NULL THEN NULL {cases} ELSE {max_bins - 1} END"
    )


def bin_shares(bin_counts: str, total: str) -> Column:
    """Convert bin counts to shares of the total, with a minimum of ``SHARE_FLOOR``."""
    share = f"greatest(try_divide(n, {total}), {SHARE_FLOOR!r}D)"
    return F.expr(f"transform({bin_counts}, n -> {share})")


def population_stability_index(expected_shares: str, actual_shares: str) -> Column:
    """Compute the PSI of two arrays of bin shares: 0 if they are equal, otherwise positive."""
    terms = (
        f"zip_with({expected_shares}, {actual_shares}, (e, a) -> (a - e) * ln(a / e))"
    )
    return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
