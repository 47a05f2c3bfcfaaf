"""Expressions over numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ln(x) > -_LOG_RANGE for every positive double x.
_LOG_RANGE = 746


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.expr(
        f"IF({name} > double('-inf') AND {name} < double('inf'), {name}, NULL)"
    )


def finite_or_zero(name: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.expr(f"IF({name} > double('-inf') AND {name} < double('inf'), {name}, 0)")


def any_non_finite(names: Sequence[str]) -> Column:
    """Return whether any of the columns is NaN or infinite."""
    return F.expr(
        " OR ".join(f"abs(double({name})) >= double('inf')" for name in names)
    )


def non_negative_or_null(name: str) -> Column:
    """Replace negative values with null."""
    return F.expr(f"IF({name} < 0, NULL, {name})")


def clipped_log1p(name: str) -> Column:
    """Compute ``ln(1 + max(x, 0))``, preserving nulls, which ``greatest`` would turn into 0."""
    return F.expr(f"log1p(IF({name} < 0, 0, {name}))")


def exceeds(name: str, threshold: float) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0. Nulls are preserved."""
    return F.expr(f"int({name} > {threshold!r})")


def bucketize(
    name: str, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bucket whose exclusive upper bound exceeds the value.

    Values at or above every bound get the last label. Null and NaN map to null.
    """
    value = F.col(name)
    result = F.when(value.isNull() | F.isnan(value), None)
    for upper_bound, label in zip(upper_bounds, labels[:-1], strict=True):
        result = result.when(value < upper_bound, label)
    return result.otherwise(labels[-1])


def log_bucket_index(name: str, resolution: int) -> Column:
    """Return the log-scale bucket index of a finite value.

    Indices increase with the value, and each bucket has a relative width of about
    ``1 / resolution``. Fewer than ``3000 * resolution`` buckets cover all doubles, so no scan of
    the data is needed. Zero and null map to bucket 0.
    """
    unsigned_index = f"floor((ln(abs({name})) + {_LOG_RANGE}) * {resolution})"
    return F.expr(f"coalesce(int(signum({name}) * {unsigned_index}), 0)")
