"""Expressions over date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept padded, partial and signed dates, timestamps and year 0.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_strict_date(name: str) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; return null if invalid."""
    return F.expr(
        f"IF({name} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({name} AS date), NULL)"
    )


def year_label(name: str) -> Column:
    """Return the year as the first four characters of a date or date string."""
    return F.expr(f"left(string({name}), 4)")


def month_label(name: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.expr(f"left(string(date({name})), 7)")


def quarter_start(name: str) -> Column:
    """Truncate a date to the start of its calendar quarter."""
    return F.trunc(name, "quarter")


def half_year_start(name: str) -> Column:
    """Truncate a date to the start of its half-year (1 January or 1 July)."""
    return F.expr(f"make_date(year({name}), IF(month({name}) <= 6, 1, 7), 1)")
