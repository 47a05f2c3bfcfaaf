"""Strict CSV line parsing.

Spark's ``from_csv`` requires one schema for all lines and silently repairs stray quotes and missing
fields. Deliveries vary in schema and malformed lines must be reported, so they are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

_NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?+[0-9]++\z",
    "double": r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z",
}


def strip_carriage_return(line: str) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def strip_byte_order_mark(line: str) -> Column:
    """Remove one leading byte-order mark (BOM), if present."""
    return F.expr(rf"IF(startswith({line}, '\ufeff'), substring({line}, 2), {line})")


def split_fields(line: str) -> Column:
    """Split a line into unquoted fields, or return null if it has a stray or unclosed quote."""
    raw_fields = f"regexp_extract_all({line} || ',', r'({_FIELD}),', 1)"
    unquoted = """IF(startswith(f, '"'), replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
    return F.expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE r'{_WELL_FORMED_LINE}' THEN transform({raw_fields}, f -> {unquoted})
            END""")


def parse_strict_number(field: str, data_type: str) -> Column:
    """Parse a plain ASCII number as a finite ``bigint`` or ``double``; return null if invalid."""
    number = f"try_cast({field} AS {data_type})"
    is_valid = f"{field} RLIKE r'{_NUMBER_PATTERNS[data_type]}'"
    if data_type == "double":
        is_valid += f" AND abs({number}) < double('inf')"
    return F.expr(f"IF({is_valid}, {number}, NULL)")
