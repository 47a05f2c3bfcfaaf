"""Expressions over text columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetodds.schema import MISSING

# The characters with the Unicode White_Space property; Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def normalize_text(name: str) -> Column:
    """Lowercase the text and trim leading and trailing whitespace."""
    return F.lower(F.btrim(name, F.lit(WHITE_SPACE)))


def fill_missing_category(name: str) -> Column:
    """Replace nulls with the ``MISSING`` category."""
    return F.coalesce(name, F.lit(MISSING))
