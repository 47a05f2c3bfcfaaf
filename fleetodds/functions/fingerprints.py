"""Row hashes and checksums for cheap equality checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(*names: str) -> Column:
    """Return a 64-bit hash of the columns, with null flags because Spark's hash skips nulls."""
    return F.expr(f"xxhash64({', '.join(f'{name}, isnull({name})' for name in names)})")


def fingerprint(*names: str) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    return F.sum(row_hash(*names).cast("decimal(28, 0)"))
