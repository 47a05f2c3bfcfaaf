"""Literals for nested data types."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: list | dict, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given SQL type.

    Spark parses the JSON once during planning, which is much faster than one literal per element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
