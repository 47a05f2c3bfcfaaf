"""Model persistence.

Models are stored as Parquet tables with one row per input and one for the intercept. The format is
readable by any engine, and loading it does not execute arbitrary code.
"""

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from fleetodds.errors import DataError
from fleetodds.model.preparation import Preparation, ScaledInput, Vocabulary
from fleetodds.model.risk_model import RiskModel
from fleetodds.operators.staging import create_local_dataframe
from fleetodds.sources.sinks import overwrite_table

_SCHEMA = """slot int, input_name string, coefficient double, c double, training_rows bigint,
    feature string, fill_value double, mean_value double, scale double,
    category string, is_fill boolean"""
_INPUTS_PER_FILE = 100_000


def save_model(spark: SparkSession, model: RiskModel, path: str) -> DataFrame:
    """Write the preprocessing and classifier parameters to a single table and return it."""
    weights = [*model.weights.items(), ("intercept", model.intercept)]
    rows = [
        (slot, *weights[slot], model.c, model.training_rows, *details)
        for slot, details in enumerate(_input_details(model.preparation))
    ]
    num_files = 1 + len(rows) // _INPUTS_PER_FILE
    return overwrite_table(
        create_local_dataframe(spark, rows, _SCHEMA).coalesce(num_files), path
    )


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a saved model, which produces exactly the same scores as the original."""
    # An unrelated table has only null slots under this schema, so a wrong path collects no rows.
    rows = sorted(
        spark.read.schema(_SCHEMA).parquet(path).filter("slot IS NOT NULL").collect()
    )
    if not rows or rows[-1].input_name != "intercept" or rows[-1].slot != len(rows) - 1:
        raise DataError(f"{path} holds no complete model")
    *input_rows, intercept_row = rows
    scaled_inputs = tuple(
        ScaledInput(row.feature, row.fill_value, row.mean_value, row.scale)
        for row in input_rows
        if row.category is None
    )
    vocabularies = []
    for feature, group in groupby(
        input_rows[len(scaled_inputs) :], lambda row: row.feature
    ):
        is_fill = {row.category: row.is_fill for row in group}
        vocabularies.append(
            Vocabulary(feature, tuple(is_fill), max(is_fill, key=is_fill.get))
        )
    return RiskModel(
        Preparation(scaled_inputs, tuple(vocabularies)),
        tuple(row.coefficient for row in input_rows),
        intercept_row.coefficient,
        intercept_row.c,
        intercept_row.training_rows,
    )


def _input_details(preparation: Preparation) -> Iterator[tuple]:
    for scaled in preparation.scaled:
        yield scaled.feature, scaled.fill, scaled.mean, scaled.scale, None, None
    for vocabulary in preparation.vocabularies:
        for category in vocabulary.categories:
            yield vocabulary.feature, None, None, None, category, category == vocabulary.fill
    yield (None,) * 6
