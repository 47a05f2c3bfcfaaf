"""Batch and streaming readers for the policy tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.schema import FEED_SCHEMA, OUTCOME_SCHEMA, SOURCE_TYPES
from fleetodds.sources.csv_files import (
    with_file_row_numbers,
    is_csv_name,
    read_policy_csv,
)
from fleetodds.sources.folders import child, glob_paths
from fleetodds.sources.scratch import stage_table

TRAIN_TABLE = "policy_train"
SCORE_TABLE = "policy_score"
DELIVERY_TABLE = "policy_csv_lines"
FEED_TABLE = "policy_feed"
OUTCOME_TABLE = "claim_outcomes"

_CATALOG_PREFIX = "table:"

# A job input: a DataFrame, or a path or table reference supported by ``read_input``.
Input = DataFrame | str


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the policy feed as a stream that picks up each new file added to the table."""
    return _stream_table(spark, data_dir, FEED_TABLE, FEED_SCHEMA)


def stream_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the claim outcomes as a stream."""
    return _stream_table(spark, data_dir, OUTCOME_TABLE, OUTCOME_SCHEMA)


def read_input(
    spark: SparkSession,
    source: Input,
    used: Collection[str] = SOURCE_TYPES,
    numbered: bool = False,
) -> DataFrame:
    """Read policy records from a DataFrame, ``table:<catalog name>``, CSV with a header or Parquet.

    A path is read as CSV if it, or a file in it, has a CSV extension; the ``used`` columns are then
    cast to their types. With ``numbered``, ``row_no`` is added if missing, following file order for
    paths and Spark's row order otherwise.
    """
    is_path = isinstance(source, str) and not source.startswith(_CATALOG_PREFIX)
    if is_path and any(
        map(is_csv_name, [source, *glob_paths(spark, child(source, "*.[cC][sS][vV]*"))])
    ):
        return read_policy_csv(spark, source, used, numbered)
    if is_path:
        df = spark.read.parquet(source)
    elif isinstance(source, str):
        df = spark.table(source.removeprefix(_CATALOG_PREFIX))
    else:
        df = source
    if not numbered or "row_no" in df.columns:
        return df
    if is_path:
        return with_file_row_numbers(df)
    return stage_table(df.withColumn("row_no", F.monotonically_increasing_id()))


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    # Using a glob pattern lets the path match either a single file or a directory.
    return spark.readStream.schema(schema).parquet(
        child(data_dir, f"{{{name}.parquet}}")
    )
