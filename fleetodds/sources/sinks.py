"""Output writers. Jobs write to named tables under their output folder, never to its root."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetodds.functions.text import quoted
from fleetodds.sources.folders import list_entry_names, is_write_complete

# Use RFC 4180 quoting and disable trimming so that IDs round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches output from a completed or interrupted write: data files, partitions and markers.
_SPARK_OUTPUT = re.compile(r"part-|\w+=|_|\.spark-staging-|\..*\.crc")

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def overwrite_table(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the written data."""
    writer = _safe_overwrite_writer(df, path).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_cols).parquet(path)
    return read_with_schema_of(df, path)


def write_once(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building it first unless a completed write already exists."""
    return (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else overwrite_table(build_fn(), path)
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = _safe_overwrite_writer(df, path).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*partition_cols).parquet(path)
    return read_with_schema_of(df, path)


def append_new_rows(
    df: DataFrame, path: str, key: Sequence[str], partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose key isn't already in the table and return the full table."""
    new_rows_df = df
    if list_entry_names(df.sparkSession, path):
        new_rows_df = df.join(read_with_schema_of(df, path), list(key), "anti")
    new_rows_df.write.mode("append").partitionBy(*partition_cols).parquet(path)
    return read_with_schema_of(df, path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to ``path``, overwriting any previous output."""
    _safe_overwrite_writer(df, path).csv(path, **_CSV_OPTIONS)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines files, including null fields, overwriting any previous output."""
    _safe_overwrite_writer(df, path).json(path, ignoreNullFields=False)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema of ``df``, even if it has no data files."""
    table_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return table_df.selectExpr(*map(quoted, df.columns))


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything but Spark output."""
    names = list_entry_names(df.sparkSession, path)
    if unexpected_names := [name for name in names if not _SPARK_OUTPUT.match(name)]:
        raise FileExistsError(
            f"{path} is no earlier result to replace: it holds {unexpected_names[0]}"
        )
    return df.write.mode("overwrite").option(_SUCCESS_MARKER_KEY, "true")
