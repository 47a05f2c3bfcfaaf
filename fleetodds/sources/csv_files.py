"""Read a dataset stored as CSV files with headers and a common schema."""

import re
from collections.abc import Collection

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.errors import InputError
from fleetodds.operators.ranking import row_numbers
from fleetodds.schema import SOURCE_TYPES
from fleetodds.sources.scratch import stage_table


def read_policy_csv(
    spark: SparkSession,
    path: str,
    typed_cols: Collection[str] = SOURCE_TYPES,
    numbered: bool = False,
) -> DataFrame:
    """Read policy records and cast the columns named in ``typed_cols`` to their source types.

    Only empty fields become null. A record that doesn't match the header, or a value that can't be
    cast, raises ``InputError``; other columns remain strings. ``numbered`` adds a 1-based
    ``row_no`` in file order, at the cost of a checkpoint.

    The CSV is parsed once and staged as Parquet in the scratch directory, because jobs read a few
    columns many times. If quoted fields contain newlines, each file must be read by a single task.
    """
    try:
        raw_df = _read_fields(spark, path)
        if numbered and "row_no" not in raw_df.columns:
            raw_df = with_file_row_numbers(raw_df)
        column_types = {
            "row_no": "bigint",
            **{name: SOURCE_TYPES[name] for name in typed_cols},
        }
        cast_cols = [
            name
            for name in raw_df.columns
            if column_types.get(name, "string") != "string"
        ]
        return stage_table(
            raw_df.withColumns(
                {name: _cast_or_raise(name, column_types[name]) for name in cast_cols}
            )
        )
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(
            f"{path}: {error.getMessageParameters()['errorMessage']}"
        ) from error


def is_csv_name(name: str) -> bool:
    """Check for a case-insensitive ``.csv`` extension with an optional compression suffix."""
    return (
        re.search(r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$", name, re.IGNORECASE)
        is not None
    )


def with_file_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Add ``row_no`` to the rows of a file scan, ordering files by path."""
    position = file_position()
    split_cols = [position["file_path"], position["file_block_start"]]
    return row_numbers(scan_df, split_cols, "row_no", in_runs=True)


def file_position() -> Column:
    """Return a sort key that orders scanned rows by their position in the source files."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )


def _read_fields(spark: SparkSession, path: str) -> DataFrame:
    # A line with an odd number of quotes indicates a multiline quoted field.
    has_unbalanced_quotes = (
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    )
    multi_line = not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
    # With enforceSchema disabled, Spark rejects files whose headers differ.
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    schema = spark.read.csv(path, **options).schema.add("_misfit", "string")
    raw_df = spark.read.csv(
        path, schema, columnNameOfCorruptRecord="_misfit", **options
    )
    error_expr = F.raise_error(
        F.concat(F.lit("this line doesn't fit the header: "), "_misfit")
    )
    return raw_df.filter(F.when(F.isnull("_misfit"), True).otherwise(error_expr)).drop(
        "_misfit"
    )


def _cast_or_raise(name: str, data_type: str) -> Column:
    # Exporters write integer columns that contain nulls as floats, e.g. 3.0.
    value_expr = (
        rf"regexp_replace({name}, r'\.0*\z', '')" if data_type.endswith("int") else name
    )
    error_expr = (
        f"raise_error('{name} holds a value that is no {data_type}: ' || {name})"
    )
    return F.expr(
        f"IF({name} IS NULL, NULL, coalesce(try_cast({value_expr} AS {data_type}), {error_expr}))"
    )
