"""Read CSV deliveries: sets of files with varying layouts and potentially malformed records.

Deliveries are processed as raw lines: ``file_name``, ``line_id`` and ``line_text``. Each file's
header is parsed into a layout and joined to its lines, so no file has to be read by a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.errors import InputError
from fleetodds.functions.csv_fields import (
    split_fields,
    parse_strict_number,
    strip_byte_order_mark,
    strip_carriage_return,
)
from fleetodds.functions.fingerprints import fingerprint
from fleetodds.operators.cleaning import repair_values, with_target
from fleetodds.operators.joins import lookup_join
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.staging import create_local_dataframe, materialize
from fleetodds.operators.validation import RECORD_COLUMNS, row_checks
from fleetodds.schema import REQUIRED_COLUMNS, SCORE, SOURCE_TYPES, TRAIN
from fleetodds.sources.csv_files import file_position, is_csv_name
from fleetodds.sources.folders import list_file_names
from fleetodds.sources.scratch import stage_table

DATASET_OF_FILE = f"IF(startswith(file_name, '{TRAIN}'), '{TRAIN}', '{SCORE}')"

_COLUMNS = REQUIRED_COLUMNS[TRAIN]
_NUMERIC_FIELDS = sorted(name for name in _COLUMNS if SOURCE_TYPES[name] != "string")


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of every file in a folder, regardless of extension, decompressing as needed.

    ``line_id`` is the line number within its file, so it is stable as other files arrive. An empty
    file yields one empty line so that it is still validated. Spark ignores names starting with a
    dot or an underscore: marker files are skipped, but a hidden CSV file raises ``InputError``.
    """
    file_names = list_file_names(spark, folder)
    hidden_files = {name for name in file_names if name.startswith((".", "_"))}
    if hidden_csv_files := sorted(filter(is_csv_name, hidden_files)):
        raise InputError(
            f"{folder}: rename the hidden deliveries {', '.join(hidden_csv_files)}"
        )
    raw_df = spark.read.text(folder, lineSep="\n").select(
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        F.col("value").alias("line_text"),
        file_position().alias("place"),
    )
    lines_df = row_numbers(raw_df, ["place"], "line_id", by=["file_name"])
    files_df = create_local_dataframe(
        spark, zip(set(file_names) - hidden_files), "file_name string"
    )
    empty_files_df = files_df.join(lines_df.filter("line_id = 1"), "file_name", "anti")
    blank_lines_df = empty_files_df.selectExpr(
        "1L AS line_id", "file_name", "'' AS line_text"
    )
    return stage_table(lines_df.select(blank_lines_df.columns).union(blank_lines_df))


def file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Compute a content ``fingerprint`` for each file that contains more than a header."""
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        fingerprint("line_id", "line_text").alias("fingerprint"),
    )
    return file_stats_df.filter("lines > 1")


def file_layouts(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into one layout row and materialize the result.

    ``positions`` holds the 1-based index of each required column, and ``missing_columns`` lists
    those absent from the header. A header with a stray quote yields no column names.
    """
    train_cols_expr, score_cols_expr = (
        "array(" + ", ".join(f"'{name}'" for name in REQUIRED_COLUMNS[dataset]) + ")"
        for dataset in (TRAIN, SCORE)
    )
    headers_df = (
        lines_df.groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            F.min_by("line_text", "line_id").alias("text"),
        )
        .withColumn("text", strip_byte_order_mark("text"))
        .withColumn("text", strip_carriage_return("text"))
        .withColumn("names", F.coalesce(split_fields("text"), F.array()))
        .withColumn("dataset", F.expr(DATASET_OF_FILE))
        .withColumn(
            "required",
            F.expr(f"IF(dataset = '{TRAIN}', {train_cols_expr}, {score_cols_expr})"),
        )
    )
    return materialize(
        headers_df.selectExpr(
            "file_name",
            "dataset",
            "header_id",
            "size(names) AS field_count",
            "transform(required, name -> int(array_position(names, name))) AS positions",
            "array_except(required, names) AS missing_columns",
        )
    )


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed required columns, tagged with its ``dataset``.

    ``reason`` is the rejection reason, or null for a valid line. For 'bad_number', ``bad_column``
    is the first invalid column in alphabetical order.
    """
    lookup_df = layouts_df.withColumn("complete", F.expr("size(missing_columns) = 0"))
    data_lines_df = (
        lookup_join(lines_df, lookup_df.drop("missing_columns"), ["file_name"], "inner")
        .filter(r"line_id > header_id AND line_text NOT IN ('', '\r')")
        .withColumn("text", strip_carriage_return("line_text"))
        .withColumn("fields", F.when(F.col("complete"), split_fields("text")))
        .withColumn(
            "bound", F.expr("transform(positions, p -> nullif(get(fields, p - 1), ''))")
        )
    )
    field_exprs = {name: f"get(bound, {index})" for index, name in enumerate(_COLUMNS)}
    typed_cols = {name: F.expr(field_expr) for name, field_expr in field_exprs.items()}
    typed_cols |= {
        name: parse_strict_number(field_exprs[name], SOURCE_TYPES[name])
        for name in _NUMERIC_FIELDS
    }
    bad_column_cases = " ".join(
        f"WHEN {name} IS NULL AND {field_exprs[name]} IS NOT NULL THEN '{name}'"
        for name in _NUMERIC_FIELDS
    )
    reason_expr = """CASE WHEN NOT complete THEN 'missing_columns'
                     WHEN fields IS NULL OR size(fields) != field_count THEN 'malformed'
                     WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason"""
    # The generator blocks pushdown of downstream filters, which would parse each line again.
    result_expr = (
        f"inline(array(struct({reason_expr}, bad_column, {', '.join(_COLUMNS)})))"
    )
    return (
        data_lines_df.withColumns(typed_cols)
        .withColumn("bad_column", F.expr(f"CASE {bad_column_cases} END"))
        .selectExpr("line_id", "file_name", "dataset", "line_text", result_expr)
        .withColumn("bad_column", F.expr("IF(reason = 'bad_number', bad_column, NULL)"))
    )


def filter_loadable_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed policy rows."""
    return parsed_df.filter("reason IS NULL").selectExpr(
        "line_id", "file_name", "dataset", *_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    rejected_df = parsed_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        "line_id", "file_name", "line_text", "reason", "bad_column"
    )


def validate_files(parsed_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return each file's ``data_lines`` count and ``verdict`` (first failed check, or 'passed')."""
    records_df = repair_values(with_target(parsed_df)).withColumns(row_checks(SCORE))
    policy_checks_df = (
        records_df.withColumn("record", F.expr(f"struct({', '.join(RECORD_COLUMNS)})"))
        .groupBy("file_name", "policy_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count(reason) > 0 AS unreadable"),
            F.expr("any(bad_date) AS bad_date"),
            F.expr("any(null_key) AS null_key"),
            F.expr("min(record) != max(record) AS conflict"),
        )
    )
    failed_check_expr = f"""CASE
        WHEN any(unreadable) THEN 'unreadable'
        WHEN any(bad_date) THEN 'bad_date'
        WHEN any(null_key) THEN 'null_key'
        WHEN {DATASET_OF_FILE} = '{SCORE}' AND max(lines) > 1 THEN 'repeated_key'
        WHEN any(conflict) THEN 'conflict' END"""
    file_checks_df = policy_checks_df.groupBy("file_name").agg(
        F.expr("sum(lines) AS lines"), F.expr(f"{failed_check_expr} AS fault")
    )
    return layouts_df.join(file_checks_df, "file_name", "left").selectExpr(
        "file_name",
        "dataset",
        "coalesce(lines, 0) AS data_lines",
        "IF(size(missing_columns) > 0, 'missing_columns', coalesce(fault, 'passed')) AS verdict",
    )
