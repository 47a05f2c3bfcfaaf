"""Validate, load and score delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.errors import InputError
from fleetodds.model.scoring import with_risk_score
from fleetodds.model.store import load_model, save_model
from fleetodds.operators.cleaning import clean_records
from fleetodds.operators.joins import lookup_join, total_bytes
from fleetodds.operators.staging import run_concurrently, materialize
from fleetodds.operators.validation import check_predictions
from fleetodds.plans.inputs import fit_current_model
from fleetodds.schema import SCORE
from fleetodds.sources import deliveries
from fleetodds.sources.folders import child, list_entry_names, resolve_output_dir
from fleetodds.sources.sinks import append_new_rows, read_with_schema_of, write_csv
from fleetodds.sources.tables import DELIVERY_TABLE, read_table

# A path to a directory of CSV files, or a DataFrame of their lines.
Deliveries = DataFrame | str

_LINE_KEY = ("file_name", "line_id")

# Maximum number of rejected files listed in an error message.
_MAX_LISTED_FILES = 100


def read_delivery_lines(spark: SparkSession, source: Deliveries) -> DataFrame:
    """Return the delivery lines, so callers can read a directory once for several steps."""
    return (
        deliveries.read_delivery_folder(spark, source)
        if isinstance(source, str)
        else source
    )


def load_deliveries(
    spark: SparkSession, source: Deliveries, output_dir: str
) -> DataFrame:
    """Add the readable lines, typed, to ``delivered_policies``, unless it already has them.

    A file that comes again with other content is refused by name, before anything is written.
    """
    loadable = deliveries.filter_loadable_rows(
        _verify_and_parse_lines(read_delivery_lines(spark, source), output_dir)
    )
    return append_new_rows(
        loadable, child(output_dir, "delivered_policies"), _LINE_KEY, ["dataset"]
    )


def quarantine_lines(
    spark: SparkSession, source: Deliveries, output_dir: str
) -> DataFrame:
    """Append malformed lines to ``rejected_lines``, with the same rules as ``load_deliveries``."""
    parsed = _verify_and_parse_lines(read_delivery_lines(spark, source), output_dir)
    rejected = deliveries.rejected_lines(parsed)
    return append_new_rows(rejected, child(output_dir, "rejected_lines"), _LINE_KEY)


def check_deliveries(spark: SparkSession, source: Deliveries) -> DataFrame:
    """Accept or reject each file as a whole, using the scorer's fatal validation checks."""
    lines = read_delivery_lines(spark, source)
    layouts = deliveries.file_layouts(lines)
    return deliveries.validate_files(deliveries.parse_lines(lines, layouts), layouts)


def score_deliveries(
    spark: SparkSession, model_path: str, source: Deliveries, output_dir: str
) -> DataFrame:
    """Score every line of the valid scoring files with a saved model and write ``predictions``."""
    model = load_model(spark, model_path)
    lines = read_delivery_lines(spark, source).filter(
        f"{deliveries.DATASET_OF_FILE} = '{SCORE}'"
    )
    layouts = deliveries.file_layouts(lines)
    parsed = materialize(deliveries.parse_lines(lines, layouts).drop("line_text"))
    valid_files = materialize(
        deliveries.validate_files(parsed, layouts).filter("verdict = 'passed'")
    )
    expected_rows, size_bytes = valid_files.agg(
        F.sum("data_lines"), total_bytes()
    ).first()
    accepted = clean_records(
        lookup_join(parsed, valid_files, ["file_name"], "semi", size_bytes)
    )
    scored = with_risk_score(accepted, model)
    predictions = materialize(
        scored.select("line_id", "file_name", "policy_id", "risk_score")
    )
    check_predictions(predictions, expected_rows or 0)
    write_csv(predictions, child(output_dir, "predictions"))
    return predictions


def csv_policy_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stored deliveries into one typed policy table, regardless of file layout."""
    lines = read_table(spark, data_dir, DELIVERY_TABLE)
    return load_deliveries(spark, lines, resolve_output_dir(spark, output_dir))


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed delivery lines with their rejection reasons."""
    lines = read_table(spark, data_dir, DELIVERY_TABLE)
    return quarantine_lines(spark, lines, resolve_output_dir(spark, output_dir))


def csv_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each delivered file."""
    layouts = deliveries.file_layouts(read_table(spark, data_dir, DELIVERY_TABLE))
    return layouts.selectExpr("file_name", "explode(missing_columns) AS column_name")


def csv_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each stored delivery."""
    return check_deliveries(spark, read_table(spark, data_dir, DELIVERY_TABLE))


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the current model, then score the stored deliveries with the saved copy."""
    resolved_dir = resolve_output_dir(spark, output_dir)
    model_path = child(resolved_dir, "model")
    save_model(spark, fit_current_model(spark, data_dir), model_path)
    return score_deliveries(
        spark, model_path, read_table(spark, data_dir, DELIVERY_TABLE), resolved_dir
    )


def _verify_and_parse_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    parsed, _ = run_concurrently(
        lines.sparkSession,
        lambda: deliveries.parse_lines(lines, deliveries.file_layouts(lines)),
        lambda: _register_files(lines, child(output_dir, "delivered_files")),
    )
    return parsed


def _register_files(lines: DataFrame, path: str) -> None:
    """Record file fingerprints and reject changed files, so each line key identifies one line."""
    spark = lines.sparkSession
    fingerprints = deliveries.file_fingerprints(lines)
    if list_entry_names(spark, path):
        fingerprints = materialize(fingerprints)
        registered = read_with_schema_of(fingerprints, path).selectExpr(
            "file_name", "fingerprint AS known"
        )
        changed = fingerprints.join(registered, "file_name").filter(
            "fingerprint != known"
        )
        if names := [
            row.file_name
            for row in changed.orderBy("file_name").take(_MAX_LISTED_FILES)
        ]:
            raise InputError(
                f"{changed.count()} of the files were loaded before with other content, among them "
                f"{', '.join(names)}; deliver them under new names, or load into a new folder"
            )
    append_new_rows(fingerprints, path, ["file_name"])
