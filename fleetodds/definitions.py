"""Reference SQL for the reports, in DuckDB's dialect, used to verify results on small datasets.

Each query lives in the ``sql`` directory next to its implementation and reads the input tables as
views of the same names. A ``$name`` placeholder expands to the query or column list of that name.
"""

from importlib.resources import files
from string import Template

from fleetodds import schema

_PACKAGES = ("fleetodds.plans", "fleetodds.streaming")

_COLUMN_LISTS = {
    "category_columns": schema.CATEGORY_COLUMNS,
    "numeric_columns": schema.NUMERIC_COLUMNS,
    "categorical_features": schema.CATEGORICAL_FEATURES,
    "numeric_features": schema.NUMERIC_FEATURES,
    "features": schema.FEATURES,
}


def get_sql_definitions() -> dict[str, str]:
    """Return all queries keyed by name, with placeholders expanded recursively."""
    templates = {
        entry.name.removesuffix(".sql"): Template(
            entry.read_text(encoding="utf-8").strip()
        )
        for package in _PACKAGES
        for entry in (files(package) / "sql").iterdir()
    }
    resolved = {name: ", ".join(columns) for name, columns in _COLUMN_LISTS.items()}

    def expand(name: str) -> str:
        if name not in resolved:
            substitutions = {
                key: expand(key) for key in templates[name].get_identifiers()
            }
            resolved[name] = templates[name].substitute(substitutions)
        return resolved[name]

    return {name: expand(name) for name in sorted(templates)}
