"""Skew-resistant joins.

Key comparisons are null-safe throughout, matching ``groupBy`` semantics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.constants import constant
from fleetodds.operators.staging import create_local_dataframe

MAX_BROADCAST_BYTES = 64 * 2**20

# Keys above this fraction of the rows are salted, which caps the number of hot keys at 1,000.
HOT_KEY_SHARE = 0.001

# Inline lookups use a linear scan, so larger mappings are joined instead.
MAX_INLINE_ENTRIES = 256

# Estimated size of a lookup table entry, excluding its string key.
_BYTES_PER_ENTRY = 64


def join_on_group_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in on}
    # A null-safe comparison expands into two join keys, so use it only for nullable columns.
    join_condition = " AND ".join(
        f"{left_key} {'<=>' if left.schema[left_key].nullable else '='} {right_key}"
        for left_key, right_key in right_keys.items()
    )
    return left.join(
        right.withColumnsRenamed(right_keys), F.expr(join_condition), how
    ).drop(*right_keys.values())


def fill_missing_keys(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Left join the expected key ``values`` to ``df``, adding a row of nulls per missing key."""
    keys_df = create_local_dataframe(df.sparkSession, zip(values), f"{column} string")
    return keys_df.join(df, column, "left")


def total_bytes() -> Column:
    """Return an aggregate that conservatively estimates data size from the rows' JSON length."""
    return F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key but any number of keys.

    Uses a broadcast join for a small lookup and a salted join otherwise. If ``lookup_bytes`` is
    omitted, the lookup is scanned to estimate its size, so it should be persisted or materialized.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.select(total_bytes()).first()[0]
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return join_on_group_keys(rows, F.broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a shuffle join, salting hot keys across all tasks and replicating their lookup rows.

    The salt comes from the input partition ID, so it also distributes identical rows and is stable
    across task retries. Streams can't be scanned for hot keys in advance and are joined unsalted.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    keys_df = rows.selectExpr(f"{key_hash} AS key")
    hot_keys = (
        [] if rows.isStreaming else keys_df.freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )
    if not hot_keys:
        return join_on_group_keys(rows, lookup.hint("merge"), on, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = f"IF({key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)}), {num_partitions}, 1)"
    salted_df = rows.withColumn("_salt", F.expr(f"spark_partition_id() % {num_salts}"))
    replicated_df = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_salts} - 1))")
    )
    return join_on_group_keys(
        salted_df, replicated_df.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def map_categories(
    rows: DataFrame,
    columns: Sequence[str],
    choices: Sequence[Sequence[Mapping[str | None, float]]],
    prefix: str,
    kind: str,
    choice_expr: str = "0",
    default: str = "NULL",
) -> DataFrame:
    """Map string columns to values, inline if the mappings are small and few, otherwise by a join.

    Each item in ``choices`` has one mapping per column, in which ``None`` is a valid key.
    ``choice_expr`` gives each row's index into ``choices``, and ``default`` is used for unmapped
    categories. Output columns have the SQL type ``kind`` and are named ``<prefix><column>``.
    """
    mapping_sizes = (len(mapping) for choice in choices for mapping in choice)
    if max([len(choices), *mapping_sizes]) <= MAX_INLINE_ENTRIES:
        lookups = [
            [_to_inline_lookup(mapping) for mapping in choice] for choice in choices
        ]
        lookup_type = (
            f"struct<texts array<string>, values array<{kind}>, if_null {kind}>"
        )
        mapped_cols = {}
        for col_index, column in enumerate(columns):
            lookup = f"get(_tables, {col_index})"
            matched_value = f"get({lookup}.values, int(array_position({lookup}.texts, {column})) - 1)"
            value = f"IF({column} IS NULL, {lookup}.if_null, {matched_value})"
            mapped_cols[prefix + column] = F.expr(f"coalesce({value}, {default})")
        selected_lookups = constant(lookups, f"array<array<{lookup_type}>>")[
            F.expr(choice_expr)
        ]
        return (
            rows.withColumn("_tables", selected_lookups)
            .withColumns(mapped_cols)
            .drop("_tables")
        )
    for col_index, column in enumerate(columns):
        entries = [
            (i, *entry)
            for i, choice in enumerate(choices)
            for entry in choice[col_index].items()
        ]
        lookup_df = create_local_dataframe(
            rows.sparkSession, entries, f"_which int, _text string, _value {kind}"
        )
        lookup_bytes = sum(
            _BYTES_PER_ENTRY + len((text or "").encode()) for _, text, _ in entries
        )
        keyed_df = rows.withColumns(
            {"_which": F.expr(f"int({choice_expr})"), "_text": F.col(column)}
        )
        rows = (
            lookup_join(keyed_df, lookup_df, ["_which", "_text"], "left", lookup_bytes)
            .withColumn(prefix + column, F.expr(f"coalesce(_value, {default})"))
            .drop(*lookup_df.columns)
        )
    return rows


def _to_inline_lookup(mapping: Mapping[str | None, float]) -> dict:
    non_null = {text: value for text, value in mapping.items() if text is not None}
    return {
        "texts": list(non_null),
        "values": list(non_null.values()),
        "if_null": mapping.get(None),
    }
