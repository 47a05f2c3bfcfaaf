"""Project a corpus into narrow rows and join operator results back to it.

Results are joined on ``ROW_KEY``, which combines the document id with a hash of the text. This
keeps the results for one text from being applied to another when ids are duplicated or null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ("doc_key", "text_hash")
ROW_KEY_FIELDS = "doc_key long, text_hash long"

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return the expressions that compute ``ROW_KEY`` for a corpus row."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the row key, the text and any extra columns."""
    return docs.select(*row_key(), text_or_empty().alias("text"), *extra_columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join that builds on these narrow rows and streams the texts.

    Without the hint, Spark would either sort the texts or, going by their compressed size,
    broadcast results that grow with the corpus.
    """
    return df.hint("shuffle_hash")


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join the findings and add or replace columns derived from their nullable struct."""
    struct_name = unique_column_name(docs, "found")
    nested_findings = findings.select(F.struct("*").alias(struct_name))
    joined = docs.join(
        hint_shuffle_hash(nested_findings), _matches_row_key(F.col(struct_name)), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(struct_name)))).drop(struct_name)


def with_rewritten_text(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace ``text`` with the output of ``rewrite``, and update ``n_chars`` if present.

    All other columns are preserved, even if their names collide with the operator's output columns.
    """
    rewritten = rewrite(docs.select("doc_id", "text", F.struct("*").alias("original")))
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return rewritten.select(row.alias("row")).select("row.*")


def exclude_rows_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the corpus rows whose key is not in ``excluded_keys``."""
    struct_name = unique_column_name(docs, "unwanted")
    keys = excluded_keys.select(F.struct(*ROW_KEY).alias(struct_name))
    return docs.join(
        hint_shuffle_hash(keys), _matches_row_key(F.col(struct_name)), "anti"
    )


def select_rows_by_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one corpus row per selected key, deduplicating arbitrarily on id and text."""
    keyed = docs.select(*row_key(), F.struct("*").alias("row"))
    matched = keyed.join(hint_shuffle_hash(selected_keys), list(ROW_KEY), "semi")
    return matched.dropDuplicates(list(ROW_KEY)).select("row.*")


def join_with_skew_salting(
    df: DataFrame, key_stats: DataFrame, on: Sequence[str], salt_columns: Sequence[str]
) -> DataFrame:
    """Join ``df`` to a materialized table with one row per key and its row count in ``n_rows``.

    Hot keys, which have more rows than the average partition, are salted by a hash of
    ``salt_columns``. There are fewer hot keys than partitions, which bounds the broadcast size.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = (
        key_stats.select(F.sum("n_rows")).first()[0] or 0
    ) // n_partitions + 1
    n_salts = F.ceil(F.col("n_rows") / rows_per_partition)
    hot_keys = key_stats.filter(F.col("n_rows") > rows_per_partition).select(
        *on, n_salts.alias("_salts")
    )
    salt = F.pmod(F.xxhash64(*salt_columns), F.coalesce("_salts", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), list(on), "left").withColumn("_salt", salt)
    replicated = key_stats.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"]).drop("_salt", "_salts")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def _matches_row_key(key: Column) -> Column:
    doc_key, text_hash = row_key()
    return (doc_key == key["doc_key"]) & (text_hash == key["text_hash"])
