"""Frequency counts and ordinal encoding for categorical features of any cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetodds.operators.joins import lookup_join, total_bytes
from fleetodds.operators.ranking import row_numbers
from fleetodds.operators.reshape import unpivot_categorical, restore_feature_names
from fleetodds.operators.staging import materialize


def category_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``policies`` per group, ``feature`` and ``category``, treating null as a category."""
    long_df = unpivot_categorical(df, features, by)
    counts_df = long_df.groupBy(*by, "feature_no", "category").agg(
        F.expr("count(*) AS policies")
    )
    return restore_feature_names(counts_df, features)


def category_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's non-null categories with a ``policies`` count and ordinal ``code``.

    Codes are zero-based and follow the sort order of the categories.
    """
    counts_df = category_counts(df, features).filter("category IS NOT NULL")
    ranked_df = row_numbers(counts_df, ["category"], "code", by=["feature"])
    return ranked_df.withColumn("code", F.expr("int(code - 1)"))


def with_mode_flag(codes_df: DataFrame, output_col: str) -> DataFrame:
    """Flag the most frequent category of each feature, breaking ties by ascending sort order."""
    modes_df = codes_df.groupBy("feature").agg(
        F.expr("min(struct(-policies, code)).code AS top")
    )
    flagged_df = codes_df.join(F.broadcast(modes_df), "feature").withColumn(
        output_col, F.expr("code = top")
    )
    return flagged_df.drop("top")


def with_ordinal_codes(df: DataFrame, code_columns: Mapping[str, str]) -> DataFrame:
    """Ordinal-encode each feature using the categories in ``df``, encoding nulls as -1."""
    codes_df = materialize(category_codes(df, list(code_columns)))
    bytes_by_feature = dict(codes_df.groupBy("feature").agg(total_bytes()).collect())
    for feature, output_col in code_columns.items():
        lookup_df = codes_df.filter(F.col("feature") == feature)
        lookup_df = lookup_df.selectExpr(
            f"category AS {feature}", f"code AS {output_col}"
        )
        df = lookup_join(
            df, lookup_df, [feature], lookup_bytes=bytes_by_feature.get(feature, 0)
        )
    return df.fillna(-1, list(code_columns.values()))


def find_code_mismatches(
    train_codes_df: DataFrame, score_codes_df: DataFrame
) -> DataFrame:
    """Find scoring categories whose code is different or missing in training.

    ``read_as`` is the training category that the scoring code would decode to.
    """
    encoding_df = train_codes_df.selectExpr("feature", "category", "code AS train_code")
    decoding_df = train_codes_df.selectExpr(
        "feature", "code AS score_code", "category AS read_as"
    )
    return (
        score_codes_df.withColumnsRenamed(
            {"code": "score_code", "policies": "scoring_rows"}
        )
        .join(encoding_df, ["feature", "category"], "left")
        .filter("score_code IS DISTINCT FROM train_code")
        .join(decoding_df, ["feature", "score_code"], "left")
        .select(
            "feature", "category", "score_code", "train_code", "read_as", "scoring_rows"
        )
    )
