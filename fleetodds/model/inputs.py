"""Apply fitted preprocessing to cleaned policies, for tools that need explicit model inputs."""

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.constants import constant
from fleetodds.model.preparation import Preparation
from fleetodds.operators.joins import map_categories


def with_input_vector(
    policies_df: DataFrame, preparation: Preparation, output_col: str
) -> DataFrame:
    """Assemble all inputs, in slot order, into an MLlib vector column (sparse when smaller)."""
    vector_cols = ["_scaled"]
    scaled_df = policies_df.withColumn(
        "_scaled", array_to_vector(_scaled_values(preparation))
    )
    num_scaled = len(preparation.scaled)
    size_hint = VectorSizeHint(
        inputCol="_scaled", size=num_scaled, handleInvalid="optimistic"
    )
    encoded_df = size_hint.transform(scaled_df)
    if preparation.vocabularies:
        # A single count vectorizer over all known category names one-hot encodes every feature.
        category_names = preparation.input_names[len(preparation.scaled) :]
        vectorizer = CountVectorizerModel.from_vocabulary(
            category_names, "_names", "_one_hot"
        )
        encoded_df = vectorizer.transform(
            encoded_df.withColumn("_names", _category_names(preparation))
        )
        vector_cols.append("_one_hot")
    assembler = VectorAssembler(inputCols=vector_cols, outputCol=output_col)
    return assembler.transform(encoded_df).drop("_names", *vector_cols)


def input_entries(
    policies_df: DataFrame, preparation: Preparation, key: str
) -> DataFrame:
    """Return one row per policy and input, with ``slot``, ``input_name`` and ``input_value``.

    Zero-valued one-hot inputs are omitted; numeric inputs are always included.
    """
    slots = {name: slot for slot, name in enumerate(preparation.input_names)}
    vocabularies = preparation.vocabularies
    categorical = [vocab.feature for vocab in vocabularies]
    category_slots = [
        vocab.mapped_to(slots[name] for name in vocab.names) for vocab in vocabularies
    ]
    scaled_names = [scaled.name for scaled in preparation.scaled]
    numeric_df = (
        policies_df.select(
            key, F.posexplode(_scaled_values(preparation)).alias("slot", "input_value")
        )
        .withColumn(
            "input_name", constant(scaled_names, "array<string>")[F.col("slot")]
        )
        .select(key, "slot", "input_name", "input_value")
    )
    one_hot_df = (
        map_categories(policies_df, categorical, [category_slots], "_slot_", "int")
        .select(
            key,
            F.array(*(f"_slot_{name}" for name in categorical)).alias("slot"),
            _category_names(preparation).alias("input_name"),
        )
        .selectExpr(key, "inline(arrays_zip(slot, input_name))", "1D AS input_value")
        .filter("slot IS NOT NULL")
    )
    return numeric_df.unionByName(one_hot_df)


def _scaled_values(preparation: Preparation) -> Column:
    exprs = []
    for scaled in preparation.scaled:
        non_null_expr = f"({0 if scaled.is_flag else scaled.feature} - {scaled.mean!r}D) / {scaled.scale!r}D"
        exprs.append(
            f"IF({scaled.feature} IS NULL, {scaled.when_missing!r}D, {non_null_expr})"
        )
    return F.expr(f"array({', '.join(exprs)})")


def _category_names(preparation: Preparation) -> Column:
    """Build an array of each policy's ``feature=category`` input names, with nulls imputed."""
    return F.array(
        *(
            F.concat(
                F.lit(f"{vocab.feature}="), F.coalesce(vocab.feature, F.lit(vocab.fill))
            )
            for vocab in preparation.vocabularies
        )
    )
