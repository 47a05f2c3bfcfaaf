"""Score cleaned policies.

The model is linear in its inputs, so preprocessing and coefficients reduce to one term per feature.
Scoring is therefore a plain projection, with no vectors or Python UDFs, in both batch and streaming.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.functions.constants import constant
from fleetodds.functions.text import quoted
from fleetodds.model.risk_model import RiskModel
from fleetodds.operators.joins import lookup_join, map_categories
from fleetodds.operators.reshape import explode_by_condition
from fleetodds.operators.staging import create_local_dataframe

# A value x adds ``(x - centre) * slope + level`` to the log odds; a null adds ``missing``.
_LINEAR_TERM_PARAMETERS = ("centre", "slope", "level", "missing")

# Above this many models, parameters are joined instead of inlined to avoid bloating the query plan.
MAX_INLINE_MODELS = 64


def with_risk_score(
    policies_df: DataFrame, model: RiskModel, output_col: str = "risk_score"
) -> DataFrame:
    """Add the predicted probability of at least one claim."""
    prepared_df, terms = _build_feature_terms(policies_df, [model], "0")
    return _append_output_columns(
        policies_df, prepared_df, f"{_probability_expr(terms)} AS {output_col}"
    )


def score_with_models(
    policies_df: DataFrame, model_conditions: Sequence[tuple[RiskModel, Column]]
) -> DataFrame:
    """Score the rows matching each model's condition, in a single pass.

    Each row appears once per matching condition, with its zero-based ``use_no`` and ``risk_score``.
    """
    models, conditions = zip(*model_conditions, strict=True)
    unique_models = list(dict.fromkeys(models))
    index_expr = f"array({', '.join(str(unique_models.index(model)) for model in models)})[use_no]"
    prepared_df, terms = _build_feature_terms(
        explode_by_condition(policies_df, conditions, "use_no"),
        unique_models,
        index_expr,
    )
    return _append_output_columns(
        policies_df, prepared_df, "use_no", f"{_probability_expr(terms)} AS risk_score"
    )


def score_per_group(
    policies_df: DataFrame, models: Sequence[RiskModel], column: str
) -> DataFrame:
    """Add ``risk_score`` using the model selected by the zero-based index in ``column``."""
    prepared_df, terms = _build_feature_terms(policies_df, models, column)
    return _append_output_columns(
        policies_df, prepared_df, f"{_probability_expr(terms)} AS risk_score"
    )


def with_contributions(policies_df: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``risk_score`` and an array of per-feature ``contributions``.

    Contributions are in log odds and follow the order of ``model.preparation.features``.
    """
    prepared_df, terms = _build_feature_terms(policies_df, [model], "0")
    array_expr = f"array({', '.join(terms.values())}) AS contributions"
    return _append_output_columns(
        policies_df,
        prepared_df,
        array_expr,
        f"{_probability_expr(terms)} AS risk_score",
    )


def top_reasons(
    policies_df: DataFrame,
    model: RiskModel,
    reasons: Mapping[str, Sequence[str]],
    top_n: int,
) -> DataFrame:
    """Return each policy's top reasons by total feature contribution, breaking ties by name.

    Each row has ``reason_rank``, ``feature`` (the reason name), ``odds_factor`` and ``risk_score``.
    """
    terms = {
        name: f"get(contributions, {i})"
        for i, name in enumerate(model.preparation.features)
    }
    totals = (
        " + ".join(terms.get(name, "0D") for name in features)
        for features in reasons.values()
    )
    scored_df = with_contributions(policies_df, model).select(
        "policy_id",
        "risk_score",
        F.expr(f"array({', '.join(f'-({total})' for total in totals)}) AS negated"),
        constant(list(reasons), "array<string>").alias("feature"),
    )
    top_n_expr = f"slice(sort_array(arrays_zip(negated, feature)), 1, {top_n})"
    return scored_df.selectExpr(
        "*", f"posexplode({top_n_expr}) AS (place, reason)"
    ).selectExpr(
        "policy_id",
        "place + 1 AS reason_rank",
        "reason.feature",
        "exp(-reason.negated) AS odds_factor",
        "risk_score",
    )


def _append_output_columns(
    policies_df: DataFrame, prepared_df: DataFrame, *output_exprs: str
) -> DataFrame:
    """Select the original policy columns and the output expressions, dropping helper columns."""
    return prepared_df.selectExpr(*map(quoted, policies_df.columns), *output_exprs)


def _probability_expr(terms: Mapping[str, str]) -> str:
    # Whole-stage codegen would put this sum in a method too large for the JVM to compile. A lambda
    # in the projection makes Spark generate its code separately, split into short methods.
    intercept = "transform(array(_model.intercept), value -> value)[0]"
    return f"1 / (1 + exp(-({' + '.join([intercept, *terms.values()])})))"


def _build_feature_terms(
    df: DataFrame, models: Sequence[RiskModel], index_expr: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with the required helper columns, and a log-odds SQL term per feature.

    ``index_expr`` is a SQL expression giving each row's index into ``models``.
    """
    preparations = [model.preparation for model in models]
    numeric = list(
        {scaled.feature: None for prep in preparations for scaled in prep.scaled}
    )
    categorical = list(
        {vocab.feature: None for prep in preparations for vocab in prep.vocabularies}
    )
    weights = [
        [_category_weights(model, name) for name in categorical] for model in models
    ]
    df = map_categories(
        df, categorical, weights, "_weight_", "double", index_expr, default="0"
    )
    df = _with_parameters(
        df, [_numeric_parameters(model, numeric) for model in models], index_expr
    )
    terms = {}
    for name in numeric:
        centre, slope, level, missing = (
            f"_model.{param}_{name}" for param in _LINEAR_TERM_PARAMETERS
        )
        terms[name] = f"coalesce(({name} - {centre}) * {slope} + {level}, {missing})"
    return df, terms | {name: f"_weight_{name}" for name in categorical}


def _with_parameters(
    df: DataFrame, parameters: list[dict], index_expr: str
) -> DataFrame:
    """Add the numeric parameters of each row's model as the ``_model`` struct column."""
    struct_type = f"struct<{', '.join(f'{name} double' for name in parameters[0])}>"
    if len(parameters) <= MAX_INLINE_MODELS:
        return df.withColumn(
            "_model", constant(parameters, f"array<{struct_type}>")[F.expr(index_expr)]
        )
    lookup_df = create_local_dataframe(
        df.sparkSession, enumerate(parameters), f"_which int, _model {struct_type}"
    )
    return lookup_join(
        df.withColumn("_which", F.expr(f"int({index_expr})")), lookup_df, ["_which"]
    )


def _numeric_parameters(model: RiskModel, features: Sequence[str]) -> dict[str, float]:
    parameters = {
        f"{param}_{name}": 0.0 for name in features for param in _LINEAR_TERM_PARAMETERS
    }
    for scaled in model.preparation.scaled:
        name, weight = scaled.feature, model.weights[scaled.name]
        parameters[f"missing_{name}"] += weight * scaled.when_missing
        if scaled.is_flag:
            parameters[f"level_{name}"] = -weight * scaled.mean / scaled.scale
        else:
            parameters[f"centre_{name}"] = scaled.mean
            parameters[f"slope_{name}"] = weight / scaled.scale
    return {"intercept": model.intercept, **parameters}


def _category_weights(model: RiskModel, feature: str) -> dict[str | None, float]:
    for vocabulary in model.preparation.vocabularies:
        if vocabulary.feature == feature:
            return vocabulary.mapped_to(
                model.weights[name] for name in vocabulary.names
            )
    return {}
