"""Brute-force, in-memory reference implementations of the model and its metrics."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from fleetodds.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def inputs(
    train_df: pd.DataFrame, df: pd.DataFrame, numeric, categorical
) -> pd.DataFrame:
    """Impute, standardize and one-hot encode ``df`` using statistics from ``train_df``."""

    def impute_numeric(source_df: pd.DataFrame) -> pd.DataFrame:
        values = source_df[list(numeric)].astype(float)
        train_values = train_df[list(numeric)].astype(float)
        imputed = values.fillna(train_values.median()).loc[
            :, train_values.notna().any()
        ]
        missing_flags = (
            values.isna()
            .loc[:, train_values.isna().any()]
            .astype(float)
            .add_prefix("missing:")
        )
        return pd.concat([imputed, missing_flags], axis=1)

    train_features = impute_numeric(train_df)
    scale = train_features.std(ddof=0).where(train_features.nunique() > 1, 1.0)
    encoded = {
        f"{name}={category}": (df[name].fillna(min(train_df[name].mode())) == category)
        * 1.0
        for name in categorical
        for category in sorted(train_df[name].dropna().unique())
    }
    return pd.concat(
        [(impute_numeric(df) - train_features.mean()) / scale, pd.DataFrame(encoded)],
        axis=1,
    )


def fit_logistic_regression(
    matrix: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit an L2-regularized model and return the coefficients followed by the intercept."""
    x = np.column_stack([matrix, np.ones(len(matrix))])
    ridge = np.diag([1.0] * matrix.shape[1] + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(150):
        probs = sigmoid(x @ weights)
        gradient = c * x.T @ (probs - labels) + ridge @ weights
        weights -= (
            np.linalg.solve(c * (x.T * probs * (1 - probs)) @ x + ridge, gradient) / 2
        )
    assert np.abs(gradient).max() < 1e-5
    return weights


def sigmoid(log_odds):
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass
class Model:
    fitted: pd.DataFrame
    c: float = 0.01
    numeric: tuple = NUMERIC_FEATURES
    categorical: tuple = CATEGORICAL_FEATURES

    def __post_init__(self):
        matrix = self.inputs(self.fitted)
        weights = fit_logistic_regression(
            matrix.to_numpy(), self.fitted.target.to_numpy(float), self.c
        )
        self.coefficients, self.intercept = (
            pd.Series(weights[:-1], matrix.columns),
            weights[-1],
        )

    def inputs(self, df: pd.DataFrame) -> pd.DataFrame:
        return inputs(self.fitted, df, self.numeric, self.categorical)

    def score(self, df: pd.DataFrame) -> pd.DataFrame:
        log_odds = (self.inputs(df) * self.coefficients).sum(axis=1) + self.intercept
        return df.assign(risk_score=sigmoid(log_odds))


def compute_metrics(scored_df: pd.DataFrame, score_column: str = "risk_score") -> dict:
    """Compute each metric directly from its definition, using pairwise row comparisons."""
    target = scored_df.target.to_numpy(float)
    risk = scored_df[score_column].to_numpy(float)
    positives = risk[target == 1]
    negatives = risk[target == 0]
    has_both_classes = len(positives) and len(negatives)
    precisions = [target[risk >= threshold].mean() for threshold in positives]
    return {
        "policy_count": len(scored_df),
        "claim_rate": target.mean() if len(scored_df) else None,
        "mean_predicted_risk": risk.mean() if len(scored_df) else None,
        "roc_auc": (
            (np.sign(positives[:, None] - negatives).mean() + 1) / 2
            if has_both_classes
            else None
        ),
        "average_precision": np.mean(precisions) if has_both_classes else None,
        "brier_score": ((risk - target) ** 2).mean() if len(scored_df) else None,
    }


def fit_and_evaluate(train_df: pd.DataFrame, test_df: pd.DataFrame, **options) -> dict:
    """Fit on ``train_df`` and evaluate on ``test_df``; metrics are null if training lacks a class."""
    if train_df.target.nunique() < 2:
        return compute_metrics(test_df.iloc[:0].assign(risk_score=0.0))
    return compute_metrics(Model(train_df, **options).score(test_df))


def stability_index(expected, actual, edges=None) -> float | None:
    """Compute the population stability index of two samples, using exact deciles by default."""
    if not len(expected) or not len(actual):
        return None
    if edges is None:
        decile_positions = np.arange(11) * (len(expected) - 1) / 10
        edges = np.interp(decile_positions, np.arange(len(expected)), np.sort(expected))
    inner_edges = sorted(set(edges))[1:-1]
    expected_shares, actual_shares = (
        np.maximum(
            np.bincount(
                np.digitize(sample, inner_edges), minlength=len(inner_edges) + 1
            )
            / len(sample),
            1e-6,
        )
        for sample in (expected, actual)
    )
    return float(
        (actual_shares - expected_shares) @ np.log(actual_shares / expected_shares)
    )
