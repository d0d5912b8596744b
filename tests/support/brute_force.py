"""Brute-force reference implementations of the model math, using in-memory pandas DataFrames."""

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import run_sql


def query_to_pandas(data_dir, sql, index=None):
    """Return a DuckDB query result as a pandas DataFrame, optionally indexed and sorted by a key."""
    columns, rows = run_sql(data_dir, sql)
    pdf = pd.DataFrame(rows, columns=columns)
    return pdf if index is None else pdf.set_index(index).sort_index()


def to_pandas_by_key(df, *key_columns):
    """Convert a Spark DataFrame to pandas, indexed and sorted by its key, which must be unique."""
    return (
        df.toPandas().set_index(list(key_columns), verify_integrity=True).sort_index()
    )


def approx_equal_to(expected):
    """Return a matcher for the expected values with a relative tolerance of 1e-4."""
    return pytest.approx(np.asarray(expected), rel=1e-4, abs=1e-15, nan_ok=True)


def _build_design_matrix(features):
    return np.column_stack([np.ones(len(features)), np.asarray(features, dtype=float)])


def predict_probabilities(features, weights):
    """Return the probability of class 1 for each row, or NaN where a feature is missing."""
    return 0.5 + 0.5 * np.tanh(_build_design_matrix(features) @ weights / 2)


def objective(features, labels, weights, c=1.0, on_intercept=False):
    """Return ``c`` times the total log loss plus the L2 penalty (half the sum of squared weights)."""
    margins = _build_design_matrix(features) @ weights
    loss = np.logaddexp(0, np.where(np.asarray(labels) == 1, -margins, margins)).sum()
    return c * loss + np.sum(weights[0 if on_intercept else 1 :] ** 2) / 2


def fit_logistic_weights(features, labels, c=1.0, on_intercept=False):
    """Fit the intercept and weights with damped Newton steps, skipping rows with missing features."""
    design = _build_design_matrix(features)
    labels = np.asarray(labels, dtype=float)
    is_complete = ~np.isnan(design).any(axis=1)
    scales = np.abs(design[is_complete]).max(axis=0).clip(1)
    design = design[is_complete] / scales
    labels = labels[is_complete]
    ridge = np.array([on_intercept, *[1] * (len(scales) - 1)]) / scales**2
    weights = np.zeros(len(scales))
    for _ in range(200):
        p = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = c * design.T @ (p - labels) + ridge * weights
        hessian = c * (design.T * p * (1 - p)) @ design + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient) / 2
    assert np.abs(gradient).max() < 1e-6
    return weights / scales


def pairwise_auc(scores, labels):
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (
        1 + np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean()
    ) / 2
