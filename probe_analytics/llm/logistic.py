"""Logistic regression for a few features on a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights (the bias last) by Newton's method, drawn towards `prior` where there is little evidence."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = prior.astype(float).copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - strength * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(prior)), slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights
