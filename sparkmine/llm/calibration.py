"""Turning a classifier's raw scores into probabilities (Platt scaling)."""

from __future__ import annotations

import numpy as np


def calibrate(evidence: np.ndarray, positive: np.ndarray,
              positive_share: float = 0.5) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a text's evidence to its probability.

    ``positive_share`` is how common the positive class is where the scores are used.

    Platt's smoothed targets keep the slope finite when the classes separate.
    """
    n1, n0 = int(positive.sum()), int((1 - positive).sum())
    target = np.where(positive == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(positive == 1, positive_share / max(n1, 1), (1 - positive_share) / max(n0, 1))
    scale = max(float(np.abs(evidence).max(initial=0.0)), 1e-9)
    x = np.column_stack([evidence / scale, np.ones(len(evidence))])
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -35, 35)))
        slope = x.T @ (weight * (p - target)) + 1e-6 * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        beta -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])
