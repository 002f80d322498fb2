"""Cross-validated logistic regression in a few passes over the rows.

Choosing a regularisation by k-fold cross-validation needs k + 1 models per candidate: one without each
fold, one of all rows. They differ little, so all of them are fitted side by side by Newton's method. One
pass sums up, for every model, its loss and gradient, and for every candidate one curvature matrix, that of the
model of all rows. These sums have a fixed size for each partition; ten passes or so are enough, whatever the
number of rows, folds and candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 50
TOLERANCE = 1e-8


@dataclass(frozen=True)
class Validated:
    """The candidate with the best mean accuracy on left-out folds, and its model of all rows."""
    reg_param: float
    intercept: float
    coefficients: np.ndarray


def _totals(data: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Loss, gradient, curvature, right predictions and rows, summed over all rows.

    `weights` are (candidate, model, intercept and coefficients). Model i leaves out fold i, the last one none.
    """
    n_candidates, n_models, size = weights.shape
    shapes = [(n_candidates, n_models), weights.shape, (n_candidates, size, size), (n_candidates, n_models), (n_models,)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature, right, rows = sums = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            x = np.column_stack([np.ones(len(batch)), batch["x"].flatten().to_numpy().reshape(len(batch), -1)])
            fold, y = batch["fold"].to_numpy(), batch["label"].to_numpy()
            used = fold[:, None] != np.arange(n_models)
            rows += np.bincount(fold, minlength=n_models)
            for i, w in enumerate(weights):
                margin = x @ w.T
                p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                loss[i] += ((np.logaddexp(0, margin) - y[:, None] * margin) * used).sum(axis=0)
                gradient[i] += ((p - y[:, None]) * used).T @ x
                curvature[i] += x.T @ (x * (p[:, -1] * (1 - p[:, -1]))[:, None])
                right[i] += np.bincount(fold, (p[np.arange(len(fold)), fold] > 0.5) == (y > 0.5), n_models)
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([s.ravel() for s in sums])]})

    total = np.sum([r[0] for r in data.mapInArrow(add_up, "sums array<double>").collect()], axis=0)
    parts = np.split(total, np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1])
    return tuple(part.reshape(shape) for part, shape in zip(parts, shapes))


def cross_validate(train: DataFrame, reg_params: list[float], folds: int, seed: int) -> Validated:
    """Fit logistic regressions to the columns `x` (an array of doubles) and `label`, and choose the regularisation.

    They minimise the mean loss plus half the regularisation times the squared coefficients, as MLlib's do.
    """
    data = train.select(F.floor(F.rand(seed) * folds).cast("int").alias("fold"), "x", "label").persist()
    size = len(data.select("x").first()[0]) + 1
    penalty = np.outer(reg_params, np.r_[0, np.ones(size - 1)])[:, None, :]
    weights = np.zeros((len(reg_params), folds + 1, size))
    step, share, best_loss = np.zeros_like(weights), np.ones(weights.shape[:2]), np.full(weights.shape[:2], np.inf)
    for _ in range(MAX_PASSES):
        tried = weights + share[..., None] * step
        loss, gradient, curvature, right, rows = _totals(data, tried)
        n = np.maximum(rows.sum() - rows, 1)
        loss = loss / n + (penalty * tried ** 2).sum(axis=2) / 2
        better = loss <= best_loss + 1e-12  # allows for rounding
        weights, best_loss = np.where(better[..., None], tried, weights), np.where(better, loss, best_loss)
        gradient = gradient / n[:, None] + penalty * tried
        for i, matrix in enumerate(curvature / max(rows.sum(), 1)):
            matrix = matrix + np.diag(penalty[i, 0] + 1e-9)
            newton = -np.linalg.solve(matrix, gradient[i].T).T
            step[i] = np.where(better[i][:, None], newton, step[i])
        share = np.where(better, 1, share / 4)  # a step that went too far is shortened
        if better.all() and np.abs(gradient * step).sum(axis=2).max() < TOLERANCE:
            break
    data.unpersist()
    accuracy = (right / np.maximum(rows, 1))[:, :folds].mean(axis=1)
    best = int(np.argmax(accuracy))
    return Validated(reg_params[best], float(weights[best, -1, 0]), weights[best, -1, 1:])
