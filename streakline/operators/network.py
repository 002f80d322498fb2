"""A feed-forward network with one hidden layer, fitted by L-BFGS with one pass over the rows per step.

A pass sums up the loss, its gradient and the right answers on rows that are held out. These sums have a fixed size
for each partition. The network after every step is kept, so how long to train is judged from a single run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MEMORY = 10
SHORTEST_STEP = 1e-8
ROWS_AT_ONCE = 1000  # their hidden layer stays in a core's cache


@dataclass(frozen=True)
class Trained:
    """Weights in the order of MLlib's networks, and their share of right answers on held-out rows (0 without any)."""
    weights: np.ndarray
    accuracy: float


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS_AT_ONCE) for i in range(0, len(batch), ROWS_AT_ONCE))


def _totals(data: DataFrame, weights: np.ndarray, layers: list[int]) -> tuple[float, np.ndarray, float]:
    """Mean loss and gradient over the training rows, and the accuracy on the others."""
    n_in, hidden, n_out = layers
    first, bias, second, last_bias = np.split(weights, np.cumsum([n_in * hidden, hidden, hidden * n_out]))
    first, second = first.reshape(n_in, hidden), second.reshape(hidden, n_out)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, gradient = np.zeros(4), np.zeros(len(weights))
        for batch in chain.from_iterable(_slices(b) for b in batches):
            x = batch["x"].flatten().to_numpy().reshape(len(batch), n_in)
            y, held_out = batch["label"].to_numpy().astype(int), batch["held_out"].to_numpy(zero_copy_only=False)
            inner = x @ first
            inner += bias
            np.clip(inner, -500, 500, out=inner)
            np.negative(inner, out=inner)
            np.exp(inner, out=inner)
            inner += 1
            np.reciprocal(inner, out=inner)
            outer = inner @ second + last_bias
            outer -= outer.max(axis=1, keepdims=True)
            error = np.exp(outer)
            total = error.sum(axis=1, keepdims=True)
            error /= total
            own = np.arange(len(y)), y
            loss = np.log(total[:, 0]) - outer[own]
            counts += [loss[~held_out].sum(), (~held_out).sum(), (error.argmax(axis=1) == y)[held_out].sum(), held_out.sum()]
            error[own] -= 1
            error[held_out] = 0
            last = inner.T @ error
            back = error @ second.T
            back *= inner
            np.subtract(1, inner, out=inner)
            back *= inner
            gradient += np.concatenate([(x.T @ back).ravel(), back.sum(axis=0), last.ravel(), error.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([counts, gradient])]})

    total = np.zeros(len(weights) + 4)
    for part in data.mapInArrow(add_up, "sums array<double>").collect():
        total += part[0]
    loss, rows, right, held_out = total[:4]
    return loss / max(rows, 1), total[4:] / max(rows, 1), right / max(held_out, 1)


def _direction(gradient: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The descent direction by the last steps and the changes of the gradient that they made."""
    out, shares = -gradient, []
    for step, change in reversed(pairs):
        shares.append(step @ out / (step @ change))
        out = out - shares[-1] * change
    if not pairs:
        return out / max(np.linalg.norm(gradient), 1e-300)
    step, change = pairs[-1]
    out = out * (step @ change / (change @ change))
    for (step, change), share in zip(pairs, reversed(shares)):
        out = out + (share - change @ out / (step @ change)) * step
    return out


def train_network(rows: DataFrame, layers: list[int], start: np.ndarray, steps: int) -> list[Trained]:
    """The network after each step. `rows` have `x` (an array of doubles), `label` (0, 1, ..) and `held_out`.

    Fewer networks than `steps` are returned if no step makes the loss smaller any more.
    """
    data = rows.select("x", "label", "held_out").persist()
    weights, pairs, out = start, [], []
    loss, gradient, accuracy = _totals(data, weights, layers)
    while len(out) < steps:
        direction, share = _direction(gradient, pairs), 1.0
        slope = gradient @ direction
        while share > SHORTEST_STEP:
            tried = weights + share * direction
            now, steeper, right = _totals(data, tried, layers)
            if now <= loss + 1e-4 * share * slope:
                break
            share /= 4  # a step that went too far is shortened
        else:
            break
        step, change = tried - weights, steeper - gradient
        if step @ change > 1e-12 * (change @ change):
            pairs = [*pairs[1 - MEMORY:], (step, change)]
        weights, loss, gradient, accuracy = tried, now, steeper, right
        out.append(Trained(weights, accuracy))
        if not np.any(gradient):
            break
    data.unpersist()
    return out or [Trained(weights, accuracy)]
