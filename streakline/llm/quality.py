"""Quality rules for documents: plain counts first, then a trained classifier.

The classifier is a logistic regression over hashed word and character n-grams, fitted to rows
labelled good or bad and calibrated to probabilities on labelled rows it was not fitted to.
Texts are scored in Arrow batches against fixed thresholds.

Defined results: a null text has no words and fails the base rules, as an empty one does.
Without labels of both kinds nothing can be learned, and the base rules decide alone. Repeated
rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents, labels
from streakline.llm.words import SPACE, Words, chunks, mixed, shingles, split_words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Documents are kept from this probability of being good.
MIN_QUALITY = 0.5
BUCKETS = 1 << 15
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
VERDICT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
             base_failed boolean, quality double, kept boolean"""


@dataclass(frozen=True)
class QualityModel:
    """Weights by hashed n-gram (words and word pairs, then characters), and an intercept."""

    weights: np.ndarray
    intercept: float


def _ngrams(texts: list[bytes], words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, the text of each, and its share of the text."""
    n = len(texts)
    pairs, first = shingles(words, 2)
    word_at = np.concatenate([words.text, words.text[first]])
    word_bucket = np.concatenate([words.hashes, pairs]) % np.uint64(BUCKETS)
    decoded = [t.decode("utf-8", "replace") for t in texts]
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32).astype(np.uint64)
    char_at = np.repeat(np.arange(n), [len(t) for t in decoded])
    inside = np.flatnonzero(char_at[:max(0, len(char_at) - 2)] == char_at[2:])
    triple = (points[inside] << np.uint64(42)) ^ (points[inside + 1] << np.uint64(21)) ^ points[inside + 2]
    char_at = char_at[inside]
    char_bucket = mixed(triple) % np.uint64(BUCKETS) + np.uint64(BUCKETS)
    share = lambda at: (1 / np.maximum(np.bincount(at, minlength=n), 1))[at]
    return (np.concatenate([word_bucket, char_bucket]).astype(np.int64), np.concatenate([word_at, char_at]),
            np.concatenate([share(word_at), share(char_at)]))


def _counts(texts: list[bytes], words: Words) -> dict[str, np.ndarray]:
    n = len(texts)

    def per_text(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return np.diff(total[words.offsets])

    def repeated_lines(text: bytes) -> int:
        lines = [x for x in text.split(b"\n") if x.strip(b" \t\r\x0b\x0c")]
        return len(lines) - len(set(lines))

    windows, first = shingles(words, REPEAT_WINDOW)
    own = windows ^ mixed(words.text[first].astype(np.uint64) + np.uint64(1))
    _, group, size = np.unique(own, return_inverse=True, return_counts=True)
    again = first[size[group] > 1]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return {
        "n_words": np.bincount(words.text, minlength=n),
        # Every byte but the continuation bytes of UTF-8 begins a character.
        "word_chars": per_text(~SPACE[words.data] & ((words.data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[words.data]),
        "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64),
        "n_repeat_words": np.bincount(words.text[covered], minlength=n),
    }


def fit(texts: list[str], good: np.ndarray, steps: int = 200, ridge: float = 1e-3) -> QualityModel | None:
    """Fit and calibrate on labelled texts; None unless both kinds are there."""
    good = np.asarray(good, float)
    held = np.arange(len(texts)) % 4 == 3
    if min(good[~held].sum(), (1 - good[~held]).sum()) < 1:
        return None
    cells, values, done = [], [], 0
    for part in chunks(texts):
        bucket, at, share = _ngrams(part, split_words(part))
        cell, where = np.unique((at + done) * (2 * BUCKETS) + bucket, return_inverse=True)
        cells.append(cell)
        values.append(np.bincount(where, weights=share))
        done += len(part)
    value = np.concatenate(values)
    row, column = np.divmod(np.concatenate(cells), 2 * BUCKETS)
    scale = 1 / np.sqrt(np.bincount(column, value**2, 2 * BUCKETS) / len(texts) + 1e-6)
    value = value * scale[column]
    balance = np.where(good > 0, 0.5 / good[~held].mean(), 0.5 / (1 - good[~held].mean())) * ~held / (~held).sum()
    weights, intercept = np.zeros(2 * BUCKETS), 0.0
    speed, square = np.zeros(2 * BUCKETS + 1), np.zeros(2 * BUCKETS + 1)
    logit = lambda: np.bincount(row, weights[column] * value, len(texts)) + intercept
    for step in range(1, steps + 1):  # Adam over all rows
        error = (1 / (1 + np.exp(-np.clip(logit(), -30, 30))) - good) * balance
        slope = np.append(np.bincount(column, error[row] * value, 2 * BUCKETS) + ridge * weights, error.sum())
        speed = 0.9 * speed + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        change = 0.02 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - change[:-1], intercept - change[-1]
    steepness, shift = _calibrate(logit()[held], good[held])
    return QualityModel(weights * scale * steepness, intercept * steepness + shift)


def _calibrate(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log odds, by Newton steps on softened labels."""
    ones, zeros = good.sum(), (1 - good).sum()
    target = np.where(good > 0, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    width = margin.std() or 1.0
    x = np.stack([margin / width, np.ones_like(margin)], 1)
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        bend = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        found = found - np.linalg.solve(bend, x.T @ (p - target) + 1e-3 * (found - [1.0, 0.0]))
    return float(max(found[0], 1e-3) / width), float(found[1])


def judge(text: Column, model: QualityModel | None) -> Column:
    """A struct with the base counts, their verdict, the quality (0 to 1) and the final verdict."""

    @F.pandas_udf(VERDICT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_score(texts, model) for texts in chunks(batch)]
            yield pd.concat(found, ignore_index=True) if found else _score([], model)

    return score(text)


def _score(texts: list[bytes], model: QualityModel | None) -> pd.DataFrame:
    words = split_words(texts)
    out = pd.DataFrame(_counts(texts, words))
    out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEAT_PERCENT * out.n_words)
    out["quality"] = 1.0
    if model is not None:
        bucket, at, share = _ngrams(texts, words)
        margin = np.bincount(at, model.weights[bucket] * share, len(texts)) + model.intercept
        out["quality"] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    out["kept"] = ~out.base_failed & (out.quality >= MIN_QUALITY)
    return out


def learn(docs: DataFrame, quality: DataFrame, rows: int = 2000) -> QualityModel | None:
    """Fit to at most `rows` labelled documents, picked by the hash of their id."""
    chosen = quality.where(F.col("quality").isNotNull()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "quality").limit(rows)
    # At most `rows` ids and labels, so they can go to every task.
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
              .orderBy(F.xxhash64("doc_id")).toPandas())
    return fit(sample.text.tolist(), sample.quality.to_numpy())


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base counts, quality and verdict of every document."""
    docs = documents(spark, source_dir)
    model = learn(docs, labels(spark, source_dir))
    return docs.select("doc_id", judge(F.col("text"), model).alias("found")).select("doc_id", "found.*")
