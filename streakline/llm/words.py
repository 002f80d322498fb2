"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and
carriage return. Words are told apart by 64-bit hashes of their UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    factors = np.full(n, BASE, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    data: np.ndarray  # bytes of all texts, each followed by a line feed
    offsets: np.ndarray  # where each text starts, and the end
    hashes: np.ndarray  # one per word
    text: np.ndarray  # index of the word's text


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Words of the texts in order. With `lower`, A-Z count as a-z."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    if lower:
        data = LOWER[data]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=offsets[1:])
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return Words(data, offsets, np.empty(0, np.uint64), np.empty(0, np.int64))
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    values = (data[inside].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    hashes = mixed(np.add.reduceat(values, firsts))
    return Words(data, offsets, hashes, np.searchsorted(offsets, starts, "right") - 1)


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words within a text, and the index of each run's first word."""
    count = max(0, len(words.hashes) - n + 1)
    first = np.flatnonzero(words.text[:count] == words.text[n - 1:])
    total = np.zeros(len(first), np.uint64)
    for i, factor in enumerate(powers(n + 1)[1:]):
        total += words.hashes[first + i] * factor
    return mixed(total), first


def chunks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """UTF-8 texts in lists of about `size` bytes; null counts as empty."""
    held: list[bytes] = []
    total = 0
    for text in texts:
        held.append(b"" if text is None else text.encode("utf-8", "replace"))
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
