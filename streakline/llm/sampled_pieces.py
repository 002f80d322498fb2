"""Sampled SentencePiece segmentation, and decoding that gives the text back exactly.

All ways to cut a word into vocabulary pieces form a lattice. A forward pass sums the weight of
all paths to each position; a backward pass draws one path in proportion to its weight. The
draws come from the row's key, so a row is cut the same way whatever partition or run it is in.

Pieces of the model never reach across the start of a word, so each distinct word of a batch
needs one forward pass, however often it occurs. Words of any length are drawn whole.
Characters outside the vocabulary become byte pieces.

Defined results: a null text gives null ids, an empty text no ids. Equal texts under different
keys are cut independently, equal rows alike.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from streakline.llm.tables import documents
from streakline.llm.words import mixed

BLANK = "▁"
# Stands for a blank mark that the text itself holds; no valid text has this code point.
OWN_MARK = "\ud800"
WORD = re.compile(f"\n|{BLANK}*+[^{BLANK}\n]++|{BLANK}++")
STEP = np.uint64(0x9E3779B97F4A7C15)
# Log weight added for each character, to keep path weights near one. All paths of a word have
# the same characters, so it doesn't change their odds.
PER_CHAR = 2.5
# After so many characters at least, the path weights of a long word are scaled back to one.
RESCALE = 32


@dataclass(frozen=True)
class Lattice:
    """Edges into each character position, and where drawing an edge begins for it."""

    ends: np.ndarray  # index of each word's last position
    odds: np.ndarray  # running sum of edge odds; those into position i add up from i to i + 1
    origin: np.ndarray  # position an edge comes from; -1: the word's start
    piece: np.ndarray


class PieceSampler:
    """`sharpness` is the exponent on piece weights: 0 makes all paths alike."""

    def __init__(self, model_file: str, sharpness: float = 0.5):
        model = SentencePieceProcessor(model_file=model_file)
        self.size = model.vocab_size()
        self.bytes = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int64)
        prefixes: dict[int, int] = {}
        for i in range(self.size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = piece.replace(BLANK, " ").encode()
                state = np.zeros(1, np.uint64)
                for c in piece:
                    state = self._next(state, np.array([ord(c)], np.uint64))
                    prefixes.setdefault(int(state[0]), -1)
                prefixes[int(state[0])] = i
        self.keys = np.array(sorted(prefixes), np.uint64)
        self.found = np.array([prefixes[k] for k in self.keys.tolist()] + [-1])
        self.first = np.searchsorted(self.keys, np.arange(1 << 18, dtype=np.uint64) << np.uint64(46))
        self.deepest = int(np.diff(self.first, append=len(self.keys)).max())
        self.keys = np.append(self.keys, np.uint64(2**64 - 1))
        self.longest = max(len(model.id_to_piece(i)) for i in range(self.size))
        # Merge order is the only frequency that such a vocabulary holds; by Zipf's law a
        # piece of rank r is about 1/r as frequent as the first.
        self.weight = -sharpness * np.log(np.arange(self.size) + 10.0)

    @staticmethod
    def _next(state: np.ndarray, char: np.ndarray) -> np.ndarray:
        return mixed(state * STEP + char + np.uint64(1))

    def _lookup(self, state: np.ndarray) -> np.ndarray:
        """Index of each prefix hash among the known ones; the last index where unknown."""
        i = self.first[(state >> np.uint64(46)).astype(np.int64)]
        for _ in range(self.deepest):
            i = i + (self.keys[i] < state)
        return np.where(self.keys[i] == state, i, len(self.keys) - 1)

    def lattice(self, words: list[str]) -> Lattice:
        lengths = np.array([len(w) for w in words])
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        ends = np.cumsum(lengths) - 1
        last = np.repeat(ends, lengths)
        place = np.arange(len(chars)) - np.repeat(ends - lengths + 1, lengths)
        start, state = np.arange(len(chars)), np.zeros(len(chars), np.uint64)
        edges = []
        for n in range(self.longest):
            alive = start + n <= last[start]
            start, state = start[alive], state[alive]
            state = self._next(state, chars[start + n])
            at = self._lookup(state)
            alive = at < len(self.keys) - 1
            piece = self.found[at]
            if n == 0:  # a character that is no piece: its byte, or a number after the vocabulary for several
                code = chars.astype(np.int64)
                piece = np.where(piece >= 0, piece,
                                 np.where(code < 128, self.byte_ids[np.minimum(code, 127)], self.size + code))
            whole = piece >= 0
            edges.append((start[whole] + n, start[whole] - 1, piece[whole]))
            start, state = start[alive], state[alive]
        end, origin, piece = (np.concatenate(x) for x in zip(*edges))
        origin = np.where(place[np.maximum(origin + 1, 0)] == 0, -1, origin)
        order = np.lexsort((end, place[end]))
        end, origin, piece = end[order], origin[order], piece[order]
        rare = self.weight[-1] * 2
        size = np.where(origin < 0, place[end] + 1, end - origin)
        weight = np.exp(np.where(piece < self.size, self.weight[np.minimum(piece, self.size - 1)], rare)
                        + PER_CHAR * size)
        total = np.zeros(len(chars) + 1)
        total[-1] = 1  # reached by index -1: the start of a word
        odds = np.empty(len(end))
        steps = np.searchsorted(place[end], np.arange(int(lengths.max()) + 1))
        period, back = max(RESCALE, self.longest), np.arange(self.longest)
        for at, (a, b) in enumerate(zip(steps[:-1], steps[1:]), 1):
            flow = total[origin[a:b]] * weight[a:b]
            heads = np.flatnonzero(np.diff(end[a:b], prepend=-1))
            total[end[a:b][heads]] = np.add.reduceat(flow, heads)
            odds[a:b] = flow / total[end[a:b]]
            if at % period == 0:  # only the positions that later pieces can start from
                here = end[a:b][heads]
                total[here[:, None] - back] /= total[here][:, None]
        order = np.argsort(end, kind="stable")
        end, origin, piece = end[order], origin[order], piece[order]
        share = np.cumsum(odds[order])
        # Sums end exactly at whole numbers, whatever was lost in rounding.
        final = np.append(np.diff(end) > 0, True)
        return Lattice(ends, np.where(final, end + 1, share), origin, piece)

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its 64-bit key."""
        index: dict[str, int] = {}
        words = [[index.setdefault(w, len(index)) for w in
                  WORD.findall(BLANK + t.replace(BLANK, OWN_MARK).replace(" ", BLANK))] if t else [] for t in texts]
        counts = np.array([len(w) for w in words])
        if not index:
            return [np.empty(0, np.int64)] * len(texts)
        lattice = self.lattice(list(index))
        node = lattice.ends[np.concatenate([np.asarray(w, np.int64) for w in words])]
        number = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        seed = mixed(np.repeat(np.array(keys, np.int64).view(np.uint64), counts) + STEP * number.astype(np.uint64))
        # Equal words side by side: their draws then look at neighbouring edges.
        active, taken, drawn = np.argsort(node, kind="stable"), np.zeros(len(node), np.int64), []
        while len(active):
            seed[active] = mixed(seed[active] + STEP)
            draw = (seed[active] >> np.uint64(12)).astype(float) / 2.0**52
            edge = np.searchsorted(lattice.odds, node[active] + draw, "right")
            drawn.append((active, lattice.piece[edge]))
            taken[active] += 1
            node[active] = lattice.origin[edge]
            active = active[node[active] >= 0]
        after = np.cumsum(taken)
        ids = np.empty(after[-1], np.int64)
        for step, (word, piece) in enumerate(drawn, 1):
            ids[after[word] - step] = piece
        bounds = np.concatenate([[0], after])[np.cumsum(counts)[:-1]]
        return [self._spell_out(x) for x in np.split(ids, bounds)]

    def _spell_out(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters numbered after the vocabulary by their byte pieces."""
        if not len(ids) or ids.max() < self.size:
            return ids
        parts = []
        for i in ids.tolist():
            char = BLANK if i == self.size + ord(OWN_MARK) else chr(max(0, i - self.size))
            parts.append([i] if i < self.size else self.byte_ids[list(char.encode())])
        return np.concatenate(parts).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` were drawn for."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(maxsize=1)
def _sampler(model_file: str, sharpness: float) -> PieceSampler:
    return PieceSampler(model_file, sharpness)


def _slices(texts: list[str | None], size: int = 1 << 17) -> Iterator[slice]:
    first, total = 0, 0
    for i, text in enumerate(texts, 1):
        total += len(text or "")
        if total >= size or i == len(texts):
            yield slice(first, i)
            first, total = i, 0


def encode_sampled(text: Column, key: Column, model_file: str, sharpness: float = 0.5) -> Column:
    """A struct (ids, n_pieces, lossless) for each text; `lossless`: decoding gave the text back."""

    @F.pandas_udf("ids array<int>, n_pieces long, lossless boolean")
    def sample(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        sampler = _sampler(model_file, sharpness)
        for texts, keys in batches:
            texts, keys = texts.tolist(), keys.tolist()
            for part in _slices(texts):  # each is passed on when it is ready, so that one at a time is held
                found = sampler.encode([t or "" for t in texts[part]], keys[part])
                yield pd.DataFrame([(None, None, None) if t is None else (ids.astype(np.int32), len(ids), sampler.decode(ids) == t)
                                    for t, ids in zip(texts[part], found)], columns=["ids", "n_pieces", "lossless"])

    return sample(text, F.xxhash64(key))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """A sampled segmentation of every document, seeded by its id."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, source_dir)
    return docs.select("doc_id", encode_sampled(F.col("text"), F.col("doc_id"), model_file).alias("found")).select(
        "doc_id", "found.*")
