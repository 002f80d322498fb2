"""Pack tokenised documents into sequences of fixed length with as little padding as possible.

Only documents longer than a sequence are cut. The plan works on the histogram of piece
lengths, which has at most one entry per length whatever the size of the corpus:

1. Exact complements: sums of one, two and three lengths are looked up by the gap that a
   piece leaves, and combinations that fill it exactly are used as often as their counts allow.
2. What remains is packed best-fit, longest first.

Pieces are then numbered within their length and joined to the plan, so no task or driver
ever holds the pieces themselves.

Defined results: a null or empty text is one piece holding only the end token. An empty table
gives an empty result. Equal rows are separate documents and are all packed.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streakline.llm.tables import documents
from streakline.session import materialize

# Some 250 MB at most; distinct words of natural text are seldom more.
CACHED_WORDS = 1_200_000
SALTS = 64


class WordTokenizer:
    """Token ids of whole texts, with the ids of recent words remembered.

    The vocabulary's split pattern never joins characters across white space, nor letters with
    punctuation, so a text's ids are those of its words and marks one after the other.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        for first in range(0, len(texts), 256):
            split = [self._split(t) for t in texts[first:first + 256]]
            new = set().union(*split).difference(self.words)
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
                new = set().union(*split)
            if new:
                self._learn(new)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))

    @staticmethod
    def _split(text: str) -> list[str]:
        # The vocabulary has lower case only. A capital sigma depends on its place in the word,
        # and special tokens are told apart by case; such texts are left as they are.
        if "<|" not in text and "Σ" not in text:
            text = text.lower()
        return text.replace("\n", " ").replace("\t", " ").split(" ")

    def _learn(self, new: set[str]) -> None:
        marked = {w for w in new if w[-1:] in (".", ",") and w[:-1].lower().isalpha()}
        plain = [w for w in {w[:-1] for w in marked} | new if w.isalpha() and w not in self.words]
        if plain:  # one call for all: each word ends with the only piece that closes a word
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(plain):
                joined, first = ids.tobytes(), 0
                for word, end in zip(plain, (4 * ends).tolist()):
                    self.words[word] = joined[first:end]
                    first = end
        rest = [*new.difference(self.words, marked), *{w[:-1] for w in marked}.difference(self.words), ".", ","]
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.words[word] = np.array(found.ids, "<u4").tobytes()
        for word in marked:
            self.words[word] = self.words[word[:-1]] + self.words[word[-1]]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def cut_pieces(docs: DataFrame, key: str, text: str, tokenizer_file: str, max_tokens: int, end_id: int) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every document, cut every `max_tokens` ids."""
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * max_tokens

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(tokenizer_file)
        for texts in batches:
            yield pd.Series([
                [{"piece": i // width, "start": i // 4, "length": len(ids[i:i + width]) // 4,
                  "ids_crc32": zlib.crc32(ids[i:i + width])} for i in range(0, len(ids), width)]
                for ids in (found + end for found in tokenizer.encode(texts.fillna("").tolist()))])

    return docs.select(F.col(key).alias("doc_id"), F.inline(cut(F.col(text))))


@dataclass(frozen=True)
class Slot:
    """`count` pieces of one length, from rank `first`, go to as many sequences in a row."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class SumIndex:
    """Which sums one, two and three of the lengths still at hand can give."""

    def __init__(self, left: Counter[int], capacity: int):
        self.left = left
        self.there = np.zeros(capacity + 1, bool)
        self.there[[k for k in left if left[k]]] = True
        # Ordered pairs of lengths at hand by their sum.
        self.pairs = np.convolve(self.there.astype(np.int64), self.there.astype(np.int64))

    def drop(self, length: int) -> None:
        """Forget a length that has run out."""
        others = np.flatnonzero(self.there)
        self.pairs[others + length] -= 2
        self.pairs[2 * length] += 1
        self.there[length] = False

    def _spare(self, *members: int) -> bool:
        return all(self.left[k] >= n for k, n in Counter(members).items())

    def _pair(self, gap: int, *held: int) -> list[int] | None:
        if gap < 2 or not self.pairs[gap]:
            return None
        a = np.flatnonzero(self.there[:gap] & self.there[gap:0:-1])
        return next(([x, gap - x] for x in a[2 * a >= gap].tolist() if self._spare(*held, x, gap - x)), None)

    def complement(self, length: int, gap: int) -> list[int] | None:
        """One, two or three lengths that fill `gap` beside a piece of `length`."""
        if gap == 0:
            return []
        if self._spare(length, gap):
            return [gap]
        found = self._pair(gap, length)
        if found:
            return found
        a = np.flatnonzero(self.there[:gap] & (self.pairs[gap:0:-1] > 0))
        for x in a[::-1].tolist():
            if self._spare(length, x) and (found := self._pair(gap - x, length, x)):
                return [x, *found]
        return None


def plan(lengths: dict[int, int], capacity: int) -> list[Slot]:
    """Assign all pieces of the histogram `lengths` (length -> count) to sequences."""
    left = Counter({k: v for k, v in lengths.items() if v})
    used: Counter[int] = Counter()
    index = SumIndex(left, capacity)
    slots: list[Slot] = []
    sequences = 0

    def take(members: list[int]) -> None:
        """Fill as many sequences with these lengths as their counts allow."""
        nonlocal sequences
        times = min(left[k] // n for k, n in Counter(members).items())
        offset = 0
        for length in members:
            slots.append(Slot(length, used[length], times, sequences, offset))
            used[length] += times
            left[length] -= times
            offset += length
        for length in set(members):
            if not left[length]:
                index.drop(length)
        sequences += times

    for longest in sorted(left, reverse=True):
        while left[longest] and (found := index.complement(longest, capacity - longest)) is not None:
            take([longest, *found])
    while index.there.any():
        # Best fit: the longest piece left, then always the longest that still goes in.
        members: list[int] = []
        gap = capacity
        for length in np.flatnonzero(index.there)[::-1].tolist():
            n = min(left[length], gap // length)
            members += [length] * n
            gap -= n * length
        take(members)
    return slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add (sequence_id, offset) to stored `pieces` with columns doc_id, piece and length."""
    spark = pieces.sparkSession
    # Ranks within a length: numbered inside small salted groups, then shifted by the sizes of
    # the groups before, so that a length which a third of all pieces share is no single task.
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    by_length = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = groups.withColumn("_base", F.coalesce(F.sum("_n").over(by_length), F.lit(0)))
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = plan(counts, capacity)
    table = spark.createDataFrame(
        [(s.length, s.first, s.first + s.count, s.sequence, s.offset) for s in slots],
        "length long, _first long, _end long, _sequence long, offset long")
    in_group = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece")
    ranked = (salted.withColumn("_row", F.row_number().over(in_group) - 1)
              .join(bases.drop("_n"), ["length", "_salt"])
              .withColumn("_rank", F.col("_row") + F.col("_base")))
    # The plan has a few entries per length, so at most some thousands of rows.
    placed = ranked.join(F.broadcast(table), ["length"]).where(
        (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end")))
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
                         "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack documents with columns doc_id and text."""
    return pack(materialize(cut_pieces(docs, "doc_id", "text", tokenizer_file, max_tokens, end_id), "pieces"),
                max_tokens)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their place in the packed training sequences."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, source_dir), tokenizer_file)
