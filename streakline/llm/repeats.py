"""Removal of long byte strings that occur more than once, exactly and for whole texts.

A byte goes if some 400-byte string over it also starts anywhere else. Comparing all 400-byte windows
of a corpus would take a row per byte. Instead, windows are refined in classes:

1. Each window is anchored at the smallest hash in its first 256 places. The anchor depends on the
   window's content only, so equal windows have it at the same place. Neighbouring windows share
   their anchor and are one row, with a hash of the core that lies in all of them and one of the
   string they make up together.
2. A core that occurs once rules its windows out; a whole string that occurs again settles them all.
3. One copy of each string that is left is cut into blocks of 16 windows, judged the same way.
4. Only blocks that are still open have their windows compared one by one.

Rows are grouped, never paired, so a string may occur any number of times. Strings are compared by
64-bit hashes of their content.

Defined results: null counts as empty; texts under 400 bytes have no windows and stay as they are. An
empty table gives an empty result. Matches never cross documents. Keys must differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.llm.words import BASE, mixed
from streakline.session import materialize

LENGTH = 400
REACH = 256
BLOCK = 16
GRAM = 8


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    made = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        made.append(np.cumprod(factors, dtype=np.uint64))
    return made[0], made[1]


class HashedText:
    """Hashes of any substrings of a text, from sums over its prefixes."""

    def __init__(self, text: bytes):
        self.windows = len(text) - LENGTH + 1
        self.up, self.down = _powers(1 << max(16, (len(text) + 1).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        np.cumsum(values * self.up[:len(text)], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def anchors(self) -> np.ndarray:
        """The anchor of each window: the first smallest hash among its first REACH places."""
        count = self.windows + REACH - 1
        place = np.arange(count)
        least = (self.between(place, place + GRAM) & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
        step = 1
        while step < REACH:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)

    def classes(self, anchor: np.ndarray, first: np.ndarray, count: np.ndarray, width: int
                ) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the core and of the whole of runs of windows.

        Runs lie within blocks of `width` starts, counted back from the anchor, so that runs of equal
        windows have the same core even where one is cut shorter.
        """
        block = (anchor - first) // width
        core = self.between(anchor - block * width, anchor - (block + 1) * width + 1 + LENGTH)
        whole = self.between(first, first + count - 1 + LENGTH)
        where = ((anchor - first) * (REACH + 1) + count).astype(np.uint64)
        return mixed(core + block.astype(np.uint64)).view(np.int64), mixed(whole + mixed(where)).view(np.int64)


def _runs(*labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal labels."""
    new = np.ones(len(labels[0]), bool)
    new[1:] = np.any([np.diff(x) != 0 for x in labels], axis=0)
    start = np.flatnonzero(new)
    return start, np.diff(start, append=len(new))


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for key, text in zip(batch["key"], batch["text"]):
            if text is None or len(text) < LENGTH:
                continue
            hashed = HashedText(bytes(text))
            anchor = hashed.anchors()
            first, count = _runs(anchor)
            core, whole = hashed.classes(anchor[first], first, count, REACH)
            parts.append(pd.DataFrame({"core": core, "whole": whole, "key": key, "first": first, "n": count,
                                       "anchor": anchor[first]}))
        if parts:
            yield pd.concat(parts)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for key, text, runs in zip(batch["key"], batch["text"], batch["runs"]):
            hashed = HashedText(bytes(text))
            at = np.array([(r["first"], r["n"], r["anchor"]) for r in runs], np.int64)
            start = np.concatenate([np.arange(a, a + n) for a, n, _ in at])
            anchor = np.repeat(at[:, 2], at[:, 1])
            begin, count = _runs(anchor, (anchor - start) // BLOCK)
            core, whole = hashed.classes(anchor[begin], start[begin], count, BLOCK)
            single = hashed.between(start, start + LENGTH).view(np.int64)
            parts.append(pd.DataFrame({"core": core, "whole": whole, "key": key, "first": start[begin], "n": count,
                                       "windows": np.split(single, begin[1:])}))
        if parts:
            yield pd.concat(parts)


def rows_that_share(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose value in `column` other rows have, too.

    These values are stored before the join: Spark deals a very frequent value over several tasks only where a
    join's sides come straight from a shuffle, not from a grouping.
    """
    again = rows.groupBy(column).agg(F.count("*").alias("_n")).where("_n > 1").select(column)
    return rows.join(materialize(again, "shared-values").hint("merge"), column)


def _open_and_settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs of windows into those to look at more closely, one of each kind, and those that repeat."""
    left = materialize(rows_that_share(runs, "core"), "repeated-cores")
    columns = [c for c in runs.columns if c not in ("core", "whole")]
    kinds = materialize(left.groupBy("core", "whole").agg(
        F.count("*").alias("_copies"), F.min(F.struct(*columns)).alias("_one")), "kinds")
    settled = left.join(kinds.where("_copies > 1").select("core", "whole"), ["core", "whole"]).select(
        "key", "first", (F.col("first") + F.col("n") - 1).alias("last"))
    return rows_that_share(kinds, "core").select("_one.*"), settled


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(key, first, last): runs of window starts that repeat, for documents (key, text as bytes)."""
    kind = "core long, whole long, key long, first int, n int"
    anchored = materialize(docs.mapInPandas(_anchored, f"{kind}, anchor int"), "anchored-windows")
    near, settled = _open_and_settled(anchored)
    runs = near.groupBy("key").agg(F.collect_list(F.struct("first", "n", "anchor")).alias("runs"))
    blocks = materialize(docs.join(runs, "key").mapInPandas(_blocks, f"{kind}, windows array<long>"), "blocks")
    closest, settled_blocks = _open_and_settled(blocks)
    single = closest.select("key", F.posexplode("windows").alias("_i", "window"), "first").select(
        "key", "window", (F.col("first") + F.col("_i")).alias("first"))
    single = materialize(single, "single-windows")
    found = rows_that_share(single, "window").select("key", "first", F.col("first").alias("last"))
    return settled.unionByName(settled_blocks).unionByName(found)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): what is left of each text, as bytes."""
    whole = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    spans = repeated_windows(whole).groupBy("key").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, lasts in batches:
            rows = []
            for data, first, last in zip(texts, firsts, lasts):
                if first is None:
                    rows.append((0, 0, data))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, last + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return whole.join(spans, "key", "left").select(
        F.col("key").alias(key), F.octet_length("text").cast("long").alias("n_bytes"),
        cut("text", "first", "last").alias("found")).select(key, "n_bytes", "found.*")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how much of it repeats elsewhere, and what is left: its digest and its text.

    Where a removed run ends within a character, the text has a replacement character.
    """
    return remove_repeats(documents(spark, source_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")
