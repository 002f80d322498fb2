"""Removal of repeated runs of lines and long passages by winnowing.

Each document is a sequence of line hashes. Every window of MIN_LINES lines selects the smallest hash
of its pairs of neighbouring lines; the pairs selected are the document's fingerprints. Two copies of
such a window select the same pair, so no repeated run goes unseen, while pairs that no window selects
are never stored. Positions that share a fingerprint are joined and extended over the lines before and
after it, to runs of MIN_LINES lines; a longer run is covered by its next fingerprints. All but the
first occurrence of a run are deleted. One or two lines that hold MIN_WORDS words or more, such as a
paragraph, are a window and a run of their own.

Matches are told by groups, never as pairs: a run that stands in a third of all documents costs
one row per fingerprint and occurrence. Everything is an expression, aggregate or join of Spark SQL.

Blank lines neither match nor separate; those inside a deleted run go with it. Outer blanks of a
line don't count. The first occurrence is the one with the smallest document id, then the smallest
line number. Defined results: null stays null; a document of repeated runs only becomes empty; an
empty table gives an empty result; rows that repeat a document id are taken for the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.session import materialize

# Shortest run that is deleted, and the size of a window.
MIN_LINES = 3
# Fewer lines are deleted when they hold so many words.
MIN_WORDS = 51


def _fingerprints(text: Column) -> Column:
    """The text's fingerprints, each with the hashes and line numbers of the lines around it."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("at"), F.xxhash64(F.trim(line)).alias("hash"), (F.trim(line) == "").alias("blank"),
        F.regexp_count(line, F.lit(r"\S+")).alias("words"))),
        lambda x: ~x["blank"])

    def select(held: Column) -> Column:
        indices = F.transform(held, lambda _, i: i)
        pair = lambda i: F.xxhash64(F.get(held, i)["hash"], F.get(held, i + 1)["hash"])
        smallest = lambda i: F.least(*[F.struct(pair(i + n).alias("pair"), (i + n).alias("at"))
                                       for n in range(MIN_LINES - 1)])["at"]
        selected = F.array_distinct(F.transform(F.filter(indices, lambda i: i <= F.size(held) - MIN_LINES), smallest))

        def rows(places: Column, fingerprint, offsets: range) -> Column:
            around = lambda i: F.filter(F.array(*[F.get(held, i + n) for n in offsets]), lambda x: x.isNotNull())
            return F.transform(places, lambda i: F.struct(
                fingerprint(i).alias("fingerprint"), around(i)["hash"].alias("hashes"), around(i)["at"].alias("lines")))

        def long_runs(n_lines: int) -> Column:
            words = lambda i: sum((F.get(held, i + n)["words"] for n in range(1, n_lines)), F.get(held, i)["words"])
            run = lambda i: F.xxhash64(F.lit(n_lines), *[F.get(held, i + n)["hash"] for n in range(n_lines)])
            # Beyond the last line the sum is null.
            return rows(F.filter(indices, lambda i: words(i) >= MIN_WORDS), run, range(n_lines))

        return F.concat(rows(selected, pair, range(2 - MIN_LINES, MIN_LINES)), *map(long_runs, range(1, MIN_LINES)))

    # The array of one makes the lines a variable, computed once.
    return F.transform(F.array(lines), select)[0]


def _runs() -> Column:
    """Runs of MIN_LINES lines around a fingerprint, or the one long run: its hash, first and last line number."""
    length = F.least(F.size("hashes"), F.lit(MIN_LINES))
    return F.transform(F.sequence(F.lit(1), F.size("hashes") - length + 1), lambda i: F.struct(
        F.xxhash64(F.slice("hashes", i, length)).alias("run"), F.get("lines", i - 1).alias("first"),
        F.get("lines", i + length - 2).alias("last")))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, repeated): the line numbers of each document that repeat an earlier run."""
    selected = materialize(docs.select(F.col(key).alias("_key"), F.inline(_fingerprints(F.col(text)))), "line-fingerprints")
    shared = selected.groupBy("fingerprint").agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    extended = selected.join(shared, "fingerprint").select("_key", F.inline(_runs()))
    place = F.struct("_key", "first")
    earliest = extended.groupBy("run").agg(F.min(place).alias("_earliest"), F.count("*").alias("_n")).where("_n > 1")
    later = extended.join(earliest.drop("_n"), "run").where(place > F.col("_earliest"))
    return later.groupBy(F.col("_key").alias(key)).agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("repeated"))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated runs, and `_removed`: how many lines each has lost."""
    found = repeated_lines(docs, key, text).withColumnsRenamed({key: "_key", "repeated": "_repeated"})
    lines = F.split(F.col(text), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
    left = F.transform(F.array(lines), lambda held: F.array_join(F.transform(kept, lambda i: held[i]), "\n"))[0]
    joined = docs.join(found, F.col(key) == F.col("_key"), "left")
    return joined.withColumn(text, F.when(F.col("_repeated").isNull(), F.col(text)).otherwise(left)).select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.coalesce(F.size("_repeated"), F.lit(0)).cast("long").alias("_removed"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without runs of lines that stand earlier in the corpus."""
    return remove_repeated_lines(documents(spark, source_dir).select("doc_id", "text")).withColumnRenamed(
        "_removed", "n_removed")
