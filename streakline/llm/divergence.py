"""How the sources of a language differ in their words.

Each text is split in one pass: a translation table makes A to Z small and blanks out everything that
isn't a letter, and the bytes are split at the blanks. A counter per document gives its terms; a task
adds the counters up by language and source, so that a frequent word is one row per task and not one
per document.

A group's share of a term is estimated with one occurrence added to every term of the language, as a
whole number of billionths. Two shares p and q differ by (p - q)² / q, rounded down.

Most terms are absent from most sources, and all absent terms of a source have the same share. So a
pair of sources is compared as if nothing occurred in either, corrected by the histogram of shares of
each one, and corrected again for the terms that occur in both. Only those are joined.

Defined results: null text, language and source count as empty. A group without terms has all terms'
counts at 0; a language without terms gives its pairs the value 0. Texts of any length are read as wholes,
repeated rows count repeatedly, ties are ordered by name, and an empty table gives an empty result.
Only the columns text, lang and source are read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.session import materialize

# Letters stay, A to Z as a to z, bytes of other scripts' letters too; the rest of ASCII becomes a blank.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# A task passes its counters on when they hold so many terms.
HELD_TERMS = 1 << 18
FOUND = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def term_counts(text: bytes) -> Counter[bytes]:
    return Counter(text.translate(TERMS).split())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source. The empty term marks that a group exists."""
    occurrences: dict[tuple[bytes, bytes], Counter[bytes]] = defaultdict(Counter)
    containing: dict[tuple[bytes, bytes], Counter[bytes]] = defaultdict(Counter)

    def held() -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for (lang, source), counts in occurrences.items():
            for column, values in zip(columns, ([lang] * len(counts), [source] * len(counts), counts, counts.values(),
                                                map(containing[lang, source].get, counts))):
                column.extend(values)
        text = [pa.array(c, pa.binary()).cast(pa.string()) for c in columns[:3]]
        return pa.RecordBatch.from_arrays([*text, *[pa.array(c, pa.int64()) for c in columns[3:]]], schema=FOUND)

    size = 0
    for batch in batches:
        for text, *group in zip(*[c.cast(pa.binary()).to_pylist() for c in batch.columns]):
            counts = term_counts(text)
            counts[b""] = 0
            own = occurrences[tuple(group)]
            size -= len(own)
            own.update(counts)
            size += len(own)
            containing[tuple(group)].update(counts.keys())
            if size > HELD_TERMS:
                yield held()
                occurrences.clear()
                containing.clear()
                size = 0
    if occurrences:
        yield held()


def _share(n: Column, total: Column) -> Column:
    """1 and the billionths of `total` that n + 1 is, exact for counts of any size; null for a total of 0."""
    exact = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + 1)
    return 1 + F.call_function("div", exact, F.nullif(total, F.lit(0)).cast("decimal(19,0)"))


def _apart(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part `pair` compares it with every other source of the language. Part `term` has the `top` terms that are
    more frequent in it than in the language. Terms in fewer than `min_documents` documents of a language don't count.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = materialize(
        texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = materialize(counted.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("n").alias("_all"), F.sum("docs").alias("_docs")).where(F.col("_docs") >= min_documents).drop("_docs"), "terms")
    kept = materialize(counted.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    # One row per group: its smoothed number of words and its share of any term that doesn't occur in it.
    langs = terms.groupBy("lang").agg(F.count("*").alias("_terms"), F.sum("_all").alias("_words"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("_n"))
    groups = materialize(
        counted.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("_terms", F.lit(0)).alias("terms"),
                (F.coalesce("_n", F.lit(0)) + F.coalesce("_terms", F.lit(0))).alias("total"),
                (F.col("_words") + F.col("_terms")).alias("lang_total"))
        .withColumn("none", _share(F.lit(0), F.col("total"))), "groups")
    shares = materialize(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("n"), F.col("total")).alias("p"),
        _share(F.col("_all"), F.col("lang_total")).alias("q")), "shares")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    own_terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _apart("p", "q").alias("value"))
    return ranked(_pairs(groups, shares), "pair").unionByName(ranked(own_terms, "term").where(F.col("rank") <= top))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    histogram = shares.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    absent = _apart("none", "item_none")
    parts = [
        groups.join(others, "lang").withColumn("value", F.when(F.col("terms") > 0, F.col("terms") * absent).otherwise(0)),
        histogram.join(others, "lang").withColumn("value", F.col("n") * (_apart("p", "item_none") - absent)),
        histogram.withColumnsRenamed({"source": "item", "none": "item_none"}).join(groups.select("lang", "source", "none"), "lang")
        .withColumn("value", F.col("n") * (_apart("none", "p") - absent)),
        shares.drop("q").join(shares.select("lang", "term", F.col("source").alias("item"), F.col("none").alias("item_none"),
                                            F.col("p").alias("q")), ["lang", "term"])
        .withColumn("value", _apart("p", "q") - _apart("p", "item_none") - _apart("none", "q") + absent),
    ]
    sums = [x.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for x in parts]
    total = sums[0]
    for part in sums[1:]:
        total = total.unionByName(part)
    return total.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The divergence of all documents' sources."""
    return divergence(documents(spark, source_dir))
