"""I-Match document fingerprints.

Terms that occur in a middling share of all distinct texts say what a text is about: rarer ones are
noise, commoner ones say nothing. Copies count once, so that many of them don't make their own terms
common. These terms are dealt at random into small lexicons; for each
lexicon, the document's sorted distinct terms from it are hashed. A small edit changes the hashes
of a few lexicons only, so the share of equal hashes tells how alike two texts are.

Everything is an expression or an aggregate of Spark SQL. The lexicon's size is bounded whatever
the corpus: a document with d distinct terms adds d to the sum of document frequencies, so at
most d / MIN_SHARE terms (d on average) can reach the share MIN_SHARE.

Defined results: null counts as empty text. A text without such terms has an empty hash in every
lexicon and likeness 0 to any other. Equal texts have equal fingerprints. An empty table gives an
empty result; a single document is its own next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.llm.tables import documents
from streakline.session import materialize

MIN_SHARE = 0.01
MAX_SHARE = 0.2
LEXICONS = 64
EMPTY = "0000"


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct words of a text, in lower case."""
    return F.array_distinct(F.transform(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: F.xxhash64(term)))


def lexicon(docs: DataFrame, text: str = "text", min_share: float = MIN_SHARE,
            max_share: float = MAX_SHARE, key: str = "doc_id") -> list[int]:
    """Hashes of the terms whose share of distinct texts lies within the band. `key` has no value twice."""
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    same = texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.count("*").alias("n"), F.min("key").alias("key"))
    total = same.count()
    # Copies count once: one of n counts 2 - n, the others 1 each. No text is shuffled for it, as long as the stored
    # table of these is small enough for Spark to broadcast.
    first = materialize(same.where("n > 1").select("key", (2 - F.col("n")).alias("weight")), "copies")
    frequencies = texts.join(first, "key", "left").select(
        F.coalesce("weight", F.lit(1)).alias("weight"), F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").agg(
        F.sum("weight").alias("count"))
    empty_term = F.xxhash64(F.lit(""))
    band = frequencies.where(F.col("count").between(min_share * total, max_share * total)
                             & (F.col("term") != empty_term))
    return sorted(r["term"] for r in band.select("term").collect())


def fingerprint(text: Column, terms: list[int]) -> Column:
    """Four hexadecimal digits for each lexicon."""
    known = F.split(F.lit(",".join(map(str, terms))), ",").cast("array<bigint>")
    kept = F.array_sort(F.array_intersect(term_hashes(text), known)) if terms else F.array().cast("array<bigint>")

    def by_lexicon(held: Column) -> Column:
        def digits(number: Column) -> Column:
            own = F.filter(held, lambda t: F.pmod(t, F.lit(LEXICONS)) == number)
            # The last digit is never 0 alone: a hash must differ from that of an empty lexicon.
            value = F.lpad(F.lower(F.hex(F.pmod(F.xxhash64(own), F.lit(65535)) + 1)), 4, "0")
            return F.when(F.size(own) == 0, F.lit(EMPTY)).otherwise(value)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(LEXICONS - 1)), digits), "")

    # The array of one makes the terms a variable, computed once and not once per lexicon.
    return F.transform(F.array(kept), by_lexicon)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the lexicons of which either text has a term; 1 for equal fingerprints."""
    places = F.sequence(F.lit(0), F.lit(LEXICONS - 1))
    part = lambda value, i: F.substring(value, i * 4 + 1, F.lit(4))
    either = F.filter(places, lambda i: (part(a, i) != EMPTY) | (part(b, i) != EMPTY))
    same = F.filter(places, lambda i: (part(a, i) != EMPTY) & (part(a, i) == part(b, i)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(same) / F.size(either))


def with_next(docs: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Add next_<value> columns: values of the row with the next lower key; after the last, the first.

    Rows are dealt to ranges of keys, and the first row of each range is also sent to the range
    before, so one exchange does it and no task sees more than its range. `key` has no value twice;
    rows without a key follow each other, in no order.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(key, F.lit([i / ranges for i in range(ranges + 1)]), 100_000).alias("at"),
                    F.max(key).alias("top")).first()
    firsts = sorted({*(cuts["at"] or []), *([] if cuts["top"] is None else [cuts["top"]])}, reverse=True)
    bounds = F.split(F.lit(",".join(map(str, firsts))), ",").cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda b: b >= F.col(key)))
    before = F.when(own == 1, F.lit(len(firsts))).otherwise(own - 1)
    place = lambda where, guest: F.struct(where.cast("int").alias("_range"), F.lit(guest).alias("_guest"))
    places = F.when(F.array_contains(bounds, F.col(key)), F.array(place(own, False), place(before, True))).otherwise(
        F.array(place(own, False)))
    order = Window.partitionBy("_range").orderBy("_guest", F.col(key).desc())
    dealt = docs.select("*", F.inline(places))
    return (dealt.select("*", *[F.lead(v).over(order).alias(f"next_{v}") for v in values])
            .where(~F.col("_guest")).drop("_range", "_guest"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edit of it, whose second half is the next document's start."""
    docs = documents(spark, source_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    terms = lexicon(docs)
    pairs = with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"), terms)), "doc_id",
                      ["text", "fingerprint"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    # The array of one makes the edited text a variable that is put together once.
    results = F.transform(F.array(edited), lambda e: F.struct(
        F.sha2(e.cast("binary"), 256).alias("sha"), fingerprint(e, terms).alias("print")))[0]
    return (pairs.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                         F.explode(F.array(results)).alias("edited"))
            .select("doc_id", "n_chars", F.col("edited.sha").alias("edited_sha256"), "fingerprint",
                    F.col("edited.print").alias("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited.print")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
