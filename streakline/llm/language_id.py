"""Language identification by compression.

Each language is represented by a raw-content zstandard dictionary cut from texts known to be
in it. A text is encoded once per language; the dictionary that makes it smallest names the
language. When two languages come out almost equal, the text is rejected as undecided.

Defined results: a null text or one without a letter is `und` with score 0 and rejected. An
empty table gives an empty result. Ties go to the alphabetically first language. Repeated
rows are classified alike, since only the text is looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.llm.tables import documents

UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Texts are encoded in blocks, so that in a long text the dictionary keeps deciding rather
# than what the text has said before.
BLOCK_CHARS = 4096
# The level at which every text is encoded, short or long.
LEVEL = 12
# A text is rejected when the runner-up needs less than this share of bytes more than the best.
MIN_MARGIN = 0.01


@dataclass(frozen=True)
class CompressionModel:
    """Languages in alphabetical order, each with the bytes of its dictionary."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]


def letters_only(text: str) -> str:
    """Lower-case words with single blanks around them: what languages differ in."""
    return f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang",
          rows_per_language: int = 400, chars_per_row: int = 400) -> CompressionModel:
    """Cut one dictionary per language out of labelled texts.

    Each text is cut into passages of up to `chars_per_row` characters and gives the one with the
    smallest hash, which may stand anywhere in it. Copies give the same one, so they count once. The sample
    is bounded: it holds the passages of at most `rows_per_language` texts. Rows without text or language are not used.
    """
    passages = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{chars_per_row}}}"), F.lit(0))
    chosen = F.array_min(F.transform(passages, lambda x: F.struct(F.xxhash64(x).alias("hash"), x.alias("text"))))
    known = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(
        F.col(lang).alias("lang"), chosen["text"].alias("text")).distinct()
    # Smallest hashes are first found in shares of a language, so that no task gets rows from all others.
    hashed = known.withColumn("hash", F.xxhash64("text")).withColumn("share", F.pmod("hash", F.lit(64)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy("hash")
        hashed = hashed.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language)
    rows = hashed.select("lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(row["text"])
    languages = tuple(sorted(texts))
    return CompressionModel(languages, tuple(letters_only("\n".join(sorted(texts[x]))).encode("utf-8", "replace")
                                             for x in languages))


def classify(text: Column, model: CompressionModel) -> Column:
    """A struct (lang_pred, score, margin, rejected) for each text.

    `margin` is the share of bytes the runner-up needs beyond the best language, `score` maps
    it to 0..1 (0.5 at the rejection limit).
    """

    @F.pandas_udf("lang_pred string, score double, margin double, rejected boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = []
        for sample in model.samples:
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False,
                                                     write_checksum=False, write_dict_id=False))
        letter = regex.compile(r"\p{L}")

        def judge(value: str | None) -> tuple[str, float, float, bool]:
            if value is None or not encoders or not letter.search(value):
                return UNDETERMINED, 0.0, 0.0, True
            value = letters_only(value)
            blocks = [value[i:i + BLOCK_CHARS].encode("utf-8", "replace")
                      for i in range(0, len(value), BLOCK_CHARS)]
            sizes = [sum(len(e.compress(b)) for b in blocks) for e in encoders]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            others = [s for i, s in enumerate(sizes) if i != best]
            rival = min(others) if others else sum(map(len, blocks)) + sizes[best]
            margin = (rival - sizes[best]) / sizes[best]
            return model.languages[best], margin / (margin + MIN_MARGIN), margin, margin < MIN_MARGIN

        for texts in batches:
            yield pd.DataFrame([judge(x) for x in texts], columns=["lang_pred", "score", "margin", "rejected"])

    return encode(text)


def is_held_out(key: Column) -> Column:
    """A fixed quarter of the rows, chosen by key, that no model learns from."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document from the languages of the rows not held out."""
    docs = documents(spark, source_dir)
    model = learn(docs.where(~is_held_out(F.col("doc_id"))))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        classify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def keep_identified(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """The documents whose language can be told, with their columns unchanged."""
    verdict = docs.withColumn("_found", classify(F.col("text"), model))
    return verdict.where(~F.col("_found.rejected")).select(*[F.col(f"`{c}`") for c in docs.columns])
