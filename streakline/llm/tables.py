"""Reads of the corpus tables and small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{source_dir}/documents.parquet")


def labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(f"{source_dir}/labels.parquet")


def with_value(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Stored `rows` joined with their row of `values`, which has each key once.

    A key that holds more than a thousandth of all rows would make one task too large. There are fewer
    than a thousand such keys, so their values are broadcast, and only the other rows are shuffled.
    """
    share = rows.count() // 1000
    frequent = values.join(rows.groupBy(key).count().where(F.col("count") > share + 1).select(key), key, "left_semi")
    return rows.join(F.broadcast(frequent), key).unionByName(
        rows.join(F.broadcast(frequent.select(key)), key, "left_anti").join(values, key))
