"""Park factors pulled out of the data array embedded in a leaderboard web page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The page embeds its table as a script statement `var data = [...]`. The JSON parser reads one value and
# leaves the rest of the page alone, so it finds the array's end, whatever follows or stands in its texts.
DATA_ARRAY_PATTERN = r"(?s)\bvar\s+data\s*=\s*(\[.*)"
# Keys of per-year values inside one array element.
YEAR_KEY_PATTERN = r"^metric_value_([0-9]+)$"
# A string value is used only when it holds a plain integer.
INTEGER_TEXT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def latest_data_array(park_pages: DataFrame) -> DataFrame:
    """The JSON data array of the latest page that carries one (a single-row DataFrame).

    Pages without the script (error pages) or with an unparsable array are skipped.
    """
    arrays = (park_pages
              .select("fetched_at", "page_id",
                      F.regexp_extract("html", DATA_ARRAY_PATTERN, 1).alias("arr"))
              .where(F.col("arr") != "")
              .withColumn("v", F.expr("try_parse_json(arr)"))
              .where(F.col("v").isNotNull() & (F.expr("schema_of_variant(v)").startswith("ARRAY"))))
    return arrays.agg(F.max_by(F.struct("v"), F.struct("fetched_at", "page_id")).alias("latest")) \
        .select(F.col("latest.v").alias("v")).where(F.col("v").isNotNull())


def park_factors(park_pages: DataFrame) -> DataFrame:
    """One row per (venue_id, year) with an integer park factor given as a JSON string.

    Values given as numbers, nulls or non-integer strings yield no row; a venue listed twice
    keeps its first listing.
    """
    elements = latest_data_array(park_pages).select(
        F.posexplode(F.expr("cast(v as array<variant>)")).alias("pos", "e"))
    elements = elements.select("pos", F.expr("try_cast(e as map<string, variant>)").alias("m")) \
        .where(F.col("m").isNotNull())
    entries = elements.select(
        "pos",
        F.expr("try_cast(try_variant_get(m['venue_id'], '$', 'string') as bigint)").alias("venue_id"),
        F.explode("m").alias("k", "val"))
    entries = entries.where(F.col("venue_id").isNotNull() & F.col("k").rlike(YEAR_KEY_PATTERN))
    entries = entries.select(
        "pos", "venue_id",
        F.regexp_extract("k", YEAR_KEY_PATTERN, 1).cast("int").alias("year"),
        F.expr("schema_of_variant(val)").alias("_type"),
        F.expr("try_variant_get(val, '$', 'string')").alias("_text"))
    values = entries.where((F.col("_type") == "STRING") & F.col("_text").rlike(INTEGER_TEXT_PATTERN)) \
        .withColumn("park_factor", F.expr("try_cast(trim(_text) as int)")) \
        .where(F.col("park_factor").isNotNull())
    w = Window.partitionBy("venue_id", "year").orderBy("pos")
    return (values.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select("venue_id", "year", "park_factor"))
