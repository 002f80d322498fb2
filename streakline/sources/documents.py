"""Roster and schedule JSON documents flattened into rows.

Each (circuit, season) is pulled repeatedly; only the latest pull is current. Documents are
parsed with a declared schema (`from_json`), the nested arrays are exploded with their
position so "first in document order" stays well defined, and duplicates across documents
are resolved by a window on the row key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streakline.schemas import PEOPLE_BODY, SCHEDULE_BODY


def latest_documents(docs: DataFrame) -> DataFrame:
    """Keep, per (circuit_id, season), the document with the latest fetched_at."""
    w = Window.partitionBy("circuit_id", "season")
    return (docs.withColumn("_latest", F.max("fetched_at").over(w))
            .where(F.col("fetched_at") == F.col("_latest"))
            .drop("_latest"))


def _first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Entry of the later-fetched document, then the first in document order, per key."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("doc_id"), F.col("_pos"))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def people_roster(people_docs: DataFrame) -> DataFrame:
    """One row per (season, person id) of the latest roster documents.

    Columns: season, id, full_name (as given, blanks kept), active, position, bats, throws.
    """
    docs = latest_documents(people_docs).select(
        "doc_id", "season", "fetched_at", F.from_json("body", PEOPLE_BODY).alias("b"))
    people = docs.select("doc_id", "season", "fetched_at",
                         F.posexplode(F.col("b.people")).alias("_pos", "p"))
    people = people.where(F.col("p.id").isNotNull()).withColumn("_id", F.col("p.id"))
    people = _first_per_key(people, ["season", "_id"])
    return people.select(
        F.col("season").cast("int").alias("season"),
        F.col("p.id").alias("id"),
        F.col("p.fullName").alias("full_name"),
        F.col("p.active").alias("active"),
        F.col("p.primaryPosition.abbreviation").alias("position"),
        F.col("p.batSide.code").alias("bats"),
        F.col("p.pitchHand.code").alias("throws"),
    )


def game_venues(schedule_docs: DataFrame) -> DataFrame:
    """One row per scheduled game of the latest schedule documents, with its venue.

    Columns: season, game_pk, game_date, venue_id, state. Postponed games are included;
    a game listed twice keeps its first listing (latest document, then document order).
    """
    docs = latest_documents(schedule_docs).select(
        "doc_id", "season", "fetched_at", F.from_json("body", SCHEDULE_BODY).alias("b"))
    dates = docs.select("doc_id", "season", "fetched_at",
                        F.posexplode(F.col("b.dates")).alias("_dpos", "d"))
    games = dates.select("doc_id", "season", "fetched_at", "_dpos",
                         F.col("d.date").alias("_date"),
                         F.posexplode(F.col("d.games")).alias("_gpos", "g"))
    games = (games.where(F.col("g.gamePk").isNotNull())
             .withColumn("_pos", F.struct("_dpos", "_gpos"))
             .withColumn("game_pk", F.col("g.gamePk")))
    games = _first_per_key(games, ["season", "game_pk"])
    return games.select(
        F.col("season").cast("int").alias("season"),
        "game_pk",
        F.to_date(F.col("_date")).alias("game_date"),
        F.col("g.venue.id").alias("venue_id"),
        F.col("g.status.detailedState").alias("state"),
    )
