"""One page per batter: seasons, every game played and every pitcher faced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.plans.enrich import enriched_table
from streakline.sources import derived_table

# Stored pages are spread over so many folders; a reader of one batter opens one folder.
PAGE_FOLDERS = 64


def page_rows(enhanced: DataFrame) -> DataFrame:
    """The pages of all batters of the enriched at-bats.

    A game's date and opponent are those of the batter's first at-bat in it. At-bats are first summed by game and
    pitcher; a batter's lists then hold a career at most.
    """
    order = F.struct("game_date", "game_pk", "home", "at_bat")
    meetings = enhanced.groupBy("batter", "game_pk", "home", "pitcher").agg(
        F.count(F.lit(1)).alias("pa"), F.count(F.when(F.col("h"), 1)).alias("hits"),
        F.min(F.struct("at_bat", "game_date", "opponent")).alias("first"),
        F.max(F.struct(order.alias("order"), "name", "bats", "team", "opp_sp_name")).alias("last"))
    totals = [F.sum("pa").alias("pa"), F.sum("hits").alias("hits")]
    pitchers = meetings.groupBy("batter", "pitcher").agg(*totals, F.max("last").alias("last")).groupBy("batter").agg(
        F.max("last").alias("last"),
        F.sort_array(F.collect_list(F.struct((-F.col("pa")).alias("rank"), "pitcher", F.col("last.opp_sp_name").alias("name"), "pa", "hits")))
        .alias("faced"))
    games = meetings.groupBy("batter", "game_pk", "home").agg(*totals, F.min("first").alias("first")).groupBy("batter").agg(
        F.sort_array(F.collect_list(F.struct("first.game_date", "game_pk", "home", "first.opponent", "pa", "hits")), asc=False).alias("games"))

    def season(year):
        own = F.filter("games", lambda g: F.year(g["game_date"]) == year)

        def total(c: str):
            return F.aggregate(own, F.lit(0).cast("long"), lambda n, g: n + g[c])
        return F.struct(year.alias("season"), F.size(own).cast("long").alias("games"),
                        F.size(F.filter(own, lambda g: g["hits"] > 0)).cast("long").alias("hit_games"),
                        total("pa").alias("pa"), total("hits").alias("hits"))
    years = F.array_sort(F.array_distinct(F.transform("games", lambda g: F.year(g["game_date"]))))
    return pitchers.join(games, "batter").select(
        "batter", "last.name", "last.bats", "last.team", F.transform(years, season).alias("seasons"), "games",
        F.transform("faced", lambda p: F.struct(p["pitcher"].alias("pitcher"), p["name"].alias("name"), p["pa"].alias("pa"),
                                                p["hits"].alias("hits"))).alias("pitchers"))


def _folder(batter):
    return F.pmod(F.xxhash64(batter.cast("long")), F.lit(PAGE_FOLDERS)).cast("int")


def player_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored pages, written first if the sources are new."""
    return _stored_pages(spark, source_dir).drop("folder")


def player_page(spark: SparkSession, source_dir: str, batter: int) -> DataFrame:
    """One batter's page. Only the batter's folder is opened, and there only row groups that may hold the batter."""
    folder = spark.range(1).select(_folder(F.lit(batter))).first()[0]
    return _stored_pages(spark, source_dir).where((F.col("folder") == folder) & (F.col("batter") == batter)).drop("folder")


def _stored_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    def build() -> DataFrame:
        pages = page_rows(enriched_table(spark, source_dir)).withColumn("folder", _folder(F.col("batter")))
        return pages.repartition("folder").sortWithinPartitions("folder", "batter")
    return derived_table(spark, source_dir, "player_pages", build, ("folder",))
