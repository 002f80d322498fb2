"""Load the raw feeds into the typed at-bat, player and game tables.

The at-bat table holds, per game, the rows of its newest pull (a later pull replaces the whole
game); rows with a missing or unknown final event are quarantined with a reason. The player
table joins the latest roster documents with the sprint-speed leaderboard. The game table
takes teams and starting pitchers from the at-bats and the park factor from the schedule
documents' venues and the leaderboard page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.functions import event_code, is_home_half, month_number
from streakline.schemas import AT_BAT_COLUMNS
from streakline.sources import derived_table, read_raw
from streakline.sources.documents import game_venues, people_roster
from streakline.sources.pages import park_factors


def with_event_check(feed: DataFrame) -> DataFrame:
    """Add event_code and the quarantine reason ('null', 'unknown' or null when loadable)."""
    return (feed.withColumn("event_code", event_code("events"))
            .withColumn("reason", F.when(F.col("events").isNull(), F.lit("null"))
                        .when(F.col("event_code").isNull(), F.lit("unknown"))))


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Every feed row whose final event is missing or unknown, repeats included."""
    return (with_event_check(feed).where(F.col("reason").isNotNull())
            .select("game_pk", "at_bat_number", "fetched_at", "events", "reason"))


def typed_at_bats(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project loadable feed rows onto the at-bat table columns (plus `extra` feed columns)."""
    return rows.select(
        *extra,
        "game_pk",
        F.col("at_bat_number").alias("at_bat"),
        "game_date", "batter", "pitcher",
        F.col("estimated_ba_using_speedangle").alias("xba"),
        is_home_half("inning_topbot").alias("home"),
        F.coalesce(F.col("stand") == "R", F.lit(False)).alias("rhb"),
        F.coalesce(F.col("p_throws") == "R", F.lit(False)).alias("rhp"),
        "event_code", "away_team", "home_team",
    )


def current_at_bats(feed: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Loadable rows of each game's newest pull, once per (game_pk, at_bat_number).

    `group_cols` adds columns (e.g. a batch date) inside which "newest" is decided. The
    window is partitioned by game_pk, which also leaves the result clustered by game for the
    game-level steps that follow.
    """
    rows = with_event_check(feed).where(F.col("reason").isNull())
    w = Window.partitionBy("game_pk", *group_cols)
    rows = (rows.withColumn("_newest", F.max("fetched_at").over(w))
            .where(F.col("fetched_at") == F.col("_newest"))
            .dropDuplicates(["game_pk", *group_cols, "at_bat_number"]))
    return rows


def at_bats_from_feed(feed: DataFrame) -> DataFrame:
    """The at-bat table built from a feed DataFrame."""
    return typed_at_bats(current_at_bats(feed)).select(*AT_BAT_COLUMNS)


def refresh_at_bats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current at-bats of the whole feed: one row per (game_pk, at_bat)."""
    return at_bats_from_feed(read_raw(spark, source_dir, "pa_feed"))


def unknown_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation report: every feed row with a null or unknown final event, and why."""
    return quarantined_rows(read_raw(spark, source_dir, "pa_feed"))


# ---------------------------------------------------------------- players

def speed_rows(sprint_speed: DataFrame) -> DataFrame:
    """Sprint-speed leaderboard rows, once per (season, player_id), renamed to table names."""
    return (sprint_speed.dropDuplicates(["season", "player_id"])
            .select(F.col("season").alias("year"), "player_id", "hp_to_1b",
                    F.col("sprint_speed").alias("speed")))


def sprint_speed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return speed_rows(read_raw(spark, source_dir, "sprint_speed"))


def player_table(people_docs: DataFrame, sprint_speed: DataFrame) -> DataFrame:
    """Roster entries fully outer-joined with sprint-speed rows on (season, player)."""
    roster = people_roster(people_docs).select(
        F.col("season").alias("year"), F.col("id").alias("player_id"),
        F.col("full_name").alias("name"), "bats", "throws")
    return (roster.join(speed_rows(sprint_speed), ["year", "player_id"], "full")
            .select("year", "player_id", "name", "bats", "throws", "hp_to_1b", "speed"))


def refresh_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_table(read_raw(spark, source_dir, "people_docs"),
                        read_raw(spark, source_dir, "sprint_speed"))


def people_roster_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return people_roster(read_raw(spark, source_dir, "people_docs"))


def game_venues_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_venues(read_raw(spark, source_dir, "schedule_docs"))


def park_factors_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return park_factors(read_raw(spark, source_dir, "park_pages"))


# ---------------------------------------------------------------- games

def starters(at_bats: DataFrame) -> DataFrame:
    """Per game: the first pitcher each batting side faced, pivoted to one row per game.

    home_starter pitched to the away batters (home false); away_starter to the home batters.
    """
    return at_bats.groupBy("game_pk").agg(
        F.min_by("pitcher", F.when(~F.col("home"), F.col("at_bat"))).alias("home_starter"),
        F.min_by("pitcher", F.when(F.col("home"), F.col("at_bat"))).alias("away_starter"),
    ).select("game_pk", "away_starter", "home_starter")


def game_park_factors(games: DataFrame, schedule_docs: DataFrame, park_pages: DataFrame) -> DataFrame:
    """Attach the park factor of each game's venue in the game's season (null when unknown)."""
    venues = game_venues(schedule_docs).select("season", "game_pk", "venue_id")
    factors = park_factors(park_pages)
    return (games.withColumn("season", F.year("game_date"))
            .join(venues, ["season", "game_pk"], "left")
            .join(factors.withColumnRenamed("year", "season"), ["venue_id", "season"], "left")
            .drop("venue_id", "season"))


def game_table(at_bats: DataFrame, schedule_docs: DataFrame, park_pages: DataFrame) -> DataFrame:
    """One row per game of the at-bats: date and teams (from the lowest at_bat), starters, park factor."""
    games = at_bats.groupBy("game_pk").agg(
        F.min_by(F.struct("game_date", "away_team", "home_team"), F.col("at_bat")).alias("g"),
        F.min_by("pitcher", F.when(F.col("home"), F.col("at_bat"))).alias("away_starter"),
        F.min_by("pitcher", F.when(~F.col("home"), F.col("at_bat"))).alias("home_starter"),
    ).select("game_pk", "g.game_date", "g.away_team", "g.home_team", "away_starter", "home_starter")
    games = game_park_factors(games, schedule_docs, park_pages)
    return games.select("game_pk", "game_date", "away_team", "home_team", "away_starter",
                        "home_starter", F.col("park_factor").cast("int").alias("park_factor"))


def refresh_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_table(refresh_at_bats(spark, source_dir),
                      read_raw(spark, source_dir, "schedule_docs"),
                      read_raw(spark, source_dir, "park_pages"))


def starting_pitchers(spark: SparkSession, source_dir: str) -> DataFrame:
    return starters(refresh_at_bats(spark, source_dir))


def at_bats_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored at-bats with their game's date, one partition for each month of it."""
    game_date = F.min_by("game_date", "at_bat").over(Window.partitionBy("game_pk"))

    def build() -> DataFrame:
        rows = refresh_at_bats(spark, source_dir).withColumn("played_on", game_date)
        return rows.withColumn("month", month_number("played_on")).hint("rebalance", "month")
    return derived_table(spark, source_dir, "at_bats_by_month", build, ("month",))


def since_scan(spark: SparkSession, source_dir: str, from_date: str = "2023-01-01") -> DataFrame:
    """At-bats of the games played on or after `from_date`, from the partitions of these months only."""
    day = F.lit(from_date).cast("date")
    first_month = int(from_date[:4]) * 100 + int(from_date[5:7])
    return at_bats_by_month(spark, source_dir).where((F.col("month") >= first_month) & (F.col("played_on") >= day)).select(*AT_BAT_COLUMNS)
