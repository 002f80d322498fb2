"""Stored tables and the refresh jobs that maintain them.

Tables live below a store folder as partitioned Parquet: `at_bats` (keyed by game_pk, at_bat; one
partition a month, as a daily pull touches few days), `games` (game_pk, by season), `players` (year, player_id, by year) and `quarantine_at_bats` (feed rows
with a missing or unknown event, and why). A refresh replaces every stored row of each
incoming game (players: each refreshed season as a whole) and reports rows deleted and added.
Every step is idempotent, so a stopped run is simply started again.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.constants import FIRST_SEASON
from streakline.functions import month_number, season_end, season_start, utc_date, utc_midnight
from streakline.operators.replace import (
    RefreshCounts, overwrite_table, read_stored, replace_by_key, replace_partitions,
)
from streakline.plans.enrich import enhance, enhanced_at_bats, hp_coefficients, load_games, load_players
from streakline.plans.refresh import (
    at_bats_from_feed, current_at_bats, game_table, player_table, quarantined_rows,
    since_scan, with_event_check,
)
from streakline.schemas import (
    AT_BAT_COLUMNS, AT_BATS, ENHANCED_COLUMNS, GAME_COLUMNS, GAMES, PLAYER_COLUMNS, PLAYERS,
)
from streakline.session import materialize, work_dir
from streakline.sources import read_raw


def store_root(spark: SparkSession, source_dir: str, name: str) -> str:
    """A store folder for tables built from `source_dir`, below the shared work folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/store/{digest}/{name}"


def _with_season(df: DataFrame) -> DataFrame:
    return df.withColumn("season", F.year("game_date"))


# ---------------------------------------------------------------- refresh jobs

def refresh_at_bats_store(feed: DataFrame, store: str) -> tuple[RefreshCounts, int]:
    """Quarantine bad rows, then replace every stored row of each incoming game.

    Returns the at-bat counts and the number of quarantined rows (repeats included).
    """
    # Quarantined rows accumulate per fetch date; a rerun rewrites the same dates.
    bad = materialize(quarantined_rows(feed).withColumn("fetch_date", utc_date("fetched_at")), "quarantined")
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fetch_date").parquet(f"{store}/quarantine_at_bats")
    incoming = at_bats_from_feed(feed).withColumn("month", month_number("game_date"))
    counts = replace_by_key(incoming, f"{store}/at_bats", ["game_pk"], "month", "at_bats", ["game_date", "game_pk", "at_bat"])
    return counts, bad.count()


def refresh_games_store(at_bats: DataFrame, schedule_docs: DataFrame, park_pages: DataFrame,
                        store: str) -> RefreshCounts:
    games = _with_season(game_table(at_bats, schedule_docs, park_pages))
    return replace_by_key(games, f"{store}/games", ["game_pk"], "season", "games")


def refresh_players_store(people_docs: DataFrame, sprint_speed: DataFrame, seasons: list[int],
                          store: str) -> RefreshCounts:
    players = player_table(people_docs, sprint_speed).where(F.col("year").isin(seasons))
    return replace_partitions(players, f"{store}/players", "year", seasons, "players")


def write_refresh_log(spark: SparkSession, store: str, run: str, counts: list[RefreshCounts],
                      quarantined: int | None = None) -> None:
    """Report rows deleted and added per table (and quarantined rows) for one run.

    One folder per run label, overwritten when the same run is repeated.
    """
    rows = [(c.table, c.deleted, c.added) for c in counts]
    if quarantined is not None:
        rows.append(("quarantine_at_bats", 0, quarantined))
    spark.createDataFrame(rows, "table string, deleted long, added long") \
        .coalesce(1).write.mode("overwrite").parquet(f"{store}/refresh_log/run={run}")


STORED_SCHEMAS = {"at_bats": AT_BATS, "games": GAMES, "players": PLAYERS}


def stored_table(spark: SparkSession, store: str, name: str, columns: list[str], seasons: list[int] | None = None) -> DataFrame:
    """A stored table's columns; an empty frame of the table's schema when nothing was stored.

    With `seasons`, only the months of these years are read of the at-bats.
    """
    df = read_stored(spark, f"{store}/{name}")
    if df is not None and seasons:
        df = df.where(F.col("month").isin([100 * year + month for year in seasons for month in range(1, 13)]))
    if df is None:
        return spark.createDataFrame([], STORED_SCHEMAS[name]).select(*columns)
    return df.select(*columns)


def refresh_at_bats_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the at-bat refresh over the whole feed into the store; return the stored table."""
    store = store_root(spark, source_dir, "refresh")
    counts, quarantined = refresh_at_bats_store(read_raw(spark, source_dir, "pa_feed"), store)
    write_refresh_log(spark, store, "at_bats", [counts], quarantined)
    return stored_table(spark, store, "at_bats", AT_BAT_COLUMNS)


def refresh_players_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every season found in the roster or speed sources; return the stored table."""
    store = store_root(spark, source_dir, "refresh")
    people, speed = read_raw(spark, source_dir, "people_docs"), read_raw(spark, source_dir, "sprint_speed")
    seasons = sorted(r[0] for r in people.select("season").union(speed.select("season")).distinct().collect())
    write_refresh_log(spark, store, "players", [refresh_players_store(people, speed, seasons, store)])
    return stored_table(spark, store, "players", PLAYER_COLUMNS)


def refresh_games_table(spark: SparkSession, source_dir: str) -> DataFrame:
    store = store_root(spark, source_dir, "refresh")
    at_bats = at_bats_from_feed(read_raw(spark, source_dir, "pa_feed"))
    counts = refresh_games_store(at_bats, read_raw(spark, source_dir, "schedule_docs"),
                                 read_raw(spark, source_dir, "park_pages"), store)
    write_refresh_log(spark, store, "games", [counts])
    return stored_table(spark, store, "games", GAME_COLUMNS)


def write_enriched(enhanced: DataFrame, path: str) -> DataFrame:
    """Write enriched at-bats by season, in the order of their games, and return the stored copy."""
    df = _with_season(enhanced)
    (df.hint("rebalance", "season").sortWithinPartitions("game_date", "game_pk", "home", "at_bat")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("season").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*ENHANCED_COLUMNS)


def enhance_at_bats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched at-bat table and return it."""
    return write_enriched(enhanced_at_bats(spark, source_dir), f"{store_root(spark, source_dir, 'refresh')}/enhanced_at_bats")


def enhance_since(spark: SparkSession, source_dir: str, from_date: str = "2023-01-01") -> DataFrame:
    """Write and return the enriched at-bats of the games played on or after `from_date` only.

    Medians behind the in-play flag are those of the selected at-bats; missing home-to-first
    times are filled with the fit over the players of all years.
    """
    at_bats = since_scan(spark, source_dir, from_date)
    players = materialize(load_players(spark, source_dir), "players")
    recent = players.where(F.col("year") >= int(from_date[:4]))
    return write_enriched(enhance(at_bats, load_games(spark, source_dir, at_bats), recent, hp_coefficients(players)),
                          f"{store_root(spark, source_dir, f'since-{from_date}')}/enhanced_at_bats")


# ---------------------------------------------------------------- scheduled refresh

def refreshed_seasons(as_of: str) -> list[int]:
    """The current season, plus on Mondays the past season year - (ISO week mod 7) - 1."""
    day = date.fromisoformat(as_of)
    seasons = [day.year]
    if day.weekday() == 0:
        seasons.append(day.year - day.isocalendar().week % 7 - 1)
    return seasons


def known_before(feed: DataFrame, as_of) -> DataFrame:
    """Feed rows fetched before `as_of` 00:00 UTC of games on earlier dates."""
    day = F.lit(as_of).cast("date")
    return feed.where((F.col("fetched_at") < utc_midnight(day)) & (F.col("game_date") < day))


def feed_known_before(feed: DataFrame, as_of: str, seasons: list[int]) -> DataFrame:
    """Feed rows fetched before `as_of` 00:00 UTC whose game date lies in a refreshed season's
    window (opening day to the earlier of 6 October and the day before `as_of`)."""
    d = F.lit(as_of).cast("date")
    y = F.year("game_date")
    # Plain date bounds first, so the scan can skip row groups outside the refreshed seasons.
    lo, hi = f"{min(seasons)}-01-01", f"{max(seasons)}-12-31"
    feed = feed.where(F.col("game_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return feed.where((F.col("fetched_at") < utc_midnight(d)) & y.isin(seasons)
                      & (F.col("game_date") >= season_start(y))
                      & (F.col("game_date") <= F.least(season_end(y), F.date_sub(d, 1))))


def run_daily_refresh(spark: SparkSession, source_dir: str, store: str, as_of: str) -> list[RefreshCounts]:
    """Refresh at-bats, games and players of the seasons due on `as_of` into `store`."""
    seasons = refreshed_seasons(as_of)
    feed = feed_known_before(read_raw(spark, source_dir, "pa_feed"), as_of, seasons)
    ab_counts, quarantined = refresh_at_bats_store(feed, store)
    current = stored_table(spark, store, "at_bats", AT_BAT_COLUMNS, seasons)
    incoming_games = at_bats_from_feed(feed).select("game_pk").distinct()
    games_counts = refresh_games_store(current.join(incoming_games, "game_pk", "left_semi"),
                                       read_raw(spark, source_dir, "schedule_docs"),
                                       read_raw(spark, source_dir, "park_pages"), store)
    players_counts = refresh_players_store(read_raw(spark, source_dir, "people_docs"),
                                           read_raw(spark, source_dir, "sprint_speed"), seasons, store)
    counts = [ab_counts, games_counts, players_counts]
    write_refresh_log(spark, store, f"daily-{as_of}", counts, quarantined)
    return counts


def daily_refresh(spark: SparkSession, source_dir: str, as_of: str = "2024-09-16") -> DataFrame:
    """The scheduled refresh as of a Monday: the stored at-bats of the refreshed seasons."""
    store = store_root(spark, source_dir, f"daily-{as_of}")
    run_daily_refresh(spark, source_dir, store, as_of)
    return stored_table(spark, store, "at_bats", AT_BAT_COLUMNS, refreshed_seasons(as_of))


def rebuild_store(spark: SparkSession, source_dir: str, store: str, feed: DataFrame, first: int = FIRST_SEASON,
                  last: int = 2024) -> None:
    """Full reset of the three tables for all seasons from `first` to `last`, which are written in parallel."""
    at_bats = at_bats_from_feed(feed).withColumn("month", month_number("game_date"))
    overwrite_table(at_bats.where(F.year("game_date").between(first, last)), f"{store}/at_bats", "month")
    stored_ab = stored_table(spark, store, "at_bats", AT_BAT_COLUMNS)
    games = _with_season(game_table(stored_ab, read_raw(spark, source_dir, "schedule_docs"),
                                    read_raw(spark, source_dir, "park_pages")))
    overwrite_table(games, f"{store}/games", "season")
    players = player_table(read_raw(spark, source_dir, "people_docs"), read_raw(spark, source_dir, "sprint_speed"))
    overwrite_table(players.where(F.col("year").between(first, last)), f"{store}/players", "year")


def rebuild_all_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored tables from the whole feed; return their row counts per season."""
    store = store_root(spark, source_dir, "rebuild")
    rebuild_store(spark, source_dir, store, read_raw(spark, source_dir, "pa_feed"))
    counts = (spark.read.parquet(f"{store}/at_bats").groupBy(F.expr("month div 100").alias("season")).agg(F.count(F.lit(1)).alias("at_bats"))
              .join(spark.read.parquet(f"{store}/games").groupBy("season").agg(F.count(F.lit(1)).alias("games")),
                    "season", "full")
              .join(spark.read.parquet(f"{store}/players").groupBy(F.col("year").alias("season"))
                    .agg(F.count(F.lit(1)).alias("players")), "season", "full"))
    return counts.select(F.col("season").cast("int"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                       for c in ["at_bats", "games", "players"]])


# ---------------------------------------------------------------- replayed daily batches

def refresh_replay(feed: DataFrame) -> DataFrame:
    """Per UTC fetch date, as if each day's pulls were applied in order to an empty table:
    stored rows deleted, rows added and rows quarantined.

    A batch replaces whole games, so the rows a batch deletes for a game are the rows the
    game kept in its previous batch: one window per game over its batches, no replay loop.
    """
    checked = with_event_check(feed).withColumn("batch_date", utc_date("fetched_at"))
    quarantined = (checked.where(F.col("reason").isNotNull()).groupBy("batch_date")
                   .agg(F.count(F.lit(1)).alias("quarantined")))
    kept = current_at_bats(feed.withColumn("batch_date", utc_date("fetched_at")), group_cols=("batch_date",))
    per_game = kept.groupBy("batch_date", "game_pk").agg(F.count(F.lit(1)).alias("added"))
    w = Window.partitionBy("game_pk").orderBy("batch_date")
    per_game = per_game.withColumn("deleted", F.coalesce(F.lag("added").over(w), F.lit(0)))
    moved = per_game.groupBy("batch_date").agg(F.sum("deleted").alias("deleted"), F.sum("added").alias("added"))
    dates = checked.select("batch_date").distinct()
    return (dates.join(moved, "batch_date", "left").join(quarantined, "batch_date", "left")
            .select("batch_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in ["deleted", "added", "quarantined"]]))


def refresh_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_replay(read_raw(spark, source_dir, "pa_feed"))


# ---------------------------------------------------------------- export

def json_lines(at_bats: DataFrame) -> DataFrame:
    """One JSON object per at-bat with null fields left out (game_date as yyyy-MM-dd)."""
    body = F.to_json(F.struct(*[F.col(c) for c in AT_BAT_COLUMNS]),
                     {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"})
    return at_bats.select("game_pk", "at_bat", body.alias("json"))


def export_json_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the at-bat table as JSON-lines text files and return the exported lines."""
    lines = json_lines(at_bats_from_feed(read_raw(spark, source_dir, "pa_feed")))
    path = f"{store_root(spark, source_dir, 'export')}/at_bats_jsonl"
    lines.select("json").write.mode("overwrite").text(path)
    return lines
