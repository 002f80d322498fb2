"""Calendar lookups: month bounds, season bounds and the past season refreshed on Mondays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.functions import season_end, season_start, utc_date, utc_midnight
from streakline.plans.refresh import refresh_at_bats
from streakline.sources import read_raw

# The feed is pulled in windows of at most this many days.
PULL_WINDOW_DAYS = 22


def month_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last day of every month with games, and the first day as a midnight timestamp."""
    months = (read_raw(spark, source_dir, "pa_feed").select(
        F.year("game_date").alias("year"), F.month("game_date").alias("month")).distinct())
    start = F.make_date("year", "month", F.lit(1))
    return months.select("year", "month", start.alias("month_start"),
                         F.last_day(start).alias("month_end"),
                         utc_midnight(start).alias("month_start_ts"))


def season_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: first and last game date and the number of distinct game dates."""
    return (refresh_at_bats(spark, source_dir).groupBy(F.year("game_date").alias("season"))
            .agg(F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
                 F.count_distinct("game_date").alias("game_dates")))


def backfill_year_of(day) -> F.Column:
    """The past season refreshed on a Monday: year - (ISO week mod 7) - 1."""
    return (F.year(day) - F.weekofyear(day) % 7 - 1).cast("int")


def is_monday(day) -> F.Column:
    return F.dayofweek(day) == 2


def backfill_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each Monday game date, the past season the scheduled refresh also rebuilds."""
    days = read_raw(spark, source_dir, "pa_feed").select("game_date").distinct()
    return days.where(is_monday(F.col("game_date"))).select(
        "game_date", backfill_year_of(F.col("game_date")).alias("backfill_year"))


def pull_windows_of(feed: DataFrame, days: int = PULL_WINDOW_DAYS) -> DataFrame:
    """Per season of the feed: consecutive windows of `days` days (inclusive) covering the
    season from opening day to the earlier of its last day and the day before the latest
    pull, the last window clipped. One row per (season, window)."""
    seasons = feed.groupBy(F.col("game_year").alias("season")).agg(
        utc_date(F.max("fetched_at")).alias("_pulled"))
    span = seasons.select(
        "season", season_start("season").alias("_start"),
        F.least(season_end("season"), F.date_sub("_pulled", 1)).alias("_end"))
    starts = span.where(F.col("_start") <= F.col("_end")).select(
        "season", "_end", F.posexplode(F.sequence("_start", "_end", F.expr(f"INTERVAL {days} DAYS"))).alias("i", "start_date"))
    return starts.select(
        "season", (F.col("i") + 1).cast("int").alias("window"), "start_date",
        F.least(F.col("_end"), F.date_add("start_date", days - 1)).alias("end_date"))


def pull_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 22-day pull windows the feed job requests for every season present in the feed."""
    return pull_windows_of(read_raw(spark, source_dir, "pa_feed"))
