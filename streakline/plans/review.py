"""Reviews of the picks: the track record of past slates, and the season's board of scored dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.plans.enrich import enriched_table
from streakline.plans.features import build_model_input
from streakline.plans.model import (
    CLASSIFIERS, fit_classifier, is_picked, rank_by_probability, report_grid, score_day, score_past_dates, score_rows, split_dates,
)
from streakline.plans.slate import slate_date_value, slate_feature_rows, slates
from streakline.session import materialize
from streakline.sources import read_raw


def with_outcomes(slate: DataFrame, enhanced: DataFrame) -> DataFrame:
    """Slate rows with what the batter did: plate appearances, hits, and whether the expected starter started.

    A batter who never batted in a game has 0 of both; a game without at-bats leaves them null.
    """
    did = enhanced.groupBy("game_pk", "batter").agg(F.count("*").alias("pa"), F.count(F.when(F.col("h"), 1)).alias("hits"))
    sides = enhanced.groupBy("game_pk", "home").agg(F.max("opp_sp").alias("_starter"))
    played = enhanced.select("game_pk", F.lit(0).cast("long").alias("_none")).distinct()
    return (slate.join(did, ["game_pk", "batter"], "left").join(sides, ["game_pk", "home"], "left").join(played, "game_pk", "left")
            .withColumns({"pa": F.coalesce("pa", "_none"), "hits": F.coalesce("hits", "_none"),
                          "sp_started": F.col("opp_sp") == F.col("_starter")}))


def settle_slates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every slate day scored as it stood that morning, set against what happened.

    The model is trained on games before the first slate day. All days' features come from one pass.
    """
    enhanced = enriched_table(spark, source_dir)
    feats = materialize(slate_feature_rows(slates(spark, source_dir), enhanced), "slate-features")
    first = slate_date_value(read_raw(spark, source_dir, "slate_units"), F.min)
    rows = build_model_input(spark, source_dir).where(F.col("game_date") < F.lit(first))
    model = None if feats.isEmpty() else fit_classifier(rows, split_dates(rows), CLASSIFIERS["log_reg"])
    return with_outcomes(rank_by_probability(score_rows(model, feats)), enhanced).select(
        F.col("game_date").alias("slate_date"), "game_pk", "batter", "p", "rank", is_picked().alias("picked"), "pa", "hits", "sp_started")


def season_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the date picker shows: today's scored slate and all earlier dates of the season, as report grids."""
    day = slate_date_value(read_raw(spark, source_dir, "slate_units"))
    enhanced = enriched_table(spark, source_dir)
    past = enhanced.where((F.col("game_date") < F.lit(day)) & (F.year("game_date") == F.year(F.lit(day))))
    scored = materialize(
        score_past_dates(spark, source_dir, past).withColumn("game_time", F.lit(None).cast("timestamp")).unionByName(
            score_day(spark, source_dir, enhanced).withColumn("h", F.lit(None).cast("long"))), "season-board")
    today = scored.where(F.col("game_date") == F.lit(day))
    shown = past.agg(F.max("game_date")).first()[0] if today.isEmpty() else day
    return report_grid(scored, ("game_date", "home", "rank", "h")).select(
        "game_date", "game_pk", "home", "batter", "batter_name", "p", "rank", "h_pct", "h", "game", "time_text", "lineup_text",
        "opposing_starter", F.coalesce(F.col("game_date") == F.lit(shown), F.lit(False)).alias("opens"))
