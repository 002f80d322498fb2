"""How the picks would have fared: by probability cut, season, trailing windows and streak length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.constants import CV_FOLDS, SEED
from streakline.operators.islands import streak_runs
from streakline.operators.validation import cross_validate
from streakline.plans.backtest import daily_results, top_picks
from streakline.plans.enrich import enriched_table
from streakline.plans.features import FEATURES, build_model_input, model_input_by_window
from streakline.plans.model import (
    CLASSIFIERS, LABEL, REG_PARAMS, accuracy_report, backtest_scored, components_needed, fit_classifier, labelled, load_classifier,
    model_path, score_rows, split_dates, train_classifier,
)
from streakline.session import materialize

THRESHOLDS = [0.70, 0.75, 0.80]


# ---------------------------------------------------------------- probability cuts

def outcomes_by_threshold(scored: DataFrame, thresholds: list[float] = THRESHOLDS) -> tuple[DataFrame, DataFrame]:
    """One row per cut, and every streak with its cut.

    `scored` are the rows of the dates to judge (game_date, game_pk, batter, p, h). A date without picks is no
    part of any streak and ends none.
    """
    cuts = scored.sparkSession.createDataFrame([(t,) for t in thresholds], "threshold double")
    # Two rows per date are left, so a copy for each cut is small.
    picks = materialize(top_picks(scored).withColumn("threshold", F.explode(F.array(*map(F.lit, thresholds))))
                        .where("p >= threshold"), "picks-by-threshold")
    days = daily_results(picks, ["threshold"])
    runs = materialize(streak_runs(days, partition=["threshold"]), "streaks-by-threshold")
    per_cut = days.groupBy("threshold").agg(F.count("*").alias("play_days"), F.sum("n_picks").alias("picks"), F.sum("hits").alias("hits"))
    best = runs.groupBy("threshold").agg(F.count("*").alias("streaks"), F.max("length").alias("best_streak"))
    dates = scored.agg(F.count_distinct("game_date").alias("test_dates"))
    counted = cuts.join(F.broadcast(dates)).join(per_cut, "threshold", "left").join(best, "threshold", "left").fillna(0)
    return counted.select("threshold", "test_dates", "play_days", "picks", "hits",
                          F.try_divide("hits", "picks").alias("pick_accuracy"), "streaks", "best_streak"), runs


def pick_outcomes_by_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcomes of the hit model on held-out dates at three cuts. The streaks are written beside the model."""
    rows = build_model_input(spark, source_dir)
    test = rows.join(F.broadcast(split_dates(rows).where("is_test")), "game_date")
    table, runs = outcomes_by_threshold(score_rows(None if rows.isEmpty() else load_classifier(spark, source_dir), test))
    runs.select("threshold", "start_date", "end_date", "length").write.mode("overwrite").parquet(
        model_path(spark, source_dir, "streaks_by_threshold"))
    return table


# ---------------------------------------------------------------- a model for every season

def season_products(rows: DataFrame) -> dict[int, np.ndarray]:
    """Per season, the sums of the products of every two features, with a constant 1 as the first.

    They hold the number of rows, sums and squares, and add up: seasons together have the sum of their
    matrices. One pass gives all of them, 37 x 37 numbers a season.
    """
    size = len(FEATURES) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for season, part in batch.groupby("season"):
                x = np.column_stack([np.ones(len(part)), part[FEATURES].to_numpy(float)])
                yield pd.DataFrame({"season": season, "place": np.arange(size * size), "total": (x.T @ x).ravel()})

    found = rows.select(F.year("game_date").alias("season"), *FEATURES).mapInPandas(
        products, "season int, place int, total double").groupBy("season", "place").agg(F.sum("total").alias("total"))
    out: dict[int, np.ndarray] = {}
    for season, place, total in found.collect():
        out.setdefault(season, np.zeros(size * size))[place] = total
    return {season: out[season].reshape(size, size) for season in sorted(out)}


def components_of(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets that turn features into the components of their z-scores (more than 99% of the variance)."""
    means = products / products[0, 0]
    mean = means[0, 1:]
    covariance = means[1:, 1:] - np.outer(mean, mean)
    # A feature that doesn't vary leaves no more than rounding errors; its z-score is 0.
    varies = np.diag(covariance) > 1e-12 * np.maximum(np.diag(means)[1:], 1e-300)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, np.diag(covariance), 1)), 0)
    values, vectors = np.linalg.eigh(covariance * np.outer(scale, scale))
    values, vectors = np.maximum(values[::-1], 0), vectors[:, ::-1]
    weights = vectors[:, :components_needed((values / max(values.sum(), 1e-300)).tolist())] * scale[:, None]
    return weights, -mean @ weights


def with_components(rows: DataFrame, weights: np.ndarray, offsets: np.ndarray) -> DataFrame:
    """The components of each row as the array `x`, and the label."""

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for features in batches:
            yield pd.Series(list(np.stack(features.to_list()) @ weights + offsets))

    return rows.select(project(F.array(*FEATURES)).alias("x"), F.col("h").cast("double").alias(LABEL))


def walk_forward(rows: DataFrame) -> DataFrame:
    """One row per season whose earlier seasons have both labels: how a model of those seasons alone picks in it."""
    schema = "season int, train_rows long, game_days long, picks long, hit_rate double, pick_accuracy double, best_streak long"
    season = F.year("game_date")
    labels = {r["season"]: r["labels"] for r in rows.groupBy(season.alias("season")).agg(F.collect_set("h").alias("labels")).collect()}
    models, seen = [], set()
    known = np.zeros((len(FEATURES) + 1, len(FEATURES) + 1))
    for year, own in season_products(rows).items():
        if len(seen) == 2:
            weights, offsets = components_of(known)
            fitted = cross_validate(with_components(rows.where(season < year), weights, offsets), REG_PARAMS, CV_FOLDS, SEED)
            # Scaling, components and regression are all linear: one weight for each feature.
            models.append((year, round(known[0, 0]), float(fitted.intercept + offsets @ fitted.coefficients),
                           (weights @ fitted.coefficients).tolist()))
        known = known + own
        seen.update(labels[year])
    if not models:
        return rows.sparkSession.createDataFrame([], schema)
    trained = rows.sparkSession.createDataFrame(models, "season int, train_rows long, intercept double, weights array<double>")
    margin = sum((F.col("weights")[i] * F.col(f) for i, f in enumerate(FEATURES)), F.col("intercept"))
    every = materialize(rows.withColumn("season", season).join(F.broadcast(trained), "season").select(
        "season", "game_date", "game_pk", "batter", (1 / (1 + F.exp(-margin))).alias("p"), "h"), "walk-forward-scores")
    days = materialize(daily_results(top_picks(every)).withColumn("season", season), "walk-forward-days")
    best = streak_runs(days, partition=["season"]).groupBy("season").agg(F.max("length").alias("best_streak"))
    picks = days.groupBy("season").agg(F.sum("n_picks").alias("picks"), (F.sum("hits") / F.sum("n_picks")).alias("pick_accuracy"))
    return (every.groupBy("season").agg(F.count_distinct("game_date").alias("game_days"), F.avg(F.col("h").cast("double")).alias("hit_rate"))
            .join(trained.select("season", "train_rows"), "season").join(picks, "season").join(best, "season", "left")
            .select("season", "train_rows", "game_days", "picks", "hit_rate", "pick_accuracy",
                    F.coalesce("best_streak", F.lit(0)).cast("long").alias("best_streak")))


def walk_forward_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return walk_forward(build_model_input(spark, source_dir))


# ---------------------------------------------------------------- trailing windows

# Games, and plate appearances or batters faced, that features look back on.
WINDOWS = [(30, 120), (50, 200), (100, 400)]


def compare_windows(enhanced: DataFrame, windows: list[tuple[int, int]] = WINDOWS) -> DataFrame:
    """Train the logistic classifier once per setting, on the batter games that every setting has features of."""
    keys = ["game_pk", "home", "batter"]
    tables = [materialize(rows, "window-features") for rows in model_input_by_window(enhanced, windows)]
    shared = tables[0].select(keys)
    for table in tables[1:]:
        shared = shared.join(table.select(keys), keys, "left_semi")
    shared = materialize(shared, "shared-batter-games")
    split = None
    out = []
    for setting, table in zip(windows, tables):
        rows = materialize(table.join(shared, keys, "left_semi"), "window-rows")
        if split is None:
            split = materialize(split_dates(rows), "date-split")
            n_rows, n_dates = rows.count(), split.where("is_test").count()
        model = fit_classifier(rows, split, CLASSIFIERS["log_reg"])
        measures = (None,) * 4
        if model:
            scored = materialize(score_rows(model, labelled(rows, split)).where("is_test"), "window-scores")
            given = F.when(F.col("h"), F.col("p")).otherwise(1 - F.col("p"))
            summary = backtest_scored(scored)[2].first()
            measures = (accuracy_report(scored).first()["accuracy"], scored.agg(F.avg(-F.log(given))).first()[0],
                        summary["pick_accuracy"], summary["best_streak"])
        out.append((*setting, n_rows, n_dates, *measures))
    return enhanced.sparkSession.createDataFrame(
        out, "window_games int, window_pas int, rows long, test_dates long, test_accuracy double, log_loss double, "
             "pick_accuracy double, best_streak long")


def window_search(spark: SparkSession, source_dir: str, windows: list[tuple[int, int]] = WINDOWS) -> DataFrame:
    """Which trailing windows make the better features, judged on the same held-out games."""
    return compare_windows(enriched_table(spark, source_dir), windows)


# ---------------------------------------------------------------- streak lengths within reach

SEASON_DAYS = 198
LONGEST_STREAK = 57


def streak_chance(days: tuple[int, int, int], target: int, season_days: int = SEASON_DAYS) -> float:
    """Chance that a streak reaches `target` within a season of days drawn from days[r] dates with result r.

    Sequences of dates are counted in whole numbers, so tiny chances are exact too.
    """
    total = sum(days)
    at, reached = [1] + [0] * (target - 1), 0
    for _ in range(season_days):
        after = [days[0] * sum(at)] + [0] * (target - 1)
        reached *= total
        for streak, ways in enumerate(at):
            for grown in (1, 2):
                if streak + grown >= target:
                    reached += ways * days[grown]
                else:
                    after[streak + grown] += ways * days[grown]
        at = after
    return reached / total ** season_days


def streak_chances(results: DataFrame) -> DataFrame:
    """The chance of each streak length, from one row per date with its `result`."""
    counts = {r["result"]: r["count"] for r in results.groupBy("result").count().collect()}
    days = tuple(counts.get(r, 0) for r in range(3))
    return results.sparkSession.createDataFrame(
        [(t, streak_chance(days, t) if sum(days) else None, *days) for t in range(1, LONGEST_STREAK + 1)],
        "target int, chance double, days_0 long, days_1 long, days_2 long")


def streak_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely the daily picks are to reach each streak length in a season, going by held-out dates."""
    picks = backtest_scored(train_classifier(spark, source_dir, "log_reg")[1])[0]
    return streak_chances(daily_results(picks))
