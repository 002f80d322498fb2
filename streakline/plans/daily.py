"""The end-to-end daily job: refresh, rebuild features, score the slate, publish picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streakline.operators.replace import is_complete
from streakline.plans.enrich import enhance, hp_coefficients
from streakline.plans.features import write_model_input
from streakline.plans.model import recommendations, report_grid, score_day
from streakline.plans.slate import slate_date, slate_date_value
from streakline.plans.store import known_before, rebuild_store, run_daily_refresh, store_root, stored_table, write_enriched
from streakline.schemas import AT_BAT_COLUMNS, GAME_COLUMNS, PLAYER_COLUMNS
from streakline.sources import read_raw


def daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the stored tables as of the slate date, rebuild the enriched and feature tables from them, score
    the slate with the saved model (trained first if none is saved), and publish the day's decision and report
    grid. Returns the published report rows.

    The first run loads all seasons; later ones refresh those that are due.
    """
    units = read_raw(spark, source_dir, "slate_units")
    day = slate_date_value(units)
    root = store_root(spark, source_dir, "daily_run")
    if day is not None and is_complete(spark, f"{root}/players"):
        run_daily_refresh(spark, source_dir, root, day.isoformat())
    elif day is not None:
        rebuild_store(spark, source_dir, root, known_before(read_raw(spark, source_dir, "pa_feed"), day), last=day.year)
    at_bats, games, players = [stored_table(spark, root, name, columns) for name, columns in (
        ("at_bats", AT_BAT_COLUMNS), ("games", GAME_COLUMNS), ("players", PLAYER_COLUMNS))]
    enhanced = write_enriched(enhance(at_bats, games, players, hp_coefficients(players)), f"{root}/enhanced_at_bats")
    rows = write_model_input(enhanced, f"{root}/model_input")
    scored = score_day(spark, source_dir, enhanced, rows).cache()
    recommendations(scored, slate_date(units).withColumnRenamed("D", "game_date")).write.mode("overwrite").parquet(
        f"{root}/published/decision")
    report = report_grid(scored)
    report.write.mode("overwrite").parquet(f"{root}/published/report")
    scored.unpersist()
    return spark.read.schema(report.schema).parquet(f"{root}/published/report")
