"""Audits of the feature table: values that later at-bats change, and batter games that never reach it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.constants import MIN_GAME_PA, MIN_GAMES, MIN_PA
from streakline.plans.enrich import enhanced_at_bats, enriched_table
from streakline.plans.features import FEATURES, build_model_input, families, family_lookups, game_day_rows, model_input_rows
from streakline.session import materialize
from streakline.sources import read_raw

AUDIT_CUT = "2020-09-01"
RELATIVE_TOLERANCE = 1e-9


def value_changes(full: DataFrame, cut: DataFrame, cut_date) -> DataFrame:
    """Feature values before `cut_date` that differ between two feature tables (or exist in one).

    Whole rows are joined, and only then taken apart into the label as 1/0 and the 36 features.
    """
    names = ["h", *FEATURES]

    def earlier(rows: DataFrame, side: str) -> DataFrame:
        return rows.where(F.col("game_date") < F.lit(cut_date).cast("date")).select(
            "game_pk", "batter", F.array(*[F.col(n).cast("double") for n in names]).alias(side))
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.col("_full")[i].alias("full_value"), F.col("_cut")[i].alias("cut_value"))
                      for i, n in enumerate(names)])
    fa, fb = F.col("full_value"), F.col("cut_value")
    scale = F.greatest(F.abs(fa), F.abs(fb))
    differs = (fa.isNull() != fb.isNull()) | (F.abs(fa - fb) > F.lit(RELATIVE_TOLERANCE) * scale)
    return (earlier(full, "_full").join(earlier(cut, "_cut"), ["game_pk", "batter"], "full")
            .select("game_pk", "batter", F.explode(cells).alias("cell")).select("game_pk", "batter", "cell.*")
            .where(F.coalesce(differs, F.lit(False))))


def feature_leak_audit(spark: SparkSession, source_dir: str, cut_date: str = AUDIT_CUT) -> DataFrame:
    """Every feature value of a date before `cut_date` that changes when the feed is cut there."""
    cut_feed = read_raw(spark, source_dir, "pa_feed").where(F.col("game_date") < F.lit(cut_date).cast("date"))
    cut = model_input_rows(materialize(enhanced_at_bats(spark, source_dir, cut_feed)))
    return value_changes(build_model_input(spark, source_dir), cut, cut_date)


# ---------------------------------------------------------------- batter games without a feature row

# The count that each threshold looks at, by the family that holds it.
THRESHOLDS = {"batter_game": ("g_50g", MIN_GAMES, "few_games"), "batter_pa": ("pa_200pa", MIN_PA, "few_pa"),
              "pitcher": ("bf_200bf", MIN_PA, "few_bf"), "bullpen": ("bf_200bf_bullpen", MIN_PA, "few_bullpen_bf")}


def lost_rows(enhanced: DataFrame) -> DataFrame:
    """Batter games that the feature table leaves out, with every join and threshold that they fail.

    Each family adds one column to a label row: its count where it has a threshold, else whether it was found.
    """
    rows = game_day_rows(enhanced)
    missing, few = [], []
    for name, state, keys in family_lookups(families(enhanced)):
        count, least, reason = THRESHOLDS.get(name, (None, None, None))
        rows = rows.join(state.select(*keys, (F.col(count) if count else F.lit(1)).alias(f"_{name}")), keys, "left")
        missing.append(F.when(F.col(f"_{name}").isNull(), F.lit(f"trailing_{name}")))
        if count:
            few.append(F.when(F.col(f"_{name}") < least, F.lit(reason)))
    reasons = F.array_compact(F.array(F.when(F.col("pa") < MIN_GAME_PA, F.lit("short_game")), *missing, *few,
                                      F.when(F.col("hp_to_1b").isNull(), F.lit("no_run_time"))))
    return rows.select("game_date", "game_pk", "home", "batter", "pa", "h", reasons.alias("reasons")).where(F.size("reasons") > 0)


def lost_feature_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why batter games never reach the model."""
    return lost_rows(enriched_table(spark, source_dir))
