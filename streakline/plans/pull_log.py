"""The log of what each pull of a game changed in the at-bat table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.constants import HIT_KINDS
from streakline.functions import event_name
from streakline.plans.refresh import typed_at_bats, with_event_check
from streakline.schemas import AT_BAT_COLUMNS
from streakline.sources import read_raw


def changes_by_pull(feed: DataFrame) -> DataFrame:
    """One row per at-bat that a pull added, removed or changed against the pull of the same game before it.

    Rows without a known event are no part of a pull. An at-bat is compared with its own earlier version,
    found in the same game's rows, so the feed is shuffled once, by game.
    """
    loadable = with_event_check(feed).where("reason IS NULL")
    rows = typed_at_bats(loadable, ("fetched_at",))
    game, at_bat = Window.partitionBy("game_pk"), Window.partitionBy("game_pk", "at_bat").orderBy("fetched_at")
    copy = F.row_number().over(Window.partitionBy("game_pk", "at_bat", "fetched_at").orderBy(F.lit(1)))
    rows = rows.repartition("game_pk").withColumn("_copy", copy).where("_copy = 1").drop("_copy")

    def nearest_pull(order: Column) -> Window:  # all pulls on one side of a row's own
        return game.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    time = F.unix_micros("fetched_at")
    state = F.struct(*AT_BAT_COLUMNS)
    rows = rows.select(
        "fetched_at", state.alias("now"), "game_pk", "at_bat",
        F.max("fetched_at").over(nearest_pull(time)).alias("pull_before"),
        F.min("fetched_at").over(nearest_pull(time.desc())).alias("pull_after"),
    ).withColumns({
        "before": F.lag(F.struct("fetched_at", "now")).over(at_bat), "after": F.lead("fetched_at").over(at_bat)})

    def hit(at: Column) -> Column:
        return event_name(at["event_code"]).isin(*HIT_KINDS)

    def change(kind: str, at: Column, was_hit: Column, is_hit: Column) -> Column:
        return F.struct(at.alias("changed_at"), F.lit(kind).alias("change"), was_hit.alias("was_hit"), is_hit.alias("is_hit"))
    now, old, no = F.col("now"), F.col("before.now"), F.lit(False)
    known = F.coalesce(F.col("before.fetched_at") == F.col("pull_before"), no)
    removed = F.col("pull_after").isNotNull() & ~F.col("after").eqNullSafe(F.col("pull_after"))
    found = F.array_compact(F.array(
        F.when(~known, change("added", F.col("fetched_at"), no, hit(now)))
        .when(~now.eqNullSafe(old), change("changed", F.col("fetched_at"), hit(old), hit(now))),
        F.when(removed, change("removed", F.col("pull_after"), hit(now), no))))
    others = [c for c in AT_BAT_COLUMNS if c not in ("game_pk", "at_bat")]
    return rows.select("now", F.explode(found).alias("c")).select(
        "c.changed_at", "now.game_pk", "now.at_bat", "c.change", *[f"now.{c}" for c in others], "c.was_hit", "c.is_hit")


def at_bat_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything that scoring corrections and repeated pulls changed in the at-bat table."""
    return changes_by_pull(read_raw(spark, source_dir, "pa_feed"))
