"""The day's batter slate, its as-of-morning features, and past-day slates rebuilt from at-bats.

The slate date D is the UTC date of the newest pick-game units pull. Features for D use only
at-bats of earlier dates: each trailing family's state after all rows before D.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.functions import hand_letter, utc_date
from streakline.plans.enrich import enriched_table, latest_hp_on
from streakline.plans.features import (
    FEATURES, PA_ORDER, apply_thresholds, assemble, families_on, pa_measures, _pa_columns,
)
from streakline.operators.trailing import trailing_as_of
from streakline.plans.refresh import game_park_factors
from streakline.session import materialize
from streakline.sources import read_raw

SLATE_COLUMNS = ["game_date", "game_pk", "home", "team", "opponent", "batter", "game_time", "lineup",
                 "name", "bats", "opp_sp", "opp_sp_name", "throws", "park_factor"]


def slate_date(slate_units: DataFrame) -> DataFrame:
    """One row, column D: the UTC date of the latest units pull."""
    return slate_units.agg(utc_date(F.max("fetched_at")).alias("D"))


def slate_date_value(slate_units: DataFrame, which=F.max):
    """The latest slate date, or the earliest with F.min, brought to the driver (a single aggregate value)."""
    return slate_units.agg(utc_date(which("fetched_at"))).first()[0]


def latest_pulls(pulls: DataFrame, key: str) -> DataFrame:
    """The last pull of each `key` on every UTC date, with that date as game_date."""
    w = Window.partitionBy("game_date", key)
    return (pulls.withColumn("game_date", utc_date("fetched_at")).withColumn("_newest", F.max("fetched_at").over(w))
            .where(F.col("fetched_at") == F.col("_newest")).drop("_newest").dropDuplicates(["game_date", key]))


def slate_batters(units: DataFrame, players: DataFrame, squads: DataFrame) -> DataFrame:
    """The batters of each pull in `units`: side, lineup status and opposing probable starter.

    `units` has one row per game and pull, `players` one per player and game_date, both with the game_date
    they are for. Games that begin on another date have no batters. `pulled_at` tells the pulls of a game apart.
    """
    games = units.where(F.substring("lockDateTime", 1, 10) == F.date_format("game_date", "yyyy-MM-dd")) \
        .withColumnsRenamed({"fetched_at": "pulled_at", "feedId": "game_pk"})
    for side in ("away", "home"):
        games = games.join(squads.select(F.col("id").alias(f"{side}SquadId"), F.col("abbreviation").alias(f"_{side}")), f"{side}SquadId")
    entries = games.select("*", F.explode("lineups").alias("e")).drop("lineups").withColumn("_id", F.col("e.playerId"))
    batters = players.where((F.col("status") == "active") & (F.col("position") != "pitcher")).select(
        "game_date", F.col("id").alias("_id"), F.col("feedId").alias("batter"), "squadId", "name", hand_letter("handedness").alias("bats"))
    starters = players.select("game_date", F.col("id").alias("_sp"), F.col("feedId").alias("opp_sp"),
                              F.col("name").alias("opp_sp_name"), hand_letter("handedness").alias("throws"))
    home = F.col("home")
    rows = entries.join(batters, ["game_date", "_id"]).withColumn("home", F.col("squadId") == F.col("homeSquadId")).withColumns({
        "team": F.when(home, F.col("_home")).otherwise(F.col("_away")),
        "opponent": F.when(home, F.col("_away")).otherwise(F.col("_home")),
        "_sp": F.when(home, F.col("awayProbablePitcherId")).otherwise(F.col("homeProbablePitcherId")),
        "_slot": F.floor(F.col("e.lineupNumber") / 100).cast("int")}).join(starters, ["game_date", "_sp"])
    posted = F.coalesce(F.max("_slot").over(Window.partitionBy("game_date", "pulled_at", "game_pk", "team")) > 0, F.lit(False))
    lineup = F.when(F.col("_slot") > 0, F.col("_slot")).when(posted, F.lit(10)).otherwise(F.lit(0)).cast("int")
    # Lock times are UTC.
    start = F.to_timestamp(F.concat(F.substring("lockDateTime", 1, 16), F.lit("Z")), "yyyy-MM-dd'T'HH:mmX")
    return rows.withColumn("lineup", lineup).select(
        "pulled_at", "game_date", "game_pk", "home", "team", "opponent", "batter", start.alias("game_time"),
        "lineup", "name", "bats", "opp_sp", "opp_sp_name", "throws")


def slates(spark: SparkSession, source_dir: str, day=None) -> DataFrame:
    """The batter slate of every slate date, or of `day` alone, as its last pulls had it."""
    units, players = read_raw(spark, source_dir, "slate_units"), read_raw(spark, source_dir, "slate_players")
    if day is not None:
        units, players = [x.where(utc_date("fetched_at") == F.lit(day)) for x in (units, players)]
    rows = slate_batters(latest_pulls(units, "feedId"), latest_pulls(players, "id"), read_raw(spark, source_dir, "squads"))
    with_factor = game_park_factors(rows, read_raw(spark, source_dir, "schedule_docs"), read_raw(spark, source_dir, "park_pages"))
    return with_factor.withColumn("park_factor", F.coalesce(F.col("park_factor"), F.lit(100)).cast("int")).select(*SLATE_COLUMNS)


def todays_slate(spark: SparkSession, source_dir: str) -> DataFrame:
    return slates(spark, source_dir, slate_date_value(read_raw(spark, source_dir, "slate_units")))


# ---------------------------------------------------------------- what changes between pulls

def changes_between_pulls(units: DataFrame, players: DataFrame, squads: DataFrame) -> DataFrame:
    """Batters whose lineup status or opposing starter differs from the game's pull before, on the same date.

    A pull's rows are the new state at its own time and the old state at the time of the next pull, so
    one grouping by that time sets both side by side; a batter may be in only one of them.
    """
    game = Window.partitionBy("game_date", "feedId").orderBy("fetched_at")
    pulls = units.withColumn("game_date", utc_date("fetched_at")).dropDuplicates(["feedId", "fetched_at"])
    times = pulls.select("game_date", F.col("feedId").alias("game_pk"), F.col("fetched_at").alias("pulled_at"),
                         F.lag("fetched_at").over(game).isNull().alias("_first"), F.lead("fetched_at").over(game).alias("_next"))
    rows = slate_batters(pulls, latest_pulls(players, "id"), squads).join(times, ["game_date", "game_pk", "pulled_at"])
    state = F.struct("name", "lineup", "opp_sp")
    sides = rows.select("game_pk", "batter", F.explode(F.array(
        F.struct(F.when(~F.col("_first"), F.col("pulled_at")).alias("changed_at"), F.lit(True).alias("new")),
        F.struct(F.col("_next").alias("changed_at"), F.lit(False).alias("new")))).alias("at"), state.alias("state"))
    both = sides.where("at.changed_at IS NOT NULL").groupBy("at.changed_at", "game_pk", "batter").agg(
        F.max(F.when(~F.col("at.new"), F.col("state"))).alias("old"), F.max(F.when(F.col("at.new"), F.col("state"))).alias("new"))
    same = F.col("old.lineup").eqNullSafe(F.col("new.lineup")) & F.col("old.opp_sp").eqNullSafe(F.col("new.opp_sp"))
    return both.where(~same).select(
        "changed_at", "game_pk", "batter", F.coalesce("new.name", "old.name").alias("name"),
        F.col("old.lineup").alias("old_lineup"), F.col("new.lineup").alias("new_lineup"),
        F.col("old.opp_sp").alias("old_opp_sp"), F.col("new.opp_sp").alias("new_opp_sp"))


def lineup_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts before picks lock: every change between two pulls of a game."""
    return changes_between_pulls(*[read_raw(spark, source_dir, name) for name in ("slate_units", "slate_players", "squads")])


# ---------------------------------------------------------------- as-of features of the slate

def asof_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batter's trailing 200-PA state on the slate morning (at-bats before D only)."""
    day = slate_date_value(read_raw(spark, source_dir, "slate_units"))
    enhanced = enriched_table(spark, source_dir)
    s = trailing_as_of(enhanced, ["batter"], "game_date", PA_ORDER, 200, pa_measures(),
                       F.lit(day).cast("date"), fractional=("x",))
    return _pa_columns(s, ["batter"], "_200pa", as_of=True)


def slate_feature_rows(slate: DataFrame, enhanced: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 36 features of each slate batter, made from at-bats before the row's game_date (no history: zeros).

    The slate may hold any number of dates. `keep` names further slate columns to carry (e.g. name, game_time).
    """
    bats, throws = F.col("bats"), F.col("throws")
    base = materialize(
        slate.where(F.col("opp_sp").isNotNull() & (F.col("opp_sp") != 0))
        .withColumn("rhp", F.coalesce(throws == "R", F.lit(False)))
        .withColumn("rhb", F.coalesce((bats == "R") | ((bats == "S") & (throws == "L")), F.lit(False))), "slate")
    batters = base.select("batter").distinct()
    hp = latest_hp_on(enhanced.join(batters, "batter", "left_semi"), base)
    df = apply_thresholds(assemble(base, families_on(enhanced, base)).join(hp, ["batter", "game_date"]))
    out = df.select("game_date", "game_pk", "home", "team", "opponent", "opp_sp", "batter",
                    *[F.col(f).cast("double").alias(f) for f in FEATURES], *keep)
    return out.na.drop("any", subset=[c for c in out.columns if c not in keep])


def slate_features_with(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = (),
                        enhanced: DataFrame | None = None) -> DataFrame:
    """Features of the latest slate; `enhanced` are stored enriched at-bats, those of `source_dir` if not given."""
    return slate_feature_rows(todays_slate(spark, source_dir), enriched_table(spark, source_dir) if enhanced is None else enhanced, keep)


def slate_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return slate_features_with(spark, source_dir)


# ---------------------------------------------------------------- a past day rebuilt from at-bats

def past_slate_rows(enhanced: DataFrame) -> DataFrame:
    """Lineup batters of each date in `enhanced` with name, slot, first pitcher and hits."""
    rows = enhanced.where(F.col("lineup").isNotNull())

    def first_known(c: str) -> Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("at_bat"))).alias(c)
    return rows.groupBy("game_date", "game_pk", "home", "team", "opponent", "batter").agg(
        first_known("name"), first_known("lineup"), first_known("opp_sp_name"),
        F.count(F.when(F.col("h"), 1)).alias("h"))


def past_day_slate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slate of the latest date with at-bats."""
    enhanced = enriched_table(spark, source_dir)
    return past_slate_rows(enhanced.where(F.col("game_date") == F.lit(enhanced.agg(F.max("game_date")).first()[0])))
