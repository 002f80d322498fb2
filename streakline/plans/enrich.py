"""The wide enriched at-bat table and the lookups it is built from.

Each at-bat gets its game's sides and starters, the batter's and pitcher's player attributes
for that season (home-to-first time imputed from sprint speed where missing), the batter's
lineup slot, and the hit, ball-in-play and tracked-game flags used by every feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.constants import HIT_KINDS
from streakline.functions import event_name
from streakline.operators.median import exact_median
from streakline.plans.refresh import at_bats_from_feed, game_table, player_table
from streakline.schemas import ENHANCED_COLUMNS
from streakline.session import materialize
from streakline.sources import derived_table, read_raw

# Approximate-median accuracy: rank error at most 1/10000 of a group's count.
APPROX_MEDIAN_ACCURACY = 10000


# ---------------------------------------------------------------- event medians

def event_medians(at_bats: DataFrame) -> DataFrame:
    """Per event kind: rows, rows with xba, exact median xba, and the ball-in-play flag."""
    named = at_bats.withColumn("events", event_name("event_code"))
    counts = named.groupBy("events").agg(F.count(F.lit(1)).alias("n"), F.count("xba").alias("n_xba"))
    med = exact_median(named, ["events"], "xba").select("events", F.col("median").alias("median_xba"))
    return (counts.join(med, "events", "left")
            .withColumn("bip", F.coalesce(F.col("median_xba") > 0, F.lit(False)))
            .select("events", "n", "n_xba", "median_xba", "bip"))


def event_medians_approx(at_bats: DataFrame) -> DataFrame:
    """As event_medians, with percentile_approx for groups too large for exact medians."""
    named = at_bats.withColumn("events", event_name("event_code"))
    return (named.groupBy("events").agg(
        F.count(F.lit(1)).alias("n"), F.count("xba").alias("n_xba"),
        F.percentile_approx("xba", 0.5, APPROX_MEDIAN_ACCURACY).alias("median_xba"))
        .withColumn("bip", F.coalesce(F.col("median_xba") > 0, F.lit(False))))


def event_median_xba(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_medians(load_at_bats(spark, source_dir))


def event_median_xba_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_medians_approx(load_at_bats(spark, source_dir))


# ---------------------------------------------------------------- games and lineups

def game_tracking(at_bats: DataFrame) -> DataFrame:
    """Per game: sum of non-null xba (0 when none) and whether it is positive."""
    return (at_bats.groupBy("game_pk").agg(F.coalesce(F.sum("xba"), F.lit(0.0)).alias("xba_sum"))
            .withColumn("tracked", F.col("xba_sum") > 0))


def lineup_slots(at_bats: DataFrame) -> DataFrame:
    """Per (game_pk, home, batter): first at_bat and the slot by order of first appearance."""
    firsts = at_bats.groupBy("game_pk", "home", "batter").agg(F.min("at_bat").alias("first_at_bat"))
    w = Window.partitionBy("game_pk", "home").orderBy("first_at_bat", "batter")
    rank = F.row_number().over(w)
    return firsts.withColumn("lineup", F.when(rank <= 9, rank).cast("int"))


def tracked_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_tracking(load_at_bats(spark, source_dir))


def lineup_slot(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineup_slots(load_at_bats(spark, source_dir))


# ---------------------------------------------------------------- home-to-first regression

def hp_regression(players: DataFrame) -> DataFrame:
    """Least squares hp_to_1b = b0 + b1*rhb + b2*speed over complete player rows (one row).

    Solved in closed form from population (co)variances; with a constant predictor its
    coefficient is 0 and the other is fitted alone. r2 is null when hp_to_1b is constant.
    """
    rows = (players.where(F.col("hp_to_1b").isNotNull() & F.col("speed").isNotNull())
            .select(F.when(F.col("bats") == "R", 1.0).otherwise(0.0).alias("x1"),
                    F.col("speed").alias("x2"), F.col("hp_to_1b").alias("y")))
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.var_pop("x1").alias("v11"), F.var_pop("x2").alias("v22"), F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("c1"), F.covar_pop("x2", "y").alias("c2"), F.var_pop("y").alias("vy"))
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    full = det > 1e-12 * F.col("v11") * F.col("v22")
    # Degenerate cases (a constant or collinear predictor): fit speed alone, else batting side alone.
    b1 = (F.when(full, (F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12")) / det)
          .when(F.col("v22") > 0, F.lit(0.0))
          .when(F.col("v11") > 0, F.col("c1") / F.col("v11"))
          .otherwise(F.lit(0.0)))
    b2 = (F.when(full, (F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12")) / det)
          .when(F.col("v22") > 0, F.col("c2") / F.col("v22"))
          .otherwise(F.lit(0.0)))
    m = m.withColumn("b1", F.when(F.col("n") > 0, b1)).withColumn("b2", F.when(F.col("n") > 0, b2))
    m = m.withColumn("b0", F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2"))
    r2 = F.when(F.col("vy") > 0, (F.col("b1") * F.col("c1") + F.col("b2") * F.col("c2")) / F.col("vy"))
    return m.select("n", "b0", "b1", "b2", r2.alias("r2"))


def hp_coefficients(players: DataFrame) -> tuple[float | None, float | None, float | None]:
    """The fitted (b0, b1, b2): a single aggregate row brought to the driver."""
    row = hp_regression(players).first()
    return row["b0"], row["b1"], row["b2"]


def imputed_hp(hp: str, speed: str, rhb_flag, coef) -> F.Column:
    """hp when known, else the regression estimate from speed (rounded half-even to 2)."""
    b0, b1, b2 = coef
    if b0 is None:
        return F.col(hp)
    est = F.bround(F.lit(b0) + F.lit(b1) * rhb_flag.cast("double") + F.lit(b2) * F.col(speed), 2)
    return F.coalesce(F.col(hp), F.when(F.col(speed).isNotNull(), est))


def hp_to_1b_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return hp_regression(load_players(spark, source_dir))


def impute_hp_to_1b(spark: SparkSession, source_dir: str) -> DataFrame:
    players = load_players(spark, source_dir)
    coef = hp_coefficients(players)
    filled = imputed_hp("hp_to_1b", "speed", F.coalesce(F.col("bats") == "R", F.lit(False)), coef)
    return players.select(
        "year", "player_id", filled.alias("hp_to_1b_filled"),
        (F.col("hp_to_1b").isNull() & F.col("speed").isNotNull() & F.lit(coef[0] is not None)).alias("imputed"))


# ---------------------------------------------------------------- loaders

def load_at_bats(spark: SparkSession, source_dir: str) -> DataFrame:
    return at_bats_from_feed(read_raw(spark, source_dir, "pa_feed"))


def load_players(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_table(read_raw(spark, source_dir, "people_docs"), read_raw(spark, source_dir, "sprint_speed"))


def load_games(spark: SparkSession, source_dir: str, at_bats: DataFrame | None = None) -> DataFrame:
    at_bats = load_at_bats(spark, source_dir) if at_bats is None else at_bats
    return game_table(at_bats, read_raw(spark, source_dir, "schedule_docs"),
                      read_raw(spark, source_dir, "park_pages"))


# ---------------------------------------------------------------- the enriched table

def enhance(at_bats: DataFrame, games: DataFrame, players: DataFrame, coef) -> DataFrame:
    """Join at-bats to games and players and derive the flags (one row per game_pk, at_bat).

    Game-level steps (tracked flag, lineup slot, the game join) run on the game_pk
    clustering the at-bat table already has; the event-kind medians are a table of at most
    one row per known kind and are broadcast.
    """
    medians = F.broadcast(event_medians(at_bats).select("events", "bip"))
    w_game = Window.partitionBy("game_pk")
    first = F.min("at_bat").over(Window.partitionBy("game_pk", "home", "batter"))
    ab = at_bats.select(
        "game_pk", "at_bat", "game_date", "batter", "pitcher", "xba", "home", "rhb", "rhp",
        (F.coalesce(F.sum("xba").over(w_game), F.lit(0.0)) > 0).alias("tracked"),
        first.alias("_first"), event_name("event_code").alias("events"))
    slot = F.dense_rank().over(Window.partitionBy("game_pk", "home").orderBy("_first"))
    ab = ab.select("*", F.when(slot <= 9, slot).cast("int").alias("lineup"))
    g = games.select("game_pk", "away_team", "home_team", "away_starter", "home_starter", "park_factor")
    home = F.col("home")
    ab = ab.join(g, "game_pk").select(
        *[c for c in ab.columns if c != "_first"],
        F.when(home, F.col("home_team")).otherwise(F.col("away_team")).alias("team"),
        F.when(home, F.col("away_team")).otherwise(F.col("home_team")).alias("opponent"),
        F.when(home, F.col("away_starter")).otherwise(F.col("home_starter")).alias("opp_sp"),
        F.coalesce(F.col("park_factor"), F.lit(100)).cast("int").alias("park_factor"),
        F.year("game_date").alias("_year"))
    bat = players.select(F.col("year").alias("_year"), F.col("player_id").alias("batter"),
                         "name", "bats", F.col("hp_to_1b").alias("_hp"), "speed")
    pit = players.select(F.col("year").alias("_year"), F.col("player_id").alias("pitcher"),
                         "throws", F.col("name").alias("opp_sp_name"))
    ab = (ab.join(bat, ["_year", "batter"], "left").join(pit, ["_year", "pitcher"], "left")
          .join(medians, "events", "left"))
    return ab.select(
        *[c for c in ENHANCED_COLUMNS if c not in ("hp_to_1b", "h", "bip")],
        imputed_hp("_hp", "speed", F.col("rhb"), coef).alias("hp_to_1b"),
        F.col("events").isin(*HIT_KINDS).alias("h"),
        F.coalesce(F.col("bip"), F.lit(False)).alias("bip"),
    ).select(*ENHANCED_COLUMNS)


def enhanced_at_bats(spark: SparkSession, source_dir: str, feed: DataFrame | None = None) -> DataFrame:
    """The enriched at-bat table computed from the raw sources.

    `feed` replaces the plate-appearance feed of `source_dir` (e.g. a filtered copy). The
    current at-bats and the player table each feed several branches (games, medians, the
    main join; the regression and two joins), so both are written once to the work folder
    and read back rather than recomputed per branch.
    """
    feed = read_raw(spark, source_dir, "pa_feed") if feed is None else feed
    at_bats = materialize(at_bats_from_feed(feed), "at-bats")
    players = materialize(load_players(spark, source_dir), "players")
    return enhance(at_bats, load_games(spark, source_dir, at_bats), players, hp_coefficients(players))


def enriched_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched at-bats of `source_dir`, stored for all jobs that read them."""
    return derived_table(spark, source_dir, "enriched_at_bats", lambda: enhanced_at_bats(spark, source_dir))


def rated_rows(at_bats: DataFrame) -> DataFrame:
    """The at-bats with what trailing rates are made of: outcome flags, the opposing team and its starter.

    All of it comes from the feed, by game; no player, schedule or page is read.
    """
    # One row per known event kind.
    medians = F.broadcast(event_medians(at_bats).select("events", "bip"))
    game, side = Window.partitionBy("game_pk"), Window.partitionBy("game_pk", "home")
    rows = at_bats.select(
        "game_pk", "at_bat", "game_date", "batter", "pitcher", "xba", "home", "rhb", "rhp",
        event_name("event_code").alias("events"),
        (F.coalesce(F.sum("xba").over(game), F.lit(0.0)) > 0).alias("tracked"),
        F.min_by("pitcher", "at_bat").over(side).alias("opp_sp"),
        F.min_by(F.struct("away_team", "home_team"), F.col("at_bat")).over(game).alias("_teams"))
    opponent = F.when(F.col("home"), F.col("_teams.away_team")).otherwise(F.col("_teams.home_team"))
    return rows.join(medians, "events", "left").withColumns({
        "opponent": opponent, "h": F.col("events").isin(*HIT_KINDS), "bip": F.coalesce("bip", F.lit(False))}).drop("_teams")


def rated_at_bats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rated at-bats of `source_dir`, stored for all trailing queries."""
    return derived_table(spark, source_dir, "rated_at_bats",
                         lambda: rated_rows(materialize(load_at_bats(spark, source_dir), "at-bats")))


def latest_hp_on(enhanced: DataFrame, asked: DataFrame) -> DataFrame:
    """Each asked (batter, game_date) with the batter's last hp_to_1b known before that date, in one pass."""
    known = enhanced.where(F.col("hp_to_1b").isNotNull()).groupBy("batter", "game_date").agg(
        F.max_by("hp_to_1b", F.struct("game_pk", "home", "at_bat")).alias("hp_to_1b")).withColumn("_played", F.lit(True))
    days = known.unionByName(asked.select("batter", "game_date").distinct().withColumns(
        {"hp_to_1b": F.lit(None).cast("double"), "_played": F.lit(False)}))
    before = Window.partitionBy("batter").orderBy("game_date", "_played").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("hp_to_1b", F.last("hp_to_1b", ignorenulls=True).over(before)).where("NOT _played").drop("_played")


def latest_hp(enhanced: DataFrame) -> DataFrame:
    """Each batter's last known hp_to_1b in (game_date, game_pk, home, at_bat) order."""
    order = F.struct("game_date", "game_pk", "home", "at_bat")
    return enhanced.groupBy("batter").agg(
        F.max_by("hp_to_1b", F.when(F.col("hp_to_1b").isNotNull(), order)).alias("hp_to_1b"))


def latest_hp_to_1b(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_hp(enhanced_at_bats(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value counts of batting side and null / not-null counts of the two speed measures."""
    players = load_players(spark, source_dir)
    bats = players.groupBy(F.col("bats").alias("value")).agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("bats").alias("column"), "value", "n")
    nulls = players.agg(
        F.count(F.when(F.col("hp_to_1b").isNull(), 1)).alias("hp_null"),
        F.count("hp_to_1b").alias("hp_not_null"),
        F.count(F.when(F.col("speed").isNull(), 1)).alias("speed_null"),
        F.count("speed").alias("speed_not_null"))
    stacked = nulls.select(F.expr(
        "stack(4, 'hp_to_1b', 'null', hp_null, 'hp_to_1b', 'not null', hp_not_null, "
        "'speed', 'null', speed_null, 'speed', 'not null', speed_not_null) as (column, value, n)"))
    return bats.unionByName(stacked)
