"""As-of-morning trailing features and the labelled model-input table.

Eight trailing families describe a batter game before it is played: the batter's last 50 full
games (overall and home/away), last 200 plate appearances (overall, by pitcher hand, against
the opposing starter), the opposing starter's last 200 batters faced (overall and by batter
side) and the opposing bullpen's last 200 batters faced. Each family is a parameter set of the
trailing operator; every value uses only rows of earlier game dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.constants import (
    GAMES_WINDOW, MIN_GAME_PA, MIN_GAMES, MIN_PA, PA_WINDOW, STRIKEOUT_KINDS, WALK_KINDS,
)
from streakline.functions import safe_ratio
from streakline.operators.trailing import (
    EXACT_DECIMAL, history_snapshot, running_before, trailing_snapshot, trailing_snapshots,
)
from streakline.plans.enrich import enhanced_at_bats, enriched_table, rated_at_bats
from streakline.session import materialize
from streakline.sources import derived_table

GAME_ORDER = ["game_pk", "home"]
PA_ORDER = ["game_pk", "home", "at_bat"]


def _flag(c: str) -> Column:
    return F.col(c).cast("int")


# ---------------------------------------------------------------- batter games

def batter_game_rows(enhanced: DataFrame, min_pa: int = MIN_GAME_PA) -> DataFrame:
    """One row per (game_date, game_pk, home, batter) with at least `min_pa` plate appearances."""
    games = enhanced.groupBy("game_date", "game_pk", "home", "batter").agg(
        F.count(F.lit(1)).alias("pa"),
        F.count(F.when(F.col("h"), 1)).alias("h"),
        F.count(F.when(F.col("bip"), 1)).alias("bip"),
        F.coalesce(F.sum(F.col("xba").cast(EXACT_DECIMAL)), F.lit(0).cast(EXACT_DECIMAL)).alias("xba_sum"),
        F.bool_or("tracked").alias("tracked"))
    # The expected-hit flag compares an exact decimal sum, so it cannot flip with summation order.
    return (games.where(F.col("pa") >= min_pa)
            .withColumn("hg", F.col("h") >= 1)
            .withColumn("xhg", F.col("xba_sum") >= 1)
            .withColumn("xba_sum", F.col("xba_sum").cast("double"))
            .select("game_date", "game_pk", "home", "batter", "pa", "h", "bip", "xba_sum",
                    "tracked", "hg", "xhg"))


def batter_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return batter_game_rows(rated_at_bats(spark, source_dir))


def batter_running(games: DataFrame) -> DataFrame:
    """Per batter game: games, PA, hits and hit games over all of the batter's earlier games."""
    out = running_before(games, ["batter"], "game_date", GAME_ORDER,
                         {"games_before": F.lit(1), "pa_before": F.col("pa"), "h_before": F.col("h"),
                          "hg_before": _flag("hg")}, carry=[])
    return out.select("game_date", "game_pk", "home", "batter", "games_before", "pa_before",
                      "h_before", "hg_before")


def batter_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return batter_running(batter_game_rows(rated_at_bats(spark, source_dir)))


def hit_streak_runs(games: DataFrame) -> DataFrame:
    """Each batter's runs of consecutive full games with a hit (a hitless full game ends a run).

    A run is identified by the number of hitless games before it, counted with the running
    totals operator (windows per batter-day only), so no batter's history goes to one task.
    """
    marked = running_before(games, ["batter"], "game_date", GAME_ORDER,
                            {"_island": (~F.col("hg")).cast("int")}, carry=["hg"])
    return (marked.where(F.col("hg")).groupBy("batter", "_island")
            .agg(F.min("game_date").alias("start_date"), F.max("game_date").alias("end_date"),
                 F.count(F.lit(1)).alias("games"))
            .drop("_island"))


def batter_hit_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real hitting streaks: per batter, every run of consecutive full games with a hit."""
    return hit_streak_runs(batter_game_rows(rated_at_bats(spark, source_dir)))


# ---------------------------------------------------------------- trailing families

def game_rates(games: DataFrame, split: list[str], n: int = GAMES_WINDOW, suffix: str = "") -> DataFrame:
    """Per-game rates over the previous n full games of (batter, *split), as of each morning."""
    s = trailing_snapshot(
        games, ["batter", *split], "game_date", GAME_ORDER, n,
        game_measures(), fractional=("xba_sum",))
    sfx = f"_{n}g{suffix}"
    return s.select(
        "game_date", "batter", *split,
        F.col("rows").alias(f"g{sfx}"),
        safe_ratio("hg", "rows").alias(f"hg_rate{sfx}"),
        safe_ratio("xhg", "tg").alias(f"xhg_rate{sfx}"),
        safe_ratio("pa", "rows").alias(f"pa_per_g{sfx}"),
        safe_ratio("bip", "rows").alias(f"bip_per_g{sfx}"),
        safe_ratio("h", "rows").alias(f"h_per_g{sfx}"),
        safe_ratio("xba_sum", "tg").alias(f"xh_per_g{sfx}"))


def pa_measures() -> dict[str, Column]:
    """Per-PA measures of a batter: tracked PA, balls in play, hits, expected hits."""
    return {"tpa": _flag("tracked"), "bip": _flag("bip"), "h": _flag("h"), "x": F.col("xba")}


def bf_measures() -> dict[str, Column]:
    """Per-batter-faced measures of a pitcher: tracked, strikeouts, walks, hits, expected hits."""
    return {"tbf": _flag("tracked"), "k": F.col("events").isin(*STRIKEOUT_KINDS).cast("int"),
            "bb": F.col("events").isin(*WALK_KINDS).cast("int"), "hits": _flag("h"),
            "x": F.col("xba")}


def game_measures() -> dict[str, Column]:
    """Per-game measures of a batter: tracked games, hit games, expected-hit games and totals."""
    return {"tg": _flag("tracked"), "hg": _flag("hg"), "xhg": _flag("xhg"), "pa": F.col("pa"),
            "bip": F.col("bip"), "h": F.col("h"), "xba_sum": F.col("xba_sum")}


def _pa_columns(s: DataFrame, keys: list[str], sfx: str, as_of: bool = False) -> DataFrame:
    lead = keys if as_of else ["game_date", *keys]
    return s.select(
        *lead,
        F.col("rows").alias(f"pa{sfx}"),
        safe_ratio("bip", "rows").alias(f"bip_per_pa{sfx}"),
        safe_ratio("h", "rows").alias(f"h_per_pa{sfx}"),
        safe_ratio("x", "tpa").alias(f"xh_per_pa{sfx}"))


def _bf_columns(s: DataFrame, keys: list[str], sfx: str) -> DataFrame:
    return s.select(
        "game_date", *keys,
        F.col("rows").alias(f"bf{sfx}"),
        safe_ratio("k", "rows").alias(f"k_rate{sfx}"),
        safe_ratio("bb", "rows").alias(f"bb_rate{sfx}"),
        safe_ratio("hits", "rows").alias(f"h_per_bf{sfx}"),
        safe_ratio("x", "tbf").alias(f"xh_per_bf{sfx}"))


def pa_rates(enhanced: DataFrame, keys: list[str], n: int = PA_WINDOW, suffix: str = "") -> DataFrame:
    """Batter per-PA rates over the previous n rows of `keys` (batter first), as of each morning."""
    s = trailing_snapshot(enhanced, keys, "game_date", PA_ORDER, n, pa_measures(), fractional=("x",))
    return _pa_columns(s, keys, f"_{n}pa{suffix}")


def is_known_pitcher() -> Column:
    return F.col("pitcher") != 0


def is_reliever() -> Column:
    """The pitcher is not the side's opposing starter (null starter too)."""
    return ~F.col("pitcher").eqNullSafe(F.col("opp_sp"))


def pitcher_rows(enhanced: DataFrame) -> DataFrame:
    return enhanced.where(is_known_pitcher())


def bullpen_rows(enhanced: DataFrame) -> DataFrame:
    return enhanced.where(is_reliever())


def bf_rates(rows: DataFrame, keys: list[str], n: int = PA_WINDOW, suffix: str = "") -> DataFrame:
    """Pitching rates over the previous n batters faced by `keys`, as of each morning."""
    s = trailing_snapshot(rows, keys, "game_date", PA_ORDER, n, bf_measures(), fractional=("x",))
    return _bf_columns(s, keys, f"_{n}bf{suffix}")


# The eight families as (name, entity columns, kind). For one pass over all of them, rows are
# copied once per family under a generic key (fam, k1, k2, ks): same bytes shuffled as eight
# separate passes, but one set of stages.
PA_FAMILIES = [
    ("batter_pa", ["batter"], "pa", ""),
    ("batter_pa_hand", ["batter", "rhp"], "pa", "_vs_hp"),
    ("batter_vs_pitcher", ["batter", "pitcher"], "pa", "_vs_opp_sp"),
    ("pitcher", ["pitcher"], "bf", ""),
    ("pitcher_side", ["pitcher", "rhb"], "bf", "_vs_hb"),
    ("bullpen", ["opponent"], "bf", "_bullpen"),
]
GAME_FAMILIES = [("batter_game", [], ""), ("batter_game_home", ["home"], "_home_away")]
KEY = ["fam", "k1", "k2", "ks"]


def _long_key(c: str) -> Column:
    return F.col(c).cast("long")


def _family_keys(pitcher: str) -> list[Column]:
    """The keys of a row in the six PA families; `pitcher` is the column of the pitcher faced."""
    none, no_text = F.lit(-1).cast("long"), F.lit("")
    batter, faced = F.col("batter"), F.col(pitcher)
    keys = [(batter, none, no_text), (batter, _long_key("rhp"), no_text), (batter, faced, no_text),
            (faced, none, no_text), (faced, _long_key("rhb"), no_text), (none, none, F.col("opponent"))]
    return [F.struct(F.lit(i).alias("fam"), *[k.alias(n) for k, n in zip(key, KEY[1:])]) for i, key in enumerate(keys)]


def _game_keys() -> list[Column]:
    """The keys of a batter game in the two game families."""
    return [F.struct(F.lit(i).alias("fam"), F.col("batter").alias("k1"), k2.alias("k2"), F.lit("").alias("ks"))
            for i, k2 in enumerate([F.lit(-1).cast("long"), _long_key("home")])]


def _keyed_rows(enhanced: DataFrame) -> DataFrame:
    """Plate-appearance rows once per PA family they belong to, under the generic family key, from one scan."""
    measures = {"tracked": _flag("tracked"), "bip": _flag("bip"), "h": _flag("h"),
                "k": F.col("events").isin(*STRIKEOUT_KINDS).cast("int"),
                "bb": F.col("events").isin(*WALK_KINDS).cast("int"), "x": F.col("xba")}
    keys = _family_keys("pitcher")
    for i in (3, 4):
        keys[i] = F.when(is_known_pitcher(), keys[i])
    keys[5] = F.when(is_reliever(), keys[5])
    return enhanced.select("game_date", *PA_ORDER, *[e.alias(m) for m, e in measures.items()], F.explode(F.array(*keys)).alias("key")) \
        .where("key IS NOT NULL").select("key.*", "game_date", *PA_ORDER, *measures)


def _split_family(s: DataFrame, i: int, keys: list[str], kind: str, sfx: str) -> DataFrame:
    part = s.where(F.col("fam") == i)
    numeric = [k for k in keys if k != "opponent"]
    cols = []
    if numeric:
        cols.append(F.col("k1").alias(numeric[0]))
    if len(numeric) > 1:
        typ = "boolean" if numeric[1] in ("rhp", "rhb") else "long"
        cols.append(F.col("k2").cast(typ).alias(numeric[1]))
    if "opponent" in keys:
        cols.append(F.col("ks").alias("opponent"))
    part = part.select("game_date", *cols, *[c for c in s.columns if c not in (*KEY, "game_date")])
    if kind == "pa":
        part = part.withColumnRenamed("tracked", "tpa")
        return _pa_columns(part, keys, f"_{PA_WINDOW}pa{sfx}")
    part = part.withColumnRenamed("tracked", "tbf").withColumnRenamed("h", "hits")
    return _bf_columns(part, keys, f"_{PA_WINDOW}bf{sfx}")


def _keyed_games(games: DataFrame) -> DataFrame:
    return games.select(F.explode(F.array(*_game_keys())).alias("key"), "game_date", *GAME_ORDER, "tracked", "hg", "xhg", "pa",
                        "bip", "h", "xba_sum").select("key.*", "*").drop("key")


def _split_game_family(s: DataFrame, i: int, split: list[str], sfx: str) -> DataFrame:
    part = s.where(F.col("fam") == i)
    cols = [F.col("k1").alias("batter")] + ([F.col("k2").cast("boolean").alias(split[0])] if split else [])
    part = part.select("game_date", *cols, "rows", "tg", "hg", "xhg", "pa", "bip", "h", "xba_sum")
    full = f"_{GAMES_WINDOW}g{sfx}"
    return part.select(
        "game_date", "batter", *split,
        F.col("rows").alias(f"g{full}"),
        safe_ratio("hg", "rows").alias(f"hg_rate{full}"),
        safe_ratio("xhg", "tg").alias(f"xhg_rate{full}"),
        safe_ratio("pa", "rows").alias(f"pa_per_g{full}"),
        safe_ratio("bip", "rows").alias(f"bip_per_g{full}"),
        safe_ratio("h", "rows").alias(f"h_per_g{full}"),
        safe_ratio("xba_sum", "tg").alias(f"xh_per_g{full}"))


def _keyed_measures() -> dict[str, Column]:
    return {m: F.col(m) for m in ["tracked", "bip", "h", "k", "bb", "x"]}


def families_by_window(enhanced: DataFrame, windows: list[tuple[int, int]]) -> list[dict[str, DataFrame]]:
    """All eight morning snapshots for each (games, plate appearances), from two passes of the trailing operator.

    Columns are named after the usual windows, whatever the windows given.
    """
    games, pas = [sorted(set(sizes)) for sizes in zip(*windows)]
    pa = materialize(trailing_snapshots(_keyed_rows(enhanced), KEY, "game_date", PA_ORDER, pas,
                                        _keyed_measures(), fractional=("x",)), "pa-families")
    g = materialize(trailing_snapshots(_keyed_games(batter_game_rows(enhanced)), KEY, "game_date", GAME_ORDER, games,
                                       game_measures(), fractional=("xba_sum",)), "game-families")

    def of(states: DataFrame, n: int, measures: dict[str, Column]) -> DataFrame:
        return states.select(*KEY, "game_date", *[F.col(f"{m}_{n}").alias(m) for m in ["rows", *measures]])

    out = []
    for n_games, n_pas in windows:
        last_pas, last_games = of(pa, n_pas, _keyed_measures()), of(g, n_games, game_measures())
        out.append({name: _split_family(last_pas, i, keys, kind, sfx) for i, (name, keys, kind, sfx) in enumerate(PA_FAMILIES)} | {
            name: _split_game_family(last_games, i, split, sfx) for i, (name, split, sfx) in enumerate(GAME_FAMILIES)})
    return out


def families(enhanced: DataFrame) -> dict[str, DataFrame]:
    """All eight morning snapshots with the usual windows."""
    return families_by_window(enhanced, [(GAMES_WINDOW, PA_WINDOW)])[0]


def trailing_batter_game(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_rates(batter_game_rows(rated_at_bats(spark, source_dir)), [])


def trailing_batter_game_home(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_rates(batter_game_rows(rated_at_bats(spark, source_dir)), ["home"], suffix="_home_away")


def trailing_batter_pa(spark: SparkSession, source_dir: str) -> DataFrame:
    return pa_rates(rated_at_bats(spark, source_dir), ["batter"])


def trailing_state_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each batter's rates over the last 200 plate appearances beside those over all before, per morning."""
    rows = rated_at_bats(spark, source_dir)
    whole = history_snapshot(rows, ["batter"], "game_date", pa_measures(), fractional=("x",))
    return pa_rates(rows, ["batter"]).join(_pa_columns(whole, ["batter"], "_all"), ["game_date", "batter"])


def trailing_batter_pa_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    return pa_rates(rated_at_bats(spark, source_dir), ["batter", "rhp"], suffix="_vs_hp")


def trailing_batter_vs_pitcher(spark: SparkSession, source_dir: str) -> DataFrame:
    return pa_rates(rated_at_bats(spark, source_dir), ["batter", "pitcher"], suffix="_vs_opp_sp")


def trailing_pitcher(spark: SparkSession, source_dir: str) -> DataFrame:
    return bf_rates(pitcher_rows(rated_at_bats(spark, source_dir)), ["pitcher"])


def trailing_pitcher_side(spark: SparkSession, source_dir: str) -> DataFrame:
    return bf_rates(pitcher_rows(rated_at_bats(spark, source_dir)), ["pitcher", "rhb"], suffix="_vs_hb")


def trailing_bullpen(spark: SparkSession, source_dir: str) -> DataFrame:
    return bf_rates(bullpen_rows(rated_at_bats(spark, source_dir)), ["opponent"], suffix="_bullpen")


# ---------------------------------------------------------------- state on given dates

def keys_on_dates(slate: DataFrame, keys: list[Column]) -> DataFrame:
    """The distinct (fam, k1, k2, ks, game_date) that slate rows need."""
    return slate.select("game_date", F.explode(F.array(*keys)).alias("key")).select("key.*", "game_date").distinct()


def families_on(enhanced: DataFrame, slate: DataFrame) -> dict[str, DataFrame]:
    """Each family's state on the dates of the slate rows, made from at-bats before each date only.

    Only entities of the slate are kept before any shuffle. One pass serves all dates, however many there are.
    """
    out = {}
    pa_keys, game_keys = keys_on_dates(slate, _family_keys("opp_sp")), keys_on_dates(slate, _game_keys())
    pa_rows = _keyed_rows(enhanced).join(pa_keys.select(KEY), KEY, "left_semi")
    game_rows = _keyed_games(batter_game_rows(enhanced)).join(game_keys.select(KEY), KEY, "left_semi")
    pa = materialize(trailing_snapshot(pa_rows, KEY, "game_date", PA_ORDER, PA_WINDOW, _keyed_measures(), ("x",), pa_keys),
                     "slate-pa-families")
    g = materialize(trailing_snapshot(game_rows, KEY, "game_date", GAME_ORDER, GAMES_WINDOW, game_measures(),
                                      ("xba_sum",), game_keys), "slate-game-families")
    for i, (name, keys, kind, sfx) in enumerate(PA_FAMILIES):
        out[name] = _split_family(pa, i, keys, kind, sfx)
    for i, (name, split, sfx) in enumerate(GAME_FAMILIES):
        out[name] = _split_game_family(g, i, split, sfx)
    return out


# ---------------------------------------------------------------- labels and model input

def game_day_rows(enhanced: DataFrame) -> DataFrame:
    """One label row per (game_date, game_pk, home, team, opponent, batter)."""
    def first_known(c: str) -> Column:
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("at_bat"))).alias(c)
    days = enhanced.groupBy("game_date", "game_pk", "home", "team", "opponent", "batter").agg(
        F.count("opp_sp").alias("pa"),
        F.bool_or("h").alias("h"),
        first_known("opp_sp"), first_known("hp_to_1b"), first_known("park_factor"),
        first_known("bats"), first_known("throws"))
    bats, throws = F.col("bats"), F.col("throws")
    return days.select(
        "game_date", "game_pk", "home", "team", "opponent", "batter", "pa", "h", "opp_sp",
        "hp_to_1b", "park_factor",
        F.coalesce((bats == "R") | ((bats == "S") & (throws == "L")), F.lit(False)).alias("rhb"),
        F.coalesce(throws == "R", F.lit(False)).alias("rhp"))


def game_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_day_rows(enhanced_at_bats(spark, source_dir))


FEATURES = [
    "hp_to_1b", "park_factor",
    "hg_rate_50g", "xhg_rate_50g", "pa_per_g_50g", "bip_per_g_50g", "h_per_g_50g", "xh_per_g_50g",
    "hg_rate_50g_home_away", "xhg_rate_50g_home_away", "pa_per_g_50g_home_away",
    "bip_per_g_50g_home_away", "h_per_g_50g_home_away", "xh_per_g_50g_home_away",
    "bip_per_pa_200pa", "h_per_pa_200pa", "xh_per_pa_200pa",
    "bip_per_pa_200pa_vs_hp", "h_per_pa_200pa_vs_hp", "xh_per_pa_200pa_vs_hp",
    "k_rate_200bf", "bb_rate_200bf", "h_per_bf_200bf", "xh_per_bf_200bf",
    "k_rate_200bf_vs_hb", "bb_rate_200bf_vs_hb", "h_per_bf_200bf_vs_hb", "xh_per_bf_200bf_vs_hb",
    "k_rate_200bf_bullpen", "bb_rate_200bf_bullpen", "h_per_bf_200bf_bullpen", "xh_per_bf_200bf_bullpen",
    "pa_200pa_vs_opp_sp", "bip_per_pa_200pa_vs_opp_sp", "h_per_pa_200pa_vs_opp_sp", "xh_per_pa_200pa_vs_opp_sp",
]
ROW_KEYS = ["game_date", "game_pk", "home", "team", "opponent", "opp_sp", "batter"]


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def family_lookups(fam: dict[str, DataFrame]) -> list[tuple[str, DataFrame, list[str]]]:
    """Each family with the columns of a label or slate row that find its state, in the order of the joins."""
    starter = {"pitcher": "opp_sp"}
    return [(name, _rename(fam[name], starter if "opp_sp" in keys else {}), ["game_date", *keys]) for name, keys in [
        ("batter_game", ["batter"]), ("batter_game_home", ["batter", "home"]),
        ("batter_pa", ["batter"]), ("batter_pa_hand", ["batter", "rhp"]),
        ("pitcher", ["opp_sp"]), ("pitcher_side", ["opp_sp", "rhb"]),
        ("bullpen", ["opponent"]), ("batter_vs_pitcher", ["batter", "opp_sp"])]]


def assemble(base: DataFrame, fam: dict[str, DataFrame]) -> DataFrame:
    """Inner-join the eight families onto label/slate rows."""
    for _, state, keys in family_lookups(fam):
        base = base.join(state, keys)
    return base


def apply_thresholds(df: DataFrame, min_games: int = MIN_GAMES, min_pa: int = MIN_PA) -> DataFrame:
    return df.where((F.col("g_50g") >= min_games) & (F.col("pa_200pa") >= min_pa)
                    & (F.col("bf_200bf") >= min_pa) & (F.col("bf_200bf_bullpen") >= min_pa))


def model_input_by_window(enhanced: DataFrame, windows: list[tuple[int, int]]) -> list[DataFrame]:
    """Labelled feature rows for each (games, plate appearances): label rows joined to the eight morning snapshots, each
    at least half a window full."""
    labels, out = game_day_rows(enhanced).where(F.col("pa") >= MIN_GAME_PA), []
    if len(windows) > 1:
        labels = materialize(labels, "label-rows")
    for (games, pas), states in zip(windows, families_by_window(enhanced, windows)):
        df = apply_thresholds(assemble(labels, states), games // 2, pas // 2)
        out.append(df.select(*ROW_KEYS, "h", *[F.col(f).cast("double").alias(f) for f in FEATURES]).na.drop("any"))
    return out


def model_input_rows(enhanced: DataFrame) -> DataFrame:
    """Labelled feature rows with the usual windows."""
    return model_input_by_window(enhanced, [(GAMES_WINDOW, PA_WINDOW)])[0]


def build_model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature table for training, scoring and backtests, written first if the sources are new."""
    return derived_table(spark, source_dir, "model_input", lambda: model_input_rows(enriched_table(spark, source_dir)))


def write_model_input(enhanced: DataFrame, path: str) -> DataFrame:
    """Write the feature table of stored enriched at-bats, by season, and return the stored copy."""
    df = model_input_rows(enhanced).withColumn("season", F.year("game_date"))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("season").parquet(path))
    return enhanced.sparkSession.read.schema(df.schema).parquet(path).drop("season")
