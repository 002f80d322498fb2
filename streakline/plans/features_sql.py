"""DuckDB reference SQL of the feature jobs.

The trailing families are stated here the plain way: a sliding `ROWS BETWEEN N PRECEDING AND
1 PRECEDING` window per entity, then the first row of each (entity, day). The Spark jobs
compute the same numbers from prefix sums, so the two formulations check each other.
"""

from __future__ import annotations

from streakline.plans.enrich_sql import ENHANCED_ALL
from streakline.plans.sqltext import with_ctes


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


BATTER_GAMES_CTES = """
batter_games AS (
  SELECT game_date, game_pk, home, batter, count(*) AS pa,
    count(*) FILTER (WHERE h) AS h, count(*) FILTER (WHERE bip) AS bip,
    CAST(coalesce(sum(CAST(xba AS DECIMAL(38, 12))), 0) AS DOUBLE) AS xba_sum, bool_or(tracked) AS tracked,
    count(*) FILTER (WHERE h) >= 1 AS hg, coalesce(sum(CAST(xba AS DECIMAL(38, 12))), 0) >= 1 AS xhg
  FROM enhanced GROUP BY game_date, game_pk, home, batter
  HAVING count(*) >= 3
)
"""

GAME_DAYS_CTES = """
game_days_raw AS (
  SELECT game_date, game_pk, home, team, opponent, batter,
    count(opp_sp) AS pa, bool_or(h) AS h,
    arg_min(opp_sp, at_bat) FILTER (WHERE opp_sp IS NOT NULL) AS opp_sp,
    arg_min(hp_to_1b, at_bat) FILTER (WHERE hp_to_1b IS NOT NULL) AS hp_to_1b,
    arg_min(park_factor, at_bat) FILTER (WHERE park_factor IS NOT NULL) AS park_factor,
    arg_min(bats, at_bat) FILTER (WHERE bats IS NOT NULL) AS bats,
    arg_min(throws, at_bat) FILTER (WHERE throws IS NOT NULL) AS throws
  FROM enhanced GROUP BY game_date, game_pk, home, team, opponent, batter
),
game_days AS (
  SELECT game_date, game_pk, home, team, opponent, batter, pa, h, opp_sp, hp_to_1b, park_factor,
    coalesce(bats = 'R' OR (bats = 'S' AND throws = 'L'), false) AS rhb,
    coalesce(throws = 'R', false) AS rhp
  FROM game_days_raw
)
"""


def game_family_cte(name: str, split: list[str], suffix: str, n: int = 50) -> str:
    keys = ", ".join(["batter", *split])
    sel_split = "".join(f"{s}, " for s in split)
    sfx = f"_{n}g{suffix}"
    w = f"(PARTITION BY {keys} ORDER BY game_date, game_pk, home ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"""
{name}_rows AS (
  SELECT game_date, game_pk, home, batter,
    count(*) OVER {w} AS g,
    coalesce(sum(CAST(tracked AS INTEGER)) OVER {w}, 0) AS tg,
    coalesce(sum(CAST(hg AS INTEGER)) OVER {w}, 0) AS hg,
    coalesce(sum(CAST(xhg AS INTEGER)) OVER {w}, 0) AS xhg,
    coalesce(sum(pa) OVER {w}, 0) AS pa,
    coalesce(sum(bip) OVER {w}, 0) AS bip,
    coalesce(sum(h) OVER {w}, 0) AS h,
    coalesce(sum(xba_sum) OVER {w}, 0) AS xba_sum
  FROM batter_games
  QUALIFY row_number() OVER (PARTITION BY {keys}, game_date ORDER BY game_pk, home) = 1
),
{name} AS (
  SELECT game_date, batter, {sel_split}CAST(g AS INTEGER) AS g{sfx},
    {_ratio('hg', 'g')} AS hg_rate{sfx}, {_ratio('xhg', 'tg')} AS xhg_rate{sfx},
    {_ratio('pa', 'g')} AS pa_per_g{sfx}, {_ratio('bip', 'g')} AS bip_per_g{sfx},
    {_ratio('h', 'g')} AS h_per_g{sfx}, {_ratio('xba_sum', 'tg')} AS xh_per_g{sfx}
  FROM {name}_rows
)
"""


def pa_family_cte(name: str, keys: list[str], suffix: str, n: int = 200) -> str:
    k = ", ".join(keys)
    sfx = f"_{n}pa{suffix}"
    w = f"(PARTITION BY {k} ORDER BY game_date, game_pk, home, at_bat ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"""
{name}_rows AS (
  SELECT game_date, {k},
    count(*) OVER {w} AS pa,
    coalesce(sum(CAST(tracked AS INTEGER)) OVER {w}, 0) AS tpa,
    coalesce(sum(CAST(bip AS INTEGER)) OVER {w}, 0) AS bip,
    coalesce(sum(CAST(h AS INTEGER)) OVER {w}, 0) AS h,
    coalesce(sum(coalesce(xba, 0)) OVER {w}, 0) AS x
  FROM enhanced
  QUALIFY row_number() OVER (PARTITION BY {k}, game_date ORDER BY game_pk, home, at_bat) = 1
),
{name} AS (
  SELECT game_date, {k}, CAST(pa AS INTEGER) AS pa{sfx},
    {_ratio('bip', 'pa')} AS bip_per_pa{sfx}, {_ratio('h', 'pa')} AS h_per_pa{sfx},
    {_ratio('x', 'tpa')} AS xh_per_pa{sfx}
  FROM {name}_rows
)
"""


def bf_family_cte(name: str, keys: list[str], suffix: str, where: str, n: int = 200) -> str:
    k = ", ".join(keys)
    sfx = f"_{n}bf{suffix}"
    w = f"(PARTITION BY {k} ORDER BY game_date, game_pk, home, at_bat ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"""
{name}_rows AS (
  SELECT game_date, {k},
    count(*) OVER {w} AS bf,
    coalesce(sum(CAST(tracked AS INTEGER)) OVER {w}, 0) AS tbf,
    coalesce(sum(CAST(events IN ('strikeout', 'strikeout_double_play') AS INTEGER)) OVER {w}, 0) AS k,
    coalesce(sum(CAST(events IN ('walk', 'hit_by_pitch') AS INTEGER)) OVER {w}, 0) AS bb,
    coalesce(sum(CAST(h AS INTEGER)) OVER {w}, 0) AS hits,
    coalesce(sum(coalesce(xba, 0)) OVER {w}, 0) AS x
  FROM enhanced
  WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY {k}, game_date ORDER BY game_pk, home, at_bat) = 1
),
{name} AS (
  SELECT game_date, {k}, CAST(bf AS INTEGER) AS bf{sfx},
    {_ratio('k', 'bf')} AS k_rate{sfx}, {_ratio('bb', 'bf')} AS bb_rate{sfx},
    {_ratio('hits', 'bf')} AS h_per_bf{sfx}, {_ratio('x', 'tbf')} AS xh_per_bf{sfx}
  FROM {name}_rows
)
"""


TBG_CTE = game_family_cte("tbg", [], "")
TBGH_CTE = game_family_cte("tbgh", ["home"], "_home_away")
TBP_CTE = pa_family_cte("tbp", ["batter"], "")
TBPH_CTE = pa_family_cte("tbph", ["batter", "rhp"], "_vs_hp")
TBVP_CTE = pa_family_cte("tbvp", ["batter", "pitcher"], "_vs_opp_sp")
TP_CTE = bf_family_cte("tp", ["pitcher"], "", "pitcher <> 0")
TPS_CTE = bf_family_cte("tps", ["pitcher", "rhb"], "_vs_hb", "pitcher <> 0")
TBULL_CTE = bf_family_cte("tbull", ["opponent"], "_bullpen", "pitcher IS DISTINCT FROM opp_sp")

BATTER_GAMES_SQL = with_ctes(*ENHANCED_ALL, BATTER_GAMES_CTES, "SELECT * FROM batter_games")

GAME_DAYS_SQL = with_ctes(*ENHANCED_ALL, GAME_DAYS_CTES, "SELECT * FROM game_days")

BATTER_RUNNING_TOTALS_SQL = with_ctes(*ENHANCED_ALL, BATTER_GAMES_CTES, """
SELECT game_date, game_pk, home, batter,
  count(*) OVER w AS games_before,
  coalesce(sum(pa) OVER w, 0) AS pa_before,
  coalesce(sum(h) OVER w, 0) AS h_before,
  coalesce(sum(CAST(hg AS INTEGER)) OVER w, 0) AS hg_before
FROM batter_games
WINDOW w AS (PARTITION BY batter ORDER BY game_date, game_pk, home ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
""")

TRAILING_BATTER_GAME_SQL = with_ctes(*ENHANCED_ALL, BATTER_GAMES_CTES, TBG_CTE, "SELECT * FROM tbg")
TRAILING_BATTER_GAME_HOME_SQL = with_ctes(*ENHANCED_ALL, BATTER_GAMES_CTES, TBGH_CTE, "SELECT * FROM tbgh")
TRAILING_BATTER_PA_SQL = with_ctes(*ENHANCED_ALL, TBP_CTE, "SELECT * FROM tbp")
TRAILING_BATTER_PA_HAND_SQL = with_ctes(*ENHANCED_ALL, TBPH_CTE, "SELECT * FROM tbph")
TRAILING_BATTER_VS_PITCHER_SQL = with_ctes(*ENHANCED_ALL, TBVP_CTE, "SELECT * FROM tbvp")
TRAILING_PITCHER_SQL = with_ctes(*ENHANCED_ALL, TP_CTE, "SELECT * FROM tp")
TRAILING_PITCHER_SIDE_SQL = with_ctes(*ENHANCED_ALL, TPS_CTE, "SELECT * FROM tps")
TRAILING_BULLPEN_SQL = with_ctes(*ENHANCED_ALL, TBULL_CTE, "SELECT * FROM tbull")

FEATURE_COLUMNS_SQL = """hp_to_1b, park_factor,
  hg_rate_50g, xhg_rate_50g, pa_per_g_50g, bip_per_g_50g, h_per_g_50g, xh_per_g_50g,
  hg_rate_50g_home_away, xhg_rate_50g_home_away, pa_per_g_50g_home_away,
  bip_per_g_50g_home_away, h_per_g_50g_home_away, xh_per_g_50g_home_away,
  bip_per_pa_200pa, h_per_pa_200pa, xh_per_pa_200pa,
  bip_per_pa_200pa_vs_hp, h_per_pa_200pa_vs_hp, xh_per_pa_200pa_vs_hp,
  k_rate_200bf, bb_rate_200bf, h_per_bf_200bf, xh_per_bf_200bf,
  k_rate_200bf_vs_hb, bb_rate_200bf_vs_hb, h_per_bf_200bf_vs_hb, xh_per_bf_200bf_vs_hb,
  k_rate_200bf_bullpen, bb_rate_200bf_bullpen, h_per_bf_200bf_bullpen, xh_per_bf_200bf_bullpen,
  pa_200pa_vs_opp_sp, bip_per_pa_200pa_vs_opp_sp, h_per_pa_200pa_vs_opp_sp, xh_per_pa_200pa_vs_opp_sp"""

MODEL_INPUT_CTES = f"""
model_joined AS (
  SELECT d.game_date, d.game_pk, d.home, d.team, d.opponent, d.opp_sp, d.batter, d.h, d.pa,
    d.hp_to_1b, CAST(d.park_factor AS DOUBLE) AS park_factor,
    tbg.g_50g, tbg.hg_rate_50g, tbg.xhg_rate_50g, tbg.pa_per_g_50g, tbg.bip_per_g_50g, tbg.h_per_g_50g, tbg.xh_per_g_50g,
    tbgh.hg_rate_50g_home_away, tbgh.xhg_rate_50g_home_away, tbgh.pa_per_g_50g_home_away,
    tbgh.bip_per_g_50g_home_away, tbgh.h_per_g_50g_home_away, tbgh.xh_per_g_50g_home_away,
    tbp.pa_200pa, tbp.bip_per_pa_200pa, tbp.h_per_pa_200pa, tbp.xh_per_pa_200pa,
    tbph.bip_per_pa_200pa_vs_hp, tbph.h_per_pa_200pa_vs_hp, tbph.xh_per_pa_200pa_vs_hp,
    tp.bf_200bf, tp.k_rate_200bf, tp.bb_rate_200bf, tp.h_per_bf_200bf, tp.xh_per_bf_200bf,
    tps.k_rate_200bf_vs_hb, tps.bb_rate_200bf_vs_hb, tps.h_per_bf_200bf_vs_hb, tps.xh_per_bf_200bf_vs_hb,
    tbull.bf_200bf_bullpen, tbull.k_rate_200bf_bullpen, tbull.bb_rate_200bf_bullpen,
    tbull.h_per_bf_200bf_bullpen, tbull.xh_per_bf_200bf_bullpen,
    CAST(tbvp.pa_200pa_vs_opp_sp AS DOUBLE) AS pa_200pa_vs_opp_sp, tbvp.bip_per_pa_200pa_vs_opp_sp,
    tbvp.h_per_pa_200pa_vs_opp_sp, tbvp.xh_per_pa_200pa_vs_opp_sp
  FROM game_days d
  JOIN tbg ON tbg.game_date = d.game_date AND tbg.batter = d.batter
  JOIN tbgh ON tbgh.game_date = d.game_date AND tbgh.batter = d.batter AND tbgh.home = d.home
  JOIN tbp ON tbp.game_date = d.game_date AND tbp.batter = d.batter
  JOIN tbph ON tbph.game_date = d.game_date AND tbph.batter = d.batter AND tbph.rhp = d.rhp
  JOIN tp ON tp.game_date = d.game_date AND tp.pitcher = d.opp_sp
  JOIN tps ON tps.game_date = d.game_date AND tps.pitcher = d.opp_sp AND tps.rhb = d.rhb
  JOIN tbull ON tbull.game_date = d.game_date AND tbull.opponent = d.opponent
  JOIN tbvp ON tbvp.game_date = d.game_date AND tbvp.batter = d.batter AND tbvp.pitcher = d.opp_sp
  WHERE d.pa >= 3 AND tbg.g_50g >= 25 AND tbp.pa_200pa >= 100 AND tp.bf_200bf >= 100
    AND tbull.bf_200bf_bullpen >= 100
),
model_input AS (
  SELECT game_date, game_pk, home, team, opponent, opp_sp, batter, h,
    {FEATURE_COLUMNS_SQL}
  FROM model_joined
  WHERE COLUMNS(*) IS NOT NULL
)
"""

MODEL_INPUT_ALL = (*ENHANCED_ALL, BATTER_GAMES_CTES, GAME_DAYS_CTES, TBG_CTE, TBGH_CTE, TBP_CTE,
                   TBPH_CTE, TBVP_CTE, TP_CTE, TPS_CTE, TBULL_CTE, MODEL_INPUT_CTES)

BUILD_MODEL_INPUT_SQL = with_ctes(*MODEL_INPUT_ALL, "SELECT * FROM model_input")

BATTER_HIT_STREAKS_SQL = with_ctes(*ENHANCED_ALL, BATTER_GAMES_CTES, """
marked AS (
  SELECT batter, game_date, hg,
    sum(CASE WHEN hg THEN 0 ELSE 1 END) OVER (PARTITION BY batter ORDER BY game_date, game_pk, home
                                             ROWS UNBOUNDED PRECEDING) AS isl
  FROM batter_games
)
SELECT batter, min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS games
FROM marked WHERE hg GROUP BY batter, isl
""")
