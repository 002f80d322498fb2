"""DuckDB reference SQL of the slate queries."""

from __future__ import annotations

from streakline.plans.enrich_sql import ENHANCED_ALL
from streakline.plans.features_sql import BATTER_GAMES_CTES, FEATURE_COLUMNS_SQL
from streakline.plans.refresh_sql import PARK_FACTOR_CTES, VENUES_CTES
from streakline.plans.sqltext import with_ctes


def _hand(x: str) -> str:
    return f"CASE WHEN substr({x}, 1, 1) IN ('l', 'r', 's') THEN upper(substr({x}, 1, 1)) ELSE 'R' END"


SLATE_CTES = f"""
slate_day AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM slate_units),
units_d AS (
  SELECT DISTINCT ON (feedId) u.*
  FROM slate_units u, slate_day
  WHERE CAST(u.fetched_at AS DATE) = slate_day.d
  QUALIFY u.fetched_at = max(u.fetched_at) OVER (PARTITION BY u.feedId)
),
units_ok AS (
  SELECT u.* FROM units_d u, slate_day WHERE substr(u.lockDateTime, 1, 10) = strftime(slate_day.d, '%Y-%m-%d')
),
players_d AS (
  SELECT DISTINCT ON (id) p.*
  FROM slate_players p, slate_day
  WHERE CAST(p.fetched_at AS DATE) = slate_day.d
  QUALIFY p.fetched_at = max(p.fetched_at) OVER (PARTITION BY p.id)
),
entries AS (
  SELECT u.feedId AS game_pk, u.awaySquadId, u.homeSquadId, u.awayProbablePitcherId, u.homeProbablePitcherId,
    u.lockDateTime, unnest(u.lineups) AS e
  FROM units_ok u
),
slate_joined AS (
  SELECT e.game_pk, p.squadId = e.homeSquadId AS home,
    CASE WHEN p.squadId = e.homeSquadId THEN hs.abbreviation ELSE aws.abbreviation END AS team,
    CASE WHEN p.squadId = e.homeSquadId THEN aws.abbreviation ELSE hs.abbreviation END AS opponent,
    p.feedId AS batter, strptime(substr(e.lockDateTime, 1, 16), '%Y-%m-%dT%H:%M') AS game_time,
    CAST(floor(e.e.lineupNumber / 100) AS INTEGER) AS slot, p.name, {_hand('p.handedness')} AS bats,
    sp.feedId AS opp_sp, sp.name AS opp_sp_name, {_hand('sp.handedness')} AS throws
  FROM entries e
  JOIN squads aws ON aws.id = e.awaySquadId
  JOIN squads hs ON hs.id = e.homeSquadId
  JOIN players_d p ON p.id = e.e.playerId AND p.status = 'active' AND p.position <> 'pitcher'
  JOIN players_d sp ON sp.id = CASE WHEN p.squadId = e.homeSquadId THEN e.awayProbablePitcherId ELSE e.homeProbablePitcherId END
),
slate AS (
  SELECT (SELECT d FROM slate_day) AS game_date, s.game_pk, s.home, s.team, s.opponent, s.batter, s.game_time,
    CAST(CASE WHEN s.slot > 0 THEN s.slot
              WHEN coalesce(max(s.slot) OVER (PARTITION BY s.game_pk, s.team) > 0, false) THEN 10 ELSE 0 END AS INTEGER) AS lineup,
    s.name, s.bats, s.opp_sp, s.opp_sp_name, s.throws,
    CAST(coalesce(pf.park_factor, 100) AS INTEGER) AS park_factor
  FROM slate_joined s
  LEFT JOIN venues v ON v.season = year((SELECT d FROM slate_day)) AND v.game_pk = s.game_pk
  LEFT JOIN park_factors pf ON pf.venue_id = v.venue_id AND pf.year = year((SELECT d FROM slate_day))
)
"""

TODAYS_SLATE_SQL = with_ctes(VENUES_CTES, PARK_FACTOR_CTES, SLATE_CTES, "SELECT * FROM slate")

ASOF_STATE_SQL = with_ctes(*ENHANCED_ALL, """
slate_day AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM slate_units),
asof_rows AS (
  SELECT *, row_number() OVER (PARTITION BY batter ORDER BY game_date DESC, game_pk DESC, home DESC, at_bat DESC) AS rn
  FROM enhanced WHERE game_date < (SELECT d FROM slate_day)
)
SELECT batter, CAST(count(*) AS INTEGER) AS pa_200pa,
  CAST(count(*) FILTER (WHERE bip) AS DOUBLE) / count(*) AS bip_per_pa_200pa,
  CAST(count(*) FILTER (WHERE h) AS DOUBLE) / count(*) AS h_per_pa_200pa,
  coalesce(sum(coalesce(xba, 0)) / NULLIF(count(*) FILTER (WHERE tracked), 0), 0.0) AS xh_per_pa_200pa
FROM asof_rows WHERE rn <= 200 GROUP BY batter
""")

PAST_DAY_SLATE_SQL = with_ctes(*ENHANCED_ALL, """
SELECT game_date, game_pk, home, team, opponent, batter,
  arg_min(name, at_bat) FILTER (WHERE name IS NOT NULL) AS name,
  arg_min(lineup, at_bat) FILTER (WHERE lineup IS NOT NULL) AS lineup,
  arg_min(opp_sp_name, at_bat) FILTER (WHERE opp_sp_name IS NOT NULL) AS opp_sp_name,
  count(*) FILTER (WHERE h) AS h
FROM enhanced
WHERE game_date = (SELECT max(game_date) FROM enhanced) AND lineup IS NOT NULL
GROUP BY game_date, game_pk, home, team, opponent, batter
""")


def _ratio(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / NULLIF({den}, 0), 0.0)"


def _asof_rows(name: str, source: str, keys: list[str], order: str, n: int, where: str = "TRUE") -> str:
    k = ", ".join(keys)
    return f"""
{name}_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY {order}) AS rn
    FROM {source} WHERE game_date < (SELECT d FROM slate_day) AND {where}
  ) WHERE rn <= {n}
)"""


def _asof_pa(name: str, keys: list[str], sfx: str) -> str:
    k = ", ".join(keys)
    return _asof_rows(name, "enhanced", keys, "game_date DESC, game_pk DESC, home DESC, at_bat DESC", 200) + f""",
{name} AS (
  SELECT {k}, count(*) AS pa{sfx}, {_ratio("count(*) FILTER (WHERE bip)", "count(*)")} AS bip_per_pa{sfx},
    {_ratio("count(*) FILTER (WHERE h)", "count(*)")} AS h_per_pa{sfx},
    {_ratio("sum(coalesce(xba, 0))", "count(*) FILTER (WHERE tracked)")} AS xh_per_pa{sfx}
  FROM {name}_last GROUP BY {k}
)"""


def _asof_bf(name: str, keys: list[str], sfx: str, where: str) -> str:
    k = ", ".join(keys)
    return _asof_rows(name, "enhanced", keys, "game_date DESC, game_pk DESC, home DESC, at_bat DESC", 200, where) + f""",
{name} AS (
  SELECT {k}, count(*) AS bf{sfx},
    {_ratio("count(*) FILTER (WHERE events IN ('strikeout', 'strikeout_double_play'))", "count(*)")} AS k_rate{sfx},
    {_ratio("count(*) FILTER (WHERE events IN ('walk', 'hit_by_pitch'))", "count(*)")} AS bb_rate{sfx},
    {_ratio("count(*) FILTER (WHERE h)", "count(*)")} AS h_per_bf{sfx},
    {_ratio("sum(coalesce(xba, 0))", "count(*) FILTER (WHERE tracked)")} AS xh_per_bf{sfx}
  FROM {name}_last GROUP BY {k}
)"""


def _asof_games(name: str, keys: list[str], sfx: str) -> str:
    k = ", ".join(keys)
    return _asof_rows(name, "batter_games", keys, "game_date DESC, game_pk DESC, home DESC", 50) + f""",
{name} AS (
  SELECT {k}, count(*) AS g{sfx},
    {_ratio("count(*) FILTER (WHERE hg)", "count(*)")} AS hg_rate{sfx},
    {_ratio("count(*) FILTER (WHERE xhg)", "count(*) FILTER (WHERE tracked)")} AS xhg_rate{sfx},
    {_ratio("sum(pa)", "count(*)")} AS pa_per_g{sfx}, {_ratio("sum(bip)", "count(*)")} AS bip_per_g{sfx},
    {_ratio("sum(h)", "count(*)")} AS h_per_g{sfx}, {_ratio("sum(xba_sum)", "count(*) FILTER (WHERE tracked)")} AS xh_per_g{sfx}
  FROM {name}_last GROUP BY {k}
)"""


_FEATURE_NAMES = [c.strip() for c in FEATURE_COLUMNS_SQL.replace("\n", " ").split(",")]
_FILLED = [f for f in _FEATURE_NAMES if f not in ("hp_to_1b", "park_factor")] + [
    "g_50g", "pa_200pa", "bf_200bf", "bf_200bf_bullpen"]

SLATE_FEATURES_SQL = with_ctes(
    *ENHANCED_ALL, BATTER_GAMES_CTES, SLATE_CTES,
    _asof_games("ag", ["batter"], "_50g"), _asof_games("agh", ["batter", "home"], "_50g_home_away"),
    _asof_pa("ap", ["batter"], "_200pa"), _asof_pa("aph", ["batter", "rhp"], "_200pa_vs_hp"),
    _asof_pa("avp", ["batter", "pitcher"], "_200pa_vs_opp_sp"),
    _asof_bf("abf", ["pitcher"], "_200bf", "pitcher <> 0"),
    _asof_bf("abfs", ["pitcher", "rhb"], "_200bf_vs_hb", "pitcher <> 0"),
    _asof_bf("abull", ["opponent"], "_200bf_bullpen", "pitcher IS DISTINCT FROM opp_sp"),
    f"""
slate_base AS (
  SELECT *, coalesce(throws = 'R', false) AS s_rhp,
    coalesce(bats = 'R' OR (bats = 'S' AND throws = 'L'), false) AS s_rhb
  FROM slate WHERE opp_sp IS NOT NULL AND opp_sp <> 0
),
latest_hp AS (
  SELECT batter, arg_max(hp_to_1b, (game_date, game_pk, home, at_bat)) FILTER (WHERE hp_to_1b IS NOT NULL) AS hp_to_1b
  FROM enhanced GROUP BY batter
),
slate_featured AS (
  SELECT s.game_date, s.game_pk, s.home, s.team, s.opponent, s.opp_sp, s.batter,
    lh.hp_to_1b, CAST(s.park_factor AS DOUBLE) AS park_factor,
    {", ".join(f"coalesce({f}, 0) AS {f}" for f in _FILLED)}
  FROM slate_base s
  LEFT JOIN latest_hp lh ON lh.batter = s.batter
  LEFT JOIN ag ON ag.batter = s.batter
  LEFT JOIN agh ON agh.batter = s.batter AND agh.home = s.home
  LEFT JOIN ap ON ap.batter = s.batter
  LEFT JOIN aph ON aph.batter = s.batter AND aph.rhp = s.s_rhp
  LEFT JOIN avp ON avp.batter = s.batter AND avp.pitcher = s.opp_sp
  LEFT JOIN abf ON abf.pitcher = s.opp_sp
  LEFT JOIN abfs ON abfs.pitcher = s.opp_sp AND abfs.rhb = s.s_rhb
  LEFT JOIN abull ON abull.opponent = s.opponent
)
SELECT game_date, game_pk, home, team, opponent, opp_sp, batter,
  {", ".join(f"CAST({f} AS DOUBLE) AS {f}" for f in _FEATURE_NAMES)}
FROM slate_featured
WHERE g_50g >= 25 AND pa_200pa >= 100 AND bf_200bf >= 100 AND bf_200bf_bullpen >= 100
  AND COLUMNS(*) IS NOT NULL
""")
