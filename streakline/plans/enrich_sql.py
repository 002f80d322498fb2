"""DuckDB reference SQL of the enrichment jobs."""

from __future__ import annotations

from streakline.plans.refresh_sql import (
    AT_BATS_CTES, GAMES_CTES, PARK_FACTOR_CTES, PLAYERS_CTES, VENUES_CTES,
)
from streakline.plans.sqltext import EVENT_LIST, HIT_IN, with_ctes

# Ordinary least squares of hp_to_1b on (bats = 'R', speed) from population moments.
HP_FIT_CTES = """
hp_rows AS (
  SELECT CASE WHEN bats = 'R' THEN 1.0 ELSE 0.0 END AS x1, speed AS x2, hp_to_1b AS y
  FROM players WHERE hp_to_1b IS NOT NULL AND speed IS NOT NULL
),
hp_moments AS (
  SELECT count(*) AS n, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
    var_pop(x1) AS v11, var_pop(x2) AS v22, covar_pop(x1, x2) AS v12,
    covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, var_pop(y) AS vy
  FROM hp_rows
),
hp_solved AS (
  SELECT *, v11 * v22 - v12 * v12 AS det,
    (v11 * v22 - v12 * v12) > 1e-12 * v11 * v22 AS full_rank
  FROM hp_moments
),
hp_coef AS (
  SELECT n,
    CASE WHEN n = 0 THEN NULL
         WHEN full_rank THEN (c1 * v22 - c2 * v12) / det
         WHEN v22 > 0 THEN 0.0 WHEN v11 > 0 THEN c1 / v11 ELSE 0.0 END AS b1,
    CASE WHEN n = 0 THEN NULL
         WHEN full_rank THEN (c2 * v11 - c1 * v12) / det
         WHEN v22 > 0 THEN c2 / v22 ELSE 0.0 END AS b2,
    m1, m2, my, c1, c2, vy
  FROM hp_solved
),
hp_fit AS (
  SELECT n, my - b1 * m1 - b2 * m2 AS b0, b1, b2,
    CASE WHEN vy > 0 THEN (b1 * c1 + b2 * c2) / vy END AS r2
  FROM hp_coef
)
"""

ENHANCED_CTES = f"""
named_at_bats AS (
  SELECT *, coalesce({EVENT_LIST}[event_code + 1], CAST(event_code AS VARCHAR)) AS events FROM at_bats
),
event_medians AS (
  SELECT events, count(*) AS n, count(xba) AS n_xba, median(xba) AS median_xba,
    coalesce(median(xba) > 0, false) AS bip
  FROM named_at_bats GROUP BY events
),
game_tracking AS (
  SELECT game_pk, coalesce(sum(xba), 0) AS xba_sum, coalesce(sum(xba), 0) > 0 AS tracked
  FROM at_bats GROUP BY game_pk
),
first_at_bats AS (
  SELECT game_pk, home, batter, min(at_bat) AS first_at_bat FROM at_bats GROUP BY game_pk, home, batter
),
lineups AS (
  SELECT game_pk, home, batter, first_at_bat,
    CAST(CASE WHEN row_number() OVER (PARTITION BY game_pk, home ORDER BY first_at_bat) <= 9
         THEN row_number() OVER (PARTITION BY game_pk, home ORDER BY first_at_bat) END AS INTEGER) AS lineup
  FROM first_at_bats
),
enhanced AS (
  SELECT a.game_date, a.game_pk, a.home,
    CASE WHEN a.home THEN g.home_team ELSE g.away_team END AS team,
    CASE WHEN a.home THEN g.away_team ELSE g.home_team END AS opponent,
    a.at_bat, a.batter, a.pitcher, a.xba, a.rhb, a.rhp, a.events,
    CAST(coalesce(g.park_factor, 100) AS INTEGER) AS park_factor,
    CASE WHEN a.home THEN g.away_starter ELSE g.home_starter END AS opp_sp,
    pb.name,
    coalesce(pb.hp_to_1b, CASE WHEN pb.speed IS NOT NULL
      THEN round_even(f.b0 + f.b1 * CAST(a.rhb AS INTEGER) + f.b2 * pb.speed, 2) END) AS hp_to_1b,
    pb.bats, pp.throws, pp.name AS opp_sp_name, l.lineup,
    a.events IN {HIT_IN} AS h, coalesce(em.bip, false) AS bip, t.tracked
  FROM named_at_bats a
  JOIN games g ON g.game_pk = a.game_pk
  LEFT JOIN players pb ON pb.year = year(a.game_date) AND pb.player_id = a.batter
  LEFT JOIN players pp ON pp.year = year(a.game_date) AND pp.player_id = a.pitcher
  LEFT JOIN lineups l ON l.game_pk = a.game_pk AND l.home = a.home AND l.batter = a.batter
  LEFT JOIN event_medians em ON em.events = a.events
  JOIN game_tracking t ON t.game_pk = a.game_pk
  CROSS JOIN hp_fit f
)
"""

ENHANCED_ALL = (AT_BATS_CTES, PLAYERS_CTES, VENUES_CTES, PARK_FACTOR_CTES, GAMES_CTES,
                HP_FIT_CTES, ENHANCED_CTES)

EVENT_MEDIAN_XBA_SQL = with_ctes(*ENHANCED_ALL, "SELECT events, n, n_xba, median_xba, bip FROM event_medians")

TRACKED_GAMES_SQL = with_ctes(*ENHANCED_ALL, "SELECT * FROM game_tracking")

LINEUP_SLOT_SQL = with_ctes(*ENHANCED_ALL, "SELECT * FROM lineups")

HP_TO_1B_REGRESSION_SQL = with_ctes(PLAYERS_CTES, HP_FIT_CTES, "SELECT n, b0, b1, b2, r2 FROM hp_fit")

IMPUTE_HP_TO_1B_SQL = with_ctes(PLAYERS_CTES, HP_FIT_CTES, """
SELECT p.year, p.player_id,
  coalesce(p.hp_to_1b, CASE WHEN p.speed IS NOT NULL
    THEN round_even(f.b0 + f.b1 * (CASE WHEN p.bats = 'R' THEN 1 ELSE 0 END) + f.b2 * p.speed, 2) END) AS hp_to_1b_filled,
  p.hp_to_1b IS NULL AND p.speed IS NOT NULL AND f.b0 IS NOT NULL AS imputed
FROM players p CROSS JOIN hp_fit f
""")

ENHANCE_AT_BATS_SQL = with_ctes(*ENHANCED_ALL, "SELECT * FROM enhanced")

LATEST_HP_TO_1B_SQL = with_ctes(*ENHANCED_ALL, """
SELECT batter, arg_max(hp_to_1b, (game_date, game_pk, home, at_bat)) FILTER (WHERE hp_to_1b IS NOT NULL) AS hp_to_1b
FROM enhanced GROUP BY batter
""")

COLUMN_PROFILE_SQL = with_ctes(PLAYERS_CTES, """
SELECT 'bats' AS "column", bats AS value, count(*) AS n FROM players GROUP BY bats
UNION ALL SELECT 'hp_to_1b', 'null', count(*) FILTER (WHERE hp_to_1b IS NULL) FROM players
UNION ALL SELECT 'hp_to_1b', 'not null', count(hp_to_1b) FROM players
UNION ALL SELECT 'speed', 'null', count(*) FILTER (WHERE speed IS NULL) FROM players
UNION ALL SELECT 'speed', 'not null', count(speed) FROM players
""")
