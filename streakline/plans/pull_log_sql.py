"""DuckDB reference SQL of the log of changes by pull."""

from __future__ import annotations

from streakline.constants import EVENT_KINDS, HIT_KINDS
from streakline.plans.refresh_sql import AT_BATS_CTES
from streakline.plans.sqltext import EVENT_LIST, with_ctes

HIT_CODES = [EVENT_KINDS.index(kind) for kind in HIT_KINDS]

# Each pull's rows are full-joined with those of the same game's pull before it.
AT_BAT_CHANGES_SQL = with_ctes(AT_BATS_CTES, f"""
versions AS (
  SELECT DISTINCT ON (game_pk, fetched_at, at_bat_number)
    fetched_at, game_pk, at_bat_number AS at_bat, game_date, batter, pitcher, estimated_ba_using_speedangle AS xba,
    coalesce(lower(trim(inning_topbot)) = 'bot', false) AS home, coalesce(stand = 'R', false) AS rhb,
    coalesce(p_throws = 'R', false) AS rhp, CAST(list_position({EVENT_LIST}, events) - 1 AS INTEGER) AS event_code,
    away_team, home_team
  FROM feed_checked WHERE reason IS NULL
),
pulls AS (
  SELECT game_pk, fetched_at, lag(fetched_at) OVER (PARTITION BY game_pk ORDER BY fetched_at) AS earlier
  FROM (SELECT DISTINCT game_pk, fetched_at FROM versions)
),
new_rows AS (SELECT v.*, p.fetched_at AS changed_at FROM versions v JOIN pulls p USING (game_pk, fetched_at)),
old_rows AS (SELECT v.*, p.fetched_at AS changed_at FROM versions v JOIN pulls p ON v.game_pk = p.game_pk AND v.fetched_at = p.earlier),
compared AS (
  SELECT coalesce(n.changed_at, o.changed_at) AS changed_at, n, o
  FROM new_rows n FULL JOIN old_rows o ON n.game_pk = o.game_pk AND n.at_bat = o.at_bat AND n.changed_at = o.changed_at
),
told AS (
  SELECT changed_at, CASE WHEN n.game_pk IS NULL THEN o ELSE n END AS r,
    CASE WHEN o.game_pk IS NULL THEN 'added' WHEN n.game_pk IS NULL THEN 'removed' ELSE 'changed' END AS change,
    coalesce(list_contains({HIT_CODES}, o.event_code), false) AS was_hit, coalesce(list_contains({HIT_CODES}, n.event_code), false) AS is_hit
  FROM compared
  WHERE (n.game_date, n.batter, n.pitcher, n.xba, n.home, n.rhb, n.rhp, n.event_code, n.away_team, n.home_team)
    IS DISTINCT FROM (o.game_date, o.batter, o.pitcher, o.xba, o.home, o.rhb, o.rhp, o.event_code, o.away_team, o.home_team)
)
SELECT changed_at, r.game_pk, r.at_bat, change, r.game_date, r.batter, r.pitcher, r.xba, r.home, r.rhb, r.rhp, r.event_code,
  r.away_team, r.home_team, was_hit, is_hit
FROM told
""")
