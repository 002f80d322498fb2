"""DuckDB reference SQL of the stored-table jobs and the streamed tables."""

from __future__ import annotations

from streakline.plans.refresh_sql import AT_BATS_CTES, GAMES_CTES, PARK_FACTOR_CTES, PLAYERS_CTES, VENUES_CTES
from streakline.plans.sqltext import EVENT_LIST, HIT_IN, with_ctes

# Replayed daily batches: the rows a batch deletes for a game are those the game kept in the
# latest earlier batch that loaded it.
REFRESH_COUNTS_SQL = f"""
WITH checked AS (
  SELECT *, CAST(fetched_at AS DATE) AS batch_date,
    events IS NULL OR NOT list_contains({EVENT_LIST}, events) AS bad
  FROM pa_feed
),
kept AS (
  SELECT batch_date, game_pk, count(DISTINCT at_bat_number) AS n
  FROM (SELECT * FROM checked WHERE NOT bad
        QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_pk, batch_date))
  GROUP BY batch_date, game_pk
),
previous AS (
  SELECT k.batch_date, k.game_pk, max(p.batch_date) AS prev_date
  FROM kept k LEFT JOIN kept p ON p.game_pk = k.game_pk AND p.batch_date < k.batch_date
  GROUP BY k.batch_date, k.game_pk
),
moved AS (
  SELECT pr.batch_date, sum(coalesce(p.n, 0)) AS deleted, sum(k.n) AS added
  FROM previous pr JOIN kept k USING (batch_date, game_pk)
  LEFT JOIN kept p ON p.game_pk = pr.game_pk AND p.batch_date = pr.prev_date
  GROUP BY pr.batch_date
)
SELECT d.batch_date, CAST(coalesce(m.deleted, 0) AS BIGINT) AS deleted, CAST(coalesce(m.added, 0) AS BIGINT) AS added,
  CAST((SELECT count(*) FROM checked c WHERE c.bad AND c.batch_date = d.batch_date) AS BIGINT) AS quarantined
FROM (SELECT DISTINCT batch_date FROM checked) d LEFT JOIN moved m USING (batch_date)
"""

# The scheduled refresh of 2024-09-16 (a Monday): seasons 2024 and 2020, feed known before it.
_DAILY_FEED = """
pa_feed_window AS (
  SELECT * FROM pa_feed
  WHERE fetched_at < TIMESTAMPTZ '2024-09-16 00:00:00+00' AND year(game_date) IN (2024, 2020)
    AND game_date >= CASE WHEN year(game_date) = 2020 THEN make_date(2020, 7, 23) ELSE make_date(year(game_date), 3, 23) END
    AND game_date <= least(make_date(year(game_date), 10, 6), DATE '2024-09-15')
)
"""
DAILY_REFRESH_SQL = with_ctes(_DAILY_FEED, AT_BATS_CTES.replace("FROM pa_feed\n", "FROM pa_feed_window\n"),
                              "SELECT * FROM at_bats WHERE year(game_date) IN (2024, 2020)")

REBUILD_ALL_SEASONS_SQL = with_ctes(AT_BATS_CTES, PLAYERS_CTES, VENUES_CTES, PARK_FACTOR_CTES, GAMES_CTES, """
ab AS (SELECT CAST(year(game_date) AS INTEGER) AS season, count(*) AS n FROM at_bats WHERE year(game_date) BETWEEN 2015 AND 2024 GROUP BY 1),
gm AS (SELECT CAST(year(game_date) AS INTEGER) AS season, count(*) AS n FROM games WHERE year(game_date) BETWEEN 2015 AND 2024 GROUP BY 1),
pl AS (SELECT year AS season, count(*) AS n FROM players WHERE year BETWEEN 2015 AND 2024 GROUP BY 1),
seasons AS (SELECT season FROM ab UNION SELECT season FROM gm UNION SELECT season FROM pl)
SELECT s.season, CAST(coalesce(ab.n, 0) AS BIGINT) AS at_bats, CAST(coalesce(gm.n, 0) AS BIGINT) AS games,
  CAST(coalesce(pl.n, 0) AS BIGINT) AS players
FROM seasons s LEFT JOIN ab USING (season) LEFT JOIN gm USING (season) LEFT JOIN pl USING (season)
""")

STREAM_DAILY_COUNTS_SQL = with_ctes(AT_BATS_CTES, f"""
SELECT game_date, count(DISTINCT game_pk) AS games, count(*) AS at_bats,
  count(*) FILTER (WHERE {EVENT_LIST}[event_code + 1] IN {HIT_IN}) AS hits
FROM at_bats GROUP BY game_date
""")
