"""DuckDB reference SQL of the refresh jobs (at-bats, players, games and their sources)."""

from __future__ import annotations

from streakline.plans.sqltext import EVENT_LIST, with_ctes

# Loadable feed rows of each game's newest pull, once per (game_pk, at_bat_number).
AT_BATS_CTES = f"""
feed_checked AS (
  SELECT *,
    CASE WHEN events IS NULL THEN 'null'
         WHEN NOT list_contains({EVENT_LIST}, events) THEN 'unknown' END AS reason
  FROM pa_feed
),
feed_newest AS (
  SELECT * FROM feed_checked WHERE reason IS NULL
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY game_pk)
),
at_bats AS (
  SELECT DISTINCT ON (game_pk, at_bat_number)
    game_pk, at_bat_number AS at_bat, game_date, batter, pitcher,
    estimated_ba_using_speedangle AS xba,
    coalesce(lower(trim(inning_topbot)) = 'bot', false) AS home,
    coalesce(stand = 'R', false) AS rhb,
    coalesce(p_throws = 'R', false) AS rhp,
    CAST(list_position({EVENT_LIST}, events) - 1 AS INTEGER) AS event_code,
    away_team, home_team
  FROM feed_newest
  ORDER BY game_pk, at_bat_number
)
"""

# Latest roster document per (circuit, season), one entry per (season, id); speed rows once.
PLAYERS_CTES = """
roster_docs AS (
  SELECT * FROM people_docs
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY circuit_id, season)
),
roster_parsed AS (
  SELECT doc_id, season, fetched_at,
    json_transform(body, '{"people": [{"id": "BIGINT", "fullName": "VARCHAR", "active": "BOOLEAN",
      "primaryPosition": {"abbreviation": "VARCHAR"}, "batSide": {"code": "VARCHAR"},
      "pitchHand": {"code": "VARCHAR"}}]}').people AS ppl
  FROM roster_docs
),
roster_entries AS (
  SELECT doc_id, season, fetched_at, pos, ppl[pos] AS p
  FROM (SELECT *, unnest(generate_series(1, CAST(len(ppl) AS BIGINT))) AS pos FROM roster_parsed)
),
roster AS (
  SELECT CAST(season AS INTEGER) AS season, p.id AS id, p.fullName AS full_name, p.active AS active,
    p.primaryPosition.abbreviation AS position, p.batSide.code AS bats, p.pitchHand.code AS throws
  FROM roster_entries
  WHERE p.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, p.id ORDER BY fetched_at DESC, doc_id, pos) = 1
),
speed AS (
  SELECT DISTINCT ON (season, player_id)
    season AS year, player_id, hp_to_1b, sprint_speed AS speed
  FROM sprint_speed
),
players AS (
  SELECT coalesce(r.season, s.year) AS year, coalesce(r.id, s.player_id) AS player_id,
    r.full_name AS name, r.bats, r.throws, s.hp_to_1b, s.speed
  FROM roster r FULL OUTER JOIN speed s ON r.season = s.year AND r.id = s.player_id
)
"""

# Venues of the latest schedule documents and park factors of the latest page with data.
VENUES_CTES = """
sched_docs AS (
  SELECT * FROM schedule_docs
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY circuit_id, season)
),
sched_parsed AS (
  SELECT doc_id, season, fetched_at,
    json_transform(body, '{"dates": [{"date": "VARCHAR", "games": [{"gamePk": "BIGINT",
      "status": {"detailedState": "VARCHAR"}, "venue": {"id": "BIGINT"}}]}]}').dates AS dates
  FROM sched_docs
),
sched_dates AS (
  SELECT doc_id, season, fetched_at, dpos, dates[dpos] AS d
  FROM (SELECT *, unnest(generate_series(1, CAST(len(dates) AS BIGINT))) AS dpos FROM sched_parsed)
),
sched_games AS (
  SELECT doc_id, season, fetched_at, dpos, gpos, d.date AS gdate, d.games[gpos] AS g
  FROM (SELECT *, unnest(generate_series(1, CAST(len(d.games) AS BIGINT))) AS gpos FROM sched_dates)
),
venues AS (
  SELECT CAST(season AS INTEGER) AS season, g.gamePk AS game_pk, CAST(gdate AS DATE) AS game_date,
    g.venue.id AS venue_id, g.status.detailedState AS state
  FROM sched_games
  WHERE g.gamePk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY season, g.gamePk ORDER BY fetched_at DESC, doc_id, dpos, gpos) = 1
)
"""

PARK_FACTOR_CTES = r"""
pf_pages AS (
  SELECT fetched_at, page_id, regexp_extract(html, 'var data = (\[.*\])', 1) AS arr FROM park_pages
),
pf_page AS (
  SELECT arr FROM pf_pages
  WHERE arr <> '' AND json_valid(arr) AND json_type(arr) = 'ARRAY'
  ORDER BY fetched_at DESC, page_id DESC
  LIMIT 1
),
pf_elems AS (
  SELECT epos, json_extract(arr, '$[' || (epos - 1) || ']') AS e
  FROM pf_page, generate_series(1, CAST(json_array_length(arr) AS BIGINT)) AS t(epos)
),
pf_keys AS (
  SELECT epos, e, unnest(json_keys(e)) AS k FROM pf_elems WHERE json_type(e) = 'OBJECT'
),
pf_values AS (
  SELECT epos,
    TRY_CAST(json_extract_string(e, '$.venue_id') AS BIGINT) AS venue_id,
    CAST(regexp_extract(k, '^metric_value_([0-9]+)$', 1) AS INTEGER) AS year,
    json_type(e, '$."' || k || '"') AS t,
    json_extract_string(e, '$."' || k || '"') AS txt
  FROM pf_keys
  WHERE regexp_matches(k, '^metric_value_([0-9]+)$')
),
park_factors AS (
  SELECT venue_id, year, TRY_CAST(trim(txt) AS INTEGER) AS park_factor
  FROM pf_values
  WHERE venue_id IS NOT NULL AND t = 'VARCHAR' AND regexp_matches(txt, '^\s*[+-]?[0-9]+\s*$')
    AND TRY_CAST(trim(txt) AS INTEGER) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY venue_id, year ORDER BY epos) = 1
)
"""

GAMES_CTES = """
games_base AS (
  SELECT game_pk,
    arg_min(game_date, at_bat) AS game_date,
    arg_min(away_team, at_bat) AS away_team,
    arg_min(home_team, at_bat) AS home_team,
    arg_min(pitcher, at_bat) FILTER (WHERE home) AS away_starter,
    arg_min(pitcher, at_bat) FILTER (WHERE NOT home) AS home_starter
  FROM at_bats GROUP BY game_pk
),
games AS (
  SELECT g.game_pk, g.game_date, g.away_team, g.home_team, g.away_starter, g.home_starter,
    CAST(pf.park_factor AS INTEGER) AS park_factor
  FROM games_base g
  LEFT JOIN venues v ON v.season = year(g.game_date) AND v.game_pk = g.game_pk
  LEFT JOIN park_factors pf ON pf.venue_id = v.venue_id AND pf.year = year(g.game_date)
)
"""

REFRESH_AT_BATS_SQL = with_ctes(AT_BATS_CTES, "SELECT * FROM at_bats")

UNKNOWN_EVENTS_SQL = with_ctes(AT_BATS_CTES, """
SELECT game_pk, at_bat_number, fetched_at, events, reason FROM feed_checked WHERE reason IS NOT NULL
""")

SPRINT_SPEED_LOAD_SQL = with_ctes(PLAYERS_CTES, "SELECT year, player_id, hp_to_1b, speed FROM speed")

REFRESH_PLAYERS_SQL = with_ctes(PLAYERS_CTES, "SELECT * FROM players")

PEOPLE_ROSTER_SQL = with_ctes(PLAYERS_CTES, "SELECT * FROM roster")

GAME_VENUES_SQL = with_ctes(VENUES_CTES, "SELECT * FROM venues")

PARK_FACTORS_SQL = with_ctes(PARK_FACTOR_CTES, "SELECT * FROM park_factors")

STARTING_PITCHERS_SQL = with_ctes(AT_BATS_CTES, """
SELECT game_pk,
  arg_min(pitcher, at_bat) FILTER (WHERE home) AS away_starter,
  arg_min(pitcher, at_bat) FILTER (WHERE NOT home) AS home_starter
FROM at_bats GROUP BY game_pk
""")

REFRESH_GAMES_SQL = with_ctes(AT_BATS_CTES, VENUES_CTES, PARK_FACTOR_CTES, GAMES_CTES,
                              "SELECT * FROM games")

SINCE_SCAN_SQL = with_ctes(AT_BATS_CTES, VENUES_CTES, PARK_FACTOR_CTES, GAMES_CTES, """
SELECT * FROM at_bats
WHERE game_pk IN (SELECT game_pk FROM games WHERE game_date >= DATE '2023-01-01')
""")
