"""DuckDB reference SQL of the calendar queries."""

from __future__ import annotations

from streakline.plans.refresh_sql import AT_BATS_CTES
from streakline.plans.sqltext import with_ctes

MONTH_BOUNDS_SQL = """
SELECT year, month, make_date(year, month, 1) AS month_start, last_day(make_date(year, month, 1)) AS month_end,
  CAST(make_date(year, month, 1) AS TIMESTAMP) AS month_start_ts
FROM (SELECT DISTINCT CAST(year(game_date) AS INTEGER) AS year, CAST(month(game_date) AS INTEGER) AS month FROM pa_feed)
"""

SEASON_BOUNDS_SQL = with_ctes(AT_BATS_CTES, """
SELECT CAST(year(game_date) AS INTEGER) AS season, min(game_date) AS first_date, max(game_date) AS last_date,
  count(DISTINCT game_date) AS game_dates
FROM at_bats GROUP BY 1
""")

BACKFILL_YEAR_SQL = """
SELECT game_date, CAST(year(game_date) - week(game_date) % 7 - 1 AS INTEGER) AS backfill_year
FROM (SELECT DISTINCT game_date FROM pa_feed) WHERE isodow(game_date) = 1
"""

PULL_WINDOWS_SQL = """
WITH span AS (
  SELECT game_year AS season,
    CASE WHEN game_year = 2020 THEN make_date(2020, 7, 23) ELSE make_date(game_year, 3, 23) END AS s,
    least(make_date(game_year, 10, 6), CAST(CAST(max(fetched_at) AS DATE) - CAST(1 AS INTEGER) AS DATE)) AS e
  FROM pa_feed GROUP BY game_year
),
w AS (
  SELECT season, e, CAST(i + 1 AS INTEGER) AS "window", CAST(s + CAST(i * 22 AS INTEGER) AS DATE) AS start_date
  FROM span, range(0, 400) AS t(i)
  WHERE s <= e AND s + CAST(i * 22 AS INTEGER) <= e
)
SELECT season, "window", start_date, least(e, CAST(start_date + CAST(21 AS INTEGER) AS DATE)) AS end_date FROM w
"""
