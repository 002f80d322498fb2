"""DuckDB reference SQL of the stand-in backtest (trailing hit-game rate as the score)."""

from __future__ import annotations

from streakline.plans.features_sql import MODEL_INPUT_ALL
from streakline.plans.sqltext import with_ctes

BACKTEST_CTES = """
scores AS (SELECT game_date, game_pk, batter, hg_rate_50g AS p, h FROM model_input),
top2 AS (
  SELECT game_date, CAST(rank AS INTEGER) AS rank, game_pk, batter, p, h
  FROM (SELECT *, row_number() OVER (PARTITION BY game_date ORDER BY p DESC, batter, game_pk) AS rank FROM scores)
  WHERE rank <= 2
),
daily AS (
  SELECT game_date, count(*) AS n_picks, count(*) FILTER (WHERE h) AS hits,
    CASE WHEN count(*) FILTER (WHERE h) = count(*) THEN count(*) ELSE 0 END AS result
  FROM top2 GROUP BY game_date
),
islands AS (
  SELECT *, sum(CASE WHEN result = 0 THEN 1 ELSE 0 END) OVER (ORDER BY game_date ROWS UNBOUNDED PRECEDING) AS isl
  FROM daily
),
streak_rows AS (
  SELECT min(game_date) AS start_date, max(game_date) AS end_date, count(*) AS n_days,
    CAST(sum(result) AS BIGINT) AS length
  FROM islands WHERE result > 0 GROUP BY isl
)
"""

_ALL = (*MODEL_INPUT_ALL, BACKTEST_CTES)

PICKS_BY_TRAILING_RATE_SQL = with_ctes(*_ALL, "SELECT * FROM scores")
TOP2_PER_DAY_SQL = with_ctes(*_ALL, "SELECT * FROM top2")
BACKTEST_DAILY_SQL = with_ctes(*_ALL, "SELECT game_date, n_picks, hits, CAST(result AS BIGINT) AS result FROM daily")
STREAKS_SQL = with_ctes(*_ALL, "SELECT * FROM streak_rows")
STREAK_HISTOGRAM_SQL = with_ctes(*_ALL, """
SELECT CAST(b.bin AS INTEGER) AS bin, count(s.length) AS streaks
FROM range(1, 57) AS b(bin)
LEFT JOIN streak_rows s ON (CASE WHEN s.length IN (56, 57) THEN 56 ELSE s.length END) = b.bin
GROUP BY b.bin
""")
BACKTEST_SUMMARY_SQL = with_ctes(*_ALL, """
SELECT count(DISTINCT game_date) AS game_days, count(*) AS picks, avg(CAST(h AS DOUBLE)) AS pick_accuracy,
  coalesce((SELECT max(length) FROM streak_rows), 0) AS best_streak
FROM top2
""")
