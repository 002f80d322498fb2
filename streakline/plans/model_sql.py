"""DuckDB reference SQL of the deterministic model-preparation queries."""

from __future__ import annotations

from streakline.plans.features_sql import FEATURE_COLUMNS_SQL, MODEL_INPUT_ALL
from streakline.plans.sqltext import with_ctes

_FEATURES = [c.strip() for c in FEATURE_COLUMNS_SQL.replace("\n", " ").split(",")]

# Test dates: the first ceil(0.3 n) distinct dates ordered by md5("yyyy-MM-dd|57").
DATE_SPLIT_SQL = with_ctes(*MODEL_INPUT_ALL, """
dates AS (SELECT DISTINCT game_date FROM model_input),
ranked AS (
  SELECT game_date, row_number() OVER (ORDER BY md5(strftime(game_date, '%Y-%m-%d') || '|57'), game_date) AS r,
    count(*) OVER () AS n
  FROM dates
)
SELECT game_date, r <= ceil(n * 0.3) AS is_test FROM ranked
""")

_MOMENTS = ", ".join(f"avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}" for f in _FEATURES)
_CELLS = ", ".join(
    f"{{'feature': '{f}', 'z': CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 0.0 ELSE ({f} - m_{f}) / s_{f} END}}"
    for f in _FEATURES)

# Long-form z-scores with population mean and standard deviation over all feature rows.
STANDARDIZE_FEATURES_SQL = with_ctes(*MODEL_INPUT_ALL, f"""
moments AS (SELECT {_MOMENTS} FROM model_input),
cells AS (SELECT game_pk, batter, unnest([{_CELLS}]) AS c FROM model_input, moments)
SELECT game_pk, batter, c.feature AS feature, c.z AS z FROM cells
""")
