"""streakline: Spark jobs for a daily hit-prediction workflow over plate-appearance logs.

Raw feeds (plate appearances, sprint speeds, roster and schedule documents, park-factor
pages and the pick-game slate) are loaded into typed tables, enriched, turned into
as-of-morning trailing features, fed to MLlib models and backtested as daily top picks.
Every job is a DataFrame plan; see README.md for the module map.
"""

__all__ = ["session"]
