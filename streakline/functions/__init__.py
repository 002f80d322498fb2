"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from streakline.functions.expressions import (
    event_code, event_name, hand_letter, is_home_half, month_number, safe_ratio, season_end, season_start,
    utc_date, utc_midnight,
)

__all__ = ["event_code", "event_name", "hand_letter", "is_home_half", "month_number", "safe_ratio",
           "season_end", "season_start", "utc_date", "utc_midnight"]
