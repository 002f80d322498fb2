"""Each job against its DuckDB reference SQL over the sf0.01 tables (and sf0.1 for model input)."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from streakline.plans import (
    calendar, calendar_sql, enrich, enrich_sql, features, features_sql, model,
    refresh, refresh_sql, slate, slate_sql, store, store_sql,
)

CASES = [
    ("refresh_at_bats", refresh.refresh_at_bats, refresh_sql.REFRESH_AT_BATS_SQL),
    ("unknown_events", refresh.unknown_events, refresh_sql.UNKNOWN_EVENTS_SQL),
    ("sprint_speed_load", refresh.sprint_speed_load, refresh_sql.SPRINT_SPEED_LOAD_SQL),
    ("refresh_players", refresh.refresh_players, refresh_sql.REFRESH_PLAYERS_SQL),
    ("people_roster", refresh.people_roster_query, refresh_sql.PEOPLE_ROSTER_SQL),
    ("game_venues", refresh.game_venues_query, refresh_sql.GAME_VENUES_SQL),
    ("park_factors", refresh.park_factors_query, refresh_sql.PARK_FACTORS_SQL),
    ("starting_pitchers", refresh.starting_pitchers, refresh_sql.STARTING_PITCHERS_SQL),
    ("refresh_games", refresh.refresh_games, refresh_sql.REFRESH_GAMES_SQL),
    ("since_scan", refresh.since_scan, refresh_sql.SINCE_SCAN_SQL),
    ("event_median_xba", enrich.event_median_xba, enrich_sql.EVENT_MEDIAN_XBA_SQL),
    ("tracked_games", enrich.tracked_games, enrich_sql.TRACKED_GAMES_SQL),
    ("lineup_slot", enrich.lineup_slot, enrich_sql.LINEUP_SLOT_SQL),
    ("hp_to_1b_regression", enrich.hp_to_1b_regression, enrich_sql.HP_TO_1B_REGRESSION_SQL),
    ("impute_hp_to_1b", enrich.impute_hp_to_1b, enrich_sql.IMPUTE_HP_TO_1B_SQL),
    ("enhance_at_bats", enrich.enhanced_at_bats, enrich_sql.ENHANCE_AT_BATS_SQL),
    ("latest_hp_to_1b", enrich.latest_hp_to_1b, enrich_sql.LATEST_HP_TO_1B_SQL),
    ("column_profile", enrich.column_profile, enrich_sql.COLUMN_PROFILE_SQL),
    ("batter_games", features.batter_games, features_sql.BATTER_GAMES_SQL),
    ("game_days", features.game_days, features_sql.GAME_DAYS_SQL),
    ("batter_running_totals", features.batter_running_totals, features_sql.BATTER_RUNNING_TOTALS_SQL),
    ("batter_hit_streaks", features.batter_hit_streaks, features_sql.BATTER_HIT_STREAKS_SQL),
    ("trailing_batter_game", features.trailing_batter_game, features_sql.TRAILING_BATTER_GAME_SQL),
    ("trailing_batter_game_home", features.trailing_batter_game_home, features_sql.TRAILING_BATTER_GAME_HOME_SQL),
    ("trailing_batter_pa", features.trailing_batter_pa, features_sql.TRAILING_BATTER_PA_SQL),
    ("trailing_batter_pa_hand", features.trailing_batter_pa_hand, features_sql.TRAILING_BATTER_PA_HAND_SQL),
    ("trailing_batter_vs_pitcher", features.trailing_batter_vs_pitcher, features_sql.TRAILING_BATTER_VS_PITCHER_SQL),
    ("trailing_pitcher", features.trailing_pitcher, features_sql.TRAILING_PITCHER_SQL),
    ("trailing_pitcher_side", features.trailing_pitcher_side, features_sql.TRAILING_PITCHER_SIDE_SQL),
    ("trailing_bullpen", features.trailing_bullpen, features_sql.TRAILING_BULLPEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_model_input_matches_reference_sql(spark, sf01):
    n = assert_same_rows(features.build_model_input(spark, sf01), features_sql.BUILD_MODEL_INPUT_SQL, sf01)
    assert n > 0


MORE_CASES_SF001 = [
    ("month_bounds", calendar.month_bounds, calendar_sql.MONTH_BOUNDS_SQL),
    ("season_bounds", calendar.season_bounds, calendar_sql.SEASON_BOUNDS_SQL),
    ("backfill_year", calendar.backfill_year, calendar_sql.BACKFILL_YEAR_SQL),
    ("pull_windows", calendar.pull_windows, calendar_sql.PULL_WINDOWS_SQL),
    ("todays_slate", slate.todays_slate, slate_sql.TODAYS_SLATE_SQL),
    ("asof_state", slate.asof_state, slate_sql.ASOF_STATE_SQL),
    ("past_day_slate", slate.past_day_slate, slate_sql.PAST_DAY_SLATE_SQL),
    ("slate_features", slate.slate_features, slate_sql.SLATE_FEATURES_SQL),
    ("refresh_counts", store.refresh_counts, store_sql.REFRESH_COUNTS_SQL),
    ("daily_refresh", store.daily_refresh, store_sql.DAILY_REFRESH_SQL),
    ("rebuild_all_seasons", store.rebuild_all_seasons, store_sql.REBUILD_ALL_SEASONS_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE_CASES_SF001, ids=[c[0] for c in MORE_CASES_SF001])
def test_more_jobs_match_reference_sql(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
