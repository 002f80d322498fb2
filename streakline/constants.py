"""Fixed vocabularies and default parameters of the workflow."""

from __future__ import annotations

# Known final-event kinds of a plate appearance. The stored event code is the 0-based
# position in this list, so the order is part of the stored format.
EVENT_KINDS = [
    "single", "double", "triple", "home_run", "field_out", "strikeout",
    "strikeout_double_play", "walk", "double_play", "field_error",
    "grounded_into_double_play", "fielders_choice", "fielders_choice_out",
    "batter_interference", "catcher_interf", "force_out", "hit_by_pitch",
    "intent_walk", "sac_bunt", "sac_bunt_double_play", "sac_fly",
    "sac_fly_double_play", "triple_play",
]

# Event kinds that count as a hit, a strikeout and a walk (walks include hit-by-pitch).
HIT_KINDS = ["single", "double", "triple", "home_run"]
STRIKEOUT_KINDS = ["strikeout", "strikeout_double_play"]
WALK_KINDS = ["walk", "hit_by_pitch"]

# Trailing window sizes: games for per-game rates, plate appearances / batters faced for
# per-PA rates, and the sample-size thresholds applied to model rows.
GAMES_WINDOW = 50
PA_WINDOW = 200
MIN_GAMES = 25
MIN_PA = 100
MIN_GAME_PA = 3

# Season window: regular seasons start 23 March (23 July in 2020) and end 6 October.
SEASON_START_MONTH_DAY = (3, 23)
SHORT_SEASON_YEAR = 2020
SHORT_SEASON_START_MONTH_DAY = (7, 23)
SEASON_END_MONTH_DAY = (10, 6)
FIRST_SEASON = 2015

# Model and pick settings.
SEED = 57
TEST_SHARE = 0.3
CV_FOLDS = 10
PCA_VARIANCE = 0.99
PICK_THRESHOLD = 0.75
PICKS_PER_DAY = 2
STREAK_BINS = 57
