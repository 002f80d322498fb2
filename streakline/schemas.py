"""Declared schemas of every raw source and stored table (no schema inference anywhere)."""

from __future__ import annotations

from pyspark.sql import types as T

# Plate-appearance feed: the columns the jobs read out of the wide export. Parquet scans
# with this schema read only these columns.
PA_FEED = T.StructType([
    T.StructField("game_pk", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("game_year", T.IntegerType()),
    T.StructField("at_bat_number", T.IntegerType()),
    T.StructField("inning", T.IntegerType()),
    T.StructField("inning_topbot", T.StringType()),
    T.StructField("batter", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("stand", T.StringType()),
    T.StructField("pitcher", T.LongType()),
    T.StructField("p_throws", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("events", T.StringType()),
    T.StructField("estimated_ba_using_speedangle", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SPRINT_SPEED = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("name_display", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("competitive_runs", T.IntegerType()),
    T.StructField("bolts", T.IntegerType()),
    T.StructField("hp_to_1b", T.DoubleType()),
    T.StructField("sprint_speed", T.DoubleType()),
])

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("circuit_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PARK_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

LINEUP_ENTRY = T.StructType([
    T.StructField("playerId", T.LongType()),
    T.StructField("lineupNumber", T.IntegerType()),
])

SLATE_UNITS = T.StructType([
    T.StructField("feedId", T.LongType()),
    T.StructField("awaySquadId", T.LongType()),
    T.StructField("homeSquadId", T.LongType()),
    T.StructField("awayProbablePitcherId", T.LongType()),
    T.StructField("homeProbablePitcherId", T.LongType()),
    T.StructField("lockDateTime", T.StringType()),
    T.StructField("lineups", T.ArrayType(LINEUP_ENTRY)),
    T.StructField("fetched_at", T.TimestampType()),
])

SLATE_PLAYERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("feedId", T.LongType()),
    T.StructField("squadId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("handedness", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SQUADS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("abbreviation", T.StringType()),
    T.StructField("name", T.StringType()),
])

RAW_SCHEMAS = {
    "pa_feed": PA_FEED,
    "sprint_speed": SPRINT_SPEED,
    "people_docs": DOCS,
    "schedule_docs": DOCS,
    "park_pages": PARK_PAGES,
    "slate_units": SLATE_UNITS,
    "slate_players": SLATE_PLAYERS,
    "squads": SQUADS,
}

# Body of a roster document: only the fields the player table uses.
PEOPLE_BODY = T.StructType([
    T.StructField("people", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("fullName", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("primaryPosition", T.StructType([T.StructField("abbreviation", T.StringType())])),
        T.StructField("batSide", T.StructType([T.StructField("code", T.StringType())])),
        T.StructField("pitchHand", T.StructType([T.StructField("code", T.StringType())])),
    ]))),
])

# Body of a schedule document: dates[].games[] with the game id, state and venue.
SCHEDULE_BODY = T.StructType([
    T.StructField("dates", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("games", T.ArrayType(T.StructType([
            T.StructField("gamePk", T.LongType()),
            T.StructField("status", T.StructType([T.StructField("detailedState", T.StringType())])),
            T.StructField("venue", T.StructType([T.StructField("id", T.LongType())])),
        ]))),
    ]))),
])

# Stored at-bat table (one row per game_pk, at_bat).
AT_BATS = T.StructType([
    T.StructField("game_pk", T.LongType()),
    T.StructField("at_bat", T.IntegerType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("batter", T.LongType()),
    T.StructField("pitcher", T.LongType()),
    T.StructField("xba", T.DoubleType()),
    T.StructField("home", T.BooleanType()),
    T.StructField("rhb", T.BooleanType()),
    T.StructField("rhp", T.BooleanType()),
    T.StructField("event_code", T.IntegerType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_team", T.StringType()),
])
AT_BAT_COLUMNS = [f.name for f in AT_BATS.fields]

GAMES = T.StructType([
    T.StructField("game_pk", T.LongType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_starter", T.LongType()),
    T.StructField("home_starter", T.LongType()),
    T.StructField("park_factor", T.IntegerType()),
])
GAME_COLUMNS = [f.name for f in GAMES.fields]

PLAYERS = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("bats", T.StringType()),
    T.StructField("throws", T.StringType()),
    T.StructField("hp_to_1b", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])
PLAYER_COLUMNS = [f.name for f in PLAYERS.fields]

ENHANCED_COLUMNS = [
    "game_date", "game_pk", "home", "team", "opponent", "at_bat", "batter", "pitcher", "xba",
    "rhb", "rhp", "events", "park_factor", "opp_sp", "name", "hp_to_1b", "bats", "throws",
    "opp_sp_name", "lineup", "h", "bip", "tracked",
]
