"""Scalar expressions on edge values: hand letters, half-inning codes, event codes, ratios, seasons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streakline.functions import (
    event_code, event_name, hand_letter, is_home_half, safe_ratio, season_end, season_start,
)


def test_hand_letter(spark):
    df = spark.createDataFrame([("left",), ("right",), ("switch",), ("R",), ("Right",), ("both",), (None,), ("",)], "h string")
    got = [r[0] for r in df.select(hand_letter("h")).collect()]
    assert got == ["L", "R", "S", "R", "R", "R", "R", "R"]


def test_home_half_is_trimmed_and_case_folded(spark):
    df = spark.createDataFrame([("Bot",), ("BOT",), ("Bot ",), ("top",), ("Top",)], "t string")
    assert [r[0] for r in df.select(is_home_half("t")).collect()] == [True, True, True, False, False]


def test_event_codes_are_exact(spark):
    df = spark.createDataFrame([("single",), ("triple_play",), (" single",), ("Single",), (None,), ("truncated_pa",)], "e string")
    codes = [r[0] for r in df.select(event_code("e")).collect()]
    assert codes == [0, 22, None, None, None, None]
    names = [r[0] for r in spark.createDataFrame([(0,), (22,), (99,)], "c int").select(event_name("c")).collect()]
    assert names == ["single", "triple_play", "99"]


def test_safe_ratio_and_season_window(spark):
    df = spark.createDataFrame([(1, 2), (3, 0), (None, 4)], "a int, b int")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [0.5, 0.0, 0.0]
    years = spark.createDataFrame([(2019,), (2020,)], "y int").select(season_start("y"), season_end("y")).collect()
    assert years[0] == (dt.date(2019, 3, 23), dt.date(2019, 10, 6))
    assert years[1] == (dt.date(2020, 7, 23), dt.date(2020, 10, 6))
