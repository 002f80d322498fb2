"""Parsers of the roster and schedule documents and of the park-factor page, on hand fixtures."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from streakline.sources.documents import game_venues, people_roster
from streakline.sources.pages import park_factors

T1 = dt.datetime(2024, 5, 1, 12, 0)
T2 = dt.datetime(2024, 6, 1, 12, 0)


def test_park_factors_keep_only_integer_strings_of_the_latest_page(spark):
    # Made-up leaderboard pages for the test.
    old = 'var data = [{"venue_id": "1", "metric_value_2024": "90"}];'
    array = [
        {"venue_id": "1", "metric_value_2023": "103", "metric_value_2024": 99, "n_pa": "500"},
        {"venue_id": "2", "metric_value_2024": None, "metric_value_2023": "1.5"},
        {"venue_id": "3", "metric_value_2024": "97"},
        {"venue_id": "3", "metric_value_2024": "111"},
    ]
    page = f'<div class="article-template"><script>\n  var data = {json.dumps(array)};\n  var x = 1;\n</script></div>'
    error = "<html><body>Service unavailable</body></html>"
    pages = spark.createDataFrame(
        [(1, "u", T1, old), (2, "u", T2, page), (3, "u", dt.datetime(2024, 7, 1), error)],
        "page_id long, url string, fetched_at timestamp, html string")
    got = {(r["venue_id"], r["year"]): r["park_factor"] for r in park_factors(pages).collect()}
    assert got == {(1, 2023): 103, (3, 2024): 97}


@pytest.mark.parametrize("rest", ["; // the season so far", "\nrender(data);\nvar more = [1];", "</script>", " /* done */ ;", ""])
def test_park_factors_whatever_follows_the_array(spark, rest):
    # Made-up pages: the array's own text looks like its end.
    page = 'var data = [\n{"venue_id": "7", "venue_name": "Gate [4]; North", "metric_value_2024": "104"}\n]' + rest
    pages = spark.createDataFrame([(1, "u", T1, page)], "page_id long, url string, fetched_at timestamp, html string")
    assert [tuple(r) for r in park_factors(pages).collect()] == [(7, 2024, 104)]


def test_people_roster_latest_document_and_nested_codes(spark):
    # Made-up roster documents for the test.
    old = {"people": [{"id": 5, "fullName": "Old Name", "active": True}]}
    new = {"people": [
        {"id": 5, "fullName": "  Spaced Name ", "active": True, "primaryPosition": {"abbreviation": "SS"},
         "batSide": {"code": "S"}, "pitchHand": {"code": "R"}},
        {"id": 6, "fullName": "No Side", "active": False, "pitchHand": None},
        {"id": 5, "fullName": "Second Entry", "active": True},
    ]}
    other_circuit = {"people": [{"id": 7, "fullName": "Other", "active": True, "batSide": {"code": "L"}}]}
    docs = spark.createDataFrame(
        [(1, 100, 2024, T1, json.dumps(old)), (2, 100, 2024, T2, json.dumps(new)),
         (3, 200, 2024, T1, json.dumps(other_circuit))],
        "doc_id long, circuit_id long, season int, fetched_at timestamp, body string")
    got = {r["id"]: r for r in people_roster(docs).collect()}
    assert set(got) == {5, 6, 7}
    assert got[5]["full_name"] == "  Spaced Name " and got[5]["bats"] == "S" and got[5]["position"] == "SS"
    assert got[6]["bats"] is None and got[6]["throws"] is None and got[6]["active"] is False
    assert got[7]["bats"] == "L"


def test_game_venues_flatten_and_missing_venue(spark):
    # Made-up schedule documents for the test.
    body = {"totalGames": 3, "dates": [
        {"date": "2024-04-01", "games": [{"gamePk": 11, "status": {"detailedState": "Final"}, "venue": {"id": 3001}},
                                         {"gamePk": 12, "status": {"detailedState": "Postponed"}, "venue": {}}]},
        {"date": "2024-04-02", "games": [{"gamePk": 11, "venue": {"id": 3999}}]},
    ]}
    docs = spark.createDataFrame([(1, 100, 2024, T1, json.dumps(body))],
                                 "doc_id long, circuit_id long, season int, fetched_at timestamp, body string")
    got = {r["game_pk"]: r for r in game_venues(docs).collect()}
    assert got[11]["venue_id"] == 3001 and got[11]["game_date"] == dt.date(2024, 4, 1)
    assert got[12]["venue_id"] is None and got[12]["state"] == "Postponed"
