"""Changes by pull, player pages, batter games without features, trailing windows and streak lengths."""

from __future__ import annotations

import itertools
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from streakline.plans import audit, enrich, features, outcomes, player_pages, pull_log, pull_log_sql, refresh
from streakline.schemas import AT_BAT_COLUMNS


# ---------------------------------------------------------------- changes by pull

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_by_pull(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    found = pull_log.at_bat_changes(spark, source)
    assert assert_same_rows(found, pull_log_sql.AT_BAT_CHANGES_SQL, source) > 0


def test_all_changes_in_order_lead_to_the_at_bat_table(spark, sf001):
    table = {}
    for r in pull_log.at_bat_changes(spark, sf001).orderBy("changed_at").collect():
        key = r["game_pk"], r["at_bat"]
        assert (key in table) == (r["change"] != "added")
        table.pop(key, None)
        if r["change"] != "removed":
            table[key] = tuple(r[c] for c in AT_BAT_COLUMNS)
    assert sorted(table.values(), key=str) == sorted(map(tuple, refresh.refresh_at_bats(spark, sf001).collect()), key=str)


# ---------------------------------------------------------------- player pages

def test_pages_hold_every_at_bat_of_a_batter(spark, sf001):
    rows = enrich.enriched_table(spark, sf001).orderBy("game_date", "game_pk", "home", "at_bat").collect()
    pages = {p["batter"]: p for p in player_pages.player_pages(spark, sf001).collect()}
    assert set(pages) == {r["batter"] for r in rows}
    own: dict = {}
    for r in rows:
        own.setdefault(r["batter"], []).append(r)
    for batter, mine in own.items():
        page = pages[batter]
        assert (page["name"], page["bats"], page["team"]) == (mine[-1]["name"], mine[-1]["bats"], mine[-1]["team"])
        for part in ("seasons", "games", "pitchers"):
            assert (sum(x["pa"] for x in page[part]), sum(x["hits"] for x in page[part])) == (len(mine), sum(r["h"] for r in mine))
        games = [(g["game_date"], g["game_pk"], g["home"]) for g in page["games"]]
        assert games == sorted({(r["game_date"], r["game_pk"], r["home"]) for r in mine}, reverse=True)
        assert [s["season"] for s in page["seasons"]] == sorted({g[0].year for g in games})
        for s in page["seasons"]:
            played = [g for g in page["games"] if g["game_date"].year == s["season"]]
            assert (s["games"], s["hit_games"]) == (len(played), sum(g["hits"] > 0 for g in played))
        assert [(p["pitcher"], p["name"]) for p in page["pitchers"]] == [
            (p, [r["opp_sp_name"] for r in mine if r["pitcher"] == p][-1])
            for p in sorted({r["pitcher"] for r in mine}, key=lambda p: (-sum(r["pitcher"] == p for r in mine), p))]


def test_one_page_is_read_from_its_own_folder(spark, sf001):
    page = player_pages.player_pages(spark, sf001).first()
    assert player_pages.player_page(spark, sf001, page["batter"]).collect() == [page]
    assert player_pages.player_page(spark, sf001, -1).count() == 0


# ---------------------------------------------------------------- batter games without features

def test_each_batter_game_has_features_or_a_reason(spark, sf01):
    key = ["game_pk", "home", "batter"]
    lost = audit.lost_feature_rows(spark, sf01).collect()
    kept = {tuple(r) for r in features.build_model_input(spark, sf01).select(key).collect()}
    days = {tuple(r[k] for k in key): r for r in features.game_day_rows(enrich.enriched_table(spark, sf01)).collect()}
    gone = {tuple(r[k] for k in key): r["reasons"] for r in lost}
    assert kept and len(gone) == len(lost) and not kept & set(gone) and kept | set(gone) == set(days)
    assert all(reasons and len(set(reasons)) == len(reasons) for reasons in gone.values())
    state = {(r["game_date"], r["batter"]): r["g_50g"] for r in features.trailing_batter_game(spark, sf01).collect()}
    for k, day in days.items():
        reasons = gone.get(k, [])
        games = state.get((day["game_date"], day["batter"]))
        assert ("short_game" in reasons) == (day["pa"] < 3) and ("no_run_time" in reasons) == (day["hp_to_1b"] is None)
        assert ("trailing_batter_game" in reasons) == (games is None)
        assert ("few_games" in reasons) == (games is not None and games < 25)


# ---------------------------------------------------------------- windows and streak lengths

def test_windows_are_compared_on_the_same_games(spark, sf01):
    found = outcomes.window_search(spark, sf01, [(30, 120), (50, 200)]).collect()
    assert [(r["window_games"], r["window_pas"]) for r in found] == [(30, 120), (50, 200)]
    assert len({(r["rows"], r["test_dates"]) for r in found}) == 1 and found[0]["rows"] > 0
    assert all(0 < r["test_accuracy"] <= 1 and r["log_loss"] > 0 and 0 <= r["pick_accuracy"] <= 1 for r in found)


def test_windows_without_enough_games(spark, sf001):
    found = outcomes.window_search(spark, sf001, [(50, 200)]).collect()
    assert [tuple(r) for r in found] == [(50, 200, 0, 0, None, None, None, None)]


def test_streak_chance_equals_a_count_of_all_seasons():
    days, length = (2, 3, 1), 6
    for target in range(1, 9):
        reached = Fraction(0)
        for season in itertools.product(range(3), repeat=length):
            weight, streak, best = Fraction(1), 0, 0
            for result in season:
                weight *= Fraction(days[result], sum(days))
                streak = streak + result if result else 0
                best = max(best, streak)
            reached += weight * (best >= target)
        assert outcomes.streak_chance(days, target, length) == float(reached)


def test_streak_chances_at_the_edges(spark):
    def chances(results):
        return [r["chance"] for r in outcomes.streak_chances(spark.createDataFrame([(r,) for r in results], "result long")).collect()]
    assert chances([0, 0]) == [0.0] * 57
    assert chances([1, 2]) == [1.0] * 57
    assert chances([]) == [None] * 57
    some = chances([0, 0, 0, 0, 1, 2])
    assert some == sorted(some, reverse=True) and 0 < some[-1] < 1e-15
