"""Enrichment from a start date, and full-history rates beside trailing ones."""

from __future__ import annotations

import datetime as dt

from streakline.plans.features import trailing_state_history
from streakline.plans.store import enhance_at_bats, enhance_since


def test_enrichment_since_a_date(spark, sf001):
    def rows(df, leave_out=()):
        return {(r["game_pk"], r["at_bat"]): tuple(v for c, v in r.asDict().items() if c not in leave_out)
                for r in df.collect()}

    whole = enhance_at_bats(spark, sf001)
    assert rows(enhance_since(spark, sf001, "2000-01-01")) == rows(whole)
    recent = rows(enhance_since(spark, sf001, "2022-06-01"), leave_out=("bip",))
    expected = rows(whole.where(whole.game_date >= dt.date(2022, 6, 1)), leave_out=("bip",))
    assert recent == expected and recent


def test_history_beside_the_last_200(spark, sf001):
    last: dict[int, int] = {}
    for r in trailing_state_history(spark, sf001).orderBy("batter", "game_date").collect():
        assert r["pa_200pa"] == min(200, r["pa_all"]) and r["pa_all"] >= last.get(r["batter"], 0)
        if r["pa_all"] <= 200:
            assert (r["bip_per_pa_200pa"], r["h_per_pa_200pa"]) == (r["bip_per_pa_all"], r["h_per_pa_all"])
            assert abs(r["xh_per_pa_200pa"] - r["xh_per_pa_all"]) < 1e-9
        last[r["batter"]] = r["pa_all"]
    assert max(last.values()) > 0
