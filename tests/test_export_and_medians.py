"""JSON-lines export round trip and the rank law of the approximate event medians."""

from __future__ import annotations

from pyspark.sql import functions as F

from streakline.plans.enrich import event_medians_approx, load_at_bats
from streakline.plans.store import json_lines
from streakline.schemas import AT_BATS


def test_json_lines_round_trip_and_drop_nulls(spark, sf001):
    at_bats = load_at_bats(spark, sf001)
    lines = json_lines(at_bats)
    parsed = lines.select(F.from_json("json", AT_BATS, {"dateFormat": "yyyy-MM-dd"}).alias("r")).select("r.*")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, at_bats.collect()))
    with_null = lines.join(at_bats.where(F.col("xba").isNull()), ["game_pk", "at_bat"], "left_semi").first()
    assert '"xba"' not in with_null["json"]


def test_approximate_median_rank_within_tolerance(spark, sf001):
    at_bats = load_at_bats(spark, sf001)
    approx = {r["events"]: r for r in event_medians_approx(at_bats).collect()}
    values = {}
    for r in at_bats.select("event_code", "xba").collect():
        values.setdefault(r["event_code"], []).append(r["xba"])
    from streakline.constants import EVENT_KINDS
    for code, vals in values.items():
        got = approx[EVENT_KINDS[code]]
        known = sorted(v for v in vals if v is not None)
        assert got["n"] == len(vals) and got["n_xba"] == len(known)
        if not known:
            assert got["median_xba"] is None and got["bip"] is False
            continue
        tol = max(1, 0.01 * len(known))
        ranks = [i + 1 for i, v in enumerate(known) if v == got["median_xba"]]
        assert ranks and min(abs(r - len(known) / 2) for r in ranks) <= tol
