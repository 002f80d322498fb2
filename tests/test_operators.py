"""Exact medians, streak islands, top picks and the backtest summary on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from streakline.operators.median import exact_median


def test_exact_median_matches_statistics(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), None if rng.random() < 0.1 else round(rng.random(), 2)) for _ in range(500)]
    rows += [("d", None), ("e", 0.5), ("e", 0.7)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n_values"], r["median"]) for r in exact_median(df, ["g"], "v").collect()}
    for g in "abce":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g][0] == len(vals)
        assert abs(got[g][1] - statistics.median(vals)) < 1e-12
    assert "d" not in got  # all-null group has no median


def _d(day: int) -> dt.date:
    return dt.date(2021, 5, day)
