"""The leak audit's comparison of two feature tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from streakline.plans.audit import value_changes
from streakline.plans.features import FEATURES


def test_changes_are_found_by_joining_whole_rows(spark, capsys):
    def table(rows):
        return spark.createDataFrame(rows, "game_date date, game_pk long, batter long, h boolean, a double").select(
            "*", *[(F.col("a") + i).alias(f) for i, f in enumerate(FEATURES)])

    early, late = dt.date(2020, 5, 1), dt.date(2020, 10, 1)
    full = table([(early, 1, 1, True, 0.5), (early, 1, 2, True, 0.5), (early, 2, 1, False, 1.0), (late, 3, 1, True, 0.0)])
    cut = table([(early, 1, 1, True, 0.5), (early, 1, 2, False, 0.5), (early, 4, 1, True, 2.0)])
    changes = value_changes(full, cut, "2020-09-01")
    changes.explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate") < plan.index("Join") and plan.count("Generate") == 1
    names = ["h", *FEATURES]
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(
        [(1, 2, "h", 1.0, 0.0)] + [(2, 1, n, float(i), None) for i, n in enumerate(names)]
        + [(4, 1, n, None, float(i + 1)) for i, n in enumerate(names)], key=str)
