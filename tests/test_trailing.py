"""The trailing operator against a brute-force pandas statement on random and skewed data."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streakline.operators.trailing import running_before, trailing_as_of, trailing_snapshot, trailing_snapshots


def _random_rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # entity 0 is hot: about a third of all rows
        ent = 0 if rng.random() < 0.35 else rng.randint(1, 6)
        day = dt.date(2020, 4, 1) + dt.timedelta(days=rng.randint(0, 25))
        game = rng.randint(1, 3)  # several games per day: doubleheaders
        x = None if rng.random() < 0.2 else round(rng.random(), 3)
        rows.append((ent, day, game, i, rng.randint(0, 1), x))
    return rows


def _brute_snapshot(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    out = []
    for ent, g in pdf.sort_values(["day", "game", "seq"]).groupby("ent"):
        g = g.reset_index(drop=True)
        for day, first in g.groupby("day").head(1).set_index("day").iterrows():
            pos = g.index[(g["day"] == day)][0]
            window = g.iloc[max(0, pos - n):pos]
            out.append((ent, day, len(window), int(window["flag"].sum()), float(window["x"].fillna(0).sum())))
    return pd.DataFrame(out, columns=["ent", "day", "rows", "flag", "x"])


@pytest.mark.parametrize("seed,n", [(1, 5), (2, 20), (3, 1)])
def test_snapshot_equals_brute_force(spark, seed, n):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "ent long, day date, game int, seq int, flag int, x double")
    got = trailing_snapshot(df, ["ent"], "day", ["game", "seq"], n,
                            {"flag": F.col("flag"), "x": F.col("x")}, fractional=("x",)).toPandas()
    pdf = pd.DataFrame(rows, columns=["ent", "day", "game", "seq", "flag", "x"])
    want = _brute_snapshot(pdf, n)
    merged = want.merge(got, on=["ent", "day"], suffixes=("_w", "_g"), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["rows_w"] == merged["rows_g"]).all()
    assert (merged["flag_w"] == merged["flag_g"]).all()
    assert ((merged["x_w"] - merged["x_g"]).abs() < 1e-9).all()


def test_as_of_equals_snapshot_on_that_day(spark):
    rows = _random_rows(7)
    df = spark.createDataFrame(rows, "ent long, day date, game int, seq int, flag int, x double")
    measures = {"flag": F.col("flag"), "x": F.col("x")}
    snap = trailing_snapshot(df, ["ent"], "day", ["game", "seq"], 10, measures, fractional=("x",))
    day = dt.date(2020, 4, 15)
    as_of = trailing_as_of(df, ["ent"], "day", ["game", "seq"], 10, measures, F.lit(day), fractional=("x",))
    want = {r["ent"]: (r["rows"], r["flag"], r["x"]) for r in snap.where(F.col("day") == day).collect()}
    got = {r["ent"]: (r["rows"], r["flag"], r["x"]) for r in as_of.collect()}
    for ent, vals in want.items():
        assert got[ent][0] == vals[0] and got[ent][1] == vals[1] and abs(got[ent][2] - vals[2]) < 1e-9


def test_first_day_is_empty_and_no_value_uses_its_own_day(spark):
    rows = [(1, dt.date(2020, 5, 1), 1, 1, 1, 0.5), (1, dt.date(2020, 5, 1), 2, 2, 1, 0.5),
            (1, dt.date(2020, 5, 2), 1, 3, 0, 0.1)]
    df = spark.createDataFrame(rows, "ent long, day date, game int, seq int, flag int, x double")
    got = {r["day"]: r for r in trailing_snapshot(df, ["ent"], "day", ["game", "seq"], 5,
                                                  {"flag": F.col("flag")}).collect()}
    assert got[dt.date(2020, 5, 1)]["rows"] == 0 and got[dt.date(2020, 5, 1)]["flag"] == 0
    # the doubleheader's second game does not count toward its own day
    assert got[dt.date(2020, 5, 2)]["rows"] == 2 and got[dt.date(2020, 5, 2)]["flag"] == 2


def test_running_before_equals_cumulative_sum(spark):
    rows = _random_rows(11, 300)
    df = spark.createDataFrame(rows, "ent long, day date, game int, seq int, flag int, x double")
    got = running_before(df, ["ent"], "day", ["game", "seq"], {"n": F.lit(1), "flag": F.col("flag")},
                         carry=["seq"]).toPandas().set_index("seq")
    pdf = pd.DataFrame(rows, columns=["ent", "day", "game", "seq", "flag", "x"]).sort_values(["ent", "day", "game", "seq"])
    pdf["n_w"] = pdf.groupby("ent").cumcount()
    pdf["flag_w"] = pdf.groupby("ent")["flag"].cumsum() - pdf["flag"]
    pdf = pdf.set_index("seq")
    assert (got.loc[pdf.index, "n"] == pdf["n_w"]).all()
    assert (got.loc[pdf.index, "flag"] == pdf["flag_w"]).all()


def test_a_snapshot_shuffles_its_rows_once(spark, capsys):
    df = spark.createDataFrame(_random_rows(5), "ent long, day date, game int, seq int, flag int, x double")
    trailing_snapshot(df, ["ent"], "day", ["game", "seq"], 10, {"flag": F.col("flag"), "x": F.col("x")}, ("x",)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_window_sizes_share_one_shuffle(spark, capsys):
    rows = spark.range(400).select((F.col("id") % 3).alias("who"), F.expr("date_add(date'2024-01-01', int(id / 7))").alias("day"), "id",
                                   (F.col("id") % 5 / 8).alias("x"))
    given = (["who"], "day", ["id"])
    both = trailing_snapshots(rows, *given, [4, 50], {"x": F.col("x")}, ("x",))
    for n in (4, 50):
        alone = trailing_snapshot(rows, *given, n, {"x": F.col("x")}, ("x",))
        assert sorted(alone.collect()) == sorted(both.select("who", "day", f"rows_{n}", f"x_{n}").collect())
    both.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
