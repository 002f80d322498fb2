"""Many slate dates at once, changes between pulls, further classifiers, retraining by season, and UTC dates."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from streakline.functions import utc_date, utc_midnight
from streakline.operators.trailing import trailing_as_of, trailing_snapshot
from streakline.plans import calendar, enrich, features, model, outcomes, refresh, review, slate, store
from streakline.sources import read_raw


def rounded(rows, *drop):
    return {tuple(round(v, 9) if isinstance(v, float) else v for k, v in r.asDict().items() if k not in drop) for r in rows}


# ---------------------------------------------------------------- many dates in one pass

def test_state_on_many_dates_equals_one_date_at_a_time(spark):
    rng = random.Random(5)
    start = dt.date(2024, 4, 1)
    rows = [(rng.randrange(5), start + dt.timedelta(rng.randrange(40)), i, rng.randrange(3), rng.random()) for i in range(600)]
    df = spark.createDataFrame(rows, "who long, day date, n long, v long, x double")
    dates = [start + dt.timedelta(d) for d in (0, 1, 7, 20, 39, 60)]
    asked = spark.createDataFrame([(w, d) for w in range(7) for d in dates], "who long, day date")
    args = df, ["who"], "day", ["n"], 25, {"v": F.col("v"), "x": F.col("x")}
    found = trailing_snapshot(*args, ("x",), asked).collect()
    assert len(found) == 7 * len(dates)
    for date in dates:
        one = {r["who"]: r for r in trailing_as_of(*args, F.lit(date), ("x",)).collect()}
        for r in [r for r in found if r["day"] == date]:
            want = one[r["who"]] if r["who"] in one else {"rows": 0, "v": 0, "x": 0.0}
            assert (r["rows"], r["v"], round(r["x"], 9)) == (want["rows"], want["v"], round(want["x"], 9))


def test_slate_features_of_all_dates_equal_each_date_with_only_earlier_at_bats(spark, sf01):
    enhanced = enrich.enriched_table(spark, sf01)
    every = slate.slate_feature_rows(slate.slates(spark, sf01), enhanced).collect()
    dates = sorted({r["game_date"] for r in every})
    assert len(dates) >= 3
    for date in dates:
        own = slate.slate_feature_rows(slate.slates(spark, sf01, date), enhanced.where(F.col("game_date") < F.lit(date))).collect()
        assert rounded(own) == rounded([r for r in every if r["game_date"] == date]) and own


def test_settled_slates(spark, sf01):
    found = review.settle_slates(spark, sf01).collect()
    enhanced = enrich.enriched_table(spark, sf01).select("game_pk", "home", "batter", "h", "opp_sp").collect()
    played = {r["game_pk"] for r in enhanced}
    assert len({r["slate_date"] for r in found}) >= 3
    for r in found:
        own = [x for x in enhanced if (x["game_pk"], x["batter"]) == (r["game_pk"], r["batter"])]
        assert (r["pa"], r["hits"]) == ((len(own), sum(x["h"] for x in own)) if r["game_pk"] in played else (None, None))
        assert r["picked"] == (r["rank"] <= 2 and r["p"] >= 0.75)
        assert r["game_pk"] in played or r["sp_started"] is None


def test_board_of_the_season(spark, sf01):
    found = review.season_board(spark, sf01).collect()
    today = max(r["game_date"] for r in found)
    scored = {(r["game_pk"], r["batter"]): (r["p"], r["rank"]) for r in model.score_day(spark, sf01).collect()}
    assert {(r["game_pk"], r["batter"]): (r["p"], r["rank"]) for r in found if r["opens"]} == scored
    assert all(r["opens"] == (r["game_date"] == today) == (r["h"] is None) == (r["time_text"] is not None) for r in found)
    past = max(r["game_date"] for r in found if not r["opens"])
    one = model.score_past_day(spark, sf01, past.isoformat()).collect()
    assert {(r["batter"], r["rank"], r["h"]) for r in one} == {(r["batter"], r["rank"], r["h"]) for r in found if r["game_date"] == past}


# ---------------------------------------------------------------- changes between pulls

@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_changes_lead_from_a_games_first_pull_to_its_last(spark, data_root, folder):
    units, players, squads = [read_raw(spark, f"{data_root}/{folder}", n) for n in ("slate_units", "slate_players", "squads")]
    pulls = units.withColumn("game_date", utc_date("fetched_at")).dropDuplicates(["feedId", "fetched_at"])
    state: dict = {(r["game_date"], r["feedId"], r["fetched_at"]): {} for r in pulls.collect()}
    for r in slate.slate_batters(pulls, slate.latest_pulls(players, "id"), squads).collect():
        state[r["game_date"], r["game_pk"], r["pulled_at"]][r["batter"]] = (r["lineup"], r["opp_sp"])
    changes = slate.changes_between_pulls(units, players, squads).collect()
    applied = 0
    for date, game in {k[:2] for k in state}:
        own = [state[k] for k in sorted(k for k in state if k[:2] == (date, game))]
        now = dict(own[0])
        for c in sorted((c for c in changes if c["game_pk"] == game and c["changed_at"].date() == date), key=lambda c: c["changed_at"]):
            assert now.pop(c["batter"], (None, None)) == (c["old_lineup"], c["old_opp_sp"])
            if c["new_lineup"] is not None:
                now[c["batter"]] = c["new_lineup"], c["new_opp_sp"]
            applied += 1
        assert now == own[-1]
    assert applied == len(changes) > 0


# ---------------------------------------------------------------- classifiers, cuts and seasons

def test_any_classifier_trains_scores_and_is_backtested(spark, sf01):
    own = {"tree": model.Classifier(DecisionTreeClassifier(maxDepth=3, seed=1).fit)}
    report = model.model_comparison(spark, sf01, own).collect()
    assert [r["model"] for r in report] == ["tree"] and 0 < report[0]["pick_accuracy"] <= 1
    found = model.score_day_by_model(spark, sf01, {"log_reg": model.CLASSIFIERS["log_reg"]} | own).collect()
    scored = {(r["game_pk"], r["batter"]): r["p"] for r in model.score_day(spark, sf01).collect()}
    assert {(r["game_pk"], r["batter"]): r["p"] for r in found if r["model"] == "log_reg"} == scored
    assert {(r["game_pk"], r["batter"]) for r in found if r["model"] == "tree"} == set(scored)
    assert all(sum(r["picked"] for r in found if r["model"] == m) <= 2 for m in ("log_reg", "tree"))


def test_a_season_only_depends_on_earlier_ones(spark, sf01):
    rows = features.build_model_input(spark, sf01).where(F.year("game_date") <= 2018)
    both = outcomes.walk_forward(rows).orderBy("season").collect()
    alone = outcomes.walk_forward(rows.where(F.year("game_date") <= 2017)).collect()
    assert rounded(both[:1]) == rounded(alone)
    assert [r["season"] for r in both] == [2017, 2018] and both[0]["train_rows"] < both[1]["train_rows"]
    assert outcomes.walk_forward(rows.limit(0)).count() == 0

    sums = list(outcomes.season_products(rows).values())
    x = rows.select(*features.FEATURES).toPandas().to_numpy(float)
    weights, offsets = outcomes.components_of(sum(sums))
    found = x @ weights + offsets
    spread = x.std(0)
    z = np.divide(x - x.mean(0), spread, out=np.zeros_like(x), where=spread > 1e-9)
    variances = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    assert np.allclose(found.mean(0), 0, atol=1e-8) and np.allclose(found.var(0), variances[:found.shape[1]])
    assert variances[:found.shape[1]].sum() > 0.99 * variances.sum() >= variances[:found.shape[1] - 1].sum()


# ---------------------------------------------------------------- time zones

def test_dates_are_utc_in_any_session(spark, sf001):
    def results():
        months = calendar.month_bounds(spark, sf001).withColumn("month_start_ts", F.unix_seconds("month_start_ts"))
        slates = slate.todays_slate(spark, sf001).withColumn("game_time", F.unix_seconds("game_time"))
        at = spark.sql("SELECT timestamp_seconds(1728259199) t")
        grid = spark.range(1).select(
            F.lit(1).alias("game_pk"), F.lit(2).alias("batter"), F.lit("n").alias("name"), F.lit(0.75).alias("p"), F.lit("A").alias("team"),
            F.lit("B").alias("opponent"), F.lit(True).alias("home"), F.lit(10).alias("lineup"), F.lit("s").alias("opp_sp_name"),
            F.timestamp_seconds(F.lit(1728259200)).alias("game_time"))
        return [rounded(x.collect()) for x in (months, slates, store.refresh_counts(spark, sf001), model.report_grid(grid), at.select(
            utc_date("t").alias("d"), F.unix_seconds(utc_midnight(utc_date("t"))).alias("s")))]

    utc = results()
    assert (1, 2, "n", 0.75, "75.0%", "A vs B", "11:00 PM", "OUT", "s") in utc[3] and (dt.date(2024, 10, 6), 1728172800) in utc[4]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
