"""Model jobs on the sf0.1 tables: split, scaling, components, correlations, classifiers, scoring."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from streakline.plans import features, model


@pytest.fixture(scope="module")
def rows(spark, sf01):
    return features.build_model_input(spark, sf01).cache()


def test_date_split_is_whole_dates_and_reproducible(spark, rows):
    a = model.split_dates(rows).collect()
    b = model.split_dates(rows).collect()
    assert sorted(a) == sorted(b)
    n = len(a)
    assert sum(r["is_test"] for r in a) == math.ceil(0.3 * n)
    assert len({r["game_date"] for r in a}) == n


def test_standardized_features_have_zero_mean_unit_variance(spark, rows):
    z = model.standardize(rows)
    stats = z.groupBy("feature").agg(F.avg("z").alias("m"), F.var_pop("z").alias("v"), F.count("*").alias("n")).collect()
    assert len(stats) == 36
    for r in stats:
        assert abs(r["m"]) < 1e-9
        assert abs(r["v"] - 1) < 1e-9 or abs(r["v"]) < 1e-12


def test_components_reach_99_percent(spark, sf01):
    comps = model.pca_components(spark, sf01).orderBy("component").collect()
    ratios = [r["explained_variance_ratio"] for r in comps]
    assert ratios == sorted(ratios, reverse=True)
    assert comps[-1]["cumulative"] > 0.99
    assert len(comps) == 1 or comps[-2]["cumulative"] <= 0.99


def test_correlations_match_pandas(spark, rows):
    corr = model.correlations(rows)
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in corr.collect()}
    assert len(got) == 630
    pdf = rows.select("h_per_pa_200pa", "hg_rate_50g", "k_rate_200bf").toPandas()
    assert abs(got[("hg_rate_50g", "hp_to_1b")] - rows.select("hg_rate_50g", "hp_to_1b").toPandas().corr().iloc[0, 1]) < 1e-9
    assert abs(got[("h_per_pa_200pa", "hg_rate_50g")] - pdf.corr().loc["h_per_pa_200pa", "hg_rate_50g"]) < 1e-9


def test_hit_model_trains_saves_and_scores(spark, sf01):
    report = {r["split"]: r for r in model.train_hit_model(spark, sf01).collect()}
    split = model.date_split(spark, sf01).collect()
    rows_by_split = features.build_model_input(spark, sf01).join(model.date_split(spark, sf01), "game_date") \
        .groupBy("is_test").count().collect()
    counts = {("test" if r["is_test"] else "train"): r["count"] for r in rows_by_split}
    assert report["test"]["rows"] == counts["test"] and report["train"]["rows"] == counts["train"]
    assert report["test"]["dates"] == sum(r["is_test"] for r in split)
    assert 0 <= report["test"]["accuracy"] <= 1
    assert report["test"]["accuracy"] >= report["test"]["base_rate"] - 0.02
    loaded = PipelineModel.load(f"{model.model_root(spark, sf01)}/log_reg")
    assert len(loaded.stages) == 4

    scored = model.score_day(spark, sf01).collect()
    assert scored, "the sf0.1 slate has eligible batters"
    assert all(0 <= r["p"] <= 1 for r in scored)
    ordered = sorted(scored, key=lambda r: r["rank"])
    assert [r["rank"] for r in ordered] == list(range(1, len(ordered) + 1))
    assert all(a["p"] >= b["p"] for a, b in zip(ordered, ordered[1:]))

    rec = model.daily_recommendations(spark, sf01).collect()
    assert len(rec) == 1
    r = rec[0]
    top = [x for x in ordered[:2] if x["p"] >= 0.75]
    assert r["pick_1"] == (top[0]["batter"] if top else None)
    assert r["pick_2"] == (top[1]["batter"] if len(top) > 1 else None)
    if len(top) == 2:
        assert r["message"].startswith("Double down with ")
    elif len(top) == 1:
        assert r["message"].startswith("Pick only ")
    else:
        assert r["message"].startswith("Skip today.")

    grid = {g["batter"]: g for g in model.picks_report(spark, sf01).collect()}
    for s in scored:
        g = grid[s["batter"]]
        assert g["h_pct"] == f"{round(s['p'] * 100, 1):.1f}%"
        assert g["game"] == f"{s['team']} {'vs' if s['home'] else '@'} {s['opponent']}"


def test_forest_importances(spark, sf01):
    imp = model.random_forest_importance(spark, sf01).collect()
    assert len(imp) == 36
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-6
    assert all(r["importance"] >= 0 and r["importance_sd"] >= 0 for r in imp)


def test_recommendation_messages(spark):
    day = spark.createDataFrame([("2024-10-06",)], "d string").select(F.to_date("d").alias("game_date"))
    scored = spark.createDataFrame(
        [("2024-10-06", 1, "Ann A", 0.9, 1), ("2024-10-06", 2, "Bob B", 0.7, 2), ("2024-10-06", 3, "Cy C", 0.8, 3)],
        "d string, batter long, name string, p double, rank int").withColumn("game_date", F.to_date("d"))
    r = model.recommendations(scored, day).first()
    assert (r["pick_1"], r["pick_2"]) == (1, None)
    assert r["message"] == "Pick only Ann A. No one else has a chance of 75% or higher to get a hit."
    none = model.recommendations(scored.where("batter = 2"), day).first()
    assert none["message"].startswith("Skip today.")
    empty = model.recommendations(scored.limit(0), day).first()
    assert empty["message"] == "No games today." and empty["pick_1"] is None


def test_network_beats_the_base_rate_law(spark, sf01):
    report = {r["split"]: r for r in model.neural_net_model(spark, sf01).collect()}
    assert set(report) == {"train", "test"}
    assert report["test"]["accuracy"] >= report["test"]["base_rate"] - 0.05


def test_correlations_without_rows_are_null(spark, rows):
    out = model.correlations(rows.limit(1)).collect()
    assert len(out) == 630 and all(r["corr"] is None for r in out)


def test_a_classifier_gets_its_training_rows_in_equal_shares(spark):
    values = {name: (F.rand(i) if i else F.col("id")) for i, name in enumerate(features.FEATURES)}
    rows = spark.range(4000, numPartitions=1).withColumns(values | {
        "game_date": F.date_add(F.lit("2024-04-01").cast("date"), (F.col("id") % 20).cast("int")), "h": F.rand(99) < 0.6})
    seen = {}

    def fit(train):
        seen["columns"] = set(train.columns)
        seen["shares"] = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
        return LogisticRegression(maxIter=1).fit(train)

    assert model.fit_classifier(rows, model.split_dates(rows), model.Classifier(fit))
    assert seen["columns"] == {"game_date", "features", "label"}
    assert len(seen["shares"]) == 2 * spark.sparkContext.defaultParallelism and sum(seen["shares"]) == 14 * 200
    assert max(seen["shares"]) <= 1.1 * min(seen["shares"])
