"""Hit models: scaling, date split, principal components, classifiers, scoring and backtests.

Any MLlib classifier that gives probabilities is trained, saved, loaded, backtested and scored in the same way. The
hit model is one PipelineModel: a z-score stage (population mean and standard
deviation over all feature rows), a vector assembler, PCA fitted on training dates (fewest
components explaining more than 99% of the variance) and a logistic regression whose
regularisation is chosen by 10-fold cross-validation. It is saved once and loaded by the
scoring jobs. Aggregates that size a model (36 means and deviations, 36 eigenvalues) are the
only values brought to the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import PCA, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streakline.constants import CV_FOLDS, PCA_VARIANCE, PICK_THRESHOLD, PICKS_PER_DAY, SEED, TEST_SHARE
from streakline.operators.islands import streak_runs
from streakline.operators.network import train_network
from streakline.operators.validation import cross_validate
from streakline.plans.backtest import daily_results, streak_histogram_rows, summary_row, top_picks
from streakline.plans.enrich import enriched_table
from streakline.plans.features import FEATURES, build_model_input
from streakline.plans.slate import past_slate_rows, slate_date, slate_features_with
from streakline.session import materialize, read_if_any, work_dir
from streakline.sources import read_raw

LABEL = "label"
REG_PARAMS = [0.0, 0.01, 0.1]


def model_root(spark: SparkSession, source_dir: str) -> str:
    """Where models trained on `source_dir` are stored (below the shared work folder)."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/models/{digest}"


# ---------------------------------------------------------------- scaling

def feature_moments(rows: DataFrame, features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Population mean and standard deviation of each feature (one aggregate row)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = rows.agg(*aggs).first()
    return {f: (row[f"m_{f}"], row[f"s_{f}"]) for f in features}


def zscore(col: str, mean: float | None, sd: float | None) -> F.Column:
    if mean is None or sd is None or sd == 0 or math.isnan(sd):
        return F.lit(0.0)
    return (F.col(col) - F.lit(mean)) / F.lit(sd)


def scaler_stage(moments: dict[str, tuple[float, float]]) -> SQLTransformer:
    """A pipeline stage adding z_<feature> columns from fixed means and deviations."""
    exprs = []
    for f, (m, s) in moments.items():
        if m is None or s is None or s == 0 or math.isnan(s):
            exprs.append(f"0.0 AS z_{f}")
        else:
            exprs.append(f"(`{f}` - ({m!r})) / ({s!r}) AS z_{f}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def standardize(rows: DataFrame) -> DataFrame:
    """Long form z-scores: one row per (game_pk, batter, feature)."""
    moments = feature_moments(rows)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), zscore(f, *moments[f]).alias("z")) for f in FEATURES])
    return rows.select("game_pk", "batter", F.explode(pairs).alias("fz")).select("game_pk", "batter", "fz.feature", "fz.z")


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return standardize(build_model_input(spark, source_dir))


# ---------------------------------------------------------------- date split

def split_dates(rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Whole game dates to train/test: ceil(share * n) dates by a seeded hash order are test.

    One row per date (the window orders dates only, a calendar-bounded set).
    """
    dates = rows.select("game_date").distinct()
    order = F.md5(F.concat_ws("|", F.date_format("game_date", "yyyy-MM-dd"), F.lit(str(seed))))
    w = Window.orderBy(order, "game_date")
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return (dates.withColumn("_r", F.row_number().over(w))
            .withColumn("is_test", F.col("_r") <= F.ceil(n * F.lit(test_share)))
            .select("game_date", "is_test"))


def date_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_dates(build_model_input(spark, source_dir))


# ---------------------------------------------------------------- components and correlation

def _assembled(rows: DataFrame, moments) -> DataFrame:
    z = scaler_stage(moments).transform(rows)
    return VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="features").transform(z)


def explained_variance(vectors: DataFrame) -> list[float]:
    """Explained-variance ratios of all components (covariance eigenvalues, largest first)."""
    k = len(FEATURES)
    return list(PCA(k=k, inputCol="features", outputCol="pcs").fit(vectors).explainedVariance.toArray())


def components_needed(ratios: list[float], share: float = PCA_VARIANCE) -> int:
    total = 0.0
    for i, r in enumerate(ratios, 1):
        total += r
        if total > share:
            return i
    return len(ratios)


def pca_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explained-variance ratio and cumulative share of the components kept (> 99%)."""
    rows = build_model_input(spark, source_dir)
    schema = "component int, explained_variance_ratio double, cumulative double"
    if rows.limit(2).count() < 2:  # nothing varies
        return spark.createDataFrame([], schema)
    ratios = explained_variance(_assembled(rows, feature_moments(rows)))
    k = components_needed(ratios)
    out, total = [], 0.0
    for i, r in enumerate(ratios[:k], 1):
        total += r
        out.append((i, float(r), float(total)))
    return spark.createDataFrame(out, schema)


def correlations(rows: DataFrame) -> DataFrame:
    """Pearson correlation of every feature pair (a after b in column order).

    One distributed pass builds the 36 x 36 covariance (MLlib Correlation); only that matrix,
    whose size is fixed by the feature count, reaches the driver. Constant columns give null.
    """
    spark = rows.sparkSession
    schema = "feature_a string, feature_b string, corr double"
    complete = rows.select(*FEATURES).na.drop("any")
    matrix = None
    if complete.limit(2).count() >= 2:
        vec = VectorAssembler(inputCols=FEATURES, outputCol="v").transform(complete).select("v")
        matrix = Correlation.corr(vec, "v", "pearson").first()[0].toArray()
    out = []
    for i, a in enumerate(FEATURES):
        for j, b in enumerate(FEATURES[:i]):
            c = None if matrix is None else float(matrix[i][j])
            out.append((a, b, None if c is None or math.isnan(c) else c))
    return spark.createDataFrame(out, schema)


def feature_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlations(build_model_input(spark, source_dir))


# ---------------------------------------------------------------- training

def labelled(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Feature rows with the label as double and the date's train/test flag.

    The split table has one row per game date, so it is broadcast.
    """
    return rows.join(F.broadcast(split), "game_date").withColumn(LABEL, F.col("h").cast("double"))


def accuracy_report(scored: DataFrame) -> DataFrame:
    """Per split: rows, dates, accuracy of (p >= 0.5) against h, and the majority-label share."""
    pred = (F.col("p") >= 0.5) == F.col("h")
    g = scored.withColumn("split", F.when(F.col("is_test"), "test").otherwise("train")).groupBy("split")
    return g.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("game_date").alias("dates"),
        F.avg(pred.cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("h").cast("double")), 1 - F.avg(F.col("h").cast("double"))).alias("base_rate"))


def hit_probability() -> F.Column:
    """Probability of the positive class (a hit) from an MLlib probability vector."""
    return vector_to_array(F.col("probability")).getItem(1)


# ---------------------------------------------------------------- classifiers

@dataclass(frozen=True)
class Classifier:
    """A way to fit a model that gives probabilities, e.g. `Classifier(DecisionTreeClassifier().fit)`.

    `fit` gets training rows with the columns `features` and `label`, a vector and a double, and their `game_date`. With
    `components`, the features are the principal components of the scaled ones. MLlib's default column names are these.
    """
    fit: Callable[[DataFrame], Model]
    components: bool = False


def fit_logistic(train: DataFrame) -> Model:
    """Logistic regression with its regularisation chosen by 10-fold cross-validation."""
    best = cross_validate(train.select(vector_to_array("features").alias("x"), LABEL), REG_PARAMS, CV_FOLDS, SEED)
    return LogisticRegression(standardization=False, maxIter=50, regParam=best.reg_param).fit(train)


def fit_forest(train: DataFrame) -> Model:
    return RandomForestClassifier(numTrees=100, maxDepth=8, seed=SEED).fit(train)


NETWORK_ITERATIONS = [5, 10, 20, 40, 80]


def fit_network(train: DataFrame, hidden: int = 100) -> Model:
    """Feed-forward network with one hidden layer.

    It has no weight penalty, so training is stopped early: the number of steps is chosen by accuracy on a validation
    share of the training dates, then the network is refitted on all training rows.
    """
    layers = [len(FEATURES), hidden, 2]

    def network(**params) -> Model:  # no steps of its own: one row is enough
        return MultilayerPerceptronClassifier(layers=layers, seed=SEED, maxIter=0, **params).fit(train.limit(1))

    validation = split_dates(train, test_share=0.2, seed=SEED + 1).withColumnRenamed("is_test", "held_out")
    rows = train.select("game_date", vector_to_array("features").alias("x"), LABEL)
    start = network().weights.toArray()
    tried = train_network(rows.join(F.broadcast(validation), "game_date"), layers, start, max(NETWORK_ITERATIONS))
    steps = max(NETWORK_ITERATIONS, key=lambda n: tried[min(n, len(tried)) - 1].accuracy)
    final = train_network(rows.withColumn("held_out", F.lit(False)), layers, start, steps)[-1]
    return network(initialWeights=Vectors.dense(final.weights))


CLASSIFIERS = {"log_reg": Classifier(fit_logistic, components=True), "rf": Classifier(fit_forest), "nn": Classifier(fit_network)}


def has_both_labels(rows: DataFrame) -> bool:
    return rows.select("h").distinct().count() == 2


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """The rows in equal shares, two for each core.

    A stored table is read in about one task a core. One more task than cores doubles the time of a pass, and training
    makes a hundred of them.
    """
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)


def fit_classifier(rows: DataFrame, split: DataFrame, classifier: Classifier) -> PipelineModel | None:
    """Scaler (fitted on all rows), components and classifier (on training rows) as one model.

    None if the training rows don't have both labels.
    """
    data = labelled(rows, split).where(~F.col("is_test"))
    if not has_both_labels(data):
        return None
    vector = "scaled" if classifier.components else "features"
    stages = [scaler_stage(feature_moments(rows)), VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol=vector)]
    train = PipelineModel(stages).transform(dealt_evenly(data)).select("game_date", LABEL, vector).cache()
    try:
        fitted = train
        if classifier.components:
            k = components_needed(explained_variance(train.select(F.col("scaled").alias("features"))))
            stages.append(PCA(k=k, inputCol="scaled", outputCol="features").fit(train))
            fitted = stages[-1].transform(train)
        return PipelineModel([*stages, classifier.fit(fitted)])
    finally:
        train.unpersist()


def score_rows(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Feature rows with p, the model's probability of a hit; null without a model."""
    if model is None:
        return features.withColumn("p", F.lit(None).cast("double"))
    return model.transform(features).withColumn("p", hit_probability()).select(*features.columns, "p")


def model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{model_root(spark, source_dir)}/{name}"


def train_classifier(spark: SparkSession, source_dir: str, name: str, classifier: Classifier | None = None,
                     rows: DataFrame | None = None) -> tuple[PipelineModel | None, DataFrame]:
    """Train and save a classifier under its name; return it with the scored rows (p, h, is_test).

    `classifier` is the known one of that name if not given, `rows` are the features of `source_dir`.
    """
    rows = build_model_input(spark, source_dir) if rows is None else rows
    split = split_dates(rows)
    model = fit_classifier(rows, split, classifier or CLASSIFIERS[name])
    if model:
        model.write().overwrite().save(model_path(spark, source_dir, name))
    return model, score_rows(model, labelled(rows, split))


def load_classifier(spark: SparkSession, source_dir: str, name: str = "log_reg", classifier: Classifier | None = None,
                    rows: DataFrame | None = None) -> PipelineModel | None:
    """The saved classifier of that name, trained and saved first when there is none."""
    path = model_path(spark, source_dir, name)
    if read_if_any(lambda: spark.read.text(f"{path}/metadata")) is not None:
        return PipelineModel.load(path)
    return train_classifier(spark, source_dir, name, classifier, rows)[0]


def train_hit_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save, and report train/test accuracy of the hit model."""
    return accuracy_report(train_classifier(spark, source_dir, "log_reg")[1])


def random_forest_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of each feature in the saved forest and its spread over the trees; accuracy is stored beside it."""
    model, scored = train_classifier(spark, source_dir, "rf")
    importances = []
    if model:
        accuracy_report(scored).write.mode("overwrite").parquet(model_path(spark, source_dir, "rf_accuracy"))
        forest = model.stages[-1]
        spread = np.array([tree.featureImportances.toArray() for tree in forest.trees]).std(axis=0)
        importances = list(zip(FEATURES, forest.featureImportances.toArray().tolist(), spread.tolist()))
    return spark.createDataFrame(importances, "feature string, importance double, importance_sd double")


def neural_net_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save, and report train/test accuracy of the network."""
    return accuracy_report(train_classifier(spark, source_dir, "nn")[1])


# ---------------------------------------------------------------- backtests

def backtest_scored(scored: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Top-two picks per held-out date, their streaks, and the one-row summary."""
    picks = top_picks(scored.where(F.col("is_test")).select("game_date", "game_pk", "batter", "p", "h"))
    runs = streak_runs(daily_results(picks))
    return picks, runs, summary_row(picks, runs)


def backtest_picks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest the trained hit model on held-out dates; the streak histogram is written too."""
    _, runs, summary = backtest_scored(train_classifier(spark, source_dir, "log_reg")[1])
    streak_histogram_rows(runs).write.mode("overwrite").parquet(model_path(spark, source_dir, "backtest_histogram"))
    return summary


def model_comparison(spark: SparkSession, source_dir: str, classifiers: dict[str, Classifier] | None = None) -> DataFrame:
    """Each classifier on one date split: test accuracy, pick accuracy and best streak."""
    titles = {"log_reg": "logistic", "rf": "forest", "nn": "network"}
    out = []
    for name, classifier in (classifiers or CLASSIFIERS).items():
        model, scored = train_classifier(spark, source_dir, name, classifier)
        if model:
            summary = backtest_scored(scored)[2].first()
            test = accuracy_report(scored).where("split = 'test'").first()
            out.append((titles.get(name, name), test["accuracy"], summary["pick_accuracy"], summary["best_streak"]))
    return spark.createDataFrame(out, "model string, test_accuracy double, pick_accuracy double, best_streak long")


# ---------------------------------------------------------------- scoring a day

def rank_by_probability(df: DataFrame) -> DataFrame:
    """Rank 1.. within each date (ties: smaller batter, then smaller game_pk); null without a probability."""
    w = Window.partitionBy("game_date").orderBy(F.col("p").desc(), "batter", "game_pk")
    return df.withColumn("rank", F.when(F.col("p").isNotNull(), F.row_number().over(w)).cast("int"))


def is_picked(threshold: float = PICK_THRESHOLD) -> F.Column:
    """Whether a ranked batter is one of the day's picks."""
    return F.coalesce((F.col("rank") <= PICKS_PER_DAY) & (F.col("p") >= threshold), F.lit(False))


def score_day(spark: SparkSession, source_dir: str, enhanced: DataFrame | None = None,
              rows: DataFrame | None = None) -> DataFrame:
    """Score each eligible slate batter with the saved hit model and rank by probability.

    A caller that has stored the enriched at-bats or the feature rows passes them on.
    """
    keep = ("name", "lineup", "opp_sp_name", "game_time")
    feats = materialize(slate_features_with(spark, source_dir, keep, enhanced), "slate-features")
    scored = score_rows(None if feats.isEmpty() else load_classifier(spark, source_dir, rows=rows), feats)
    return rank_by_probability(scored).select(
        "game_date", "game_pk", "home", "team", "opponent", "batter", "name", "lineup", "opp_sp_name", "game_time", "p", "rank")


def score_day_by_model(spark: SparkSession, source_dir: str, classifiers: dict[str, Classifier] | None = None) -> DataFrame:
    """The slate as each classifier sees it, and which batters it would pick. Any further classifier can be passed."""
    feats = materialize(slate_features_with(spark, source_dir, ("name",)), "slate-features")
    out = spark.createDataFrame([], "model string, game_pk long, batter long, name string, p double, rank int, picked boolean")
    if feats.isEmpty():
        return out
    for name, classifier in (classifiers or CLASSIFIERS).items():
        scored = rank_by_probability(score_rows(load_classifier(spark, source_dir, name, classifier), feats))
        out = out.unionByName(scored.select(F.lit(name).alias("model"), "game_pk", "batter", "name", "p", "rank",
                                            is_picked().alias("picked")))
    return out


def recommendations(scored: DataFrame, slate_day: DataFrame, threshold: float = PICK_THRESHOLD) -> DataFrame:
    """The day's decision from ranked probabilities: two picks, one pick, skip, or no games."""
    top = scored.where(F.col("rank") <= 2)
    agg = top.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("_scored"),
        F.max_by(F.struct("batter", "name"), F.when((F.col("rank") == 1) & (F.col("p") >= threshold), F.lit(1))).alias("_a"),
        F.max_by(F.struct("batter", "name"), F.when((F.col("rank") == 2) & (F.col("p") >= threshold), F.lit(1))).alias("_b"))
    df = slate_day.join(agg, "game_date", "left")
    a, b = F.col("_a"), F.col("_b")
    first = F.coalesce(a, b)
    second = F.when(a.isNotNull(), b)
    msg = (F.when(F.coalesce(F.col("_scored"), F.lit(0)) == 0, F.lit("No games today."))
           .when(first.isNull(), F.lit("Skip today. No players have a chance of 75% or higher to get a hit."))
           .when(second.isNull(), F.concat(F.lit("Pick only "), first["name"],
                                           F.lit(". No one else has a chance of 75% or higher to get a hit.")))
           .otherwise(F.concat(F.lit("Double down with "), first["name"], F.lit(" and "), second["name"], F.lit("."))))
    return df.select("game_date", first["batter"].alias("pick_1"), second["batter"].alias("pick_2"),
                     msg.alias("message"))


def daily_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    slate_day = slate_date(read_raw(spark, source_dir, "slate_units")).select(F.col("D").alias("game_date")).where("game_date IS NOT NULL")
    return recommendations(score_day(spark, source_dir), slate_day)


def report_grid(scored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Report text per scored batter: chance, matchup, local time (an hour before UTC), lineup label, starter."""
    pct = F.format_number(F.round(F.col("p") * 100, 1), 1)
    game = F.concat_ws(" ", "team", F.when(F.col("home"), F.lit("vs")).otherwise(F.lit("@")), "opponent")
    utc = F.to_utc_timestamp("game_time", F.current_timezone())
    lineup = (F.when(F.col("lineup") == 10, F.lit("OUT")).when(F.col("lineup") == 0, F.lit("TBD"))
              .otherwise(F.col("lineup").cast("string")))
    return scored.select(*keep, "game_pk", "batter", F.col("name").alias("batter_name"), "p",
                         F.concat(F.regexp_replace(pct, ",", ""), F.lit("%")).alias("h_pct"),
                         game.alias("game"), F.date_format(utc - F.expr("INTERVAL 1 HOUR"), "h:mm a").alias("time_text"),
                         lineup.alias("lineup_text"), F.col("opp_sp_name").alias("opposing_starter"))


def picks_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_grid(score_day(spark, source_dir))


def score_past_dates(spark: SparkSession, source_dir: str, enhanced: DataFrame) -> DataFrame:
    """The lineup batters of all dates in `enhanced` that have feature rows, scored by the saved model and
    ranked within their date; hits stand beside p."""
    rows = build_model_input(spark, source_dir)
    joined = past_slate_rows(enhanced).join(rows.drop("h"), ["game_date", "game_pk", "home", "team", "opponent", "batter"])
    scored = score_rows(None if rows.isEmpty() else load_classifier(spark, source_dir), joined)
    return rank_by_probability(scored).select(
        "game_date", "game_pk", "home", "team", "opponent", "batter", "name", "lineup", "opp_sp_name", "h", "p", "rank")


def score_past_day(spark: SparkSession, source_dir: str, day: str | None = None) -> DataFrame:
    """A past day's lineup batters, scored. `day` is an ISO date; the latest day with at-bats if not given."""
    enhanced = enriched_table(spark, source_dir)
    date = enhanced.agg(F.max("game_date")).first()[0] if day is None else day
    return score_past_dates(spark, source_dir, enhanced.where(F.col("game_date") == F.lit(date).cast("date")))
