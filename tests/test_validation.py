"""Cross-validated regressions against MLlib's, which fits them one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from streakline.operators.validation import cross_validate

REG_PARAMS = [0.0, 0.05, 0.5]


@pytest.mark.parametrize("seed,n", [(1, 3000), (2, 150)])
def test_same_choice_and_model_as_fits_one_by_one_in_few_jobs(spark, seed, n):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6)) * [3, 2, 1, 1, 0.5, 0.1]
    y = rng.random(n) < 1 / (1 + np.exp(-(0.7 + x @ [0.5, -0.4, 0, 1, 0, 2])))
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, label double").cache()
    spark.sparkContext.setJobGroup(f"validation-{n}", "")
    got = cross_validate(rows, REG_PARAMS, 5, 3)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"validation-{n}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 20

    regression = LogisticRegression(standardization=False, maxIter=100, tol=1e-12)
    want = CrossValidator(estimator=regression, estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, REG_PARAMS).build(),
                          numFolds=5, seed=3, evaluator=MulticlassClassificationEvaluator(metricName="accuracy")).fit(
                              rows.select(array_to_vector("x").alias("features"), "label")).bestModel
    assert got.reg_param == want.getRegParam()
    assert np.allclose(got.coefficients, want.coefficients.toArray(), atol=1e-3) and abs(got.intercept - want.intercept) < 1e-3


def test_labels_that_a_feature_separates(spark):
    rows = spark.range(200).select(F.array((F.col("id") - 99.5) / 50, F.lit(0.0)).alias("x"), (F.col("id") > 99).cast("double").alias("label"))
    got = cross_validate(rows, [0.0, 0.1], 5, 3)
    assert np.isfinite(got.coefficients).all() and got.coefficients[0] > 0
