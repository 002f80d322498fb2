"""The network's trainer against MLlib's network, and how often it goes over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from streakline.operators import network


def test_one_run_gives_the_network_after_every_step(spark, monkeypatch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    rows = spark.createDataFrame([(a.tolist(), float(b), i % 4 == 0) for i, (a, b) in enumerate(zip(x, y))],
                                 "x array<double>, label double, held_out boolean")
    with_vectors = rows.withColumn("features", array_to_vector("x"))

    def mllib(steps, **params):
        return MultilayerPerceptronClassifier(layers=[3, 8, 2], seed=3, maxIter=steps, **params).fit(with_vectors.where("NOT held_out"))

    passes, once = [], network._totals
    monkeypatch.setattr(network, "_totals", lambda *args: passes.append(1) or once(*args))
    start = mllib(0).weights.toArray()
    found = network.train_network(rows, [3, 8, 2], start, 40)
    assert len(found) == 40 and len(passes) < 80

    own = mllib(0, initialWeights=Vectors.dense(found[-1].weights)).transform(with_vectors.where("held_out"))
    accuracy = own.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert abs(accuracy - found[-1].accuracy) < 1e-9 and accuracy > 0.85 > found[0].accuracy

    data = rows.where("NOT held_out")
    losses = [once(data, w, [3, 8, 2])[0] for w in (start, found[4].weights, found[-1].weights, mllib(40).weights.toArray())]
    assert losses[0] > losses[1] > losses[2] and losses[2] < losses[3] * 1.5 + 0.02
