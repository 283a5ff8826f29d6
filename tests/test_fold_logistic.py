"""Logistic regression for all folds at once, against fits one by one."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from loanrisk.operators.fold_logistic import fit_fold_logistic


def loans(spark, n=900, folds=3):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(n, 3)) * [1, 50, 0.1] + [0, 900, 0]
    y = rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] + (x[:, 1] - 900) / 50 - 1)))
    rows = [(k, k % folds, float(b), float(a[0]) if k % 7 else None, float(a[1]), float(a[2]), 2.0)
            for k, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "loan_id long, fold int, label double, a double, b double, c double, same double")


def test_equals_single_fits(spark):
    table, names = loans(spark), ["a", "b", "c", "same"]
    models = fit_fold_logistic(table, names, "label", "fold", [0, 1, 2])
    got = table.select("loan_id", models.probabilities().alias("p")).orderBy("loan_id").toPandas()
    for fold in range(3):
        part = table.where(F.col("fold") != fold)
        mean = part.agg(F.avg("a")).first()[0]
        vector = VectorAssembler(inputCols=names, outputCol="features")
        fit = LogisticRegression(maxIter=1000, regParam=1 / part.count(), elasticNetParam=1.0, tol=1e-10, standardization=False)
        model = fit.fit(vector.transform(part.fillna(mean, "a")))
        want = model.transform(vector.transform(table.fillna(mean, "a"))).orderBy("loan_id").toPandas()["probability"]
        assert np.allclose([p[fold] for p in got["p"]], [p[1] for p in want], atol=5e-3)
