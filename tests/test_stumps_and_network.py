"""Boosted stumps and the dense network against plain versions, and on held-out loans."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanrisk.operators.metrics import roc_auc
from loanrisk.operators.network import Network, gradient, layers, train_network
from loanrisk.operators.splits import holdout_split
from loanrisk.operators.stumps import boost_stumps
from loanrisk.plans.recipes import encoded_vector_stages
from loanrisk.sources.tables import read_table


def split(spark, folder, stages):
    train = read_table(spark, folder, "loan_train").withColumn("label", F.col("isDefault").cast("double"))
    parts = holdout_split(train, "loan_id", 0.3, 3407).persist()
    fit = parts.where("split = 'train'")
    prep = Pipeline(stages=stages).fit(fit)
    return prep.transform(fit).persist(), prep.transform(parts.where("split = 'test'")).persist()


def share_right(rows, label):
    return rows.agg(F.avg((label == F.col("label")).cast("double"))).first()[0]


def test_stumps_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, (300, 3)).astype(float)
    y = ((x[:, 0] > 5) ^ (x[:, 1] > 7) ^ (rng.random(300) < 0.1)).astype(int)
    rows = spark.createDataFrame([(r.tolist(), int(v)) for r, v in zip(x, y)], "x array<double>, label int").repartition(3)
    rows = rows.withColumn("features", array_to_vector("x"))
    weight, votes = np.ones(300) / 300, np.zeros(300)
    for _ in range(8):
        best = None
        for c in range(3):
            for cut in np.unique(x[:, c]):
                sides = [x[:, c] <= cut, x[:, c] > cut]
                sums = [[weight[s & (y == k)].sum() for k in (0, 1)] for s in sides]
                impurity = sum(a * b / max(a + b, 1e-300) for a, b in sums)
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, np.where(sides[0], sums[0][1] > sums[0][0], sums[1][1] > sums[1][0])
        missed = best[1] != y
        alpha = np.log((1 - weight[missed].sum()) / weight[missed].sum())
        votes += alpha * (2 * best[1] - 1)
        weight *= np.exp(alpha * missed)
        weight /= weight.sum()
    expected = {tuple(r): int(v > 0) for r, v in zip(x, votes)}
    found = rows.select("x", boost_stumps(rows, rounds=8)[-1].label().alias("p")).collect()
    assert {tuple(r.x): r.p for r in found} == expected


def test_stumps_send_only_the_best_splits(spark, collected):
    x = np.random.default_rng(4).normal(size=(400, 30))
    rows = spark.createDataFrame([(r.tolist(), float(r[3] + r[8] > 0)) for r in x], "x array<double>, label double")
    found = boost_stumps(rows.repartition(4).select(array_to_vector("x").alias("features"), "label"), rounds=3)
    assert len(found[-1].stumps) == 3 and 0 < max(collected) < 20_000


def test_gradient_is_the_slope_of_the_loss():
    rng, sizes = np.random.default_rng(1), (4, 6, 5, 1)
    flat = rng.normal(size=sum((a + 1) * b for a, b in zip(sizes, sizes[1:])))
    x, y, keep = rng.normal(size=(20, 4)), rng.integers(0, 2, 20), 2.0 * (rng.random((20, 5)) < 0.5)
    weight = np.where(y == 1, 5.0, 1.0)

    def loss(flat):
        (a, b), (c, d), (e, f) = layers(flat, sizes)
        z = ((np.maximum(np.maximum(x @ a + b, 0) @ c + d, 0) * keep) @ e + f)[:, 0]
        return np.mean(weight * (np.logaddexp(0, z) - y * z))

    steps = np.eye(len(flat)) * 1e-6
    assert gradient(flat, sizes, x, y, weight, keep) == pytest.approx([(loss(flat + s) - loss(flat - s)) / 2e-6 for s in steps], abs=1e-6)


def test_network_on_held_out_loans_and_after_reloading(spark, mid_dir, scratch_dir):
    fit, test = split(spark, mid_dir, encoded_vector_stages(null_as="origin"))
    network = train_network(fit)
    scored = test.select("loan_id", "label", network.probability().alias("p")).persist()
    low, high = scored.agg(F.min("p"), F.max("p")).first()
    assert roc_auc(scored, "label", "p").first()["auc"] >= 0.60 and 0 <= low < high <= 1
    network.save(spark, f"{scratch_dir}/network")
    again = test.select("loan_id", Network.load(spark, f"{scratch_dir}/network").probability().alias("q"))
    assert scored.join(again, "loan_id").agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0] < 1e-6
