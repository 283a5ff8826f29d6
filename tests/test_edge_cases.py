"""Hand-worked cases for the cleaning functions, metrics and rules."""

from __future__ import annotations

import datetime as dt

import pytest
from loanrisk.functions.text import grade_ordinal, is_grade, tenure_lookup, tenure_years
from loanrisk.operators.metrics import roc_auc
from loanrisk.operators.splits import split_halves
from loanrisk.operators.transforms import Standardizer
from loanrisk.plans.cleaning_jobs import blend_rule, pseudo_labels


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_tenure_years(spark):
    vals = ["< 1 year", "1 year", "10+ years", None, "unknown", "  3 years", "11 years"]
    got = [r[0] for r in one_col(spark, vals).select(tenure_years("v")).collect()]
    assert got == [0, 1, 10, -1, -1, 3, 11]


def test_tenure_lookup(spark):
    vals = ["9 years", "11 years", "  3 years", "< 1 year", "10+ years", None, "1 Year"]
    got = [r[0] for r in one_col(spark, vals).select(tenure_lookup("v")).collect()]
    assert got == [9, -1, -1, 0, 10, -1, -1]


def test_grades(spark):
    vals = ["A", "G", "H", "a", " B", None]
    rows = one_col(spark, vals).select(grade_ordinal("v"), grade_ordinal("v", 0), is_grade("v", "A")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 1), (7, 6, 0), (None, None, 0), (None, None, 0),
                                        (None, None, 0), (None, None, 0)]


def test_auc_examples(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    const = spark.createDataFrame([(0, 1.0), (1, 1.0), (1, 1.0)], "y int, s double")
    assert roc_auc(const, "y", "s").first()["auc"] == pytest.approx(0.5)
    one_class = spark.createDataFrame([(1, 1.0), (1, 2.0)], "y int, s double")
    assert roc_auc(one_class, "y", "s").first()["auc"] is None


@pytest.mark.parametrize("scores, expected", [
    ([0.06] * 4 + [0.9] * 2, 0.0),
    ([0.08] + [0.15] * 5, 0.04),
    ([0.81] * 6, 1.0),
    ([0.8] + [0.9] * 5, 0.8),
    ([0.06] * 3 + [0.5] * 3, 0.06),
    ([0.06] * 6, 0.0),
    ([0.5, None, 0.5, 0.5, 0.5, 0.5], None),
])
def test_blend_rules(spark, scores, expected):
    names = [f"s{i}" for i in range(6)]
    df = spark.createDataFrame([tuple(scores)], ", ".join(f"{n} double" for n in names))
    got = df.select(blend_rule(names)).first()[0]
    assert got == (None if expected is None else pytest.approx(expected))


def test_pseudo_label_bounds(spark):
    train = spark.createDataFrame([(1, 0)], "loan_id long, isDefault long")
    score = spark.createDataFrame([(i,) for i in range(10, 15)], "loan_id long")
    preds = spark.createDataFrame([(10, 0.49), (11, 0.5), (12, 0.68), (13, 0.69), (14, None)],
                                  "loan_id long, p double")
    rows = {(r["loan_id"], r["isDefault"], r["pseudo"]) for r in pseudo_labels(train, score, preds).collect()}
    assert rows == {(1, 0, 0), (10, 0, 1), (13, 1, 1)}


def test_scaling_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    pop = Standardizer(inputCols=["x"], ddof=0, nullAs="keep").fit(df).transform(df)
    assert [r[0] for r in pop.collect()][2] == pytest.approx(1.224745, abs=1e-6)
    samp = Standardizer(inputCols=["x"], ddof=1, nullAs="zero").fit(df).transform(df)
    assert [r[0] for r in samp.collect()] == [pytest.approx(-1.0), pytest.approx(0.0), pytest.approx(1.0), 0.0]
    origin = Standardizer(inputCols=["x"], ddof=1, nullAs="origin").fit(df).transform(df)
    assert [r[0] for r in origin.collect()][3] == pytest.approx(-2.0)


def test_halves_of_five(spark):
    df = spark.range(5).withColumnRenamed("id", "loan_id")
    parts = [r["part"] for r in split_halves(df).orderBy("loan_id").collect()]
    assert parts == [1, 1, 2, 2, 2]
