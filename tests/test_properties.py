"""Properties of ordinals, folds, fitted stages, imputation and persistence."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanrisk.operators.formula import AucFitness, FormulaSearch, SearchSettings, height, to_column
from loanrisk.operators.metrics import roc_auc
from loanrisk.operators.ordering import running_totals, with_ordinal
from loanrisk.operators.splits import holdout_split, kfold, stratified_kfold
from loanrisk.operators.transforms import MeanFiller, Standardizer, VocabularyEncoder, VocabularyModel
from loanrisk.plans.recipes import encoded_vector_stages
from loanrisk.sources.csv import csv_scan_encoded, csv_scan_parts, csv_sink
from loanrisk.sources.tables import read_table


def test_running_totals_match_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", None]), rng.random(), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, g string, s double, v long").repartition(7)
    got = running_totals(df, ["s", "k"], ["v"], ["g"]).select("k", "v_before")
    w = Window.partitionBy("g").orderBy("s", "k").rowsBetween(Window.unboundedPreceding, -1)
    ref = df.select("k", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("ref"))
    bad = got.join(ref, "k").where(F.col("v_before") != F.col("ref")).count()
    assert bad == 0 and got.count() == 500


def test_ordinal_is_a_permutation(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") * 7919 % 1000).alias("o"))
    out = with_ordinal(df, ["o", "k"]).select("ordinal")
    assert sorted(r[0] for r in out.collect()) == list(range(1000))


def test_folds_are_complete_and_balanced(spark):
    df = spark.range(1003).select(F.col("id").alias("loan_id"), (F.col("id") % 5 == 0).cast("int").alias("y"))
    folds = kfold(df, "loan_id", 5, 546789).groupBy("fold").count().collect()
    sizes = [r["count"] for r in folds]
    assert sum(sizes) == 1003 and max(sizes) - min(sizes) <= 1 and len(sizes) == 5
    strat = stratified_kfold(df, "y", "loan_id", 5, 202110)
    per = strat.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in per if r["y"] == y]
        assert max(counts) - min(counts) <= 1
    assert strat.select("loan_id").distinct().count() == 1003


def test_holdout_size(spark):
    df = spark.range(101).withColumnRenamed("id", "loan_id")
    out = holdout_split(df, "loan_id", 0.3, 3407)
    assert out.where("split = 'test'").count() == 31


def test_same_result_after_repartition(spark, small_dir):
    train = read_table(spark, small_dir, "loan_train")
    a = stratified_kfold(train, "isDefault", "loan_id", 5, 202110).select("loan_id", "fold")
    b = stratified_kfold(train.repartition(13), "isDefault", "loan_id", 5, 202110).select("loan_id", "fold")
    assert sorted(a.collect()) == sorted(b.collect())


def test_fitted_stages_save_and_load(spark, small_dir, scratch_dir):
    train = read_table(spark, small_dir, "loan_train")
    score = read_table(spark, small_dir, "loan_score")
    model = Pipeline(stages=encoded_vector_stages()).fit(train)
    model.write().overwrite().save(f"{scratch_dir}/m")
    again = PipelineModel.load(f"{scratch_dir}/m")
    a = model.transform(score).select("loan_id", "features").collect()
    b = again.transform(score).select("loan_id", "features").collect()
    assert sorted(a) == sorted(b)
    assert all(x is not None for r in a for x in r["features"].toArray())


def test_vocabulary_and_filler_rules(spark):
    train = spark.createDataFrame([("b", 10, 1.0), ("a", 2, None), ("a", None, 3.0)], "t string, n long, x double")
    score = spark.createDataFrame([("c", 2, None), (None, 10, 5.0)], "t string, n long, x double")
    enc = VocabularyEncoder(inputCols=["t", "n"]).fit(train).transform(score)
    assert [tuple(r) for r in enc.select("t", "n").collect()] == [(-1, 0), (-1, 1)]
    filled = MeanFiller(inputCols=["x"]).fit(train).transform(score)
    assert [r[0] for r in filled.select("x").collect()] == [2.0, 5.0]


def test_vocabulary_of_any_size_survives_saving(spark, scratch_dir):
    train = spark.range(150_000).select((F.col("id") * 3).alias("n"), F.concat(F.lit("v"), "id").alias("t"))
    train = train.withColumn("x", F.when(F.col("n") % 2 == 0, -0.0).otherwise(10.0)).union(train.limit(5).withColumn("x", F.lit(2.5)))
    model = VocabularyEncoder(inputCols=["n", "t", "x"], outputCols=["a", "b", "c"], unseenCode=None).fit(train)
    model.write().overwrite().save(f"{scratch_dir}/vocabulary")
    asked = spark.createDataFrame(
        [(449_997, "v0", 0.0), (1, "v10", 10.0), (30, None, 2.5)], "n long, t string, x double"
    )
    expected = [(149_999, 0, 0), (None, 2, 2), (10, None, 1)]
    for encoder in (model, VocabularyModel.load(f"{scratch_dir}/vocabulary")):
        rows = encoder.transform(asked).select("n", "a", "b", "c").collect()
        assert {r["n"]: (r["a"], r["b"], r["c"]) for r in rows} == dict(zip((449_997, 1, 30), expected, strict=True))


def test_csv_roundtrip_keeps_text(spark, scratch_dir):
    # Made-up rows with padded, accented and comma-holding text.
    df = spark.createDataFrame([(1, " B", "santé, publique", None), (2, "finance ", "", 1.5)],
                               "id long, a string, b string, x double")
    csv_sink(df, f"{scratch_dir}/c", encoding="ISO-8859-1")
    back = csv_scan_encoded(spark, f"{scratch_dir}/c", "ISO-8859-1", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_parts_are_aligned_by_their_headers(spark, scratch_dir):
    df = spark.createDataFrame([(1, " B", 2.5), (2, None, None)], "id long, a string, x double")
    csv_sink(df, f"{scratch_dir}/one")
    csv_sink(df.select("x", "id", "a"), f"{scratch_dir}/two")
    paths = [f"{scratch_dir}/one", f"{scratch_dir}/two"]
    for schema in (df.schema, None):
        back = csv_scan_parts(spark, paths, schema)
        assert sorted(map(str, back.select("id", "a", "x").collect())) == sorted(map(str, df.collect() * 2))


def test_formula_search_is_seeded_and_rescoring_is_exact(spark):
    rows = spark.createDataFrame([(float(i % 2), float(i), float((i * 7) % 5)) for i in range(40)],
                                 "label double, x0 double, x1 double")
    settings = SearchSettings(population=20, generations=3, seed=4)
    best1, auc1, _ = FormulaSearch(2, settings).run(AucFitness(rows, ["x0", "x1"], "label"))
    best2, auc2, _ = FormulaSearch(2, settings).run(AucFitness(rows, ["x0", "x1"], "label"))
    assert best1 == best2 and auc1 == auc2 and 0.0 <= auc1 <= 1.0
    a = rows.select(to_column(best1, ["x0", "x1"])).collect()
    b = rows.select(to_column(best2, ["x0", "x1"])).collect()
    assert a == b


def test_formula_search_by_bounds_finds_what_an_exact_search_finds(spark):
    rng = random.Random(8)
    # Made-up loans: ties, a missing number, huge numbers and a missing label.
    rows = [(float(rng.random() < 0.3 + 0.02 * (i % 9)), float(i % 9), rng.gauss(0, 1), rng.gauss(5, 1e-4)) for i in range(900)]
    rows += [(1.0, None, 0.5, 1.0), (0.0, 1e300, -1e300, 1e300), (None, 1.0, 1.0, 1.0), (0.0, -0.0, 0.0, 5.0)]
    loans = spark.createDataFrame(rows, "label double, a double, b double, c double").repartition(4)
    fitness = AucFitness(loans, ["a", "b", "c"], "label")

    class Exact:
        exact = staticmethod(fitness.exact)

        @staticmethod
        def bounds(formulas):
            return [(v, v) for v in fitness.exact(formulas)]

    search = FormulaSearch(3, SearchSettings(population=30, generations=3, seed=1))
    formulas = [search.grow(4, full) for full in (True, False) for _ in range(20)] + [("c", 0.5)]
    for (low, high), exact in zip(fitness.bounds(formulas), fitness.exact(formulas), strict=True):
        assert low - 1e-12 <= exact <= high + 1e-12
    assert fitness.bounds([("c", 0.5), ("x", 0)])[0] == (0.5, 0.5)
    found, expected = (FormulaSearch(3, search.s).run(f) for f in (fitness, Exact))
    assert found[0] == expected[0] and [h[2] for h in found[2]] == [h[2] for h in expected[2]]
    assert found[1] == pytest.approx(expected[1], abs=1e-12) and height(found[0]) <= 17


def test_exact_formula_auc_over_many_ranges(spark, monkeypatch):
    # Made-up loans with ties, missing and infinite numbers.
    monkeypatch.setattr("loanrisk.operators.formula.RANGE_ROWS", 90)
    monkeypatch.setattr("loanrisk.operators.formula.TOGETHER", 100)
    values = [(None if i % 11 == 0 else float("inf") if i % 97 == 0 else float(i * 37 % 50), (i * 53 % 101) / 7, int(i * 29 % 17 < 5))
              for i in range(900)]
    rows = spark.createDataFrame(values, "x0 double, x1 double, label int").repartition(3)
    formulas = [("x", 0), ("x", 1), ("mul", ("x", 0), ("x", 1)), ("neg", ("sub", ("x", 0), ("x", 1))), ("c", 0.5)]
    fitness = AucFitness(rows, ["x0", "x1"], "label")
    assert fitness._shape[0] == 10
    want = [roc_auc(rows.withColumn("s", to_column(t, ["x0", "x1"])), "label", "s").first()["auc"] for t in formulas]
    assert fitness.exact(formulas) == want
    assert AucFitness(rows.where("label = 1"), ["x0", "x1"], "label").exact(formulas[:1]) == [0.5]
    assert AucFitness(rows.limit(0), ["x0", "x1"], "label").exact(formulas[:1]) == [0.5]
