"""Fitted column transforms as MLlib pipeline stages that save and load.

Each estimator learns per-column statistics in one aggregation pass.  Means and
deviations are applied as plain column expressions, vocabularies by joins with the table
of their values, so scoring never rereads the training table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanrisk.operators.ordering import with_ordinal
from loanrisk.sources.workspace import job_dir


class _Cols(HasInputCols, HasOutputCols):
    def _pairs(self):
        ins = self.getInputCols()
        outs = self.getOrDefault(self.outputCols) if self.isDefined(self.outputCols) else ins
        return list(zip(ins, outs))


# --------------------------------------------------------------------------- vocabulary


class _VocabParams(_Cols):
    unseenCode = Param(Params._dummy(), "unseenCode", "code of unseen and NULL values "
                       "(None keeps NULL)", typeConverter=TypeConverters.identity)


def _as_text(column: str, kind: str) -> Column:
    """The value as text; numbers take the type they were fitted with, and -0.0 is 0.0."""
    value = F.col(column).cast(kind)
    return (value + F.lit(0.0).cast(kind) if kind in ("double", "float") else value).cast("string")


class VocabularyEncoder(Estimator, _VocabParams, DefaultParamsReadable, DefaultParamsWritable):
    """Position of each value among the sorted distinct non-NULL training values.

    Numbers sort numerically and text by code point, untrimmed.  An unseen or NULL value
    gets ``unseenCode`` (-1 by default; ``None`` keeps NULL).  The distinct values of all
    columns are numbered in one table that never passes through the driver, so a column
    may have any number of values.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, unseenCode=-1):
        super().__init__()
        self._setDefault(unseenCode=-1)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "VocabularyModel":
        cols = self.getInputCols()
        kinds = [df.schema[c].dataType.simpleString() for c in cols]

        def entry(c: str, kind: str) -> Column:
            whole, real = kind in ("tinyint", "smallint", "int", "bigint"), kind in ("float", "double")
            return F.struct(
                F.lit(c).alias("column"),
                (F.col(c) if whole else F.lit(None)).cast("long").alias("whole"),
                (F.col(c) if real else F.lit(None)).cast("double").alias("real"),
                _as_text(c, kind).alias("value"),
            )

        values = df.select(F.inline(F.array(*map(entry, cols, kinds)))).where("value is not null")
        values = values.dropDuplicates(["column", "value"])
        numbered = with_ordinal(values, ["whole", "real", "value"], ["column"], name="code")
        # Read back from files, the table has a known size: Spark broadcasts it only while small.
        path = job_dir(df.sparkSession, "vocabularies")
        numbered.select("column", "value", F.col("code").cast("int")).write.parquet(path)
        model = VocabularyModel(kinds=kinds, unseenCode=self.getOrDefault(self.unseenCode))
        model.table = df.sparkSession.read.parquet(path)
        model._set(inputCols=cols)
        if self.isDefined(self.outputCols):
            model._set(outputCols=self.getOrDefault(self.outputCols))
        return model


class _VocabularyWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/values")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> "VocabularyModel":
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/values")
        return model


class VocabularyModel(Model, _VocabParams, MLReadable, MLWritable):
    """Encodes by joining each column with its values in ``table`` (column, value, code)."""

    kinds = Param(Params._dummy(), "kinds", "type of each input column when fitted",
                  typeConverter=TypeConverters.toListString)
    table: DataFrame

    @keyword_only
    def __init__(self, kinds=None, unseenCode=-1, inputCols=None, outputCols=None):
        super().__init__()
        self._setDefault(unseenCode=-1)
        self._set(**self._input_kwargs)

    def write(self) -> _VocabularyWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> _VocabularyReader:
        return _VocabularyReader(cls)

    def _transform(self, df: DataFrame) -> DataFrame:
        unseen = self.getOrDefault(self.unseenCode)
        for (c, out), kind in zip(self._pairs(), self.getOrDefault(self.kinds)):
            value, code = f"_value_of_{c}", f"_code_of_{c}"
            codes = self.table.where(F.col("column") == c).select(
                F.col("value").alias(value), F.col("code").alias(code)
            )
            found = F.col(code) if unseen is None else F.coalesce(code, F.lit(int(unseen)))
            df = df.join(codes, _as_text(c, kind) == F.col(value), "left").withColumn(out, found).drop(value, code)
        return df


def values_by_column(df: DataFrame, cols: Sequence[str]) -> list[list]:
    """Sorted distinct values of each column, for results that have a column per value."""
    found = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in cols]).first()
    return [list(found[c]) for c in cols]


class OneHotFromVocabulary(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """0/1 indicator ``<col>_<value>`` per training value; NULL or unseen gives all zeros."""

    vocabularies = Param(Params._dummy(), "vocabularies", "values per input column",
                         typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCols=None, vocabularies=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def indicator_names(self) -> list[str]:
        vocab = self.getOrDefault(self.vocabularies)
        return [f"{c}_{v}" for c, vals in zip(self.getInputCols(), vocab) for v in vals]

    def _transform(self, df: DataFrame) -> DataFrame:
        vocab = self.getOrDefault(self.vocabularies)
        exprs = {}
        for c, vals in zip(self.getInputCols(), vocab):
            for v in vals:
                exprs[f"{c}_{v}"] = F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
        return df.withColumns(exprs)


# --------------------------------------------------------------------------- imputation


class MeanFiller(Estimator, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL cells with the training mean of the column; present values stay.

    A column with no training value is filled with 0.  Outputs are doubles.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeanFillerModel":
        cols = self.getInputCols()
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
        means = [0.0 if row[c] is None else float(row[c]) for c in cols]
        model = MeanFillerModel(means=means)
        model._set(inputCols=cols)
        if self.isDefined(self.outputCols):
            model._set(outputCols=self.getOrDefault(self.outputCols))
        return model


class MeanFillerModel(Model, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training mean per column",
                  typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, means=None, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        return df.withColumns({
            out: F.coalesce(F.col(c).cast("double"), F.lit(m))
            for (c, out), m in zip(self._pairs(), means)
        })


# --------------------------------------------------------------------------- scaling


class _ScaleParams(_Cols):
    ddof = Param(Params._dummy(), "ddof", "0 for population, 1 for sample deviation",
                 typeConverter=TypeConverters.toInt)
    nullAs = Param(Params._dummy(), "nullAs", "'keep' (NULL), 'zero' (0) or 'origin' "
                   "((0 - mean) / deviation) for a NULL input", typeConverter=TypeConverters.toString)
    constantAs = Param(Params._dummy(), "constantAs", "'null' or 'zero' for a zero deviation",
                       typeConverter=TypeConverters.toString)


class Standardizer(Estimator, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / deviation`` per column with training statistics.

    MLlib's ``StandardScaler`` always uses the sample deviation and has no rule for NULL
    inputs; this stage makes the deviation and both edge cases explicit.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, ddof=0, nullAs="keep", constantAs="zero"):
        super().__init__()
        self._setDefault(ddof=0, nullAs="keep", constantAs="zero")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        dev = F.stddev_samp if self.getOrDefault(self.ddof) == 1 else F.stddev_pop
        row = df.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
            *[dev(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)],
        ).first()
        model = StandardizerModel(
            means=[row[f"m_{i}"] for i in range(len(cols))],
            deviations=[row[f"s_{i}"] for i in range(len(cols))],
            nullAs=self.getOrDefault(self.nullAs),
            constantAs=self.getOrDefault(self.constantAs),
            ddof=self.getOrDefault(self.ddof),
        )
        model._set(inputCols=cols)
        if self.isDefined(self.outputCols):
            model._set(outputCols=self.getOrDefault(self.outputCols))
        return model


class StandardizerModel(Model, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.identity)
    deviations = Param(Params._dummy(), "deviations", "training deviations",
                       typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, means=None, deviations=None, nullAs="keep", constantAs="zero", ddof=0,
                 inputCols=None, outputCols=None):
        super().__init__()
        self._setDefault(ddof=0, nullAs="keep", constantAs="zero")
        self._set(**self._input_kwargs)

    def scaled(self, c: str, mean, dev) -> Column:
        null_as = self.getOrDefault(self.nullAs)
        const_as = self.getOrDefault(self.constantAs)
        x = F.col(c).cast("double")
        if mean is None:
            z = F.lit(None).cast("double")
        elif dev is None or dev == 0.0:
            z = F.lit(0.0) if const_as == "zero" else F.lit(None).cast("double")
            z = F.when(x.isNotNull(), z)
        else:
            z = (x - F.lit(float(mean))) / F.lit(float(dev))
        if null_as == "zero":
            return F.when(x.isNull(), F.lit(0.0)).otherwise(z)
        if null_as == "origin":
            origin = None if mean is None or not dev else -float(mean) / float(dev)
            return F.when(x.isNull(), F.lit(origin).cast("double")).otherwise(z)
        return z

    def _transform(self, df: DataFrame) -> DataFrame:
        means = self.getOrDefault(self.means)
        devs = self.getOrDefault(self.deviations)
        return df.withColumns({
            out: self.scaled(c, m, s) for (c, out), m, s in zip(self._pairs(), means, devs)
        })


# --------------------------------------------------------------------------- kernels


class RandomFourierFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Map a vector column to ``sqrt(2 / D) * cos(W x + b)`` (Rahimi and Recht, 2007).

    With ``W ~ N(0, 2 gamma)`` and ``b ~ U(0, 2 pi)``, inner products of the outputs
    approximate the RBF kernel ``exp(-gamma |x - y|^2)``, so a linear classifier on them
    approximates a kernel SVM.  The projection runs in an Arrow-batched pandas UDF
    (one NumPy matrix product per batch); ``W`` and ``b`` are drawn from ``seed`` and
    stored in the stage, so a reloaded model projects identically.
    """

    inputCol = Param(Params._dummy(), "inputCol", "input vector column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "projection matrix, row-major", typeConverter=TypeConverters.identity)
    offsets = Param(Params._dummy(), "offsets", "phase offsets", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, weights=None, offsets=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def draw(cls, inputCol: str, outputCol: str, n_inputs: int, n_features: int,
             gamma: float, seed: int) -> "RandomFourierFeatures":
        import numpy as np

        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, (2.0 * gamma) ** 0.5, size=(n_features, n_inputs))
        b = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
        return cls(inputCol=inputCol, outputCol=outputCol, weights=w.tolist(), offsets=b.tolist())

    def _transform(self, df: DataFrame) -> DataFrame:
        import numpy as np
        import pandas as pd
        from pyspark.ml.functions import array_to_vector, vector_to_array

        w = np.asarray(self.getOrDefault(self.weights), dtype=float)
        b = np.asarray(self.getOrDefault(self.offsets), dtype=float)
        scale = (2.0 / len(b)) ** 0.5

        def cosines(x):
            m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, w.shape[1]))
            z = scale * np.cos(m @ w.T + b)
            return pd.Series(list(z))

        cosines.__annotations__ = {"x": pd.Series, "return": pd.Series}
        project = F.pandas_udf(cosines, T.ArrayType(T.DoubleType()))

        arr = vector_to_array(F.col(self.getOrDefault(self.inputCol)))
        return df.withColumn(self.getOrDefault(self.outputCol), array_to_vector(project(arr)))


class PlattScaler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Probability ``1 / (1 + exp(-(a m + b)))`` from the margin ``m`` of a binary classifier.

    ``m`` is element 1 of ``inputCol`` (MLlib's raw prediction vector); ``a`` and ``b``
    come from ``calibrate_margins`` (Platt, 1999).
    """

    inputCol = Param(Params._dummy(), "inputCol", "raw prediction vector column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "probability column", typeConverter=TypeConverters.toString)
    a = Param(Params._dummy(), "a", "slope", typeConverter=TypeConverters.toFloat)
    b = Param(Params._dummy(), "b", "intercept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol="rawPrediction", outputCol="p", a=1.0, b=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        m = vector_to_array(F.col(self.getOrDefault(self.inputCol)))[1]
        z = F.lit(self.getOrDefault(self.a)) * m + F.lit(self.getOrDefault(self.b))
        return df.withColumn(self.getOrDefault(self.outputCol), F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
