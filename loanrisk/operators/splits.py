"""Holdout splits and k-fold assignment in a seeded, partition-independent order.

Rows are shuffled by the MD5 of ``'<loan_id>:<seed>'`` (ties by ``loan_id``), so the
same seed gives the same split on any cluster and in any SQL engine.  Positions come
from the distributed ordinal, so no fold assignment routes all rows through one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.ordering import hash_order_key, with_ordinal, with_ordinal_by_key


def shuffled_ordinal(df: DataFrame, key: str, seed, group_by=(), name: str = "ordinal") -> DataFrame:
    """Position in the seeded shuffled order; ``key`` must be unique."""
    group_by = [group_by] if isinstance(group_by, str) else list(group_by)
    narrow = df.select(key, *group_by).withColumn("_shuffle", hash_order_key(key, seed))
    ranked = with_ordinal(narrow, ["_shuffle", key], group_by, name).select(key, name)
    return df.join(ranked, key, "inner")


def holdout_split(df: DataFrame, key: str = "loan_id", test: float = 0.3, seed=3407,
                  name: str = "split") -> DataFrame:
    """The first ``ceil(test * n)`` rows of the shuffled order are ``'test'``, the rest ``'train'``."""
    n = df.count()
    cut = math.ceil(Fraction(str(test)) * n)
    out = shuffled_ordinal(df, key, seed, name="_ord")
    return out.withColumn(
        name, F.when(F.col("_ord") < cut, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_ord")


def kfold(df: DataFrame, key: str = "loan_id", k: int = 5, seed=546789, name: str = "fold",
          base: int = 0) -> DataFrame:
    """Shuffled folds: position in the shuffled order mod ``k`` (sizes differ by at most 1)."""
    out = shuffled_ordinal(df, key, seed, name="_ord")
    return out.withColumn(name, (F.pmod(F.col("_ord"), F.lit(k)) + base).cast("int")).drop("_ord")


def stratified_kfold(df: DataFrame, label: str, key: str = "loan_id", k: int = 5, seed=202110,
                     name: str = "fold", base: int = 0) -> DataFrame:
    """Folds that keep class shares: position within each label value, mod ``k``.

    With ``seed=None`` the rows of each label are cut into ``k`` contiguous blocks in key
    order instead of being shuffled.
    """
    if seed is None:
        counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
        out = with_ordinal_by_key(df, key, [key], [label], name="_ord").join(counts, label)
        fold = F.floor(F.col("_ord") * k / F.col("_n"))
        return out.withColumn(name, (fold + base).cast("int")).drop("_ord", "_n")
    out = shuffled_ordinal(df, key, seed, group_by=[label], name="_ord")
    return out.withColumn(name, (F.pmod(F.col("_ord"), F.lit(k)) + base).cast("int")).drop("_ord")


def split_halves(df: DataFrame, order_by: str = "loan_id", name: str = "part") -> DataFrame:
    """Part 1 is the first ``floor(n / 2)`` rows in ``order_by`` order, part 2 the rest."""
    n = df.count()
    out = with_ordinal_by_key(df, order_by, [order_by], name="_ord")
    return out.withColumn(
        name, F.when(F.col("_ord") < n // 2, F.lit(1)).otherwise(F.lit(2)).cast("int")
    ).drop("_ord")
