"""Classification metrics as grouped aggregations: exact AUC, log loss, accuracy.

All take a ``by`` list of grouping columns (fold, feature, loan term ...) and return
one row per group, so a hundred folds cost one pass instead of a hundred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.ordering import _names, running_totals

CLIP = 1e-15


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] | str = (),
            name: str = "auc") -> DataFrame:
    """Exact ROC AUC per group: share of (positive, negative) pairs ranked correctly.

    A tie between a positive and a negative counts one half.  Rows with a NULL score or
    label drop out.  Result columns: ``by...``, ``rows``, ``positives``, ``auc`` (NULL
    when a group lacks either class).  Scores are first counted per distinct value, then
    a distributed running total of negatives gives each value its negatives below.
    """
    by = _names(by)
    clean = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    per_score = clean.groupBy(*by, score).agg(
        F.sum((F.col(label) == 1).cast("long")).alias("_pos"),
        F.sum((F.col(label) == 0).cast("long")).alias("_neg"),
    )
    ranked = running_totals(per_score, [score], ["_neg"], by)
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / F.lit(2.0))).alias("_won"),
    )
    return agg.select(
        *by,
        F.col("rows").cast("long"),
        F.col("positives").cast("long"),
        F.try_divide(F.col("_won"), F.col("positives") * F.col("_negatives")).alias(name),
    )


def clipped_log_loss(label: str, score: str):
    q = F.least(F.greatest(F.col(score), F.lit(CLIP)), F.lit(1 - CLIP))
    y = F.col(label).cast("double")
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def log_loss(df: DataFrame, label: str, score: str, by: Sequence[str] | str = (),
             name: str = "log_loss") -> DataFrame:
    """Mean binary cross-entropy per group, probabilities clipped to [1e-15, 1 - 1e-15]."""
    by = _names(by)
    return df.where(F.col(score).isNotNull()).groupBy(*by).agg(
        F.avg(clipped_log_loss(label, score)).alias(name)
    )


def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] | str = (),
             name: str = "accuracy") -> DataFrame:
    """Share of rows whose prediction equals the label, per group."""
    by = _names(by)
    return df.groupBy(*by).agg(
        F.avg((F.col(label) == F.col(prediction)).cast("double")).alias(name)
    )


def fold_summary(metrics: DataFrame, value: str, by: Sequence[str] | str = ()) -> DataFrame:
    """Unweighted mean and population deviation of a per-fold metric."""
    by = _names(by)
    return metrics.groupBy(*by).agg(
        F.avg(value).alias(f"{value}_mean"), F.stddev_pop(value).alias(f"{value}_std")
    )


def score_report(df: DataFrame, label: str, score: str, by: Sequence[str] | str = (),
                 at: float = 0.5) -> DataFrame:
    """AUC, log loss and accuracy (label at ``score >= at``) per group, in one table."""
    by = _names(by)
    pred = df.withColumn("_hard", (F.col(score) >= F.lit(at)).cast("int"))
    auc = roc_auc(pred, label, score, by)
    other = pred.where(F.col(score).isNotNull()).groupBy(*by).agg(
        F.avg(clipped_log_loss(label, score)).alias("log_loss"),
        F.avg((F.col(label) == F.col("_hard")).cast("double")).alias("accuracy"),
    )
    if not by:
        return auc.withColumn("_all", F.lit(0)).join(other.withColumn("_all", F.lit(0)), "_all").drop("_all")
    return auc.join(other, [auc[b].eqNullSafe(other[b]) for b in by]).select(
        *[auc[b] for b in by], "rows", "positives", "auc", "log_loss", "accuracy"
    )
