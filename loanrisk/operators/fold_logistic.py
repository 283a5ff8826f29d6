"""L1 logistic regression for all folds at once.

A pass over the loans sums the loss and its gradient for every fold model together, and one
curvature matrix that all of them share.  Each model then takes a Newton step under its penalty, on
matrices whose size follows the columns.  So a hundred folds need as many passes as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.boosting import as_array, sigmoid
from loanrisk.sources.workspace import cut_lineage, right_size

#: Loans of a task, as far as a few tasks per core allow.
TASK_ROWS = 20_000
#: A model is done when a step lowers its penalised loss by no more than this share.
TOLERANCE = 1e-6


@dataclass
class FoldLogistic:
    """One model per fold on scaled columns; the first weight is the intercept.

    ``gap`` is what a missing value counts for: the scaled mean of the model's own training loans.
    """

    features: list[str]
    folds: list[int]
    centre: np.ndarray
    spread: np.ndarray
    gap: np.ndarray
    weights: np.ndarray

    def scaled(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled values after a column of ones, with 0 for missing ones, and where values are missing."""
        missing = np.isnan(values)
        known = np.where(missing, 0.0, (values - self.centre) / self.spread)
        return np.hstack([np.ones((len(values), 1)), known]), missing.astype(float)

    def margins(self, known: np.ndarray, missing: np.ndarray) -> np.ndarray:
        return known @ self.weights.T + missing @ (self.gap * self.weights[:, 1:]).T

    def probabilities(self) -> Column:
        """Every fold model's probability of default, in the order of ``folds``."""
        @F.pandas_udf("array<double>")
        def score(x: pd.Series) -> pd.Series:
            if not len(x):
                return pd.Series([], dtype=object)
            return pd.Series(list(sigmoid(self.margins(*self.scaled(np.stack(x.to_numpy()))))))

        return score(as_array(self.features))


def _total(rows: DataFrame, width: int, sums) -> list[np.ndarray]:
    """Arrays that ``sums`` makes of the values, labels and folds of a batch, added up over all loans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                found = sums(values, batch.column("label").to_numpy(), batch.column("fold").to_numpy())
                total = found if total is None else [a + b for a, b in zip(total, found, strict=True)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[a.ravel() for a in total]], pa.list_(pa.list_(pa.float64())))], ["sums"])

    parts = rows.mapInArrow(run, "sums array<array<double>>").toArrow().column("sums").to_pylist()
    return [np.sum([np.asarray(part[k]) for part in parts], 0) for k in range(len(parts[0]))]


def _slopes(models: FoldLogistic):
    """Loss and gradient of every model on its training loans, and the curvature at their mean weights."""
    folds, mean = np.array(models.folds), models.weights.mean(0)

    def sums(values: np.ndarray, label: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
        known, missing = models.scaled(values)
        margin, own = models.margins(known, missing), fold[:, None] != folds
        loss = (np.logaddexp(0, margin) - label[:, None] * margin) * own
        rest = (sigmoid(margin) - label[:, None]) * own
        gradient = rest.T @ known
        gradient[:, 1:] += models.gap * (rest.T @ missing)
        p = sigmoid(known @ mean)
        return [loss.sum(0), gradient, (known * (p * (1 - p))[:, None]).T @ known]

    return sums


def _step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, penalty: np.ndarray, sweeps: int = 500) -> np.ndarray:
    """Weights of every model that minimise its penalised quadratic, column by column."""
    found, slope, scale = weights.copy(), gradient.copy(), np.diag(curvature)
    for _ in range(sweeps):
        moved = 0.0
        for k in np.flatnonzero(scale > 1e-9):
            free = found[:, k] - slope[:, k] / scale[k]
            new = np.sign(free) * np.maximum(np.abs(free) - penalty[k] / scale[k], 0)
            change = new - found[:, k]
            slope += change[:, None] * curvature[k]
            found[:, k] = new
            moved = max(moved, float(np.max(change * change) * scale[k]))
        if moved < 1e-8:
            break
    return found


def fit_fold_logistic(train: DataFrame, features: Sequence[str], label: str, fold: str, folds: Sequence[int],
                      C: float = 1.0, max_iter: int = 1000) -> FoldLogistic:
    """One model per fold, fitted on the loans of all other folds.

    Each minimises ``C * sum(loss) + |w|`` over columns as given, without a penalty on the
    intercept.  Missing values take the column's mean in the model's own training loans, or 0
    if it has none there.
    """
    features, folds, width = list(features), list(folds), len(features)
    rows = train.select(as_array(features).alias("x"), F.col(label).cast("double").alias("label"), F.col(fold).cast("int").alias("fold"))
    count = rows.count()
    tasks = min(-(-count // TASK_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    rows = right_size(rows, count, TASK_ROWS)
    rows = cut_lineage(rows.repartition(tasks) if tasks > rows.rdd.getNumPartitions() else rows)

    def moments(values: np.ndarray, _: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
        held, known = (fold[:, None] == np.array(folds)).astype(float), np.nan_to_num(values)
        return [held.T @ known, held.T @ ~np.isnan(values), (known * known).sum(0)]

    found = _total(rows, width, moments)
    value, n = (a.reshape(len(folds), width) for a in found[:2])
    centre = value.sum(0) / np.maximum(n.sum(0), 1)
    deviation = np.sqrt(np.maximum(found[2] / np.maximum(n.sum(0), 1) - centre**2, 0))
    spread = np.where(deviation > 1e-9 * np.abs(centre), deviation, 1.0)
    others = n.sum(0) - n
    mean = np.where(others > 0, (value.sum(0) - value) / np.maximum(others, 1), 0.0)
    models = FoldLogistic(features, folds, centre, spread, (mean - centre) / spread, np.zeros((len(folds), width + 1)))

    penalty = np.append(0.0, 1 / (C * spread))
    best, least = models.weights, np.full(len(folds), np.inf)
    for _ in range(max_iter):
        loss, gradient, curvature = _total(rows, width, _slopes(models))
        now = loss + np.abs(models.weights) @ penalty
        better = now <= least
        gain = np.abs(least - now)
        best, least = np.where(better[:, None], models.weights, best), np.minimum(least, now)
        if (gain <= TOLERANCE * least).all():
            break
        # A step that went too far is halved until it helps.
        ahead = _step(models.weights, gradient.reshape(best.shape), curvature.reshape(width + 1, width + 1), penalty)
        models.weights = np.where(better[:, None], ahead, (models.weights + best) / 2)
    models.weights = best
    return models
