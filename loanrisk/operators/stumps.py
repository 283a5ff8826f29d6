"""AdaBoost over one-split trees, for all folds at once.

The loans are cut into bins once.  A round is one pass that sums the weight of either class per
column and bin.  The sums of a column meet in one task, which finds the best split there; the stump,
its error and the next weights follow from these splits.  A loan's weight follows from the stumps so far, so no table of weights is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.boosting import FoldModels, bin_edges, binned_blocks, decode_block
from loanrisk.sources.workspace import cut_lineage

#: As many as a byte can number; a single split needs finer cuts than a deep tree.
BINS = 256


@dataclass(frozen=True)
class Stump:
    """Loans in bins above ``cut`` get the label ``above``, others ``below``; its vote counts ``alpha``."""

    column: int
    cut: int
    below: int
    above: int
    alpha: float

    def labels(self, bins: np.ndarray) -> np.ndarray:
        return np.where(bins[:, self.column] > self.cut, self.above, self.below)


@dataclass
class StumpEnsemble:
    stumps: list[Stump]
    edges: list[np.ndarray]

    def label(self, features: str = "features") -> Column:
        """The label, 0 or 1, that most of the votes go to; 0 if they are even."""
        x, votes = vector_to_array(F.col(features)), []
        for s in self.stumps:
            value = x[s.column]
            above = ~F.isnan(value)
            if s.cut:
                above = above & (value > float(self.edges[s.column][s.cut - 1]))
            votes.append(F.when(above, s.alpha * (2 * s.above - 1)).otherwise(s.alpha * (2 * s.below - 1)))
        return (reduce(lambda a, b: a + b, votes, F.lit(0.0)) > 0).cast("int")


def _class_weights(models: list[list[Stump]], scales: list[float], folds: list[int], parts: int):
    """Weight per model, class, column and bin, in ``parts`` of some columns each."""

    def run(blocks: Iterator[dict[str, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        total = 0
        for block in blocks:
            bins, y = block["bins"], block["label"] == 1
            width = bins.shape[1]
            cells = bins + np.arange(width) * BINS
            found = np.zeros((len(folds), 2, width * BINS))
            for m, (stumps, fold) in enumerate(zip(models, folds, strict=True)):
                missed = sum((s.alpha * (s.labels(bins) != y) for s in stumps), np.zeros(len(y)))
                weight = np.exp(missed - scales[m])
                for side in (0, 1):
                    own = (block["fold"] != fold) & (y == side)
                    found[m, side] = np.bincount(cells[own].ravel(), np.repeat(weight[own], width), width * BINS)
            total = total + found
        if not isinstance(total, int):
            sums = total.reshape(len(folds), 2, -1, BINS)
            for part in range(parts):
                yield part, sums[:, :, part::parts]

    return run


def _best_splits(found: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
    """Per model and column of a part, the split with the purest sides: impurity, bin, and the weight of either class below and above."""
    parts: dict[int, np.ndarray] = {}
    for part, sums in found:
        parts[part] = parts[part] + sums if part in parts else sums
    for part, sums in parts.items():
        below = np.cumsum(sums, -1)
        above = below[..., -1:] - below
        impurity = sum(s[:, 0] * s[:, 1] / np.maximum(s.sum(1), 1e-300) for s in (below, above))
        cut = np.argmin(impurity, -1)[..., None]
        sides = [np.take_along_axis(s[:, side], cut, -1) for s in (below, above) for side in (0, 1)]
        yield part, np.concatenate([np.take_along_axis(impurity, cut, -1), cut, *sides], -1)


def _round(held: RDD, models: list[list[Stump]], scales: list[float], folds: list[int], width: int) -> np.ndarray:
    """The best split per model and column."""
    parts = 1 if held.getNumPartitions() == 1 else min(8, width)
    sums = held.mapPartitions(_class_weights(models, scales, folds, parts))
    together = sums if parts == 1 else sums.partitionBy(parts, lambda part: part)
    splits = np.zeros((len(models), width, 6))
    for part, found in together.mapPartitions(_best_splits).collect():
        splits[:, part::parts] = found
    return splits


def _best_stump(splits: np.ndarray, rate: float) -> tuple[Stump, float]:
    """The stump of the best column, and the share of weight that it labels wrongly."""
    column = int(np.argmin(splits[:, 0]))
    cut, sides = int(splits[column, 1]), splits[column, 2:].reshape(2, 2)
    error = float(sum(s.min() for s in sides) / max(sum(s.sum() for s in sides), 1e-300))
    alpha = rate * math.log((1 - error) / error) if 0 < error < 1 else 1.0
    return Stump(column, cut, *(int(s[1] > s[0]) for s in sides), alpha), error


def boost_stumps(train: DataFrame, features: str = "features", label: str = "label", fold: str | None = None,
                 rounds: int = 50, rate: float = 1.0) -> dict[int, StumpEnsemble]:
    """Discrete AdaBoost on a vector column: model -1 learns from all loans, model ``f`` from all but fold ``f``.

    A model ends early once a stump makes no error, or one no better than chance.
    """
    rows = cut_lineage(train.select(
        vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("label"), F.lit(1.0).alias("weight"),
        (F.col(fold) if fold else F.lit(0)).cast("int").alias("fold"), F.lit(False).alias("stop")))
    first = rows.first()
    if first is None:
        return {-1: StumpEnsemble([], [])}
    edges = bin_edges(rows, len(first["x"]), BINS)
    folds = [-1, *(sorted(r[0] for r in rows.select("fold").distinct().collect()) if fold else ())]
    cutter = FoldModels([""] * len(edges), edges, [], 0.0, [], [])
    held = cut_lineage(binned_blocks(rows, cutter)).rdd.map(decode_block(len(edges))).persist(StorageLevel.MEMORY_AND_DISK)
    models: list[list[Stump]] = [[] for _ in folds]
    scales, growing = [0.0] * len(folds), set(range(len(folds)))
    for _ in range(rounds):
        active = sorted(growing)
        splits = _round(held, [models[m] for m in active], [scales[m] for m in active], [folds[m] for m in active], len(edges))
        for m, found in zip(active, splits, strict=True):
            stump, error = _best_stump(found, rate)
            if error < 0.5:
                models[m].append(stump)
                scales[m] += math.log(1 - error + error * math.exp(stump.alpha))
            if not 0 < error < 0.5:
                growing.discard(m)
        if not growing:
            break
    held.unpersist()
    return {f: StumpEnsemble(stumps, edges) for f, stumps in zip(folds, models, strict=True)}
