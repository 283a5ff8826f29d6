"""Splitters of a weighted key space, found by repeated exact histograms.

Each round counts, over all partitions, the weight and the rows below a few candidate keys
per splitter, then narrows every splitter to the gap between two candidates.  No row moves;
the driver sees one pair of sums per candidate, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys are 62-bit: 38 bits name a group of rows, 24 bits place a row within its group.
KEY_END, WITHIN = 1 << 62, 1 << 24


@dataclass
class Splitters:
    """Splitter i sits below ``key[i]``: so much weight and so many rows have smaller keys."""

    key: np.ndarray
    weight: np.ndarray
    rows: np.ndarray


def below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact weight and number of the rows of (key, weight) below each of the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            cell = np.searchsorted(probes, batch.column(0).to_numpy(), side="right")
            np.add.at(weight, cell, batch.column(1).to_numpy())
            rows += np.bincount(cell, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(weight[some]), pa.array(rows[some])], ["cell", "weight", "rows"]
        )

    cells = (
        keys.select("key", "weight")
        .mapInArrow(count, "cell long, weight long, rows long")
        .groupBy("cell")
        .agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"))
        .toPandas()
    )
    out = np.zeros((2, len(probes) + 1), np.int64)
    out[:, cells["cell"].to_numpy(np.int64)] = cells[["weight", "rows"]].to_numpy(np.int64).T
    weight, rows = out.cumsum(axis=1)[:, :-1]
    return weight, rows


def find_splitters(
    keys: DataFrame, targets: np.ndarray, tolerance: np.ndarray, probes: int = 32
) -> Splitters:
    """Keys below which the weight comes within tolerance of each target.

    keys has (key long in [0, 2**62), weight long).  Candidates stand at edges of groups until
    a splitter's gap lies inside one group, so a group is cut only where its own weight
    exceeds the tolerance.  Where even single rows do, the nearest edge of a row is taken.
    """
    n = len(targets)
    if not n:
        return Splitters(*np.zeros((3, 0), np.int64))
    weight, rows = below(keys, np.array([KEY_END], np.int64))
    low, high = np.zeros((3, n), np.int64), np.empty((3, n), np.int64)
    high[:] = np.array([KEY_END, weight[0], rows[0]])[:, None]
    while True:
        near = np.where(np.abs(low[1] - targets) <= np.abs(high[1] - targets), low, high)
        wide = high[0] - low[0]
        open_ = (np.abs(near[1] - targets) > tolerance) & (high[2] - low[2] > 1) & (wide > 1)
        if not open_.any():
            return Splitters(*near)
        steps = np.arange(1, probes + 1)
        candidate = low[0, open_, None] + wide[open_, None] // (probes + 1) * steps
        narrow = wide[open_] <= probes
        candidate[narrow] = low[0, open_][narrow, None] + steps
        coarse = (wide[open_] > WITHIN)[:, None]
        candidate = np.where(coarse, -(-candidate // WITHIN) * WITHIN, candidate)
        candidate = np.unique(np.clip(candidate, low[0, open_, None], high[0, open_, None]))
        weight, rows = below(keys, candidate)
        known = np.unique(np.hstack([[candidate, weight, rows], low[:, open_], high[:, open_]]), axis=1)
        at = np.searchsorted(known[1], targets[open_], side="right")
        low[:, open_] = known[:, np.maximum(at - 1, 0)]
        high[:, open_] = known[:, np.minimum(at, known.shape[1] - 1)]
