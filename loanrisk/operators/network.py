"""A dense network trained by mini-batches inside partitions, with weights averaged after every epoch.

Each partition holds up to ``partition_rows`` loans and goes through all of them in every epoch,
starting from the common weights.  Only weights, whose size doesn't depend on the number of loans,
are added up across partitions.  A task that is run again shuffles and drops out the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.boosting import sigmoid
from loanrisk.sources.workspace import cut_lineage


@dataclass(frozen=True)
class Training:
    hidden: tuple[int, ...] = (512, 256)
    epochs: int = 30
    batch: int = 1000
    step: float = 0.001
    dropout: float = 0.5
    positive_weight: float = 5.0
    partition_rows: int = 100_000
    seed: int = 5


@dataclass
class Network:
    """Inputs are centred and scaled, then pass ``sizes`` layers; the output is one sigmoid."""

    sizes: tuple[int, ...]
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def probability(self, features: str = "features") -> Column:
        @F.pandas_udf("double")
        def score(x: pd.Series) -> pd.Series:
            if not len(x):
                return pd.Series([], dtype=float)
            inputs = (np.stack(x.to_numpy()) - self.centre) / self.scale
            return pd.Series(sigmoid(forward(layers(self.weights, self.sizes), inputs)[-1][:, 0].astype(float)))

        return score(vector_to_array(F.col(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        row = ([int(s) for s in self.sizes], *(a.astype(float).tolist() for a in (self.weights, self.centre, self.scale)))
        kinds = "sizes array<int>, weights array<double>, centre array<double>, scale array<double>"
        spark.createDataFrame([row], kinds).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Network:
        row = spark.read.parquet(path).first()
        return cls(tuple(row["sizes"]), *(np.array(row[c]) for c in ("weights", "centre", "scale")))


def layers(flat: np.ndarray, sizes: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix and offsets in one flat array."""
    found, at = [], 0
    for rows, columns in zip(sizes, sizes[1:]):
        end = at + rows * columns
        found.append((flat[at:end].reshape(rows, columns), flat[end : end + columns]))
        at = end + columns
    return found


def forward(net, x: np.ndarray, keep: np.ndarray | float = 1.0) -> list[np.ndarray]:
    """Output of every layer, the input first; ``keep`` multiplies the last hidden one."""
    outputs = [x]
    for depth, (matrix, offset) in enumerate(net):
        x = x @ matrix + offset
        if depth < len(net) - 1:
            x = np.maximum(x, 0)
        if depth == len(net) - 2:
            x = x * keep
        outputs.append(x)
    return outputs


def gradient(flat: np.ndarray, sizes: tuple[int, ...], x: np.ndarray, y: np.ndarray, weight: np.ndarray,
             keep: np.ndarray | float = 1.0) -> np.ndarray:
    """Slope of the mean weighted log loss."""
    net, out = layers(flat, sizes), np.zeros_like(flat)
    outputs = forward(net, x, keep)
    back = (weight * (sigmoid(outputs[-1][:, 0]) - y) / len(y))[:, None].astype(flat.dtype)
    for depth in range(len(net) - 1, -1, -1):
        matrix, offset = layers(out, sizes)[depth]
        matrix[:], offset[:] = outputs[depth].T @ back, back.sum(0)
        if depth:
            back = (back @ net[depth][0].T) * (outputs[depth] > 0)
            if depth == len(net) - 1:
                back = back * keep
    return out


def _epoch(state: np.ndarray, sizes: tuple[int, ...], epoch: int, how: Training):
    """One pass of Adam over a partition; gives the new state times the number of loans, and that number."""

    def run(index: int, blocks: Iterator) -> Iterator[tuple[np.ndarray, int]]:
        parts = [(np.frombuffer(b["x"], "f4").reshape(-1, sizes[0]), np.frombuffer(b["y"], "f4")) for b in blocks]
        if not parts:
            return
        x, y = (np.concatenate(p) for p in zip(*parts))
        flat, slope, square = (a.copy() for a in np.split(state[:-1], 3))
        steps, rng = float(state[-1]), np.random.default_rng((how.seed, epoch, index))
        order = rng.permutation(len(y))
        for at in range(0, len(y), how.batch):
            rows = order[at : at + how.batch]
            keep = (rng.random((len(rows), sizes[-2]), "f4") >= how.dropout) / np.float32(1 - how.dropout)
            g = gradient(flat, sizes, x[rows], y[rows], np.where(y[rows] == 1, how.positive_weight, 1.0), keep)
            steps += 1
            slope += 0.1 * (g - slope)
            square += 0.001 * (g * g - square)
            flat -= how.step * (slope / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
        yield np.concatenate([flat, slope, square, [steps]]).astype(float) * len(y), len(y)

    return run


def train_network(train: DataFrame, features: str = "features", label: str = "label", how: Training = Training()) -> Network:
    """Learn ``label`` (0 or 1) from a vector column; loans without a label are left out."""
    rows = train.where(F.col(label).isNotNull()).select(vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y"))
    rows = cut_lineage(rows)
    moments = rows.select(F.posexplode("x").alias("c", "v")).groupBy("c").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread"), F.count("*").alias("n")).orderBy("c").collect()
    if not moments:
        raise ValueError("no labelled rows to train on")
    centre = np.array([r["mean"] for r in moments])
    scale = np.array([r["spread"] or 1.0 for r in moments])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = (np.stack(batch.column("x").to_pandas()) - centre) / scale
                y = batch.column("y").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array([a.astype("f4").tobytes()]) for a in (x, y)], ["x", "y"])

    parts = -(-moments[0]["n"] // how.partition_rows)
    blocks = cut_lineage(rows.repartition(parts).mapInArrow(pack, "x binary, y binary")).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    sizes, rng = (len(centre), *how.hidden, 1), np.random.default_rng(how.seed)
    flat = np.zeros(sum((a + 1) * b for a, b in zip(sizes, sizes[1:])), "f4")
    for matrix, _ in layers(flat, sizes):
        matrix[:] = rng.normal(0, np.sqrt(2 / len(matrix)), matrix.shape)
    state = np.concatenate([flat, np.zeros(2 * len(flat) + 1, "f4")])
    for epoch in range(how.epochs):
        total, n = blocks.mapPartitionsWithIndex(_epoch(state, sizes, epoch, how)).treeReduce(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=1 if parts <= 8 else 3)
        state = (total / n).astype("f4")
    blocks.unpersist()
    return Network(sizes, state[: len(flat)], centre, scale)
