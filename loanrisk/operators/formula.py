"""Search for an arithmetic scoring formula with high AUC (genetic programming).

Formulas are trees over feature columns with ``+``, ``-``, ``*``, negation and constants in
[-1, 1].  The driver only breeds these trees.  One pass over the loans counts the outputs of a
whole generation in cells of a fixed grid of numbers; the counts of all partitions add up, and
bound each formula's AUC from both sides.  The exact AUC is measured only for formulas that meet
in a tournament with bounds that overlap, so the winners are those of an exact search.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.boosting import as_array

#: A cell holds the numbers that agree in sign, exponent and the first eight binary digits.
CELL_SHIFT = 44
#: Loans that a task evaluates together.  Fewer would repeat the same cells in more counts.
TOGETHER = 200_000
#: An exact AUC sorts ranges of outputs with about this many loans each, shaped by the outputs of some loans.
RANGE_ROWS, SHAPING_ROWS = 100_000, 10_000
#: Scores closer than this are equal.
DIGITS = 12
BINARY = ("add", "sub", "mul")


def to_text(t) -> str:
    kind = t[0]
    if kind == "x":
        return f"x{t[1]}"
    if kind == "c":
        return repr(round(t[1], 6))
    if kind == "neg":
        return f"neg({to_text(t[1])})"
    return f"{kind}({to_text(t[1])}, {to_text(t[2])})"


def values(t, columns: np.ndarray) -> np.ndarray:
    """A formula's output per row; ``columns`` has one line per feature.  NaN stands for no result."""
    kind = t[0]
    if kind == "x":
        return columns[t[1]]
    if kind == "c":
        return np.full(columns.shape[1], float(t[1]))
    with np.errstate(all="ignore"):
        if kind == "neg":
            return -values(t[1], columns)
        a, b = values(t[1], columns), values(t[2], columns)
        return a + b if kind == "add" else a - b if kind == "sub" else a * b


def to_column(t, features: Sequence[str]) -> Column:
    """The formula as a column of loans; NULL where an input is missing."""

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        out = values(t, np.stack(x.to_numpy()).T) if len(x) else np.zeros(0)
        return pd.Series(out).astype(object).where(~np.isnan(out), None)

    return score(as_array(features))


def height(t) -> int:
    if t[0] in ("x", "c"):
        return 0
    return 1 + max(height(c) for c in t[1:])


def from_json(text: str):
    def build(o):
        return tuple(build(x) if isinstance(x, list) else x for x in o)
    return build(json.loads(text))


def to_json(t) -> str:
    return json.dumps(t)


@dataclass
class SearchSettings:
    population: int = 300
    generations: int = 40
    tournament: int = 3
    crossover: float = 0.5
    mutation: float = 0.1
    max_height: int = 17
    seed: int = 2021


class FormulaSearch:
    """Seeded genetic search over formula trees of at most ``max_height``."""

    def __init__(self, n_features: int, settings: SearchSettings = SearchSettings()):
        self.n = n_features
        self.s = settings
        self.rng = random.Random(settings.seed)

    def leaf(self):
        if self.rng.random() < 0.7:
            return ("x", self.rng.randrange(self.n))
        return ("c", self.rng.uniform(-1.0, 1.0))

    def grow(self, depth: int, full: bool):
        if depth == 0 or (not full and self.rng.random() < 0.3):
            return self.leaf()
        if self.rng.random() < 0.2:
            return ("neg", self.grow(depth - 1, full))
        return (self.rng.choice(BINARY), self.grow(depth - 1, full), self.grow(depth - 1, full))

    def initial(self):
        return [self.grow(self.rng.choice((1, 2)), i % 2 == 0) for i in range(self.s.population)]

    def _paths(self, t, path=()):
        yield path
        if t[0] not in ("x", "c"):
            for i, c in enumerate(t[1:], start=1):
                yield from self._paths(c, path + (i,))

    def _get(self, t, path):
        for i in path:
            t = t[i]
        return t

    def _put(self, t, path, sub):
        if not path:
            return sub
        i = path[0]
        return t[:i] + (self._put(t[i], path[1:], sub),) + t[i + 1:]

    def crossover(self, a, b):
        pa = self.rng.choice(list(self._paths(a)))
        pb = self.rng.choice(list(self._paths(b)))
        return self._put(a, pa, self._get(b, pb))

    def mutate(self, a):
        pa = self.rng.choice(list(self._paths(a)))
        return self._put(a, pa, self.grow(self.rng.choice((0, 1, 2)), False))

    def contest(self) -> list[int]:
        return [self.rng.randrange(self.s.population) for _ in range(self.s.tournament)]

    def run(self, fitness):
        """``fitness`` measures formulas: ``bounds(formulas)`` of the AUC, and ``exact(formulas)``.

        Returns ``(best_formula, best_auc, history)``; ``history`` has one
        ``(generation, best_auc, best_text)`` row per generation.
        """
        known: dict[str, tuple[float, float]] = {}
        everyone = range(self.s.population)

        def settle(named: dict[str, tuple], names: list[str], contests) -> None:
            """Measure the generation as closely as its contests need."""
            fresh = [n for n in named if n not in known]
            known.update(zip(fresh, fitness.bounds([named[n] for n in fresh]) if fresh else [], strict=True))
            unsure: dict[str, None] = {}
            for contest in contests:
                met = dict.fromkeys(names[i] for i in contest)
                least = max(known[n][0] for n in met) - 10.0**-DIGITS
                close = [n for n in met if known[n][1] >= least]
                if len(close) > 1 or contest is everyone:
                    unsure |= dict.fromkeys(n for n in close if known[n][0] < known[n][1])
            if unsure:
                known.update((n, (v, v)) for n, v in zip(unsure, fitness.exact([named[n] for n in unsure]), strict=True))

        pop, bests = self.initial(), []
        for generation in range(self.s.generations + 1):
            last = generation == self.s.generations
            contests = [] if last else [self.contest() for _ in range(2 * self.s.population)]
            names = [to_text(t) for t in pop]
            settle(dict(zip(names, pop)), names, [*contests, everyone])
            winner = lambda contest: max(contest, key=lambda i: round(known[names[i]][0], DIGITS))
            best = winner(everyone)
            bests.append((generation, known[names[best]][0], names[best], pop[best]))
            children = []
            for first, second in zip(contests[::2], contests[1::2]):
                parent = child = pop[winner(first)]
                if self.rng.random() < self.s.crossover:
                    child = self.crossover(child, pop[winner(second)])
                if self.rng.random() < self.s.mutation:
                    child = self.mutate(child)
                children.append(child if height(child) <= self.s.max_height else parent)
            pop = children
        top = max(bests, key=lambda b: b[1])
        return top[3], top[1], [b[:3] for b in bests[1:]]


class AucFitness:
    """AUC of formulas on labelled loans.  Loans without a result drop out; one class alone gives 0.5."""

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str):
        self.rows = rows.where(F.col(label).isNotNull()).select(
            as_array(features).alias("x"), F.col(label).cast("int").alias("label"))

    def _each(self, formulas, schema: str, found) -> DataFrame:
        """What ``found(formula, output, label)`` gives for every formula and up to ``TOGETHER`` loans of a task, as rows of ``schema``."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for label, columns in joined(batches, TOGETHER):
                for number, t in enumerate(formulas):
                    out = values(t, columns) + 0.0  # no negative zero
                    there = ~np.isnan(out)
                    parts = found(number, out[there], label[there])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts[0]), number)), *map(pa.array, parts)], names)

        names = ["formula", *(field.split()[0] for field in schema.split(", "))]
        return self.rows.mapInArrow(run, f"formula long, {schema}")

    @cached_property
    def _shape(self) -> tuple[int, np.ndarray]:
        """How many ranges the outputs of a formula are cut into, and the features of some loans, a line each."""
        count = self.rows.count()
        some = self.rows.select("x").sample(min(1.0, SHAPING_ROWS / max(count, 1)), seed=7).toPandas()["x"]
        return -(-count // RANGE_ROWS), np.stack(some.to_numpy()).T if len(some) else np.zeros((0, 0))

    def _range_ends(self, t) -> np.ndarray:
        """Where the ranges of a formula's outputs meet, so that each has about as many loans."""
        ranges, some = self._shape
        out = values(t, some) + 0.0 if some.size else np.zeros(0)
        out = np.sort(out[~np.isnan(out)])
        return np.unique(out[len(out) * np.arange(1, ranges) // ranges]) if len(out) else out

    def exact(self, formulas) -> list[float]:
        ends = [self._range_ends(t) for t in formulas]
        parts = self._each(formulas, "range long, counts binary", lambda number, out, label: count_outputs(out, label, ends[number]))
        ranges = parts.groupBy("formula", "range").applyInArrow(
            rank_range, "formula long, range long, bad double, good double, won double")
        below = Window.partitionBy("formula").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        won = F.col("won") + F.col("bad") * F.coalesce(F.sum("good").over(below), F.lit(0.0))
        sums = ranges.select("formula", "bad", "good", won.alias("won")).groupBy("formula").agg(
            *[F.sum(c).alias(c) for c in ("bad", "good", "won")])
        auc = {r["formula"]: r["won"] / (r["bad"] * r["good"]) for r in sums.where("bad * good > 0").collect()}
        return [auc.get(i, 0.5) for i in range(len(formulas))]

    def bounds(self, formulas) -> list[tuple[float, float]]:
        """Least and greatest AUC that the counts per cell allow; equal if no cell mixes different outputs."""
        cells = self._each(formulas, "cell long, bad long, good long, low double, high double",
                           lambda _, out, label: count_cells(out, label))
        counts = cells.groupBy("formula", "cell").agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.min("low").alias("low"), F.max("high").alias("high"))
        # A formula has at most 2**20 cells, however many loans there are.
        below = Window.partitionBy("formula").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
        bad, good = F.col("bad").cast("double"), F.col("good")
        won = bad * F.coalesce(F.sum("good").over(below), F.lit(0))
        tied = F.col("low") == F.col("high")
        sums = counts.select("formula", "bad", "good", (won + F.when(tied, bad * good / 2).otherwise(0)).alias("won"),
                             F.when(tied, 0).otherwise(bad * good).alias("open"))
        found = {r["formula"]: r for r in sums.groupBy("formula").agg(
            *[F.sum(c).alias(c) for c in ("bad", "good", "won", "open")]).collect()}

        def bound(r) -> tuple[float, float]:
            pairs = r["bad"] * r["good"] if r else 0
            return (r["won"] / pairs, (r["won"] + r["open"]) / pairs) if pairs else (0.5, 0.5)

        return [bound(found.get(i)) for i in range(len(formulas))]


def joined(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels and features, a line each, of batches put together until they have ``most`` loans."""
    labels, parts = [], []
    for batch in batches:
        if batch.num_rows:
            labels.append(batch.column("label").to_numpy())
            parts.append(batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).T)
        if sum(map(len, labels)) >= most:
            yield np.concatenate(labels), np.concatenate(parts, 1)
            labels, parts = [], []
    if labels:
        yield np.concatenate(labels), np.concatenate(parts, 1)


def count_cells(out: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
    """cell, defaults, others, least and greatest output: outputs counted in cells that keep their order."""
    order = np.argsort(out)
    out, bad = out[order], label[order] == 1
    bits = out.view(np.int64)
    cell = np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits) >> CELL_SHIFT
    starts = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1))
    if not len(starts):
        return cell, cell, cell, out, out
    total, n = np.add.reduceat(bad.astype(np.int64), starts), np.diff(starts, append=len(out))
    return cell[starts], total, n - total, out[starts], out[starts + n - 1]


def _first_of_equals(found: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts."""
    return np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])


def count_outputs(out: np.ndarray, label: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """range, and packed its outputs in order, each with its defaults and others."""
    order = np.argsort(out)
    out, bad = out[order], label[order] == 1
    starts = _first_of_equals(out)
    if not len(starts):
        return starts, []
    total, n = np.add.reduceat(bad.astype(float), starts), np.diff(starts, append=len(out))
    place = np.searchsorted(ends, out[starts], "right")
    first = _first_of_equals(place)
    return place[first], [part.tobytes() for part in np.split(np.stack([out[starts], total, n - total]), first[1:], 1)]


def rank_range(parts: pa.Table) -> pa.Table:
    """Defaults and others of a range, and how many pairs in it the defaults win; ties count half."""
    out, bad, good = np.concatenate([np.frombuffer(c).reshape(3, -1) for c in parts["counts"].to_pylist()], 1)
    order = np.argsort(out)
    starts = _first_of_equals(out[order])
    bad, good = np.add.reduceat(bad[order], starts), np.add.reduceat(good[order], starts)
    won = (bad * (np.cumsum(good) - good / 2)).sum()
    keys = parts.slice(0, 1).select(["formula", "range"])
    return pa.table([*keys.columns, *([float(x)] for x in (bad.sum(), good.sum(), won))], ["formula", "range", "bad", "good", "won"])
