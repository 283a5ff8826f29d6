"""Mixing sources to target weights, where a document may belong to several sources.

Documents are totalled by membership pattern (the set of sources that hold them).  A
min-cost flow routes each pattern's words to the sources' quotas; the first pass over a
pattern is free and every further pass costs more than the last, so repetition is spread as
thin as the quotas allow.  A seeded order of each pattern's documents then decides which of
them serve which source.  Only pattern totals reach the driver.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.histogram import KEY_END, find_splitters
from loanrisk.llm.scratch import Scratch, free_name
from loanrisk.llm.words import WORD

#: Weights of sources in the order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)


_TYPES = {
    "source": pa.string(),
    "source_size": pa.int64(),
    "target": pa.float64(),
    "number": pa.int64(),
    "cuts": pa.list_(pa.struct({"source": pa.string(), "passes": pa.int64(), "cut": pa.int64()})),
}


def small_table(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """A table of driver values whose size the planner knows, so that it decides on broadcasting."""
    kinds = [_TYPES.get(name.rstrip("_"), pa.string()) for name in columns]
    arrays = [pa.array(list(v), kind) for v, kind in zip(columns.values(), kinds, strict=True)]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(
    sizes: Sequence[int], weights: Sequence[float], total: float, least: float = 0.0, most: float = 2.0
) -> list[float]:
    """Targets in proportion to the weights, each between least and most times its source's size.

    What a bound takes from or adds to one source is shared among the others by weight, until
    no source is out of bounds.  A total that the bounds cannot meet is met as nearly as possible.
    """
    low, high = [least * s for s in sizes], [most * s for s in sizes]
    total = min(max(total, sum(low)), sum(high))

    def targets(level: float) -> list[float]:
        return [min(max(level * w, a), b) for w, a, b in zip(weights, low, high, strict=True)]

    # The sum grows with the level in straight pieces between the levels where a bound binds.
    levels = sorted({b / w for bounds in (low, high) for b, w in zip(bounds, weights, strict=True)} | {0.0})
    start = max((x for x in levels if sum(targets(x)) <= total), default=0.0)
    sums = targets(start)
    free = sum(w for w, a, b in zip(weights, low, high, strict=True) if a <= start * w < b)
    return targets(start + (total - sum(sums)) / free) if free else sums


def route(
    sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], passes: int
) -> list[dict[int, int]]:
    """Min-cost flow of words from patterns to the quotas of the sources that hold them.

    Pass r over a pattern costs more than pass r - 1 over any, so the cheapest flow opens one
    pass after the other and augments as far as it can before the next.  An augmenting path may
    take words back from a source that another pattern can serve instead.
    """
    flow: list[dict[int, int]] = [dict.fromkeys(m, 0) for m in members]
    users = [[p for p, m in enumerate(members) if s in m] for s in range(len(quotas))]
    need = list(quotas)
    for level in range(1, passes + 1):
        spare = [level * size - sum(f.values()) for size, f in zip(sizes, flow, strict=True)]
        for first in range(len(sizes)):
            while spare[first]:
                came: dict[tuple[str, int], tuple[str, int]] = {("p", first): ("", 0)}
                queue, end = deque([("p", first)]), None
                while queue and end is None:
                    kind, i = node = queue.popleft()
                    if kind == "s" and need[i]:
                        end = node
                        break
                    for step in (
                        [("s", s) for s in members[i]] if kind == "p" else [("p", p) for p in users[i] if flow[p][i]]
                    ):
                        if step not in came:
                            came[step] = node
                            queue.append(step)
                if end is None:
                    break
                path, node = [], end
                while node[0]:
                    path.append(node)
                    node = came[node]
                path.reverse()
                back = [flow[path[k + 1][1]][path[k][1]] for k in range(1, len(path) - 1, 2)]
                words = min([spare[first], need[end[1]], *back])
                for k, (kind, i) in enumerate(path[:-1]):
                    if kind == "p":
                        flow[i][path[k + 1][1]] += words
                    else:
                        flow[path[k + 1][1]][i] -= words
                spare[first] -= words
                need[end[1]] -= words
    return flow


def mix_sources(
    docs: DataFrame,
    sources: str | Column,
    total_share: float = 1.5,
    weights: Sequence[float] = WEIGHTS,
    least: float = 0.0,
    passes: int = 2,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """How often does the mix take each document, and for which sources?

    sources is an array of source names per row; null and empty arrays count as one source
    without a name, as does a null name.  Sources are ordered by name, the nameless one last,
    and get the weights in turn.  The mix has ``total_share`` times the words of all documents.

    Returns docs plus ``times`` (passes that take the row) and ``served`` (array of source and
    times), and one row per source: ``source``, ``source_size``, ``target``.  Rows without
    words are never taken, unless their pattern is taken whole.  Rows that are equal in every
    column are taken equally often.  The choice depends on the rows' content and the seed alone,
    so reruns agree.  Columns of docs named times or served are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("times", "served")
    names = sorted(docs.columns)
    pattern, place, cuts = (free_name(docs, x) for x in ("pattern", "place", "cuts"))
    given = F.col(sources) if isinstance(sources, str) else sources
    # A leading mark tells names from the missing name, and keeps nulls out of the join.
    marked = F.transform(given, lambda s: F.when(s.isNull(), "~").otherwise(F.concat(F.lit("="), s)))
    marked = F.when(F.coalesce(F.size(given), F.lit(0)) > 0, F.array_sort(F.array_distinct(marked)))
    keyed = docs.withColumn(pattern, F.to_json(F.coalesce(marked, F.array(F.lit("~")))))
    keyed = keyed.withColumn(place, F.xxhash64(F.lit(seed), *names))
    with Scratch(spark, "mixing") as scratch:
        slim = scratch.save(
            keyed.select(F.col(pattern).alias("pattern"), F.col(place).alias("place"), word_count().alias("size"))
        )
        rows = slim.groupBy("pattern").agg(F.sum("size").alias("size")).orderBy("pattern").toPandas()
        members = [json.loads(p) for p in rows["pattern"]]
        sizes = [int(x) for x in rows["size"]]
        order = sorted({s for m in members for s in m}, key=lambda s: (s == "~", s))
        index = {s: i for i, s in enumerate(order)}
        held = [sum(z for z, m in zip(sizes, members, strict=True) if s in m) for s in order]
        wanted = share_out(
            held, [weights[i % len(weights)] for i in range(len(order))], total_share * sum(sizes), least, passes
        )
        flow = route(sizes, [[index[s] for s in m] for m in members], [round(t) for t in wanted], passes)

        # One key space for all patterns: the pattern's number above, the row's seeded place below.
        low_bits = 62 - max(1, len(sizes)).bit_length()
        numbered = small_table(spark, pattern=rows["pattern"].to_list(), number=range(len(sizes)))
        keys = slim.join(numbered, "pattern").select(
            F.shiftleft("number", low_bits).bitwiseOR(F.col("place").bitwiseAND((1 << low_bits) - 1)).alias("key"),
            F.col("size").alias("weight"),
        )
        start = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        ends = [(i, s, c) for i, f in enumerate(flow) for s, c in zip(f, np.cumsum(list(f.values())), strict=True)]
        rest = np.array([start[i] + (c % sizes[i] if sizes[i] else 0) for i, _, c in ends], np.int64)
        found = find_splitters(keys, rest, np.zeros(len(ends)))
    table: list[list[dict[str, object]]] = [[] for _ in sizes]
    for (i, s, c), cut in zip(ends, found.key, strict=True):
        whole = c // sizes[i] if sizes[i] else 0
        name = None if order[s] == "~" else order[s][1:]
        cut = min(max(int(cut) - (i << low_bits), 0), 1 << low_bits)
        table[i].append({"source": name, "passes": int(whole), "cut": cut})
    chosen = small_table(spark, **{pattern: rows["pattern"].to_list(), cuts: table})
    here = F.col(place).bitwiseAND((1 << low_bits) - 1)

    def upto(cut: Column) -> Column:
        """Passes over this row before the mix reaches the cut."""
        return cut["passes"] + (here < cut["cut"]).cast("long")

    served = F.transform(
        F.col(cuts),
        lambda c, i: F.struct(
            c["source"].alias("source"),
            (upto(c) - F.when(i > 0, upto(F.get(F.col(cuts), i - 1))).otherwise(0)).alias("times"),
        ),
    )
    taken = (
        keyed.join(chosen, pattern)
        .withColumn("served", served)
        .withColumn("times", upto(F.element_at(cuts, -1)))
        .select(*docs.columns, "times", "served")
    )
    targets = small_table(
        spark,
        source=[None if s == "~" else s[1:] for s in order],
        source_size=held,
        target=[float(t) for t in wanted],
    )
    return taken, targets


def repeat_by_mix(docs: DataFrame, **mix: object) -> DataFrame:
    """The rows of docs, each as often as the mix of their sources takes it; see mix_sources."""
    taken, _ = mix_sources(docs, F.array("source"), **mix)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("times").cast("int")))
    return taken.select(*docs.columns, copies.alias(free_name(docs, "copy"))).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents does the training mix take, how often, and how near is each source's target?"""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    taken, targets = mix_sources(docs, F.array("source"))
    size = word_count()
    return taken.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", size.alias("size"), "source_size", "target", (size * F.col("times")).alias("taken"), "times", "source"
    )
