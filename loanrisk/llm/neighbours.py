"""Near-duplicate vectors, found by refining a graph of nearest neighbours (NN-descent).

Trees of random hyperplanes give every vector first neighbours.  Vectors that share a
neighbour are then compared with each other, round by round, until a recall audit is met.
The search works on vectors rounded to one byte per component.  Neighbour lists are short, so
in a dense group they are saturated: there, a vector's list grows to all vectors that can be
reached over likely links.  Saturated vectors are searched again for neighbours outside their
group, until no two groups are joined any more.  Within the groups all pairs are compared in
double precision, tile by tile, and only counts and a spanning forest leave a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.components import components
from loanrisk.llm.scratch import Scratch

#: Estimated cosines are whole numbers of this unit.
UNIT = 10_000
NEAR = "array<struct<cosine:int,node:long>>"


@dataclass(frozen=True)
class Search:
    """How widely to search: neighbours kept, first trees, vectors compared at once, and when to stop.

    ``audited`` vectors, a fixed number, are compared with all others after each round.  The rounds
    end when the lists hold ``recall`` of the links that those vectors should have in them.
    """

    neighbours: int = 8
    trees: int = 6
    tile: int = 1024
    crowd: int = 64
    rounds: int = 8
    audited: int = 500
    recall: float = 0.99
    slack: float = 0.02
    seed: int = 20


def unit_rows(vectors: list[np.ndarray]) -> np.ndarray:
    """Vectors of one length as rows of length one; dividing by the largest part first avoids overflow."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _encode(classes: DataFrame, search: Search) -> DataFrame:
    """Each distinct vector with its place in every tree and its one-byte form."""
    names = ["node", "size", "keys", "scale", "code"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = [np.asarray(v) for v in batch.column("vector").to_pylist()]
            lengths = np.array([len(v) for v in vectors])
            keys, scales, codes = np.zeros((len(vectors), search.trees), np.int64), np.zeros(len(vectors)), [b""] * len(vectors)
            for size in np.unique(lengths):
                if size not in planes:
                    planes[size] = np.random.default_rng([search.seed, size]).normal(size=(size, 32 * search.trees))
                at = np.flatnonzero(lengths == size)
                rows = unit_rows([vectors[k] for k in at])
                sides = (rows @ planes[size] > 0).reshape(len(at), search.trees, 32)
                keys[at] = sides @ (1 << np.arange(31, -1, -1))
                scales[at] = np.abs(rows).max(1) / 127
                for k, code in zip(at, np.rint(rows / scales[at, None]).astype(np.int8), strict=True):
                    codes[k] = code.tobytes()
            columns = [batch.column("node"), lengths, list(keys), scales.astype(np.float32), codes]
            types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.float32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return classes.select("node", "vector").mapInArrow(run, "node long, size int, keys array<long>, scale float, code binary")


def _estimates(batch: pa.RecordBatch, at: slice, size: int) -> np.ndarray:
    part = batch.slice(at.start, at.stop - at.start)
    codes = np.frombuffer(b"".join(part.column("code").to_pylist()), np.int8).reshape(-1, size)
    rows = codes.astype(np.float32) * part.column("scale").to_numpy()[:, None]
    return np.rint(rows @ rows.T * UNIT).astype(np.int32)


def _nearest(rows: DataFrame, group: list[str], most: int, search: Search) -> DataFrame:
    """(node, near): the best neighbours of each node among the rows of its group, which stand together.

    Without group columns the order of the rows is cut into tiles.  Neighbours no better than a
    node's ``floor`` are left out, and so are those with the same ``own`` as the node.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            if held.num_rows < 8 * most:
                continue
            cuts = bounds(held)
            yield found(held, cuts[:-1])
            held = held.slice(cuts[-2])
        if held is not None and held.num_rows:
            yield found(held, bounds(held))

    def bounds(batch: pa.RecordBatch) -> list[int]:
        change = np.zeros(batch.num_rows - 1, bool)
        for name in [*group, "size"]:
            change |= np.diff(batch.column(name).to_numpy()) != 0
        ends = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        return [k for i, j in zip(ends, ends[1:]) for k in range(i, j, most)] + [batch.num_rows]

    def found(batch: pa.RecordBatch, cuts: list[int]) -> pa.RecordBatch:
        node, own, size, floor = (batch.column(c).to_numpy() for c in ("node", "own", "size", "floor"))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for i, j in zip(cuts, cuts[1:]):
            if j - i < 2:
                continue
            cosine = _estimates(batch, slice(i, j), int(size[i]))
            cosine[own[i:j, None] == own[None, i:j]] = -2 * UNIT
            k = min(search.neighbours, j - i - 1)
            best = np.argpartition(cosine, -k, axis=1)[:, -k:]
            value = np.take_along_axis(cosine, best, 1)
            row, column = np.nonzero(value > floor[i:j, None])
            out.append((i + row, value[row, column], node[i + best[row, column]]))
        rows_, cosines, others = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int),) * 3
        starts = np.flatnonzero(np.diff(rows_, prepend=-1))
        near = pa.StructArray.from_arrays([pa.array(cosines, pa.int32()), pa.array(others, pa.int64())], ["cosine", "node"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows_)), pa.int32()), near)
        return pa.RecordBatch.from_arrays([pa.array(node[rows_[starts]], pa.int64()), lists], ["node", "near"])

    return rows.mapInArrow(run, f"node long, near {NEAR}")


def _merged(lists: DataFrame, search: Search) -> DataFrame:
    every = F.array_distinct(F.flatten(F.collect_list("near")))
    return lists.groupBy("node").agg(F.slice(F.sort_array(every, asc=False), 1, search.neighbours).alias("near"))


def _first_lists(codes: DataFrame, search: Search) -> DataFrame:
    """Neighbours among the vectors on the same side of many hyperplanes, tree by tree.

    The vectors are sorted by their sides and the order is cut into tiles, so a tree is as deep as
    the number of vectors needs, and no part of it is crowded.
    """
    placed = codes.select("node", "own", "size", "scale", "code", F.posexplode("keys").alias("tree", "key"))
    order = ["size", "tree", "key", "node"]
    ranged = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("floor", F.lit(-UNIT))
    return _merged(_nearest(ranged, ["tree"], search.tile, search), search)


def _descend(codes: DataFrame, lists: DataFrame, search: Search, ways: DataFrame | None = None) -> DataFrame:
    """Compare the vectors that share a neighbour, and keep the best.

    A vector that is near to very many is met by them in several crowds instead of one.  ``ways``
    are further lists whose neighbours are shared too, but not kept.
    """
    edge = (lists if ways is None else lists.union(ways)).select("node", F.explode("near.node").alias("other"))
    shared = edge.union(edge.select("other", "node")).toDF("hub", "node").distinct()
    crowds = shared.groupBy("hub").agg(F.ceil(F.count("*") / search.crowd).alias("crowds"))
    full = F.size("near") == search.neighbours
    floors = lists.select("node", F.when(full, F.element_at("near", -1)["cosine"]).otherwise(-UNIT).alias("floor"))
    met = (
        shared.join(crowds, "hub")
        .withColumn("crowd", F.pmod(F.xxhash64("node"), "crowds"))
        .join(codes.select("node", "own", "size", "scale", "code").join(floors, "node", "left").fillna(-UNIT, "floor"), "node")
    )
    order = ["hub", "crowd", "size"]
    together = met.drop("crowds").repartition("hub", "crowd").sortWithinPartitions(*order)
    return _merged(lists.union(_nearest(together, ["hub", "crowd"], 4 * search.crowd, search)), search)


def _recall(codes: DataFrame, lists: DataFrame, least: int, search: Search) -> float:
    """Share of the links that the lists of a few vectors should hold, by comparing these with all vectors."""
    queries = codes.orderBy(F.xxhash64("node")).limit(search.audited).select("node", "own", "size", "scale", "code").toPandas()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, scale = batch.column("size").to_numpy(), batch.column("scale").to_numpy()
            codes_, own = batch.column("code").to_pylist(), batch.column("own").to_numpy()
            for length, asked in queries.groupby("size"):
                at = np.flatnonzero(size == length)
                a, b = (
                    np.frombuffer(b"".join(c), np.int8).reshape(-1, length).astype(np.float32) * s[:, None]
                    for c, s in (([codes_[k] for k in at], scale[at]), (asked["code"], asked["scale"].to_numpy()))
                )
                near = (a @ b.T * UNIT >= least) & (own[at, None] != asked["own"].to_numpy()[None])
                yield pa.RecordBatch.from_arrays([pa.array(asked["node"]), pa.array(near.sum(0))], ["node", "links"])

    true = codes.mapInArrow(run, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))
    held = F.size(F.filter("near", lambda x: x["cosine"] >= least))
    both = true.where("links > 0").join(lists, "node", "left").select(F.least("links", F.lit(search.neighbours)).alias("n"), held.alias("held"))
    wanted, had = both.agg(F.sum("n"), F.sum(F.least("n", F.greatest("held", F.lit(0))))).first()
    return had / wanted if wanted else 1.0


def _search(scratch: Scratch, codes: DataFrame, least: int, search: Search, ways: DataFrame | None = None) -> DataFrame:
    """The nearest neighbours of every vector among those with another ``own``."""
    lists = scratch.save(_first_lists(codes, search))
    for _ in range(search.rounds):
        before, lists = lists, scratch.save(_descend(codes, lists, search, ways))
        scratch.drop(before)
        if _recall(codes, lists, least, search) >= search.recall:
            break
    return lists


def likely_links(scratch: Scratch, codes: DataFrame, threshold: float, search: Search) -> DataFrame:
    """(a, b): pairs whose estimated cosine may reach the threshold, enough to hold every group together.

    A list that is full of likely links may have no room for others.  Those inside the group are
    not needed.  Two vectors of different groups can miss each other only if both lists are full, so
    these vectors are searched for links to other groups, which then become one with theirs.
    """
    least = int((threshold - search.slack) * UNIT)

    def links(lists: DataFrame) -> DataFrame:
        edges = lists.select(F.col("node").alias("a"), F.explode("near").alias("near"))
        return edges.where(F.col("near.cosine") >= least).select("a", F.col("near.node").alias("b"))

    lists = _search(scratch, codes.withColumn("own", F.col("node")), least, search)
    found = links(lists)
    full = scratch.save(lists.where((F.size("near") == search.neighbours) & (F.element_at("near", -1)["cosine"] >= least)))
    crowded = codes.join(full.select("node"), "node", "left_semi")
    inside = full.select("node", F.filter("near", lambda x: x["cosine"] >= least).alias("near"))
    while True:
        groups = components(scratch, found).select(F.col("vertex").alias("node"), F.col("root").alias("own"))
        apart = scratch.save(crowded.join(groups, "node"))
        if apart.select("own").distinct().limit(2).count() < 2:
            return found
        more = links(_search(scratch, apart, least, search, inside))
        if more.isEmpty():
            return found
        found = found.union(more)


def _linked(tiles: DataFrame, threshold: float) -> DataFrame:
    """(node, other, links): links of each node inside its tile, weighted by copies, and the least node it is linked to, over any way."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def found(rows: list[dict]) -> pa.RecordBatch:
            node, copies, side = (np.array([r[c] for r in rows]) for c in ("node", "copies", "side"))
            size = np.array([len(r["vector"]) for r in rows])
            linked = np.zeros((len(rows), len(rows)), bool)
            for length in np.unique(size):
                at = np.flatnonzero(size == length)
                unit = unit_rows([np.asarray(rows[k]["vector"]) for k in at])
                linked[np.ix_(at, at)] = unit @ unit.T >= threshold
            np.fill_diagonal(linked, False)
            if side.any():  # the tile has two blocks, each of which is compared with itself elsewhere
                linked &= side[:, None] != side[None]
            root, before = node.copy(), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(linked, root[None], np.iinfo(np.int64).max).min(1))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (node, root, linked @ copies)], ["node", "other", "links"])

        for batch in batches:
            for row in batch.to_pylist():
                if held and any(held[0][k] != row[k] for k in ("root", "tile")):
                    yield found(held)
                    held = []
                held.append(row)
        if held:
            yield found(held)

    together = tiles.repartition("root", "tile").sortWithinPartitions("root", "tile")
    return together.mapInArrow(run, "node long, other long, links long")


def _dot(a: Column, b: Column) -> Column:
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def confirmed(scratch: Scratch, classes: DataFrame, likely: DataFrame, threshold: float, tile: int) -> DataFrame:
    """(node, other, links) over all groups that likely links hold together.

    A large group whose members all lie within half the permitted angle of one of them is linked
    throughout, so it is counted without comparing pairs.  Others are cut into blocks, and each
    pair of blocks is a tile.
    """
    grouped = components(scratch, likely).join(classes.select("node", "copies", "vector"), F.col("vertex") == F.col("node"))
    members = scratch.save(grouped.select("root", "node", "copies", "vector"))
    sizes = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("copies").alias("all"))
    large = members.join(sizes.where(F.col("n") > tile), "root")
    centre = members.where("root = node").select("root", F.col("vector").alias("centre"))
    angle = _dot(F.col("vector"), F.col("centre")) / F.sqrt(
        _dot(F.col("vector"), F.col("vector")) * _dot(F.col("centre"), F.col("centre"))
    )
    half = math.cos(math.acos(threshold) / 2) + 1e-9
    tight = large.join(centre, "root").groupBy("root").agg(F.min(F.coalesce(angle, F.lit(-1.0))).alias("least"))
    tight = scratch.save(tight.where(F.col("least") >= half).select("root"))
    counted = large.join(tight, "root").select("node", F.col("root").alias("other"), (F.col("all") - F.col("copies")).alias("links"))

    blocks = F.ceil(F.col("n") / tile)
    block = F.pmod(F.xxhash64("node"), blocks)
    partners = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda k: F.struct((F.least(k, "block") * blocks + F.greatest(k, "block")).alias("tile"), (F.col("block") > k).cast("int").alias("side")),
    )
    rest = members.join(sizes, "root").join(tight, "root", "left_anti").withColumn("block", block)
    tiles = rest.select("root", "node", "copies", "vector", F.explode(partners).alias("part")).select("*", "part.*").drop("part")
    return scratch.save(counted.union(_linked(tiles, threshold)))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, search: Search = Search()) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding).

    Vectors are linked if their cosine reaches the threshold.  Null vectors, those that are zero or
    hold null or non-finite parts, and those of different lengths are linked with nothing.  Equal
    vectors are searched once and counted as often as they come.  The component is named by its
    least id; a row without id counts like any other, and its component may have no name.
    Other columns play no part.
    """
    part = F.col("embedding")
    sound = F.forall(part, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(part, lambda x: x != 0)
    keyed = vectors.select(
        "vec_id",
        F.when(sound, F.xxhash64("embedding")).alias("h"),
        F.when(sound, F.xxhash64(F.lit(1), "embedding")).alias("i"),
        F.when(sound, part).alias("vector"),
    )
    with Scratch(vectors.sparkSession, "neighbours") as scratch:
        distinct = keyed.where("h is not null").groupBy("h", "i").agg(
            F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("vector").alias("vector")
        )
        classes = scratch.save(distinct.withColumn("node", F.monotonically_increasing_id()))
        codes = scratch.save(_encode(classes, search))
        links = confirmed(scratch, classes, likely_links(scratch, codes, threshold, search), threshold, search.tile)
        groups = components(scratch, links.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b")))
        counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        known = scratch.save(
            classes.join(groups.withColumnRenamed("vertex", "node"), "node", "left")
            .join(counts, "node", "left")
            .select("h", "i", "least", "copies", "links", F.coalesce("root", "node").alias("root"))
        )
        named = known.groupBy("root").agg(F.min("least").alias("name"))
        found = keyed.drop("vector").join(known.join(named, "root"), ["h", "i"], "left")
        component = F.when(F.col("h").isNull(), F.col("vec_id")).otherwise(F.col("name"))
        return scratch.save(
            found.select(
                "vec_id",
                (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
                component.alias("component_id"),
                F.col("vec_id").eqNullSafe(component).alias("kept"),
            ),
            keep=True,
        )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings are nearly the same, and which one of each group should stay?"""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
