"""Near-duplicate documents by a chosen-path set similarity join.

Documents with equal shingle sets form one class; the search runs over classes.  Every tree
starts from one coordinate of the classes' MinHash signatures and sends classes with equal
values to the same node.  Small nodes are compared exhaustively.  Crowded nodes branch on,
each along one or two coordinates that the node itself selects, so that two similar classes
follow the same path far more often than two others.  What is still crowded after some levels
is a dense cluster of near copies: there, each class first meets the node's most central
classes, which joins most of the cluster at a cost linear in its size.  Classes that are still
outside the node's largest group then meet all its members; where they are too many for that,
the node branches on.  Signatures only propose pairs; links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.components import components
from loanrisk.llm.scratch import Scratch, free_name
from loanrisk.llm.words import mix, shingles, slices, words_of


@dataclass(frozen=True)
class Search:
    """How documents are compared, and how hard near copies are looked for."""

    #: Words per shingle, and the least similarity in percent of the union.
    width: int = 5
    percent: int = 80
    trees: int = 10
    levels: int = 4
    #: Nodes up to this size are compared exhaustively.
    small: int = 24
    #: Nodes in which each class of a dense cluster first meets central classes, and how many in each.
    crowds: int = 16
    hubs: int = 4
    #: Up to so many classes outside a crowded node's largest group are compared with all its members.
    outside: int = 2000
    coordinates: int = 128
    #: Pairs whose estimated similarity is this far below the threshold are not verified.
    margin: float = 0.15


def _multipliers(count: int) -> np.ndarray:
    return mix(np.arange(count, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)


def _set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 62-bit fingerprint of each set of hashes."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5EED)))])
    sums = total[bounds[1:]] - total[bounds[:-1]]
    return (mix(sums + np.diff(bounds).astype(np.uint64)) >> np.uint64(2)).astype(np.int64)


def _signatures(values: np.ndarray, bounds: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash values, one row per set; all zero for empty sets."""
    out = np.zeros((len(bounds) - 1, coordinates), np.uint64)
    some = np.flatnonzero(np.diff(bounds))
    for k, factor in enumerate(_multipliers(coordinates) if len(some) else []):
        out[some, k] = np.minimum.reduceat(values * factor, bounds[:-1][some])
    return mix(out)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _matrix(column: pa.Array, kind: type = np.uint8) -> np.ndarray:
    """Binary values of equal length as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _features(docs: DataFrame, search: Search) -> DataFrame:
    """doc_id, text_id, size of the shingle set, its fingerprint and its MinHash values.

    ``roots`` has the whole value of one coordinate per tree, ``signature`` a byte of each of the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                values, bounds = shingles(words_of(rows.column("text")), search.width)
                hashes = _signatures(values, bounds, search.trees + search.coordinates)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("text_id"),
                        pa.array(np.diff(bounds)),
                        pa.array(_set_ids(values, bounds)),
                        _binary(hashes[:, : search.trees]),
                        _binary(hashes[:, search.trees :].astype(np.uint8)),
                    ],
                    ["doc_id", "text_id", "n", "set_id", "roots", "signature"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_id")).mapInArrow(
        run, "doc_id long, text_id long, n long, set_id long, roots binary, signature binary"
    )


def _roots(classes: DataFrame, search: Search) -> DataFrame:
    """Each class's first node in every tree: equal values of the tree's coordinate meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("roots"), np.uint64) if batch.num_rows else np.zeros((0, 0), np.uint64)
            for tree, value in enumerate(values.T):
                node = mix(value + np.uint64(tree)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), batch.column("set_id"), batch.column("n")], ["node", "set_id", "n"]
                )

    return classes.select("set_id", "n", "roots").mapInArrow(run, "node long, set_id long, n long")


def _branches(rows: DataFrame, search: Search) -> DataFrame:
    """The next nodes of (node, set_id, n, signature).

    Every node selects one coordinate, and one in four a second, so that a pair at the threshold
    is expected to meet again about once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            node, signature = batch.column("node").to_numpy().view(np.uint64), _matrix(batch.column("signature"))
            for branch in range(2):
                pick = mix(node + np.uint64(branch + 1))
                goes = np.flatnonzero((pick >> np.uint64(62)) == 0 if branch else np.ones(len(node), bool))
                coordinate = (pick[goes] % np.uint64(search.coordinates)).astype(np.int64)
                child = mix(pick[goes] ^ mix(signature[goes, coordinate].astype(np.uint64))).view(np.int64)
                rows = pa.array(goes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child), batch.column("set_id").take(rows), batch.column("n").take(rows)],
                    ["node", "set_id", "n"],
                )

    return rows.select("node", "set_id", "n", "signature").mapInArrow(run, "node long, set_id long, n long")


def _likeness(pairs: DataFrame) -> DataFrame:
    """(a, b, likeness): the share of equal values in the signatures sa and sb."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                equal = _matrix(batch.column("sa")) == _matrix(batch.column("sb"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(equal.mean(axis=1))], ["a", "b", "likeness"]
                )

    return pairs.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long, likeness double")


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b, likeness) for pairs of classes."""
    first = classes.select(F.col("set_id").alias("a"), F.col("signature").alias("sa"))
    second = classes.select(F.col("set_id").alias("b"), F.col("signature").alias("sb"))
    return _likeness(pairs.join(first, "a").join(second, "b"))


def _likely(pairs: DataFrame, classes: DataFrame, search: Search) -> DataFrame:
    """(a, b, likeness) for the pairs that may be similar enough."""
    return _estimated(pairs.distinct(), classes).where(F.col("likeness") >= search.percent / 100 - search.margin)


def _ordered(a: str, b: str) -> list[F.Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _ends(pairs: DataFrame) -> DataFrame:
    """(set_id) of every class in the pairs (a, b)."""
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()


def _consensus(nodes: DataFrame) -> DataFrame:
    """(node, typical): of the few signatures sampled per node, the commonest value of each coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            typical = []
            for sample in batch.column("sample"):
                rows = np.frombuffer(b"".join(sample.as_py()), np.uint8).reshape(len(sample), -1)
                votes = (rows[:, None] == rows).sum(axis=1)
                typical.append(rows[votes.argmax(axis=0), np.arange(rows.shape[1])].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(typical, pa.binary())], ["node", "typical"])

    return nodes.mapInArrow(run, "node long, typical binary")


def _central_pairs(scratch: Scratch, crowded: DataFrame, classes: DataFrame, search: Search) -> DataFrame:
    """Pairs of each class of a dense cluster with the cluster's most central classes.

    Near copies differ from their common source in different places, so the commonest values of
    a few of their signatures are the source's own.  The classes nearest to these, and of these
    the most copied, are central: a copy that links with few others links with them.
    """
    crowded = scratch.save(crowded.select("node", "set_id").join(classes.select("set_id", "signature"), "set_id"))
    draw = F.xxhash64("set_id", "node")
    sample = crowded.groupBy("node", F.pmod(draw, F.lit(16))).agg(F.min_by("signature", draw).alias("signature"))
    typical = _consensus(sample.groupBy("node").agg(F.collect_list("signature").alias("sample")))
    members = crowded.join(typical, "node").select(
        F.col("set_id").alias("a"), F.col("node").alias("b"), F.col("signature").alias("sa"), F.col("typical").alias("sb")
    )
    hubs = (
        _likeness(members)
        .join(classes.select(F.col("set_id").alias("a"), "copies"), "a")
        .groupBy(F.col("b").alias("node"), F.pmod(F.xxhash64("a"), F.lit(search.hubs)))
        .agg(F.max(F.struct("likeness", "copies", "a"))["a"].alias("hub"))
        .select("node", "hub")
    )
    pick = F.row_number().over(Window.partitionBy("set_id").orderBy("node"))
    asking = crowded.select("node", "set_id", pick.alias("pick")).where(F.col("pick") <= search.crowds)
    return asking.join(hubs, "node").where("set_id != hub").select(*_ordered("set_id", "hub"))


def _divided(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """(node, set_id, root, main, outside, members) of the nodes whose members aren't all in one group yet.

    main is the node's largest group, and outside counts the members that aren't in it.
    """
    own = roots.select(F.col("vertex").alias("set_id"), "root")
    rows = crowded.join(own, "set_id", "left").select("node", "set_id", F.coalesce("root", "set_id").alias("root"))
    groups = rows.groupBy("node", "root").agg(F.count("*").alias("size"))
    largest = F.max(F.struct("size", "root"))
    nodes = groups.groupBy("node").agg(
        largest["root"].alias("main"), (F.sum("size") - largest["size"]).alias("outside"), F.sum("size").alias("members")
    )
    return rows.join(nodes.where("outside > 0"), "node")


def _outside_pairs(rows: DataFrame, classes: DataFrame, search: Search, tile: int = 512) -> DataFrame:
    """(a, b, likeness): classes outside their node's main group with all members of other groups.

    Both sides are dealt into parts of about ``tile`` classes, and every two parts meet in a task of their own.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy()
        ids, sizes, roots = (table.column(c).to_numpy() for c in ("set_id", "n", "root"))
        signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        others, found = np.flatnonzero(~asks), []
        there = signature[others]
        for i in np.flatnonzero(asks):
            likeness = np.count_nonzero(there == signature[i], axis=1) / there.shape[1]
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            good = (likeness >= search.percent / 100 - search.margin) & (roots[others] != roots[i])
            good &= 100 * small >= search.percent * large
            other = ids[others[good]]
            found.append((np.minimum(other, ids[i]), np.maximum(other, ids[i]), likeness[good]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("a", "b", "likeness"), columns, strict=True)))

    def dealt(side: DataFrame, asks: bool) -> DataFrame:
        own, other = ("outside", "members") if asks else ("members", "outside")
        part = F.pmod(F.xxhash64("set_id"), F.ceil(F.col(own) / tile))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(other) / tile) - 1))
        first, second = (part, every) if asks else (every, part)
        return side.select(
            "node", "set_id", "n", "root", "signature", F.lit(asks).alias("asks"), first.alias("i"), second.alias("j")
        )

    rows = rows.join(classes.select("set_id", "n", "signature"), "set_id")
    both = dealt(rows.where("root != main"), True).union(dealt(rows, False))
    return both.groupBy("node", "i", "j").applyInArrow(run, "a long, b long, likeness double").distinct()


def _candidates(scratch: Scratch, classes: DataFrame, search: Search) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b, likeness) of classes that may be similar enough, and the (node, set_id) left crowded."""
    pairs: list[DataFrame] = []
    nodes = _roots(classes, search)
    for level in range(search.levels):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("members")).where("members > 1")
        nodes = scratch.save(nodes.join(sizes, "node"))
        leaves = nodes.where(F.col("members") <= search.small)
        other = leaves.select("node", F.col("set_id").alias("other"), F.col("n").alias("m"))
        pairs.append(
            leaves.join(other, "node")
            .where("set_id < other")
            .where(100 * F.least("n", "m") >= search.percent * F.greatest("n", "m"))
            .select(F.col("set_id").alias("a"), F.col("other").alias("b"))
        )
        crowded = nodes.where(F.col("members") > search.small).drop("members")
        if level + 1 < search.levels:
            nodes = _branches(crowded.join(classes.select("set_id", "signature"), "set_id"), search).distinct()
    if not crowded.isEmpty():
        pairs.append(_central_pairs(scratch, crowded, classes, search))
    found = pairs[0]
    for more in pairs[1:]:
        found = found.union(more)
    return _likely(found, classes, search), crowded.select("node", "set_id")


def _sets(docs: DataFrame, wanted: DataFrame, search: Search) -> DataFrame:
    """(set_id, hashes) for the wanted (doc_id, set_id): full shingle sets, computed from the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                values, bounds = shingles(words_of(rows.column("text")), search.width)
                right = np.flatnonzero(_set_ids(values, bounds) == rows.column("set_id").to_numpy())
                sets = [values[bounds[i] : bounds[i + 1]].tobytes() for i in right]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("set_id").take(pa.array(right)), pa.array(sets, pa.binary())], ["set_id", "hashes"]
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set_id", "text")
    # A repeated row of the document that stands for its class would give the set twice.
    return texts.mapInArrow(run, "set_id long, hashes binary").dropDuplicates(["set_id"])


def _confirmed(pairs: DataFrame, sets: DataFrame, search: Search) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= search.percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    first = sets.select(F.col("set_id").alias("a"), F.col("hashes").alias("x"))
    second = sets.select(F.col("set_id").alias("b"), F.col("hashes").alias("y"))
    return pairs.select("a", "b").join(first, "a").join(second, "b").mapInArrow(run, "a long, b long")


def _joined(
    scratch: Scratch, docs: DataFrame, classes: DataFrame, pairs: DataFrame, links: DataFrame | None, search: Search
) -> tuple[DataFrame, DataFrame]:
    """The links with those that the pairs (a, b, likeness) add, and the groups (vertex, root) they make."""
    wanted = scratch.save(classes.join(_ends(pairs), "set_id").select("doc_id", "set_id"))
    sets = scratch.save(_sets(docs, wanted, search))
    # First each class's likeliest partner; then only pairs that would join two groups.
    ways = pairs.union(pairs.select("b", "a", "likeness"))
    best = ways.groupBy("a").agg(F.max(F.struct("likeness", "b"))["b"].alias("b"))
    found = _confirmed(best.select(*_ordered("a", "b")).distinct(), sets, search)
    links = scratch.save(links.union(found) if links else found)
    roots = scratch.save(components(scratch, links))
    open_ = scratch.save(
        pairs.join(roots.select(F.col("vertex").alias("a"), F.col("root").alias("ra")), "a", "left")
        .join(roots.select(F.col("vertex").alias("b"), F.col("root").alias("rb")), "b", "left")
        .where(F.coalesce("ra", "a") != F.coalesce("rb", "b"))
        .select("a", "b")
    )
    # Few pairs are left by now, so most of the sets stay where they are.
    needed = sets.join(_ends(open_), "set_id", "left_semi")
    links = scratch.save(links.union(_confirmed(open_, needed, search)))
    return links, components(scratch, links)


def group_near_duplicates(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """doc_id, text_id, n_shingles, component_id and kept, one row per row of docs.

    Two documents are linked if their sets of ``width``-word shingles, without the case of A-Z,
    share at least ``percent`` of their union.  component_id is the smallest doc_id that links
    reach.  Null, empty and blank texts have no shingles, link with nothing and are kept.  A row
    without doc_id takes its group's id, and is kept only if no row of its group has one.
    Repeated rows are all marked alike.  Columns of docs other than doc_id and text play no part.
    """
    with Scratch(docs.sparkSession, "neardup") as scratch:
        features = scratch.save(_features(docs, search))
        classes = scratch.save(
            features.where("n > 0")
            .groupBy("set_id")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.first("n").alias("n"),
                F.first("roots").alias("roots"),
                F.first("signature").alias("signature"),
            )
        )
        pairs, crowded = _candidates(scratch, classes, search)
        links, roots = _joined(scratch, docs, classes, scratch.save(pairs), None, search)
        while not crowded.isEmpty():
            rows = scratch.save(_divided(crowded, roots))
            pairs = _outside_pairs(rows.where(F.col("outside") <= search.outside), classes, search)
            crowded = rows.where(F.col("outside") > search.outside).select("node", "set_id")
            if not crowded.isEmpty():
                pairs = pairs.union(_likely(_central_pairs(scratch, crowded, classes, search), classes, search))
                crowded = _branches(crowded.join(classes.select("set_id", "n", "signature"), "set_id"), search)
                crowded = scratch.save(crowded.select("node", "set_id").distinct())
            pairs = scratch.save(pairs)
            if not pairs.isEmpty():
                links, roots = _joined(scratch, docs, classes, pairs, links, search)
        grouped = scratch.save(
            classes.select("set_id", "doc_id", "copies")
            .join(roots.withColumnRenamed("vertex", "set_id"), "set_id", "left")
            .where("copies > 1 or root is not null")
            .select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
        )
        ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        labels = grouped.join(ids, "root").select("set_id", "component_id")
        return scratch.save(
            features.select("doc_id", "text_id", F.col("n").alias("n_shingles"), "set_id")
            .join(labels, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select("doc_id", "text_id", "n_shingles", "component_id", "kept"),
            keep=True,
        )


def keep_one_of_each_group(docs: DataFrame, search: Search = Search()) -> DataFrame:
    """The rows of docs, with all their columns, less near duplicates and repeated rows.

    The document with the smallest doc_id of each group stays, once.
    """
    stay = group_near_duplicates(docs, search).where("kept").groupBy("doc_id", "text_id")
    stay = stay.agg(F.count("*").alias("times")).select(F.struct("doc_id", "text_id", "times").alias("stay"))
    own, times = free_name(docs, "own_text_id"), free_name(docs, "times")
    rows = (
        docs.withColumn(own, F.xxhash64("text"))
        .join(stay, (F.col(own) == F.col("stay.text_id")) & F.col("doc_id").eqNullSafe(F.col("stay.doc_id")))
        .withColumn(times, F.col("stay.times"))
    )
    single = rows.where(F.col(times) == 1).select(*docs.columns)
    if stay.where("stay.times > 1").isEmpty():
        return single
    return single.union(rows.where(F.col(times) > 1).dropDuplicates(["doc_id", own]).select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents share at least 85% of their 3-word shingles, and which one of a group stays?"""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return group_near_duplicates(docs, Search(width=3, percent=85)).drop("text_id")
