"""Token shards in training order, for sequential and resumable reads.

Documents are tokenised once and laid end to end; every run of ``length`` tokens is a sequence.
A keyed Feistel network with cycle-walking permutes sequence numbers, so each sequence knows its
place in the training order without any table of places.  One exchange brings the pieces of each
range of places together, and each range becomes a file of records of equal length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch
from loanrisk.llm.tokens import encoder
from loanrisk.llm.words import mix, slices

PACKING = pa.Codec("zstd", 3)


def pack(ids: memoryview) -> bytes:
    """A piece as it goes through the exchange, whose own compression would take more disk."""
    return PACKING.compress(ids, asbytes=True)


def unpack(packed: bytes, tokens: int) -> bytes:
    return PACKING.decompress(packed, 2 * tokens, asbytes=True)


@dataclass(frozen=True)
class Layout:
    """A record is one sequence of 16-bit token ids and a line feed; a shard is so many records."""

    length: int = 1024
    shard_records: int = 16384
    key: int = 20

    @property
    def stride(self) -> int:
        return 2 * self.length + 1

    def address(self, slot: int) -> tuple[int, int]:
        """Shard and byte offset at which reading goes on from a slot."""
        return slot // self.shard_records, slot % self.shard_records * self.stride


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of range(size), computed number by number.

    A four-round Feistel network permutes the next even power of two; a value that falls outside
    the range walks on along its cycle until it is inside.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(np.array([key * 4 + turn]))) & low)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := np.flatnonzero(out >= size)).size:
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids, n, and where in its task's run of tokens each document starts."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, at = encoder(vocabulary).document, TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids = [encode(t) for t in rows.column("text").to_pylist()]
                n = np.array([len(x) // 2 for x in ids])
                begins = at + np.cumsum(n) - n
                at += int(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(ids, pa.binary()), pa.array(n), pa.array(begins), pa.array([task] * len(n))],
                    ["doc_id", "ids", "n", "begins", "task"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, n long, begins long, task long")


def _pieces(tokens: DataFrame, before: np.ndarray, sequences: int, layout: Layout, with_ids: bool) -> DataFrame:
    """Where each document's tokens go, sequence by sequence, and the tokens themselves, packed, if asked for."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    names = ["first_token", "n_tokens", "slot", "at", "shard"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "ids") if with_ids else (batch,):
                n = rows.column("n").to_numpy()
                start = rows.column("begins").to_numpy() + before[rows.column("task").to_numpy()]
                opening = start // layout.length
                count = (start + n - 1) // layout.length - opening + 1
                row = np.repeat(np.arange(len(n)), count)
                sequence = opening[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                first = np.maximum(sequence * layout.length - start[row], 0)
                held = np.minimum(n[row], (sequence + 1) * layout.length - start[row]) - first
                slot = permute(sequence, sequences, layout.key)
                at = start[row] + first - sequence * layout.length
                found = [rows.column("doc_id").take(pa.array(row)), *map(pa.array, (first, held, slot, at, slot // layout.shard_records))]
                if with_ids:
                    ids = [memoryview(i.as_buffer()) for i in rows.column("ids")]
                    pieces = (ids[r][2 * f : 2 * (f + h)] for r, f, h in zip(row, first, held))
                    found.append(pa.array([pack(p) for p in pieces], pa.binary()))
                yield pa.RecordBatch.from_arrays(found, ["doc_id", *names, *(["piece"] if with_ids else [])])

    read = tokens.select("doc_id", "n", "begins", "task", *(["ids"] if with_ids else []))
    return read.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names) + (", piece binary" if with_ids else ""))


def _records(pieces: DataFrame, layout: Layout, end: bytes) -> DataFrame:
    """One record per slot from its pieces, which come in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, held = None, []

        def record() -> bytes:
            return b"".join(held).ljust(2 * layout.length, end)

        for batch in batches:
            done = []
            for now, n, packed in zip(*(batch.column(c).to_pylist() for c in ("slot", "n_tokens", "piece")), strict=True):
                if now != slot:
                    done += [record()] if held else []
                    slot, held = now, []
                held.append(unpack(packed, n))
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["value"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([record()], pa.binary())], ["value"])

    return pieces.select("slot", "n_tokens", "piece").mapInArrow(run, "value binary")


def write_in_training_order(docs: DataFrame, vocabulary: str, path: str, layout: Layout = Layout()) -> DataFrame:
    """Write shards of token records under path; returns where each piece of each document went.

    The result has doc_id, first_token (of the document, where the piece starts), n_tokens, slot,
    at (tokens before it in its record), shard and byte_offset.  Every document ends with an end
    mark, which is all that null and empty texts have.  Repeated rows are written as often as
    they come.  The last sequence is filled up with zero bytes.  No documents give no shards.
    Files come in the order of shards.  Other columns of docs play no part.
    """
    spark, length = docs.sparkSession, layout.length
    with Scratch(spark, "tokens") as scratch:
        tokens = scratch.save(_tokens(docs, vocabulary))
        runs = tokens.groupBy("task").agg(F.sum("n").alias("n")).orderBy("task").toPandas()
        total = int(runs["n"].sum())
        sequences = -(-total // length)
        before = np.zeros(int(runs["task"].max()) + 1 if total else 1, np.int64)
        before[runs["task"].to_numpy(np.int64)] = runs["n"].cumsum() - runs["n"]

        ranged = (
            _pieces(tokens, before, sequences, layout, True).select("shard", "slot", "at", "n_tokens", "piece")
            .repartitionById(max(1, -(-sequences // layout.shard_records)), F.col("shard").cast("int"))
            .sortWithinPartitions("slot", "at")
        )
        # Spark's text writer adds the line feed, and commits each shard as a whole.
        _records(ranged, layout, b"\0").select(F.col("value").cast("string")).write.text(path)
        where = (F.col("slot") % layout.shard_records) * layout.stride + 2 * F.col("at")
        index = _pieces(tokens, before, sequences, layout, False).withColumn("shard", F.col("shard").cast("int"))
        index = index.withColumn("byte_offset", where)
        return scratch.save(index, keep=True)


def documents_in_training_order(spark: SparkSession, tables: str) -> DataFrame:
    """In which shard, and at which byte, does the training run meet each piece of each document?"""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_in_training_order(docs, vocabulary, Scratch(spark, "shards").path(keep=True))
