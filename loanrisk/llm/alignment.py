"""How the tokens of two vocabularies cover the same texts, and how often each pair of ids meets.

Both vocabularies cut the same bytes, so tokens are matched by byte offsets alone.  Pair
counts come from an inverted index: for every pair of ids, a compressed bitmap of the
documents that hold it, one per binary digit of its number of links there.  Popcounts of the
bitmaps, added over all blocks of documents, are the counts of the whole corpus; the bitmaps
then bring each count back to the documents of the pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.scratch import Scratch
from loanrisk.llm.tokens import SPLIT

#: Bits of a posting's key for the document's place in its block; a block is closed before they run out.
PLACE_BITS = 16
#: Links that one task encodes before it writes their bitmaps: what bounds its memory.
BLOCK_POSTINGS = 2_000_000
#: Characters of text that are aligned at a time; a longer text is taken alone, and whole.
BATCH_CHARS = 500_000
#: Words that a worker remembers with their tokens; beyond it, it starts afresh.
REMEMBERED_WORDS = 500_000

#: A space that surely parts two words: alone, and before a visible character.
PARTING = re.compile(r"(?<=[^ ]) (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")

DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"
POSTINGS = "pair long, links long, documents long, words binary, planes binary"


@dataclass(frozen=True)
class Vocabulary:
    """Token ids of texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]

    def whole(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.pieces.__getitem__, ids)) == text


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary from its JSON file; strings of special tokens are plain text."""
    with open(path, encoding="utf-8") as lines:
        model = json.load(lines)["model"]
    table, ranks = _byte_of(), {}
    for entry, number in model["vocab"].items():
        if all(c in table for c in entry):
            ranks[bytes(table[c] for c in entry)] = number
    merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(model["vocab"][a + b] != 256 + k for k, (a, b) in enumerate(merged)):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    # Ids past the merges are special tokens, which no text may produce.
    ranks = {piece: number for piece, number in ranks.items() if number < 256 + len(merged)}
    pieces = [b""] * len(ranks)
    for piece, number in ranks.items():
        pieces[number] = piece
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(lambda texts: [encoding.encode_ordinary(f" {t}") for t in texts], pieces)


@cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A sentence-piece vocabulary with byte fallback; it puts a space before each text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    pieces = [
        bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()
        for k, name in enumerate(names)
    ]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pieces)


def words_of(text: str | None) -> list[str]:
    """The parts between parting spaces; joined by spaces they are the text."""
    if not text:
        return []
    return PARTING.split(text) if text[0] == " " or OTHER_SPACE.search(text) else text.split(" ")


class Aligner:
    """Matches the tokens of a batch of texts, all texts end to end."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.a, self.b = a, b
        self.bytes_a, self.bytes_b = (np.array([len(p) for p in v.pieces], np.int64) for v in (a, b))
        # Ids as text with what follows them: inside a side, at its end.
        self.text = [f"{k}{end}" for v, last in ((a, "|"), (b, ";")) for end in f",{last}" for k in range(len(v.pieces))]

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both vocabularies; none for texts that either can't spell out byte for byte."""
        both = []
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts), strict=True):
            spelt = f" {text}".encode()
            both.append((a, b) if text and self.a.whole(a, spelt) and self.b.whole(b, spelt) else ([], []))
        return [a for a, _ in both], [b for _, b in both]

    def match(self, texts: list[str]) -> tuple[list[np.ndarray | list[str]], np.ndarray]:
        """The columns of DOCUMENT for every text, then the pair of every link, text by text."""
        listed = self._encode(texts)
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in listed)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())) for ids, n in zip(listed, (n_a, n_b), strict=True))
        if not len(a):
            none = np.zeros(len(texts), np.int64)
            return [n_a, n_b, none, none, [""] * len(texts)], none[:0]
        ends_a, ends_b = np.cumsum(self.bytes_a[a]), np.cumsum(self.bytes_b[b])
        over = np.searchsorted(ends_b, ends_a)  # the b token that covers the last byte of each a token
        shut_a = ends_b[over] == ends_a
        shut_b = np.zeros(len(b), bool)
        shut_b[over[shut_a]] = True
        first = np.concatenate([[0], (over + shut_a)[:-1]])
        times = over + 1 - first
        links = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        of_text = np.repeat(np.arange(len(texts)), n_a)
        pairs = np.repeat(a, times) * len(self.b.pieces) + b[links]

        # Each group is written as its a tokens, then its b tokens.
        group_a, group_b = np.cumsum(shut_a) - shut_a, np.cumsum(shut_b) - shut_b
        past_a, past_b = (np.concatenate([[0], np.flatnonzero(s) + 1]) for s in (shut_a, shut_b))
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + past_b[group_a]] = a + shut_a * len(self.a.pieces)
        written[np.arange(len(b)) + past_a[group_b + 1]] = b + shut_b * len(self.b.pieces) + 2 * len(self.a.pieces)
        cuts = np.concatenate([[0], np.cumsum(n_a + n_b)])
        groups = [
            "".join(map(self.text.__getitem__, written[i:j].tolist()))[:-1]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        per_text = [np.bincount(of_text, w, len(texts)).astype(np.int64) for w in (shut_a, times)]
        return [n_a, n_b, *per_text, groups], pairs


class WordAligner(Aligner):
    """Matches texts word by word, and remembers the words, as most of them come again and again.

    No token of either vocabulary reaches over a single space into the next word, so words can be
    encoded on their own.  Runs of white space stay inside one word, and a vocabulary that has
    tokens across words gets whole texts.
    """

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        super().__init__(a, b)
        self.by_word = not any(b" " in p.lstrip(b" ") for p in b.pieces)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        (*counts, groups), pairs = self.match(words)
        self.number |= zip(words, range(len(self.number), len(self.number) + len(words)), strict=True)
        self.groups += groups
        self.counts = np.concatenate([self.counts, np.stack(counts, 1)])
        self.pairs = np.concatenate([self.pairs, pairs])

    def __call__(self, texts: list[str | None]) -> tuple[list[np.ndarray | list[str]], np.ndarray, np.ndarray]:
        """The columns of DOCUMENT, then the pair and the text number of every link."""
        if len(self.number) > REMEMBERED_WORDS:
            self._forget()
        split = [words_of(t) if self.by_word else [t] if t else [] for t in texts]
        unknown = {w for words in split for w in words if w not in self.number}
        if unknown:
            self._learn(list(unknown))
        numbers = [list(map(self.number.__getitem__, words)) for words in split]
        n_words = np.array([len(n) for n in numbers])
        flat = np.array([k for n in numbers for k in n], np.int64)
        of_text = np.repeat(np.arange(len(texts)), n_words)
        counts = self.counts[flat]
        spelt = np.bincount(of_text, counts[:, 0] == 0, len(texts)) == 0
        counts[~spelt[of_text]] = 0
        per_text = [np.bincount(of_text, c, len(texts)).astype(np.int64) for c in counts.T]
        groups = [";".join(map(self.groups.__getitem__, n)) if ok else "" for n, ok in zip(numbers, spelt, strict=True)]
        starts, times = (np.cumsum(self.counts[:, 3]) - self.counts[:, 3])[flat], counts[:, 3]
        links = np.repeat(starts - np.cumsum(times) + times, times) + np.arange(times.sum())
        return [*per_text, groups], self.pairs[links], np.repeat(of_text, times)


def bitmaps(keys: np.ndarray, times: np.ndarray) -> list[np.ndarray | list[bytes]]:
    """The columns of POSTINGS from sorted keys (pair, place) and how often each occurs.

    Words of 64 places without a document are left out.  Plane p of a pair has the documents
    whose number of links has the binary digit p; all planes of a pair have the same words.
    """
    bit = np.uint64(1) << (keys & 63).astype(np.uint64)
    starts = np.flatnonzero(np.diff(keys >> 6, prepend=-1))
    words = keys[starts] >> 6
    digits = range(int(times.max()).bit_length())
    planes = [np.bitwise_or.reduceat(np.where(times >> p & 1, bit, np.uint64(0)), starts) for p in digits]
    pair = words >> (PLACE_BITS - 6)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    counts = [np.add.reduceat(np.bitwise_count(plane).astype(np.int64), first) for plane in planes]
    documents = np.add.reduceat(np.bitwise_count(np.bitwise_or.reduce(planes)).astype(np.int64), first)
    at = (words & ((1 << (PLACE_BITS - 6)) - 1)).astype("<u2")
    needed = np.max([(count > 0) * (p + 1) for p, count in enumerate(counts)], axis=0)
    last = np.append(first[1:], len(words))
    return [
        pair[first],
        sum(c << p for p, c in enumerate(counts)),
        documents,
        [at[i:j].tobytes() for i, j in zip(first, last, strict=True)],
        [b"".join(planes[p][i:j].tobytes() for p in range(n)) for i, j, n in zip(first, last, needed, strict=True)],
    ]


def spread(words: list[bytes], planes: list[bytes], values: np.ndarray, places: int) -> np.ndarray:
    """For each place of a block, the sum over its links of the values of their pairs."""
    n_words = np.array([len(w) // 2 for w in words])
    n_cells = np.array([len(p) // 8 for p in planes])
    row = np.repeat(np.arange(len(words)), n_cells)
    cell = np.arange(len(row)) - np.repeat(np.cumsum(n_cells) - n_cells, n_cells)
    at = np.frombuffer(b"".join(words), "<u2")[(np.cumsum(n_words) - n_words)[row] + cell % n_words[row]]
    bits = np.unpackbits(np.frombuffer(b"".join(planes), np.uint8), bitorder="little")
    found = np.flatnonzero(bits)
    of_cell = found >> 6
    total = np.zeros((places, values.shape[1]), np.int64)
    place = (at[of_cell].astype(np.int64) << 6) + (found & 63)
    np.add.at(total, place, values[row[of_cell]] << (cell // n_words[row])[of_cell, None])
    return total


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """One row per document, and the postings of the pairs of ids that are linked in it.

    Rows of documents have doc_id, n_a, n_b, n_groups, n_links and groups: the ids between
    common offsets, as ``a1,a2|b1;a3|b2,b3``.  Rows of postings have a pair instead.  block and
    place tell which posting speaks of which document.  Texts that are null, empty, or that a
    vocabulary can't spell out exactly have no tokens.  Repeated rows count as often as they come.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, block long, place int, {DOCUMENT}, {POSTINGS}"
    names = [c.split(" ")[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(byte_vocabulary(byte_path), piece_vocabulary(piece_path))
        block, place, held = TaskContext.get().partitionId() << 24, 0, []

        def rows(columns: dict[str, object], count: int) -> pa.RecordBatch:
            columns["block"] = np.full(count, block)
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[n], t) if n in columns else pa.nulls(count, t) for n, t in types.items()], names
            )

        def index() -> Iterator[pa.RecordBatch]:
            keys, times = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(keys)
            columns = bitmaps(keys[order], times[order])
            for at in range(0, len(columns[0]), 10_000):
                part = {n.split(" ")[0]: c[at : at + 10_000] for n, c in zip(POSTINGS.split(", "), columns, strict=True)}
                yield rows(part, len(part["pair"]))

        types = None
        for batch in batches:
            kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
            types = {"doc_id": batch.schema.field("doc_id").type, "block": pa.int64(), "place": pa.int32()}
            types |= {n: kinds[k] for n, k in (c.split(" ") for c in f"{DOCUMENT}, {POSTINGS}".split(", "))}
            long = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy() + 100) // BATCH_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(long)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if held and (place + j - i > 1 << PLACE_BITS or sum(len(k) for k, _ in held) > BLOCK_POSTINGS):
                    yield from index()
                    block, place, held = block + 1, 0, []
                columns, pairs, of_text = aligner(batch.column("text").slice(i, j - i).to_pylist())
                if len(pairs):
                    held.append(np.unique(pairs << PLACE_BITS | (of_text + place), return_counts=True))
                known = {n.split(" ")[0]: c for n, c in zip(DOCUMENT.split(", "), columns, strict=True)}
                known |= {"doc_id": batch.column("doc_id").slice(i, j - i), "place": np.arange(place, place + j - i)}
                yield rows(known, j - i)
                place += j - i
        if held:
            yield from index()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pair_counts(aligned: DataFrame, pieces: int) -> DataFrame:
    """pair, b (its second id), links and documents over the whole corpus, and whether b has no pair with more links."""
    counts = aligned.where("pair is not null").groupBy("pair").agg(
        F.sum("links").alias("links"), F.sum("documents").alias("documents")
    )
    of_b = counts.withColumn("b", F.col("pair") % pieces)
    # An id meets at most as many others as the first vocabulary has, whatever the corpus.
    return of_b.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """block, place, n_best (links whose pair is the best of its b) and count_sum (corpus counts over all links)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None

        def rows() -> pa.RecordBatch:
            place = np.flatnonzero(total[:, 1])
            columns = [np.full(len(place), block), place.astype(np.int32), total[place, 0], total[place, 1]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "place", "n_best", "count_sum"])

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            values = np.stack([batch.column(n).to_numpy() for n in ("best", "count")], 1)
            words, planes = batch.column("words").to_pylist(), batch.column("planes").to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                if i < j and blocks[i] != block:
                    if total is not None:
                        yield rows()
                    block, total = blocks[i], np.zeros((1 << PLACE_BITS, 2), np.int64)
                if i < j:
                    total += spread(words[i:j], planes[i:j], values[i:j], 1 << PLACE_BITS)
        if total is not None:
            yield rows()

    known = counts.select("pair", F.col("best").cast("long").alias("best"), F.col("links").alias("count"))
    found = aligned.where("pair is not null").select("pair", "block", "words", "planes").join(known, "pair")
    sorted_blocks = found.drop("pair").repartition("block").sortWithinPartitions("block")
    return sorted_blocks.mapInArrow(run, "block long, place int, n_best long, count_sum long")


def aligned_documents(spark: SparkSession, tables: str, vocabularies: str | None = None) -> DataFrame:
    """How far do two public tokenizers cut each document alike, and how usual are its pairs of tokens?"""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    byte_path, piece_path = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    digest = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    with Scratch(spark, "alignment") as scratch:
        aligned = scratch.save(align(docs, byte_path, piece_path).withColumn("groups", digest))
        counts = scratch.save(pair_counts(aligned, len(piece_vocabulary(piece_path).pieces)))
        rows = aligned.where("pair is null").drop(*(c.split(" ")[0] for c in POSTINGS.split(", ")))
        scored = rows.join(scores(aligned, counts), ["block", "place"], "left")
        return scratch.save(
            scored.select(
                F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
                F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                F.col("groups").alias("groups_sha256"),
            ),
            keep=True,
        )
