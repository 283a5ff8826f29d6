"""Quality rules on repetition, from a suffix array over the words of each text.

Suffixes are sorted by prefix doubling, all texts of a batch at once; a suffix drops out as
soon as no other suffix of its text shares its prefix, so later rounds handle repeated matter
only.  Neighbours in the suffix array that share a prefix bound the longest-common-prefix
intervals, whose occurrences are the maximal repeated substrings of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loanrisk.llm.words import Words, mix, slices, span_hashes, words_of

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


@dataclass(frozen=True)
class Limits:
    """What a text may be like before it is rejected."""

    least_words: int = 50
    #: Largest share of words inside 3-word windows that occur twice or more.
    windows: float = 0.5
    #: Shorter repeats, in words, don't count as repetition.
    least_repeat: int = 8
    #: Largest share of words that repeats cover, and that the longest repeat spans.
    covered: float = 0.5
    longest: float = 0.4


class SuffixArray:
    """Suffixes of every text, by words, in one array: those of a text stand together.

    ``ranks[k]`` orders suffixes by their first 2**k words; suffixes with equal ranks are in the
    same text and share these words.
    """

    def __init__(self, words: Words) -> None:
        n, count = len(words.start), words.count
        self.owner = np.repeat(np.arange(len(count)), count)
        end = words.first[1:][self.owner]
        # A word's code depends on its text, so no prefix is shared between texts.
        code = mix(words.hashes() + mix(self.owner.astype(np.uint64)))
        rank = np.zeros(n + 1, np.int64)
        at, place = np.arange(n), np.zeros(n, np.int64)
        self.ranks: list[np.ndarray] = []
        width = 0
        while len(at):
            order = np.lexsort((code, place)) if width else np.argsort(code, kind="stable")
            at, place, code = at[order], place[order], code[order]
            fresh = np.ones(len(at), bool)
            fresh[1:] = (place[1:] != place[:-1]) | (code[1:] != code[:-1])
            # Within its old group, a new group ranks by where it begins.
            index = np.arange(len(at))
            group = np.maximum.accumulate(np.where(fresh, index, 0))
            opens = np.ones(len(at), bool)
            opens[1:] = place[1:] != place[:-1]
            place = place + group - np.maximum.accumulate(np.where(opens, index, 0))
            rank[at] = place
            self.ranks.append(rank[:n].copy())
            alone = fresh & np.append(fresh[1:], True)
            at, place = at[~alone], place[~alone]
            width = 2 * width or 1
            follow = at + width
            code = np.where(follow < end[at], rank[np.minimum(follow, n)] + 1, 0)
        self.order = np.empty(n, np.int64)
        self.order[rank[:n]] = np.arange(n)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes a[i] and b[i] have in common from their start."""
        n, length = len(self.order), np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a + length, b + length
            inside = np.maximum(x, y) < n
            x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
            length += np.where(inside & (self.ranks[k][x] == self.ranks[k][y]), 1 << k, 0)
        return length

    def repeats(self, least: int) -> np.ndarray:
        """Per word, the length of the longest repeat of its text that starts there, 0 if under least."""
        longest = np.zeros(len(self.order), np.int64)
        level = min(least.bit_length(), len(self.ranks)) - 1
        if level >= 0:
            a, b = self.order[:-1], self.order[1:]
            near = self.ranks[level][a] == self.ranks[level][b]
            a, b = a[near], b[near]
            length = self.common(a, b)
            np.maximum.at(longest, a, length)
            np.maximum.at(longest, b, length)
        return np.where(longest >= least, longest, 0)


def covered(length: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the spans that start at each word with the given length."""
    steps = np.zeros(len(length) + 1, np.int64)
    at = np.flatnonzero(length)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + length[at], -1)
    return np.cumsum(steps[:-1]) > 0


def _per_text(owner: np.ndarray, texts: int, value: np.ndarray) -> np.ndarray:
    return np.bincount(owner, value, minlength=texts).astype(np.int64)


def _repeated_windows(suffixes: SuffixArray) -> np.ndarray:
    """Words inside 3-word windows that occur twice or more in their text."""
    ranks, n = suffixes.ranks, len(suffixes.order)
    length = np.zeros(n, np.int64)
    if len(ranks) > 1:
        shared = np.flatnonzero(np.bincount(ranks[1], minlength=n)[ranks[1]] > 1)
        shared = shared[shared + 2 < n]
        shared = shared[suffixes.owner[shared + 2] == suffixes.owner[shared]]
        _, which, times = np.unique(
            ranks[1][shared] * n + ranks[0][shared + 2], return_inverse=True, return_counts=True
        )
        length[shared[times[which] > 1]] = 3
    return covered(length)


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    end = np.flatnonzero(words.data == ord("\n"))
    start = np.concatenate([[0], end[:-1] + 1])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    owner = np.searchsorted(words.text_start, start, side="right") - 1
    lines = mix(span_hashes(words.data, start, end) + mix(owner.astype(np.uint64)))
    _, first = np.unique(lines, return_index=True)
    texts = len(words.count)
    return np.bincount(owner, minlength=texts) - np.bincount(owner[first], minlength=texts)


MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"
)


def measure(texts: pa.Array, limits: Limits) -> dict[str, np.ndarray]:
    """The measures of every text, each an array of whole numbers."""
    words = words_of(texts)
    suffixes = SuffixArray(words)
    count, owner = words.count, suffixes.owner
    starts_char = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(np.isin(words.data, SYMBOLS))])
    repeat = suffixes.repeats(limits.least_repeat)
    longest = np.zeros(len(count), np.int64)
    np.maximum.at(longest, owner, repeat)
    values = (
        count,
        _per_text(owner, len(count), starts_char[words.end] - starts_char[words.start]),
        np.diff(symbols[words.text_start]),
        _repeated_lines(words),
        _per_text(owner, len(count), _repeated_windows(suffixes)),
        _per_text(owner, len(count), covered(repeat)),
        longest,
    )
    return dict(zip(MEASURES, values, strict=True))


def verdict(found: dict[str, np.ndarray], limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """Which texts fail the plain rules, and which pass these and the limits on repeats."""
    n = found["n_words"]
    failed = (n < limits.least_words) | (found["n_repeat_words"] > limits.windows * n)
    kept = (found["n_covered_words"] <= limits.covered * n) & (found["longest_repeat"] <= limits.longest * n)
    return failed, kept & ~failed


def _over_texts(
    limits: Limits, result: Callable[[pa.RecordBatch, dict[str, np.ndarray]], pa.RecordBatch]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield result(rows, measure(rows.column("text"), limits))

    return run


def rate_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """doc_id, the measures of its text, ``base_failed`` and ``kept``, one row per row of docs.

    Null and empty texts have no words and fail; repeated rows are rated alike; other columns
    of docs play no part.
    """

    def result(rows: pa.RecordBatch, found: dict[str, np.ndarray]) -> pa.RecordBatch:
        failed, kept = verdict(found, limits)
        columns = [rows.column("doc_id"), *map(pa.array, found.values()), pa.array(failed), pa.array(kept)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES, "base_failed", "kept"])

    schema = ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", "text").mapInArrow(
        _over_texts(limits, result), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}, base_failed boolean, kept boolean"
    )


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of docs, with all their columns, whose text the rules keep."""

    def result(rows: pa.RecordBatch, found: dict[str, np.ndarray]) -> pa.RecordBatch:
        return rows.filter(pa.array(verdict(found, limits)[1]))

    return docs.mapInArrow(_over_texts(limits, result), docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are long enough and free of repetition?"""
    return rate_quality(spark.read.parquet(f"{tables}/documents.parquet"))
