"""Words and shingles of whole texts, computed for an Arrow batch at a time.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of a batch's texts are handled as one byte array:
a word's 64-bit hash is a polynomial in its bytes, read off a running sum, so no Python
code runs per word.  ``slices`` bounds how many bytes are worked on at once, whatever
the length of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same definition for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse for i < n, kept for the next batch of this process."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _POWERS[k] = np.multiply.accumulate(factors)
    return _POWERS[0][:n], _POWERS[1][:n]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``max_bytes`` of text each, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    runs = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(runs, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(runs)), strict=True):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with a line feed after each, and where each text starts."""
    raw = [b"" if x is None else x for x in texts.cast(pa.binary()).to_pylist()]
    joined = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
    return joined, np.concatenate([[0], np.cumsum(lengths)])


@dataclass
class Words:
    """The words of a run of texts; ``first[d] : first[d + 1]`` are those of text d."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash per word; with fold_case, A-Z count as a-z."""
        return span_hashes(self.data, self.start, self.end, fold_case)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """One 64-bit hash per span of bytes, wherever in the data it stands."""
    powers, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes(fold_case)[data] * powers[:-1], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def words_of(texts: pa.Array) -> Words:
    data, text_start = text_bytes(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    return Words(data, text_start, start, end, np.searchsorted(start, text_start))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width``-word shingles of every text, sorted within each, and bounds.

    Words are compared without the case of A-Z.  A text with fewer words has its whole
    sequence as its one shingle; a text without words has none.
    """
    count = words.count
    owner = np.repeat(np.arange(len(count)), count)
    code = words.hashes(fold_case=True)
    value = np.zeros(len(code), np.uint64)
    at = np.arange(len(code))
    end = words.first[1:][owner]
    for k in range(width):
        inside = at + k < end
        value[inside] = mix(value[inside] * np.uint64(3) + code[at[inside] + k] + np.uint64(k))
    whole = (at + width <= end) | (at == words.first[:-1][owner])
    value, owner = value[whole], owner[whole]
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[fresh], owner[fresh]
    return value, np.searchsorted(owner, np.arange(len(count) + 1))
