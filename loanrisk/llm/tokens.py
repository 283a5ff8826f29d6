"""Token ids of texts from a public vocabulary file."""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import tiktoken

#: How the byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level token ids from a file of merge ranks; ``end`` is the first id that no text produces."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.end = len(ranks)
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def document(self, text: str | None) -> bytes:
        """All ids of the text, and the end mark, as 16-bit values."""
        return np.array([*self.model.encode_ordinary(text or ""), self.end], "<u2").tobytes()


@cache
def encoder(path: str) -> Encoder:
    """One encoder per process."""
    return Encoder(path)
