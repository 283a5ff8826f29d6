r"""Chat transcripts as token ids with a loss mask.

Roles and texts are encoded on their own, and reserved ids that no text can produce are spliced
between them, so a text can't imitate the template at token level.  In the written form the
markers are strings; where a text holds one, a backslash goes before it, and backslashes that
already stand before a marker are doubled, which reading undoes exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.tokens import Encoder, encoder

#: Written form of the reserved ids: start of a turn, end of its role, end of the turn.
MARKERS = ("### ", ": ", " </turn>\n")
#: What a text may not hold unescaped, and where a run of backslashes would touch a marker.
STRINGS = ("###", "</turn>", ": ")
CONTROL = re.compile(rf"(\\*)({'|'.join(STRINGS)}|$(?![\s\S]))")
TRAINED_ROLE = "assistant"


def is_plain(text: str) -> bool:
    """Whether the text has nothing to escape, or to read back; true of most, and much faster to tell."""
    return not (text.endswith("\\") or any(s in text for s in STRINGS))


def escape(text: str) -> str:
    """Double backslashes before each control string, or the end, and put one more before the string."""
    return text if is_plain(text) else CONTROL.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return text if is_plain(text) else CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def assemble(roles: list[str], texts: list[str], vocabulary: Encoder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all turns end to end, their loss mask, and where each turn starts.

    The mask covers the tokens of assistant texts alone.  It is the running sum of +1 where
    such a text begins and -1 where it ends.
    """
    first = vocabulary.end + 1
    parts = [escape(p) for pair in zip(roles, texts, strict=True) for p in pair]
    encoded = [np.array(vocabulary.model.encode_ordinary(p), np.int32) for p in parts]
    start, middle, end = (np.array([first + k], np.int32) for k in range(3))
    pieces = [x for k in range(0, len(parts), 2) for x in (start, encoded[k], middle, encoded[k + 1], end)]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)
    trained = np.flatnonzero([r == TRAINED_ROLE for r in roles])
    steps = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(steps, bounds[5 * trained + 3], 1)
    np.add.at(steps, bounds[5 * trained + 4], -1)
    ids = np.concatenate(pieces) if pieces else np.zeros(0, np.int32)
    return ids, np.cumsum(steps[:-1]).astype(bool), bounds[::5]


def read_back(ids: np.ndarray, mask: np.ndarray, vocabulary: Encoder) -> Iterator[tuple[str, str, str, int]]:
    """Role, text, text under the mask, and written length of every turn in the token ids."""
    first = vocabulary.end + 1
    marks = np.flatnonzero(ids >= first).reshape(-1, 3)
    spans = [s for a, b, c in marks for s in (ids[a + 1 : b], ids[b + 1 : c], ids[b + 1 : c][mask[b + 1 : c]])]
    parts = [vocabulary.model.decode_bytes(s.tolist()).decode() for s in spans]
    for role, text, trained in zip(parts[::3], parts[1::3], parts[2::3], strict=True):
        yield unescape(role), unescape(text), unescape(trained), len(role) + len(text) + sum(map(len, MARKERS))


def write_out(roles: list[str], texts: list[str]) -> str:
    """The written form, with markers as strings."""
    a, b, c = MARKERS
    return "".join(f"{a}{escape(r)}{b}{escape(t)}{c}" for r, t in zip(roles, texts, strict=True))


def format_turns(turns: DataFrame, ranks: str) -> DataFrame:
    """conv_id, place, ids, mask: one row per turn, in the order of the turns of a conversation.

    Turns are ordered by turn (null last), then role and text, so repeated turns stand together.
    A null text or role is empty.  Conversations are spread by ranges of (conv_id, turn), so a
    conversation of any length is encoded by many tasks.  ``place`` orders the rows of a
    conversation; other columns of turns play no part.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                ids, mask, bounds = assemble(
                    rows.column("role").to_pylist(), rows.column("text").to_pylist(), vocabulary
                )
                offsets = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("conv_id"),
                        rows.column("place"),
                        pa.ListArray.from_arrays(offsets, pa.array(ids)),
                        pa.ListArray.from_arrays(offsets, pa.array(mask)),
                    ],
                    ["conv_id", "place", "ids", "mask"],
                )

    filled = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]
    placed = filled.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.withColumn("place", F.monotonically_increasing_id()).mapInArrow(
        run, f"conv_id {kind}, place long, ids array<int>, mask array<boolean>"
    )


def summarize_conversations(formatted: DataFrame, ranks: str) -> DataFrame:
    """Per conversation, digests of what its token ids and loss mask say when they are read back.

    Turns stream through their task in order; only running digests are held, whatever the length
    of a conversation.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = encoder(ranks)
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [None, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        last: list | None = None

        def rows(states: list[list]) -> pa.RecordBatch:
            values = [(c, n, a.hexdigest(), lc, b.hexdigest(), fc) for c, n, a, lc, b, fc in states]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t or conv_type) for v, t in zip(zip(*values, strict=True), types, strict=True)], names
            )

        for batch in batches:
            conv_type, done = batch.schema.field("conv_id").type, []
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, mask = part.column("ids").flatten().to_numpy(), part.column("mask").flatten()
                read = read_back(ids, mask.to_numpy(zero_copy_only=False), vocabulary)
                for conv, (role, text, trained, chars) in zip(part.column("conv_id").to_pylist(), read, strict=True):
                    if last is None or last[0] != conv:
                        done += [last] if last else []
                        last = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    last[1] += 1
                    last[2].update(f"{role}\n{text}\n".encode())
                    last[3] += len(trained)
                    last[4].update(trained.encode())
                    last[5] += chars
            if done:
                yield rows(done)
        if last:
            yield rows([last])

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .mapInArrow(
            run,
            f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
