"""Secrets in texts: exact patterns, plus tokens that a character network judges in their context.

Every run of characters that could be a key or token is a candidate.  A small convolutional
network in NumPy reads it with the characters around it.  It is trained on labelled findings;
its scores are calibrated on held-out ones, and the threshold is the highest that still finds
the wanted share of secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.words import slices

#: Exact patterns in the order of the report, each with the group and length that a match needs.
EXACT = {
    "assign": (
        re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
LEARNED = "learned"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}(?:\.[A-Za-z0-9+/_=-]{16,})*")
#: Characters before and after the start of a candidate that the network reads.
BEFORE, AFTER = 24, 40


def exact_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all exact matches, by start, then kind."""
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, group, least)) in enumerate(EXACT.items())
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs that mix digits and letters, as keys do and words don't."""
    return [
        m.span() for m in CANDIDATE.finditer(text) if re.search(r"[0-9].*[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
    ]


def windows(spans: list[tuple[str, int, int]]) -> np.ndarray:
    """Character codes around each (text, start, end); 128 is beyond ASCII, and codes from 129 lie inside the span."""
    out = np.zeros((len(spans), BEFORE + AFTER), np.int64)
    for row, (text, start, end) in zip(out, spans, strict=True):
        first = max(start - BEFORE, 0)
        codes = np.minimum(np.frombuffer(text[first : start + AFTER].encode("utf-32-le", "replace"), np.uint32), 128)
        at = first - start + BEFORE
        row[at : at + len(codes)] = codes
        row[BEFORE : BEFORE + end - start] += 129
    return out


class CharacterNetwork:
    """Embedding, one convolution with rectifier, largest response of each filter, logistic output."""

    def __init__(self, filters: int = 24, width: int = 5, embedding: int = 12, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.width = width
        self.weights = {
            "embedding": draw.normal(0, 0.3, (258, embedding)),
            "filters": draw.normal(0, (2 / (width * embedding)) ** 0.5, (width * embedding, filters)),
            "shift": np.zeros(filters),
            "output": draw.normal(0, 0.3, filters),
            "bias": np.zeros(1),
        }
        #: Calibration of scores: slope and offset.
        self.scale = (1.0, 0.0)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        near = np.lib.stride_tricks.sliding_window_view(codes, self.width, axis=1)
        inputs = w["embedding"][near].reshape(*near.shape[:2], -1)
        response = inputs @ w["filters"] + w["shift"]
        best = response.argmax(axis=1)
        top = np.take_along_axis(response, best[:, None], axis=1)[:, 0]
        return near, inputs, best, top, np.maximum(top, 0) @ w["output"] + w["bias"]

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        slope, offset = self.scale
        parts = [self._forward(codes[i : i + 1024])[-1] for i in range(0, len(codes), 1024)]
        return 1 / (1 + np.exp(-np.clip(slope * np.concatenate([*parts, []]) + offset, -30, 30)))

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        near, inputs, best, top, logit = self._forward(codes)
        error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
        back = error[:, None] * w["output"] * (top > 0)
        chosen = inputs[np.arange(len(codes))[:, None], best]  # rows, filters, inputs of the best place
        to_inputs = back[:, :, None] * w["filters"].T
        embedding = np.zeros_like(w["embedding"])
        where = near[np.arange(len(codes))[:, None], best]
        np.add.at(embedding, where, to_inputs.reshape(*where.shape, -1))
        return {
            "embedding": embedding,
            "filters": np.einsum("nf,nfi->if", back, chosen),
            "shift": back.sum(axis=0),
            "output": np.maximum(top, 0).T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the logistic loss."""
        draw, step = np.random.default_rng(5), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(len(codes))
            for rows in np.split(order, range(batch, len(order), batch)):
                step += 1
                for k, g in self._gradients(codes[rows], labels[rows]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= rate * move

    def calibrate(self, codes: np.ndarray, labels: np.ndarray) -> None:
        """Slope and offset that make held-out scores probabilities, by Newton steps."""
        logit = np.concatenate([self._forward(codes[i : i + 1024])[-1] for i in range(0, len(codes), 1024)])
        x, theta = np.stack([logit, np.ones_like(logit)], axis=1), np.array([1.0, 0.0])
        target = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
        for _ in range(20):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            theta -= np.linalg.solve(x.T * (p * (1 - p)) @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (theta - [1, 0]))
        self.scale = (float(theta[0]), float(theta[1]))


@dataclass
class SecretJudge:
    network: CharacterNetwork
    threshold: float


def train_judge(findings: DataFrame, recall: float = 0.95, sample: int = 6000) -> SecretJudge:
    """Fit the network on labelled findings: text, start, end, label (0 or 1).

    At most ``sample`` findings are used, picked by hash, a third of them for calibration and for
    the threshold.  It lies halfway between the highest probability at which the wanted recall holds and
    the next other finding below, but at least at a half.
    """
    rows = findings.select("text", "start", "end", "label").dropna()
    rows = rows.orderBy(F.xxhash64("text", "start", "end")).limit(sample).toPandas()
    codes = windows(list(zip(rows["text"], rows["start"], rows["end"], strict=True)))
    labels, held = rows["label"].to_numpy(float), np.arange(len(rows)) % 3 == 0
    network = CharacterNetwork()
    network.fit(codes[~held], labels[~held])
    network.calibrate(codes[held], labels[held])
    score = network.score(codes[held])
    secrets = np.sort(score[labels[held] > 0])
    highest = secrets[int((1 - recall) * len(secrets))] if len(secrets) else 1.0
    others = score[(labels[held] == 0) & (score < highest)]
    return SecretJudge(network, float(max((highest + others.max(initial=0.0)) / 2, 0.5)))


def find_secrets(docs: DataFrame, judge: SecretJudge) -> DataFrame:
    """doc_id, exact and learned per row of docs: arrays of (kind, start, end).

    Exact matches are always reported, by start and kind; learned ones are candidates that touch no
    exact match and pass the threshold.  Ends are exclusive; positions count characters.  Null and
    empty texts have none.  Repeated rows and other columns change nothing.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = [t or "" for t in rows.column("text").to_pylist()]
                exact = [exact_spans(t) for t in texts]
                asked = [
                    (i, start, end)
                    for i, (text, known) in enumerate(zip(texts, exact, strict=True))
                    for start, end in candidates(text)
                    if all(end <= a or b <= start for a, b, _ in known)
                ]
                passed = judge.network.score(windows([(texts[i], a, b) for i, a, b in asked])) >= judge.threshold
                learned: list[list[dict]] = [[] for _ in texts]
                for (i, a, b), good in zip(asked, passed, strict=True):
                    if good:
                        learned[i].append({"kind": LEARNED, "start": a, "end": b})
                known = [[{"kind": k, "start": a, "end": b} for a, b, k in found] for found in exact]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(known, pa.list_(span)), pa.array(learned, pa.list_(span))],
                    ["doc_id", "exact", "learned"],
                )

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, exact {spans}, learned {spans}")


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Counts and a digest of the exact matches, and all spans as text, by start."""

    def listed(spans: str | F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Learned spans touch no exact one, so ordering by start keeps the order of kinds at equal starts.
    numbered = F.transform(F.concat("exact", "learned"), lambda s, i: F.struct(s["start"].alias("at"), i, s.alias("s")))
    every = F.transform(F.array_sort(numbered), lambda x: x["s"])
    return found.select(
        "doc_id", *map(count, EXACT), F.sha2(listed("exact"), 256).alias("base_sha256"), listed(every).alias("spans")
    )
