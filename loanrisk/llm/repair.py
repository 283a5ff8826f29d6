"""Repair of broken chat transcripts by the cheapest edits that give a legal order of turns.

A legal transcript has the role initials ``(s?(ua)+)?``.  The repair grammar has one symbol per
pair of places in that pattern: symbol (p, q) derives the rows that lead from p to q, by the
rule (p, q) -> (p, r) (r, q).  A cell holds, for one span of rows and one symbol, the least cost
and then the least audit, which are the initials of the edits.  Spans are combined bottom-up,
by length.  Every way to split a span gives the same cell, so one split of each is enough, and
the spans of a long conversation can be parsed by many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanrisk.llm.scratch import Scratch

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Places in the pattern: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
#: The one role of user and assistant that may follow each place.
DUE = {p: role for (p, role) in NEXT if role != "s"}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}

VISIBLE = r"[^\x20\x09-\x0D]"
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken as one.

    Audits of equal cost over the same rows are never one the start of the other, as inserts
    cost, so the least whole is made of the least parts.
    """
    found: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in found or (cost + more, audit + rest) < found[p, q]):
                found[p, q] = cost + more, audit + rest
    return found


def _insertions() -> Cells:
    """What can be reached over no rows at all: the closure of inserting the role that is due."""
    step: Cells = {(p, NEXT[p, role]): (INSERT, "I") for p, role in DUE.items()}
    stay: Cells = {(p, p): (0, "") for p in range(4)}
    found, before = stay, None
    while found != before:
        before = found
        longer = combine(found, step)
        found = {key: min(x[key] for x in (found, longer) if key in x) for key in found | longer}
    return found


GAP = _insertions()


@lru_cache(maxsize=200_000)
def _short(kinds: str) -> Cells:
    if len(kinds) > 1:
        half = len(kinds) // 2
        return combine(_short(kinds[:half]), _short(kinds[half:]))
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if kinds != "-":
        extra = TRUNCATED if kinds.isupper() else 0
        edits = [(REROLE, "R", role) for role in ROLES] + [(KEEP, "K", kinds.lower())]
        for cost, initial, role in edits:
            cells |= {(p, NEXT[p, role]): (cost + extra, initial) for p in range(4) if (p, role) in NEXT}
    return combine(combine(GAP, cells), GAP)


def parse(kinds: str) -> Cells:
    """Cells of a span of rows: one letter each, ``-`` for a row that must go, else its role's
    initial (``o`` for other roles), in upper case if the text is truncated."""
    spans = [_short(kinds[at : at + 16]) for at in range(0, len(kinds), 16)]
    while len(spans) > 1:
        pairs = [combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0] if spans else GAP


def choose(parts: list[Cells]) -> tuple[int, list[tuple[int, str]]]:
    """The least cost of a whole conversation, and for each part the place where it starts and its audit."""
    best: dict[int, tuple[int, str, list[tuple[int, str]]]] = {0: (0, "", [])}
    for cells in parts:
        following: dict[int, tuple[int, str, list[tuple[int, str]]]] = {}
        for (p, q), (cost, audit) in cells.items():
            if p in best:
                way = (best[p][0] + cost, best[p][1] + audit, [*best[p][2], (p, audit)])
                following[q] = min(way, following.get(q, way))
        best = following
    cost, _, chosen = min(best[q] for q in COMPLETE if q in best)
    return cost, chosen


def _arrow(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _grouped(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[list[dict]]:
    """Runs of rows with equal keys."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and any(held[0][k] != row[k] for k in key):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _spans(faults: DataFrame, kind: str) -> DataFrame:
    """One row per conversation and part of the table: its cells, counts, and what its neighbours need to know."""
    counts = "part long, place long, low long, high long, turns long, blank long, duplicate long, truncated long"
    fields = f"conv_id {kind}, {counts}, illegal long, first string, last string, kinds string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for rows in _grouped(batches, ["part", "conv_id"]):
            turns = [r["turn"] for r in rows if r["turn"] is not None]
            found = [r["fault"] for r in rows]
            roles = [r["role"] for r in rows]
            kinds = "".join(
                "-" if f in ("blank", "duplicate") else r.upper() if f else r for f, r in zip(found, roles, strict=True)
            )
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            counted = [found.count(f) for f in ("blank", "duplicate", "truncated")]
            ends = (turns[0], turns[-1], len(set(turns))) if turns else (None, None, 0)
            done.append((rows[0]["conv_id"], rows[0]["part"], rows[0]["place"], *ends, *counted, illegal, roles[0], roles[-1], kinds))
            if len(done) == 5000:
                yield _arrow(done, schema)
                done = []
        yield _arrow(done, schema)

    schema = pa.schema(_types(faults, fields))
    return faults.repartition("part").sortWithinPartitions("place").mapInArrow(run, fields)


def _types(df: DataFrame, fields: str) -> list[tuple[str, pa.DataType]]:
    """Arrow types of the fields; conv_id keeps the type that it has in the table."""
    known = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    own = to_arrow_type(df.schema["conv_id"].dataType)
    return [(n, own if n == "conv_id" else known[t]) for n, t in (f.split(" ") for f in fields.split(", "))]


def _plans(spans: DataFrame, kind: str) -> DataFrame:
    """For each part of each conversation its audit; its first part also has the report of the whole."""
    fields = f"conv_id {kind}, part long, place long, start long, piece string, audit string, " + ", ".join(
        f"{c} long" for c in REPORT
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for parts in _grouped(batches, ["conv_id"]):
            cost, chosen = choose([parse(p["kinds"]) for p in parts])
            timed = [p for p in parts if p["turns"]]
            between = list(zip(parts, parts[1:]))
            shared = sum(a["high"] == b["low"] for a, b in zip(timed, timed[1:]))
            gaps = timed[-1]["high"] - timed[0]["low"] + 1 - sum(p["turns"] for p in timed) + shared if timed else 0
            sums = [sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")]
            sums[-1] += sum(a["last"] + b["first"] not in LEGAL_PAIRS for a, b in between)
            report = ("".join(piece for _, piece in chosen), gaps, *sums, cost)
            for p, way in zip(parts, chosen, strict=True):
                done.append((p["conv_id"], p["part"], p["place"], *way, *report))
                report = (None,) * len(report)
            if len(done) >= 5000:
                yield _arrow(done, schema)
                done = []
        yield _arrow(done, schema)

    schema = pa.schema(_types(spans, fields))
    return spans.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, fields)


def edits_by_row(audit: str) -> list[str]:
    """The edits at each row of a part; inserts stand with the row after them, the last ones with the last row."""
    rows = re.findall("I*[KRD]", audit)
    rows[-1] += audit[len("".join(rows)) :]
    return rows


def _edits(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """place and steps of every row: K, D, or I and R with the initial of the role they give."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, rows = 0, iter(())
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["piece"] is not None:
                    state, rows = row["start"], iter(edits_by_row(row["piece"]))
                    continue
                steps = []
                for edit in next(rows):
                    role = {"K": row["role"], "D": ""}.get(edit, DUE[state])
                    state = NEXT[state, role] if role else state
                    steps.append(edit + role if edit in "IR" else edit)
                done.append((row["place"], steps))
            yield _arrow(done, schema)

    schema = pa.schema(_types(faults, "place long, steps array<string>"))
    none = F.lit(None)
    plan = plans.select("part", "place", "start", "piece", none.cast("string").alias("role"))
    row = faults.select("part", "place", none.cast("long").alias("start"), none.cast("string").alias("piece"), "role")
    both = plan.union(row).repartition("part").sortWithinPartitions("place", F.col("piece").isNull())
    return both.mapInArrow(run, "place long, steps array<string>")


def repair_conversations(scratch: Scratch, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired rows, and a report for each conversation.

    Rows are taken by turn (null first), then role and text.  Blank rows and repeats of an earlier
    role and text are deleted.  Null roles and texts are a single space, so such texts are blank.
    Null ids are one conversation.  The repaired rows have conv_id, place and step (which give
    their order), edit, role and text; the report has conv_id, audit and the counts of REPORT.
    A table without rows gives two.  Other columns of turns play no part.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    filled = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    ranged = filled.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = scratch.save(ranged.withColumn("place", F.monotonically_increasing_id()))

    initial = F.substring("role", 1, 1)
    known = placed.select(
        F.col("conv_id"),
        "turn",
        "place",
        F.shiftright("place", 33).alias("part"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"),
        F.when(~F.col("text").rlike(VISIBLE), "blank")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .alias("fault"),
        F.xxhash64("conv_id", "role", "text").alias("h"),
        F.xxhash64(F.lit(1), "text", "role", "conv_id").alias("i"),
    )
    first = known.groupBy("h", "i").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = (F.col("place") > F.col("first")) & ~F.col("fault").eqNullSafe("blank")
    faults = scratch.save(
        known.join(first, ["h", "i"], "left")
        .withColumn("fault", F.when(again, "duplicate").otherwise(F.col("fault")))
        .drop("h", "i", "first", "n")
    )
    plans = scratch.save(_plans(_spans(faults, kind), kind), keep=True)

    steps = placed.join(_edits(faults, plans), "place").select("*", F.posexplode("steps").alias("step", "edit"))
    given = F.substring("edit", 2, 1)
    repaired = steps.where("edit != 'D'").select(
        "conv_id",
        "place",
        "step",
        F.substring("edit", 1, 1).alias("edit"),
        F.when(given == "u", ROLES["u"]).when(given == "a", ROLES["a"]).otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"),
    )
    return repaired, plans.where("audit is not null").select("conv_id", "audit", *REPORT)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of its rows as ``role:text``, joined by line feeds; rows stream through, whatever their number."""
    fields = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list = []
        for batch in batches:
            done = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if last and last[0] == conv:
                    last[1].update(b"\n")
                else:
                    done += [(last[0], last[1].hexdigest())] if last else []
                    last = [conv, hashlib.sha256()]
                last[1].update(f"{role}:{text}".encode())
            yield _arrow(done, schema)
        if last:
            yield _arrow([(last[0], last[1].hexdigest())], schema)

    schema = pa.schema(_types(repaired, fields))
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(run, fields)
