"""Conversation repair against a shortest-path search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from loanrisk.llm import repair
from loanrisk.llm.scratch import Scratch

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain(rows: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Least cost, then least audit, and the repaired rows."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        ways = [("I", 3, r, "", at) for r in ("user", "assistant")]
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                role, text = rows[at]
                ways += [("K", more, role, text, at + 1)]
                ways += [("R", 3 + more, r, text, at + 1) for r in ("user", "assistant")]
        for edit, price, role, text, then in ways:
            if (last, role[:1]) in STEPS:
                heapq.heappush(heap, (cost + price, audit + edit, then, STEPS[last, role[:1]], (*out, f"{role}:{text}")))


def faults_of(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, found = set(), []
    for role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def check(spark, conversations: dict[int | None, list[tuple[int | None, str | None, str | None]]]) -> None:
    rows = [(c, *turn, "mine") for c, turns in conversations.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    with Scratch(spark, "test") as scratch:
        repaired, report = repair.repair_conversations(scratch, turns)
        digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(repaired).collect()}
        reports = {r.conv_id: r for r in report.collect()}
    assert set(reports) == set(conversations)
    for conv, listed in conversations.items():
        listed = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in listed), key=lambda r: (r[0] is not None, r))
        pairs = [(r, x) for _, r, x in listed]
        faults = faults_of(pairs)
        cost, audit, out = plain(pairs, faults)
        got, known = reports[conv], [t for t, _, _ in listed if t is not None]
        assert (got.cost, got.audit) == (cost, audit)
        assert (got.blank, got.duplicate, got.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert got.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert got.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        assert digests.get(conv) == (hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def test_repairs_equal_a_search_over_all_edits(spark):
    # Made-up turns with every fault, unknown roles, nulls and repeated rows.
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", None], ["Yes.", "No!", "Cut off", "", " \n", None, "Why?"]
    conversations = {
        c: [(rng.choice([None, *range(9)]), rng.choice(roles), f"{rng.choice(texts) or ''}" if rng.random() < 0.9 else None)
            for _ in range(rng.randint(1, 9))]
        for c in [*range(60), None]
    }
    # Equal turns are ordered by role and text; without a turn, rows come first.
    check(spark, {c: [(t, r or " ", x if x is not None else " ") for t, r, x in turns] for c, turns in conversations.items()})


def test_a_long_conversation_is_parsed_in_parts(spark):
    rng = random.Random(5)
    turns = [(t, rng.choice(["user", "assistant"]), f"{t}{rng.choice(['.', '.', ''])}") for t in range(3000)]
    check(spark, {1: turns, 2: [(0, "user", "Hi."), (1, "assistant", "Hello.")]})


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    with Scratch(spark, "test") as scratch:
        repaired, report = repair.repair_conversations(scratch, turns)
        assert repaired.count() == report.count() == 0
