"""Token alignment against a plain walk over both token lists, and the bitmaps against counters."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import alignment as al
from loanrisk.llm.scratch import Scratch


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


#: Made up: odd white space, marks of special tokens, emoji, a character that a vocabulary uses for spaces.
TEXTS = ["The cat sat.", "  two  spaces ", "line\n\n  break \n x", "<|endoftext|> <s>", "é😀 naïve", "tab\tand nbsp 　wide",
         "▁odd", None, "", " ", "The cat sat.", "word " * 3000, "x" * 5000, "don't I'll 1234 $$$"]


def plain(text: str | None, a: al.Vocabulary, b: al.Vocabulary) -> tuple[list[tuple[int, int]], str, int, int]:
    """Links, groups and token counts by comparing all byte ranges."""
    ids_a, ids_b = a.encode([text or ""])[0], b.encode([text or ""])[0]
    spelt = f" {text}".encode()
    if not text or b"".join(a.pieces[i] for i in ids_a) != spelt or b"".join(b.pieces[i] for i in ids_b) != spelt:
        return [], "", 0, 0
    ranges = []
    for ids, v in ((ids_a, a), (ids_b, b)):
        ends = np.cumsum([len(v.pieces[i]) for i in ids]).tolist()
        ranges.append(list(zip([0, *ends], ends, ids)))
    links, j = [], 0
    for start, end, i in ranges[0]:
        while ranges[1][j][1] <= start:
            j += 1
        k = j
        while k < len(ranges[1]) and ranges[1][k][0] < end:
            links.append((i, ranges[1][k][2]))
            k += 1
    groups, start = [], 0
    for cut in sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= cut) for side in ranges))
        start = cut
    return links, ";".join(groups), len(ids_a), len(ids_b)


def test_documents_and_counts_equal_a_plain_walk(spark, paths):
    a, b = al.byte_vocabulary(paths[0]), al.piece_vocabulary(paths[1])
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(TEXTS)], "doc_id long, text string, pair string")
    want = [plain(t, a, b) for t in TEXTS]
    counts = Counter(pair for links, *_ in want for pair in links)
    best = {}
    for (_, second), n in counts.items():
        best[second] = max(best.get(second, 0), n)
    with Scratch(spark, "test") as scratch:
        aligned = scratch.save(al.align(docs.repartition(3), *paths))
        pairs = scratch.save(al.pair_counts(aligned, len(b.pieces)))
        assert {(r.pair // len(b.pieces), r.b): r.links for r in pairs.collect()} == counts
        holders = Counter(pair for links, *_ in want for pair in set(links))
        assert {(r.pair // len(b.pieces), r.b): r.documents for r in pairs.collect()} == holders
        scored = {(r.block, r.place): r for r in al.scores(aligned, pairs).collect()}
        rows = aligned.where("pair is null").collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            links, groups, n_a, n_b = want[r.doc_id]
            assert (r.n_a, r.n_b, r.n_links, r.groups) == (n_a, n_b, len(links), groups)
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
            score = scored.get((r.block, r.place))
            assert (score is None) == (not links)
            if links:
                assert score.n_best == sum(counts[p] == best[p[1]] for p in links)
                assert score.count_sum == sum(counts[p] for p in links)


def test_words_join_to_the_text():
    for text in filter(None, TEXTS):
        assert " ".join(al.words_of(text)) == text


def test_bitmaps_return_what_they_were_made_of():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 40, 3000) << al.PLACE_BITS | rng.integers(0, 5000, 3000))
    times = rng.integers(1, 70, len(keys))
    pair, links, documents, words, planes = al.bitmaps(keys, times)
    of_pair, place = keys >> al.PLACE_BITS, keys & ((1 << al.PLACE_BITS) - 1)
    assert links.tolist() == [times[of_pair == p].sum() for p in pair]
    assert documents.tolist() == [(of_pair == p).sum() for p in pair]
    values = np.stack([pair + 1, np.ones_like(pair)], 1)
    total = al.spread(words, planes, values, 1 << al.PLACE_BITS)
    want = np.zeros_like(total)
    np.add.at(want, place, np.stack([(of_pair + 1) * times, times], 1))
    assert (total == want).all()


def test_no_documents(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert al.align(docs, *paths).where(F.col("n_a") >= 0).count() == 0
