"""The corpus operators against plain searches over small tables, with odd rows in each."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanrisk.llm import chat, decontamination, html, mixing, neardup, private_data, quality, secrets, sharding
from loanrisk.llm import training_order as order
from loanrisk.llm.tokens import encoder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, shard string, times string"


def words(first: int, count: int) -> str:
    """Invented words; ranges that don't overlap share none."""
    return " ".join(f"w{hashlib.md5(str(i).encode()).hexdigest()[:5]}x" for i in range(first, first + count))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a repeated row, null and empty texts, null keys and clashing columns."""
    base = words(0, 120)
    near = base.replace(base.split()[60], "changed")
    texts = [(1, base), (2, near), (3, base.upper()), (4, words(500, 90)), (4, words(500, 90)), (5, None), (6, "")]
    texts += [(7, " \n\t "), (None, words(900, 70)), (8, "é😀 " * 40), (9, words(2000, 9000)), (10, "two words")]
    texts += [(20 + i, words(20000 + 100 * i, 60 + i)) for i in range(30)]
    rows = [(i, t, "en", [None, "b", "a"][k % 3], 1, "mine", None) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def ranks() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_targets_and_flow():
    assert mixing.share_out([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.share_out([10, 0], [1, 1], 100) == [20, 0]
    # The second pattern serves source 0 alone, so the first must leave it and serve source 1.
    assert mixing.route([10, 10], [[0, 1], [0]], [10, 10], 2) == [{0: 0, 1: 10}, {0: 10}]


def test_mix_meets_targets(docs):
    taken, targets = mixing.mix_sources(docs, F.array("source"))
    rows, sizes = taken.collect(), {r.source: r for r in targets.collect()}
    assert len(rows) == docs.count() and taken.columns[:6] == COLUMNS.replace("times", "").split()[:12:2]
    assert list(sizes) == ["a", "b", None] and all(0 <= r.times <= 2 for r in rows)
    for name, target in sizes.items():
        counts = [(len(re.findall(r"\S+", r.text or "")), r.times) for r in rows if r.source == name]
        assert abs(sum(n * t for n, t in counts) - target.target) <= max(n for n, _ in counts)
    again = mixing.mix_sources(docs.repartition(5), F.array("source"))[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_overlapping_sources_share_documents(docs):
    both = F.when(F.col("doc_id") % 2 == 0, F.array(F.lit("x"), F.lit("y"))).otherwise(F.array(F.lit("x")))
    taken, _ = mixing.mix_sources(docs, both)
    for row in taken.collect():
        assert sum(s.times for s in row.served) == row.times and all(s.times >= 0 for s in row.served)


def shingle_set(text: str | None, width: int) -> set:
    w = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_near_duplicates_equal_all_pairs(spark, docs):
    crowd = [words(50000, 100).split() for _ in range(60)]  # more near copies than a small node takes
    for i, w in enumerate(crowd):
        w[i] = f"own{i}"
    more = spark.createDataFrame([(100 + i, " ".join(w)) for i, w in enumerate(crowd)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(more)
    rows = table.collect()
    sets = [shingle_set(r.text, 3) for r in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[r] == r for r in root):
            break
    ids = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            ids[root[i]] = min(ids.get(root[i], r.doc_id), r.doc_id)
    expected = Counter((r.doc_id, len(s), ids.get(root[i], r.doc_id)) for i, (r, s) in enumerate(zip(rows, sets)))
    got = neardup.group_near_duplicates(table, neardup.Search(width=3, percent=85)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    kept = neardup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, *range(4, 11), None, *range(20, 50)])


def test_scattered_links_in_a_dense_family(spark):
    """Two copies are near enough only if they change the same places, and have no changed word in common."""
    base, rows, draw = words(0, 480).split(), [], np.random.default_rng(0)
    for i in range(60):
        places = draw.choice(480, 12, replace=False)
        for k, own in enumerate((places[:8], places[4:])):
            copy = list(base)
            for place in own:
                copy[place] = f"own{i}x{k}x{place}"
            rows.append((2 * i + k, " ".join(copy)))
    sets, group = [shingle_set(text, 3) for _, text in rows], list(range(120))
    for j in range(120):
        for i in range(j):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert len(set(group)) > 30
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = neardup.group_near_duplicates(table, neardup.Search(width=3, percent=85)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_leaks_are_found_in_long_texts(spark, docs):
    items = [(1, words(4000, 30)), (2, words(500, 12) + " " + words(700000, 2)), (3, words(800000, 40)), (4, None), (5, "w x")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    leaks = decontamination.find_leaks(docs, bench)
    found = docs.withColumn("text_id", F.xxhash64("text")).join(leaks, "text_id").select("doc_id", "item_id").distinct()
    assert {tuple(r) for r in found.collect()} == {(9, 1), (4, 2)}
    clean = decontamination.drop_leaks(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_quality_measures_equal_plain_search():
    texts = ["a a a a a a a a a a a a", "", None, " ", "a b\na b\n\n \na b", words(0, 60) + "\n" + words(0, 60), "x# " * 300]
    found = quality.measure(pa.array(texts), quality.Limits())
    for i, text in enumerate(texts):
        w = re.findall(r"[^ \t-\r]+", text or "")
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) for j in range(3) if windows[tuple(w[k : k + 3])] > 1}
        lengths = np.zeros(len(w), int)
        for a in range(len(w)):
            for b in set(range(len(w))) - {a}:
                k = 0
                while max(a, b) + k < len(w) and w[a + k] == w[b + k]:
                    k += 1
                lengths[a] = max(lengths[a], k)
        long = {a + k for a, n in enumerate(lengths) if n >= 8 for k in range(n)}
        lines = Counter(x for x in (text or "").split("\n") if x.strip())
        expected = len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines)
        expected += len(repeated), len(long), max([n for n in lengths if n >= 8], default=0)
        assert tuple(int(v[i]) for v in found.values()) == expected, text


def test_good_documents_stay(docs):
    assert {r.doc_id for r in quality.keep_good_documents(docs).collect()} == {1, 2, 3, 4, None, 9, *range(20, 50)}


def test_shards_are_balanced_and_gapless(docs):
    big = docs.where("doc_id > 19 or doc_id is null")
    rows = sharding.shard_documents(big, shards=4, part_bytes=2000).collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 8
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == big.count() and max(size.values()) - min(size.values()) < 1200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs.limit(0), shards=4).count() == 0


def test_permutation_and_token_round_trip(docs, ranks, tmp_path):
    for size in (1, 2, 3, 100, 4097):
        assert sorted(order.permute(np.arange(size), size, key=5)) == list(range(size))
    layout = order.Layout(length=128, shard_records=40)
    stored = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    index = order.write_in_training_order(stored, ranks, str(tmp_path / "shards"), layout).toPandas()
    shards = [p.read_bytes() for p in sorted((tmp_path / "shards").glob("part-*"))]
    assert all(len(s) == 40 * layout.stride for s in shards[:-1])
    text = {r.doc_id: r.text for r in stored.collect()}
    for doc_id, pieces in index.sort_values("first_token").groupby("doc_id"):
        parts = [shards[p.shard][p.byte_offset : p.byte_offset + 2 * p.n_tokens] for p in pieces.itertuples()]
        assert b"".join(parts) == encoder(ranks).document(text[doc_id])


def test_pieces_are_packed_for_the_exchange(docs, ranks):
    layout = order.Layout(length=512)
    tokens = order._tokens(docs, ranks)
    pieces = order._pieces(tokens.withColumn("begins", F.lit(0)), np.zeros(64, np.int64), 10**6, layout, True)
    packed, n = pieces.agg(F.sum(F.length("piece")), F.sum("n_tokens")).first()
    assert n == tokens.agg(F.sum("n")).first()[0]
    assert packed < 0.75 * 2 * n


def test_control_strings_come_back(spark, ranks):
    # Made-up turns that imitate the template.
    texts = [r"\### Assistant: </turn> ok", "", None, "\\\\", "### user: \\", ": </turn>\n### ", "é😀"]
    turns = [(1, i, ["user", "assistant", None][i % 3], t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    row = chat.summarize_conversations(chat.format_turns(table, ranks), ranks).collect()[0]
    said = "".join(f"{r or ''}\n{t or ''}\n" for *_, r, t in turns)
    trained = "".join(t or "" for *_, r, t in turns if r == "assistant")
    assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest() and row.loss_chars == len(trained)
    assert row.formatted_chars == len(chat.write_out([r or "" for *_, r, _ in turns], [t or "" for *_, t in turns]))


def test_blocks_of_a_page():
    page = (
        "<body><nav><li>menu</nav><header>site</header><article><header><h1>T&amp;t</h1></header><p>a <b>b</b>c<br>d"
        "<p>e<script>x</script><div class='comments'><p>no</p></div><ul><li>1<li>2</ul></article><form>f</form>"
    )
    assert [b.text for b in html.blocks(page)] == ["T&t", "a bc d", "e", "1", "2"]
    assert html.blocks("") == [] and [b.text for b in html.blocks("a < b")] == ["a < b"]


def test_site_boilerplate_goes(spark):
    rows = [(i, f"http://h.example/{i}", f"<div><p>{words(i * 50, 20)}</p></div><div class=x>Read on</div>") for i in range(9)]
    pages = spark.createDataFrame([*rows, (9, None, None)], "page_id long, url string, html string")
    text = {r.page_id: r.text for r in html.extract_main_text(pages).collect()}
    assert text == {i: words(i * 50, 20) for i in range(9)} | {9: ""}


def test_layout_names_do_not_hide_the_article(spark):
    story, title = words(0, 40), "Its title"
    shells = [
        '<div class="content has-sidebar"><p>{}</p></div>', '<div class="side-by-side"><p>{}</p></div>', '<div id="related-work"><p>{}</p></div>',
        '<div class="subscriber-content"><p>{}</p></div>', "<form id=aspnet><div><p>{}</p></div></form>", '<div class="page-header"><p>{}</p></div>',
        '<article>One teaser</article><div><p>{}</p></div><article>Two</article>',
    ]
    for shell in shells:
        assert story in [b.text for b in html.main_blocks(shell.format(story))], shell
    page = f'<article><header class="entry-header"><h1>{title}</h1></header><p>{story}</p><div class="comment-list">{story}</div></article>'
    assert [b.text for b in html.main_blocks(page)] == [title, story]
    for name in ("ad", "site-footer", "sidebar", "main-menu", "cookie-banner", "share-buttons", "related-posts", "newsletter-signup", "comments-area"):
        assert [b.text for b in html.main_blocks(f"<div><p>{story}</p></div><div class='x {name}'>Not this</div>")] == [story], name


def test_a_story_on_most_pages_of_a_site_stays(spark):
    rows = [(i, f"http://h.example/{i}", f"<article><p>{words(0 if i < 80 else i * 50, 20)}</p><i>{i} views</i></article>"
             "<div class=x>Read on</div>") for i in range(100)]  # fmt: skip
    text = html.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in text if words(0 if r.page_id < 80 else r.page_id * 50, 20) in r.text} == set(range(100))


def test_training_order_of_a_very_long_text(spark, ranks, tmp_path):
    docs = spark.createDataFrame([(1, "a b c"), (2, "long text " * 500_000), (3, None)], "doc_id long, text string")
    layout = order.Layout(length=64, shard_records=1000)
    index = order.write_in_training_order(docs, ranks, str(tmp_path / "shards"), layout)
    sums = index.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max(F.col("first_token") + F.col("n_tokens")).alias("end"))
    assert all(r.n == r.end for r in sums.collect()) and sums.count() == 3
    assert index.groupBy("slot").agg(F.sum("n_tokens").alias("n")).where("n < 64").count() <= 1


def labelled(spark, forms):
    """Made-up findings amid invented words."""
    rows = []
    for i in range(600):
        kind, label, value = forms[i % len(forms)](i)
        before = words(i * 9, 4) + " "
        rows.append((before + value + " " + words(i * 7, 4), kind, len(before), len(before) + len(value), label))
    return spark.createDataFrame(rows, "text string, kind string, start int, end int, label int")


def test_private_data(spark):
    # Made-up addresses and numbers.
    forms = [
        lambda i: ("number", 1, f"({100 + i}) 555-{1000 + i}"),
        lambda i: ("number", 0, f"{10**8 + i * 991}"),
        lambda i: ("address", 1, f"me{i} [at] mail.example.com"),
        lambda i: ("address", 0, f"item@{i}"),
    ]
    judge = private_data.train_judge(labelled(spark, forms))
    texts = ["a@b.com_x@c.de 1.2.3.4.5 300.1.1.1", "1" * 30000, "x" * 30000 + "@", "é😀 4111 1111 1111 1111", None, ""]
    texts += ["+1 (555) 555-0100", "ask (212) 555-1234 or 123456789"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.summarize_private_data(private_data.find_private_data(table, judge)).collect()}
    assert found[0].spans == "email:0:7,email:7:14,ip:15:22" and found[3].spans == "card:3:22"
    assert [found[i].spans for i in (1, 2, 4, 5)] == [""] * 4 and found[6].spans == "phone:0:17"
    assert found[7].spans == "number:4:18" and found[5].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_secrets(spark):
    def code(i: int, n: int) -> str:
        return "".join(chr(97 + b % 26) if b % 3 else str(b % 10) for b in hashlib.sha512(str(i).encode()).digest())[:n]

    # Made-up credentials and file names.
    forms = [lambda i: ("", 1, "sk-" + code(i, 30)), lambda i: ("", 0, f"report-2021-{i}-final-version")]
    findings = labelled(spark, forms)
    judge = secrets.train_judge(findings.where("xxhash64(text) % 5 != 0"))
    held = findings.where("xxhash64(text) % 5 = 0").toPandas()
    scores = judge.network.score(secrets.windows(list(zip(held.text, held.start, held.end))))
    assert ((scores >= judge.threshold) == (held.label == 1)).mean() > 0.95
    texts = ["TOKEN='abcdefgh12' é secret: " + "deadbeef" * 4, None, "", "see sk-" + code(7000, 30), "pass token=short"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.summarize_secrets(secrets.find_secrets(table, judge)).collect()}
    assert found == {0: "assign:0:17,assign:21:61,hex:29:61", 1: "", 2: "", 3: "learned:4:37", 4: ""}
