"""Personal data in texts: exact formats, plus spans that boosted trees judge by form and context.

Generators propose spans that may overlap, with high recall.  Spans of an exact format are always
reported.  The others are scored by gradient-boosted trees, written out as one SQL expression, and
reported where their probability passes the threshold of their generator.  Everything runs
inside the row of its text, on DataFrame functions only: no rows are exchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches start at the beginning of a run of their characters or where the last match ended, as a
# later start within the run can't succeed either; so long runs take linear time.
_LOCAL, _DIGIT = r"(?:\G|(?<![A-Za-z0-9._%+-]))", r"(?:\G|(?<![0-9]))"
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Exact formats in the order of the report: pattern, and what a match must satisfy.
EXACT = {
    "email": (_LOCAL + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    "ip": (_DIGIT + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
    "card": (
        _DIGIT + r"[0-9]++(?:[\x20-][0-9]++)*+",
        lambda m: _digits(m).rlike(r"^[0-9]{16,19}$") & F.call_function("luhn_check", _digits(m)),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
}
#: Generators of further candidates.
LOOSE = {
    "address": r"[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9A-Za-z.,/-])[(]?[0-9][0-9\x20().-]{6,30}[0-9](?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![0-9A-Za-z])",
}
CUES = r"(?i)(phone|tel|call|fax|mobile|mail|contact|iban|account|ssn|passport|social|card)\W*(\w+\W+)?$"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (kind, start, end, found): leftmost matches that don't overlap, in characters."""
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,found:string>>)")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pieces = F.zip_with(
        matches, F.slice(between, 1, F.size(matches)), lambda m, g: F.struct(m.alias("found"), g.alias("gap"))
    )
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda d: d["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def exact_spans(text: Column) -> Column:
    """Spans of all exact formats, by format and start."""

    def of(kind: str) -> Column:
        pattern, valid = EXACT[kind]
        return F.filter(find_spans(text, pattern, kind), lambda s: valid(s["found"]))

    return F.concat(*map(of, EXACT))


def form_and_context(text: Column, kind: Column, start: Column, end: Column) -> dict[str, Column]:
    """What the trees see of a candidate."""
    found = F.substring(text, start + 1, end - start)
    from_ = F.greatest(start - 24, F.lit(0))
    before = F.substring(text, from_ + 1, start - from_)
    digits = _digits(found)
    form = F.regexp_replace(F.regexp_replace(found, "[0-9]+", "9"), "[A-Za-z]+", "a")
    flags = {
        "loose_address": kind == "address",
        "loose_account": kind == "account",
        "bracket": found.rlike(r"^\([0-9]{2,5}\)"),
        "at_word": found.rlike(r"[\[(]at[\])]"),
        "dot_end": found.rlike(r"\.[A-Za-z]{2,}$"),
        "date": found.rlike(r"(^|[^0-9])(19|20)[0-9]{2}[-. ][01][0-9]([^0-9]|$)"),
        "triple": found.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        "phone_groups": found.rlike(r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$"),
        "luhn": F.coalesce(F.call_function("luhn_check", digits), F.lit(False)),
        "cue": before.rlike(CUES),
    }
    counts = {
        "length": end - start,
        "digits": F.length(digits),
        "groups": F.length(F.regexp_replace(form, "[^9]", "")),
        "spaces": F.length(F.regexp_replace(found, r"[^\x20]", "")),
        "dots": F.length(F.regexp_replace(found, "[^.]", "")),
        "hyphens": F.length(F.regexp_replace(found, "[^-]", "")),
    }
    return {k: v.cast("double") for k, v in (flags | counts).items()}


def _tree(node: object, features: list[Column]) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = features[split.featureIndex()] <= F.lit(float(split.threshold()))
    return F.when(goes_left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanJudge:
    """Boosted trees over candidates, with a threshold per generator."""

    def __init__(self, model: GBTClassificationModel, names: list[str], thresholds: dict[str, float]) -> None:
        self.model, self.names, self.thresholds = model, names, thresholds

    def probability(self, features: dict[str, Column]) -> Column:
        """The model as one expression."""
        columns = [features[n] for n in self.names]
        trees = [_tree(t.rootNode(), columns) * F.lit(w) for t, w in zip(self.model._call_java("trees"), self.model.treeWeights, strict=True)]
        return 1 / (1 + F.exp(-2 * reduce(lambda a, b: a + b, trees)))

    def accepts(self, text: Column, span: Column) -> Column:
        limit = reduce(
            lambda rest, k: F.when(span["kind"] == k, F.lit(self.thresholds[k])).otherwise(rest), LOOSE, F.lit(1.0)
        )
        return self.probability(form_and_context(text, span["kind"], span["start"], span["end"])) >= limit


def train_judge(findings: DataFrame, precision: float = 0.98, sample: int = 6000) -> SpanJudge:
    """Fit the judge on labelled findings: text, kind (a generator), start, end, label (0 or 1).

    At most ``sample`` findings are used, picked by hash.  A quarter is held out: each generator's
    threshold is the lowest probability from which on at least ``precision`` of its held-out
    findings are right; a generator for which there is none reports nothing.
    """
    features = form_and_context(F.col("text"), F.col("kind"), F.col("start"), F.col("end"))
    draw = F.xxhash64("text", "start", "end")
    rows = findings.dropna().orderBy(draw).limit(sample)
    rows = rows.select("kind", F.col("label").cast("double"), (F.pmod(draw, F.lit(4)) == 0).alias("held"), F.struct(*[v.alias(k) for k, v in features.items()]).alias("f"))
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows.select("kind", "label", "held", "f.*"))
    rows = rows.select("kind", "label", "held", "features").coalesce(1).cache()
    model = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=5).fit(rows.where("not held"))
    probability = vector_to_array("probability")[1].alias("p")
    held = model.transform(rows.where("held")).select("kind", "label", probability).toPandas()
    rows.unpersist()
    thresholds = {}
    for kind in LOOSE:
        part = held[held["kind"] == kind].sort_values("p", ascending=False)
        share = part["label"].expanding().mean()[~part["p"].duplicated(keep="last")]
        good = part["p"][share.index[share >= precision]]
        thresholds[kind] = float(max(good.min(), 0.5)) - 1e-9 if len(good) else 2.0
    return SpanJudge(model, list(features), thresholds)


def find_private_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """doc_id and ``spans``, an array of (kind, start, end, found) per row of docs.

    Exact formats come first, by format and start, then accepted candidates that touch none of
    them.  Ends are exclusive; positions count characters.  Null and empty texts have no spans.
    Repeated rows and other columns change nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # All that is looked for has a digit or an address sign.
    some = text.rlike(r"[0-9@]|[\[(]at[\])]")
    none = find_spans(F.lit(""), "x", "x")
    rows = docs.select("doc_id", text.alias("text"), F.when(some, exact_spans(text)).otherwise(none).alias("exact"))

    def new(span: Column) -> Column:
        apart = F.forall("exact", lambda e: (e["end"] <= span["start"]) | (e["start"] >= span["end"]))
        return apart & judge.accepts(F.col("text"), span)

    loose = F.concat(*[F.filter(find_spans(F.col("text"), p, k), new) for k, p in LOOSE.items()])
    return rows.select("doc_id", "exact", F.when(some, loose).otherwise(none).alias("loose")).select(
        "doc_id", F.concat("exact", "loose").alias("spans")
    )


def summarize_private_data(found: DataFrame) -> DataFrame:
    """Counts and a digest of the exact formats, and all spans as text."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    exact = F.filter("spans", lambda s: s["kind"].isin(*EXACT))
    return found.select(
        "doc_id", *map(count, EXACT), F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
