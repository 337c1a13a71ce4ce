"""Personal data in texts: certain patterns, and candidates judged by boosted trees.

E-mail addresses, IP addresses, card and phone numbers that pass their own
checks are always found.  Beside them, wide patterns propose further spans,
which may overlap.  Gradient-boosted trees judge each proposal by its format
and by the text around it.  They learn from the proposals of a bounded
sample, where the checks tell which ones are personal data, and the lowest
probability that keeps the wanted precision on the rest of the sample
becomes the threshold.

The trees are applied as column expressions.  So one pass over the texts
finds all spans, with no shuffle and no code outside the engine.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import SAMPLE_PARTS, bounded_sample, read

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Stretches that hold every match of the patterns: of number characters, and of address characters around an @.
NUMBERS = r"\(?[+0-9][ ().+0-9-]{5,}"
ADDRESSES = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9._%+@-]*+"
#: What may be personal data though the patterns above do not accept it.
PROPOSALS = {
    "email": r"[^\s@<>()\[\],;:]+@[^\s@<>()\[\],;:]+",
    "ip": r"[0-9]{1,3}(?:[. -][0-9]{1,3}){3}",
    "card": r"[0-9](?:[ .-]?[0-9]){11,18}",
    "phone": r"\(?[0-9][ ().0-9-]{7,18}[0-9]",
}
#: How data of a kind is written elsewhere: (pattern, replacement) pairs, applied in turn.
REWRITTEN = {
    "email": [[(r"@([^.]+)\..*", "@$1")]],
    "ip": [[(r"\.", "-")], [(r"\.", " ")]],
    "card": [[("[^0-9]", ""), ("([0-9]{4})(?=[0-9])", f"$1{mark}")] for mark in (".", " - ")],
    "phone": [
        [(r"^\+", "")], [(r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", "")], [(r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", ""), ("[()]", ""), ("[ .-]+", "-")],
        [(r"^\+[0-9]{1,3}[ .-]?(?=[(0-9])", ""), ("[()]", ""), ("[ .-]+", ".")], [(r"^\+", ""), ("[() .-]+", " ")],
    ],
}
#: What the digits of any kind can spell that is not personal: dates, times, amounts and bare numbers.
IMPERSONAL = [
    [("[^0-9]", ""), ("^..([0-9])([0-9])([0-9]).*", "20$1$2-0$3-1$1")], [("[^0-9]", ""), ("^..([0-9])([0-9])([0-9]).*", "1$1.0$2.201$3")],
    [("[^0-9]", ""), ("^..([0-9])([0-9])([0-9]).*", "20$1$2-0$3-1$1 1$2")], [("[^0-9]", ""), ("^([0-9]{9}).*", "$1"), ("([0-9]{3})(?=[0-9])", "$1 ")],
    [("[^0-9]", ""), ("^([0-9]{10}).*", "$1"), ("([0-9])([0-9]{3})([0-9]{3})([0-9]{3})", "$1.$2.$3.$4")], [("[^0-9]", ""), ("^([0-9]{10}).*", "$1")],
]
#: Characters kept on each side of a rewritten span.
AROUND = 20
FEATURES = ("kind", "length", "digits", "separators", "groups", "first_group", "last_group", "dots", "before", "after", "letters_before")


@dataclass
class SpanModel:
    """Boosted trees as (feature, threshold, left, right) or a leaf value, with their weights."""

    trees: list = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    threshold: float = 1.1


def located(text: Column, pattern: str) -> Column:
    """(start, text) of all matches, leftmost first; starts count characters from 0."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), lambda g: F.length(g))
    empty = F.array().cast("array<struct<start:int,text:string>>")
    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.struct(f.alias("text"), g.alias("gap")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        span = F.struct(start.alias("start"), pair["text"].alias("text"))
        return F.struct((start + F.length(pair["text"])).alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("out")), step, lambda s: s["out"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a correct check digit."""
    places = F.array_remove(F.split(F.reverse(number), ""), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


def accepted(kind: str, text: Column) -> Column:
    """Whether a match of the kind's pattern passes the kind's own check."""
    count = F.length(digits(text))
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.when(count.between(13, 19), passes_luhn(digits(text))).otherwise(False)
    if kind == "phone":
        return count.between(9, 15)
    return F.lit(True)


def spans_within(stretches: Column, kind: str, patterns: dict[str, str], check: bool) -> Column:
    """All (kind, start, end, text) spans of one kind inside located stretches of a text."""

    def within(stretch: Column) -> Column:
        found = located(stretch["text"], patterns[kind])
        if check:
            found = F.filter(found, lambda m: accepted(kind, m["text"]))
        return F.transform(found, lambda m: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (stretch["start"] + m["start"]).alias("start"),
            (stretch["start"] + m["start"] + F.length(m["text"])).alias("end"), m["text"].alias("text"),
        ))

    return F.flatten(F.transform(stretches, within))


def with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Each row as ``document``, its text as ``body`` (null as empty), and its ``certain`` and ``proposed`` spans.

    Proposals that touch a certain span are left out.  Every span lies within
    one stretch of the text, so only spans of the same stretch are compared.
    """
    nothing = F.array().cast("array<struct<start:int,text:string>>")
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    rows = rows.withColumns({
        "numbers": F.when(F.col("body").rlike("[0-9]"), located(F.col("body"), NUMBERS)).otherwise(nothing),
        "addresses": F.when(F.contains("body", F.lit("@")), located(F.col("body"), ADDRESSES)).otherwise(nothing),
    })

    def both(stretch: Column, kinds: tuple[str, ...]) -> Column:
        of = lambda patterns, check: F.concat(*[spans_within(F.array(stretch), k, patterns, check) for k in kinds])
        return F.struct(of(PATTERNS, True).alias("certain"), of(PROPOSALS, False).alias("proposed"))

    found = F.concat(F.transform("addresses", lambda s: both(s, KINDS[:1])), F.transform("numbers", lambda s: both(s, KINDS[1:])))
    free = lambda f: F.filter(f["proposed"], lambda p: ~F.exists(f["certain"], lambda c: overlaps(c, p)))
    return rows.select("document", "body", found.alias("found")).select(
        "document", "body", F.flatten("found.certain").alias("certain"), F.flatten(F.transform("found", free)).alias("proposed"),
    )


def features(span: Column, text: Column) -> dict[str, Column]:
    """Format of a span and kind of the characters around it, as numbers."""
    inner = span["text"]
    before, after = F.substring(text, span["start"], 1), F.substring(text, span["end"] + 1, 1)
    kind_of = lambda c: F.when(c.rlike(r"\p{L}"), 2).when(c.rlike("[0-9]"), 3).when(c.rlike(r"\S"), 1).otherwise(0)
    lead = F.when(span["start"] > 12, F.substring(text, span["start"] - 12, 12)).otherwise(F.substring(text, F.lit(1), span["start"]))
    values = (
        span["kind"], F.length(inner), F.length(digits(inner)), F.length(F.regexp_replace(inner, "[A-Za-z0-9]", "")),
        F.size(F.split(inner, "[^0-9]+")), F.length(F.regexp_extract(inner, "[0-9]+", 0)), F.length(F.regexp_extract(inner, "[0-9]*$", 0)),
        F.length(F.regexp_replace(inner, r"[^.]", "")), kind_of(before), kind_of(after), F.length(F.regexp_replace(lead, r"[^\p{L}]", "")),
    )
    return {name: value.cast("double") for name, value in zip(FEATURES, values)}


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def parse_trees(description: str) -> list:
    """The nested (feature, threshold, left, right) form of boosted trees from their printed form."""
    lines = [line.strip() for line in description.splitlines() if re.match(r"\s*(If|Else|Predict|Tree)", line)]
    at = 0

    def node():
        nonlocal at
        line = lines[at]
        at += 1
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        left = node()
        at += 1
        return int(feature), float(limit), left, node()

    trees = []
    while at < len(lines):
        at += 1
        trees.append(node())
    return trees


def probability(model: SpanModel, span: Column, text: Column) -> Column:
    """The trees' probability that a proposed span is personal data."""
    values = list(features(span, text).values())

    def value(node) -> Column:
        if isinstance(node, float):
            return F.lit(node)
        feature, limit, left, right = node
        return F.when(values[feature] <= limit, value(left)).otherwise(value(right))

    margin = sum((value(tree) * weight for tree, weight in zip(model.trees, model.weights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def examples(rows: DataFrame) -> DataFrame:
    """Labelled (key, label, span, body) rows from the spans of a sample."""

    def variants(span: Column) -> Column:
        made = []
        for kind, name in enumerate(KINDS):
            for label, rules in [(1, r) for r in REWRITTEN[name]] + [(0, r) for r in IMPERSONAL if name != "email"]:
                text = span["text"]
                for pattern, replacement in rules:
                    text = F.regexp_replace(text, pattern, replacement)
                judged = kind if label else KINDS.index("phone")
                fits = (span["kind"] == kind) & text.rlike(f"^(?:{PROPOSALS[KINDS[judged]]})$") & ~text.rlike(f"^(?:{PATTERNS[name]})$" if name != "card" else "^[0-9 -]*$" if label else "^$")
                made.append(F.when(fits, F.struct(F.lit(label).alias("label"), F.lit(judged).alias("kind"), text.alias("text"))))
        return F.filter(F.array(*made), lambda m: m.isNotNull())

    body, span = F.col("body"), F.col("span")
    left = F.substring(body, F.greatest(span["start"] - AROUND, F.lit(0)) + 1, F.least(span["start"], F.lit(AROUND)))
    rewritten = rows.select("document.key", "body", F.explode("certain").alias("span")).select(
        "key", left.alias("left"), F.substring(body, span["end"] + 1, F.lit(AROUND)).alias("right"), F.explode(variants(span)).alias("made"),
    )
    start = F.length("left")
    rewritten = rewritten.select("key", F.col("made.label").alias("label"), F.struct(
        F.col("made.kind").alias("kind"), start.alias("start"), (start + F.length("made.text")).alias("end"), F.col("made.text").alias("text"),
    ).alias("span"), F.concat("left", "made.text", "right").alias("body"))
    return rewritten.unionByName(rows.select("document.key", F.lit(0).alias("label"), F.explode("proposed").alias("span"), "body"))


def fit(
    docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = 20_000, sample_chars: int = 20_000,
    trees: int = 12, depth: int = 4, precision: float = 0.95,
) -> SpanModel:
    """Trees learned from about ``sample_rows`` texts of at most ``sample_chars`` characters.

    Without personal data in the sample, or without a threshold that keeps
    the precision, the model selects nothing beyond the certain spans.
    """
    usable = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]") & (F.length("text") <= sample_chars))
    rows = examples(with_spans(bounded_sample(usable, "key", sample_rows), "text"))
    rows = rows.select("key", F.col("label").cast("double"), *[v.alias(n) for n, v in features(F.col("span"), F.col("body")).items()])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("key", "label", "features").repartition(SAMPLE_PARTS).persist()
    held = F.pmod(F.xxhash64("key", F.lit("threshold")), F.lit(3)) == 0
    if len(rows.where(~held).select("label").distinct().take(2)) < 2:
        rows.unpersist()
        return SpanModel()
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(rows.where(~held))
    judged = fitted.transform(rows.where(held)).select("label", F.round(vector_to_array("probability")[1], 2).alias("p"))
    counts = sorted(((r["p"], r["n"], r["good"]) for r in judged.groupBy("p").agg(F.count("*").alias("n"), F.sum("label").alias("good")).collect()), reverse=True)
    rows.unpersist()
    threshold, n, good = 1.1, 0, 0.0
    for p, more, right in counts:
        n, good = n + more, good + right
        if good >= precision * n:
            threshold = p - 0.005
    return SpanModel(parse_trees(fitted.toDebugString), list(fitted.treeWeights), threshold)


def find(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Each row as ``document``, with its ``certain`` spans and all selected ``spans`` in order of kind, then start.

    A null or empty text has none.
    """
    extra = F.slice("proposed", 1, 0)
    if model.trees:
        extra = F.filter("proposed", lambda p: probability(model, p, F.col("body")) >= model.threshold)
    return with_spans(docs, text).select("document", F.array_sort("certain").alias("certain"), F.array_sort(F.concat("certain", extra)).alias("spans"))


def listing(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """The same rows and columns with every selected span replaced by its kind in brackets; null texts stay null.

    Spans that overlap are replaced together, by the kind of the first.
    """
    rows, body = find(docs, model, text), F.col("document")[text]
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def step(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(body, state["at"] + 1, span["start"] - state["at"]), F.get(names, span["kind"]))
        return F.when(span["start"] >= state["at"], F.struct(
            span["end"].alias("at"), F.concat(state["out"], F.array(piece)).alias("out"),
        )).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    end = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(body, s["at"] + 1, F.length(body)))
    clean = F.when(F.size("spans") == 0, body).otherwise(F.aggregate(by_start, start, step, end))
    return rows.select(*[(clean if name == text else F.col("document")[name]).alias(name) for name in docs.columns])


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    found = find(docs, fit(docs)).select("document.doc_id", "certain", "spans")
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listing(F.col("certain")), 256).alias("base_sha256"), listing(F.col("spans")).alias("spans"))
