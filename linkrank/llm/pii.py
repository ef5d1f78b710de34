"""Find and redact personal data with built-in SQL functions only.

Strict patterns find emails, IP addresses, card numbers and phone numbers. Wider
generators propose further, overlapping spans that the strict patterns miss,
such as an address written with ``(at)`` or a phone number without its plus. A
small set of boosted trees, fitted on how the confirmed spans of the same texts
look and what surrounds them, scores each proposal; the threshold of each kind
is set on texts kept back from the trees.

No strict pattern confirms a variant, however common it is. So a well-formed address
with signs spelled out is no counterexample, and each confirmed address also serves
as its own spelled-out variant. Numbers give no such sign; their threshold allows for
the share of unconfirmed numbers among those that look like confirmed ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:int,start:int,end:int>>"
PROPOSALS = "array<struct<address:boolean,start:int,end:int,value:string,features:array<int>>>"

#: What each kind looks like. A match may start where the last one ended or where no character of
#: its kind comes before, which finds the same spans as trying every place but takes linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Wider patterns: any number with separators, and anything like an address, its signs perhaps spelled out.
NUMBERS = r"[0-9](?:[\x20()./-]{0,3}[0-9])++"
ADDRESSES = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++"
    r"(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+"
)

#: Long texts are worked through in pieces of about so many characters.
PIECE = 1024
#: Where a text may be cut without cutting a match of any pattern: after a sign that none of them
#: takes, or between two words.
CUT = r"[^A-Za-z0-9._%+@()\[\]/\x20-]|[A-Za-z0-9]\x20(?=[A-Za-z])"
#: Long lists of addresses or decimals have no such place. They may be cut at a space between two dotted
#: numbers, far enough inside the list that each side has more digits than any card or phone.
LIST = r"(?:[0-9]{1,7}+[./\x20]){20}[0-9]{1,7}+[./][0-9]{1,7}+\x20(?=[0-9]{1,7}+[./](?:[0-9]{1,7}+[./\x20]){20})"

#: How many numbers describe a proposal, and which of them tells of a bracket.
FEATURES, BRACKET = 7, 4
#: The share of pieces, one in so many, on which thresholds are set.
KEPT_BACK = 4
#: Among numbers that look like a kind, at least this share is confirmed; else its strict pattern says too little.
LEAST_CONFIRMED = 2 / 3

#: A part of an IP address, at most 255.
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def pieces(text: Column) -> Column:
    """The text as an array of pieces in which all patterns match as in the whole.

    Work on a piece may take quadratic time in its matches; on the whole it then stays linear."""
    cut = F.regexp_extract_all(text, F.lit(rf"(?s).{{{PIECE}}}.*?(?:{CUT}|{LIST})|.+"), F.lit(0))
    return F.when(F.length(text) > PIECE, cut).otherwise(F.array(text))


def found(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``start, end, value, before, after``.

    Places count code points, the end exclusive; ``before`` and ``after`` tell
    whether a letter or digit touches the match."""
    parts = F.struct(F.split(text, pattern).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:boolean,after:boolean>>")

    def extended(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["before"])
        end = start + F.length(match["value"])
        touches = [F.coalesce(c, F.lit(False)) for c in (match["before"].rlike(r"[A-Za-z0-9]\z"), match["after"].rlike(r"\A[A-Za-z0-9]"))]
        span = [start.alias("start"), end.alias("end"), match["value"].alias("value"), touches[0].alias("before"), touches[1].alias("after")]
        return F.struct(end.alias("at"), F.array_append(done["spans"], F.struct(*span)).alias("spans"))

    def placed(part: Column) -> Column:
        gap = lambda i: F.get(part["gaps"], i)
        matches = F.transform(part["values"], lambda v, i: F.struct(v.alias("value"), gap(i).alias("before"), gap(i + 1).alias("after")))
        return F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), extended, lambda done: done["spans"])

    return let(parts, placed)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """Whether a value of the kind's pattern also passes the kind's own check."""
    count = F.length(digits(value))
    if kind == "email":  # a domain of two labels at least
        return value.rlike(r"(?:@|at[)\]]).*(?:\.|dot[)\]])")
    if kind == "ip":
        return value.rlike(rf"\A{OCTET}(?:\.{OCTET}){{3}}\z")
    if kind == "card":
        return F.when(count.between(16, 19), F.call_function("luhn_check", digits(value))).otherwise(False)
    return count.between(8, 15)


def may_hold(text: Column, kind: str) -> Column:
    """A quick look that spares most texts the patterns of a kind."""
    return text.rlike(r"@|[(\[]at[)\]]") if kind == "email" else text.rlike("[0-9]")


def confirmed_spans(text: Column) -> Column:
    """``array<struct<kind, start, end>>`` of the strict patterns, by kind and place; ``kind`` is its number."""
    spans = []
    for number, kind in enumerate(KINDS):
        kept = F.filter(found(text, PATTERNS[kind]), lambda s: passes(kind, s["value"]))
        own = F.transform(kept, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        spans.append(F.when(may_hold(text, kind), own.cast(SPANS)).otherwise(F.array().cast(SPANS)))
    return F.concat(*spans)


def features(span: Column, address: bool) -> Column:
    """Format and context of a proposal as small numbers. What decides a kind's own check is left out."""
    value = span["value"]
    if address:
        runs = F.split(F.regexp_replace(value, r"\A.*?(?:@|[(\[]at[)\]])\x20?", ""), r"\.|\x20?[(\[]dot[)\]]\x20?")
        sizes = [F.length(F.regexp_extract(value, r"\A[^@(\[]*", 0))]
    else:
        runs = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
        sizes = [F.length(digits(value))]
    sizes += [F.size(runs), F.length(F.get(runs, F.lit(0))), F.length(F.element_at(runs, -1))]
    capped = [F.least(size, F.lit(most)) for size, most in zip(sizes, (20, 6, 5, 5), strict=True)]
    return F.array(*capped, value.contains("(").cast("int"), span["before"].cast("int"), span["after"].cast("int"))


def proposals(text: Column) -> Column:
    """``array<struct<address, start, end, value, features>>`` of the wide patterns."""
    parts = []
    for address, pattern, kind in ((True, ADDRESSES, "email"), (False, NUMBERS, "phone")):
        own = F.transform(
            found(text, pattern),
            lambda s: F.struct(
                F.lit(address).alias("address"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), features(s, address).alias("features")
            ),
        )
        parts.append(F.when(may_hold(text, kind), own.cast(PROPOSALS)).otherwise(F.array().cast(PROPOSALS)))
    return F.concat(*parts)


@dataclass
class Trees:
    """Boosted trees of two levels and the score from which on a proposal counts."""

    trees: list[tuple]
    threshold: float

    def score(self, values: Column) -> Column:
        def branch(node: tuple | float) -> Column:
            if not isinstance(node, tuple):
                return F.lit(float(node))
            feature, limit, low, high = node
            return F.when(values[feature] <= limit, branch(low)).otherwise(branch(high))

        return reduce(lambda a, b: a + b, [branch(tree) for tree in self.trees], F.lit(0.0))


def grow(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, levels: int) -> tuple | float:
    """The tree that lowers the log loss most, greedily; leaves hold shrunken Newton steps."""
    best, split = slope.sum() ** 2 / (curve.sum() + 1) + 1e-6, None
    for feature in range(x.shape[1]) if levels else ():
        for limit in np.unique(x[:, feature])[:-1]:
            low = x[:, feature] <= limit
            gain = sum(slope[side].sum() ** 2 / (curve[side].sum() + 1) for side in (low, ~low))
            if gain > best:
                best, split = gain, (feature, int(limit), low)
    if split is None:
        return 0.5 * slope.sum() / (curve.sum() + 1)
    feature, limit, low = split
    return feature, limit, grow(x[low], slope[low], curve[low], levels - 1), grow(x[~low], slope[~low], curve[~low], levels - 1)


def predict(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), float(tree))
    feature, limit, low, high = tree
    return np.where(x[:, feature] <= limit, predict(low, x), predict(high, x))


def boost(x: np.ndarray, count: np.ndarray, hits: np.ndarray, rounds: int = 12) -> list[tuple]:
    """Trees fitted on feature patterns seen ``count`` times, ``hits`` of them confirmed."""
    score, trees = np.zeros(len(x)), []
    for _ in range(rounds if hits.sum() else 0):
        rate = 1 / (1 + np.exp(-score))
        trees.append(grow(x, hits - count * rate, count * rate * (1 - rate), 2))
        score += predict(trees[-1], x)
    return trees


def threshold(trees: list[tuple], x: np.ndarray, count: np.ndarray, hits: np.ndarray, precision: float) -> float:
    """The lowest score at and above which ``precision`` of the proposals count as personal data.

    If confirmed spans are a fair sample of a kind, the mean rate at which their likes are confirmed is
    the share of the kind that its strict pattern finds, and unconfirmed proposals are expected up to
    that share. Without a fitting score nothing counts."""
    if not trees or not hits.sum():
        return math.inf
    score = sum(predict(tree, x) for tree in trees)
    share = max((hits / (1 + np.exp(-score))).sum() / hits.sum(), LEAST_CONFIRMED)
    levels = [s for s in np.unique(score) if hits[score >= s].sum() >= precision * share * count[score >= s].sum()]
    return min(levels) - 1e-9 if levels else math.inf


def train(docs: DataFrame, text: str = "text", precision: float = 0.95) -> dict[str, Trees]:
    """Trees for each kind, fitted on all proposals in ``docs``.

    Spark counts how often each pattern of features occurs and is confirmed as
    each kind. Features are capped, so the table of patterns that reaches the
    driver has a bounded number of rows whatever the input."""

    def labelled(confirmed: Column) -> Column:
        def hit(p: Column, number: int) -> Column:
            same = F.exists(confirmed, lambda s: (s["kind"] == number) & (s["end"] == p["end"]) & (p["start"] - s["start"]).between(0, 1))
            return same.cast("int").alias(KINDS[number])

        marks = lambda p: F.struct(p["address"].alias("address"), p["features"].alias("features"), *[hit(p, n) for n in range(len(KINDS))])
        telling = lambda p: ~p["address"] | p["value"].rlike(r"\A[^\x20(\[]*\z") | ~passes("email", p["value"])
        return F.transform(F.filter(proposals(F.col("piece")), telling), marks)

    parts = docs.select(F.explode(pieces(F.coalesce(F.col(text), F.lit("")))).alias("piece"))
    kept_back = (F.pmod(F.xxhash64("piece"), F.lit(KEPT_BACK)) == 0).alias("kept_back")
    rows = parts.select(kept_back, F.explode(let(confirmed_spans(F.col("piece")), labelled)).alias("p"))  # labelled first: once a piece, not once a row
    hits = [F.sum(f"p.{kind}").alias(kind) for kind in KINDS]
    seen = rows.groupBy("kept_back", "p.address", "p.features").agg(F.count(F.lit(1)).alias("count"), *hits).orderBy("kept_back", "address", "features").collect()
    models = {}
    for kind in KINDS:
        fitted, calibrated = [patterns([r for r in seen if r["kept_back"] == part], kind) for part in (False, True)]
        trees = boost(*fitted)
        models[kind] = Trees(trees, threshold(trees, *calibrated, precision))
    return models


def patterns(seen: list[Row], kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, counts and confirmed counts of the proposals that may be of a kind; addresses also with their signs spelled out."""
    own = [r for r in seen if r["address"] == (kind == "email")]
    x = np.array([r["features"] for r in own], int).reshape(-1, FEATURES)
    count, hits = np.array([r["count"] for r in own], float), np.array([r[kind] for r in own], float)
    if kind != "email":
        return x, count, hits
    spelled = x.copy()
    spelled[:, BRACKET] = 1
    return np.concatenate([x, spelled]), np.concatenate([count, count]), np.concatenate([hits, hits])


def found_in_piece(piece: Column, models: dict[str, Trees]) -> Column:
    """``struct<confirmed, personal>`` of one of a text's ``pieces``, places counted from its start."""

    def chosen(own: Column, kind: str, number: int) -> Column:
        def counts(p: Column) -> Column:
            free = ~F.exists(own["confirmed"], lambda s: (s["start"] < p["end"]) & (p["start"] < s["end"]))
            check = passes(kind, p["value"] if kind != "ip" else F.regexp_replace(p["value"], r"\x20", ""))
            return (p["address"] == (kind == "email")) & free & check & (models[kind].score(p["features"]) >= models[kind].threshold)

        spans = F.transform(F.filter(own["proposals"], counts), lambda p: F.struct(F.lit(number).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
        return spans.cast(SPANS)

    def both(own: Column) -> Column:
        learned = [chosen(own, kind, number) for number, kind in enumerate(KINDS) if math.isfinite(models[kind].threshold)]
        return F.struct(own["confirmed"].alias("confirmed"), F.concat(own["confirmed"], *learned).alias("personal"))

    return let(F.struct(confirmed_spans(piece).alias("confirmed"), proposals(piece).alias("proposals")), both)


def with_personal_data(docs: DataFrame, models: dict[str, Trees], text: str = "text") -> DataFrame:
    """``docs`` with ``confirmed`` and ``personal``: arrays of ``kind, start, end``, by kind and place.

    Columns of these names are replaced.

    ``personal`` holds the confirmed spans and the proposals that overlap none
    of them, pass the kind's own check and reach the kind's score. Places count
    code points, the end exclusive, over the whole text. A null or empty text
    has none."""
    names = ("confirmed", "personal")

    def joined(done: Column, part: Column) -> Column:
        def moved(s: Column) -> Column:
            return F.struct(s["kind"].alias("kind"), (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"))

        spans = [F.array_append(done[name], F.transform(part["own"][name], moved)).alias(name) for name in names]
        return F.struct((done["at"] + part["length"]).alias("at"), *spans)

    value = F.coalesce(F.col(text), F.lit(""))
    parts = F.transform(pieces(value), lambda p: F.struct(F.length(p).alias("length"), found_in_piece(p, models).alias("own")))
    start = F.struct(F.lit(0).alias("at"), *[F.array().cast(f"array<{SPANS}>").alias(name) for name in names])
    whole = F.aggregate(parts, start, joined, lambda done: F.struct(*[F.array_sort(F.flatten(done[name])).alias(name) for name in names]))
    marked = docs.withColumn("_found", whole)
    return marked.withColumns({name: F.col("_found")[name] for name in names}).drop("_found")


def without_personal_data(text: Column, models: dict[str, Trees]) -> Column:
    """The whole text with all personal data found in it replaced by its kind; null stays null."""
    parts = F.transform(pieces(text), lambda p: let(found_in_piece(p, models)["personal"], lambda spans: redacted(p, spans)))
    return F.when(text.isNotNull(), F.array_join(parts, ""))


def redacted(text: Column, spans: Column) -> Column:
    """A short text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def replaced(done: Column, span: Column) -> Column:
        more = F.array_append(F.array_append(done["parts"], F.substring(text, done["at"] + 1, span["start"] - done["at"])), F.get(names, span["kind"]))
        parts = F.when(span["start"] >= done["at"], more).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, replaced, rest)).otherwise(text)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
