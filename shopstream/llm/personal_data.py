"""Personal data in texts: exact rules, and boosted trees over looser candidates.

Loose patterns propose spans, several to a place at times. Boosted trees judge them by format and by the words
before them. They learn from spans that the exact rules confirm, without seeing what those rules check, and from those
that the text itself announces: a number right after "call", an address spelt with (at) and (dot). Each kind takes the
lowest threshold that is precise enough on candidates left out of the training.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.texts import chunks, map_texts
from shopstream.operators.running import Prefix, running

KINDS = ("email", "ip", "card", "phone")
#: The share of right candidates that a threshold needs.
PRECISION = 0.98
#: Scores are told apart to one part in so many, which bounds the number of possible thresholds.
STEPS = 1000
TREES, DEPTH = 12, 3
SPANS = "spans array<struct<kind:int,start:int,end:int,base:boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().,/-]{0,3}[0-9])++(?![A-Za-z])")
_LOOSE_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++ ?(?:@|[(\[]at[)\]]) ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)++")
#: Words that announce personal data.
_CUES = re.compile(r"\b(?:tel|phone|call|mobile|fax|e-?mail|mail|contact|card|visa|credit|ip|host|address)\b", re.I)
#: What right before a span names its kind, by kind.
_ANNOUNCED = tuple(re.compile(rf"\b(?:{words})(?: (?:is|no|nr|number|at))?[.:]? ?$", re.I) for words in (
    "e-?mail|contact", "ip|ip address|host", "card|visa|mastercard|credit card", "tel|telephone|phone|call|mobile|fax"))
_SPELT = re.compile(r"[(\[](?:at|dot)[)\]]")


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in digits[::-1]]
    return (sum(values[0::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def exact_spans(text: str) -> list[Span]:
    """Email and IP addresses, card and phone numbers by exact rules, by kind and then position."""
    out, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            out.append(Span(0, start, found.end()))
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)
    out += [Span(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(Span(2, *m.span()))
    out += [Span(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def candidates(text: str) -> list[Span]:
    """Spans that might be personal data; one place may be proposed as several kinds."""
    out = [Span(0, *m.span()) for m in _LOOSE_EMAIL.finditer(text)] if "@" in text or "at)" in text or "at]" in text else []
    for m in _LOOSE_NUMBER.finditer(text):
        digits = sum(c.isdigit() for c in m[0][:60])
        if m[0].count(".") == 3:
            out.append(Span(1, *m.span()))
        if 13 <= digits <= 19:
            out.append(Span(2, *m.span()))
        if 7 <= digits <= 15:
            out.append(Span(3, *m.span()))
    return out


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate, but not what the exact rules test last: check digits, ranges and the plus sign."""
    body, before = text[span.start:span.end], text[max(0, span.start - 40):span.start]
    groups = re.split(r"[^0-9A-Za-z]+", body.strip("+("))
    return [float(span.kind), float(len(body)), float(sum(c.isdigit() for c in body)), float(len(groups)), float(max(map(len, groups))),
            float(min(map(len, groups))), float(body.count(".")), float(body.count("-")), float(body.count(" ")), float("@" in body),
            float("(" in body), float(bool(_CUES.search(before))), float(before[-1:].isspace() or not before),
            float(not text[span.end:span.end + 1].isalnum())]


def announced(text: str, span: Span) -> bool:
    """Whether the text says itself that a candidate is personal data of its kind."""
    return bool(_ANNOUNCED[span.kind].search(text[max(0, span.start - 40):span.start]) or
                span.kind == 0 and _SPELT.search(text, span.start, span.end))


def _by_kind(spans: list[Span]) -> list[list[tuple[int, int]]]:
    return [[(s.start, s.end) for s in spans if s.kind == kind] for kind in range(len(KINDS))]


def _touches(apart: list[tuple[int, int]], span: Span) -> bool:
    """Whether a span overlaps one of (start, end), which are sorted and don't overlap each other."""
    at = bisect_left(apart, (span.end,)) - 1
    return at >= 0 and apart[at][1] > span.start


class Trees(NamedTuple):
    """Boosted trees as nested (feature, threshold, left, right) with numbers for leaves, and a threshold for each kind."""

    trees: list[tuple[float, tuple | float]]
    thresholds: tuple[float, ...]

    def score(self, rows: np.ndarray) -> np.ndarray:
        def walk(node: tuple | float, at: np.ndarray) -> None:
            if isinstance(node, tuple):
                left = rows[at, node[0]] <= node[1]
                walk(node[2], at[left])
                walk(node[3], at[~left])
            else:
                total[at] += weight * node

        total = np.zeros(len(rows))
        for weight, tree in self.trees:
            walk(tree, np.arange(len(rows)))
        return np.floor(total * STEPS) / STEPS


def _nodes(node) -> tuple | float:
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _nodes(node.leftChild()), _nodes(node.rightChild())


def _formats(found: DataFrame) -> DataFrame:
    """(x, kind, right, wrong, held_out) for every different x of found, which is (x, label).

    right and wrong are how many candidates each x stands for. Of each kind, every other x is held out, with and without
    right candidates alike.
    """
    rows = stored(found.groupBy("x").agg(F.sum("label").alias("right"), F.sum(1 - F.col("label")).alias("wrong"))
                  .select("x", F.get("x", F.lit(0)).cast("int").alias("kind"), "right", "wrong", (F.col("right") > 0).alias("some"),
                          F.xxhash64("x").alias("place")))
    numbered = running(rows, ["kind", "some"], "place", {"number": Prefix("count", "x")})
    return stored(numbered.select("x", "kind", "right", "wrong", (F.col("number") % 2 == 0).alias("held_out")))


def train_trees(docs: DataFrame, text: str = "text") -> Trees:
    """Trees trained on all candidates of docs but those held out for the thresholds, half of the different ones."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                rows = []
                for body in part.to_pylist():
                    base = _by_kind(exact_spans(body))
                    rows += [(features(body, c), float(_touches(base[c.kind], c) or announced(body, c))) for c in candidates(body)]
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.list_(pa.float64())), pa.array([r[1] for r in rows], pa.float64())],
                                                 ["x", "label"])

    formats = _formats(docs.select(docs[f"`{text}`"].cast("string")).mapInArrow(propose, "x array<double>, label double"))
    train, rest = formats.where("not held_out"), formats.where("held_out")
    sums = train.agg(F.sum("right").alias("right"), F.sum("wrong").alias("wrong")).first()
    if not sums["right"] or not sums["wrong"] or rest.isEmpty():
        return Trees([], (np.inf,) * len(KINDS))
    labelled = [train.select(array_to_vector("x").alias("features"), F.lit(label).alias("label"), F.col(c).alias("weight"))
                for c, label in (("right", 1.0), ("wrong", 0.0))]
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3, weightCol="weight").fit(labelled[0].union(labelled[1]).where("weight > 0"))
    trees = Trees([(w, _nodes(t._java_obj.rootNode())) for w, t in zip(model.treeWeights, model.trees)], ())

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(score=trees.score(np.vstack(rows["x"])))[["kind", "score", "right", "wrong"]]

    rated = (rest.select("x", "kind", "right", "wrong").mapInPandas(rate, "kind int, score double, right double, wrong double")
             .groupBy("kind", "score").agg(F.sum("right").alias("right"), F.sum(F.col("right") + F.col("wrong")).alias("n"))
             .toPandas().sort_values("score", ascending=False))
    thresholds = []
    for kind in range(len(KINDS)):
        mine = rated[rated["kind"] == kind]
        good = mine["score"][mine["right"].cumsum() >= PRECISION * mine["n"].cumsum()]
        thresholds.append(max(0.0, float(good.iloc[-1])) if len(good) else np.inf)
    return Trees(trees.trees, tuple(thresholds))


def find_spans(part: pa.Array, trees: Trees) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, base) of the personal data in each text; see find_personal_data."""
    texts = part.to_pylist()
    base = [exact_spans(t) for t in texts]
    loose: list[tuple[int, Span]] = []
    for i, text in enumerate(texts):
        exact = _by_kind(base[i])
        loose += [(i, c) for c in candidates(text) if not any(_touches(spans, c) for spans in exact)]
    more: list[list[Span]] = [[] for _ in texts]
    taken: list[list[tuple[int, int]]] = [[] for _ in texts]
    if loose and trees.trees:
        scores = trees.score(np.array([features(texts[i], c) for i, c in loose]))
        for score, (i, c) in sorted(zip(scores, loose), key=lambda x: (-x[0], x[1])):
            if score >= trees.thresholds[c.kind] and not _touches(taken[i], c):
                more[i].append(c)
                insort(taken[i], (c.start, c.end))
    return [sorted([(*s, True) for s in b] + [(*s, False) for s in m]) for b, m in zip(base, more)]


def find_personal_data(docs: DataFrame, trees: Trees, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs (or its columns `keep`) with the array `spans` of each whole text: (kind, start, end, base) in code points.

    kind is an index of KINDS. base marks the spans of the exact rules, which all stay; a candidate is added where it
    reaches its kind's threshold and overlaps no span so far; of equal scores the kind listed first goes first, then
    the earlier span. Null and empty texts have no spans. A column named spans gives way; repeated rows stay.
    """
    def find(part: pa.Array) -> list[pa.Array]:
        kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])
        rows = [[dict(zip(("kind", "start", "end", "base"), s)) for s in r] for r in find_spans(part, trees)]
        return [pa.array(rows, pa.list_(kind))]

    return map_texts(docs, find, SPANS, text, keep)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
            at = end
    return "".join(out) + text[at:]
